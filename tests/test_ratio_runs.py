"""Tests that tuning many end-of-life ratios at once matches tuning each ratio separately."""

from dataclasses import astuple

import numpy as np
import pytest

from fadeline.models import by_ratio, knn, tuning
from fadeline.operators import joins
from fadeline.operators.ratios import Ratios
from fadeline.queries.common import load_lab_split
from fadeline.schema import CYCLE_KEY, LABEL
from tests.support import assert_same_rows


@pytest.mark.parametrize("broadcast", [True, False])
def test_neighbour_payload_excludes_per_ratio_labels(
    spark, lab, table, monkeypatch, broadcast
):
    ratio_values = np.linspace(0.7, 0.9, 40).tolist()
    split = load_lab_split(spark, lab, ratio_values[35])
    model, tuning_result = tuning.fit_tuned_model(split)
    expected = model.evaluate(split.test)
    payload_dtypes = []
    original_search = knn.nearest_neighbours

    def search_spy(queries, examples, **options):
        payload_dtypes.append(
            examples.select(*options["carry"]).drop(*CYCLE_KEY).dtypes
        )
        return original_search(queries, examples, **options)

    monkeypatch.setattr(knn, "nearest_neighbours", search_spy)
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    ratios = Ratios.of(table("ratio double", [(value,) for value in ratio_values]))
    runs = by_ratio.run_at_ratios(load_lab_split(spark, lab), ratios)
    assert payload_dtypes == [[] if broadcast else [(LABEL, "string")]] * 2
    assert runs.predictions.count() == 40 * split.test_rows

    ratio_filter = f"ratio = {ratio_values[35]!r}d"
    summary = runs.figures.filter(ratio_filter).select(
        "k", "weights", "metric", "cv_rmse"
    )
    assert_same_rows(
        summary, [(*astuple(tuning_result.settings), tuning_result.cv_rmse)]
    )
    assert_same_rows(
        runs.predictions.filter(ratio_filter).select(expected.columns), expected
    )
