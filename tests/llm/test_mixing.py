import numpy as np
import pytest

from fadeline.errors import BadInputError
from fadeline.llm.mixing import mix, rake

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_tokens long"


@pytest.mark.parametrize("route", ["few cells", "many cells"])
def test_raking_matches_iterative_proportional_fitting(table, request, route):
    if route == "many cells":
        request.getfixturevalue("as_if_large")
    token_counts = np.array([[450.0, 150.0], [250.0, 150.0]])
    fitted = token_counts.copy()
    for axis in (1, 0) * 50:
        fitted *= 150 / fitted.sum(axis, keepdims=True)
    docs_df = table(
        DOCUMENT_SCHEMA,
        [
            (2 * i + j, "ab"[i], "xy"[j], int(n))
            for (i, j), n in np.ndenumerate(token_counts)
        ],
    )
    mixed_df = mix(docs_df, {"source": 0.0, "lang": {"x": 1, "y": 1, "z": 9}}, fill=0.5)
    probabilities = [row.probability for row in sorted(mixed_df.collect())]
    assert probabilities == pytest.approx((fitted / token_counts).ravel(), rel=1e-4)


def test_last_margin_takes_precedence_on_conflict_and_unlisted_values_are_excluded(
    table,
):
    docs_df = table(
        DOCUMENT_SCHEMA,
        [
            (0, "a", "x", 100),
            (1, "b", "y", 100),
            (2, "c", "y", 50),
            (3, "a", "x", None),
        ],
    )
    mixed_df = mix(
        docs_df, {"source": {"a": 1, "b": 1}, "lang": {"x": 4, "y": 1}}, fill=1.0
    )
    assert [row.probability for row in sorted(mixed_df.collect())] == pytest.approx(
        [1, 0.25, 0, 1]
    )


@pytest.mark.parametrize("stray", [("one-off", "x"), ("a", None)])
def test_rare_value_is_fully_sampled_without_shrinking_mix(table, stray):
    rows = [(0, "a", "x", 600_000), (1, "a", "y", 200_000), (2, "b", "x", 150_000)]
    rows += [(3, "b", "y", 150_000), (4, *stray, 100)]
    results = sorted(
        mix(table(DOCUMENT_SCHEMA, rows), {"lang": 0.7, "source": 0.5}).collect()
    )
    sampled_tokens = sum(row.n_tokens * row.probability for row in results)
    assert sampled_tokens / sum(row.n_tokens for row in results) == pytest.approx(
        0.55, abs=1e-3
    )
    assert results[4].probability == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("route", ["few cells", "many cells"])
def test_token_shortfall_is_redistributed_by_weight(table, request, route):
    if route == "many cells":
        request.getfixturevalue("as_if_large")
    token_counts = {"a": 10, "b": 210, "c": 780, "d": 1000, "unlisted": 500}
    docs_df = table(
        DOCUMENT_SCHEMA,
        [
            (n, source, "x", token_counts[source])
            for n, source in enumerate(token_counts)
        ],
    )
    mixed_df = mix(docs_df, {"source": {"a": 1, "b": 1, "c": 1, "d": 2}}, share=0.5)
    probabilities = [row.probability for row in sorted(mixed_df.collect())]
    assert probabilities == pytest.approx([1, 1, 260 / 780, 520 / 1000, 0])


def test_share_of_one_samples_everything_except_unlisted_values(table):
    docs_df = table(
        DOCUMENT_SCHEMA, [(0, "a", "x", 900), (1, "b", "y", 30), (2, "c", "y", 70)]
    )
    mixed_df = mix(docs_df, {"source": {"a": 1, "b": 1}, "lang": 0.0}, share=1)
    assert [row.probability for row in sorted(mixed_df.collect())] == pytest.approx(
        [1, 1, 0]
    )


def test_rejects_negative_weights(table):
    with pytest.raises(BadInputError):
        rake(table(DOCUMENT_SCHEMA, [(0, "a", "x", 1)]), {"source": {"a": -1}})
