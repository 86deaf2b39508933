from pathlib import Path

import pytest
from fadeline.queries import exploration_sql, labelling_sql
from fadeline.queries.common import run_stages
from tests.odd_rows import make_upload_csv
from tests.support import assert_matches_sql


@pytest.fixture
def source(tmp_path) -> Path:
    path = tmp_path / "readings.csv"
    path.write_text(make_upload_csv(30))
    return path


def test_stages_write_auxiliary_tables_and_reports(spark, lab, tmp_path):
    run = run_stages(
        spark, lab, str(tmp_path), ["inspection", "exploration", "preprocessing"]
    )
    exploration_dir = run.folder("exploration")
    capacity_df = spark.read.parquet(f"{exploration_dir}/capacity_curves")
    assert_matches_sql(capacity_df, exploration_sql.CAPACITY_CURVES, lab)
    health_df = spark.read.parquet(f"{exploration_dir}/health_curves")
    assert_matches_sql(health_df, exploration_sql.HEALTH_CURVES, lab)
    assert spark.read.parquet(f"{exploration_dir}/correlations").count() == 64
    assert_matches_sql(
        run.table("modelling_scaled"), labelling_sql.SCALED_FEATURES, lab
    )

    inspection_report = run.report("inspection")
    assert (
        inspection_report["row_count"]
        == spark.read.parquet(f"{lab}/readings.parquet").count()
    )
    assert len(inspection_report["preview"]) == 5 and set(
        inspection_report["profile"]
    ) == set(inspection_report["columns"])
    preprocessing_report = run.report("preprocessing")
    assert (
        preprocessing_report["cycle_rows"],
        preprocessing_report["feature_count"],
    ) == (capacity_df.count(), 18)
