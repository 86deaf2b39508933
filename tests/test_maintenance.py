"""Tests for the restartable batch jobs that keep stored tables and models up to date."""

import pyarrow.parquet as pq
import pytest

from fadeline.models.knn import NeighbourModel
from fadeline.queries import exploration, uploads
from fadeline.sources.versions import load_table
from tests.support import assert_matches_sql


def test_reports_unmatched_requests(spark, lab, tmp_path):
    exploration.requested_health_curves(spark, lab, output=str(tmp_path))
    unmatched_sql = """SELECT request_id FROM view_requests WHERE battery_ids IS NOT NULL
        AND NOT EXISTS (
            FROM readings WHERE cycle_number IS NOT NULL AND list_contains(battery_ids, battery_id)
        )"""
    unmatched_df = load_table(spark, f"{tmp_path}/unmatched_requests")
    assert_matches_sql(unmatched_df.select("request_id"), unmatched_sql, lab)
