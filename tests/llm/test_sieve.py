import math

from pyspark.sql.functions import col

from fadeline.llm import sieve
from tests.support import get_physical_plan


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "PAGES", 2)
    df = spark.range(-30_000, 30_000)
    keys_df = spark.range(-30_000, 30_000, 3)
    splits = sieve.split_by_bloom_filter(df, [col("id")], keys_df, "spare")
    candidate_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_pylist() for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-30_000, 30_000))
    assert all(key % 3 for key in unmatched_ids)
    false_positive_rate = (len(candidate_ids) - 20_000) / 40_000
    assert math.isclose(
        false_positive_rate, 1 - math.exp(-20_000 / 65_536), abs_tol=0.02
    )


def test_only_filter_keys_are_shuffled(spark):
    for split_df in sieve.split_by_bloom_filter(
        spark.range(100), [col("id")], spark.range(10), "spare"
    ):
        shuffles = [
            line
            for line in get_physical_plan(split_df).splitlines()
            if "hashpartitioning" in line
        ]
        assert len(shuffles) == 1 and "hashpartitioning(number" in shuffles[0]


def test_empty_bloom_filter_leaves_all_rows_unmatched(spark):
    splits = sieve.split_by_bloom_filter(
        spark.range(100), [col("id")], spark.range(0), "spare"
    )
    assert [split_df.count() for split_df in splits] == [0, 100]
