"""Skew-resistant joins that keep partitions balanced when a join key has a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, floor, log2

from fadeline.operators.joins import estimate_table_bytes
from fadeline.workspace import materialise

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a materialised table is at most ``BROADCAST_BYTES``."""
    return estimate_table_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it fits; otherwise leave it to be shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def most_frequent(df: DataFrame, limit: int, copies: str = "copies") -> DataFrame:
    """Return at most ``limit`` rows of a materialised table with the highest ``copies`` counts.

    Rows are selected in whole log-scale frequency buckets. Each bucket spans a factor of 1.19, so
    no excluded row accounts for more than ``1.19 / limit`` of the total count. An exact top-k
    would send the top ``limit`` rows of every partition through a single task.
    """
    bucket = floor(4 * log2(copies))
    for bucket_id, row_count in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - row_count) < 0:
            return df.filter(bucket > bucket_id)
    return df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    copies: str = "copies",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise fall back to ``skew_join``."""
    lookup_df = materialise(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return skew_join(rows, lookup_df, key, how, copies)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, copies: str = "copies"
) -> DataFrame:
    """Join materialised ``rows`` to a narrow, materialised lookup table with unique, non-null keys.

    The lookup table's ``copies`` column holds the row count for each key. Up to ``HOT_KEYS`` of the
    most frequent keys are broadcast, so their rows bypass the shuffle. No shuffled key can then
    account for much more than ``1 / HOT_KEYS`` of the rows.
    """
    hot_keys = broadcast(materialise(most_frequent(lookup_df, HOT_KEYS, copies)))
    non_skewed_df = rows.join(hot_keys, key, "left_anti").join(lookup_df, key, how)
    return rows.join(hot_keys, key).unionByName(non_skewed_df)
