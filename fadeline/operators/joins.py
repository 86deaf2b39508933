"""Join helpers, and size checks for choosing join and other execution strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from fadeline.functions.missing import count_nulls_per_row
from fadeline.functions.names import quote_identifier

BROADCAST_BYTES = 64 * 2**20


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has at most one row per ``by``, to each row."""
    if by:
        return rows.join(summary, list(by), "left")
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def get_max_group_size(rows: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` fits; otherwise it is shuffled.

    Its columns may be numbers, strings or arrays of numbers. It should be materialised: that makes
    the estimate cheap, and adaptive execution can split the skewed keys of a shuffle join only if
    neither side comes directly from an aggregate on the same key.
    """
    return broadcast(df) if estimate_table_bytes(df) <= BROADCAST_BYTES else df


def split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``other`` and the rest.

    Matching uses the longest key prefix that can be broadcast. If none can, only rows with a null
    in their key are split off, as they never match and would all hash to the same partition.
    """
    for prefix_length in range(len(keys), 0, -1):
        prefixes = other.select(*keys[:prefix_length]).distinct()
        if estimate_table_bytes(prefixes) <= BROADCAST_BYTES:
            splits = (
                rows.join(broadcast(prefixes), prefixes.columns, how)
                for how in ("semi", "anti")
            )
            return tuple(split.select(rows.columns) for split in splits)
    has_complete_key = count_nulls_per_row(keys) == 0
    return rows.filter(has_complete_key), rows.filter(~has_complete_key)


def anti_join_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the materialised ``other``, shuffling as few as possible."""
    other = other.select(*keys)
    if estimate_table_bytes(other) <= BROADCAST_BYTES:
        return rows.join(broadcast(other), list(keys), "anti").select(rows.columns)
    candidates, unmatched = split_by_keys(rows, other, keys)
    return unmatched.unionByName(candidates.join(other, list(keys), "anti"))


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a table of numbers, strings and arrays of numbers."""
    row_bytes = " + ".join(
        _build_field_size_expr(quote_identifier(name), dtype)
        for name, dtype in df.dtypes
    )
    return df.agg(expr(f"sum({row_bytes})")).first()[0] or 0


def _build_field_size_expr(column: str, kind: str) -> str:
    if kind == "string":
        return f"16L + coalesce(octet_length({column}), 0)"
    if kind.startswith("array"):
        return f"24L + 8L * coalesce(array_size({column}), 0)"
    return "8L"
