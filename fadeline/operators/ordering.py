"""Global row numbers and running totals, without moving all rows to a single partition.

The rows are range-partitioned into sorted runs and materialised. Each run then only needs an
offset, the total of the preceding runs, which is one number per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    zeroifnull,
)

from fadeline.workspace import materialise

SortOrder = Sequence[Column | str]
RUN = "_run"

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROWS_PER_RUN = 2**33


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 in a total ``order`` and return them with the row count."""
    return _number(materialise_sorted_runs(df, order), output_col)


def add_row_numbers_by_digest(
    df: DataFrame, digest: Column, tiebreakers: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Like ``add_row_numbers``, but order by a hex digest, which is uniform and needs no sampling."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    partition_id = expr(
        f"int(bigint(conv(left(_digest, 8), 16, 10)) * {num_partitions} div {16**8})"
    )
    runs = df.withColumn("_digest", digest).repartitionById(
        num_partitions, partition_id
    )
    return _number(
        _materialise_runs(
            runs.sortWithinPartitions("_digest", *tiebreakers).drop("_digest")
        ),
        output_col,
    )


def with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row, in a total ``order``."""
    runs = materialise_sorted_runs(df, order)
    offset, _ = _compute_run_offsets(runs, F.sum(value_col), dict(df.dtypes)[value_col])
    local_sum = F.sum(value_col).over(Window.partitionBy(RUN).orderBy("_row"))
    return runs.withColumn(output_col, offset + zeroifnull(local_sum)).drop(RUN, "_row")


def select_top_n(df: DataFrame, order: SortOrder, n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each partition keeps at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).withColumn(output_col, row_number)


def materialise_sorted_runs(df: DataFrame, order: SortOrder) -> DataFrame:
    """Materialise consecutive runs of similar size, adding ``RUN`` and the in-run index ``_row``."""
    return _materialise_runs(df.repartitionByRange(*order).sortWithinPartitions(*order))


def _materialise_runs(runs: DataFrame) -> DataFrame:
    row_index = monotonically_increasing_id() % _ROWS_PER_RUN
    return materialise(runs.withColumns({RUN: spark_partition_id(), "_row": row_index}))


def _number(runs: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    offset, row_count = _compute_run_offsets(runs, count("*"), "bigint")
    return (
        runs.withColumn(output_col, offset + col("_row") + 1).drop(RUN, "_row"),
        row_count,
    )


def _compute_run_offsets(
    runs: DataFrame, aggregate: Column, dtype: str
) -> tuple[Column, int | float]:
    """Return a column with the total of the runs preceding each row's run, and the grand total."""
    totals = dict(runs.groupBy(RUN).agg(zeroifnull(aggregate)).collect())
    ordered_totals = (totals.get(run, 0) for run in range(max(totals, default=0) + 1))
    offsets = list(accumulate(ordered_totals, initial=0))
    # A single string literal keeps the offsets of thousands of partitions to one query plan node.
    offset_array = split(lit(",".join(map(repr, offsets))), ",").cast(f"array<{dtype}>")
    return offset_array[col(RUN)], offsets[-1]
