"""Deterministic train/test splits and cross-validation folds.

Rows are ordered by an MD5 digest of the seed and their key. Unlike ``randomSplit``, this gives
exact split sizes and does not depend on row order or partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    md5,
    when,
)

from fadeline.errors import BadInputError
from fadeline.operators.joins import broadcast_if_small
from fadeline.operators.ordering import add_row_numbers, add_row_numbers_by_digest
from fadeline.schema import NUM_FOLDS, CYCLE_KEY, SEED, TEST_FRACTION
from fadeline.workspace import materialise


@dataclass(frozen=True)
class Split:
    """Materialised cycles with a ``fold`` column (null for test rows), and train/test row counts."""

    rows: DataFrame
    train_rows: int
    test_rows: int
    folds: tuple[int, ...]

    @classmethod
    def given(cls, df: DataFrame) -> "Split":
        """Build a split from the existing ``fold`` column of ``df``."""
        df = materialise(df.withColumn("fold", col("fold").cast("bigint")))
        total_count, train_count, folds = df.agg(
            count("*"), count("fold"), collect_set("fold")
        ).first()
        return cls(df, train_count, total_count - train_count, tuple(sorted(folds)))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("fold IS NOT NULL")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("fold IS NULL")


def split_cycles(
    cycles_df: DataFrame,
    seed: int = SEED,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
) -> Split:
    """Split cycles into a test set and folds, adding ``shuffle_position``, ``split_name`` and ``fold``.

    The first ``test_share`` of the shuffled rows, rounded up, form the test set. The rest form
    consecutive folds whose sizes differ by at most one, larger folds first. A battery's cycles can
    appear in both train and test, so test errors underestimate the error on an unseen battery.
    """
    test_fraction = _validate_test_share(test_share, folds)
    shuffled_df, total_count = add_row_numbers_by_digest(
        cycles_df, _seeded_digest(seed, *CYCLE_KEY), CYCLE_KEY, "shuffle_position"
    )
    test_count = math.ceil(total_count * test_fraction)
    train_count = total_count - test_count
    size_cols = {"train_rows": lit(train_count), "test_rows": lit(test_count)}
    split_df = _with_folds(shuffled_df.withColumns(size_cols), folds).drop(*size_cols)
    return Split(
        split_df, train_count, test_count, tuple(range(1, min(folds, train_count) + 1))
    )


def split_cycles_by_dataset(
    cycles_df: DataFrame,
    scope: Sequence[str],
    seed: int = SEED,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Split each dataset like ``split_cycles``, adding its ``train_rows`` and ``test_rows``."""
    test_fraction = _validate_test_share(test_share, folds)
    shuffled_df, _ = add_row_numbers(
        cycles_df, [*scope, _seeded_digest(seed, *CYCLE_KEY), *CYCLE_KEY], "_position"
    )
    test_count = ceil(count("*") * lit(test_fraction)).cast("bigint")
    bounds_df = shuffled_df.groupBy(*scope).agg(
        F.min("_position").alias("_start"),
        (count("*") - test_count).alias("train_rows"),
        test_count.alias("test_rows"),
    )
    numbered_df = shuffled_df.join(
        broadcast_if_small(materialise(bounds_df)), list(scope)
    )
    numbered_df = numbered_df.withColumn(
        "shuffle_position", expr("_position - _start + 1")
    )
    return materialise(_with_folds(numbered_df, folds).drop("_position", "_start"))


def assign_battery_folds(
    cycles_df: DataFrame, seed: int = SEED, folds: int = NUM_FOLDS
) -> Split:
    """Assign whole batteries to folds round-robin, in shuffled order. The test set is empty."""
    cycles_df = materialise(cycles_df)
    ids_df = cycles_df.select("battery_id").distinct()
    batteries_df, _ = add_row_numbers_by_digest(
        ids_df, _seeded_digest(seed, "battery_id"), ["battery_id"], "_position"
    )
    assignments_df = batteries_df.selectExpr(
        "battery_id", f"(_position - 1) % {folds} + 1 AS fold"
    )
    return Split.given(cycles_df.join(broadcast_if_small(assignments_df), "battery_id"))


def hold_out_batteries(cycles_df: DataFrame, batteries_df: DataFrame) -> Split:
    """Use the given batteries' cycles as the test set and all others as a single training fold."""
    holdout_df = materialise(
        batteries_df.select("battery_id", lit(True).alias("_listed")).distinct()
    )
    flagged_df = cycles_df.join(broadcast_if_small(holdout_df), "battery_id", "left")
    return Split.given(
        flagged_df.withColumn("fold", when(isnull("_listed"), 1)).drop("_listed")
    )


def replicate_to_training_folds(train_df: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate each row for each of ``folds`` except its own, setting ``fold`` to that fold."""
    other_folds = array_remove(lit(list(folds)).cast("array<bigint>"), col("fold"))
    return train_df.withColumn("fold", explode(other_folds))


def _validate_test_share(test_share: float, folds: int) -> Decimal:
    """Validate the split parameters and return ``test_share`` as a ``Decimal``.

    With doubles, floating-point error could round the test set size up by an extra row.
    """
    if not 0 < test_share < 1:
        raise BadInputError(
            f"the test share must lie between 0 and 1, not {test_share}"
        )
    if folds < 2:
        raise BadInputError(f"cross-validation needs at least 2 folds, not {folds}")
    return Decimal(str(test_share))


def _seeded_digest(seed: int, *columns: str) -> Column:
    return md5(concat_ws("|", lit(str(seed)), *columns))


def _with_folds(df: DataFrame, folds: int) -> DataFrame:
    train_index = "(shuffle_position - test_rows - 1)"
    fold_size = f"(train_rows div {folds})"
    remainder = f"(train_rows % {folds})"
    fold_expr = f"""CASE
        WHEN {train_index} < 0 THEN NULL
        WHEN {train_index} < {remainder} * ({fold_size} + 1) THEN {train_index} div ({fold_size} + 1) + 1
        ELSE ({train_index} - {remainder}) div {fold_size} + 1
    END"""
    split_name_expr = f"if({train_index} < 0, 'test', 'train')"
    return df.selectExpr(
        "*", f"{split_name_expr} AS split_name", f"{fold_expr} AS fold"
    )
