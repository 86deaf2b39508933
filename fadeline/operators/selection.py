"""Filters for selecting rows by battery ID."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fadeline.errors import BadInputError
from fadeline.operators.cycles import filter_valid_cycle_keys
from fadeline.operators.joins import broadcast_if_small
from fadeline.operators.ordering import add_row_numbers
from fadeline.sources.buckets import bucket_of_battery
from fadeline.workspace import materialise

# Use an IN filter for up to this many IDs, so predicate pushdown can skip Parquet row groups and pages.
MAX_FILTER_IDS = 1000


def list_batteries(readings_df: DataFrame) -> DataFrame:
    """List the batteries with at least one cycle, with ``list_position`` in code point order."""
    batteries_df = filter_valid_cycle_keys(readings_df).select("battery_id").distinct()
    return add_row_numbers(batteries_df, ["battery_id"], "list_position")[0]


def select_batteries(rows: DataFrame, battery_ids: Sequence[str] | None) -> DataFrame:
    """Filter ``rows`` to ``battery_ids`` and raise if none match. ``None`` selects all rows."""
    if battery_ids is None:
        return rows
    selected_df = rows.filter(col("battery_id").isin(list(battery_ids)))
    if selected_df.isEmpty():
        raise BadInputError("no known battery is selected")
    return selected_df


@dataclass(frozen=True)
class Batteries:
    """A battery set of any size, with its storage ``buckets`` and a ``keep`` row filter."""

    buckets: frozenset[int]
    keep: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, rows: DataFrame) -> "Batteries":
        """Build the set from the distinct battery IDs in ``rows``."""
        ids_df = rows.select("battery_id").distinct()
        bucket_by_id = dict(
            ids_df.select("battery_id", bucket_of_battery()).take(MAX_FILTER_IDS + 1)
        )
        if len(bucket_by_id) <= MAX_FILTER_IDS:
            is_selected = col("battery_id").isin(sorted(bucket_by_id))
            return cls(
                frozenset(bucket_by_id.values()), lambda df: df.filter(is_selected)
            )
        ids_df = materialise(ids_df)
        buckets = frozenset(
            row[0] for row in ids_df.select(bucket_of_battery()).distinct().collect()
        )
        lookup_df = broadcast_if_small(ids_df)
        return cls(
            buckets,
            lambda df: df.join(lookup_df, "battery_id", "semi").select(df.columns),
        )
