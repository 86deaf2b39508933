"""Add aggregates over a battery's full history to each of its cycle rows, handling skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr

from fadeline.operators.joins import broadcast_if_small
from fadeline.workspace import materialise, store

# Maximum number of rows from one battery's history that a single task processes.
WINDOW_ROWS = 100_000
_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class Histories:
    """Cycle rows, one per battery and cycle number, to which per-battery aggregates are added.

    For the ``short`` histories all aggregates share one window shuffle. For the ``long`` ones, if
    there are any, they are pre-aggregated and joined back on a salted key, which spreads a history
    over many tasks.
    """

    battery: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None

    @classmethod
    def of(cls, cycles: DataFrame, scope: Sequence[str] = ()) -> "Histories":
        """Materialise and split by history length. ``scope`` columns identify the dataset."""
        keys, cycles = [*scope, "battery_id"], materialise(cycles)
        skewed_keys = cycles.groupBy(*keys).count().filter(f"count > {WINDOW_ROWS}")
        if skewed_keys.isEmpty():
            return cls(tuple(keys), cycles)
        skewed_keys = broadcast_if_small(materialise(skewed_keys))
        splits = (
            cycles.join(skewed_keys, keys, how).select(cycles.columns)
            for how in ("anti", "semi")
        )
        return cls(tuple(keys), *splits)

    @property
    def rows(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)

    def add(self, **aggregates: Column) -> "Histories":
        """Add one column per keyword; each value is a single aggregate function."""
        window = Window.partitionBy(*self.battery)
        short = self.short.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        if self.long is None:
            return replace(self, short=short)
        long = store(self.long, "histories")
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        summary = long.groupBy(*self.battery).agg(*agg_exprs)
        return replace(self, short=short, long=self._salted_join(long, summary))

    def join(self, summary: DataFrame) -> "Histories":
        """Add the columns of ``summary``, which has one row for every battery."""
        long = None if self.long is None else self._salted_join(self.long, summary)
        return replace(
            self, short=self.short.join(summary, list(self.battery)), long=long
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Histories":
        """Apply a transformation that adds no rows and keeps the battery and cycle columns."""
        long = None if self.long is None else transform(self.long)
        return replace(self, short=transform(self.short), long=long)

    def _salted_join(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        keys = list(self.battery)
        salt = expr(f"pmod(xxhash64(cycle_number div {WINDOW_ROWS}), {_SALT_BUCKETS})")
        salted = df.withColumn("_salt", salt)
        replicated = salted.select(*keys, "_salt").distinct().join(summary, keys)
        return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
