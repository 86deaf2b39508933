"""Compute findings for any number of end-of-life ratios at once.

A battery's end-of-life cycle is a step function of the ratio: it jumps from one running minimum of
capacity to the next. Each *step* covers a range of the sorted ratios. Aggregates are computed once
per step and added to that range, so the cost is O(cycles + ratios) rather than O(cycles * ratios).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    var_pop,
    when,
    xxhash64,
)

from fadeline.functions.moments import has_multiple_values
from fadeline.operators.balancing import join_lookup_table
from fadeline.operators.histories import Histories
from fadeline.operators.ordering import add_row_numbers, with_running_total
from fadeline.operators.reshape import unpivot_columns
from fadeline.schema import FEATURES, CYCLE_KEY
from fadeline.workspace import materialise

# The spacing (ULP) of doubles between 0.5 and 1, where all valid ratios lie.
_UNIT_ROUNDOFF = 2.0**-53
_CYCLES_PER_SEGMENT = 65_536
# Label variance below this fraction of the labels' mean square is treated as rounding error.
_NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Ratios:
    """A materialised table of ``count`` distinct ratios, with ascending zero-based index ``slot``."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Ratios":
        """Index the distinct ratios in ``rows``, all of which must be valid."""
        table, count = add_row_numbers(
            rows.select("ratio").distinct(), ["ratio"], "slot"
        )
        return cls(table.withColumn("slot", col("slot") - 1), count)

    def batteries_at_eol(self, batteries: DataFrame) -> DataFrame:
        """Count, per ratio and slot, the batteries with ``soh_minimum`` at or below its threshold."""
        minima = batteries.selectExpr(
            "soh_minimum AS level", "battery_id", "1L AS one"
        ).dropna()
        thresholds = self.table.withColumn("level", col("ratio") * 100)
        combined = minima.unionByName(thresholds, allowMissingColumns=True)
        running_counts = with_running_total(
            combined, ["level", "slot", "battery_id"], "one", "batteries_at_eol"
        )
        return running_counts.filter("slot IS NOT NULL").select(
            "ratio", "slot", "batteries_at_eol"
        )

    def steps(self, cycles: DataFrame) -> DataFrame:
        """Return each battery's end-of-life cycles, each valid for slots in ``range(low, high)``."""
        last_cycles = cycles.groupBy("battery_id").agg(
            F.max("cycle_number").alias("cycle_number")
        )
        last_cycles = last_cycles.selectExpr(
            *CYCLE_KEY, "0L AS low", f"{self.count}L AS high"
        )
        candidates = self._worn_ranges(cycles).filter("low < high").union(last_cycles)
        first_cycles = candidates.groupBy("battery_id", "low", "high").agg(
            F.min("cycle_number").alias("cycle_number")
        )
        window = Window.partitionBy("battery_id").orderBy(
            "cycle_number", expr("low - high")
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        covered_below = F.max(when(col("low") == 0, col("high"))).over(preceding)
        covered_from = F.min(when(col("high") == self.count, col("low"))).over(
            preceding
        )
        uncovered_range = {
            "low": greatest("low", covered_below),
            "high": least("high", covered_from),
        }
        return first_cycles.withColumns(uncovered_range).filter("low < high")

    def rul_correlations(self, cycles: DataFrame) -> DataFrame:
        """Compute each feature's ``correlation`` with remaining life per ``slot``, where defined.

        ``cycles`` must be materialised and labelled. The features include ``eol_cycle``.
        """
        moments = (
            unpivot_columns(cycles, [*FEATURES, "eol_cycle"], "feature")
            .groupBy("feature")
            .agg(
                F.count("value").alias("n"),
                avg("value").alias("centre"),
                when(has_multiple_values("value"), var_pop("value")).alias(
                    "fixed_variance"
                ),
            )
        )
        moments = broadcast(materialise(moments))
        step_sums = _compute_step_sums(cycles, self.steps(cycles), moments)
        slot_sums = self._per_slot(step_sums).join(moments, "feature")
        eol_variance = "if(least_x < most_x, xx / n - pow(x / n, 2), NULL)"
        x_variance = f"if(feature = 'eol_cycle', {eol_variance}, fixed_variance)"
        y_variance = "(yy / n - pow(y / n, 2))"
        pearson_r = (
            f"try_divide(xy / n - x * y / n / n, sqrt({x_variance} * {y_variance}))"
        )
        non_constant = slot_sums.filter(
            f"{y_variance} > {_NOISE_TOLERANCE} * yy / n AND {x_variance} > 0"
        )
        return non_constant.selectExpr(
            "slot", "feature", f"least(1, greatest(-1, {pearson_r})) AS correlation"
        )

    def _worn_ranges(self, cycles: DataFrame) -> DataFrame:
        """Return the slots at which each cycle meets end of life: one side of the cutoff ``turn``.

        The capacity quotient is subject to rounding, so its neighbouring doubles are checked with
        the same predicate that labelling uses. A negative initial capacity reverses the sides.
        """
        quotient = "try_divide(capacity_ah, initial_capacity_ah)"
        neighbours = [
            f"({quotient} + {ulps * _UNIT_ROUNDOFF!r}d)" for ulps in range(-3, 4)
        ]
        past_cutoff = (
            "(capacity_ah <= initial_capacity_ah * {0}) = (initial_capacity_ah > 0)"
        )
        cutoff_exprs = ", ".join(
            f"if({past_cutoff.format(ratio)}, {ratio}, NULL)" for ratio in neighbours
        )
        cutoffs = cycles.filter("capacity_ah IS NOT NULL").selectExpr(
            *CYCLE_KEY,
            f"coalesce({cutoff_exprs}, {quotient}, if(capacity_ah <= 0, 0, 1)) AS turn",
            "initial_capacity_ah < 0 AS reversed",
        )
        ratio_markers = self.table.selectExpr("ratio AS turn", "1L AS one")
        combined = cutoffs.unionByName(ratio_markers, allowMissingColumns=True)
        ranked = with_running_total(
            combined, ["turn", "one", *CYCLE_KEY], "one", "slot"
        )
        return ranked.filter("one IS NULL").selectExpr(
            *CYCLE_KEY,
            "if(reversed, 0, slot) AS low",
            f"if(reversed, slot, {self.count}) AS high",
        )

    def _per_slot(self, step_sums: DataFrame) -> DataFrame:
        """Aggregate the sums of all steps that cover each slot.

        As in a segment tree, a range is split into a few aligned power-of-two blocks, and a slot
        lies in one block of each length. Unlike a running total of deltas, this never subtracts, so
        one battery with huge cycle numbers cannot cause precision loss in the other slots.
        """
        powers = [2**n for n in range(self.count.bit_length() + 1)]
        lengths = explode(lit(powers)).alias("length")
        start = "((low + length - 1) div length)"
        stop = "(high div length)"
        edge_blocks = f"array(if({start} % 2 = 1, {start}, NULL), if({stop} % 2 = 1, {stop} - 1, NULL))"
        ranges = step_sums.groupBy("feature", "low", "high").agg(
            *_build_merge_aggregates()
        )
        blocks = ranges.select("*", lengths).filter(f"{start} < {stop}")
        blocks = blocks.selectExpr("*", f"explode({edge_blocks}) AS block").filter(
            "block IS NOT NULL"
        )
        blocks = materialise(
            blocks.groupBy("feature", "length", "block").agg(*_build_merge_aggregates())
        )
        slots = self.table.select("slot", lengths).withColumn(
            "block", expr("slot div length")
        )
        slot_blocks = join_lookup_table(
            slots, blocks, ["length", "block"], xxhash64("slot")
        )
        return slot_blocks.groupBy("slot", "feature").agg(*_build_merge_aggregates())


def _build_merge_aggregates() -> list[Column]:
    min_max = [F.min("least_x").alias("least_x"), F.max("most_x").alias("most_x")]
    return [F.sum(name).alias(name) for name in ("x", "xx", "y", "yy", "xy")] + min_max


def _compute_step_sums(
    cycles: DataFrame, steps: DataFrame, moments: DataFrame
) -> DataFrame:
    """Compute the battery's sums of the centred feature x and the label y, per step and feature.

    With c the age of a cycle and e the age at end of life, y is e - c before end of life and 0 from
    then on. All sums therefore follow from running sums of c and x over the segments between steps.
    """
    histories = Histories.of(cycles.join(steps, list(CYCLE_KEY), "left"))
    df = histories.add(first=F.min("cycle_number")).rows
    chunk_window = f"PARTITION BY battery_id, cycle_number div {_CYCLES_PER_SEGMENT} ORDER BY cycle_number"
    last_step = f"max(nvl2(low, cycle_number, NULL)) OVER ({chunk_window})"
    df = df.selectExpr(
        "*",
        f"coalesce({last_step}, min(cycle_number) OVER ({chunk_window})) AS segment",
        "double(cast(cycle_number AS decimal(20)) - first) AS c",
    )
    id_columns = ["battery_id", "segment", "first", "c", "low", "high"]
    unpivoted = unpivot_columns(
        df, [*FEATURES, "eol_cycle"], "feature", id_columns
    ).join(moments, "feature")
    terms = {
        "rows": "1",
        "c": "c",
        "cc": "c * c",
        "v": "value - centre",
        "cv": "c * (value - centre)",
    }
    segments = unpivoted.groupBy(
        "battery_id", "feature", "centre", "first", "segment"
    ).agg(
        *(
            expr(f"sum(nvl2(value, {term}, 0d)) AS {name}")
            for name, term in terms.items()
        ),
        *(F.max(name).alias(name) for name in ("low", "high")),
    )
    history_window = "PARTITION BY battery_id, feature"
    preceding_window = f"{history_window} ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_sums = segments.selectExpr(
        *("feature", "segment", "low", "high"),
        "double(cast(segment AS decimal(20)) - first) AS e",
        "if(feature = 'eol_cycle', segment - centre, NULL) AS moving",
        f"sum(rows) OVER ({history_window}) AS all_rows",
        *(f"nvl(sum({name}) OVER ({preceding_window}), 0) AS {name}" for name in terms),
    )
    return running_sums.filter("low IS NOT NULL AND all_rows > 0").selectExpr(
        *("feature", "low", "high", "segment AS least_x", "segment AS most_x"),
        "nvl(all_rows * moving, 0) AS x",
        "all_rows * moving * moving AS xx",
        "e * rows - c AS y",
        "e * e * rows - 2 * e * c + cc AS yy",
        "nvl(moving * (e * rows - c), e * v - cv) AS xy",
    )
