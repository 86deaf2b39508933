"""Fleet-level summaries for fleets too large to inspect battery by battery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    log1p,
)

from fadeline.functions import health
from fadeline.functions.bands import floor_to_multiple
from fadeline.functions.moments import steady_mean
from fadeline.operators.joins import join_group_summary
from fadeline.operators.ordering import with_running_total
from fadeline.operators.quantiles import quantiles
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.workspace import materialise


def compute_soh_bands(cycles: DataFrame, band_cycles: int = 25) -> DataFrame:
    """Compute exact quartiles of the state of health for each band of cycle numbers."""
    values = cycles.filter("soh_percent IS NOT NULL").select(
        floor_to_multiple(col("cycle_number"), band_cycles).alias("band_start"),
        "battery_id",
        col("soh_percent").alias("value"),
    )
    probabilities = {"soh_q25": 0.25, "soh_q50": 0.5, "soh_q75": 0.75}
    battery_count = count_distinct("battery_id").alias("battery_count")
    bands = quantiles(
        materialise(values), ["band_start"], probabilities, also=[battery_count]
    )
    return bands.selectExpr(
        "band_start", "present_count AS cycle_rows", "battery_count", *probabilities
    )


def estimate_survival_curve(
    cycles: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of batteries still healthy at each cycle.

    A battery that never reaches end of life is censored at its last cycle, not counted as failed.
    """
    lifetimes = cycles.groupBy("battery_id").agg(
        health.eol_cycle(eol_ratio).alias("exit_cycle"),
        health.first_eol_cycle(eol_ratio).isNotNull().alias("worn_out"),
    )
    events = lifetimes.groupBy(col("exit_cycle").alias("cycle_number")).agg(
        count("*").alias("leaving"), count_if("worn_out").alias("failed")
    )
    risk_table = with_running_total(
        events, [desc("cycle_number")], "leaving", "at_risk"
    )
    log_factors = risk_table.withColumn(
        "log_step", log1p(-col("failed") / col("at_risk"))
    )
    return with_running_total(
        log_factors, ["cycle_number"], "log_step", "log_survival"
    ).selectExpr(
        "cycle_number",
        "at_risk",
        "failed",
        "leaving - failed AS censored",
        # log(0) is undefined. A drop to 0 leaves no battery at risk, so it is always the last row.
        "if(failed = at_risk, 0d, exp(log_survival)) AS survival",
    )


def summarise_life_by_condition(
    cycles: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return the end-of-life count and median life per band of 10 degrees and 1 ampere."""
    band_columns = ["temperature_band", "load_band"]
    batteries = materialise(
        cycles.groupBy("battery_id")
        .agg(
            floor_to_multiple(steady_mean("temperature_c_mean"), 10).alias(
                "temperature_band"
            ),
            floor(F.abs(steady_mean("current_a_mean"))).alias("load_band"),
            health.first_eol_cycle(eol_ratio).cast("double").alias("value"),
        )
        .dropna(subset=band_columns)
    )
    counts = batteries.groupBy(*band_columns).agg(
        count("*").alias("battery_count"), count("value").alias("reached_count")
    )
    medians = quantiles(batteries, band_columns, {"median_eol_cycle": 0.5})
    return join_group_summary(counts, medians.drop("present_count"), band_columns)
