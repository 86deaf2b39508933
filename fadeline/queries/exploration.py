"""Battery degradation queries: curves, rankings, correlations and fleet-level aggregates."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.models.outliers import find_top_outliers
from fadeline.models.regimes import find_regimes
from fadeline.operators import correlation, degradation, fade, fleet, requests
from fadeline.operators.cycles import (
    validate_eol_ratio,
    build_health_cycles,
    build_unlabelled_cycles,
)
from fadeline.operators.selection import select_batteries
from fadeline.queries.common import load_lab_cycles, load_lab_readings
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.sources.tables import LabTables
from fadeline.sources.versions import save_table
from fadeline.workspace import materialise, new_scratch_path


def capacity_curve(
    spark: SparkSession, data_dir: str, *, batteries: list[str] | None = None
) -> DataFrame:
    """Return capacity per cycle for the selected batteries (all by default)."""
    readings = select_batteries(load_lab_readings(spark, data_dir), batteries)
    return degradation.capacity_curves(build_health_cycles(readings))


def soh_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    batteries: list[str] | None = None,
    eol_ratio: float = DEFAULT_EOL_RATIO,
) -> DataFrame:
    """Return state of health (SOH) per cycle and the EOL threshold for the selected batteries."""
    validate_eol_ratio(eol_ratio)
    readings = select_batteries(load_lab_readings(spark, data_dir), batteries)
    return degradation.health_curves(build_health_cycles(readings), eol_ratio)


def degradation_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    batteries: list[str] | None = None,
    eol_ratio: float = DEFAULT_EOL_RATIO,
) -> DataFrame:
    """Summarise capacity fade per battery and rank by percentage drop, largest first."""
    cycles = select_batteries(load_lab_cycles(spark, data_dir, eol_ratio), batteries)
    return degradation.rank_by_drop(degradation.degradation_summary(cycles))


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Compute pairwise correlations of the main cycle features and remaining useful life (RUL)."""
    cycles = load_lab_cycles(spark, data_dir, eol_ratio)
    return correlation.pairwise_correlations(cycles, degradation.HEAT_MAP_COLUMNS)


def target_correlations(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Compute the correlation of each numeric cycle column with RUL."""
    return degradation.rul_correlations(load_lab_cycles(spark, data_dir, eol_ratio))


def top_rul_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    count: int = 8,
) -> DataFrame:
    """Return the top ``count`` cycle features by absolute correlation with RUL."""
    return correlation.strongest(
        target_correlations(spark, data_dir, eol_ratio=eol_ratio), count
    )


def fleet_health(
    spark: SparkSession,
    data_dir: str,
    *,
    batteries: list[str] | None = None,
    eol_ratio: float = DEFAULT_EOL_RATIO,
) -> DataFrame:
    """Return the most degraded battery, minimum SOH, EOL count and top RUL-correlated feature."""
    cycles = materialise(load_lab_cycles(spark, data_dir, eol_ratio))
    return degradation.fleet_findings(
        select_batteries(cycles, batteries), cycles, eol_ratio
    )


def requested_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet health for each dashboard request, using its EOL ratio and battery filter."""
    view_requests = LabTables(spark, data_dir).view_requests()
    return requests.compute_request_findings(
        view_requests, load_lab_cycles(spark, data_dir)
    )


def requested_health_curves(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return curves for the batteries listed in each request and save the unmatched requests."""
    tables = LabTables(spark, data_dir)
    view_requests = tables.view_requests()
    cycles = materialise(build_health_cycles(tables.readings()))
    output = output or new_scratch_path(spark, "requests")
    save_table(
        requests.find_unmatched_requests(view_requests, cycles),
        f"{output}/unmatched_requests",
    )
    return requests.get_requested_curves(view_requests, cycles)


def fleet_soh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide SOH quartiles per cycle-number band."""
    return fleet.compute_soh_bands(
        build_health_cycles(load_lab_readings(spark, data_dir))
    )


def fleet_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve: the fraction of batteries not yet at EOL."""
    return fleet.estimate_survival_curve(
        build_health_cycles(load_lab_readings(spark, data_dir))
    )


def life_by_operating_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare battery life across operating temperatures and loads."""
    return fleet.summarise_life_by_condition(
        build_unlabelled_cycles(load_lab_readings(spark, data_dir))
    )


def fade_trend_by_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear capacity fade trend per battery and extrapolate its EOL cycle."""
    return fade.fit_linear_fade(build_health_cycles(load_lab_readings(spark, data_dir)))


def fade_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law per battery to distinguish decelerating from accelerating capacity fade."""
    return fade.fit_power_law_fade(
        build_health_cycles(load_lab_readings(spark, data_dir))
    )


def outlier_cycles(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the top ``count`` outlier cycles by mean distance to their nearest neighbours."""
    return find_top_outliers(load_lab_cycles(spark, data_dir), count)


def cycle_regimes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster all cycles into eight regimes and save the cluster centres and sizes."""
    regimes = find_regimes(load_lab_cycles(spark, data_dir))
    save_table(
        regimes.centres, f"{output or new_scratch_path(spark, 'regimes')}/centres"
    )
    return regimes.assignments
