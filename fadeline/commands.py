"""Commands that load readings from any path, as a Parquet table or CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.models.in_service import score_cycles
from fadeline.operators.reshape import create_small_df
from fadeline.plans.end_to_end import compute_summary_metrics
from fadeline.plans.staged_run import STAGES, StagedRun
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.sources.readings import import_readings, load_readings, scan_readings
from fadeline.sources.versions import save_table


def run(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    stages: list[str] | None = None,
    force: bool = False,
) -> DataFrame:
    """Run all five stages, or only the selected ones, skipping any that are up to date."""
    staged_run = StagedRun(spark, source, output, eol_ratio)
    selected_stages = stages or STAGES
    executed_stages = staged_run.run(selected_stages, force)
    rows = [
        (stage, stage in executed_stages, staged_run.folder(stage))
        for stage in selected_stages
    ]
    return create_small_df(spark, rows, "stage string, executed boolean, folder string")


def summarise(
    spark: SparkSession, source: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Tune and evaluate a model without saving anything, and return summary metrics."""
    return compute_summary_metrics(scan_readings(spark, source), eol_ratio)


def load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Import readings into a typed table that any other command can use as its source."""
    return import_readings(spark, source, output)


def score(spark: SparkSession, model: str, source: str, output: str) -> DataFrame:
    """Score every cycle of new readings with a saved KNN model and save the predictions."""
    return save_table(score_cycles(load_readings(spark, source), model), output)
