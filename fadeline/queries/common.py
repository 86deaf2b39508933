"""Shared helpers for loading query inputs, saving tables and running pipeline stages."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fadeline.concurrency import run_concurrently
from fadeline.operators.cycles import build_labelled_cycles
from fadeline.operators.splitting import Split, split_cycles
from fadeline.plans.staged_run import StagedRun
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.sources.tables import LabTables
from fadeline.sources.versions import save_table
from fadeline.workspace import new_scratch_path


def load_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lab readings table."""
    return LabTables(spark, data_dir).readings()


def load_lab_cycles(
    spark: SparkSession, data_dir: str, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Load the lab readings and aggregate them into labelled cycles."""
    return build_labelled_cycles(load_lab_readings(spark, data_dir), eol_ratio)


def load_lab_split(
    spark: SparkSession, data_dir: str, eol_ratio: float = DEFAULT_EOL_RATIO
) -> Split:
    """Load the labelled cycles and apply the default train/test split."""
    return split_cycles(load_lab_cycles(spark, data_dir, eol_ratio))


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Save the tables concurrently, each under its name in ``output_dir``."""
    run_concurrently(
        spark,
        *(
            partial(save_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ),
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stages: Sequence[str],
    eol_ratio: float = DEFAULT_EOL_RATIO,
) -> StagedRun:
    """Bring the given stages up to date with the lab readings, writing to ``output_dir``."""
    source_path = LabTables(spark, data_dir).path("readings")
    staged_run = StagedRun(
        spark, source_path, output_dir or new_scratch_path(spark, "stages"), eol_ratio
    )
    staged_run.run(stages)
    return staged_run
