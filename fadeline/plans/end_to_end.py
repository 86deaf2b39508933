"""End-to-end job from raw readings to an evaluated model, independent of any saved output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fadeline.functions.missing import count_nulls_per_row
from fadeline.models.evaluation import metrics
from fadeline.models.tuning import fit_tuned_model
from fadeline.operators.cycles import (
    compute_cycle_statistics,
    filter_valid_cycle_keys,
    with_labels,
)
from fadeline.operators.splitting import split_cycles
from fadeline.schema import DEFAULT_EOL_RATIO, FEATURES
from fadeline.workspace import materialise


def compute_summary_metrics(
    readings_df: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return one row with dataset sizes, the best hyperparameters and the model's test metrics.

    Readings without a valid cycle key are also aggregated, so one scan is enough to count them too.
    """
    cycle_stats_df = materialise(
        compute_cycle_statistics(
            readings_df, also=[count("*").alias("rows")], strays=True
        )
    )
    split = split_cycles(
        with_labels(filter_valid_cycle_keys(cycle_stats_df), eol_ratio).drop(
            "reached_eol"
        )
    )
    model, tuning_result = fit_tuned_model(split)
    return metrics(model.evaluate(split.test)).select(
        cycle_stats_df.agg(F.sum("rows")).scalar().alias("reading_rows"),
        lit(split.train_rows + split.test_rows).cast("bigint").alias("cycle_rows"),
        lit(eol_ratio).alias("eol_ratio"),
        lit(len(FEATURES)).cast("bigint").alias("feature_count"),
        split.rows.agg(F.sum(count_nulls_per_row(FEATURES)))
        .scalar()
        .alias("missing_feature_cells"),
        lit(split.train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        lit(model.settings.k).cast("bigint").alias("k"),
        lit(model.settings.weights).alias("weights"),
        lit(model.settings.metric).alias("metric"),
        lit(tuning_result.cv_rmse).alias("cv_rmse"),
        "mae",
        "rmse",
        "r2",
    )
