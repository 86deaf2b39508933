"""Evaluation of the nearest-neighbour model's accuracy and uncertainty under different conditions."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    transform,
)

from fadeline.functions import accuracy, health
from fadeline.functions.weighting import weighted_mean_vote, vote_columns
from fadeline.models.knn import STANDARD_PARAMS, NeighbourModel, Hyperparameters
from fadeline.models.tuning import fit_fold_models
from fadeline.operators.end_of_life import with_eol_cycles
from fadeline.operators.joins import join_group_summary
from fadeline.operators.quantiles import select_order_statistics
from fadeline.operators.reshape import create_small_df
from fadeline.operators.splitting import Split, hold_out_batteries
from fadeline.schema import EOL_PERCENTS, CYCLE_KEY, LABEL
from fadeline.workspace import materialise


def accuracy_by_eol_ratio(
    split: Split,
    percents: Sequence[int] = EOL_PERCENTS,
    settings: Hyperparameters = STANDARD_PARAMS,
) -> DataFrame:
    """Compute test metrics after relabelling at each end-of-life threshold.

    The threshold changes the labels but not the features, so the neighbour search runs once and
    each neighbour carries an array with one label per threshold.
    """
    relabelled_df = materialise(
        with_eol_cycles(split.rows, [percent / 100 for percent in percents])
        .withColumn(
            LABEL,
            transform("eol_cycles", lambda eol_cycle: health.remaining_life(eol_cycle)),
        )
        .drop("eol_cycles")
    )
    model = NeighbourModel.fit(relabelled_df.filter("fold IS NOT NULL"), settings)
    neighbours_df = model.neighbours(
        relabelled_df.filter("fold IS NULL"), [*CYCLE_KEY, LABEL], [LABEL]
    )
    metrics_df = (
        neighbours_df.select(
            "neighbours", posexplode(LABEL).alias("slot", "actual_rul")
        )
        .withColumns(vote_columns(settings.weights, label=f"{LABEL}[slot]"))
        .withColumn("predicted_rul", weighted_mean_vote())
        .groupBy(lit(list(percents))[col("slot")].cast("bigint").alias("ratio_percent"))
        .agg(
            count("*").alias("test_rows"),
            avg("actual_rul").alias("mean_actual_rul"),
            *accuracy.fit_metrics(),
        )
    )
    ratios_df = create_small_df(
        neighbours_df.sparkSession, [(p,) for p in percents], "ratio_percent bigint"
    )
    return ratios_df.join(metrics_df, "ratio_percent", "left").fillna({"test_rows": 0})


def accuracy_on_unseen_batteries(
    cycles_df: DataFrame,
    holdout_batteries_df: DataFrame,
    settings: Hyperparameters = STANDARD_PARAMS,
) -> DataFrame:
    """Return one row of metrics on the held-out batteries for a model trained on all others."""
    split = hold_out_batteries(cycles_df, holdout_batteries_df)
    predictions_df = NeighbourModel.fit(split.train, settings).evaluate(split.test)
    return predictions_df.agg(
        lit(split.train_rows).cast("bigint").alias("train_rows"),
        count("*").alias("test_rows"),
        count_distinct("battery_id").alias("test_batteries"),
        *accuracy.fit_metrics(),
    )


def accuracy_per_left_out_battery(
    cycles_df: DataFrame, settings: Hyperparameters = STANDARD_PARAMS
) -> DataFrame:
    """Compute per-battery error metrics using leave-one-battery-out cross-validation.

    A single join that excludes neighbours from the same battery avoids fitting one model per battery.
    """
    cycles_df = materialise(cycles_df)
    predictions_df = NeighbourModel.fit(cycles_df, settings).evaluate(
        cycles_df, apart="battery_id"
    )
    cycle_count = count("*").alias("cycle_rows")
    return predictions_df.groupBy("battery_id").agg(
        cycle_count, *accuracy.error_metrics()
    )


def accuracy_by_training_size(
    split: Split, settings: Hyperparameters = STANDARD_PARAMS
) -> DataFrame:
    """Compute a learning curve: test metrics for models trained on the first 1, 2, ... folds."""
    fold_counts = explode(lit(list(split.folds)).cast("array<bigint>"))
    train_df = split.train.withColumn("folds_used", fold_counts).filter(
        "fold <= folds_used"
    )
    model = NeighbourModel.fit(train_df, settings, by=["folds_used"])
    predictions_df = model.evaluate(split.test.withColumn("folds_used", fold_counts))
    train_sizes_df = train_df.groupBy("folds_used").agg(count("*").alias("train_rows"))
    return train_sizes_df.join(
        predictions_df.groupBy("folds_used").agg(*accuracy.fit_metrics()), "folds_used"
    )


def predictions_with_intervals(
    split: Split, coverage: float = 0.9, settings: Hyperparameters = STANDARD_PARAMS
) -> DataFrame:
    """Return test predictions with prediction intervals.

    The margin is the ``coverage`` quantile of the absolute cross-validation residuals.
    """
    cv_predictions_df = fit_fold_models(
        split.train, split.folds, settings=settings
    ).evaluate(split.train)
    abs_errors_df = cv_predictions_df.select(F.abs(accuracy.residual()).alias("value"))
    quantile_index = (
        ceil(col("present_count") * lit(Decimal(str(coverage)))).cast("bigint") - 1
    )
    margin_df = select_order_statistics(
        materialise(abs_errors_df), (), array(quantile_index)
    ).selectExpr("picked[0] AS margin")
    predictions_df = NeighbourModel.fit(split.train, settings).evaluate(split.test)
    return join_group_summary(predictions_df, margin_df).selectExpr(
        "*",
        "if(predicted_rul < margin, 0d, predicted_rul - margin) AS lower_rul",
        "predicted_rul + margin AS upper_rul",
    )
