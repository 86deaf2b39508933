"""Evaluation queries for the KNN model: accuracy, error analysis and feature importance."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.models import evaluation, feature_selection, studies
from fadeline.models.tuning import fit_tuned_model
from fadeline.queries.common import load_lab_cycles, load_lab_split
from fadeline.queries.modelling import knn_predict_weighted
from fadeline.schema import DEFAULT_EOL_RATIO
from fadeline.sources.tables import LabTables


def prediction_residuals(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Return the tuned model's prediction and residual for each test cycle."""
    split = load_lab_split(spark, data_dir, eol_ratio)
    model, _ = fit_tuned_model(split)
    return evaluation.parity_points(model.evaluate(split.test))


def error_by_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard model's error and bias by remaining-life band."""
    return evaluation.errors_by_life_stage(knn_predict_weighted(spark, data_dir))


def worst_predictions(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """List the standard model's largest errors and their share of the total squared error."""
    return evaluation.largest_errors(knn_predict_weighted(spark, data_dir), count)


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test cycles in a 2D histogram of actual versus predicted remaining life."""
    return evaluation.density_grid(knn_predict_weighted(spark, data_dir))


def prediction_intervals(
    spark: SparkSession, data_dir: str, *, coverage: float = 0.9
) -> DataFrame:
    """Compute prediction intervals calibrated on cross-validation errors."""
    return studies.predictions_with_intervals(load_lab_split(spark, data_dir), coverage)


def eol_ratio_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard model at every end-of-life threshold from 70 to 90 percent."""
    return studies.accuracy_by_eol_ratio(load_lab_split(spark, data_dir))


def unseen_battery_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard model on the holdout batteries, which are excluded from training."""
    holdout_df = LabTables(spark, data_dir).holdout_batteries()
    return studies.accuracy_on_unseen_batteries(
        load_lab_cycles(spark, data_dir), holdout_df
    )


def leave_one_battery_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each battery's prediction error using leave-one-battery-out cross-validation."""
    return studies.accuracy_per_left_out_battery(load_lab_cycles(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for increasing training set sizes."""
    return studies.accuracy_by_training_size(load_lab_split(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by excluding it from the standard model."""
    return feature_selection.ablation(load_lab_split(spark, data_dir))


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the feature whose removal most reduces error, until none clearly does."""
    return feature_selection.backward_elimination(load_lab_split(spark, data_dir))
