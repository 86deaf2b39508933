"""Alternative regressors used as baselines for the k-nearest neighbours model."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.models import comparison
from fadeline.models.linear import RidgeModel, SupportVectorModel
from fadeline.models.trees import BoostedTreesModel, ForestModel
from fadeline.queries.common import load_lab_split
from fadeline.sources.versions import save_table
from fadeline.workspace import new_scratch_path


def linear_rul(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit ridge regression, save the model and coefficients, and return test set predictions."""
    output = output or new_scratch_path(spark, "regressor")
    split = load_lab_split(spark, data_dir)
    model = RidgeModel.fit(split.train)
    model.save(f"{output}/model")
    save_table(model.terms(), f"{output}/coefficients")
    return model.evaluate(split.test)


def forest_rul(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a random forest, and return its test set predictions."""
    return _fit_save_evaluate(ForestModel, spark, data_dir, output)


def boosted_trees_rul(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a gradient-boosted trees model, and return its test set predictions."""
    return _fit_save_evaluate(BoostedTreesModel, spark, data_dir, output)


def support_vector_rul(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a support vector regressor, and return its test set predictions."""
    return _fit_save_evaluate(SupportVectorModel, spark, data_dir, output)


def regressor_comparison(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rank all models and a constant baseline on the same test set, and save the predictions."""
    predictions = comparison.predict_with_all_models(load_lab_split(spark, data_dir))
    output = output or new_scratch_path(spark, "comparison")
    return comparison.rank_models(save_table(predictions, f"{output}/predictions"))


def _fit_save_evaluate(
    kind: type[ForestModel | BoostedTreesModel | SupportVectorModel],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    split = load_lab_split(spark, data_dir)
    model = kind.fit(split.train)
    model.save(f"{output or new_scratch_path(spark, 'regressor')}/model")
    return model.evaluate(split.test)
