"""Compare the tuned k-NN model with other regressors on the same train/test split."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, lit

from fadeline.concurrency import run_concurrently
from fadeline.models.evaluation import metrics
from fadeline.models.linear import RidgeModel, SupportVectorModel
from fadeline.models.trees import BoostedTreesModel, ForestModel
from fadeline.models.tuning import fit_tuned_model
from fadeline.operators.joins import join_group_summary
from fadeline.operators.ordering import select_top_n
from fadeline.operators.splitting import Split
from fadeline.schema import CYCLE_KEY, LABEL

_LEARNERS = {
    "knn": lambda split: fit_tuned_model(split)[0],
    "linear": lambda split: RidgeModel.fit(split.train),
    "forest": lambda split: ForestModel.fit(split.train),
    "boosted_trees": lambda split: BoostedTreesModel.fit(split.train),
    "support_vector": lambda split: SupportVectorModel.fit(split.train),
}


def predict_with_all_models(split: Split) -> DataFrame:
    """Return the test predictions of every model and a mean baseline, tagged by ``model_name``."""
    spark = split.rows.sparkSession
    models = run_concurrently(
        spark, *[lambda fit=fit: fit(split) for fit in _LEARNERS.values()]
    )
    predictions = {
        name: model.evaluate(split.test) for name, model in zip(_LEARNERS, models)
    }
    predictions["mean"] = join_group_summary(
        split.test.select(*CYCLE_KEY, col(LABEL).alias("actual_rul")),
        split.train.agg(avg(LABEL).alias("predicted_rul")),
    )
    tagged_dfs = [
        df.select(lit(name).alias("model_name"), "*")
        for name, df in predictions.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def rank_models(predictions: DataFrame) -> DataFrame:
    """Return the test metrics and ``rmse_rank`` of each model."""
    order = [asc_nulls_last("rmse"), "model_name"]
    return select_top_n(
        metrics(predictions, "model_name"), order, len(_LEARNERS) + 1, "rmse_rank"
    )
