"""Modelling queries: train/test split, k-NN joins, predictions and hyperparameter search."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from fadeline.models import tuning
from fadeline.models.by_ratio import run_at_ratios
from fadeline.models.knn import (
    STANDARD_PARAMS,
    UNTUNED_PARAMS,
    NeighbourModel,
    Hyperparameters,
)
from fadeline.neighbours.join import CELL_ROWS
from fadeline.operators.balancing import join_lookup_table
from fadeline.operators.cycles import filter_valid_cycle_keys
from fadeline.operators.ratios import Ratios
from fadeline.operators.requests import compute_request_statuses
from fadeline.operators.reshape import create_single_row_df, create_small_df
from fadeline.operators.scaling import (
    STATISTIC_COLUMNS,
    compute_feature_statistics,
    compute_fold_statistics,
)
from fadeline.operators.splitting import assign_battery_folds, split_cycles
from fadeline.plans.previews import build_derived_previews
from fadeline.queries.common import (
    load_lab_cycles,
    load_lab_readings,
    load_lab_split,
    save_tables,
)
from fadeline.schema import (
    DEFAULT_EOL_RATIO,
    FEATURES,
    NUM_FOLDS,
    CYCLE_KEY,
    SEED,
    TEST_FRACTION,
)
from fadeline.sources.tables import LabTables
from fadeline.workspace import materialise, new_scratch_path


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Split cycles into train and test sets with a seeded shuffle and assign training folds."""
    keys = (
        filter_valid_cycle_keys(load_lab_readings(spark, data_dir))
        .select(*CYCLE_KEY)
        .distinct()
    )
    return split_cycles(keys, seed, test_share, folds).rows


def fold_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics per held-out fold; fold 0 uses all training rows."""
    split = load_lab_split(spark, data_dir)
    statistics = compute_fold_statistics(split.train, [0, *split.folds])
    return statistics.selectExpr("fold AS held_out_fold", "feature", *STATISTIC_COLUMNS)


def approx_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-set imputation and scaling statistics in one pass with approximate medians."""
    return compute_feature_statistics(
        load_lab_split(spark, data_dir).train, approximate=True
    )


def knn_join_euclidean(spark: SparkSession, data_dir: str, *, k: int = 31) -> DataFrame:
    """Find the exact ``k`` nearest training cycles for each test cycle by Euclidean distance."""
    return _find_neighbour_pairs(spark, data_dir, k=k, metric="euclidean")


def knn_join_manhattan(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find the exact ``k`` nearest training cycles for each test cycle by Manhattan distance."""
    return _find_neighbour_pairs(spark, data_dir, k=k, metric="manhattan")


def approx_knn_join(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 31,
    stretch: float = 1.5,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find approximate Euclidean neighbours within ``stretch`` times the exact distances.

    Which exact neighbours are missed depends on ``cell_rows``, the maximum training rows per cell.
    """
    search_options = {
        "k": k,
        "metric": "euclidean",
        "stretch": stretch,
        "cell_rows": cell_rows,
    }
    return _find_neighbour_pairs(spark, data_dir, **search_options)


def knn_predict_uniform(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Predict each test cycle's RUL as the unweighted mean of its five nearest training cycles."""
    split = load_lab_split(spark, data_dir, eol_ratio)
    return NeighbourModel.fit(split.train, UNTUNED_PARAMS).evaluate(split.test)


def knn_predict_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = STANDARD_PARAMS.k,
    weights: str = STANDARD_PARAMS.weights,
    metric: str = STANDARD_PARAMS.metric,
    features: list[str] | None = None,
    eol_ratio: float = DEFAULT_EOL_RATIO,
) -> DataFrame:
    """Predict test-set RUL with the standard model, or with custom hyperparameters and features."""
    params = Hyperparameters(k, weights, metric)
    split = load_lab_split(spark, data_dir, eol_ratio)
    return NeighbourModel.fit(split.train, params, features or FEATURES).evaluate(
        split.test
    )


def approx_knn_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    stretch: float = 2.0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Predict RUL from approximate neighbours within ``stretch`` times the exact distances.

    Which exact neighbours are missed depends on ``cell_rows``, the maximum training rows per cell.
    """
    split = load_lab_split(spark, data_dir)
    model = NeighbourModel.fit(split.train)
    return model.evaluate(split.test, stretch=stretch, cell_rows=cell_rows)


def grid_search_fold_scores(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Score every combination of k, weights and metric on every fold."""
    split = load_lab_split(spark, data_dir, eol_ratio)
    return tuning.compute_fold_scores(
        split.train, split.folds, tuning.build_feasible_grid(split.train_rows)
    )


def cv_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    count: int = 12,
) -> DataFrame:
    """Return the top ``count`` hyperparameter combinations by cross-validated RMSE."""
    split = load_lab_split(spark, data_dir, eol_ratio)
    scores = tuning.compute_fold_scores(
        split.train, split.folds, tuning.build_feasible_grid(split.train_rows)
    )
    top_candidates = (
        tuning.rank_candidates(scores).orderBy("cv_rank", "candidate_id").limit(count)
    )
    mean_score = (-col("cv_rmse")).alias("mean_score")
    return top_candidates.select(
        "k", "weights", "metric", mean_score, "cv_rank", "cv_rmse"
    )


def battery_fold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search with folds grouped by battery to estimate the error on unseen batteries."""
    split = assign_battery_folds(load_lab_cycles(spark, data_dir))
    grid = tuning.build_param_grid()
    scores = tuning.compute_mean_scores(
        tuning.compute_fold_scores(split.train, split.folds, grid)
    )
    param_rows = [astuple(params) for params in grid.values()]
    candidates = create_small_df(
        spark, param_rows, "k bigint, weights string, metric string"
    )
    return candidates.join(scores.drop("candidate_id"), candidates.columns, "left")


def approx_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select hyperparameters within 10 percent of the best, pruning provably worse candidates."""
    split = load_lab_split(spark, data_dir)
    return create_single_row_df(
        spark, **tuning.run_racing_search(split).figures(), train_rows=split.train_rows
    )


def requested_model_runs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Tune and evaluate a model per requested EOL ratio; save the leaderboard and predictions."""
    split = load_lab_split(spark, data_dir)
    requests = materialise(
        compute_request_statuses(LabTables(spark, data_dir).view_requests(), split.rows)
    )
    requests = requests.withColumn("ratio", expr("if(status = 'ok', ratio, NULL)"))
    runs = run_at_ratios(split, Ratios.of(requests.dropna()))
    tables = {"leaderboard": runs.leaderboard, "predictions": runs.predictions}
    save_tables(spark, tables, output or new_scratch_path(spark, "model-runs"))
    results = join_lookup_table(
        requests, runs.figures, ["ratio"], xxhash64("request_id"), "left"
    )
    return results.drop("ratio")


def derived_table_previews(
    spark: SparkSession, data_dir: str, *, eol_ratio: float = DEFAULT_EOL_RATIO
) -> DataFrame:
    """Preview the first rows of the cycle, feature, scaled feature and prediction tables."""
    return build_derived_previews(load_lab_split(spark, data_dir, eol_ratio))


def _find_neighbour_pairs(
    spark: SparkSession, data_dir: str, **search: str | float
) -> DataFrame:
    split = load_lab_split(spark, data_dir)
    return NeighbourModel.fit(split.train).neighbour_pairs(split.test, **search)
