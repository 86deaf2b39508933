"""Tune and evaluate one model per dataset, for any number of datasets in a single table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fadeline.functions import accuracy
from fadeline.functions.weighting import weighted_mean_vote, vote_columns
from fadeline.models import tuning
from fadeline.models.knn import NeighbourModel
from fadeline.operators.joins import broadcast_if_small
from fadeline.operators.splitting import split_cycles_by_dataset
from fadeline.schema import NUM_FOLDS, CYCLE_KEY, LABEL
from fadeline.workspace import materialise


def tune_and_evaluate_each(cycles: DataFrame, dataset_col: str) -> DataFrame:
    """Return split sizes, best hyperparameters and error metrics per value of ``dataset_col``.

    Datasets are processed as groups within shared joins, so a large one is distributed across
    tasks like any other input. Datasets that are too small to tune are omitted.
    """
    group_cols = [dataset_col]
    split_df = split_cycles_by_dataset(cycles, group_cols).filter(
        f"train_rows + test_rows >= {tuning.MIN_CYCLE_ROWS}"
    )
    train = split_df.filter("fold IS NOT NULL")
    test = split_df.filter("fold IS NULL")

    # Score one grid for all sizes, then filter each dataset to match ``tuning.build_feasible_grid``.
    grid = tuning.build_param_grid([1, *tuning.K_VALUES])
    scores = tuning.compute_fold_scores(
        train, range(1, NUM_FOLDS + 1), grid, [dataset_col, "train_rows"]
    )
    is_feasible = (
        f"if(train_rows > {min(tuning.K_VALUES)}, k > 1 AND k < train_rows, k = 1)"
    )
    best_candidates = broadcast_if_small(
        materialise(
            tuning.select_best_candidates(scores.filter(is_feasible), group_cols)
        )
    )

    summary_cols = ["train_rows", "test_rows", "k", "weights", "metric", "cv_rmse"]
    neighbours = NeighbourModel.fit(train, by=group_cols).neighbours(
        test.join(best_candidates, group_cols),
        keep=[*CYCLE_KEY, LABEL, *summary_cols],
        carry=[LABEL],
        k=max(tuning.K_VALUES),
        metric=col("metric"),
    )
    predictions = neighbours.withColumns(vote_columns(col("weights"))).withColumns(
        {"actual_rul": col(LABEL), "predicted_rul": weighted_mean_vote("k")}
    )
    return predictions.groupBy(dataset_col, *summary_cols).agg(*accuracy.fit_metrics())
