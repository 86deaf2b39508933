"""Hyperparameter tuning of k, weights and metric by cross-validation.

Fitting each of 32 candidates on each of 5 folds would take 160 neighbour searches. The nearest
neighbours for the largest k include those for every smaller k, and the weights do not affect the
search, so a single join over all folds and both metrics scores the whole grid.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import cache, partial
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fadeline.errors import InsufficientRowsError
from fadeline.functions import accuracy
from fadeline.functions.weighting import WEIGHTS
from fadeline.models import scoring
from fadeline.models.knn import STANDARD_PARAMS, NeighbourModel, Hyperparameters
from fadeline.neighbours.join import METRICS, ResultReducer
from fadeline.operators.scaling import Scaler, compute_fold_statistics
from fadeline.operators.splitting import Split, replicate_to_training_folds
from fadeline.schema import FEATURES, CYCLE_KEY, LABEL
from fadeline.shipping import register_pickle_by_value
from fadeline.workspace import materialise

register_pickle_by_value(scoring)

# Candidate values for k, the number of neighbours.
K_VALUES = (3, 5, 7, 9, 11, 15, 21, 31)
# One row for testing and two folds of one row each.
MIN_CYCLE_ROWS = 3
CANDIDATE_COLUMNS = ("candidate_id", "k", "weights", "metric")

# Racing search selects a candidate whose RMSE is within this factor of the best candidate's.
_RACE_TOLERANCE_FACTOR = 1.1

ParamGrid = dict[int, Hyperparameters]


def build_param_grid(k_values: Sequence[int] = K_VALUES) -> ParamGrid:
    """Build all combinations, with IDs from 1 ordered by metric, then k, then weights."""
    combinations = enumerate(product(METRICS, sorted(k_values), WEIGHTS), start=1)
    return {
        cid: Hyperparameters(k, weights, metric)
        for cid, (metric, k, weights) in combinations
    }


def build_feasible_grid(train_rows: int) -> ParamGrid:
    """Build the grid for values of k below the training row count, falling back to k = 1."""
    return build_param_grid([k for k in K_VALUES if k < train_rows] or [1])


def fit_fold_models(
    train_df: DataFrame,
    folds: Sequence[int],
    scope: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    settings: Hyperparameters = STANDARD_PARAMS,
) -> NeighbourModel:
    """Fit one model per fold, trained only on the other folds, for out-of-fold prediction."""
    scaler = Scaler.of(
        compute_fold_statistics(train_df, folds, features, scope),
        features,
        [*scope, "fold"],
    )
    return NeighbourModel.scaled_by(
        scaler, replicate_to_training_folds(train_df, folds), settings
    )


def compute_fold_scores(
    train_df: DataFrame,
    folds: Sequence[int],
    grid: ParamGrid,
    scope: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute ``validation_rows`` and ``rmse`` for each candidate and fold.

    The RMSE is null if the other folds have fewer than k rows. ``scope`` lists the grouping
    columns that identify independent datasets.
    """
    return score_grid(
        grid, fit_fold_models(train_df, folds, scope, features), train_df, scope
    )


def compute_mean_scores(scores_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each candidate's ``cv_rmse``: the unweighted mean of its fold RMSEs, null if any is null."""
    all_folds_scored = count("rmse") == count("*")
    return scores_df.groupBy(*scope, *CANDIDATE_COLUMNS).agg(
        when(all_folds_scored, avg("rmse")).alias("cv_rmse")
    )


def rank_candidates(scores_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the result of ``compute_mean_scores`` with a ``cv_rank`` column.

    Ties share the lowest rank, and unscored candidates rank last.
    """
    candidate_scores = collect_list(struct(*CANDIDATE_COLUMNS, "cv_rmse")).alias("grid")
    is_better = f"other < coalesce(cv_rmse - {accuracy.TOLERANCE}, double('infinity'))"
    return (
        compute_mean_scores(scores_df, scope)
        .groupBy(*scope)
        .agg(candidate_scores)
        .select(*scope, col("grid.cv_rmse").alias("others"), inline("grid"))
        .withColumn("cv_rank", expr(f"1L + size(filter(others, other -> {is_better}))"))
        .drop("others")
    )


def select_best_candidates(
    scores_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the candidate with the lowest ``cv_rmse`` per dataset, breaking ties by lowest ID."""
    top_ranked_df = rank_candidates(scores_df, scope).filter(
        "cv_rank = 1 AND cv_rmse IS NOT NULL"
    )
    first_candidate = F.min(struct(*CANDIDATE_COLUMNS, "cv_rmse")).alias("winner")
    best_df = (
        top_ranked_df.groupBy(*scope).agg(first_candidate).filter("winner IS NOT NULL")
    )
    return best_df.select(*scope, "winner.*")


@dataclass(frozen=True)
class TuningResult:
    """The result of a hyperparameter search."""

    settings: Hyperparameters
    cv_rmse: float
    candidate_count: int

    def figures(self) -> dict[str, int | float | str]:
        """Return the result as a flat dictionary for reporting."""
        return {
            **asdict(self.settings),
            "cv_rmse": self.cv_rmse,
            "candidate_count": self.candidate_count,
        }


def run_grid_search(split: Split, features: Sequence[str] = FEATURES) -> TuningResult:
    """Score every candidate on every fold and return the best."""
    grid = _build_validated_grid(split)
    scores_df = compute_fold_scores(split.train, split.folds, grid, features=features)
    return _build_tuning_result(select_best_candidates(scores_df).first(), grid)


def run_racing_search(split: Split) -> TuningResult:
    """Approximate ``run_grid_search`` to within a factor of 1.1 of the best RMSE, usually at lower cost.

    All candidates are scored on the initial folds. RMSE is never negative, so the sum over these
    folds divided by the total fold count is a lower bound on a candidate's score. Promising
    candidates are then scored on the remaining folds, and a candidate is pruned only if 1.1 times
    its bound is at least the best full score. This usually prunes the large values of k. The
    reported score is the exact score over all folds.

    Each fold's training examples are indexed once, and each search scores every candidate that its
    neighbours cover, so a candidate promoted later rarely needs another search.
    """
    grid = _build_validated_grid(split)
    folds = split.folds
    models = fit_fold_models(
        split.train, folds, settings=max(grid.values(), key=astuple)
    )
    initial_folds = folds[: (len(folds) + 1) // 2]
    is_initial_fold = col("fold").isin(*initial_folds)

    @cache
    def get_indexed_models(initial_round: bool) -> NeighbourModel:
        return replace(
            models, examples=models.examples.filter(is_initial_fold == initial_round)
        ).ready_to_serve()

    def score_candidates(candidates: ParamGrid, initial_round: bool) -> DataFrame:
        validation_df = split.train.filter(is_initial_fold == initial_round)
        return materialise(
            score_grid(candidates, get_indexed_models(initial_round), validation_df)
        )

    scores_df, unscored_grid = score_candidates(grid, initial_round=True), grid
    pending_scores = dict(
        compute_mean_scores(scores_df)
        .dropna()
        .select("candidate_id", "cv_rmse")
        .collect()
    )
    fold_fraction = len(initial_folds) / len(folds)
    completed_ids = []
    best = None
    while pending_scores:
        threshold = (
            best.cv_rmse
            if best
            else math.nextafter(min(pending_scores.values()), math.inf)
        )
        promoted_ids = [
            cid
            for cid, mean in pending_scores.items()
            if _RACE_TOLERANCE_FACTOR * fold_fraction * mean < threshold
        ]
        if not promoted_ids:
            break
        completed_ids += promoted_ids
        pending_scores = {
            cid: mean for cid, mean in pending_scores.items() if cid not in promoted_ids
        }
        if batch_grid := _get_shared_search_candidates(unscored_grid, promoted_ids):
            scores_df = scores_df.union(
                score_candidates(batch_grid, initial_round=False)
            )
            unscored_grid = {
                cid: settings
                for cid, settings in unscored_grid.items()
                if cid not in batch_grid
            }
        best = select_best_candidates(
            scores_df.filter(col("candidate_id").isin(completed_ids))
        ).first()
    return _build_tuning_result(best, grid)


def fit_tuned_model(
    split: Split, features: Sequence[str] = FEATURES
) -> tuple[NeighbourModel, TuningResult]:
    """Run a grid search and refit the best candidate on all training rows."""
    tuning_result = run_grid_search(split, features)
    return (
        NeighbourModel.fit(split.train, tuning_result.settings, features),
        tuning_result,
    )


def find_grid_neighbours(
    grid: ParamGrid,
    model: NeighbourModel,
    validation_df: DataFrame,
    carry: Sequence[str] = (LABEL,),
    summary: ResultReducer | None = None,
) -> DataFrame:
    """Find the neighbours of each row for each ``metric``, using the largest k in the grid.

    The ``carry`` columns are included for both the row and its neighbours.
    """
    metrics = sorted({settings.metric for settings in grid.values()})
    return model.neighbours(
        validation_df.withColumn("metric", explode(lit(metrics))),
        keep=[*CYCLE_KEY, *carry, "metric"],
        carry=carry,
        k=max(settings.k for settings in grid.values()),
        metric=col("metric"),
        summary=summary,
    )


def score_grid(
    grid: ParamGrid,
    models: NeighbourModel,
    validation_df: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the same scores as ``compute_fold_scores``, given models from ``fit_fold_models``.

    Errors are pre-aggregated within the neighbour search, which emits only their sums.
    """
    group_cols = [*scope, "fold"]
    candidates = {cid: astuple(settings) for cid, settings in grid.items()}
    error_reducer = ResultReducer(
        partial(
            scoring.error_sums, candidates=candidates, groups=group_cols, label=LABEL
        ),
        StructType(
            [
                *validation_df.select(*group_cols).schema,
                *StructType.fromDDL(scoring.ERROR_SUMS_SCHEMA),
            ]
        ),
    )
    rmse = expr("sqrt(try_divide(sum(_squares), sum(_scored))) AS rmse")
    return (
        find_grid_neighbours(grid, models, validation_df, summary=error_reducer)
        .groupBy(*scope, "candidate_id", "fold", *CANDIDATE_COLUMNS[1:])
        .agg(F.sum("_rows").alias("validation_rows"), rmse)
    )


def _get_shared_search_candidates(
    grid: ParamGrid, candidate_ids: Sequence[int]
) -> ParamGrid:
    """Return all candidates in ``grid`` that a single neighbour search for ``candidate_ids`` can score.

    IDs that are not in ``grid`` are ignored.
    """
    requested = [grid[cid] for cid in candidate_ids if cid in grid]
    metrics = {settings.metric for settings in requested}
    max_k = max((settings.k for settings in requested), default=0)
    return {
        cid: settings
        for cid, settings in grid.items()
        if settings.metric in metrics and settings.k <= max_k
    }


def _build_validated_grid(split: Split) -> ParamGrid:
    if len(split.folds) < 2:
        raise InsufficientRowsError(
            f"tuning needs at least {MIN_CYCLE_ROWS} cycle rows, with training rows in two folds"
        )
    return build_feasible_grid(split.train_rows)


def _build_tuning_result(best_row: Row | None, grid: ParamGrid) -> TuningResult:
    if best_row is None:
        raise InsufficientRowsError("no candidate could be scored on every fold")
    return TuningResult(grid[best_row.candidate_id], best_row.cv_rmse, len(grid))
