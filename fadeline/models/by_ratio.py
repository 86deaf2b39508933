"""Tune and evaluate the k-NN model at multiple end-of-life (EOL) ratios at once.

A ratio changes the labels but not the features, so all ratios share the neighbour search. Labels
are derived from each battery's EOL cycle, stored as a step function over the sorted ratios. The
steps are looked up after the search, and are only carried through it if too large to broadcast.
"""

from dataclasses import astuple, dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from fadeline.models import stepped, tuning
from fadeline.models.evaluation import metrics, with_residuals
from fadeline.models.knn import NeighbourModel
from fadeline.operators import joins
from fadeline.operators.balancing import join_lookup_table
from fadeline.operators.ratios import Ratios
from fadeline.operators.reshape import create_small_df
from fadeline.operators.splitting import Split
from fadeline.schema import CYCLE_KEY, LABEL
from fadeline.shipping import register_pickle_by_value
from fadeline.workspace import materialise

register_pickle_by_value(stepped)

_NUM_TOP_CANDIDATES = 12
_HYPERPARAMETER_COLUMNS = ("k", "weights", "metric")


@dataclass(frozen=True)
class RatioRuns:
    """Results per ``ratio``: best-model metrics (``figures``), top candidates and test predictions."""

    figures: DataFrame
    leaderboard: DataFrame
    predictions: DataFrame


def run_at_ratios(split: Split, ratios: Ratios) -> RatioRuns:
    """Relabel, tune, refit and test at each ratio. Results are empty with too few rows to tune."""
    cycles, steps, carry = _with_eol_steps(split.rows, ratios)
    train = cycles.filter("fold IS NOT NULL")
    test = cycles.filter("fold IS NULL")

    def build_predictor(grid: tuning.ParamGrid) -> stepped.SlotPredictor:
        return stepped.SlotPredictor(
            {n: astuple(params) for n, params in grid.items()}, ratios.count, steps
        )

    grid = tuning.build_feasible_grid(split.train_rows)
    neighbours = tuning.find_grid_neighbours(
        grid, tuning.fit_fold_models(train, split.folds), train, carry
    )
    scores = materialise(
        _fold_scores(
            neighbours.mapInArrow(build_predictor(grid).errors, stepped.ERRORS_SCHEMA),
            grid,
        )
    )
    best_candidates = materialise(
        tuning.select_best_candidates(scores, ["slot"]).join(ratios.table, "slot")
    )

    best_grid = {
        n: grid[n]
        for (n,) in best_candidates.select("candidate_id").distinct().collect()
    } or grid
    neighbours = tuning.find_grid_neighbours(
        best_grid, NeighbourModel.fit(train), test, carry
    )
    neighbours = neighbours.withColumn("fold", lit(0))
    all_predictions = neighbours.mapInArrow(
        build_predictor(best_grid).predictions, stepped.PREDICTIONS_SCHEMA
    )
    best_predictions = join_lookup_table(
        all_predictions, best_candidates, ["slot", "candidate_id"], xxhash64(*CYCLE_KEY)
    )
    predictions = materialise(
        best_predictions.select("ratio", *CYCLE_KEY, "actual_rul", "predicted_rul")
    )
    summary = best_candidates.join(metrics(predictions, "ratio"), "ratio").selectExpr(
        *("ratio", f"{split.train_rows}L AS train_rows", "test_rows"),
        *(*_HYPERPARAMETER_COLUMNS, "cv_rmse", "mae", "rmse", "r2"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("slot").orderBy("cv_rank", "candidate_id")
    )
    ranked = tuning.rank_candidates(scores, ["slot"]).withColumn("place", row_number)
    top_candidates = ranked.filter(col("place") <= _NUM_TOP_CANDIDATES).join(
        ratios.table, "slot"
    )
    leaderboard = top_candidates.select(
        "ratio", *_HYPERPARAMETER_COLUMNS, "cv_rank", "cv_rmse"
    )
    return RatioRuns(materialise(summary), leaderboard, with_residuals(predictions))


def _with_eol_steps(
    cycles: DataFrame, ratios: Ratios
) -> tuple[DataFrame, Broadcast | str, list[str]]:
    """Return the cycles, the source of their EOL steps and the neighbour columns to carry.

    The source, read by ``stepped.SlotPredictor``, is a broadcast variable or a column name.
    """
    sorted_steps = "sort_array(collect_list(array(high, cycle_number)))"
    encoded_steps = expr(
        f"concat_ws(' ', cast(flatten({sorted_steps}) AS array<string>)) AS {LABEL}"
    )
    steps = materialise(ratios.steps(cycles).groupBy("battery_id").agg(encoded_steps))
    if joins.estimate_table_bytes(steps) <= joins.BROADCAST_BYTES:
        broadcast_steps = cycles.sparkSession.sparkContext.broadcast(
            steps.toArrow().combine_chunks()
        )
        return cycles, broadcast_steps, list(CYCLE_KEY)
    joined = join_lookup_table(
        cycles.drop(LABEL), steps, ["battery_id"], xxhash64("cycle_number")
    )
    return materialise(joined), LABEL, [*CYCLE_KEY, LABEL]


def _fold_scores(errors: DataFrame, grid: tuning.ParamGrid) -> DataFrame:
    candidate_rows = [
        (candidate_id, *astuple(params)) for candidate_id, params in grid.items()
    ]
    schema = "candidate_id bigint, k bigint, weights string, metric string"
    candidates = create_small_df(errors.sparkSession, candidate_rows, schema)
    rmse = expr("sqrt(try_divide(sum(squares), sum(scored))) AS rmse")
    scores = errors.groupBy("slot", "candidate_id", "fold").agg(rmse)
    return scores.join(broadcast(candidates), "candidate_id")
