"""Previews of the intermediate tables between the raw readings and model evaluation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fadeline.models.evaluation import with_residuals
from fadeline.models.tuning import MIN_CYCLE_ROWS, fit_tuned_model
from fadeline.operators.ordering import select_top_n
from fadeline.operators.scaling import Scaler
from fadeline.operators.splitting import Split
from fadeline.schema import CYCLE_COLUMNS, FEATURES, CYCLE_KEY
from fadeline.workspace import materialise

_POSITION = "preview_position"
# Row limits for the cycle, feature and prediction previews.
_CYCLE_ROWS = 25
_FEATURE_ROWS = 10
_PREDICTION_ROWS = 30


def build_derived_previews(split: Split) -> DataFrame:
    """Return the first cycles, features, scaled features and test predictions, one row per cell.

    The scaler and model are fitted on the full split but applied only to the previewed rows.
    """
    cycles_df = materialise(select_top_n(split.rows, CYCLE_KEY, _CYCLE_ROWS, _POSITION))
    features_df = cycles_df.filter(col(_POSITION) <= _FEATURE_ROWS)
    scaled_df = Scaler.fit(split.rows).standardise(features_df)
    previews = [
        _unpivot_preview(
            "cycles",
            cycles_df,
            [name for name in CYCLE_COLUMNS if name != "battery_id"],
        ),
        _unpivot_preview("features", features_df, FEATURES),
        _unpivot_preview(
            "scaled_features", scaled_df, [f"{name}_z" for name in FEATURES]
        ),
    ]
    if split.train_rows + split.test_rows >= MIN_CYCLE_ROWS:
        test_preview_df = split.test.filter(col("shuffle_position") <= _PREDICTION_ROWS)
        model, _ = fit_tuned_model(split)
        predictions_df = model.evaluate(
            test_preview_df.withColumnRenamed("shuffle_position", _POSITION),
            [_POSITION],
        )
        columns = ["actual_rul", "predicted_rul", "residual"]
        previews.append(
            _unpivot_preview("predictions", with_residuals(predictions_df), columns)
        )
    return reduce(DataFrame.union, previews)


def _unpivot_preview(
    preview_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(f"'{column}', double({column})" for column in columns)
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, cell_value)"
    return df.selectExpr(
        f"'{preview_name}' AS preview_name", _POSITION, *CYCLE_KEY, stack_expr
    )
