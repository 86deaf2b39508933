"""Missing-value handling. Null, NaN and infinity all count as a missing sensor reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fadeline.functions.names import quote_identifier


def finite_or_null(col_name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    quoted_col = quote_identifier(col_name)
    # Spark orders NaN above infinity, so one comparison catches both.
    return expr(
        f"CASE WHEN abs({quoted_col}) < double('infinity') THEN {quoted_col} END"
    )


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def count_nulls_per_row(col_names: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(
        " + ".join(f"bigint({quote_identifier(name)} IS NULL)" for name in col_names)
    )
