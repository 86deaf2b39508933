"""Helpers for reshaping and creating DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from fadeline.functions.names import quote_identifier


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_columns: Sequence[str] = (),
    partitioned: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_columns``, ``variable_col`` and ``value``.

    Set ``partitioned`` to preserve an existing partitioning by some of ``id_columns``. Spark loses
    track of it after ``unpivot`` and would shuffle the data again.
    """
    quoted = [quote_identifier(column) for column in columns]
    cast_df = df.selectExpr(
        *id_columns, *[f"double({column}) AS {column}" for column in quoted]
    )
    if partitioned:
        structs = [
            struct(
                lit(column).alias(variable_col),
                col(quote_identifier(column)).alias("value"),
            )
            for column in columns
        ]
        return cast_df.select(*id_columns, inline(array(*structs)))
    return cast_df.unpivot(list(id_columns), quoted, variable_col, "value")


def create_single_row_df(spark: SparkSession, **values: int | float | str) -> DataFrame:
    """Create a one-row DataFrame with a bigint, double or string column per keyword."""
    return spark.createDataFrame(pa.Table.from_pylist([values]))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with the DDL ``schema``. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
