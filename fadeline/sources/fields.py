"""Field mapping and type casting for readings, shared by CSV folders and uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
)

from fadeline.functions.csv_text import decimal_number, present_text, whole_number
from fadeline.schema import CSV_HEADER, MEASUREMENT_COLUMNS, READING_COLUMNS

_PARSERS = {
    "cycle_number": whole_number,
    **dict.fromkeys(MEASUREMENT_COLUMNS, decimal_number),
}
_HEADER_NAMES = dict(zip(READING_COLUMNS, CSV_HEADER))


def build_layout_columns(header_names: Column) -> list[Column]:
    """Build expressions for the reading columns' ``positions`` and the header's ``width``."""
    positions = transform(
        lit(list(CSV_HEADER)), lambda name: array_position(header_names, name)
    )
    return [
        positions.cast("array<int>").alias("positions"),
        size(header_names).alias("width"),
    ]


def map_fields_to_columns() -> list[Column]:
    """Map a record's ``fields`` to the columns ``cast_readings`` expects, using its layout."""
    field_exprs = [
        f"try_element_at(fields, positions[{i}]) AS {name}"
        for i, name in enumerate(READING_COLUMNS)
    ]
    return [expr(sql) for sql in ["size(fields) > width AS too_long", *field_exprs]]


def cast_readings(records: DataFrame) -> DataFrame:
    """Cast the seven reading columns from strings and report validation errors in ``problem``.

    ``records`` must include a ``too_long`` flag marking records with more fields than their header.
    ``problem`` is null for valid records. Other columns pass through.
    """
    string_cols = {f"_{name}": present_text(col(name)) for name in READING_COLUMNS}
    double_cols = {
        f"_{name}_cast": col(f"_{name}").try_cast("double") for name in _PARSERS
    }
    parsed_cols = {
        name: parse(col(f"_{name}"), col(f"_{name}_cast"))
        for name, parse in _PARSERS.items()
    }
    error_clauses = ["WHEN too_long THEN 'more fields than the header'"] + [
        f"WHEN {name} IS NULL AND _{name} IS NOT NULL "
        f"THEN 'malformed number in {_HEADER_NAMES[name]}: ' || _{name}"
        for name in _PARSERS
    ]
    typed_df = (
        records.withColumns(string_cols)
        .withColumns(double_cols)
        .withColumns({"battery_id": col("_battery_id"), **parsed_cols})
        .withColumn("problem", expr(f"CASE {' '.join(error_clauses)} END"))
        .drop("too_long", *string_cols, *double_cols)
    )
    # The generator blocks predicate pushdown, which would make each filter re-parse the record.
    return typed_df.select(inline(array(struct("*"))))
