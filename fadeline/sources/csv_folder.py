"""Load readings from CSV files with differing column layouts.

Spark maps CSV columns by position and assumes one layout per read, so an initial scan of the raw
lines finds each file's header (its first non-empty record). The lines are then joined to these
layouts, which keeps files of any size splittable across tasks. Only files with a line break inside
a quoted field must be read unsplit. Callers that can retry may skip the initial scan by passing a
``SinglePassAttempt``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)

from fadeline.errors import BadInputError, MissingColumnsError
from fadeline.functions.csv_text import ends_inside_quotes, split_fields
from fadeline.operators.joins import broadcast_if_small
from fadeline.operators.reshape import create_small_df
from fadeline.schema import CSV_HEADER, READING_COLUMNS
from fadeline.sources.fields import (
    map_fields_to_columns,
    build_layout_columns,
    cast_readings,
)
from fadeline.sources.files import Location
from fadeline.sources.handoff import CSV_DIALECT
from fadeline.workspace import materialise

# Limits for reading headers on the driver: maximum file count and leading bytes read per file.
FEW_FILES = 10_000
_HEAD_BYTES = 8192


class SinglePassAttempt:
    """An optimistic single-pass read that infers each file's layout from its first line.

    Assumes there are no multiline records or repeated headers. A multiline record fails the read.
    Call ``confirm`` after all rows have been read to check for repeated headers.
    """

    def __init__(self):
        self.files = 0
        self._seen = Observation()

    def first_lines(self, text: DataFrame) -> DataFrame | None:
        """Return each input file's first line, or None if there are too many or all are empty."""
        spark = text.sparkSession
        paths = text.inputFiles()
        if len(paths) > FEW_FILES:
            return None

        def read_header_row(path: str) -> tuple[str | None, str, bool]:
            file = Location(spark, unquote(path))
            return file.first_line(_HEAD_BYTES), file.uri(), True

        with ThreadPoolExecutor() as pool:
            rows = [
                row for row in pool.map(read_header_row, paths) if row[0] is not None
            ]
        self.files = len(rows)
        schema = "value string, file string, in_first_block boolean"
        return (
            _require_complete_lines(create_small_df(spark, rows, schema))
            if rows
            else None
        )

    def watched(self, lines: DataFrame) -> DataFrame:
        """Add a multiline record check and observe how many lines match their file's ``header``."""
        header_count = expr("count_if(value = header) AS headers")
        return _require_complete_lines(lines).observe(self._seen, header_count)

    def confirm(self) -> None:
        """Raise if the observed header count differs from the number of files."""
        if self.files and self._seen.get["headers"] != self.files:
            raise BadInputError("a header is repeated among the records")


def read_csv_readings(
    spark: SparkSession, path: str, attempt: SinglePassAttempt | None = None
) -> DataFrame:
    """Read typed readings from all CSV files at ``path``, resolving columns by name.

    Missing required columns or a repeated header raise immediately; a single-pass read defers the
    latter check to ``attempt.confirm``. A malformed record raises when the rows are evaluated,
    reporting the file and the value.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).filter("value != ''")
    lines = lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start = 0 AS in_first_block",
    )
    header_lines = attempt.first_lines(lines) if attempt else None
    layouts = materialise(
        _infer_file_layouts(lines if header_lines is None else header_lines)
    )
    _validate_layouts(layouts)
    multiline_dfs = _read_multiline_files(layouts.filter("multi_line"))
    single_line_df = _parse_single_line_records(
        lines, layouts.filter("NOT multi_line"), attempt
    )
    records = reduce(DataFrame.union, multiline_dfs, single_line_df)
    error_expr = raise_error(concat_ws(": ", "file", "problem"))
    validated_df = cast_readings(records).filter(
        when(isnull("problem"), True).otherwise(error_expr)
    )
    return validated_df.select(*READING_COLUMNS)


def _infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header, header count (``copies``), column names and multiline flag."""
    # The cheap substring check short-circuits the slower regex for nearly all lines.
    header_condition = f"contains(value, '_') AND value RLIKE '{'|'.join(CSV_HEADER)}'"
    grouped_lines = lines.withColumn("number", monotonically_increasing_id()).groupBy(
        "file", expr(f"if({header_condition}, value, '')").alias("header")
    )
    header_stats = grouped_lines.agg(
        expr("min(if(in_first_block, number, NULL))").alias("number"),
        count("*").alias("copies"),
        F.max(ends_inside_quotes(col("value"))).alias("multi_line"),
    )
    first_line_aggs = [
        min_by(name, "number").alias(name) for name in ("header", "copies")
    ]
    layouts = header_stats.groupBy("file").agg(
        *first_line_aggs, F.max("multi_line").alias("multi_line")
    )
    return layouts.withColumn("names", split_fields(coalesce("header", lit(""))))


def _validate_layouts(layouts: DataFrame) -> None:
    validation_df = layouts.withColumn(
        "missing", array_except(lit(list(CSV_HEADER)), "names")
    )
    if (
        invalid_layout := validation_df.filter("size(missing) > 0 OR copies > 1")
        .orderBy("file")
        .first()
    ):
        if invalid_layout.missing:
            raise MissingColumnsError(
                unquote(invalid_layout.file), invalid_layout.missing
            )
        raise BadInputError(
            f"{unquote(invalid_layout.file)}: the header is repeated among the records"
        )


def _require_complete_lines(lines: DataFrame) -> DataFrame:
    error_expr = raise_error(concat("file", lit(" has to be read in one piece")))
    return lines.filter(
        when(ends_inside_quotes(col("value")), error_expr).otherwise(True)
    )


def _parse_single_line_records(
    lines: DataFrame, layouts: DataFrame, attempt: SinglePassAttempt | None
) -> DataFrame:
    layouts = broadcast_if_small(
        layouts.select("file", "header", *build_layout_columns(col("names")))
    )
    lines = lines.join(layouts, "file")
    if attempt and attempt.files:
        lines = attempt.watched(lines)
    records = lines.filter("value != header").withColumn(
        "fields", split_fields(col("value"))
    )
    return records.select("file", *map_fields_to_columns())


def _read_multiline_files(layouts: DataFrame) -> Iterator[DataFrame]:
    """Read multiline CSV files, yielding one DataFrame per distinct layout.

    Spark's multiline reader takes a list of paths, so only these paths are collected to the driver.
    """
    paths_by_layout = defaultdict(list)
    for file, names in layouts.select("file", "names").collect():
        paths_by_layout[tuple(names)].append(
            re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file))
        )
    for names, paths in paths_by_layout.items():
        # The corrupt record column holds the raw text of records with too few or too many fields.
        schema = ", ".join(
            [*(f"field{i} string" for i in range(len(names))), "uneven string"]
        )
        reader = layouts.sparkSession.read.options(
            **CSV_DIALECT, multiLine=True, header=True
        )
        yield reader.csv(paths, schema, columnNameOfCorruptRecord="uneven").select(
            col("_metadata.file_path").alias("file"),
            (array_size(split_fields(col("uneven"))) > len(names)).alias("too_long"),
            *(f"field{names.index(name)}" for name in CSV_HEADER),
        )
