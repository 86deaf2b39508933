"""Column expressions that parse CSV text into records, fields and strictly typed numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Tokens treated as null in CSV files of readings.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = chr(0xFEFF)
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM) from ``text``."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def first_record(text: Column) -> Column:
    """Return the first record in a file's contents, or an empty string if there is none."""
    return regexp_extract(strip_byte_order_mark(text), rf"\A(?:\r?\n)*+({_RECORD})", 1)


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping empty lines and keeping quoted newlines."""
    records = regexp_extract_all(strip_byte_order_mark(text), lit(_RECORD), 0)
    return array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the record continues on the next line. Quotes in unquoted fields are literal."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def present_text(field: Column) -> Column:
    """Return the field, or null if it is one of ``MISSING_TOKENS``."""
    return when(~field.isin(*MISSING_TOKENS), field)


def decimal_number(text: Column, cast: Column | None = None) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input.

    A plain cast would also accept ``1.5d``, ``0x1p3`` and ``inf``. Pass a precomputed cast to
    double as ``cast`` to stop Spark from re-evaluating it for each reference.
    """
    number = text.try_cast("double") if cast is None else cast
    return when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL), number)


def whole_number(text: Column, cast: Column | None = None) -> Column:
    """Parse an integral value such as ``12.0`` as a bigint, returning null for any other input."""
    # Casting via decimal keeps all 64 bits but rounds, so compare significant digits to detect it.
    magnitude = F.abs(decimal_number(text, cast))
    rounded = when(magnitude < 1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20, 0)").try_cast("bigint")
    )
    is_exact = _significant_digits(text) == _significant_digits(rounded.cast("string"))
    return when(text.rlike(r"\A\d++\z"), text.try_cast("bigint")).when(
        is_exact, rounded
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.like('"%"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
