"""Column expressions for parsing export cells as missing values, numbers or timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    quarter,
    regexp_extract,
    split,
    substring,
    when,
)

from askloom.functions.text import WHITESPACE

# Cell values treated as null: the empty string and the common CSV missing-value markers.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_FLOAT_PATTERN = (
    rf"\A{WHITESPACE}*+[+-]?(?:{_DECIMAL}|(?i:infinity|inf|nan)){WHITESPACE}*+\z"
)
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UNIT_SEPARATOR = "\x1f"


@cache
def marker_literals(*markers: str) -> tuple[Column, ...]:
    """Return missing-value markers as literal columns, cached for reuse across query plans."""
    return tuple(map(lit, markers))


def present(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return the cell value, or null if it is a missing-value marker."""
    return when(~cell.isin(*marker_literals(*markers)), cell)


def pack_cells(cells: Column) -> Column:
    """Pack a record's cells to reduce shuffle size, since Spark's per-element overhead exceeds a short cell's text.

    Returns a single-element array holding all cells as one delimited string. If the cells would not
    round-trip unchanged, the first element is null and the original cells follow it.
    """
    joined = concat_ws(_UNIT_SEPARATOR, cells)
    num_cells = array_size(cells)
    # When there is no match, array_contains returns null rather than false if any cell is null.
    has_no_null = array_contains(cells, _UNIT_SEPARATOR).eqNullSafe(False)
    leading_fields = call_function(
        "substring_index", joined, lit(_UNIT_SEPARATOR), num_cells
    )
    can_round_trip = (
        (num_cells > 0) & (leading_fields == joined) & is_valid_utf8(joined)
    )
    fallback = concat(array(lit(None).cast("string")), cells)
    return when(can_round_trip & has_no_null, array(joined)).otherwise(fallback)


def unpack_cells(record: Column) -> Column:
    """Restore the cells of a record packed by `pack_cells`."""
    return coalesce(
        split(get(record, 0), _UNIT_SEPARATOR),
        F.slice(record, 2, array_size(record) - 1),
    )


def _is_number(text: Column, pattern: str) -> Column:
    """Return whether `text` matches a numeric pattern. Most codes are a single digit and skip the regex."""
    return ((octet_length(text) == 1) & text.between("0", "9")) | text.rlike(pattern)


def numeric_or_blank(code: Column) -> Column:
    """Return the code unchanged if it parses as a float, otherwise ''. Nulls are preserved."""
    return when(~_is_number(code, _FLOAT_PATTERN), "").otherwise(code)


def plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double; return null for other text."""
    return when(_is_number(text, _PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def parse_scale_point(text: Column, min_value: int, max_value: int) -> Column:
    """Parse text that exactly matches an integer from `min_value` to `max_value` inclusive; otherwise return null."""
    return when(
        text.isin(*map(str, range(min_value, max_value + 1))), text.try_cast("int")
    )


def export_time(text: Column) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd HH:mm:ss`, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_catalog_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-ddTHH:mm:ssZ`, returning null if invalid."""
    return regexp_extract(text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})Z\z", 1).try_cast(
        "timestamp_ntz"
    )


def format_hour(timestamp: Column) -> Column:
    """Format the hour as '2023-01-31 09', regardless of the session time zone."""
    return substring(timestamp.cast("string"), 1, 13)


def format_month(timestamp: Column) -> Column:
    """Format the month as '2023-01', regardless of the session time zone."""
    return substring(timestamp.cast("string"), 1, 7)


def format_quarter(timestamp: Column) -> Column:
    """Format the quarter as '2023-Q1', regardless of the session time zone."""
    return concat(
        substring(timestamp.cast("string"), 1, 4),
        lit("-Q"),
        quarter(timestamp).cast("string"),
    )
