"""Column functions for parsing the header records of an export."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    sequence,
    size,
    transform,
    when,
)

from askloom.functions.documents import is_json, parse, variant_string_or_null

# The two spellings of the response id column. Output uses the first.
ID_COLUMN = "ResponseID"
OTHER_ID_COLUMN = "ResponseId"

# Record 0 of an export holds the column names, record 1 the question text and record 2 the import ids.
NAME_RECORD = 0
IMPORT_RECORD = 2
FIRST_RESPONSE = 3

# Fast path: nearly every import id cell has this format, and a regex match is far cheaper than parsing JSON.
_IMPORT_ID_CELL_PATTERN = r"""\A\{['"]ImportId['"]: ?['"]([\w#-]+)['"]\}\z"""


def column_names(cells: Column) -> Column:
    """Return unique column names for a name record: a second `Q1` becomes `Q1.1`, a third `Q1.2`."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        max_suffix = size(F.filter(acc, lambda existing: existing.startswith(name)))
        suffixed = transform(
            sequence(lit(1), max_suffix), lambda n: concat_ws(".", name, n)
        )
        first_unused = get(array_except(suffixed, acc), 0)
        return concat(
            acc, array(when(array_contains(acc, name), first_unused).otherwise(name))
        )

    names = transform(
        cells,
        lambda cell: when(cell == OTHER_ID_COLUMN, ID_COLUMN).otherwise(
            coalesce(cell, lit(""))
        ),
    )
    unique_names = aggregate(names, array().cast("array<string>"), append_unique_name)
    return when(size(array_distinct(names)) == size(cells), names).otherwise(
        unique_names
    )


@cache
def record_names() -> Column:
    """Return `column_names` of `cells` for the name record, and null for others unless `otherwise` is chained."""
    return when(col("record_no") == NAME_RECORD, column_names(col("cells")))


def import_id(cell: Column) -> Column:
    """Extract the `ImportId` string from a header cell of single- or double-quoted JSON, or null if there is none."""
    text = replace(cell, lit("'"), lit('"'))
    parsed = when(
        is_json(text),
        variant_string_or_null(parse(text, "ImportId variant")["ImportId"]),
    )
    return coalesce(
        get(regexp_extract_all(cell, lit(_IMPORT_ID_CELL_PATTERN), 1), 0), parsed
    )


def position_of(names: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of `name` in an array, or null if it is missing."""
    return (nullif(array_position(names, name), lit(0)) - 1).cast("int")
