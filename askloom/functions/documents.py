"""Column functions for parsing JSON whose schema varies between documents.

The service writes `[]` or `false` for an empty object. Collections are therefore read as
`map<string,string>` or `array<string>` and each member is parsed separately, so a malformed
member does not affect its siblings and the original key order is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    exists,
    flatten,
    from_json,
    greatest,
    json_array_length,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from askloom.functions.loops import ColumnTransform, expand_nodes

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NODE_SCHEMA = "struct<path: string, value: string, is_object: boolean>"
_VISITS_SCHEMA = "array<struct<value: variant, fields: map<string,variant>>>"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ALL_BUT_BRACES = rf'(?:[^{{}}"]++|{_STRING_PATTERN})++'
_ESCAPE_OR_TEXT = r"\\uD[89AB]\w\w\\uD[C-F]\w\w|\\.|[^\\]+"

# Spark reformats negative zero and numbers with a fraction or exponent. A false positive only costs time.
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^-0-9"]++|{_STRING_PATTERN})*+)([-0-9][-+.eE0-9]*+)'
_NUMBER_MARKER = "\ufdd0number:"  # starts with a Unicode noncharacter, which should not occur in real text


def _quote_numbers(text: Column | str, schema: str) -> Column:
    """Re-serialise the fields in `schema` as JSON, with every number preserved verbatim inside a string.

    Numbers are parsed as strings with a marker prefix. The marker is removed after serialisation,
    along with the quotes if the number is inside an array or object that is read as a string.
    """
    marked = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    serialised = to_json(from_json(marked, schema, _STRICT_JSON_OPTIONS))
    return regexp_replace(
        serialised, rf'\\"{_NUMBER_MARKER}([^\\]*+)\\"|{_NUMBER_MARKER}', "$1"
    )


def parse(text: Column | str, schema: str) -> Column:
    """Parse strict JSON. Fields that do not match their declared type become null.

    Numbers read as strings keep their original formatting, unless the schema uses a variant, which preserves types.
    """
    if "variant" not in schema:
        text = col(text) if isinstance(text, str) else text
        text = when(
            text.rlike(_REFORMATTABLE_NUMBER_PATTERN), _quote_numbers(text, schema)
        ).otherwise(text)
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column, with_object: str | None = None) -> Column:
    """Return whether `text` is exactly one valid JSON value, with an object field named `with_object` if given.

    Spark stops parsing after the first value, so the text is wrapped in an object with a sentinel field that is
    only reached if the whole text parses. That wrapper would accept trailing fields, so an array check rejects them.
    """
    wrapped = concat(lit('{"value":'), text, lit(',"end":true}'))
    schema = (
        f"end boolean, value struct<{with_object}: struct<_: boolean>>"
        if with_object
        else "end boolean"
    )

    def is_complete(parsed: Column) -> Column:
        return parsed["end"].isNotNull() & (
            parsed["value"][with_object].isNotNull() if with_object else True
        )

    is_single_value = json_array_length(concat(lit("["), text, lit("]"))).eqNullSafe(1)
    return (
        exists(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), is_complete)
        & is_single_value
    )


def members(map_col: Column) -> Column:
    """Return the entries of a parsed object in document order, deduplicated by key."""
    keys = map_keys(map_col)
    distinct_keys = array_distinct(keys)
    deduplicated = transform(
        distinct_keys, lambda key: struct(key.alias("key"), map_col[key].alias("value"))
    )
    return when(size(distinct_keys) == size(keys), map_entries(map_col)).otherwise(
        deduplicated
    )


def variant_string_or_null(value: Column) -> Column:
    """Return the value of a variant that holds a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def unescape_surrogate_pairs(json_text: Column) -> Column:
    """Unescape emoji and other characters that Spark's JSON writer escapes as surrogate pairs."""

    def unescape_token(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\uD"), character).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(json_text, lit(_ESCAPE_OR_TEXT), 0), unescape_token
        ),
        "",
    )


def nesting_depth(json_text: Column) -> Column:
    """Return the maximum object nesting depth of a JSON string, or 0 for null."""

    def update_depths(depths: Column, brace: Column) -> Column:
        current_depth = depths[0] + when(brace == "{", 1).otherwise(-1)
        return array(current_depth, greatest(current_depth, depths[1]))

    braces = split(regexp_replace(json_text, _ALL_BUT_BRACES, ""), "")
    return zeroifnull(aggregate(braces, lit([0, 0]), update_depths)[1])


def _get_child_nodes(node: Column, keep: ColumnTransform | None) -> Column:
    def build_child(entry: Column, variant: Column) -> Column:
        value = entry["value"]
        is_unquoted = variant_string_or_null(variant).isNull()
        has_escapes = value.startswith("[") & is_unquoted & value.contains("\\uD")
        return struct(
            concat_ws(".", node["path"], entry["key"]).alias("path"),
            when(has_escapes, unescape_surrogate_pairs(value))
            .otherwise(value)
            .alias("value"),
            (value.startswith("{") & is_unquoted).alias("is_object"),
        )

    # Only parsing as a variant distinguishes an object from a string that looks like one. This is rarely needed.
    text = node["value"]
    is_ambiguous = text.contains('":"{') | text.contains('":"[')
    variants = coalesce(
        when(is_ambiguous, map_values(parse(text, "map<string,variant>"))), array()
    )
    children = zip_with(
        map_entries(parse(text, "map<string,string>")), variants, build_child
    )
    return coalesce(F.filter(children, keep) if keep else children, array())


def _collect_leaves(node: Column, keep: ColumnTransform | None) -> Column:
    roots = array(node).cast(f"array<{_NODE_SCHEMA}>")
    depth = nesting_depth(node["value"])
    return expand_nodes(
        roots,
        lambda child: child["is_object"],
        lambda child: _get_child_nodes(child, keep),
        depth,
    )


def flatten_json(
    json_object: Column, root: Column | None = None, keep: ColumnTransform | None = None
) -> Column:
    """Flatten a JSON object of any depth into its leaves, as `path` and `value` pairs in document order.

    `json_object` is a string returned by `parse`. Paths are dot-separated keys, prefixed with `root` if
    given. Arrays are treated as leaves and empty objects are dropped. The `keep` predicate receives each
    node as a struct of `path`, `value` and `is_object`; objects that it rejects are not expanded.
    """
    root_node = struct(
        lit(None) if root is None else root, json_object, lit(True)
    ).cast(_NODE_SCHEMA)
    if root is not None:
        return _collect_leaves(root_node, keep)
    # Flatten each top-level field separately, so that a deeply nested one does not slow down the others.
    return flatten(
        transform(
            _get_child_nodes(root_node, keep),
            lambda child: _collect_leaves(child, keep),
        )
    )


def extract_nested_objects(json_text: Column) -> Column:
    """Return every JSON object at any depth, including inside arrays, as a map from its keys to variants."""

    def expand_node(node: Column) -> Column:
        fields = node["value"].try_cast("map<string,variant>")
        children = coalesce(
            map_values(fields), node["value"].try_cast("array<variant>"), array()
        )
        unvisited = transform(children, lambda value: struct(value, lit(None))).cast(
            _VISITS_SCHEMA
        )
        return concat(array(struct(lit(None), fields)).cast(_VISITS_SCHEMA), unvisited)

    roots = array(struct(try_parse_json(json_text), lit(None))).cast(_VISITS_SCHEMA)
    depth = nesting_depth(translate(json_text, "[]", "{}"))
    visited = expand_nodes(
        roots, lambda node: node["value"].isNotNull(), expand_node, depth
    )
    return F.filter(visited["fields"], lambda fields: fields.isNotNull())
