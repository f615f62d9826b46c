"""Column functions for extracting plain text from question HTML and free-text answers."""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

WHITESPACE = r"\p{IsWhite_Space}"

# Markup to strip: comments, script and style elements including their content, and all other tags.
_MARKUP_PATTERN = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>]).*?</\1\s*>|<[a-z/][^>]*+>"
# Nothing after the last '>' can be markup. Consuming that text in one match avoids a rescan from every '<' in it.
_UNCLOSED_TAG_PATTERN = r"(?<rest><[a-z/!][^>]*+\z)"
_OUTER_WHITESPACE_PATTERN = rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z"
_NAMED_ENTITIES = json.dumps(
    {name: chr(code_point) for name, code_point in name2codepoint.items()}
)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as `#233` or `#xE9`. Return null for an invalid code point."""
    decimal = regexp_extract(entity, r"\A#0*([0-9]{1,7})\z", 1)
    hexadecimal = conv(
        regexp_extract(entity, r"\A#[xX]0*(\p{XDigit}{1,6})\z", 1), 16, 10
    )
    code_point = coalesce(hexadecimal, decimal).try_cast("int")
    with_byte_order_mark = unhex(
        concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))
    )
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return when(is_valid, decode(with_byte_order_mark, "UTF-32"))


def decode_entities(text: Column) -> Column:
    """Decode numeric and HTML 4 named entities in a single pass. Other ampersands are left unchanged."""
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_segment(segment: Column, index: Column) -> Column:
        entity = substring_index(segment, ";", 1)
        character = when(
            segment.startswith("#"), _decode_numeric_entity(entity)
        ).otherwise(entity_map[entity])
        decoded = when(
            segment.contains(";"),
            concat(character, substr(segment, length(entity) + 2)),
        )
        return when(index == 0, segment).otherwise(
            coalesce(decoded, concat(lit("&"), segment))
        )

    return array_join(transform(split(text, "&"), decode_segment), "")


def html_to_text(html: Column) -> Column:
    """Convert an HTML fragment to trimmed plain text. Null becomes ''.

    Entities are decoded after tags are stripped, so an escaped `&lt;b&gt;` is preserved as text.
    """
    stripped = regexp_replace(
        coalesce(html, lit("")), f"{_MARKUP_PATTERN}|{_UNCLOSED_TAG_PATTERN}", "${rest}"
    )
    return regexp_replace(decode_entities(stripped), _OUTER_WHITESPACE_PATTERN, "")


def lower_and_trim(text: Column) -> Column:
    """Lowercase and trim text, so that values differing only in case or surrounding spaces compare equal."""
    return lower(trim(text))


def normalise_wording(text: Column) -> Column:
    """Lowercase text and collapse each run of whitespace to a single space."""
    return regexp_replace(lower(text), f"{WHITESPACE}+", " ")


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenise text into lowercase runs of at least `min_length` letters, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}+"), 0)
