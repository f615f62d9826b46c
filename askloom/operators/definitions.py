"""Validate, parse and version questionnaire definitions.

A definitions table stores the JSON text in `body`. Its other columns, usually just `SurveyID`,
form the definition's key and are passed through every operator, so the same code handles one
definition per survey or multiple versions of each.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, when
from pyspark.sql.types import StructType

from askloom.functions.documents import is_json, members, parse
from askloom.operators.scaling import spread, with_position

# Versions are ordered by fetch time. On a tie the initial load, which has no fetch id, comes first.
VERSION_ORDER = ["fetched_at", "fetch_id"]

_SECTIONS = {
    "Questions": "map<string,string>",
    "Blocks": "map<string,string>",
    "SurveyFlow": "struct<Flow: array<string>>",
}


@cache
def _parse_result(schema: str) -> Column:
    return parse("body", f"result struct<{schema}>")["result"]


@cache
def is_readable() -> Column:
    """Check whether `body` is valid JSON with a `result` object."""
    return is_json(col("body"), with_object="result")


def questions_json() -> Column:
    """Return a definition's questions as one JSON object."""
    return _parse_result("Questions: string")["Questions"]


def with_parsed_sections(definitions: DataFrame, *sections: str) -> DataFrame:
    """Replace `body` with a struct of the given sections (all by default), so the JSON is parsed only once."""
    return definitions.withColumn(
        "body", _parse_sections(definitions, *(sections or _SECTIONS))
    )


def _parse_sections(definitions: DataFrame, *sections: str) -> Column:
    if isinstance(definitions.schema["body"].dataType, StructType):
        return col("body")
    return _parse_result(", ".join(f"{name}: {_SECTIONS[name]}" for name in sections))


def question_map(definitions: DataFrame) -> Column:
    """Return a map from question id to question JSON."""
    return _parse_sections(definitions, "Questions")["Questions"]


def block_map(definitions: DataFrame) -> Column:
    """Return a map from block key to block JSON."""
    return _parse_sections(definitions, "Blocks")["Blocks"]


def flow_list(definitions: DataFrame) -> Column:
    """Return the top-level flow elements as an array of JSON strings."""
    return _parse_sections(definitions, "SurveyFlow")["SurveyFlow"]["Flow"]


def carried(df: DataFrame, *excluded: str) -> list[str]:
    """Return the pass-through columns: all except `body` and those in `excluded`."""
    return [name for name in df.columns if name not in ("body", *excluded)]


def filter_readable_definitions(fetches: DataFrame, *version_columns: str) -> DataFrame:
    """Filter fetches to readable definitions, keyed by `SurveyID` and any `version_columns`."""
    return spread(fetches.select("SurveyID", *version_columns, "body")).filter(
        is_readable()
    )


def parse_readable_sections(fetches: DataFrame, *sections: str) -> DataFrame:
    """Like `parsed_once` of `readable_definitions`, but an unreadable definition stays, without sections.

    That suits jobs which only list a section's members: with no filter to push into the scan, checking the
    JSON is shared by all cores as parsing it is.
    """
    parsed_body = when(is_readable(), _parse_sections(fetches, *sections)).alias("body")
    return spread(fetches).select("SurveyID", parsed_body)


def unreadable_definitions(fetches: DataFrame) -> DataFrame:
    """Return fetches that contain no definition, with the failure `reason`."""
    body = col("body")
    reason = (
        when(body.isNull(), "no_body")
        .when(is_json(body), "no_result")
        .otherwise("not_json")
    )
    return fetches.filter(~is_readable()).withColumn("reason", reason)


def definition_sections(definitions: DataFrame) -> DataFrame:
    """Return one row per definition with its `Questions`, `Blocks` and `Flow` as JSON."""
    keys = carried(definitions)
    result = _parse_result(
        "Questions: string, Blocks: string, SurveyFlow: struct<Flow: string>"
    ).alias("result")
    parsed = definitions.select(*keys, result)
    return parsed.select(
        *keys, "result.Questions", "result.Blocks", "result.SurveyFlow.Flow"
    )


def explode_section(definitions: DataFrame, section: Column) -> DataFrame:
    """Explode a definition's `question_map` or `block_map` to one row per `key` and JSON `value`."""
    keys = carried(definitions)
    return definitions.select(*keys, section.alias("section")).select(
        *keys, inline(members(col("section")))
    )


def union_fetches(initial: DataFrame, refetches: DataFrame) -> DataFrame:
    """Union the initial load with the refetches."""
    return refetches.unionByName(initial, allowMissingColumns=True)


def get_latest_definitions(fetches: DataFrame) -> DataFrame:
    """Return the latest readable definition for each survey, with its `fetched_at` and `fetch_id`."""
    versions = filter_readable_definitions(fetches, *VERSION_ORDER)
    latest = versions.groupBy("SurveyID").agg(
        F.max(struct(*VERSION_ORDER, "body")).alias("latest")
    )
    return latest.select("SurveyID", "latest.*")


def definition_versions(fetches: DataFrame) -> DataFrame:
    """Deduplicate readable versions and add a 1-based `version_no` and the survey's count of `versions`."""
    deduplicated = filter_readable_definitions(fetches, *VERSION_ORDER).dropDuplicates(
        ["SurveyID", *VERSION_ORDER]
    )
    numbered = with_position(
        deduplicated, ["SurveyID"], col("fetched_at").cast("date"), VERSION_ORDER
    )
    return numbered.select(
        "SurveyID",
        col("position").cast("int").alias("version_no"),
        col("positions").cast("int").alias("versions"),
        "fetched_at",
        "body",
    )
