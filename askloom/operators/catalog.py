"""Build the survey catalog from each account's paginated survey list."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    lag,
    lead,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from askloom.functions.cells import parse_catalog_timestamp
from askloom.functions.documents import is_json, parse
from askloom.operators.graphs import follow_links

CATALOG_COLUMNS = ["SurveyID", "Survey_Name", "IsActive", "Created", "LastModified"]
CURRENT_SCHEMA = (
    "SurveyID string, Survey_Name string, IsActive boolean, Created string, LastModified string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)
OBSERVATION_SCHEMA = f"{CURRENT_SCHEMA}, page_id bigint, position int"

# JSON fields of a survey list entry, in the same order as `CATALOG_COLUMNS`.
_ENTRY_FIELDS = {
    "id": "string",
    "name": "string",
    "isActive": "boolean",
    "creationDate": "string",
    "lastModified": "string",
}


@cache
def _parse_page() -> Column:
    result = parse("body", "result struct<elements: array<string>, nextPage: string>")[
        "result"
    ]
    return when(is_json(col("body")), result)


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages that contain no survey list, with the failure `reason`."""
    body = col("body")
    reason = (
        when(body.isNull(), "no_body")
        .when(is_json(body), "no_survey_list")
        .otherwise("not_json")
    )
    return pages.filter(_parse_page()["elements"].isNull()).withColumn("reason", reason)


def catalog_entries(pages: DataFrame) -> DataFrame:
    """Explode readable pages to one row per entry, with its page id, fetch time and position on the page."""
    exploded = pages.select(
        "page_id",
        "fetched_at",
        posexplode(_parse_page()["elements"]).alias("position", "entry"),
    )
    parsed = exploded.withColumn(
        "entry", parse("entry", ", ".join(map(" ".join, _ENTRY_FIELDS.items())))
    )
    fields = (
        col("entry")[field].alias(name)
        for field, name in zip(_ENTRY_FIELDS, CATALOG_COLUMNS)
    )
    return parsed.select(*fields, "fetched_at", "page_id", "position")


def survey_catalog(pages: DataFrame) -> DataFrame:
    """Return all entries from readable pages, without deduplicating or parsing dates."""
    return catalog_entries(pages).select(CATALOG_COLUMNS)


def sightings(pages: DataFrame) -> DataFrame:
    """Return entries with a non-null id, in the schema that `merge_sightings` expects."""
    entries = catalog_entries(pages).filter(col("SurveyID").isNotNull())
    fetched_at = col("fetched_at")
    return entries.select(
        *CATALOG_COLUMNS,
        fetched_at.alias("first_seen"),
        fetched_at.alias("last_seen"),
        "page_id",
        "position",
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Return each survey's latest entry and earliest `first_seen`. The output can be merged again."""
    latest_entry = F.max(
        struct("last_seen", "page_id", "position", *CATALOG_COLUMNS[1:])
    )
    merged = rows.groupBy("SurveyID").agg(
        F.min("first_seen").alias("first_seen"), latest_entry.alias("newest")
    )
    return merged.select("SurveyID", "first_seen", "newest.*").select(rows.columns)


def current_catalog(pages: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each survey."""
    return merge_sightings(sightings(pages)).drop("page_id", "position")


def _merge_adjacent_runs(runs: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Merge consecutive runs that have the same `state`."""
    window = Window.partitionBy(*partition_keys).orderBy("start")
    state_changed = ~col("state").eqNullSafe(lag("state").over(window))
    numbered = runs.withColumn("run", F.sum(state_changed.cast("int")).over(window))
    return numbered.groupBy(*partition_keys, "run", "state").agg(
        F.min("start").alias("start"), F.sum("sightings").alias("sightings")
    )


def catalog_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each survey's name and active state.

    Entries are pre-aggregated into runs per day, so a frequently listed survey sends only its
    changes, plus one row per day, to the task that numbers its versions.
    """
    entries = (
        catalog_entries(pages)
        .filter(col("SurveyID").isNotNull())
        .select(
            "SurveyID",
            col("fetched_at").cast("date").alias("day"),
            struct("fetched_at", "page_id", "position").alias("start"),
            struct("Survey_Name", "IsActive").alias("state"),
            lit(1).alias("sightings"),
        )
    )
    runs = _merge_adjacent_runs(
        _merge_adjacent_runs(entries, ["SurveyID", "day"]), ["SurveyID"]
    )
    return runs.select(
        "SurveyID",
        col("run").cast("int").alias("version_no"),
        "state.*",
        col("start.fetched_at").alias("valid_from"),
        lead("start.fetched_at")
        .over(Window.partitionBy("SurveyID").orderBy("run"))
        .alias("valid_to"),
        "sightings",
    )


def stale_definitions(catalog: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return surveys in the current catalog whose latest readable definition may be stale."""
    latest_fetches = definitions.groupBy("SurveyID").agg(
        F.max("fetched_at").alias("definition_at")
    )
    modified_at = col("modified_at")
    definition_at = col("definition_at")
    reason = (
        when(definition_at.isNull(), "no_definition")
        .when(modified_at.isNull(), "unknown")
        .when(modified_at > definition_at, "modified")
    )
    surveys = catalog.select(
        "SurveyID", parse_catalog_timestamp(col("LastModified")).alias("modified_at")
    )
    joined = surveys.join(latest_fetches, "SurveyID", "left")
    return joined.select(
        "SurveyID", reason.alias("reason"), modified_at, definition_at
    ).dropna(subset="reason")


def summarise_page_chains(pages: DataFrame) -> DataFrame:
    """Follow each listing's next-page links and return its pagination status with page and entry counts."""
    page = col("page")
    url = col("page_url")
    visited = col("visited")
    summary = struct(
        "page_id",
        size(page["elements"]).alias("entries"),
        page["nextPage"].alias("next_url"),
    )
    page_links = (
        pages.withColumn("page", _parse_page())
        .select(
            "listing_id",
            "page_url",
            when(page["elements"].isNotNull(), summary).alias("page"),
        )
        .groupBy("listing_id", "page_url")
        .agg(F.max("page").alias("page"))
        .select("listing_id", "page_url", "page.entries", "page.next_url")
        .dropna(subset="entries")
    )
    listings = pages.groupBy("listing_id").agg(
        F.min(when(~url.contains("?"), url)).alias("page_url")
    )
    traversal = follow_links(page_links, listings, "listing_id", "page_url", "next_url")
    totals = traversal.groupBy("listing_id").agg(
        count_if(visited).alias("pages"),
        F.sum(when(visited, col("entries"))).alias("entries"),
        count_if(~visited).alias("unreached"),
        bool_or(visited & col("next_url").isNull()).alias("ended"),
        bool_and(when(visited, col("leads_on"))).alias("endless"),
    )
    status = (
        when(col("ended"), "complete").when(col("endless"), "loop").otherwise("broken")
    )
    count_columns = ["pages", "entries", "unreached"]
    report = listings.join(totals, "listing_id", "left").fillna(0, count_columns)
    return report.select("listing_id", status.alias("ending"), *count_columns)
