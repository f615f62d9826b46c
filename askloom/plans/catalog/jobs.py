"""Jobs that process `catalog_pages`, the paginated API responses listing an account's surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.operators import catalog
from askloom.operators.batches import DEFAULT_BATCHES, split_batches
from askloom.operators.definitions import is_readable
from askloom.plans.inputs import read_fetches
from askloom.session import resolve_output_dir
from askloom.sinks.batched import BatchedTable
from askloom.sinks.tables import write_in_background, write_table
from askloom.sources.tables import read_table


def survey_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every survey on every ingested page, with its name, state and dates.

    Writes the result to `catalog`, and pages without a survey list to `unreadable_pages`.
    """
    pages = read_table(spark, data_dir, "catalog_pages")
    base_dir = resolve_output_dir(spark, output_dir, "survey_catalog")
    with write_in_background(
        catalog.unreadable_pages(pages), f"{base_dir}/unreadable_pages"
    ):
        return write_table(catalog.survey_catalog(pages), f"{base_dir}/catalog")


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert one current row per survey, with the times it was first and last listed.

    Merges the pages into `current_catalog` in batches and records them in `merged_pages`. Rerun with
    the same `output_dir` to resume or to merge new pages. Surveys missing from later listings are
    retained.
    """
    base_dir = resolve_output_dir(spark, output_dir, "catalog_upsert")
    merged_pages = BatchedTable(spark, f"{base_dir}/merged_pages", "page_id bigint")
    table = BatchedTable(
        spark,
        f"{base_dir}/current_catalog",
        catalog.OBSERVATION_SCHEMA,
        catalog.merge_sightings,
    )
    new_pages = merged_pages.not_yet_stored(
        read_table(spark, data_dir, "catalog_pages")
    )
    for batch, pages in split_batches(new_pages, "page_id", batches):
        table.add(batch, catalog.sightings(pages))
        merged_pages.add(batch, pages)
    return table.read().drop("page_id", "position")


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of when each survey was renamed, closed or reopened.

    Returns one row per survey and validity period. A period ends when the next begins, and the last is
    open-ended. Reverting to an earlier name starts a new period.
    """
    return catalog.catalog_history(read_table(spark, data_dir, "catalog_pages"))


def stale_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the surveys whose definition must be refetched, with the reason.

    Covers only surveys in the catalog. The `reason` is 'no_definition' if no definition is readable,
    'unknown' if the catalog has no valid modification time, and 'modified' if the survey changed after
    its last readable fetch.
    """
    current = catalog.current_catalog(read_table(spark, data_dir, "catalog_pages"))
    return catalog.stale_definitions(
        current, read_fetches(spark, data_dir).filter(is_readable())
    )


def catalog_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each listing was fully ingested by following its pagination links.

    Returns one row per listing. Its `ending` is 'complete', 'loop', or 'broken' if a link points to no
    readable page. If a page was fetched twice, the later readable copy is used. `unreached` counts
    the readable pages that the links never reach.
    """
    return catalog.summarise_page_chains(read_table(spark, data_dir, "catalog_pages"))
