"""Full load of an account in one job: catalog, codebook and long-format responses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json

from askloom.operators import catalog, codebooks, pulls
from askloom.operators.batches import compute_survey_boundaries, survey_range_filters
from askloom.operators.census import collect_export_stats
from askloom.operators.definitions import (
    filter_readable_definitions,
    unreadable_definitions,
)
from askloom.operators.exports import (
    MAX_LARGE_SURVEYS,
    Exports,
    open_exports,
    unusable_exports,
)
from askloom.operators.responses import LONG_SCHEMA, column_map_join
from askloom.session import meanwhile, resolve_output_dir
from askloom.sinks.batched import BatchedTable
from askloom.sources.archives import ARCHIVE_KEYS
from askloom.sources.tables import has_table, read_table


class AccountTables:
    """Output tables of one refresh. Use `responses.read(survey_id=...)` to read a single survey."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.catalog = BatchedTable(spark, f"{job_dir}/catalog", catalog.CURRENT_SCHEMA)
        self.codebook = BatchedTable(
            spark, f"{job_dir}/codebook", codebooks.CODEBOOK_SCHEMA
        )
        self.responses = BatchedTable(
            spark, f"{job_dir}/responses", LONG_SCHEMA, by_survey=True
        )
        self.rejects = BatchedTable(
            spark, f"{job_dir}/rejects", "input string, identity string, reason string"
        )
        self.cuts = BatchedTable(spark, f"{job_dir}/cuts", "SurveyID string")
        self.loaded = BatchedTable(
            spark,
            f"{job_dir}/loaded",
            "SurveyID string, source string, response_rows bigint, respondents bigint",
        )

    def set_aside(
        self, batch: str, table_name: str, rejected_df: DataFrame, *key_columns: str
    ) -> None:
        """Record the key and rejection reason of each raw table row that was not loaded."""
        row_key = to_json(struct(*key_columns)).alias("identity")
        self.rejects.add(
            batch, rejected_df.select(lit(table_name).alias("input"), row_key, "reason")
        )

    def pending_surveys(self) -> DataFrame:
        """Return the catalog surveys whose responses have not been loaded yet."""
        return (
            self.catalog.read()
            .join(self.loaded.read(), "SurveyID", "left_anti")
            .select("SurveyID")
        )

    def add_responses(self, batch: str, exports: Exports) -> DataFrame:
        """Write a batch of responses and return per-survey row and respondent counts from the stored data."""
        if not self.responses.has(batch):
            self.responses.add(
                batch, column_map_join(exports, collect_export_stats(exports))
            )
        counts_by_survey = (
            self.responses.read_batch(batch)
            .groupBy("SurveyID", "ResponseID")
            .count()
            .groupBy("SurveyID")
        )
        return counts_by_survey.agg(
            F.sum("count").alias("response_rows"),
            count("ResponseID").alias("respondents"),
        )

    def report(self) -> DataFrame:
        """Return a load summary with one row per catalog survey."""
        codebook_counts = (
            self.codebook.read()
            .groupBy("SurveyID")
            .agg(count("*").alias("codebook_rows"))
        )
        surveys = self.catalog.read().select("SurveyID", "Survey_Name")
        summary_df = surveys.join(codebook_counts, "SurveyID", "left").join(
            self.loaded.read(), "SurveyID", "left"
        )
        return summary_df.fillna(0).fillna("none", "source")


def _quarantine_unreadable(
    tables: AccountTables, pages: DataFrame, fetches: DataFrame
) -> None:
    tables.set_aside(
        "pages", "catalog_pages", catalog.unreadable_pages(pages), "page_id", "page_url"
    )
    tables.set_aside(
        "definitions", "survey_definitions", unreadable_definitions(fetches), "SurveyID"
    )


def _load_archives(tables: AccountTables, batch: str, archives: DataFrame) -> DataFrame:
    validation_df = pulls.validate_archives(archives)
    rejected_df = pulls.unusable_archives(validation_df)
    with meanwhile(
        archives.sparkSession,
        lambda: tables.set_aside(batch, "export_archives", rejected_df, *ARCHIVE_KEYS),
    ):
        pending_df = validation_df.join(
            tables.pending_surveys(), "SurveyID", "left_semi"
        )
        return tables.add_responses(
            batch, pulls.open_latest_pulls(archives, pending_df)
        )


def _load_rows(tables: AccountTables, batch: str, records: DataFrame) -> DataFrame:
    exports = open_exports(records)
    rejected_df = unusable_exports(exports)
    key_columns = ("SurveyID", "use_labels")
    with meanwhile(
        records.sparkSession,
        lambda: tables.set_aside(batch, "export_rows", rejected_df, *key_columns),
    ):
        return tables.add_responses(batch, exports.only(tables.pending_surveys()))


# Response sources in priority order: (source name, raw table, loader function).
_SOURCES = (
    ("archive", "export_archives", _load_archives),
    ("rows", "export_rows", _load_rows),
)


def account_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 1,
    surveys_per_batch: int = MAX_LARGE_SURVEYS,
) -> DataFrame:
    """Load the catalog, codebook and responses for every listed survey, and return a load summary.

    A survey's responses come from its latest usable pull, falling back to its unpacked exports. Invalid
    inputs go to `rejects` and never fail the job. Each `output_dir` holds one refresh: a rerun resumes
    it and skips completed steps. Each source is loaded in at least `batches` ranges of about
    `surveys_per_batch` surveys, so an interruption loses only one range of work.
    Independent tables are written concurrently; a range is complete once its responses and rejects are both stored.
    """
    tables = AccountTables(
        spark, resolve_output_dir(spark, output_dir, "account_refresh")
    )
    pages = read_table(spark, data_dir, "catalog_pages")
    fetches = read_table(spark, data_dir, "survey_definitions")

    with meanwhile(spark, lambda: _quarantine_unreadable(tables, pages, fetches)):
        tables.catalog.add("all", catalog.current_catalog(pages))
        surveys = tables.catalog.read()
        tables.cuts.add(
            "all",
            compute_survey_boundaries(
                surveys, max(batches, math.ceil(surveys.count() / surveys_per_batch))
            ),
        )

    listed_definitions = filter_readable_definitions(fetches).join(
        surveys, "SurveyID", "left_semi"
    )
    with meanwhile(
        spark,
        lambda: tables.codebook.add("all", codebooks.codebook(listed_definitions)),
    ):
        for range_index, range_filter in enumerate(
            survey_range_filters(tables.cuts.read())
        ):
            for source, table_name, loader in _SOURCES:
                batch = f"{source}-{range_index}"
                if has_table(spark, data_dir, table_name) and not tables.loaded.has(
                    batch
                ):
                    counts = loader(
                        tables,
                        batch,
                        read_table(spark, data_dir, table_name, placed=True).filter(
                            range_filter
                        ),
                    )
                    tables.loaded.add(batch, counts.withColumn("source", lit(source)))
    return tables.report()
