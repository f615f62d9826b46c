"""Tests that skew handling preserves results and that physical plans have the expected structure."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, median

from askloom.analysis import fieldwork, linking, quality, tabulation
from askloom.operators import scaling
from askloom.operators.codebooks import codebook
from askloom.operators.exports import export_body, open_exports
from askloom.operators.graphs import connected_components
from askloom.operators.responses import final_answers, responses_long
from askloom.plans.catalog.jobs import catalog_page_chains
from askloom.plans.inputs import read_definitions, read_exports, read_versions
from askloom.session import settings_for_now
from askloom.sources.tables import read_table
from tests.support import (
    to_export_rows,
    assert_same_rows,
    day,
    executed_plan,
    make_export,
    frame,
    make_catalog_page,
    make_raw_df,
    count_shuffled_rows,
    run_crosscheck_query,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "responses_long",
        "final_answers",
        "export_pair_check",
        "option_counts",
        "question_funnel",
        "wording_at_response",
    ],
)
def test_sharding_surveys_preserves_results(spark, odd_dir, name):
    exports = open_exports(read_table(spark, odd_dir, "export_rows"), large_above=20)
    builders = {
        "responses_long": lambda: responses_long(exports),
        "final_answers": lambda: final_answers(exports),
        "export_pair_check": lambda: quality.export_pair_check(exports),
        "option_counts": lambda: tabulation.option_counts(
            exports, read_definitions(spark, odd_dir)
        ),
        "question_funnel": lambda: fieldwork.question_funnel(exports),
        "wording_at_response": lambda: linking.wording_at_response(
            exports, read_versions(spark, odd_dir)
        ),
    }
    assert exports.has_large_surveys
    with settings_for_now(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(builders[name](), run_crosscheck_query(odd_dir, name))


def test_skewed_survey_is_deduplicated_then_evenly_sharded(spark):
    rows = to_export_rows(
        "SV_1",
        True,
        make_export(
            [("ResponseID", "id")],
            *([f"R_{n}"] for n in range(1_000)),
            *[["R_again"]] * 1_000,
        ),
    )
    exports = open_exports(
        make_raw_df(spark, "export_rows", rows + [rows[5]] * 1_000), large_above=1_200
    )
    shard_sizes = [
        row["count"]
        for row in export_body(exports, last_takes_only=True)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert (
        len(shard_sizes) == 10 and sum(shard_sizes) == 1_001 and max(shard_sizes) < 150
    )


def count_shuffles_with_column(plan, column):
    """Count the shuffle exchanges in a physical plan whose output includes the given column."""
    children = plan.children()
    shuffles_column = (
        plan.nodeName() == "Exchange" and f"{column}#" in plan.output().toString()
    )
    return shuffles_column + sum(
        count_shuffles_with_column(children.apply(i), column)
        for i in range(children.size())
    )


def test_records_and_definitions_shuffle_once_and_exploded_cells_never_shuffle(
    spark, sample_dir
):
    exports = read_exports(spark, sample_dir)
    definitions = read_definitions(spark, sample_dir)
    with settings_for_now(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        for df in (
            responses_long(exports),
            final_answers(exports),
            linking.join_answers_to_codebook(exports, codebook(definitions)),
        ):
            plan = df._jdf.queryExecution().executedPlan()
            assert [
                count_shuffles_with_column(plan, column)
                for column in (" cells", " labels", "TxtRespAnswer")
            ] == [1, 0, 0]
            assert not any(
                slow_operator in plan.toString()
                for slow_operator in ("Python", "Cartesian", "NestedLoop")
            )
        assert (
            codebook(definitions)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 101) AS key", "sha2(string(id), 256) AS load"
    )
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings_for_now(
        spark, {**low_thresholds, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        counted_df = scaling.with_group_aggregates(
            skewed_df, ["key"], count("*").alias("size")
        )
        assert "skew=true" in executed_plan(
            counted_df.groupBy("key").agg(F.max("size"), F.max("load"))
        )


@pytest.mark.parametrize(
    ("words", "most_passed"), [(1, 50_000), (200, 2_500), (1 << 21, 1_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_passed
):
    filtered_df = scaling.bloom_prefilter(
        spark.range(50_000), spark.range(0, 50_000, 50), ["id"], words
    )
    assert (
        filtered_df.columns == ["id"]
        and filtered_df.filter("id % 50 = 0").count()
        == 1_000
        <= filtered_df.count()
        <= most_passed
    )


def test_row_number_and_lag_carry_across_periods(spark):
    df = frame(
        spark,
        [(key, event_time) for key in "ab" for event_time in (1, 2, 15, 40, 41, 42)],
        "key string, at int",
    )
    period = floor(col("at") / 10)
    numbered_df = scaling.with_position(
        scaling.with_previous(df, ["key"], period, ["at"], ["at"]),
        ["key"],
        period,
        ["at"],
    )
    expected = [
        (1, None, 1, 6),
        (2, 1, 2, 6),
        (15, 2, 3, 6),
        (40, 15, 4, 6),
        (41, 40, 5, 6),
        (42, 41, 6, 6),
    ]
    assert_same_rows(
        numbered_df.select(
            "at", col("previous.at").alias("before"), "position", "positions"
        ),
        expected * 2,
    )


def test_running_max_carries_across_periods(spark):
    df = frame(
        spark,
        [("a", 1, 0), ("a", 2, 3), ("a", 15, 0), ("a", 40, 5), ("b", 41, 0)],
        "key string, at int, v int",
    )
    running_max_df = scaling.with_running_max(
        df, ["key"], floor(col("at") / 10), ["at"], "v"
    )
    assert_same_rows(
        running_max_df.select("at", "v"), [(1, 0), (2, 3), (15, 3), (40, 5), (41, 0)]
    )


def test_median_band_preserves_exact_median_with_few_distinct_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.lognormal(size=size) for size in (1, 2, 3, 4, 1_000, 100_000, 100_001)
    }
    df = frame(
        spark,
        [
            (1, None),
            *((size, value) for size, values in groups.items() for value in values),
        ],
        "key int, value double",
    )
    by_key = scaling.with_median_band(df, ["key"], "value").groupBy("key")
    medians_df = by_key.agg(median("banded"), count_distinct("banded") < 200)
    assert_same_rows(
        medians_df,
        [(size, float(np.median(values)), True) for size, values in groups.items()],
    )


def test_chain_star_and_cycle_components_use_smallest_node_as_id(spark):
    chain = [f"chain{n}" for n in Random(0).sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"hub{n}") for n in range(300)),
        ("ring0", "ring1"),
        ("ring1", "ring0"),
        ("self", "self"),
    ]
    components = connected_components(
        frame(spark, edges, "a string, b string")
    ).toPandas()
    sizes = components.groupby(
        ["component", components.node.str.rstrip("0123456789")]
    ).size()
    assert sizes.to_dict() == {
        ("chain0", "chain"): 300,
        ("hub", "hub"): 301,
        ("ring0", "ring"): 2,
        ("self", "self"): 1,
    }


def test_repartitioning_a_join_triggers_no_spark_job(spark, odd_dir):
    archives_df = read_table(spark, odd_dir, "export_archives")
    joined_df = archives_df.join(
        archives_df.groupBy("pull_id").count().hint("merge"), "pull_id", "left_anti"
    )
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    assert scaling.spread(joined_df) is not joined_df
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        jobs_before
    )


def test_deduplication_shuffles_only_duplicate_rows(spark):
    df = spark.range(1_000).selectExpr("greatest(id, 5) AS key", "'heavy' AS load")
    deduped_df = scaling.deduplicate_by_key(df, ["key"])
    assert (
        deduped_df.count() == 995
        and count_shuffled_rows(
            deduped_df.groupBy().agg(F.max("load")), "load", "first"
        )
        <= 6
    )
    assert_same_rows(
        scaling.deduplicate_by_key(df, ["key"], most_broadcast=0), deduped_df
    )


@pytest.mark.parametrize(
    ("most_broadcast", "may_move"), [(100, 0), (20, 150), (0, 1_030)]
)
def test_deduplication_with_row_positions_is_lazy_and_limits_shuffled_rows(
    spark, most_broadcast, may_move
):
    df = spark.range(1_030).selectExpr(
        "id % 1000 AS key", "sha2(string(id % 1000), 256) AS load", "id AS place"
    )
    jobs_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    deduped_df = scaling.deduplicate_by_key(
        df, ["key"], most_broadcast=most_broadcast
    ).drop("place")
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= jobs_before
    assert count_shuffled_rows(deduped_df, "load", "first") <= may_move
    assert ("Union" in executed_plan(deduped_df)) == bool(may_move)
    assert_same_rows(deduped_df, df.drop("place").distinct())


def test_long_pagination_chain_is_followed_to_last_page(spark, tmp_path):
    urls = ["list", *(f"list?{n}" for n in range(1, 700))]
    links = [*zip(urls, [*urls[1:], None]), ("list?stray", urls[5])]
    pages = [
        (page_id, 1, url, day(0), make_catalog_page({"id": "SV_1"}, next_page=next_url))
        for page_id, (url, next_url) in enumerate(links)
    ]
    assert_same_rows(
        catalog_page_chains(spark, write_tables(tmp_path, catalog_pages=pages)),
        [(1, "complete", 700, 700, 1)],
    )
