"""Test that census aggregations retain only IDs, not full records. The response data is synthetic."""

from askloom.operators import census
from askloom.operators.exports import open_exports
from askloom.session import settings_for_now
from tests.support import to_export_rows, make_export, make_raw_df


def aggregated_columns(plan):
    """Yield the input column names of every aggregate node in a physical plan."""
    for i in range(plan.children().size()):
        child = plan.children().apply(i)
        if plan.nodeName().endswith("Aggregate"):
            yield from child.schema().fieldNames()
        yield from aggregated_columns(child)


def test_summary_aggregates_exclude_full_records_to_avoid_spilling_them(spark):
    rows = to_export_rows(
        "SV_1",
        True,
        make_export([("ResponseID", "id"), ("Q1", "QID1")], ["R_1", "yes"]),
    )
    exports = open_exports(make_raw_df(spark, "export_rows", rows))
    with settings_for_now(spark, {"spark.sql.adaptive.enabled": "false"}):
        input_columns = set(
            aggregated_columns(
                census._summarise_exports(exports)._jdf.queryExecution().executedPlan()
            )
        )
    assert "SurveyID" in input_columns and "cells" not in input_columns
