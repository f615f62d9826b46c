"""Identity resolution: link responses from the same person across all surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
)

from askloom.operators.graphs import connected_components
from askloom.operators.scaling import lookup_join, with_group_aggregates
from askloom.session import materialize


def resolve_respondent_identities(facts: DataFrame) -> DataFrame:
    """Assign each response a `person_id`, shared by all responses linked through panel ids and email addresses.

    The graph has a node per panel id or address and an edge per co-occurring pair. Responses are
    not nodes, so an address repeated across many responses does not enlarge the graph.
    """
    response_keys = ["SurveyID", "ResponseID"]
    panel_node = concat(lit("panel:"), "panel_ref")
    email_node = concat(lit("mail:"), "email")
    contacts = materialize(
        facts.select(*response_keys, panel_node.alias("a"), email_node.alias("b"))
    )
    components = connected_components(contacts.select("a", "b").dropna().distinct())

    responses = contacts.select(*response_keys, coalesce("a", "b").alias("node"))
    composite_id = concat_ws("/", *response_keys)
    linked_responses = lookup_join(
        responses.dropna(subset="node"), components, ["node"], "left"
    )
    resolved_responses = with_group_aggregates(
        linked_responses.select(
            *response_keys, coalesce("component", "node").alias("person")
        ),
        ["person"],
        F.min(composite_id).alias("person_id"),
        count("*").alias("person_responses"),
        count_distinct("SurveyID").alias("person_surveys"),
    )
    anonymous_responses = responses.filter(isnull("node")).select(
        *response_keys, composite_id, lit(1), lit(1)
    )
    return resolved_responses.drop("person").union(anonymous_responses)
