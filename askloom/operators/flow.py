"""Parse the survey flow, which defines the order in which blocks are shown and embedded fields are set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from askloom.functions.documents import nesting_depth, parse
from askloom.functions.loops import expand_nodes
from askloom.operators.definitions import carried, flow_list

_ELEMENT_SCHEMA = "FlowID string, ID string, Type string"
_FIELD_SCHEMA = "Field string, Type string, Value string"
_TREE_NODES_TYPE = (
    "array<struct<depth: int, flow_path: string, FlowID: string, FlowType: string, BlockID: string, "
    "parent_flow_id: string, is_conditional: boolean, children: array<string>>>"
)


def flow_steps(definitions: DataFrame) -> Column:
    """Return a definition's top-level flow as an array with one struct per `flow_elements` row."""
    elements = transform(
        flow_list(definitions),
        lambda element: parse(element, f"{_ELEMENT_SCHEMA}, EmbeddedData string"),
    )
    return transform(
        elements,
        lambda element, position: struct(
            position.alias("FlowSort"),
            element["FlowID"].alias("FlowID"),
            element["ID"].alias("BlockID"),
            element["Type"].alias("FlowType"),
            element["EmbeddedData"].alias("EmbeddedData"),
        ),
    )


def _parse_embedded_fields(embedded_data: Column) -> Column:
    """Return the sorted, distinct entries with a non-null `Field` and `Type`."""
    entries = transform(
        parse(embedded_data, "array<string>"), lambda entry: parse(entry, _FIELD_SCHEMA)
    )
    valid_entries = F.filter(
        entries, lambda entry: entry["Field"].isNotNull() & entry["Type"].isNotNull()
    )
    return coalesce(sort_array(array_distinct(valid_entries)), array())


def flow_elements(definitions: DataFrame) -> DataFrame:
    """Return one row per top-level flow element with its zero-based position. `EmbeddedData` is left as JSON."""
    return definitions.select(*carried(definitions), inline(flow_steps(definitions)))


def embedded_fields(flow: DataFrame) -> DataFrame:
    """Explode the output of `flow_elements` into one row per embedded field."""
    return flow.select(
        *carried(flow, "EmbeddedData"),
        inline(_parse_embedded_fields(col("EmbeddedData"))),
    )


def flow_outline(definitions: DataFrame) -> DataFrame:
    """Return the top-level flow, numbered in order, with one row per element or per embedded field it sets."""

    def build_outline_rows(step: Column) -> Column:
        null_placeholder = array(lit(None).cast(f"struct<{_FIELD_SCHEMA}>"))
        fields = when(step["EmbeddedData"].isNull(), null_placeholder).otherwise(
            _parse_embedded_fields(step["EmbeddedData"])
        )
        element = step.dropFields("EmbeddedData")
        return transform(
            fields, lambda field: struct(element.alias("element"), field.alias("field"))
        )

    keys = carried(definitions)
    outline = posexplode(
        flatten(transform(flow_steps(definitions), build_outline_rows))
    ).alias("outline_no", "line")
    return definitions.select(*keys, outline).select(
        *keys, "outline_no", "line.element.*", "line.field.*"
    )


def flow_order(outline: DataFrame) -> DataFrame:
    """Sort an outline by survey, then by flow order."""
    return outline.orderBy("SurveyID", "outline_no")


def _parse_subflow(elements: Column, parent: Column | None) -> Column:
    def build_node(element: Column, position: Column) -> Column:
        if parent is None:
            depth = lit(0)
            path = position
            parent_id = lit(None)
            is_conditional = lit(False)
        else:
            depth = parent["depth"] + 1
            path = concat_ws(".", parent["flow_path"], position)
            parent_id = parent["FlowID"]
            is_conditional = parent["is_conditional"] | parent["FlowType"].eqNullSafe(
                "Branch"
            )
        element_fields = (element["FlowID"], element["Type"], element["ID"])
        return struct(
            depth, path, *element_fields, parent_id, is_conditional, element["Flow"]
        )

    parsed = transform(
        elements,
        lambda element: parse(element, f"{_ELEMENT_SCHEMA}, Flow array<string>"),
    )
    return transform(parsed, build_node).cast(_TREE_NODES_TYPE)


def flow_tree(definitions: DataFrame) -> DataFrame:
    """Flatten the flow tree into one row per element, in pre-order. Requires no shuffle."""

    def expand_children(node: Column) -> Column:
        expanded_node = node.withField("children", lit(None).cast("array<string>"))
        return concat(array(expanded_node), _parse_subflow(node["children"], node))

    keys = carried(definitions)
    max_depth = array_max(transform("flow", nesting_depth))
    nodes = expand_nodes(
        _parse_subflow(col("flow"), None),
        lambda node: node["children"].isNotNull(),
        expand_children,
        max_depth,
    )
    exploded = definitions.select(*keys, flow_list(definitions).alias("flow")).select(
        *keys, posexplode(nodes).alias("visit_no", "node")
    )
    return exploded.select(*keys, "visit_no", "node.*").drop("children")
