"""Extract blocks (questionnaire pages) and their positions in the survey flow."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode_outer,
    inline,
    lit,
    struct,
    transform,
    when,
)

from askloom.functions.documents import parse
from askloom.operators.definitions import (
    block_map,
    carried,
    with_parsed_sections,
    explode_section,
)
from askloom.operators.flow import flow_steps

BLOCK_SCHEMA = "ID string, Type string, Description string, BlockElements array<string>"
ELEMENT_SCHEMA = "Type string, QuestionID string"
BLOCK_COLUMNS = ["BlockID", "BlockType", "BlockDescription"]
ELEMENT_COLUMNS = ["BlockElementSort", "BlockElementType", "QID"]


@cache
def _parse_block() -> Column:
    return parse("value", BLOCK_SCHEMA).alias("block")


@cache
def _explode_block_elements() -> Column:
    def to_struct(element: Column, position: Column) -> Column:
        values = position, element["Type"], coalesce(element["QuestionID"], lit(""))
        return struct(
            *(value.alias(name) for value, name in zip(values, ELEMENT_COLUMNS))
        )

    elements = when(concat(*BLOCK_COLUMNS).isNotNull(), col("BlockElements"))
    return inline(
        transform(
            transform(elements, lambda element: parse(element, ELEMENT_SCHEMA)),
            to_struct,
        )
    )


@cache
def _explode_matching_flow_steps() -> Column:
    return explode_outer(
        F.filter("flow", lambda step: step["BlockID"] == col("BlockID"))
    )


def block_attributes(definitions: DataFrame) -> DataFrame:
    """Return one row per block with its inner id, type, description and array of elements."""
    keys = carried(definitions)
    blocks = explode_section(definitions, block_map(definitions)).select(
        *keys, _parse_block()
    )
    attribute_columns = (
        col("block")[name.removeprefix("Block")].alias(name) for name in BLOCK_COLUMNS
    )
    return blocks.select(*keys, *attribute_columns, "block.BlockElements")


def block_elements(blocks: DataFrame) -> DataFrame:
    """Explode the elements of blocks with a non-null id, type and description. `QID` is '' for a page break."""
    return blocks.select(*carried(blocks, "BlockElements"), _explode_block_elements())


def flow_block_join(blocks: DataFrame) -> DataFrame:
    """Return one row per block and matching step in its `flow` array.

    Blocks and flow come from the same row, so no shuffle is needed. A block that no
    top-level step references is kept, with a null position.
    """
    block_columns = [*BLOCK_COLUMNS, "BlockElements"]
    exploded = blocks.withColumn("step", _explode_matching_flow_steps())
    return exploded.select(
        *carried(blocks, "flow", *block_columns),
        "step.FlowSort",
        "step.FlowID",
        *block_columns,
    )


def block_layout(definitions: DataFrame) -> DataFrame:
    """Return each block's elements in order, with the block's position in the top-level flow."""
    definitions = with_parsed_sections(definitions, "Blocks", "SurveyFlow")
    return block_elements(
        flow_block_join(
            block_attributes(definitions.withColumn("flow", flow_steps(definitions)))
        )
    )
