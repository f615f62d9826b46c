"""Build the codebook: a questionnaire flattened to one row per choice or question without choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    rank,
    row_number,
    struct,
    when,
)

from askloom.functions.documents import parse
from askloom.functions.keys import codebook_key
from askloom.operators.blocks import block_layout
from askloom.operators.definitions import (
    VERSION_ORDER,
    carried,
    with_parsed_sections,
    question_map,
)
from askloom.operators.questions import (
    KIND_COLUMNS,
    KIND_SCHEMA,
    WORDING_SCHEMA,
    explode_choices,
    wording,
)
from askloom.operators.scaling import repartition_by_keys

# The codebook's columns, in order. Existing analyses depend on these names.
CODEBOOK_COLUMNS = [
    "FlowSort",
    "FlowID",
    "BlockElementSort",
    "BlockDescription",
    "QID",
    "CQID",
    "QuestionText",
    "QuestionType",
    "Selector",
    "SubSelector",
    "DataExportTag",
    "ChoiceDataExportTags_y",
    "Display",
    "Image_Display",
    "Image_ImageLocation",
    "VariableNaming",
    "ChoiceOrder_y",
    "CRecode",
]
OPTIONAL_COLUMNS = [
    *KIND_COLUMNS,
    "ChoiceDataExportTags_y",
    "Image_Display",
    "Image_ImageLocation",
    "VariableNaming",
]
READING_ORDER = ["FlowSort", "BlockID", "BlockElementSort", "ChoiceOrder_y", "QID"]

_POSITION_COLUMNS = ("FlowSort", "BlockElementSort", "ChoiceOrder_y")
CODEBOOK_SCHEMA = ", ".join(
    f"{name} {'int' if name in _POSITION_COLUMNS else 'string'}"
    for name in ("SurveyID", *CODEBOOK_COLUMNS)
)
VERSIONED_CODEBOOK_SCHEMA = (
    f"{CODEBOOK_SCHEMA}, fetched_at timestamp_ntz, fetch_id bigint"
)


def repartition_by_definition(definitions: DataFrame) -> DataFrame:
    """Repartition definitions before exploding them, so all later aggregations and windows reuse one shuffle.

    Each downstream group derives from a single input row, so group size does not grow with the table.
    """
    return repartition_by_keys(definitions, carried(definitions))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by` with nulls last."""
    window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def conform_columns(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the codebook columns, filling an optional column with '' if it is all null within a definition."""
    definition_window = Window.partitionBy(*keys)
    filled_columns = {
        name: when(count(name).over(definition_window) == 0, "").otherwise(col(name))
        for name in OPTIONAL_COLUMNS
    }
    return rows.withColumns(filled_columns).select(*keys, *CODEBOOK_COLUMNS)


def join_choices_to_layout(definitions: DataFrame) -> DataFrame:
    """Return one row per occurrence of a choice, question without choices or page break in the layout."""
    definitions = with_parsed_sections(definitions)
    layout = block_layout(
        definitions.withColumn("questions", question_map(definitions))
    )
    metadata = col("about")
    questions = (
        layout.withColumn("question", col("questions")[col("QID")])
        .withColumn("about", parse("question", f"{WORDING_SCHEMA}, {KIND_SCHEMA}"))
        .withColumns(
            {
                "QuestionText": wording(metadata),
                **{name: metadata[name] for name in KIND_COLUMNS},
            }
        )
        .drop("questions", "about")
    )
    return explode_choices(questions).withColumn(
        "CQID", codebook_key(col("CQID"), col("QID"))
    )


def codebook(definitions: DataFrame) -> DataFrame:
    """Return one row per definition and `CQID`, keeping the first occurrence in display order.

    Questions without a block are excluded, and all page breaks collapse into one row with `CQID` ''.
    """
    keys = carried(definitions)
    choices = join_choices_to_layout(repartition_by_definition(definitions))
    return conform_columns(first_per_key(choices, [*keys, "CQID"], READING_ORDER), keys)


def versioned_codebook(definitions: DataFrame) -> DataFrame:
    """Build the codebook from `get_latest_definitions` output, plus a marker row with a null `CQID` per version.

    The marker lets a version with no questions replace the previous version in `merge_codebooks`.
    """
    return codebook(definitions).unionByName(
        definitions.drop("body"), allowMissingColumns=True
    )


def merge_codebooks(rows: DataFrame) -> DataFrame:
    """Keep the latest codebook version for each survey and drop duplicate rows."""
    latest_first = Window.partitionBy("SurveyID").orderBy(
        *map(desc_nulls_last, VERSION_ORDER)
    )
    return (
        rows.withColumn("_rank", rank().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
        .distinct()
    )


def codebook_changes(versions: DataFrame) -> DataFrame:
    """Return the keys added, removed, reworded or moved in each version from `definition_versions`."""
    version_no = col("version_no")
    old = col("old")
    new = col("new")
    codebooks = codebook(
        versions.filter("versions > 1").select("SurveyID", "version_no", "body")
    ).filter("CQID != ''")
    entry = struct(
        struct("QuestionText", "Display").alias("text"),
        struct("FlowSort", "BlockElementSort", "ChoiceOrder_y").alias("place"),
    )
    # Flatten each version once, then use it as the new side of one comparison and the old side of the next.
    comparison_rows = codebooks.withColumn(
        "compared", explode(array(version_no, version_no + 1))
    )
    is_new = col("compared") == version_no
    pairs = comparison_rows.groupBy("SurveyID", "compared", "CQID").agg(
        F.max(when(~is_new, entry)).alias("old"),
        F.max(when(is_new, entry)).alias("new"),
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old["text"] != new["text"], "reworded")
        .when(old["place"] != new["place"], "moved")
    )
    changes = (
        pairs.withColumnRenamed("compared", "version_no")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
    revisions = versions.filter(version_no > 1).select(
        "SurveyID", "version_no", "fetched_at"
    )
    return changes.join(revisions, ["SurveyID", "version_no"]).select(
        "SurveyID",
        "version_no",
        "CQID",
        "fetched_at",
        "change",
        col("old.text.QuestionText").alias("old_question"),
        col("new.text.QuestionText").alias("new_question"),
        col("old.text.Display").alias("old_display"),
        col("new.text.Display").alias("new_display"),
    )
