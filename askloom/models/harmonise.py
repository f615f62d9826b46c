"""Group equivalent questions and choices across differences in formatting and wording.

Question groups are the connected components of a graph that links two questions if any of these hold:

* They have the same normalised tokens (`gist`, see `phrasing`).
* One is a paraphrase of the other, according to a template learned from human judgements.
* One replaced the other in a survey and only adds a short prefix or suffix.

Choices are matched by text within their question group. Distinct choices that appear together are never merged.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    greatest,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from askloom.models.phrasing import normalise_question_texts, find_paraphrase_links
from askloom.operators.graphs import connected_components
from askloom.operators.questions import question_choices, question_texts
from askloom.operators.scaling import lookup_join
from askloom.session import materialize_as_parquet

_QUESTION_VERSION_KEYS = ["SurveyID", "version_no", "QID"]
# Keep signs and symbols when tokenising choices, since they distinguish values such as "-1" and "+1".
_CHOICE_TOKEN = r"-?\p{N}[\p{N}.]*|[\p{L}\p{M}]+|\p{S}"
_TRAILING_PARENTHETICALS = r"(?:\([^()]*+\)\s*+)++\z"


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def _fingerprint(*columns: Column | str) -> Column:
    fields = (
        (col(column) if isinstance(column, str) else column).alias(str(i))
        for i, column in enumerate(columns)
    )
    return substring(sha2(to_json(struct(*fields)), 256), 1, 24)


def _join_previous_version(
    df: DataFrame, join_keys: list[str], *value_columns: str
) -> DataFrame:
    """Inner join rows to the previous version on `join_keys`, adding its `value_columns` as the struct `old`."""
    previous = df.select(
        *join_keys,
        (col("version_no") + 1).alias("version_no"),
        struct(*value_columns).alias("old"),
    )
    return df.join(previous, [*join_keys, "version_no"])


def _find_containment_links(questions: DataFrame) -> DataFrame:
    """Link consecutive versions of a question where one `gist` contains the other and is at most twice as long."""

    def is_extension(longer: str, shorter: str) -> Column:
        longer_text, shorter_text = (
            concat_ws(" ", lit(""), tokens, lit("")) for tokens in (longer, shorter)
        )
        return longer_text.contains(shorter_text) & (size(longer) <= 2 * size(shorter))

    version_pairs = _join_previous_version(
        questions, ["SurveyID", "QID"], "node", "gist"
    )
    matches = version_pairs.filter(
        is_extension("gist", "old.gist") | is_extension("old.gist", "gist")
    )
    return matches.select(col("old.node").alias("a"), col("node").alias("b"))


def _map_judgements_to_nodes(questions: DataFrame, judgements: DataFrame) -> DataFrame:
    labelled_pairs = judgements.dropna(subset="is_same").distinct()
    for side in ("a", "b"):
        join_keys = [f"survey_{side}", f"version_{side}", f"item_{side}"]
        nodes = questions.select(
            "SurveyID", col("version_no").cast("bigint"), "QID", "node"
        ).toDF(*join_keys, side)
        labelled_pairs = lookup_join(labelled_pairs, nodes, join_keys)
    return labelled_pairs


def _group_questions(questions: DataFrame, judgements: DataFrame | None) -> DataFrame:
    """Add a `question_group` column.

    Texts with no tokens match only on `text_id`. A question with empty text matches only its own other versions.
    """
    normalised = lookup_join(
        questions, normalise_question_texts(questions), ["text_id"], "left"
    )
    no_tokens_key = when(isnull("gist"), col("text_id"))
    empty_text_key = when(col("QuestionText") == "", struct("SurveyID", "QID"))
    normalised = materialize_as_parquet(
        normalised.withColumn(
            "node", _fingerprint("gist", no_tokens_key, empty_text_key)
        )
    )
    links = _find_containment_links(normalised)
    if judgements is not None:
        nodes = normalised.select("node", "gist").distinct()
        links = links.unionByName(
            find_paraphrase_links(
                nodes, _map_judgements_to_nodes(normalised, judgements)
            )
        )
    components = connected_components(
        materialize_as_parquet(links.filter("a != b").distinct())
    )
    grouped = lookup_join(normalised, components, ["node"], "left").withColumn(
        "question_group", coalesce("component", "node")
    )
    return materialize_as_parquet(grouped.drop("text_id", "gist", "node", "component"))


def _group_choices(raw_choices: DataFrame) -> DataFrame:
    """Add a `choice_group` column to choices that already have a `question_group`.

    A trailing parenthetical, as in "Phone (new)", is ignored if a survey in the group edited the choice
    only to add or remove it, unless it is the only difference between two choices of the same question.
    A choice with empty text matches only itself.
    """

    def normalise(text: Column) -> Column:
        return array_join(regexp_extract_all(lower(text), lit(_CHOICE_TOKEN), 0), " ")

    text_columns = {
        "full": normalise(col("Display")),
        "bare": normalise(regexp_replace("Display", _TRAILING_PARENTHETICALS, "")),
    }
    choices = materialize_as_parquet(raw_choices.withColumns(text_columns))

    version_pairs = _join_previous_version(
        choices, ["SurveyID", "QID", "CQID", "question_group", "bare"], "full"
    )
    suffix_changes = version_pairs.filter(
        "bare != '' AND full != old.full AND bare IN (full, old.full)"
    )
    candidate_aliases = suffix_changes.select(
        "question_group", "bare", greatest("full", "old.full").alias("full")
    ).distinct()
    collision_flags = choices.groupBy(
        *_QUESTION_VERSION_KEYS, "question_group", "bare"
    ).agg((F.min("full") != F.max("full")).alias("differ"))
    ambiguous = (
        collision_flags.filter("differ").select("question_group", "bare").distinct()
    )
    aliases = candidate_aliases.join(
        ambiguous, ["question_group", "bare"], "left_anti"
    ).withColumn("text", col("bare"))

    text = coalesce("text", "full")
    match_key = (
        when(col("Display") == "", array("SurveyID", "QID", "CQID"))
        .when(text == "", array(text, "Display"))
        .otherwise(array(text))
    )
    resolved = lookup_join(choices, aliases, ["question_group", "bare", "full"], "left")
    return resolved.select(
        *_QUESTION_VERSION_KEYS,
        "CQID",
        "Display",
        _fingerprint("question_group", match_key).alias("choice_group"),
    )


def build_question_groups(
    versions: DataFrame,
    judgements: DataFrame | None = None,
    around: DataFrame | None = None,
) -> DataFrame:
    """Return group IDs for each choice, or question without choices, in every version from `definition_versions`.

    Rows with the same `question_group` and `choice_group` are comparable in trend analysis. The IDs are
    deterministic for a given input. `judgements` holds human labels for pairs of questions.

    `around` limits the output to groups containing one of its (`SurveyID`, `QID`) pairs, without changing their rows.
    All questions are still grouped, but choices match only within a group, so other groups' choices are not read.
    """
    definitions = versions.select("SurveyID", "version_no", "body")
    texts = question_texts(definitions).withColumn(
        "text_id", _fingerprint(_ascii_lower("QuestionText"))
    )
    questions = _group_questions(materialize_as_parquet(texts), judgements)
    selected_keys = None
    if around is not None:
        groups = (
            questions.join(around, ["SurveyID", "QID"], "left_semi")
            .select("question_group")
            .distinct()
        )
        questions = materialize_as_parquet(
            lookup_join(questions, groups, ["question_group"], "left_semi")
        )
        selected_keys = questions.select(_QUESTION_VERSION_KEYS)
    raw_choices = question_choices(definitions, selected_keys).select(
        *_QUESTION_VERSION_KEYS, "CQID", "Display"
    )
    choices = _group_choices(
        raw_choices.join(
            questions.select(*_QUESTION_VERSION_KEYS, "question_group"),
            _QUESTION_VERSION_KEYS,
        )
    )
    is_choice = col("CQID") != col("QID")
    return questions.join(choices, _QUESTION_VERSION_KEYS, "left").select(
        *_QUESTION_VERSION_KEYS,
        coalesce("CQID", "QID").alias("CQID"),
        "QuestionText",
        when(is_choice, col("Display")).alias("Display"),
        "question_group",
        when(is_choice, col("choice_group")).alias("choice_group"),
    )


def describe_groups(groups: DataFrame) -> DataFrame:
    """Add each group's most frequent text and survey count to `build_question_groups` output, for manual review."""
    enriched = materialized = materialize_as_parquet(groups)
    for group_col, text_col in (
        ("question_group", "QuestionText"),
        ("choice_group", "Display"),
    ):
        most_frequent_text = F.min(struct(-col("count"), length(text_col), text_col))[
            text_col
        ].alias(f"{group_col}_text")
        survey_counts = materialized.groupBy(group_col).agg(
            count_distinct("SurveyID").alias(f"{group_col}_surveys")
        )
        summary = (
            materialized.groupBy(group_col, text_col)
            .count()
            .groupBy(group_col)
            .agg(most_frequent_text)
            .join(survey_counts, group_col)
        )
        enriched = lookup_join(enriched, summary, [group_col], "left").select(
            *enriched.columns, *summary.columns[1:]
        )
    return enriched
