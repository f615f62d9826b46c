"""Column functions for `CQID`, the question-and-choice key that joins answers to the codebook.

Questionnaires and exports format their ids differently, so each side has its own rules for
deriving the same join key: `QID1-2` for choice 2 of a question, `QID4#1-2` in sub-question 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

# Import id suffixes that identify which aspect of an answer a column holds.
_ASPECT_MARKERS = ("-Group", "-Rank", "-TEXT")
_CLICK_MARKERS = ("-xyValues-x", "-xyValues-y")

_QUESTION_COLUMN_PATTERN = r"(?s)\A(?:([0-9]+)_)?(QID[0-9]+)(.*)\z"


def _remove_markers(text: Column, markers: tuple[str, ...]) -> Column:
    for marker in markers:
        text = replace(text, lit(marker))
    return text


def resolve_question_id(import_id: Column, column_name: Column) -> Column:
    """Return a column's `QID`: its import id if that refers to a question, otherwise the column name."""
    return when(import_id.contains("QID"), import_id).otherwise(column_name)


def split_question_id(qid: Column) -> dict[str, Column]:
    """Split `2_QID14-3` into `loop_no` '2', `question_id` 'QID14' and `item` '-3'; nulls for metadata."""
    is_question = qid.rlike(_QUESTION_COLUMN_PATTERN)
    return {
        name: when(is_question, regexp_extract(qid, _QUESTION_COLUMN_PATTERN, group))
        for group, name in enumerate(("loop_no", "question_id", "item"), start=1)
    }


def loop_key(key: Column) -> Column:
    """Return the key shared by all iterations of a looped question. Other keys are unchanged."""
    shared_key = regexp_replace(
        _remove_markers(key, _CLICK_MARKERS), r"(?s)\A.*?_(?=QID)", ""
    )
    return when(key.contains("_QID"), shared_key).otherwise(key)


def column_key(qid: Column) -> Column:
    """Return the part of an answer's join key that depends only on its column."""
    statement_id = regexp_replace(qid, r"-[^-]*\z", "")
    return loop_key(
        when(qid.contains("#"), statement_id).otherwise(
            _remove_markers(qid, _ASPECT_MARKERS)
        )
    )


def takes_code(qid: Column) -> Column:
    """Return whether a column represents a whole question, so that only the code identifies the choice."""
    return qid.contains("QID") & ~qid.rlike("TEXT|#|-")


def response_key(
    base_key: Column, is_coded: Column, code: Column, label: Column
) -> Column:
    """Build an answer's `CQID` from its code and label and its column's `column_key` and `takes_code`.

    The column-level inputs are computed once per column, which leaves one comparison per answer.
    """
    choice_id = coalesce(substring_index(code, ".", 1), lit("nan"))
    is_choice = is_coded & label.isNotNull() & ~code.eqNullSafe(label)
    return when(is_choice, concat(base_key, lit("-"), choice_id)).otherwise(base_key)


def codebook_key(choice_key: Column, qid: Column) -> Column:
    """Return a codebook row's `CQID`: its choice key if that refers to a question, otherwise its `QID`."""
    return when(choice_key.contains("QID"), choice_key).otherwise(qid)
