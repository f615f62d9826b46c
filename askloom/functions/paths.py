"""Column functions for parsing dotted questionnaire paths such as `QID1.Choices.2.Display`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)


def _after_first_dot(path: Column) -> Column:
    return get(split(path, r"\.", 2), 1)


def _first_segment(path: Column) -> Column:
    return substring_index(path, ".", 1)


def _last_segment(path: Column) -> Column:
    return substring_index(path, ".", -1)


def split_path(path: Column) -> dict[str, Column]:
    """Split a path into `QID` (first segment), `ChoiceSetting` (last of three or more) and `QPath` (the rest)."""
    subpath = _after_first_dot(path)
    return {
        "QID": _first_segment(path),
        "QPath": regexp_replace(subpath, r"\.[^.]*\z", ""),
        "ChoiceSetting": when(subpath.contains("."), _last_segment(path)),
    }


def is_translation(path: Column) -> Column:
    """Return whether a path is under a question's translations."""
    return path.like("%_Language_%")


def is_choice(qpath: Column) -> Column:
    """Return whether a `QPath` is under a question's choices."""
    return qpath.like("%Choices_%")


def is_answer(qpath: Column) -> Column:
    """Return whether a `QPath` is under a question's answer scale."""
    return qpath.like("%Answers_%")


def is_choice_id(setting: Column) -> Column:
    """Return whether a `ChoiceSetting` is an id: digits with optional hyphens."""
    return setting.rlike(r"\A-*[0-9][0-9-]*\z")


def setting_path(qpath: Column, setting: Column) -> Column:
    """Return the name of a nested setting. Sub-question numbers are removed so that sub-questions share names."""
    path = concat(qpath, lit("."), setting)
    unnumbered = regexp_replace(path, r"\A([^.]*)\.[^.]*(?=\.)", "$1")
    return when(path.contains("AdditionalQuestions"), unnumbered).otherwise(path)


def own_choice_id(qpath: Column) -> Column:
    """Extract the choice id from a choice path, or null inside a sub-question."""
    subpath = _after_first_dot(qpath)
    return when(~subpath.contains("Choices"), _first_segment(subpath))


def choice_key(qid: Column, qpath: Column) -> Column:
    """Build the `CQID` of a choice path: `QID1-2`, or `QID4#1-2` inside a sub-question."""
    subpath = _after_first_dot(qpath)
    nested_key = concat(
        qid, lit("#"), _first_segment(subpath), lit("-"), _last_segment(subpath)
    )
    return when(subpath.contains("Choices"), nested_key).otherwise(
        concat_ws("-", qid, _first_segment(subpath))
    )


def choice_attribute(qpath: Column, setting: Column) -> Column:
    """Which attribute of its choice a path holds, such as `Display` or `Image.Display`."""
    parent_path = get(split(qpath, r"\.", 3), 2)
    return concat_ws(".", when(parent_path.contains("Image"), parent_path), setting)


def choice_setting_key(qid: Column, setting: Column) -> Column:
    """Build the `CQID` of a per-choice setting. A setting keyed by two ids maps to the whole question."""
    return concat_ws("-", qid, when(~setting.contains("-"), setting))


def answer_id(qpath: Column) -> Column:
    """Extract the scale point id from an answer path: `2`, or `#1-2` inside a sub-question."""
    subpath = _after_first_dot(qpath)
    nested_id = concat(
        lit("#"), _first_segment(subpath), lit("-"), get(split(subpath, r"\."), 2)
    )
    return when(subpath.contains("Answers"), nested_id).otherwise(subpath)
