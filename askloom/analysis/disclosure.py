"""Disclosure control for coded answers: pseudonymised ids and k-anonymous profiles.

A *profile* is a respondent's values in selected embedded fields (the quasi-identifiers), most important
first. Profiles that are too rare in their survey have their last field suppressed and are regrouped with the
other rare profiles, until a group reaches size k or no field is left (k-anonymity by suppression; Sweeney,
2002). Each step further aggregates profile counts, so a large survey or a common profile cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    first,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from askloom.analysis.common import RESPONSE_KEYS
from askloom.functions.text import lower_and_trim
from askloom.operators.exports import (
    Exports,
    export_columns,
    get_latest_responses,
    is_leading_column,
)
from askloom.operators.respondents import with_label_columns
from askloom.operators.responses import unpivot_answers
from askloom.operators.scaling import lookup_join

PROFILE_FIELDS = ("area", "age_band", "channel", "device")
MISSING_VALUE_LABEL = "(none)"

_ANSWER_COLUMNS = ["QRecode", "CQID", "num_value"]


def build_release_candidates(
    exports: Exports, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Return one row per response with its `profile` and numeric `answers`, excluding free-text columns."""
    profile = array(
        *(
            coalesce(
                nullif(lower_and_trim(col(name)), lit("")), lit(MISSING_VALUE_LABEL)
            )
            for name in fields
        )
    )
    responses = with_label_columns(
        exports, get_latest_responses(exports), *fields
    ).withColumn("profile", profile)
    is_coded = isnotnull("question_id") & ~col("item").contains("TEXT")
    cells = unpivot_answers(
        exports,
        responses.drop(*fields),
        export_columns(exports).filter(is_coded | is_leading_column()),
    )
    # Spark sorts the cells to aggregate them, so keep the profile only on leading cells to reduce the sort size.
    pruned_cells = cells.select(
        *RESPONSE_KEYS,
        when(is_leading_column(), col("profile")).alias("profile"),
        when(is_coded & isnotnull("num_value"), struct(*_ANSWER_COLUMNS)).alias(
            "answer"
        ),
    )
    answers = sort_array(collect_list("answer"))
    return pruned_cells.groupBy(*RESPONSE_KEYS).agg(
        first("profile", ignorenulls=True).alias("profile"), answers.alias("answers")
    )


def find_k_anonymous_profiles(
    candidates: DataFrame, n_fields: int, k: int
) -> DataFrame:
    """Return the longest k-anonymous prefix, as `shown`, for each survey and releasable `profile`."""
    profiles = (
        candidates.filter(size("answers") > 0)
        .groupBy("SurveyID", "profile")
        .agg(count("*").alias("n"))
    )
    rare_groups = profiles.withColumnRenamed("profile", "shown")
    anonymous_groups = []
    for prefix_length in range(n_fields, -1, -1):
        prefix_counts = rare_groups.groupBy(
            "SurveyID", F.slice("shown", 1, prefix_length).alias("shown")
        ).agg(F.sum("n").alias("n"))
        anonymous_groups.append(prefix_counts.filter(col("n") >= k).drop("n"))
        rare_groups = prefix_counts.filter(col("n") < k)
    prefixes = explode(
        array(
            *(
                F.slice("profile", 1, prefix_length)
                for prefix_length in range(n_fields + 1)
            )
        )
    )
    masked_profiles = profiles.withColumn("shown", prefixes)
    releasable = lookup_join(
        masked_profiles,
        reduce(DataFrame.union, anonymous_groups),
        ["SurveyID", "shown"],
    )
    return releasable.groupBy("SurveyID", "profile").agg(
        max_by("shown", size("shown")).alias("shown")
    )


def pseudonym(secret: str) -> Column:
    """Return a keyed hash of the survey and response ids. The ids cannot be brute-forced without the secret."""
    inner_hash = sha2(to_json(array(lit(secret), "SurveyID", "ResponseID")), 256)
    return substring(sha2(concat(lit(secret), inner_hash), 256), 1, 32)


def with_release_status(
    candidates: DataFrame, k: int, secret: str, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Flag which `build_release_candidates` rows are `released`. Only those get a `pseudonym` and masked fields."""
    joined = lookup_join(
        candidates,
        find_k_anonymous_profiles(candidates, len(fields), k),
        ["SurveyID", "profile"],
        "left",
    )
    is_released = isnotnull("shown") & (size("answers") > 0)
    return joined.select(
        "SurveyID",
        "ResponseID",
        is_released.alias("released"),
        when(is_released, pseudonym(secret)).alias("pseudonym"),
        *(
            when(is_released, get("shown", index)).alias(name)
            for index, name in enumerate(fields)
        ),
        size("answers").cast("bigint").alias("shareable_answers"),
        "answers",
    )


def get_released_answers(
    release_status: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Return the table to publish: the released rows of `with_release_status`, exploded to one row per answer."""
    return release_status.filter("released").select(
        "SurveyID", "pseudonym", *fields, inline("answers")
    )


def check_anonymity(
    release: DataFrame, k: int, fields: Sequence[str] = PROFILE_FIELDS
) -> None:
    """Raise a `ValueError` if any released profile has fewer than `k` respondents in its survey."""
    respondent_counts = release.groupBy("SurveyID", *fields).agg(
        count_distinct("pseudonym").alias("n")
    )
    if violation := respondent_counts.filter(col("n") < k).first():
        raise ValueError(
            f"Do not share this release: {violation['SurveyID']} has a profile of {violation['n']} people."
        )
