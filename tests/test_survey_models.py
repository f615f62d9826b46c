"""Tests for ranking strengths, topic modelling and question harmonisation."""

from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from askloom.models.harmonise import describe_groups
from askloom.models.rankings import fit_bradley_terry
from askloom.models.topics import assign_comment_topics
from askloom.plans.inputs import DEFAULT_TRAINING_CUTOFF, read_judgements
from askloom.plans.questionnaires.jobs import harmonised_questions
from askloom.plans.reports import jobs
from tests.support import (
    assert_same_rows,
    day,
    make_definition,
    frame,
    run_crosscheck_query,
    write_tables,
)


def test_strengths_make_expected_wins_equal_observed_wins(spark, odd_dir):
    observed_ranks = run_crosscheck_query(odd_dir, "given_ranks").to_pandas()
    choice_key = ["SurveyID", "question_id", "choice_id"]
    result = (
        jobs.rank_strengths(spark, odd_dir)
        .toPandas()
        .set_index(choice_key)
        .sort_index()
    )
    expected_stats = observed_ranks.groupby(result.index.names).place.agg(
        ["count", "mean"]
    )
    assert result.rankings.to_dict() == expected_stats[
        "count"
    ].to_dict() and np.allclose(result.mean_rank, expected_stats["mean"])
    for question, ranks in observed_ranks.groupby(["SurveyID", "question_id"]):
        rank_matrix = ranks.pivot(
            index=["ResponseID", "loop_no"], columns="choice_id", values="place"
        ).to_numpy()
        wins = (rank_matrix[:, :, None] < rank_matrix[:, None, :]).sum(axis=0) + 0.5 * (
            1 - np.eye(rank_matrix.shape[1])
        )
        strength = result.strength[question].to_numpy()
        assert strength.sum() == pytest.approx(1)
        expected_wins = (
            (wins + wins.T) * strength[:, None] / (strength[:, None] + strength)
        )
        assert expected_wins.sum(axis=1) == pytest.approx(wins.sum(axis=1))


def test_strengths_converge_for_unanimous_rankings():
    assert fit_bradley_terry(np.zeros((1, 1))) == [1]
    assert fit_bradley_terry(np.array([[0, 1e9], [0.5, 0]]))[1] == pytest.approx(
        0.5 / (1e9 + 0.5), rel=1e-6, abs=0
    )
    strengths = fit_bradley_terry(
        np.triu(np.full((12, 12), 1e6), 1) + 0.5 - 0.5 * np.eye(12)
    )
    assert (np.diff(strengths) < 0).all() and strengths[-1] > 0


def test_topics_recover_synthetic_subjects_regardless_of_phrasing(spark):
    rng = Random(0)
    subjects = [
        ["parcel", "courier", "van", "depot"],
        ["invoice", "refund", "receipt", "tariff"],
        ["clerk", "manager", "crew", "agent"],
    ]
    phrases = ["made my day", "went wrong twice", "needs more work"]
    rows = [
        (
            subject,
            ", and ".join(
                f"the {noun} {rng.choice(phrases)}"
                for noun in rng.sample(subjects[subject], rng.randint(1, 3))
            ),
        )
        for subject in rng.choices(range(3), k=900)
    ]
    result = assign_comment_topics(
        frame(spark, [*rows, (-1, "42"), (-1, "nothing")], "subject int, text string"),
        topics=3,
    ).toPandas()
    pairs = set(zip(result.subject, result.topic))
    assert len(pairs) == result.topic.nunique() == 4 and (-1, 0) in pairs
    assert set(result.topic_terms[result.subject == 0].iloc[0].split(", ")) == set(
        subjects[0]
    )


def test_topics_are_recovered_from_single_clauses_and_low_frequency_terms(spark):
    rng = Random(1)
    subjects = [
        ["parcel", "courier", "van", "depot"],
        ["fee", "refund", "tax", "vat"],
        ["ui", "app", "login", "menu"],
    ]
    rows = [
        (
            subject,
            "the {} and the {} were fine".format(*rng.sample(subjects[subject], 2)),
        )
        for subject in [0, 1, 2] * 60
    ]
    frequent_noise_rows = [
        (-1, "".join(letters)) for letters in product("bcdfghjklmnpq", repeat=3)
    ] * 50
    result = assign_comment_topics(
        frame(spark, rows + frequent_noise_rows, "subject int, text string"), topics=3
    ).toPandas()
    pairs = set(zip(result.subject, result.topic))
    assert len(pairs) == result.topic.nunique() == 4 and (-1, 0) in pairs


def test_topics_align_with_hand_coded_themes(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/tracker_labels.parquet")
    comments_df = labels_df.selectExpr("response_id", "q5 AS text").dropna()
    result = (
        assign_comment_topics(comments_df)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/comment_themes.parquet"))
    )
    assert (
        pd.crosstab(result.topic, result.theme).max(axis=1).sum() / len(result) >= 0.6
    )


def test_every_free_text_answer_gets_one_topic(spark, odd_dir):
    text_answers = run_crosscheck_query(odd_dir, "typed_answers")
    result_df = jobs.comment_topics(spark, odd_dir).dropna(subset="topic")
    assert_same_rows(result_df.select(text_answers.column_names), text_answers)


def make_question(text, *choices, kind="MC"):
    return {
        "QuestionText": text,
        "QuestionType": kind,
        "Choices": {key: {"Display": label} for key, label in choices},
    }


def test_groups_reworded_questions_and_separates_unrelated_ones(spark, tmp_path):
    unrelated_questions = {
        f"QID{n}": make_question(f"How was the {subject}? Pick one.")
        for n, subject in enumerate(["app", "bill", "shop"], 5)
    }
    initial = {
        "SV_1": {
            "QID1": make_question(
                "How was the delivery?", ("1", "Good"), ("2", "-1"), ("3", "+1")
            ),
            "QID2": make_question("Your age?"),
        },
        "SV_2": {
            "QID3": make_question(
                "<b>HOW was  the delivery?</b> Pick one. ${e://Field/area}",
                ("7", "good"),
            ),
            **unrelated_questions,
        },
        "SV_3": {
            "QID1": make_question("How was the delivery?", kind="TE"),
            "QID2": make_question(""),
            "QID3": make_question(""),
            **unrelated_questions,
        },
        "SV_4": {
            "QID1": make_question(
                "How was the delivery last week?", ("1", "Good (new)")
            ),
            **unrelated_questions,
        },
    }
    edited = {
        "QID1": make_question("How was the delivery last week?", ("1", "Good (new)")),
        "QID2": make_question("Where do you live?"),
    }
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            (survey, day(0), make_definition(questions))
            for survey, questions in initial.items()
        ],
        definition_refetches=[(1, "SV_1", day(1), make_definition(edited))],
    )
    result = describe_groups(harmonised_questions(spark, data_dir)).toPandas()

    def get_multi_member_groups(df, group_column, columns):
        members = (
            {"/".join(map(str, row)) for row in group[columns].to_numpy()}
            for _, group in df.groupby(group_column)
        )
        return sorted(sorted(group) for group in members if len(group) > 1)

    assert get_multi_member_groups(
        result, "question_group", ["SurveyID", "version_no", "QID"]
    ) == [
        ["SV_1/1/QID1", "SV_1/2/QID1", "SV_2/1/QID3", "SV_3/1/QID1", "SV_4/1/QID1"],
        *(
            [f"SV_{survey}/1/{qid}" for survey in (2, 3, 4)]
            for qid in unrelated_questions
        ),
    ]
    expected_choice_group = [
        "SV_1/1/QID1-1",
        "SV_1/2/QID1-1",
        "SV_2/1/QID3-7",
        "SV_4/1/QID1-1",
    ]
    assert get_multi_member_groups(
        result, "choice_group", ["SurveyID", "version_no", "CQID"]
    ) == [expected_choice_group]
    assert set(result.query("Display == 'good'").choice_group_surveys) == {3}


def test_matching_ignores_tense_respects_word_order_and_requires_multiple_paraphrase_judgements(
    spark, tmp_path
):
    subjects = [
        "app",
        "bill",
        "shop",
        "garden centre",
        "new north garden centre cafe by car park seven",
    ]
    texts = [
        "How satisfied are you with the delivery?",
        "How satisfied were you with the delivery?",
        "How satisfied are you with the invoice?",
        "Is tea better than coffee?",
        "Is coffee better than tea?",
        *(f"{verb} you buy the product?" for verb in ("Did", "Would", "Will")),
        *(
            f"Do you use {name}?"
            for name in ("C", "C++", "C#", "vitamin A", "a vitamin")
        ),
        *(
            template.format(subject)
            for template in (
                "Describe the {}.",
                "Which answer fits the {} best?",
                "Skip the {}?",
            )
            for subject in subjects
        ),
    ]
    judged_pairs = [
        *(
            (f"Describe the {subject}.", f"Which answer fits the {subject} best?")
            for subject in subjects[:3]
        ),
        ("Describe the app.", "Skip the app?"),
    ]
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            (text, day(0), make_definition({"QID1": make_question(text)}))
            for text in texts
        ],
        question_judgements=[
            (i, a, 1, "QID1", b, 1, "QID1", True, day(0))
            for i, (a, b) in enumerate(judged_pairs)
        ]
        * 3
        + [
            (
                9 + i,
                f"Describe the {subject}.",
                1,
                "QID1",
                f"Skip the {subject}?",
                1,
                "QID1",
                True,
                DEFAULT_TRAINING_CUTOFF,
            )
            for i, subject in enumerate(subjects)
        ],
    )
    groups = (
        harmonised_questions(spark, data_dir)
        .toPandas()
        .groupby("question_group")
        .QuestionText.agg(sorted)
    )
    paraphrase_groups = [
        [f"Describe the {subject}.", f"Which answer fits the {subject} best?"]
        for subject in subjects
    ]
    assert sorted(group for group in groups if len(group) > 1) == sorted(
        [texts[:2], *paraphrase_groups]
    )


def test_distinct_co_occurring_choices_are_never_merged(spark, tmp_path):
    def make_definition_with_choices(*labels):
        return make_definition(
            {
                "QID1": make_question(
                    "How was it?", *((str(i), label) for i, label in enumerate(labels))
                )
            }
        )

    co_occurring_labels = [
        "Satisfied",
        "Very satisfied",
        "Phone",
        "Phone (mobile)",
        "Other",
        "?",
        "",
        "",
    ]
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            ("SV_A", day(0), make_definition_with_choices("Satisfied", "Phone")),
            (
                "SV_B",
                day(0),
                make_definition_with_choices(*co_occurring_labels, "Other", "?"),
            ),
        ],
        definition_refetches=[
            (
                1,
                "SV_A",
                day(1),
                make_definition_with_choices("Very satisfied", "Phone (mobile)"),
            )
        ],
    )
    result = harmonised_questions(spark, data_dir).toPandas()
    assert (
        result.choice_group.nunique()
        == result[result.SurveyID == "SV_B"].choice_group.nunique()
        == len(co_occurring_labels)
    )
    assert (result.groupby("choice_group").Display.nunique() == 1).all()


def test_groups_agree_with_held_out_judgements(spark, sample_dir):
    judgements_df = read_judgements(spark, sample_dir)
    groups = harmonised_questions(spark, sample_dir).toPandas()
    item_to_group = dict(
        zip(zip(groups.SurveyID, groups.version_no, groups.CQID), groups.choice_group)
    )
    item_to_group |= dict(
        zip(zip(groups.SurveyID, groups.version_no, groups.QID), groups.question_group)
    )
    held_out = [
        (
            item_to_group.get((row.survey_a, row.version_a, row.item_a)),
            item_to_group.get((row.survey_b, row.version_b, row.item_b)),
            row.is_same,
            "-" in row.item_a,
        )
        for row in judgements_df.dropna().distinct().collect()
        if row.judged_at >= DEFAULT_TRAINING_CUTOFF
    ]
    test_pairs = pd.DataFrame(
        held_out, columns=["a", "b", "is_same", "is_choice"]
    ).dropna()
    is_correct = (test_pairs.a == test_pairs.b) == test_pairs.is_same
    assert (
        is_correct.mean() >= 0.92
        and (
            is_correct.groupby([test_pairs.is_choice, test_pairs.is_same]).mean() >= 0.8
        ).all()
    )


def test_harmonised_trend_aggregates_repaired_selections_by_version_specific_group(
    spark, odd_dir
):
    selections = (
        run_crosscheck_query(odd_dir, "repaired_answer_keys")
        .to_pandas()
        .dropna(subset="option_id")
    )
    settings = (
        run_crosscheck_query(odd_dir, "question_settings")
        .to_pandas()
        .query("QuestionType == 'MC' and Selector in ('SAVR', 'SAHR', 'DL')")
    )
    facts = (
        run_crosscheck_query(odd_dir, "respondent_facts")
        .to_pandas()
        .dropna(subset="ended_at")
    )
    fetch_times = (
        run_crosscheck_query(odd_dir, "definition_versions")
        .to_pandas()
        .groupby("SurveyID")
        .fetched_at.agg(list)
    )
    facts["version_no"] = [
        max(
            1,
            sum(
                fetched_at <= row.started_at
                for fetched_at in fetch_times.get(row.SurveyID, [])
            ),
        )
        for row in facts.itertuples()
    ]
    joined = (
        selections.drop(columns="CQID")
        .rename(columns={"question_id": "QID", "repaired_key": "CQID"})
        .merge(settings[["SurveyID", "QID"]])
        .merge(facts)
        .merge(harmonised_questions(spark, odd_dir).toPandas())
    )
    joined["quarter"] = (
        joined.ended_at.dt.year.astype(str)
        + "-Q"
        + joined.ended_at.dt.quarter.astype(str)
    )
    expected = joined.groupby(
        ["question_group", "choice_group", "quarter"]
    ).SurveyID.agg(["size", "nunique"])
    expected["base"] = expected.groupby(["question_group", "quarter"])[
        "size"
    ].transform("sum")
    expected["share"] = expected["size"] / expected["base"]
    assert len(expected) > 10
    assert_same_rows(
        jobs.harmonised_trend(spark, odd_dir),
        expected.reset_index().itertuples(index=False),
    )
