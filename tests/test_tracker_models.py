"""Tests for tracker weights and models, using reference calculations and held-out responses."""

import numpy as np
import pandas as pd
import pytest

from askloom.functions.cells import MISSING_MARKERS
from askloom.models.ratings import predict_from_others
from askloom.plans.tracker import jobs
from askloom.sources.tables import RATING_COLUMNS
from tests.support import (
    assert_same_rows,
    day,
    sorted_rows,
    run_crosscheck_query,
    tracker_row,
    write_tables,
)

RATINGS = list(RATING_COLUMNS)
FIELDS = ["area", "age_band", "channel"]
MAY_TIMESTAMP = "2024-05-01 10:00:00"


def make_rated_row(response_id, ratings, **cells):
    return tracker_row(response_id, **dict(zip(RATINGS, ratings)), **cells)


def generate_tracker_rows():
    """Generate responses from two latent factors, with invalid values, duplicates and a single-response quarter."""
    rng = np.random.default_rng(0)

    def maybe_corrupt(value, *invalid_values):
        return value if rng.random() < 0.96 else rng.choice([None, *invalid_values])

    rows = [
        make_rated_row(
            "R_lone",
            "12345123",
            end_date="2021-01-01 00:00:00",
            q1=5,
            area="a",
            age_band="a",
            channel="b",
        )
    ]
    for i, latent_factors in enumerate(rng.normal(3, 1.3, (300, 2))):
        rating_values = (
            (latent_factors.repeat(4) + rng.normal(0, 0.4, 8))
            .round()
            .clip(1, 5)
            .astype(int)
        )
        cells = {
            "end_date": maybe_corrupt(
                f"2024-0{rng.integers(1, 7)}-15 10:00:00",
                "2024-02-30 10:00:00",
                "5/1/2024",
            ),
            "q1": maybe_corrupt(
                rating_values[0] + rating_values[7], "11", "7.0", "N/A"
            ),
            **{
                field: maybe_corrupt(rng.choice(["a", "a", " A", "b"]), "c", "NULL")
                for field in FIELDS
            },
        }
        rows.append(
            make_rated_row(
                f"R_{i}",
                [maybe_corrupt(rating, "99", " 3", "0") for rating in rating_values],
                **cells,
            )
        )
    return rows + rows[::7]


@pytest.fixture(scope="module", params=["sample", "made_up"])
def tracker_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    targets = [
        (field, *target) for field in FIELDS for target in (("a", 0.6), ("b", 0.4))
    ]
    return write_tables(
        tmp_path_factory.mktemp("tracker"),
        tracker_codes=generate_tracker_rows(),
        weight_targets=targets,
    )


@pytest.fixture(scope="module")
def ratings(tracker_dir):
    cells = (
        pd.read_parquet(f"{tracker_dir}/tracker_codes.parquet")
        .drop_duplicates()
        .set_index("response_id")[RATINGS]
    )
    return cells.where(cells.isin(list("12345"))).astype(float)


@pytest.fixture(scope="module")
def dated(tracker_dir):
    return (
        run_crosscheck_query(tracker_dir, "dated_tracker_codes")
        .to_pandas()
        .set_index("response_id")
    )


@pytest.fixture(scope="module")
def raked(tracker_dir, dated):
    """Return the responses with reference weights computed by row-level raking."""
    targets = (
        pd.read_parquet(f"{tracker_dir}/weight_targets.parquet")
        .set_index(["field_name", "category"])
        .target_share
    )
    eligible = dated[
        np.all([dated[field].isin(targets[field].index) for field in FIELDS], axis=0)
    ]
    quarters = [
        quarter.assign(weight=1.0) for _, quarter in eligible.groupby("end_quarter")
    ]
    for quarter in quarters:
        for field in FIELDS * 20:
            target_totals = (
                len(quarter)
                * quarter[field].map(targets[field])
                / targets[field][quarter[field].unique()].sum()
            )
            quarter["weight"] *= target_totals / quarter.groupby(
                field
            ).weight.transform("sum")
    return pd.concat(quarters)


def test_raking_weights(spark, tracker_dir, raked):
    assert_same_rows(
        jobs.raking_weights(spark, tracker_dir),
        raked[["end_quarter", "weight"]].itertuples(),
    )


def test_raking_redistributes_absent_category_shares_and_skips_invalid_categories(
    spark, tmp_path
):
    shares = {
        "a": 0.3,
        "b": 0.1,
        "absent": 0.6,
        "zero": 0.0,
        "odd": float("nan"),
        "huge": float("inf"),
    }
    targets = [
        ("age_band", "x", 1.0),
        ("channel", "x", 1.0),
        *(("area", *target) for target in shares.items()),
    ]
    areas = [" A ", "b", "b", "b", "zero", "odd", "huge", "x", None]
    rows = [
        tracker_row(
            f"R_{n}", end_date=MAY_TIMESTAMP, area=area, age_band="x", channel="x"
        )
        for n, area in enumerate(areas)
    ]
    weights_df = jobs.raking_weights(
        spark, write_tables(tmp_path, tracker_codes=rows * 2, weight_targets=targets)
    )
    assert_same_rows(
        weights_df.drop("end_quarter"),
        [("R_0", 3.0), *((f"R_{n}", 1 / 3) for n in (1, 2, 3))],
    )


def test_weighted_report(spark, tracker_dir, raked):
    scored = raked.dropna(subset="given_score")
    grouping_sets = pd.concat(
        scored.assign(**dict.fromkeys(rolled_up_fields, "(all)"))
        for rolled_up_fields in ([], ["area"], ["age_band"], FIELDS)
    )
    expected = [
        (
            *key,
            len(g),
            g.given_score.mean(),
            np.average(g.given_score, weights=g.weight),
            g.weight.sum() ** 2 / (g.weight**2).sum(),
        )
        for key, g in grouping_sets.groupby(["end_quarter", "area", "age_band"])
    ]
    assert_same_rows(jobs.weighted_tracker_report(spark, tracker_dir), expected)


def test_key_drivers_match_ridge_regression(spark, tracker_dir, ratings, dated):
    expected = []
    for quarter, rows in (
        ratings.join(dated[["end_quarter", "given_score"]])
        .dropna()
        .groupby("end_quarter")
    ):
        design_matrix = np.block(
            [
                [np.ones((len(rows), 1)), rows[RATINGS].to_numpy()],
                [np.zeros((8, 1)), np.eye(8)],
            ]
        )
        coefficients = np.linalg.lstsq(
            design_matrix, np.append(rows.given_score, np.zeros(8))
        )[0]
        expected += [
            (quarter, term, value, len(rows))
            for term, value in zip(["intercept", *RATINGS], coefficients)
        ]
    assert_same_rows(jobs.key_drivers(spark, tracker_dir), expected)


def test_pca_components_match_singular_vectors(spark, tracker_dir, ratings):
    complete_cases = ratings.dropna()
    _, singular_values, components = np.linalg.svd(
        complete_cases - complete_cases.mean(), full_matrices=False
    )
    expected = [
        (
            i + 1,
            name,
            loading * np.sign(components[i, 0]),
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )
        for i in (0, 1)
        for name, loading in zip(RATINGS, components[i])
    ]
    assert_same_rows(jobs.rating_components(spark, tracker_dir), expected)


def test_pca_requires_two_distinct_responses_and_first_nonzero_loading_is_positive(
    spark, tmp_path
):
    zero_variance_rows = [
        make_rated_row("R_1", "33333333"),
        make_rated_row("R_2", "33333333"),
        make_rated_row("R_3", [*"1111111", "99"]),
    ]
    assert (
        jobs.rating_components(
            spark, write_tables(tmp_path / "alike", tracker_codes=zero_variance_rows)
        ).count()
        == 0
    )
    varied_dir = write_tables(
        tmp_path / "varied",
        tracker_codes=[*zero_variance_rows, make_rated_row("R_4", "33153333")],
    )
    first_component_df = jobs.rating_components(spark, varied_dir).filter(
        "component = 1 and loading != 0"
    )
    assert_same_rows(
        first_component_df, [(1, "q2_3", 0.5**0.5, 1.0), (1, "q2_4", -(0.5**0.5), 1.0)]
    )


def reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(60):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(4)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_segmentation_cost_matches_best_of_ten_reference_k_means_runs(
    spark, tracker_dir, ratings
):
    result = (
        jobs.respondent_segments(spark, tracker_dir).toPandas().set_index("response_id")
    )
    complete_cases = ratings.dropna()
    assert sorted(result.index) == sorted(complete_cases.index)
    centroid_offsets = complete_cases - complete_cases.groupby(
        result.segment
    ).transform("mean")
    assert np.allclose(
        result.distance[complete_cases.index], np.linalg.norm(centroid_offsets, axis=1)
    )
    assert list(result.segment.value_counts().index) == [0, 1, 2, 3]
    assert (result.distance**2).sum() <= 1.005 * min(
        reference_k_means_cost(complete_cases.to_numpy(), seed) for seed in range(10)
    )
    assert_same_rows(jobs.respondent_segments(spark, tracker_dir), result.itertuples())


def test_segmentation_handles_fewer_rating_patterns_than_segments(spark, tmp_path):
    rows = [
        make_rated_row("R_1", "11111111"),
        make_rated_row("R_2", "55555555"),
        make_rated_row("R_3", "55555555"),
        make_rated_row("R_4", "5555555"),
    ]
    segments_df = jobs.respondent_segments(
        spark, write_tables(tmp_path, tracker_codes=rows)
    )
    assert_same_rows(segments_df, [("R_1", 1, 0.0), ("R_2", 0, 0.0), ("R_3", 0, 0.0)])


def test_imputation_outperforms_statement_mean_baseline(spark, tracker_dir, ratings):
    result = (
        jobs.rating_imputation(spark, tracker_dir)
        .toPandas()
        .pivot(index="response_id", columns="statement")
    )
    observed = ratings.dropna(how="all").sort_index()
    assert np.array_equal(result.observed, observed, equal_nan=True)
    assert np.array_equal(result.completed, observed.fillna(result.predicted))
    assert result.predicted.stack().between(1, 5).all()
    model_rmse, baseline_rmse = (
        np.nanmean((prediction - observed) ** 2) ** 0.5
        for prediction in (result.predicted, observed.mean())
    )
    assert model_rmse <= 0.6 * baseline_rmse


def test_rating_prediction_has_no_target_leakage():
    means = np.full(3, 3.0)
    covariance = np.full((3, 3), 0.5) + 0.5 * np.eye(3)
    predicted = predict_from_others(
        np.array([[1, 4, 5], [5, 4, 5], [np.nan, 4, 5], [2, np.nan, np.nan]]),
        means,
        covariance,
    )
    assert predicted[:, 0] == pytest.approx([4, 4, 4, 3])


def test_breakoff_risk_auc_and_calibration_on_held_out_responses(spark, sample_dir):
    held_out = jobs.breakoff_risk(spark, sample_dir).toPandas().query("is_test")
    positive_scores, negative_scores = (
        held_out.risk[held_out.broke_off == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert len(held_out) >= 400
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65
    assert held_out.risk.mean() == pytest.approx(held_out.broke_off.mean(), abs=0.05)


def test_breakoff_risk_ignores_held_out_outcomes_and_handles_unseen_categories(
    spark, tmp_path
):
    def predict_held_out_risks(name, training_rows, finished):
        held_out_rows = [
            tracker_row(
                f"T_{n}",
                start_date="2024-07-01 00:00:00",
                finished=finished,
                device=device,
            )
            for n, device in enumerate(["phone", " PHONE", "watch", None])
        ]
        data_dir = write_tables(
            tmp_path / name,
            tracker_codes=[
                *training_rows,
                *held_out_rows,
                tracker_row("X", start_date=MAY_TIMESTAMP, finished="True"),
            ],
        )
        return [
            risk
            for _, risk in sorted_rows(
                jobs.breakoff_risk(spark, data_dir)
                .filter("is_test")
                .select("response_id", "risk")
            )
        ]

    training_rows = [
        tracker_row(
            f"R_{n}",
            start_date=MAY_TIMESTAMP,
            finished=n % 2,
            device=["phone", "laptop"][n % 2],
        )
        for n in range(40)
    ]
    phone_risk, uppercase_phone_risk, unseen_risk, missing_risk = (
        predict_held_out_risks("finishing", training_rows, 1)
    )
    assert 1 > phone_risk == uppercase_phone_risk > unseen_risk == missing_risk > 0
    assert predict_held_out_risks("quitting", training_rows, 0) == pytest.approx(
        [phone_risk, uppercase_phone_risk, unseen_risk, missing_risk]
    )
    assert predict_held_out_risks("nothing_to_learn", [], 0) == [0.5] * 4


def test_theme_coding_accuracy_on_held_out_comments(spark, sample_dir):
    result = jobs.comment_theme_coding(spark, sample_dir).toPandas()
    comments = (
        pd.read_parquet(f"{sample_dir}/tracker_labels.parquet")
        .drop_duplicates()
        .dropna(subset="q5")
    )
    assert sorted(result.response_id) == sorted(
        comments.response_id[~comments.q5.isin(MISSING_MARKERS)]
    )
    held_out = result.query("is_test")
    assert len(held_out) >= 80 and result.predicted_theme.notna().all()
    assert (held_out.predicted_theme == held_out.coded_theme).mean() >= 0.7


def test_theme_coding_uses_latest_label_and_excludes_held_out_themes_from_training(
    spark, tmp_path
):
    comments = [
        tracker_row(f"R_{n}", q5=text)
        for n, text in enumerate(["late parcel", "rude clerk", "LATE PARCEL", "N/A"])
    ]
    codings = [
        ("R_0", "app", day(1)),
        ("R_0", "price", day(2)),
        ("R_0", "delivery", day(2)),
        ("R_1", "staff", day(2)),
    ]
    held_out = [("R_2", "secret", day(182)), ("R_9", "orphan", day(1))]
    result_df = jobs.comment_theme_coding(
        spark,
        write_tables(
            tmp_path / "a", tracker_labels=comments, comment_themes=codings + held_out
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("R_0", "delivery", False, "delivery"),
            ("R_1", "staff", False, "staff"),
            ("R_2", "secret", True, "delivery"),
        ],
    )
    untrained_result_df = jobs.comment_theme_coding(
        spark,
        write_tables(tmp_path / "b", tracker_labels=comments, comment_themes=held_out),
    )
    assert_same_rows(untrained_result_df.select("predicted_theme"), [(None,)] * 3)


def test_single_training_example_predicts_same_theme_for_all_comments(spark, tmp_path):
    labels = [tracker_row("R_1", q5="late parcel"), tracker_row("R_2", q5="rude clerk")]
    data_dir = write_tables(
        tmp_path, tracker_labels=labels, comment_themes=[("R_1", "delivery", day(0))]
    )
    assert [
        row.predicted_theme
        for row in jobs.comment_theme_coding(spark, data_dir).collect()
    ] == ["delivery"] * 2
