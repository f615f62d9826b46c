"""Linear models of the tracker's eight ratings, fitted from a Gram matrix computed in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    expr,
    inline,
    lit,
    pandas_udf,
    struct,
)

from askloom.analysis.tracker import get_tracker_responses
from askloom.session import materialize, register_pickle_by_value
from askloom.sources.tables import RATING_COLUMNS

register_pickle_by_value(__name__)

LOWEST_RATING, HIGHEST_RATING = 1, 5
_MIDPOINTS = {**dict.fromkeys(RATING_COLUMNS, 3), "q1": 5}
_MIN_VARIANCE = 0.05
_NEGLIGIBLE_LOADING = 1e-9


def _gram_upper_triangle(terms: Sequence[str], agg_func: str = "sum") -> Column:
    """Aggregate the upper triangle of the Gram matrix of an intercept and `terms`, in row-major order."""
    pairs = combinations_with_replacement(["1", *terms], 2)
    return expr(
        "array({})".format(", ".join(f"{agg_func}({a} * {b})" for a, b in pairs))
    ).alias("products")


def _to_symmetric_matrix(
    upper_triangle: Sequence, size: int, dtype: type = float
) -> np.ndarray:
    matrix = np.zeros((size, size), dtype)
    upper_idx = np.triu_indices(size)
    matrix[upper_idx] = matrix.T[upper_idx] = upper_triangle
    return matrix


def _compute_centred_moments(
    products: np.ndarray, n_variables: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, means and scatter matrix.

    Uses integer arithmetic until the final division to avoid catastrophic cancellation.
    """
    gram = _to_symmetric_matrix(
        [int(value) for value in products], n_variables + 1, object
    )
    n, totals = gram[0, 0], gram[0, 1:]
    return (
        n,
        (totals / n).astype(float),
        ((n * gram[1:, 1:] - np.outer(totals, totals)) / n).astype(float),
    )


def fit_key_drivers(codes: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of the recommendation score on the ratings for each quarter."""

    def fit_quarter(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        n, means, scatter = _compute_centred_moments(
            sums["products"][0], len(RATING_COLUMNS) + 1
        )
        slopes = np.linalg.solve(
            scatter[:-1, :-1] + penalty * np.eye(len(RATING_COLUMNS)), scatter[:-1, -1]
        )
        terms = zip(
            ["intercept", *RATING_COLUMNS], [means[-1] - means[:-1] @ slopes, *slopes]
        )
        return pd.DataFrame(
            [(*key, term, coefficient, n) for term, coefficient in terms]
        )

    variables = [*RATING_COLUMNS, "q1"]
    sums = (
        get_tracker_responses(codes, "end_quarter", *variables)
        .dropna()
        .groupBy("end_quarter")
        .agg(_gram_upper_triangle(variables))
    )
    schema = "end_quarter string, term string, coefficient double, responses bigint"
    return sums.groupBy("end_quarter").applyInPandas(fit_quarter, schema)


def compute_rating_pca(codes: DataFrame, n_components: int = 2) -> DataFrame:
    """Return the loadings and explained variance ratio of the ratings' top principal components."""

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for products in (
            products for batch in batches for products in batch["products"]
        ):
            _, _, scatter = _compute_centred_moments(products, len(RATING_COLUMNS))
            if not scatter.any():
                continue
            eigenvalues, eigenvectors = np.linalg.eigh(scatter)
            for component in range(1, n_components + 1):
                eigenvector, variance_ratio = (
                    eigenvectors[:, -component],
                    max(eigenvalues[-component], 0) / scatter.trace(),
                )
                eigenvector = np.where(
                    np.abs(eigenvector) > _NEGLIGIBLE_LOADING, eigenvector, 0
                )
                loadings = (
                    eigenvector * np.sign(eigenvector[eigenvector.nonzero()][0]) + 0.0
                )
                yield pd.DataFrame(
                    [
                        (component, *loading, variance_ratio)
                        for loading in zip(RATING_COLUMNS, loadings)
                    ]
                )

    sums = (
        get_tracker_responses(codes, *RATING_COLUMNS)
        .dropna()
        .agg(_gram_upper_triangle(RATING_COLUMNS))
        .filter("products[0] > 1")
    )
    return sums.mapInPandas(
        decompose,
        "component int, statement string, loading double, explained_share double",
    )


def predict_from_others(
    values: np.ndarray, means: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Return the best linear prediction of each entry from the other non-NaN entries in its row."""
    centred = values - means
    is_observed = ~np.isnan(values)
    predicted = np.zeros_like(centred)
    patterns, row_pattern_ids = np.unique(is_observed, axis=0, return_inverse=True)
    for pattern_id, pattern in enumerate(patterns):
        row_mask = row_pattern_ids.ravel() == pattern_id
        observed = centred[np.ix_(row_mask, pattern)]
        precision = np.linalg.inv(covariance[np.ix_(pattern, pattern)])
        precision_weighted = observed @ precision
        predicted[np.ix_(row_mask, ~pattern)] = (
            precision_weighted @ covariance[np.ix_(pattern, ~pattern)]
        )
        predicted[np.ix_(row_mask, pattern)] = (
            observed - precision_weighted / precision.diagonal()
        )
    return predicted + means


def _estimate_mean_and_covariance(
    responses: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the means and covariance of the ratings and score from pairwise-complete observations."""
    centred_terms = [f"({name} - {midpoint})" for name, midpoint in _MIDPOINTS.items()]
    mean_products = responses.agg(_gram_upper_triangle(centred_terms, "avg")).first()[
        "products"
    ]
    moments = _to_symmetric_matrix(np.array(mean_products, float), len(_MIDPOINTS) + 1)
    mean_offsets = np.nan_to_num(moments[0, 1:])
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(moments[1:, 1:] - np.outer(mean_offsets, mean_offsets))
    )
    return (
        mean_offsets + list(_MIDPOINTS.values()),
        eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T,
    )


def impute_ratings(codes: DataFrame) -> DataFrame:
    """Impute missing ratings for responses with at least one rating.

    Returns eight rows per response, one per rating, with its `observed`, `predicted` and `completed` values.
    """
    responses = materialize(get_tracker_responses(codes, *_MIDPOINTS)).dropna(
        how="all", subset=RATING_COLUMNS
    )
    means, covariance = _estimate_mean_and_covariance(responses)

    @pandas_udf("array<double>")
    def predict(answers: pd.DataFrame) -> pd.Series:
        predicted = predict_from_others(answers.to_numpy(float), means, covariance)[
            :, : len(RATING_COLUMNS)
        ]
        return pd.Series(list(predicted.clip(LOWEST_RATING, HIGHEST_RATING).round(6)))

    rating_arrays = responses.select(
        "response_id",
        lit(list(RATING_COLUMNS)).alias("statement"),
        array(*RATING_COLUMNS).alias("observed"),
        predict(struct(*_MIDPOINTS)).alias("predicted"),
    )
    ratings = rating_arrays.select(
        "response_id", inline(arrays_zip("statement", "observed", "predicted"))
    )
    return ratings.withColumn("completed", coalesce("observed", "predicted"))
