"""Tests for product quantization codes and codebooks against a brute-force search using Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from askloom.llm.jobs import embedding_codes
from askloom.llm.slicing import SlicedCodebook
from askloom.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from tests.llm.support import CORPUS_SCHEMAS, by_id, write_corpus
from tests.support import assert_same_rows, frame

EMBEDDING_SCHEMA = CORPUS_SCHEMAS["embeddings"]


def reference_nearest_centroid(subvector, codebook):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_codes(data_dir):
    rows = sorted(
        pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist(),
        key=lambda row: row["vec_id"],
    )
    rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row["embedding"] or [None])
    ]
    vectors = [[math.floor(4096 * x) for x in row["embedding"]] for row in rows]
    subvector_dim = len(vectors[0]) // 8
    matches_by_subspace = []
    codebook_values = []
    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in vectors]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [
                reference_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, cluster_id in zip(subvectors, assignments)
                    if cluster_id == index
                ]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(coords) // len(cluster) for coords in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        matches_by_subspace.append(
            [
                reference_nearest_centroid(subvector, codebook)
                for subvector in subvectors
            ]
        )
        codebook_values += [str(value) for centroid in codebook for value in centroid]
    errors = [
        sum(distance for distance, _ in matches)
        for matches in zip(*matches_by_subspace)
    ]
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    codes = [
        "".join(f"{index:02x}" for _, index in matches)
        for matches in zip(*matches_by_subspace)
    ]
    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    return [
        (row["vec_id"], *code_and_error, error_by_label[row["label"]], digest)
        for row, *code_and_error in zip(rows, codes, errors)
    ]


@pytest.mark.parametrize(
    ("entries", "dimensions", "spread"),
    [(1, 3, 9), (16, 8, 2), (64, 2, 50), (200, 4, 2**60)],
)
def test_sliced_codebook_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    entries, dimensions, spread
):
    rng = np.random.default_rng(entries)
    codebook, points = (
        rng.integers(-spread, spread, (count, dimensions)) for count in (entries, 300)
    )
    indexes, distances = SlicedCodebook(codebook).nearest(points)
    assert list(zip(distances, indexes)) == [
        reference_nearest_centroid(point, codebook.tolist())
        for point in points.tolist()
    ]


def test_sliced_codebook_prunes_most_candidates_for_clustered_points():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-4000, 4000, (128, 8))
    masks = SlicedCodebook(codebook).candidates(
        codebook.repeat(5, axis=0) + rng.integers(-5, 5, (640, 8))
    )
    assert masks.dtype == np.uint64 and masks.shape == (640, 2)
    assert np.median(np.bitwise_count(masks).sum(axis=1)) == 1


def test_embedding_codes_match_reference_on_sample_data(spark, sample_dir):
    codes_df = embedding_codes(spark, sample_dir)
    assert codes_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert_same_rows(codes_df, reference_codes(sample_dir))


@pytest.mark.parametrize("count", [3, 90])
def test_handles_invalid_vectors_duplicates_ties_null_labels_and_large_values(
    spark, tmp_path, count
):
    rng = np.random.default_rng(count)
    invalid_vectors = [
        None,
        [None] * 16,
        [math.nan] + [0.0] * 15,
        [0.0] * 15 + [math.inf],
        [-math.inf] * 16,
    ]
    grid_vectors = (rng.integers(-2, 2, (count, 16)) / 4096 - 1e-6).tolist()
    vectors = [*invalid_vectors, [1e9] * 16, *grid_vectors, *grid_vectors[:1] * count]
    rows = [
        (vec_id, vector, vec_id % 3 or None) for vec_id, vector in enumerate(vectors)
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows[::-1])
    assert_same_rows(embedding_codes(spark, data_dir), reference_codes(data_dir))


@pytest.mark.parametrize("vectors", [[], [None, [], [1.0] * 5]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    data_dir = write_corpus(
        tmp_path,
        embeddings=[(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
    )
    assert embedding_codes(spark, data_dir).count() == 0


def test_handles_dimension_mismatch_null_keys_duplicates_overflow_and_column_collisions(
    spark,
):
    rows = [
        (0, [9.0] * 4, 0),
        (None, [0.0, 0.0], 0),
        (2, [1.0, 1.0], 0),
        (2, [1.0, 1.0], 0),
        (3, [3e38, -3e38], 0),
    ]
    vectors_df = frame(spark, rows, EMBEDDING_SCHEMA).withColumns(
        {name: lit("x") for name in ("code", "error", "key", "vector")}
    )
    codebooks = fit_codebooks(vectors_df, parts=2, entries=1, rounds=0)
    assert codebooks.entries.tolist() == [[[4096]], [[4096]]]
    expected = [(None, 2 * 4096**2, "x"), (2, 0, "x"), (2, 0, "x"), (3, None, "x")]
    assert_same_rows(
        encode_vectors(vectors_df, codebooks).select("vec_id", "error", "vector"),
        expected,
    )


def test_codebooks_are_independent_of_partitioning_and_decoding_returns_centroids(
    spark,
):
    points = np.random.default_rng(1).normal(size=(400, 4)).astype(np.float32)
    vectors_df = frame(
        spark,
        [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)],
        EMBEDDING_SCHEMA,
    )
    codebooks, repartitioned_codebooks = (
        fit_codebooks(
            vectors_df.repartition(n_partitions), parts=2, entries=100, rounds=2
        )
        for n_partitions in (1, 7)
    )
    assert codebooks.sha256() == repartitioned_codebooks.sha256()
    rows = by_id(
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks), "vec_id"
    )
    residuals = np.floor(np.array([row["decoded"] for row in rows]) * 4096) - np.floor(
        points.astype(float) * 4096
    )
    assert (residuals**2).sum(axis=1).tolist() == [row["error"] for row in rows]
    invalid_codes_df = frame(spark, [(None,), (b"",), (b"\x00\xff",)], "code binary")
    assert (
        decode_vectors(invalid_codes_df, codebooks).filter("decoded IS NULL").count()
        == 3
    )
