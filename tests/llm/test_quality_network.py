"""Tests for the byte-level quality network: chunking, gradients and training."""

import math
import zlib
from random import Random

import numpy as np
import pandas as pd
import pytest

from askloom.llm.jobs import quality_scores
from askloom.llm.quality_network import (
    CHUNK,
    OVERLAP,
    QualityNetwork,
    chunks_of,
    fit_quality_network,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    by_id,
    numbered,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, frame

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    "size",
    [0, 1, CHUNK, CHUNK + 1, 2 * CHUNK - OVERLAP, 2 * CHUNK - OVERLAP + 1, 5_000],
)
def test_every_overlap_sized_window_is_contained_in_a_chunk(size):
    text = Random(size).randbytes(size)
    chunks = [chunk.tobytes() for chunk in chunks_of(text)]
    assert chunks and all(
        any(text[start : start + OVERLAP] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_gradient_matches_finite_differences():
    np_rng, rng = np.random.default_rng(0), Random(0)
    initial_weights = vars(QualityNetwork.untrained(np_rng, 0.5)).values()
    network = QualityNetwork(
        *(weights + np_rng.normal(0, 0.1, weights.shape) for weights in initial_weights)
    )
    texts = [chunks_of(generate_text(rng, size).encode()) for size in (3, 60, 150)]
    labels = np.array([1, 0, 1])

    def compute_loss(step, name, direction):
        scores = QualityNetwork(
            **vars(network) | {name: getattr(network, name) + step * direction}
        ).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in vars(network.gradient(texts, labels)).items():
        direction = np_rng.normal(size=gradient.shape)
        numerical_derivative = (
            compute_loss(1e-7, name, direction) - compute_loss(-1e-7, name, direction)
        ) / 2e-7
        assert (gradient * direction).sum() == pytest.approx(
            numerical_derivative, rel=1e-4
        )


def test_detects_noise_at_end_of_long_text(spark):
    rng = Random(1)

    def make_text(quality, n_words):
        return generate_text(rng, n_words) + ("" if quality else " $$$ ###" * 8)

    docs_df = numbered(
        spark, [make_text(doc_id % 2, rng.randint(5, 400)) for doc_id in range(200)]
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(200)),
        (0, 0),
        (None, 1),
        (3, None),
        (5, 7),
        (999, 1),
    ]
    network = fit_quality_network(
        docs_df, frame(spark, labels, LABEL_SCHEMA), max_examples=150, steps=80
    )
    scores = [
        row["score"]
        for row in by_id(
            score_quality(
                numbered(
                    spark,
                    [make_text(0, 200_000), make_text(1, 200_000), *EDGE_CASE_TEXTS],
                ),
                network,
            )
        )
    ]
    assert scores[0] < 0.3 < scores[1] and all(0 <= score <= 1 for score in scores)
    assert scores[2] == scores[3]


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(2)
    initial_weights = vars(QualityNetwork.untrained(rng, 0.5)).values()
    network = QualityNetwork(
        *(weights + rng.normal(0, 0.2, weights.shape) for weights in initial_weights)
    )
    texts = [
        chunks_of(generate_text(Random(size), size).encode()) for size in (0, 5, 900)
    ]
    for chunks, score in zip(texts, network.probabilities(texts)):
        hidden_activations = []
        for chunk in chunks:
            conv_outputs = [
                network.embedding[chunk[start : start + 8]].ravel() @ network.filters
                for start in range(CHUNK - 7)
            ]
            features = [
                max(0, max(column) + bias)
                for column, bias in zip(zip(*conv_outputs), network.filter_bias)
            ]
            hidden_activations.append(
                np.tanh(features @ network.hidden + network.hidden_bias)
            )
        pooled = [
            *map(np.mean, zip(*hidden_activations)),
            *map(max, zip(*hidden_activations)),
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-(pooled @ network.output + network.output_bias[0])))
        )


def test_learns_to_detect_localized_noise_in_long_texts(spark):
    rng = Random(3)
    texts = [generate_text(rng, 2_700) for _ in range(120)]
    docs_df = numbered(
        spark,
        [
            text[:500] + "$#" * 20 * (1 - doc_id % 2) + text[500:]
            for doc_id, text in enumerate(texts)
        ],
    )
    network = fit_quality_network(
        docs_df,
        frame(spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABEL_SCHEMA),
        steps=60,
    )
    assert [
        round(row["score"]) for row in by_id(score_quality(docs_df, network))[100:]
    ] == [0, 1] * 10


def test_text_exceeding_sample_byte_limit_is_excluded_entirely(spark):
    docs_df = numbered(spark, ["short", "long " * 100])
    labels_df = frame(spark, [(0, 1), (1, 0)], LABEL_SCHEMA)
    network = fit_quality_network(docs_df, labels_df, max_sample_bytes=99, steps=3)
    assert (
        network.filters
        == fit_quality_network(docs_df, labels_df.filter("doc_id = 0"), steps=3).filters
    ).all()


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    documents = make_document_rows(
        generate_text(Random(doc_id), 9) for doc_id in range(40)
    )
    result_dfs = []
    for flip in (0, 1):
        labels = [
            (doc_id, (doc_id + flip * (zlib.crc32(b"%d" % doc_id) % 5 == 0)) % 2)
            for doc_id in range(40)
        ]
        result_dfs.append(
            quality_scores(
                spark,
                write_corpus(tmp_path / str(flip), documents=documents, labels=labels),
            )
        )
    assert_same_rows(*result_dfs)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = frame(
        spark,
        [(1, "a text", "clash"), (1, "a text", "clash"), (None, None, None)],
        "doc_id bigint, text string, score string",
    )
    network = fit_quality_network(docs_df, frame(spark, [], LABEL_SCHEMA))
    assert_same_rows(
        score_quality(docs_df, network).select("doc_id", "score"),
        [(1, 0.5), (1, 0.5), (None, 0.5)],
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    scores = (
        quality_scores(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    held_out = scores[scores.held_out]
    accuracy_by_class = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert accuracy_by_class[1] >= 0.95 and accuracy_by_class[0] >= 0.7
