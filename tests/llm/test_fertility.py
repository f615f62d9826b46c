"""Tests for word counts, tokenizer fertility metrics and the threshold bands used to filter on them."""

import math
from collections import Counter
from random import Random

import pandas as pd
import pytest

from askloom.llm.crosschecks import BASE_COUNTS_SQL
from askloom.llm.fertility import apply_bands, fit_bands, measure_fertility
from askloom.llm.jobs import fertility_verdicts
from askloom.llm.tasks import materialize
from askloom.llm.vocabularies import (
    BYTE_RANKS,
    SENTENCEPIECE_MODEL,
    make_byte_encoder,
    load_byte_ranks,
    load_sentencepiece_processor,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    by_id,
    numbered,
    generate_text,
    run_duckdb_query,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, frame


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_counts_match_python_and_sql_references(spark, tmp_path):
    rng = Random(0)
    ngram = "a b c d e f g h"
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randint(7, 60))) for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        ngram,
        ngram,
        f"{ngram} {generate_text(rng, 37)} {ngram}",
        f"{ngram} {generate_text(rng, 38)} {ngram}",
    ]
    data_dir = write_corpus(tmp_path, documents=make_document_rows(texts))
    expected = run_duckdb_query(data_dir, BASE_COUNTS_SQL)
    assert_same_rows(
        fertility_verdicts(spark, data_dir).select(expected.column_names), expected
    )
    assert_same_rows(
        expected,
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_partial_character_tokens_count_as_byte_fallback(spark):
    ranks = load_byte_ranks(read_vocabulary(BYTE_RANKS))
    encode = make_byte_encoder(ranks)
    text_by_rank = {
        rank: token.decode(errors="replace") for token, rank in ranks.items()
    }
    texts = [text for text in EDGE_CASE_TEXTS if words_of(text)]
    for row in by_id(
        measure_fertility(numbered(spark, texts), vocabularies=[BYTE_RANKS])
    ):
        tokens = [
            text_by_rank[rank]
            for word in words_of(row["text"])
            for rank in encode(f" {word}")
        ]
        assert row["chars_per_token"] == pytest.approx(row["word_chars"] / len(tokens))
        assert row["byte_share"] == pytest.approx(
            sum("\ufffd" in token for token in tokens) / len(tokens)
        )


def test_metrics_match_sentencepiece_tokenizer(spark):
    processor = load_sentencepiece_processor(read_vocabulary(SENTENCEPIECE_MODEL))
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 150_000)]
    for row in by_id(
        measure_fertility(numbered(spark, texts), vocabularies=[SENTENCEPIECE_MODEL])
    ):
        words = words_of(row["text"])
        ids = [token for word in words for token in processor.encode(word)]
        actual = row["chars_per_token"], row["byte_share"], row["token_entropy"]
        if not ids:
            assert actual == (None, None, None)
            continue
        entropy = -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )
        assert actual == pytest.approx(
            (
                len("".join(words)) / len(ids),
                sum(processor.is_byte(ids)) / len(ids),
                entropy,
            )
        )


def test_bands_are_fitted_per_language_or_script(spark):
    rng = Random(2)
    typical_docs = [
        (language, generate_text(rng, 300, language))
        for language in ("west", "east")
        for _ in range(40)
    ]
    docs_by_reason = {
        "short_tokens": (
            "west",
            " ".join(
                "".join(rng.choices("qxzjQXZJ0123456789", k=7)) for _ in range(300)
            ),
        ),
        "byte_fallback": (
            "west",
            " ".join(
                "".join(chr(rng.randint(0x1401, 0x1600)) for _ in range(4))
                for _ in range(300)
            ),
        ),
        "low_entropy": (
            "west",
            " ".join(rng.choices(["th", "er", "ing", "ed"], k=300)),
        ),
        "no_letters": ("west", " ".join(map(str, range(300)))),
        "base_rules": ("west", "too short"),
        None: (None, generate_text(rng, 300, "east")),
    }
    rows = [(None, *doc) for doc in typical_docs] + [
        (reason, *doc) for reason, doc in docs_by_reason.items()
    ]
    rows.append(("short_tokens", "lone", docs_by_reason["short_tokens"][1]))
    metrics_df = materialize(
        measure_fertility(
            frame(spark, rows, "expected string, lang string, text string")
        )
    )
    results = apply_bands(metrics_df, fit_bands(metrics_df)).collect()
    assert [row.rejected_by for row in results] == [row.expected for row in results]
    assert all(row.kept == (row.expected is None) for row in results)
    assert {row.band for row in results} == {
        "lang:west",
        "lang:east",
        "lang:lone",
        "script:Cyrillic",
    }


def test_overwrites_colliding_columns_and_preserves_duplicate_rows(spark):
    docs = frame(
        spark,
        [(None, "a b", "x", "y", "z")] * 2,
        "doc_id bigint, text string, n_words string, KEPT string, band string",
    )
    metrics_df = measure_fertility(docs)
    actual = apply_bands(metrics_df, fit_bands(metrics_df, None), None)
    assert_same_rows(
        actual.select("doc_id", "n_words", "kept", "band"),
        [(None, 2, False, "script:Latin")] * 2,
    )


def test_keeps_high_quality_sample_documents_and_rejects_most_others(spark, sample_dir):
    results = (
        fertility_verdicts(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    keep_rate = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.3
