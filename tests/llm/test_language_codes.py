"""Tests for language identification: error-correcting codewords, decoding and held-out accuracy."""

import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from askloom.llm.jobs import language_predictions
from askloom.llm.language_codes import (
    LanguageCode,
    codewords,
    fit_language_code,
    identify_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    numbered,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, frame

EXAMPLE_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def code(spark):
    rng = Random(0)
    rows = [
        (language, generate_text(rng, 80, language))
        for language in SYLLABLES
        for _ in range(200 if language == "west" else 8)
    ]
    return fit_language_code(
        frame(
            spark,
            [*rows, (None, "unlabelled"), ("mute", None), ("mute", "123")],
            EXAMPLE_SCHEMA,
        ).repartition(3)
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 7, 16])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(
    n_languages,
):
    codebook = codewords(n_languages)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.5
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


@pytest.mark.parametrize("n_languages", [17, 100, 150, 1_000])
def test_many_languages_get_short_codewords_with_large_hamming_distance(n_languages):
    codebook = codewords(n_languages)
    distances = (codebook.shape[1] - codebook @ codebook.T)[
        np.triu_indices(n_languages, 1)
    ] / 2
    assert (
        codebook.shape[1] <= 5 * np.ceil(np.log2(n_languages))
        and distances.min() >= 0.3 * codebook.shape[1]
    )
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_small_model_classifies_150_languages(spark):
    # The languages are synthetic: each has its own vocabulary built from its own syllables.
    rng, rows = Random(150), []
    for lang_idx in range(150):
        syllables = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 3)))
            for _ in range(30)
        ]
        vocabulary = [
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(200)
        ]
        rows += [
            (f"l{lang_idx}", " ".join(rng.choices(vocabulary, k=120)), doc_idx < 2)
            for doc_idx in range(10)
        ]
    docs = spark.createDataFrame(rows, "lang string, text string, held_out boolean")
    model = fit_language_code(docs.filter("NOT held_out"))
    correct_df = identify_language(docs.filter("held_out"), model).filter(
        "lang_pred = lang"
    )
    assert len(model.languages) == 150 and model.evidence.nbytes < 48 << 20
    assert correct_df.filter("NOT ambiguous").count() >= 0.98 * 300


def test_scores_match_reference_classifier_and_decoder(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[i : i + size]
            for size in range(1, 5)
            for i in range(len(text) + 3 - size)
        )

    rng = Random(3)
    languages = ["east", "isle", "west"]
    codebook = codewords(3)
    examples = {language: generate_text(rng, 15, language) for language in languages}
    ngram_counts = [count_ngrams(text) for text in examples.values()]

    def likelihood(ngram, bit, sign):
        return 1e-6 + np.mean(
            [
                counts[ngram] / counts.total()
                for counts, codeword in zip(ngram_counts, codebook)
                if codeword[bit] == sign
            ]
        )

    def margin(text, bit):
        log_odds = sum(
            n * np.log(likelihood(ngram, bit, 1) / likelihood(ngram, bit, -1))
            for ngram, n in count_ngrams(text).items()
        )
        return log_odds / (count_ngrams(text).total() + 20)

    texts = [
        f"{generate_text(rng, 4, primary)} {generate_text(rng, 2, secondary)}"
        for primary in languages
        for secondary in languages
    ]
    model = fit_language_code(frame(spark, examples.items(), EXAMPLE_SCHEMA))
    for row in by_id(identify_language(numbered(spark, texts), model)):
        margins = np.array([margin(row["text"], bit) for bit in range(3)])
        scores = [
            np.prod(1 / (1 + np.exp(-codeword * margins))) for codeword in codebook
        ]
        assert row["lang_pred"] == languages[np.argmax(scores)]
        assert row["score"] == pytest.approx(max(scores) / sum(scores), abs=0.01)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    results = []
    for held_out_label in ("west", "other"):
        true_labels = {key: ["west", "east"][key % 2] for key in range(30)}
        labels = {
            key: held_out_label if zlib.crc32(b"%d" % key) % 4 == 2 else lang
            for key, lang in true_labels.items()
        }
        documents = [
            (key, generate_text(Random(key), 9, lang), labels[key], "web", 0)
            for key, lang in true_labels.items()
        ]
        results.append(
            language_predictions(
                spark, write_corpus(tmp_path / held_out_label, documents=documents)
            )
        )
    assert_same_rows(*results)


def test_unseen_languages_and_random_letters_are_flagged_as_foreign(spark, sample_dir):
    rng = Random(4)
    texts = [
        "Tänään on kaunis päivä ja me menemme yhdessä järven rannalle uimaan sekä syömään hyvää ruokaa",
        "Сегодня хорошая погода и мы идём гулять в парк с друзьями",
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)
        ),
    ]
    model = fit_language_code(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    for row in by_id(identify_language(numbered(spark, texts), model)):
        assert (
            row["foreign"] and row["ambiguous"] and row["lang_pred"] in model.languages
        )


def test_decoder_corrects_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(5)
    model = LanguageCode(list("abcde"), codebook, np.zeros(0), np.ones(codebook.shape))
    differing_bits = np.flatnonzero(codebook[1] != codebook[2])
    margins = codebook[1:2].astype(float)
    margins[0, differing_bits[:3]] *= -1
    assert model.decode(margins).argmax() == 1
    margins[0, differing_bits[3:5]] *= -1
    assert model.decode(margins).argmax() == 2
    model.reliability[1, differing_bits[:5]] = 0.1
    assert model.decode(margins).argmax() == 1


def test_classifies_unseen_texts_despite_class_imbalance(spark, code):
    rng = Random(1)
    expected = sorted(SYLLABLES) * 10
    predictions = by_id(
        identify_language(
            numbered(
                spark, [generate_text(rng, 12, language) for language in expected]
            ),
            code,
        )
    )
    assert code.languages == sorted(SYLLABLES)
    assert [(row["lang_pred"], row["ambiguous"]) for row in predictions] == [
        (language, False) for language in expected
    ]


def test_prediction_uses_full_text_and_even_language_mix_is_ambiguous(spark, code):
    rng = Random(2)
    texts = [
        f"{generate_text(rng, 2_000, 'east')} {generate_text(rng, 200_000, 'lake')}",
        f"{generate_text(rng, 300, 'east')} {generate_text(rng, 300, 'isle')}",
    ]
    long_row, mixed_row = by_id(
        identify_language(numbered(spark, texts), code, min_lead=0.8)
    )
    assert (long_row["lang_pred"], long_row["ambiguous"]) == ("lake", False)
    assert {mixed_row["lang_pred"], mixed_row["runner_up"]} == {
        "east",
        "isle",
    } and mixed_row["ambiguous"]


def test_only_texts_without_letters_are_undetermined(spark, code):
    for row in by_id(
        identify_language(numbered(spark, [*EDGE_CASE_TEXTS, "12 ½ ́ 🙂"]), code)
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in SYLLABLES, row["lang_pred"] == "und") == (
            has_letter,
            not has_letter,
        )
        assert (
            0 < row["score"] <= 1
            if has_letter
            else row["score"] == 0 and row["ambiguous"]
        )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], ("und", 0.0, True)),
        ([("a", "word")], ("a", 1.0, False)),
        ([("b", "word"), ("a", "word")], ("a", 0.5, True)),
    ],
)
def test_handles_empty_training_set_single_language_and_ties(spark, examples, expected):
    docs = frame(spark, [("text", "clash")] * 2, "text string, score string")
    predictions = identify_language(
        docs, fit_language_code(frame(spark, examples, EXAMPLE_SCHEMA))
    )
    assert_same_rows(
        predictions.select("lang_pred", "score", "ambiguous"), [expected] * 2
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions = (
        language_predictions(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98 and predictions.ambiguous.mean() < 0.01
