"""Tests for passage deduplication against a brute-force sliding-window reference."""

from random import Random

import numpy as np
import pytest

from askloom.llm.arrays import splitmix64
from askloom.llm.crosschecks import REPEAT_REMOVALS_SQL
from askloom.llm.jobs import repeat_removals
from askloom.llm.recompression import compute_passage_signatures, compute_window_anchors
from askloom.llm.repeats import remove_repeats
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


def reference_kept_words(texts, window):
    first_seen, kept_words = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_seen.setdefault(" ".join(words[start : start + window]), doc_id)
            < doc_id
        ]
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        kept_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return kept_words


def generate_repetitive_texts(rng, alphabet, n_texts, max_segment_length):
    """Generate word lists that mix random words, runs, periodic patterns and slices of earlier texts."""
    texts = [rng.choices(alphabet, k=max_segment_length)]
    for _ in range(n_texts):
        words = []
        for _ in range(rng.randint(1, 5)):
            size = rng.randint(1, max_segment_length)
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            pattern = rng.choices(alphabet[:3], k=rng.randint(1, 3))
            words += rng.choice(
                [
                    source[start : start + size],
                    source[start : start + size],
                    rng.choices(alphabet, k=size),
                    (pattern * size)[:size],
                ]
            )
        texts.append(words)
    return texts


@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(1, 5), (2, 2), (7, 2), (20, 3), (50, 2), (50, 1_000), (100, 30)],
)
def test_equal_windows_have_equal_anchors_regardless_of_context(window, alphabet):
    words = sum(
        generate_repetitive_texts(
            Random(window), list(range(alphabet)), 400, 3 * window
        ),
        [],
    )
    anchors = compute_window_anchors(
        splitmix64(np.array(words, np.uint64)), window
    ).tolist()
    anchor_by_window = {}
    assert len(anchors) == len(words) - window + 1
    assert all(
        anchor_by_window.setdefault(tuple(words[start : start + window]), anchor)
        == anchor
        for start, anchor in enumerate(anchors)
    )
    assert len(anchor_by_window) < 0.9 * len(anchors)


def test_anchors_are_sparse_and_long_for_non_repetitive_text():
    anchors = compute_window_anchors(
        splitmix64(np.arange(100_000, dtype=np.uint64)), 50
    )
    assert (
        len(np.unique(anchors)) < len(anchors) / 8
        and np.median(anchors.view(np.uint64) >> 58) >= 10
    )


def test_common_phrases_rarely_cause_anchor_collisions():
    rng = Random(5)
    phrases = [list(range(start, start + 8)) for start in range(0, 1_600, 8)]
    texts = [
        splitmix64(np.array(rng.choices(phrases, k=2_000), np.uint64).ravel())
        for _ in range(2)
    ]
    left_anchors, right_anchors = (
        set(compute_window_anchors(words, 50).tolist()) for words in texts
    )
    assert len(left_anchors & right_anchors) < len(left_anchors) / 200


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1_000])
def test_signatures_are_equal_iff_passages_are_equal(alphabet):
    words = sum(
        generate_repetitive_texts(Random(alphabet), list(range(alphabet)), 60, 150), []
    )
    spans = [
        (start, start + size)
        for size in (1, 2, 3, 7, 50, 51, 120)
        for start in range(len(words) - size + 1)
    ]
    signatures = compute_passage_signatures(
        splitmix64(np.array(words, np.uint64)), *np.array(spans).T
    )
    passages = [tuple(words[start:stop]) for start, stop in spans]
    signatures = list(zip(*signatures.tolist()))
    assert (
        len(set(passages))
        == len(set(signatures))
        == len(set(zip(passages, signatures)))
        < len(spans)
    )


def test_signature_detects_single_word_edits_in_long_passage():
    passage = np.tile(np.arange(3, dtype=np.uint64), 20_000)
    edit_positions = [0, 1, 29_999, 59_998, 59_999]
    variants = np.tile(passage, (len(edit_positions) + 2, 1))
    variants[np.arange(len(edit_positions)), edit_positions] = 7
    starts = np.arange(len(variants)) * len(passage)
    signatures = list(
        zip(
            *compute_passage_signatures(
                splitmix64(variants.ravel()), starts, starts + len(passage)
            ).tolist()
        )
    )
    assert (
        signatures[-1] == signatures[-2]
        and len(set(signatures)) == len(edit_positions) + 1
    )
    assert compute_passage_signatures(passage[:0], starts[:0], starts[:0]).shape == (
        2,
        0,
    )


@pytest.mark.parametrize(("window", "alphabet"), [(50, 500), (6, 3)])
def test_remove_repeats_matches_brute_force_reference(spark, window, alphabet):
    rng = Random(window)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words)
        for words in generate_repetitive_texts(
            rng, generate_text(rng, alphabet).split(), 300, 3 * window
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:20],
        f"{generate_text(rng, 170_000)} {texts[0]}",
    ]
    rng.shuffle(texts)
    rows = by_id(remove_repeats(numbered(spark, texts), window=window))
    expected = reference_kept_words(texts, window)
    assert [words_of(row["text"]) for row in rows] == expected
    assert [row["n_words"] - row["n_removed"] for row in rows] == list(
        map(len, expected)
    )
    assert all(
        row["text"] == text for row, text in zip(rows, texts) if not row["n_removed"]
    )


def test_handles_null_and_duplicate_keys_column_collisions_and_whitespace(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (2, "x\n\ny  a b c\tz"),
        (2, "p q r s"),
        (None, "a b c"),
        (None, "u v w"),
        (3, "u v w"),
    ]
    docs_df = frame(
        spark,
        [(*row, "k", "s", "n") for row in rows],
        "doc_id int, text string, key string, spans string, n_words string",
    )
    expected = [(doc_id, text, "k", "s", len(text.split()), 0) for doc_id, text in rows]
    expected[3] = (2, "x\n\ny  z", "k", "s", 6, 3)
    assert_same_rows(remove_repeats(docs_df, window=3), expected)


def test_digests_match_sql_reference(spark, sample_dir, tmp_path):
    passage = generate_text(Random(3), 50)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {passage}",
        f"b\n {passage} c",
        passage,
        passage.rpartition(" ")[0],
    ]
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=make_document_rows(texts)),
    ):
        assert_same_rows(
            repeat_removals(spark, data_dir),
            run_duckdb_query(data_dir, REPEAT_REMOVALS_SQL),
        )
