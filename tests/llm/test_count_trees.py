"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

from random import Random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from askloom.llm.count_trees import (
    EDITS_SCHEMA,
    CountTree,
    SegmentCounter,
    apply_edits,
    count_tokens,
    with_edits,
)
from askloom.llm.vocabularies import (
    BYTE_RANKS,
    MULTILINGUAL_BYTE_RANKS,
    make_byte_encoder,
    load_byte_ranks,
    read_vocabulary,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, numbered, generate_text
from tests.support import assert_same_rows, frame

ENCODE = make_byte_encoder(load_byte_ranks(read_vocabulary(BYTE_RANKS)))
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"ab1 \n\t.,'é日。 \x1c", "'s", "'ll", "  ", "the", "ing", "🙂"]),
    max_size=30,
).map("".join)
EDIT_LOG_SCHEMA = "doc_id bigint, edit_no int, start int, deleted int, inserted string"


@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(0, 12), TEXT_STRATEGY), max_size=6
    ),
    st.integers(1, 6),
)
@settings(max_examples=1_000, deadline=None, derandomize=True)
def test_tree_is_consistent_after_each_edit(text, edits, segment_chars):
    counter = SegmentCounter(ENCODE, segment_chars)
    tree = counter.build(text)
    for start, deleted, inserted in edits:
        expected = text[:start] + inserted + text[start + deleted :]
        text, _ = counter.edit(text, tree, start, deleted, inserted)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            len(ENCODE(expected)),
        )
        assert tree == CountTree.over(
            list(zip(tree.chars, tree.tokens))[len(tree.chars) // 2 :]
        )


def test_counts_tokens_in_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(0), 60_000), " " * 1_200_000 + "x"]
    counts = [row["n_tokens"] for row in by_id(count_tokens(numbered(spark, texts)))]
    assert counts == [*(len(ENCODE(text or "")) for text in texts[:-1]), 1_200_000]


def test_edit_log_is_applied_in_order_and_reencoded_incrementally(spark):
    long_text = generate_text(Random(1), 20_000)
    edit_log = [
        (0, 2, 70_000, 5, "ing, twice"),
        *[(0, 1, 10, 0, "new ")] * 2,
        (1, 1, 99, 99, "'ll"),
        (2, 1, -4, None, "born"),
        (3, 1, None, 1, "skipped"),
        (None, 1, 0, 1, "nobody's"),
    ]
    counts_df = count_tokens(
        numbered(spark, [long_text, "we", None, None, "untouched"])
    )
    rows = by_id(
        apply_edits(with_edits(counts_df, frame(spark, edit_log, EDIT_LOG_SCHEMA)))
    )
    after_first_edit = long_text[:10] + "new " + long_text[10:]
    assert [row["text"] for row in rows] == [
        after_first_edit[:70_000] + "ing, twice" + after_first_edit[70_005:],
        "we'll",
        "born",
        None,
        "untouched",
    ]
    assert [row["n_tokens"] for row in rows] == [
        len(ENCODE(row["text"] or "")) for row in rows
    ]
    assert 0 < rows[0]["n_encoded_chars"] < 600 and rows[4]["n_encoded_chars"] == 0


def test_stale_and_missing_trees_are_rebuilt(spark):
    docs = frame(
        spark,
        [("old", "clash", [None])] * 2,
        f"text string, n_tokens string, edits {EDITS_SCHEMA}",
    )
    stale_df = count_tokens(docs).withColumn("text", lit("a newer text"))
    missing_df = stale_df.withColumn("count_tree", when(lit(False), col("count_tree")))
    assert_same_rows(
        apply_edits(stale_df.union(missing_df)).select("n_tokens", "n_encoded_chars"),
        [(3, 12)] * 4,
    )


def test_tree_is_invalidated_by_same_length_text_change_or_different_vocabulary(spark):
    docs = frame(spark, [("the same size", [])], f"text string, edits {EDITS_SCHEMA}")
    changed_df = count_tokens(docs).withColumn("text", lit("q#z 9$x!k&j^v"))
    other_vocab_df = count_tokens(
        docs.withColumn("text", lit("Привет, мир")), ranks_path=MULTILINGUAL_BYTE_RANKS
    )
    assert all(
        row.n_tokens == len(ENCODE(row.text))
        for row in apply_edits(changed_df.union(other_vocab_df)).collect()
    )


def test_whitespace_run_splitting_matches_published_pattern():
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = load_byte_ranks(read_vocabulary(BYTE_RANKS))
    reference_encode = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    texts = [
        f"a{whitespace * size}{suffix}"
        for whitespace in " \n"
        for size in range(800)
        for suffix in ("", "b", " b")
    ]
    assert all(ENCODE(text) == reference_encode(text) for text in texts)
    rare_characters = "a ".join(map(chr, range(0x10000, 0x40000)))
    assert ENCODE(rare_characters) == reference_encode(rare_characters)


def test_empty_input_returns_no_counts(spark):
    assert (
        apply_edits(
            with_edits(
                count_tokens(numbered(spark, [])), frame(spark, [], EDIT_LOG_SCHEMA)
            )
        ).collect()
        == []
    )
