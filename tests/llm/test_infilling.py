"""Tests that fill-in-the-middle examples match a string-slicing reference and round-trip to the original text."""

import hashlib
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from askloom.llm import infilling
from askloom.llm.jobs import infill_digests
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    by_id,
    numbered,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, executed_plan, frame


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(key, text):
    """Return the expected length, format, prefix length, middle length and output for one document."""
    text, digest = text or "", sha256(f"1:{'' if key is None else key}")
    split_hash_a, split_hash_b, infill_hash, format_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    start, stop = sorted(
        (split_hash_a % (len(text) + 1), split_hash_b % (len(text) + 1))
    )
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or infill_hash % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:stop]}"
    suffix = f"<S>{text[stop:]}"
    if format_hash % 100 < 20:
        return len(text), "spm", start, stop - start, suffix + prefix + middle
    return len(text), "psm", start, stop - start, prefix + suffix + middle


def reference_digests(key, text):
    *metadata, output = reference_example(key, text)
    return key, *metadata, sha256(output), sha256(text or "")


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts, many of which contain partial sentinel tokens."""
    rng = Random(0)
    fragments = ["<", ">", "<P", "S>", "<M", "𠮷", "é", "\r\n"]
    fragment_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS * 4,
        "a <M> b",
        "<P>",
        *fragment_texts,
        generate_text(rng, 400, "east"),
    ]


@pytest.mark.parametrize("piece_chars", [1, 2, 7, infilling.PIECE_CHARS])
def test_outputs_and_restored_texts_are_independent_of_piece_size(
    spark, texts, piece_chars
):
    pieces = infilling.build_output_pieces(
        infilling.choose_split_points(numbered(spark, texts)), piece_chars=piece_chars
    )
    examples = infilling.assemble_texts(pieces)
    expected = [(key, *reference_example(key, text)) for key, text in enumerate(texts)]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(examples, expected)
    restored = infilling.restore_texts(examples, piece_chars=piece_chars)
    assert [row["text"] for row in by_id(restored, "key")] == [
        text or "" for text in texts
    ]


def test_job_computes_sample_digests_with_one_shuffle(spark, sample_dir):
    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    digests = infill_digests(spark, sample_dir)
    assert (
        digests.columns
        == "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256".split()
    )
    assert_same_rows(digests, [reference_digests(*doc.values()) for doc in docs])
    assert executed_plan(digests).count("Exchange hashpartitioning") == 1


def test_very_long_text_is_streamed_in_bounded_pieces(spark, tmp_path):
    texts = ["a𠮷é " * 700_000, None, ""]
    digests = infill_digests(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert_same_rows(digests, [reference_digests(*doc) for doc in enumerate(texts)])
    pieces = infilling.build_output_pieces(
        infilling.choose_split_points(numbered(spark, texts))
    )
    assert pieces.agg(F.max(length("piece"))).first()[0] == infilling.PIECE_CHARS


def test_handles_duplicate_rows_null_and_duplicate_keys_and_column_collisions(spark):
    rows = [
        (1, "one text"),
        (1, "one text"),
        (1, "another"),
        (None, "no key"),
        (None, "none either"),
        (-5, "minus"),
    ]
    docs = frame(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit(0) for name in ("key", "n", "form", "piece", "position")}
    )
    assert_same_rows(
        infilling.build_infill_examples(docs),
        [(key, *reference_example(key, text)) for key, text in set(rows)],
    )


def test_empty_input_returns_no_examples(spark, tmp_path):
    assert infill_digests(spark, write_corpus(tmp_path)).count() == 0


def test_supports_custom_sentinels_and_rates(spark, texts):
    sentinels = infilling.Sentinels("<|prefix|>", "<|middle|>", "<|suffix|>")
    examples = infilling.build_infill_examples(
        numbered(spark, texts), sentinels, infill_percent=100, suffix_first_percent=100
    )
    assert all(
        row["output"].startswith("<|suffix|>")
        for row in by_id(examples, "key")
        if row["n"]
    )
    restored = infilling.restore_texts(examples, sentinels, piece_chars=3)
    assert [row["text"] for row in by_id(restored, "key")] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize(
    "marks",
    [("|p|", "<m>", "<s>"), ("<a>", "<a>", "<s>"), ("[p]", "p", "<s>"), ("", "a", "b")],
)
def test_rejects_sentinels_that_are_ambiguous_after_concatenation(marks):
    with pytest.raises(ValueError, match="Sentinels"):
        infilling.Sentinels(*marks)
