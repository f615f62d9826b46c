"""Tests for benchmark leak detection against brute-force alignment of every item and text pair."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from askloom.llm import qgrams
from askloom.llm.decontamination import drop_contaminated_docs, find_leaks
from askloom.llm.jobs import benchmark_leaks
from askloom.llm.texts import NormalizedTexts, to_code_points
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, numbered, generate_text
from tests.support import assert_same_rows, frame

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark question written for these tests.
QUESTION = (
    "Which river runs through the old town of Marrowby, and who built its first bridge?"
)


def min_edit_distance(passage, text):
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.minimum(
            row + 1, np.concatenate(([row[0] + 1], row[:-1] + (text != character)))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def edited(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize(
    ("alphabet", "error_rate", "q"),
    [("abcdefgh", 0.1, 8), ("ab", 0.1, 8), ("abcd", 0.2, 4)],
)
def test_qgram_filter_has_no_false_negatives_and_distances_are_exact(
    monkeypatch, alphabet, error_rate, q
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    rng = Random(q)

    def random_text(min_len, max_len):
        return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len)))

    items = [
        *(random_text(q, 140) for _ in range(12)),
        *(random_text(size, size) for size in (1, 7, 10, 20, 30)),
    ]
    texts = [
        random_text(0, 3) * rng.randint(0, 20)
        + edited(rng, item, rng.randint(0, len(item) // 4), alphabet)
        + random_text(0, 9)
        for item in items * 15
    ]
    index = qgrams.PassageSearch(
        [to_code_points(item) for item in items], error_rate, q
    )
    normalized = NormalizedTexts.of(texts, "L")
    actual = {}
    for matches in index.search(normalized):
        for text_idx, item_idx, edits in zip(*matches[:3]):
            actual[text_idx, item_idx] = min(
                edits, actual.get((text_idx, item_idx), edits)
            )
    distances = {
        (text_idx, item_idx): min_edit_distance(
            to_code_points(items[item_idx]), code_points
        )
        for text_idx, code_points in enumerate(normalized.each())
        for item_idx in range(len(items))
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= error_rate * len(items[pair[1]])
    }
    assert len(actual) > 50


def test_finds_edited_and_embedded_quotes_at_correct_offsets(spark):
    rng = Random(0)
    filler = generate_text(rng, 200_000)
    long_item = generate_text(rng, 200, "south")
    texts = [
        f"Quiz:  {QUESTION}",
        QUESTION.upper().replace(" ", " |\n"),
        QUESTION.replace("runs", "ran"),
        f"{filler} {QUESTION}",
        f"... {long_item[400:1_100]} ...",
        QUESTION[:40],
        QUESTION[40:],
        *EDGE_CASE_TEXTS,
    ]
    items = frame(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, long_item),
            (3, "Two Words"),
            (4, None),
            (5, "?" * 40),
        ],
        ITEM_SCHEMA,
    )
    leaks = find_leaks(numbered(spark, texts), items, block_bytes=1_000)
    expected = [
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 2),
        (3, 1, 0),
        (4, 2, None),
        (texts.index("Two Words"), 3, 0),
    ]
    assert_same_rows(leaks.select("doc_id", "item_id", "edits"), expected)
    assert leaks.filter("NOT quoted").first().coverage == pytest.approx(
        700 / len(long_item), abs=0.1
    )
    assert {
        texts[row.doc_id][row.start : row.stop]
        for row in leaks.filter("doc_id IN (0, 3)").collect()
    } == {QUESTION[:-1]}


def test_same_matching_rule_applies_to_short_and_long_items(spark):
    rng = Random(1)
    long_items = [
        "".join(rng.choices("abcdefghij", k=size)) for size in (300, 301, 5_000)
    ]
    items = [
        "Who wrote Marrowby Mill?",
        "马罗比古城的第一座桥是由谁来建造的呢",
        *long_items,
    ]
    texts = [f"Quiz: {items[0]}", f"请问{items[1]}？"]
    texts += [
        item[: len(item) * percent // 100]
        for item in long_items
        for percent in (80, 91)
    ]
    leaks = find_leaks(
        numbered(spark, texts), frame(spark, enumerate(items), ITEM_SCHEMA)
    )
    expected = [
        (0, 0, True),
        (1, 1, True),
        *((doc_id, doc_id // 2 + 1, doc_id % 2 == 1) for doc_id in range(2, 8)),
    ]
    assert_same_rows(leaks.select("doc_id", "item_id", "quoted"), expected)
    assert all(
        0.7 < row.coverage <= 0.81 for row in leaks.filter("NOT quoted").collect()
    )


@pytest.mark.parametrize(("broadcast_bytes", "scans"), [(1 << 20, 1), (1_500, 2)])
def test_item_blocks_share_one_document_scan_per_broadcast(
    spark, broadcast_bytes, scans
):
    rng = Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    items = ["".join(rng.choices("abcdef", k=60)) for _ in range(40)]
    texts = [edited(rng, item, rng.randint(0, 12), "abcdef") for item in items]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = numbered(spark, texts).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    benchmark = frame(spark, enumerate(items), ITEM_SCHEMA)
    leaks = find_leaks(
        docs, benchmark, block_bytes=200, broadcast_bytes=broadcast_bytes
    )
    distances = [
        (doc_id, item_id, min_edit_distance(to_code_points(item), to_code_points(text)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    assert_same_rows(
        leaks.select("doc_id", "item_id", "edits"),
        [(*row, int(n)) for *row, n in distances if n <= 6],
    )
    assert rows_read.value == scans * len(texts)


def test_handles_null_and_duplicate_keys_column_collisions_and_empty_benchmark(spark):
    clean_rows = [(2, "clean", 9, "x")] * 2
    docs = frame(
        spark,
        [(None, QUESTION, 9, "x"), *[(1, QUESTION, 9, "x")] * 2, *clean_rows],
        "doc_id int, text string, item_id int, edits string",
    )
    leaks = find_leaks(docs, frame(spark, [(None, QUESTION)], ITEM_SCHEMA))
    assert_same_rows(leaks.select("doc_id", "item_id"), [(None, None), (1, None)])
    assert_same_rows(drop_contaminated_docs(docs, leaks), clean_rows)
    assert find_leaks(docs, frame(spark, [], ITEM_SCHEMA)).isEmpty()


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def read_normalized_texts(table):
        return (
            pd.read_parquet(f"{sample_dir}/{table}.parquet")
            .text.str.casefold()
            .str.replace(r"\W+", " ", regex=True)
        )

    items = read_normalized_texts("benchmark").str.strip().tolist()
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents")
    ]
    actual = pd.read_parquet(f"{sample_dir}/documents.parquet").merge(
        benchmark_leaks(spark, sample_dir).toPandas()
    )
    assert actual.contaminated.tolist() == expected and any(expected)
