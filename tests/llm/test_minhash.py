"""Tests that MinHash near-duplicate groups match an exact all-pairs comparison of shingle sets."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from askloom.llm import chosen_paths, minhash
from askloom.llm.chosen_paths import SIGNATURE_LENGTH, PathPlan, find_candidate_cells
from askloom.llm.jobs import minhash_groups
from askloom.llm.minhash import group_similar_documents
from askloom.llm.shingles import (
    ExactShingleSets,
    hash_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, frame


def reference_shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_groups(texts, threshold_percent=85):
    shingle_sets = [reference_shingles(text) for text in texts]
    labels = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right) if labels[j] != labels[i] else 0
            if overlap and 100 * overlap >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (i, len(shingles), label)
        for i, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def random_words(rng, count):
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1)[0]
    return words


def make_signature_df(spark, texts):
    signatures = compute_minhash_signatures(
        hash_shingle_sets(pa.array(texts), 5), SIGNATURE_LENGTH
    )
    return frame(
        spark,
        [(i, signature.tobytes()) for i, signature in enumerate(signatures)],
        "id long, signature binary",
    )


def test_hashed_and_exact_shingle_set_sizes_match_reference():
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            "a b c d",
            "A B C D E",
            "a b c d e a b c d e",
            "É é É é É é É",
        ]
    )
    sizes = [len(reference_shingles(text)) for text in texts.to_pylist()]
    assert (
        [len(hashes) for hashes in hash_shingle_sets(texts, 5)]
        == sizes
        == np.diff(ExactShingleSets.of(texts, 5).offsets).tolist()
    )


def test_pair_is_linked_at_jaccard_threshold_but_not_below():
    words = random_words(Random(0), 104)
    for n_shingles, expected_links in ((85, 1), (84, 0)):
        shingle_sets = ExactShingleSets.of(
            pa.array([" ".join(words), " ".join(words[: n_shingles + 4])]), 5
        )
        assert shingle_sets.spanning_links(Fraction(85, 100), np.arange(2)).shape == (
            2,
            expected_links,
        )


def test_signature_agreement_matches_binomial_model():
    rng = Random(1)
    pairs = [
        (words, words[:89]) for words in (random_words(rng, 104) for _ in range(2_000))
    ]
    signatures = compute_minhash_signatures(
        hash_shingle_sets(
            pa.array([" ".join(doc) for pair in pairs for doc in pair]), 5
        ),
        SIGNATURE_LENGTH,
    )
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreement.mean() == pytest.approx(0.85 * SIGNATURE_LENGTH, abs=0.5)
    assert agreement.std() == pytest.approx(
        (0.85 * 0.15 * SIGNATURE_LENGTH) ** 0.5, rel=0.08
    )


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.9999])
def test_candidate_generation_meets_target_recall_at_threshold(spark, recall):
    rng = Random(2)
    texts = [
        " ".join(doc)
        for words in (random_words(rng, 104) for _ in range(1_000))
        for doc in (words, words[:89])
    ]
    plan = PathPlan(0.85, recall, 200)
    cells = find_candidate_cells(make_signature_df(spark, texts), plan).toPandas()
    assert (cells.groupby("hub").id.agg(lambda ids: len(set(ids // 2))) == 1).all()
    predicted_recall = (
        1 - plan.agreement_chances() @ plan.parting_chances(0) ** plan.usual_trees()
    )
    assert (
        recall
        <= cells.hub.nunique() / 1_000
        == pytest.approx(predicted_recall, abs=0.02)
    )


def test_extra_trees_are_built_only_for_sets_with_many_deep_paths(monkeypatch, spark):
    plan, grow_calls = PathPlan(0.85, 0.9999, 200), []
    deep_paths = spark.range(1_000).selectExpr("least(id, 1) AS id")

    def fake_grow(signatures, plan, trees):
        grow_calls.append((trees, sorted(row["id"] for row in signatures.collect())))
        return signatures, [deep_paths] * 6

    monkeypatch.setattr(chosen_paths, "_grow", fake_grow)
    find_candidate_cells(spark.range(3), plan)
    (initial_trees, all_ids), (extra_trees, deep_ids) = grow_calls
    assert (all_ids, deep_ids) == ([0, 1, 2], [1])
    assert [*initial_trees, *extra_trees] == list(range(plan.trees_needed(1, 6)))


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    doc_ids = docs["doc_id"].to_pylist()
    groups = reference_groups(docs["text"].to_pylist())
    actual = minhash_groups(spark, sample_dir)
    assert actual.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(
        actual,
        [(doc_ids[i], size, doc_ids[label], i == label) for i, size, label in groups],
    )


def test_groups_dense_clusters_chains_and_templates_with_small_leaves_and_blocks(spark):
    rng = Random(3)
    base = random_words(rng, 150)
    template = random_words(rng, 70)
    chain = [random_words(rng, 150)]
    for _ in range(120):
        chain.append(edited(rng, chain[-1], rng.choice((1, 2, 2, 3))))
    cluster = [edited(rng, base, rng.randint(1, 4)) for _ in range(250)]
    variants = [edited(rng, words, 2) for words in cluster[:60]]
    templated = [template + random_words(rng, rng.randint(3, 40)) for _ in range(150)]
    texts = [
        *(" ".join(words) for words in cluster + variants + chain + templated),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    actual = group_similar_documents(
        numbered(spark, texts), threshold=0.85, leaf_size=12, block_bytes=40_000
    )
    assert_same_rows(actual, reference_groups(texts))


def test_large_near_duplicate_group_needs_few_comparisons_in_bounded_tiles(
    spark, monkeypatch
):
    rng = Random(4)
    tile_sizes = []
    original_links_within = minhash._SimilarityVerifier.links_within

    def spy_links_within(verifier, tiles):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_links_within(verifier, tiles)

    monkeypatch.setattr(minhash._SimilarityVerifier, "links_within", spy_links_within)
    base = random_words(rng, 200)
    docs = numbered(spark, [" ".join(edited(rng, base, 1)) for _ in range(3_000)])
    assert (
        group_similar_documents(docs, block_bytes=250_000)
        .agg(F.max("component_id"))
        .first()[0]
        == 0
    )
    texts_per_block = 250_000 / len(" ".join(base))
    assert max(tile_sizes) < 2.5 * texts_per_block and sum(tile_sizes) < 2 * 3_000


def test_handles_null_and_duplicate_keys_duplicate_rows_long_texts_and_column_collisions(
    spark,
):
    long_doc = random_words(Random(5), 200_000)
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (7, "other"),
        (None, "alone"),
        (None, None),
        (8, " "),
        (9, " "),
    ]
    rows += [(11, " ".join(long_doc)), (10, " ".join(long_doc[20_000:]))]
    docs = frame(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit(0) for name in ("id", "key", "member", "n_shingles")}
    )
    expected = [
        (None, 1, 7),
        *[(7, 1, 7)] * 3,
        (None, 1, None),
        (None, 0, None),
        (8, 0, 8),
        (9, 0, 9),
    ]
    assert_same_rows(
        group_similar_documents(docs), [*expected, (11, 199_996, 10), (10, 179_996, 10)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert minhash_groups(spark, write_corpus(tmp_path)).count() == 0
