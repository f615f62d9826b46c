"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from askloom.llm.components import find_connected_components
from askloom.llm.jobs import simhash_groups
from askloom.llm.pigeonhole import (
    allocate_thresholds,
    choose_num_parts,
    plan_search,
    spanning_links,
)
from askloom.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, frame


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def make_fingerprint_df(spark, fingerprints):
    return frame(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "fingerprint long",
    ).repartition(3)


def test_simhash_groups_match_reference(spark, tmp_path):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "École",
        "école",
        generate_text(rng, 200_000),
    ]
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "edited"
            texts.append(rng.choice([" ", "\n"]).join(words))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        range(len(texts)),
        map("{:016x}".format, fingerprints),
        reference_groups(fingerprints, 3),
    )
    assert_same_rows(
        simhash_groups(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        ),
        expected,
    )


@pytest.mark.parametrize(("distance", "n_parts"), [(3, None), (3, 2), (5, 4)])
def test_spanning_links_preserve_connectivity_with_skewed_buckets(
    spark, distance, n_parts
):
    rng = Random(distance)
    fingerprints = {
        0,
        2**64 - 1,
        *(rng.getrandbits(24) << 40 for _ in range(500)),
        *(rng.getrandbits(64) for _ in range(100)),
    }
    for value in sorted(fingerprints)[::2]:
        fingerprints.add(
            value
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = sorted(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    root_by_node = dict(
        find_connected_components(
            spanning_links(
                make_fingerprint_df(spark, fingerprints),
                distance,
                n_parts,
                tile_side=40,
            )
        ).collect()
    )
    roots = [root_by_node.get(value, value) for value in signed_fingerprints]
    assert [roots.index(root) for root in roots] == reference_groups(
        fingerprints, distance
    )


def test_search_plan_groups_correlated_bits_and_skips_skewed_part(spark):
    rng = Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    fingerprints = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(20_000)
    ]
    plan = plan_search(make_fingerprint_df(spark, fingerprints), 3)
    assert sorted(plan.parts[0]) == list(range(0, 64, 3))
    assert (
        plan.thresholds(np.array(fingerprints[:5], np.uint64)).tolist()
        == [[-1, 1, 1]] * 5
    )
    assert (choose_num_parts(10**6, 3), choose_num_parts(10**10, 3)) == (3, 2)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).lognormal(0, 2, (50, 3, 4)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: sum(
                query_costs[part, t] for part, t in enumerate(allocation) if t >= 0
            ),
        )


def test_finds_chain_and_star_components_across_partitions(spark):
    edges = [
        *((n, n + 1) for n in range(400)),
        *((-1, -n) for n in range(2, 400)),
        (1_000, 1_000),
    ]
    components = find_connected_components(
        frame(spark, edges, "a long, b long").repartition(6), links_per_task=150
    ).toPandas()
    assert components.node.is_unique and sorted(components.groupby("root").size()) == [
        1,
        399,
        401,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = Random(2)
    text_a, text_b, text_c = (generate_text(rng, 50) for _ in range(3))
    expected = [
        (1, text_a, "a", 1),
        (1, text_b, "b", 2),
        (None, text_c, "c", 3),
        (7, None, None, None),
    ]
    duplicates = [
        expected[0],
        expected[2],
        (2, text_a.upper(), "d", 4),
        (None, text_b, "e", 5),
        (8, " ", "f", 6),
    ]
    docs_df = frame(
        spark,
        expected + duplicates,
        "doc_id bigint, text string, fingerprint string, member int",
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)
