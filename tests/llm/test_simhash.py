"""Tests that SimHash connected components match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from claimspark.llm import queries
from claimspark.llm.groups import connected_components
from claimspark.llm.simhash import drop_near_duplicates, near_duplicate_components
from claimspark.llm.vantage_trees import find_hamming_links, leaves, tree_metrics
from tests.helpers import (
    assert_rows_equal,
    create_df,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match.group().lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(
    nodes: list[int], edges: list[tuple[int, int]]
) -> list[int]:
    parent = dict(zip(nodes, nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return list(map(find, nodes))


def find_pairs_within_hamming_distance(
    nodes: list[int], fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (nodes[a], nodes[b])
        for a, b in np.argwhere(
            np.bitwise_count(bits[:, None] ^ bits) <= max_distance
        ).tolist()
    ]


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(4, 200), (4, 100_000), (3, 64), (7, 500), (0, 500)]
)
def test_hamming_link_components_match_brute_force(spark, distance, shard_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(1500)]
    for _ in range(2000):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
        )
    # Add a cluster too dense for any vantage point to split.
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(500)
    ]
    fingerprints = [value - 2**63 for value in set(fingerprints)]
    edges = collect_sorted_tuples(
        find_hamming_links(
            create_df(spark, zip(fingerprints), "fingerprint long"),
            distance,
            shard_size,
        )
    )
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints,
        find_pairs_within_hamming_distance(fingerprints, fingerprints, distance),
    )


def test_fraction_of_pairs_compared_decreases_with_corpus_size():
    def compute_compared_fraction(count: int) -> float:
        points = np.random.default_rng(0).integers(0, 2**64, count, np.uint64)
        return (
            sum(
                len(leaf) ** 2
                for metrics in tree_metrics(4)
                for leaf in leaves(points, metrics)
            )
            / count**2
        )

    assert compute_compared_fraction(100_000) < min(
        compute_compared_fraction(5000) / 4, 0.05
    )


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled, shuffled[1:]),
        *((900, leaf) for leaf in range(200, 800)),
    ]
    nodes = sorted({node for edge in edges for node in edge})
    expected = [
        (node, root)
        for node, root in zip(nodes, reference_component_ids(nodes, edges))
        if node != root
    ]
    assert_rows_equal(
        connected_components(
            create_df(spark, [*edges, *edges[:5], (5000, 5000)], "a long, b long")
        ),
        expected,
    )


def test_query_matches_brute_force(spark, small_data_dir):
    docs = read_stored_records(small_data_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    components = reference_component_ids(
        ids, find_pairs_within_hamming_distance(ids, fingerprints, 4)
    )
    assert components != ids
    assert_rows_equal(
        queries.simhash_components(spark, small_data_dir),
        zip(ids, map("{:016x}".format, fingerprints), components),
    )


def test_fingerprints_of_edge_case_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two THREE",
        "one\ttwo\nthree ",
        generate_prose(1, 30_000),
        generate_prose(1, 30_000) + " more",
    ]
    ids = list(range(len(texts)))
    fingerprints = list(map(reference_simhash, texts))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = zip(
        ids,
        signed_fingerprints,
        reference_component_ids(
            ids, find_pairs_within_hamming_distance(ids, fingerprints, 4)
        ),
    )
    assert_rows_equal(
        near_duplicate_components(create_documents_df(spark, texts)), expected
    )
    assert not collect_records(
        near_duplicate_components(create_documents_df(spark, []))
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text_a, text_b, text_c = (generate_prose(seed, 3000) for seed in range(3))
    texts = [text_a, text_a, text_a + " end", text_a, text_b, text_c, None, ""]
    ids = [4, 4, 9, None, 9, None, 6, 5]
    rows = collect_records(
        drop_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, texts, ids))
        ).orderBy("doc_id")
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (None, text_c),
        (4, text_a),
        (5, ""),
        (9, text_b),
    ]
    assert_conflicting_columns_preserved(rows)
    assert not collect_records(drop_near_duplicates(create_documents_df(spark, [])))
