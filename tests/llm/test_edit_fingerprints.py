"""Tests that edit fingerprints match a reference random walk, reflect edit distance and detect injected duplicates."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, levenshtein, lit

from claimspark.llm import edit_distance, edit_fingerprints, queries
from claimspark.llm.edit_distance import is_within_edit_distance
from claimspark.llm.edit_fingerprints import (
    EditEmbedding,
    cluster_by_edit_distance,
    edit_fingerprint,
    fingerprint_similarity,
)
from tests.helpers import (
    assert_rows_equal,
    create_df,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def apply_character_edits(text: str, edits: int, seed: int = 0) -> str:
    rng, characters = random.Random(seed), list(text)
    for _ in range(edits):
        position = rng.randrange(len(characters))
        characters[position : position + 1] = rng.choice(
            [[], ["x"], ["y", characters[position]]]
        )
    return "".join(characters)


def test_fingerprints_match_reference_random_walks():
    embedding = EditEmbedding()
    texts = [
        "a",
        generate_prose(1, 12),
        generate_prose(2, 1500),
        generate_prose(3, 200),
    ]
    sample_positions, masks = embedding._spots
    for text, fingerprint in zip(texts, embedding.fingerprints(pa.array(texts))):
        expected = []
        for walk, samples in enumerate(
            np.split(np.arange(sample_positions.shape[1]), embedding.walks)
        ):
            output, position = [], 0
            while position < len(text):
                output.append(ord(text[position]))
                position += (
                    embedding._stays[
                        (len(output) - 1) % len(embedding._stays),
                        256 * walk + output[-1],
                    ]
                    == 1
                )
            for sample in samples:
                last_valid_index = np.flatnonzero(
                    sample_positions[:, sample] < len(output)
                )[-1]
                expected.append(
                    output[sample_positions[last_valid_index, sample]]
                    ^ masks[last_valid_index, sample]
                )
        assert fingerprint == bytes(expected).hex()


def test_similarity_decreases_with_edit_distance_and_covers_full_text(spark):
    rows = []
    for seed in range(20):
        text, other = generate_prose(seed, 600), generate_prose(100 + seed, 700)
        half = len(text) // 2
        variants = [
            text,
            apply_character_edits(text, 3, seed),
            text[:half] + other[:half],
            apply_character_edits(text, 500, seed),
            other,
        ]
        rows += [(kind, text, variant) for kind, variant in enumerate(variants)]
    pairs = create_df(spark, rows, "kind int, a string, b string")
    similarity_df = pairs.withColumn(
        "near",
        fingerprint_similarity(edit_fingerprint(col("a")), edit_fingerprint(col("b"))),
    )
    identical, few_edits, half, many_edits, unrelated = (
        mean
        for _, mean in collect_sorted_tuples(
            similarity_df.groupBy("kind").agg(avg("near"))
        )
    )
    assert (
        identical == 1
        and few_edits > 0.85
        and 0.45 < half < 0.6
        and unrelated < many_edits < half
        and unrelated < 0.1
    )


def test_fingerprints_handle_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), *EDGE_CASE_TEXTS]
    docs = (
        create_documents_df(spark, texts)
        .repartition(4)
        .withColumn("print", edit_fingerprint(col("text")))
    )
    rows = collect_records(
        docs.withColumn(
            "near", fingerprint_similarity(col("print"), lit(None))
        ).orderBy("doc_id")
    )
    fingerprints = [row["print"] for row in rows]
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[-len(EDGE_CASE_TEXTS) :]
        and fingerprints[0] == fingerprints[1]
    )
    assert (
        len(set(fingerprints)) == len(EDGE_CASE_TEXTS)
        and len(set(map(len, fingerprints))) == 1
    )
    assert {row["near"] for row in rows} == {None}


def test_clusters_contain_exactly_the_injected_duplicates(spark):
    originals = [generate_prose(seed, 250) for seed in range(30)]
    labeled_docs = [(i, text, i) for i, text in enumerate(originals)]
    labeled_docs += [
        (100 + i, apply_character_edits(originals[i], 8, i), i) for i in range(20)
    ]
    labeled_docs += [
        (200 + i, apply_character_edits(originals[0], i % 3, i), 0) for i in range(150)
    ]
    # These share LSH bands with their originals but exceed the edit distance threshold. Each has its own near duplicate.
    for i in range(1, 6):
        spliced = originals[i][:1100] + generate_prose(500 + i, 80)
        labeled_docs += [
            (400 + i, spliced, 400 + i),
            (410 + i, apply_character_edits(spliced, 2), 400 + i),
        ]
    labeled_docs += [
        (500, None, 500),
        (501, "", 500),
        (501, "", 500),
        (None, originals[7], 7),
        (None, "alone", None),
    ]
    ids, texts, cluster_ids = zip(*labeled_docs)
    assert_rows_equal(
        cluster_by_edit_distance(
            with_conflicting_columns(create_documents_df(spark, texts, ids), "node")
        ),
        zip(ids, cluster_ids),
    )


def apply_word_replacements(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), len(words)):
        if len(words[position]) <= edits:
            edits -= len(words[position])
            words[position] = "x" * rng.randint(1, len(words[position]))
    return " ".join(words)


def test_detects_duplicates_at_threshold_regardless_of_edit_position(spark):
    # The texts and their corrupted copies are synthetic test data.
    mutations = {
        "line added": lambda text, edits, seed: generate_prose(-seed - 1, edits)[
            : edits - 1
        ]
        + "\n"
        + text,
        "line dropped": lambda text, edits, seed: text[edits:],
        "words": apply_word_replacements,
        "characters": apply_character_edits,
    }
    cases = [
        (edit_type, num_words)
        for edit_type in mutations
        for num_words in (4, 20, 80, 300, 1300)
    ]
    texts = []
    for seed, (edit_type, num_words) in enumerate(cases * 10):
        text = generate_prose(seed, num_words)
        texts += [text, mutations[edit_type](text, len(text) // 10, seed)]
    cluster_ids = dict(
        collect_sorted_tuples(
            cluster_by_edit_distance(create_documents_df(spark, texts))
        )
    )
    match_counts = Counter(
        case
        for seed, case in enumerate(cases * 10)
        if cluster_ids[2 * seed + 1] == 2 * seed
    )
    assert {case: match_counts[case] for case in cases if match_counts[case] < 9} == {}
    assert all(
        cluster_id // 2 == doc_id // 2 for doc_id, cluster_id in cluster_ids.items()
    )


def test_edit_distance_threshold_is_exact(spark):
    # The texts and their corrupted copies are synthetic test data.
    pairs = [
        (left, right) for left in EDGE_CASE_TEXTS[1:] for right in EDGE_CASE_TEXTS[1:]
    ]
    for seed in range(1, 40):
        text, line = generate_prose(seed, 8 * seed), generate_prose(100 + seed, seed)
        variants = [
            apply_character_edits(text, 3 * seed, seed),
            line + text[: -len(line)],
            text[len(line) :] + line,
            line + text,
            line,
        ]
        pairs += [(text, variant) for variant in variants]
    for left, right, edits in (
        create_df(spark, pairs, "a string, b string")
        .select("*", levenshtein("a", "b"))
        .collect()
    ):
        assert is_within_edit_distance(
            left, right, edits
        ) and not is_within_edit_distance(left, right, edits - 1)


def test_fast_paths_skip_distance_matrix(monkeypatch):
    # The texts and the corrupted copy are synthetic test data.
    monkeypatch.delattr(edit_distance, "_COLUMNS_PER_WINDOW")
    line = generate_prose(0, 10)
    text = generate_prose(1, 2000)
    assert is_within_edit_distance(
        text, line + apply_character_edits(text, 300), len(text) // 10
    )
    assert not is_within_edit_distance(
        line + generate_prose(2, 40)[:150], line + generate_prose(3, 40)[:150], 20
    )


def test_skewed_band_is_split_into_tiles_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "TILE_ROWS", 40)
    rng = random.Random(0)
    signatures = [[rng.getrandbits(64) - 2**63 for _ in range(16)] for _ in range(5)]
    sketches = [
        (node, 2, rng.randint(130, 220), rng.choice(signatures)) for node in range(330)
    ]
    band_rows = [
        (node, 2, -7 if node < 300 else node // 10, 0 if node < 90 else node // 2)
        for node in range(330)
    ]
    expected = [
        (node, other, max_length)
        for (other, _, other_length, other_signature), (
            node,
            _,
            length,
            signature,
        ) in combinations(sketches, 2)
        if band_rows[node][2] == band_rows[other][2]
        and band_rows[node][3] != band_rows[other][3]
        and signature == other_signature
        if abs(length - other_length)
        <= np.ceil(0.1 * (max_length := max(length, other_length)))
    ]
    tables = (
        create_df(spark, band_rows, "node long, scale int, band long, root long"),
        create_df(
            spark, sketches, "node long, scale int, length int, marks array<long>"
        ),
    )
    assert_rows_equal(
        edit_fingerprints._find_cross_class_candidates(*tables, 0.1), expected
    )
    assert (
        edit_fingerprints._assign_tiles(*tables)
        .groupBy("band", "tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


def test_empty_input_returns_no_clusters(spark):
    assert not collect_records(cluster_by_edit_distance(create_documents_df(spark, [])))


def test_query_assigns_identical_texts_to_same_cluster(spark, small_data_dir):
    cluster_ids = dict(
        collect_sorted_tuples(queries.edit_near_duplicates(spark, small_data_dir))
    )
    docs = read_stored_records(small_data_dir, "documents")
    texts = {doc["text"] for doc in docs}
    assert (
        len({(doc["text"], cluster_ids[doc["doc_id"]]) for doc in docs})
        == len(texts)
        > len(set(cluster_ids.values()))
    )
    assert all(
        cluster_ids[cluster_id] == cluster_id <= doc_id
        for doc_id, cluster_id in cluster_ids.items()
    )
