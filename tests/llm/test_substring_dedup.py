"""Tests that substring deduplication matches a brute-force comparison of all sliding windows."""

import random

import pytest

from claimspark.llm import queries, queries_sql
from claimspark.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from claimspark.sources.workspace import snapshot
from tests.helpers import assert_matches_sql, physical_plan, collect_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def reference_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removed_positions = set(), []
    for words in ((text or "").encode().split() for text in texts):
        removed_positions.append(set())
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions[-1].update(range(start, start + window))
            seen.add(passage)
    return removed_positions


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 10, 20, 50])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        generate_prose(1, 30_000),
        "again " * 300,
        "one two three " * 50,
    ]
    # Add shared passages of exactly the window length, or one word shorter, at every pair of offsets.
    for pair_id in range(400):
        shared_passage = make_numbered_words(
            f"s{pair_id}x", window - (pair_id % 7 == 0)
        )
        texts += [
            f"{make_numbered_words(f'{side}{pair_id}x', offset)} {shared_passage}"
            for side, offset in zip("ab", divmod(pair_id, 20))
        ]
    texts += [
        f"{generate_prose(seed, rng.randrange(40))}\n{generate_prose(2, 60)} {generate_prose(-seed, 5)}"
        for seed in range(10, 200)
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(20)]
    rng.shuffle(texts)
    rows = collect_records(
        remove_repeated_passages(
            create_documents_df(spark, texts).repartition(5), window
        ).orderBy("doc_id")
    )
    for text, removed_positions, row in zip(
        texts, reference_removed_positions(texts, window), rows, strict=True
    ):
        words = (text or "").encode().split()
        assert {
            position
            for span in row["removed_spans"]
            for position in range(span["start"], span["end"])
        } == removed_positions
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert (row["text"] or "").encode().split() == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row["text"] == text


def test_passage_removal_handles_edge_case_rows(spark):
    passage = make_numbered_words("w", 20)
    texts = [
        passage,
        passage,
        f"Before {passage}\n\nafter",
        f"{passage} other",
        passage,
        passage,
        passage,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [-1, -1, 2, 2, 3, 3, None]), "n_words"
    )
    rows = collect_records(remove_repeated_passages(docs_df).orderBy("doc_id", "text"))
    assert [row["text"] for row in rows] == [
        passage,
        passage,
        passage,
        "Before\n\nafter",
        "other",
        "",
        "",
    ]
    assert [row["n_words"] for row in rows] == [20, 20, 20, 22, 21, 20, 20]
    assert_conflicting_columns_preserved(rows)
    assert not collect_records(remove_repeated_passages(create_documents_df(spark, [])))
    assert (
        len(
            collect_records(
                remove_repeated_passages(create_documents_df(spark, [None, None, " "]))
            )
        )
        == 3
    )


def test_texts_are_shuffled_once(spark):
    deduplicated_df = remove_repeated_passages(
        snapshot(create_documents_df(spark, [generate_prose(1, 50)] * 2))
    )
    deduplicated_df.collect()
    assert "ReusedExchange" in physical_plan(deduplicated_df)


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        queries_sql.REPEATED_PASSAGES_SQL,
        data_dir,
    )
