"""Tests that token counts, encoding and decoding match the ``tokenizers`` library."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from claimspark.llm import bpe, queries
from claimspark.llm.token_counts import (
    TOKEN_STEPS_COLUMN,
    prefix_counts,
    count_prefix_tokens,
    truncate_to_budget,
    with_budget_fit,
    with_prefix_counts,
)
from claimspark.llm.vocabulary import Vocabulary
from claimspark.sources.workspace import snapshot
from tests.helpers import (
    physical_plan,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_prose,
    generate_fuzz_texts,
    with_conflicting_columns,
)

BYTES = queries.COUNTING_VOCABULARY
WORDS = queries.TRAINING_VOCABULARY
LONG_TEXTS = [generate_prose(1, 60_000), "ab" * 20_000]


def reference_token_ids(
    vocabulary_file: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Vocabulary.load(vocabulary_file).tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_prefix_counts_match_reference_tokenizer(spark):
    rows = collect_records(
        with_prefix_counts(
            create_documents_df(
                spark,
                [
                    *EDGE_CASE_TEXTS,
                    *generate_fuzz_texts(400, 14),
                    generate_prose(0, 150),
                ],
            ),
            BYTES,
        )
    )
    prefixes = [
        (row["text"] or "")[:end]
        for row in rows
        for end in range(len(row["text"] or "") + 1)
    ]
    actual_counts = np.concatenate(
        [prefix_counts(row[TOKEN_STEPS_COLUMN]) for row in rows]
    ).tolist()
    assert list(zip(prefixes, actual_counts, strict=True)) == list(
        zip(prefixes, map(len, reference_token_ids(BYTES, prefixes)))
    )


def test_stored_counts_support_truncation_and_prefix_lookup(spark):
    texts = [generate_prose(seed, 30) for seed in range(12)]
    counts_df = snapshot(with_prefix_counts(create_documents_df(spark, texts), BYTES))
    budgets_df = counts_df.withColumns(
        {"budget": col("doc_id") * 9, "in_forty": count_prefix_tokens(40)}
    )
    for row in collect_records(truncate_to_budget(budgets_df, col("budget"))):
        text = texts[row["doc_id"]]
        counts = list(
            map(
                len,
                reference_token_ids(
                    BYTES, [text[:end] for end in range(len(text) + 1)]
                ),
            )
        )
        max_length = max(
            end for end, count in enumerate(counts) if count <= row["budget"]
        )
        assert (row["text"], row["fit_tokens"], row["n_tokens"]) == (
            text[:max_length],
            counts[max_length],
            counts[-1],
        )
        assert (row["in_forty"], prefix_counts(row[TOKEN_STEPS_COLUMN]).tolist()) == (
            counts[40],
            counts[: max_length + 1],
        )


def test_budget_fit_handles_non_monotonic_prefix_counts(spark):
    [row] = collect_records(
        with_budget_fit(
            with_prefix_counts(create_documents_df(spark, [" information age"]), BYTES),
            1,
        )
    )
    assert row["fit_chars"] == len(" information")
    assert prefix_counts(row[TOKEN_STEPS_COLUMN])[len(" informati")] > 1


def test_token_counts_handle_edge_case_rows(spark):
    texts = [None, *LONG_TEXTS, "same", "same"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 2, 3, 3]),
        "n_tokens",
        TOKEN_STEPS_COLUMN,
    )
    counts_df = with_budget_fit(
        with_prefix_counts(docs_df, BYTES), when(col("doc_id") == 3, -1)
    )
    rows = collect_records(counts_df)
    assert [row["n_tokens"] for row in rows] == list(
        map(len, reference_token_ids(BYTES, texts))
    )
    assert [row["fit_chars"] for row in rows] == [0, *map(len, LONG_TEXTS), 0, 0]
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in physical_plan(counts_df)
    assert not collect_records(
        with_budget_fit(with_prefix_counts(create_documents_df(spark, []), BYTES), 5)
    )


def test_token_count_query(spark, small_data_dir):
    docs = read_stored_records(small_data_dir, "documents")
    counts = map(len, reference_token_ids(BYTES, [doc["text"] for doc in docs]))
    expected = {
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc, count in zip(docs, counts)
    }
    assert {
        row[:4]
        for row in collect_sorted_tuples(queries.token_counts(spark, small_data_dir))
    } == expected


@pytest.mark.parametrize(
    ("file", "common_words"), [(WORDS, 0), (WORDS, 100_000), (BYTES, 300)]
)
def test_encoding_and_decoding_match_reference_tokenizer(spark, file, common_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(300, 14),
        *LONG_TEXTS,
        *["a rare xylophonist"] * 3,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts), "token_ids")
    # Use null or duplicate IDs, covering both distinct and identical texts.
    docs_df = docs_df.withColumns(
        {"number": col("doc_id"), "doc_id": when(col("doc_id") > 20, 7)}
    )
    encoded_df = snapshot(bpe.encode(docs_df, file, common_words))
    rows = sorted(
        collect_records(bpe.decode(encoded_df, file)), key=lambda row: row["number"]
    )
    expected = reference_token_ids(file, texts)
    tokenizer = Vocabulary.load(file).tokenizer
    assert [
        row["token_ids"] for row in collect_records(encoded_df.orderBy("number"))
    ] == expected
    assert [
        np.frombuffer(row["token_bytes"], "<u4").tolist() for row in rows
    ] == expected
    assert [row["text"] for row in rows] == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )
    assert file != BYTES or [row["text"] for row in rows] == [
        text or "" for text in texts
    ]
    assert_conflicting_columns_preserved(rows)


def test_decoding_skips_unknown_ids_and_does_not_shuffle(spark):
    partial_emoji_ids = reference_token_ids(BYTES, ["🙂"])[0][:1]
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, 99_999, 65],), (partial_emoji_ids,)],
        "token_ids array<int>",
    )
    decoded_df = bpe.decode(encoded_df, BYTES)
    assert [row["text"] for row in collect_records(decoded_df)] == [
        "",
        "",
        "ab",
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert "BroadcastHashJoin" in physical_plan(
        decoded_df
    ) and "hashpartitioning" not in physical_plan(decoded_df)


def test_decoding_preserves_columns_that_conflict_with_internal_names(spark):
    schema = "text string, piece int, token_ids array<int>, ids array<string>, other_0 struct<a: int>, `a.b` int"
    rows = [("stale", 1, [64, 65, 64], ["x"], (2,), 3), (None,) * 6]
    decoded_df = bpe.decode(spark.createDataFrame(rows, schema), BYTES)
    assert decoded_df.columns == ["piece", "ids", "other_0", "a.b", "text"]
    assert decoded_df.collect() == [
        (1, ["x"], (2,), 3, "aba"),
        (None, None, None, None, ""),
    ]


def test_round_trip_handles_empty_input(spark):
    assert not collect_records(
        bpe.decode(bpe.encode(create_documents_df(spark, []), WORDS), WORDS)
    )


def test_round_trip_query(spark, small_data_dir):
    docs = read_stored_records(small_data_dir, "documents")
    tokenizer = Vocabulary.load(WORDS).tokenizer
    expected = {
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc, ids in zip(
            docs, reference_token_ids(WORDS, [doc["text"] for doc in docs])
        )
    }
    assert (
        set(collect_sorted_tuples(queries.bpe_round_trip(spark, small_data_dir)))
        == expected
    )


def test_unsupported_vocabularies_are_rejected(spark, tmp_path):
    spec = Vocabulary.load(BYTES).spec
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(create_documents_df(spark, ["text"]), WORDS)
