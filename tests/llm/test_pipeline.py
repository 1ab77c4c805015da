"""Tests for the corpus pipeline stages, run in sequence and in isolation."""

from collections import Counter

import pytest

import corpus_pipeline
from claimspark.llm.queries import TRAINING_VOCABULARY
from claimspark.llm.vocabulary import Vocabulary
from claimspark.sources.files import write_parquet
from claimspark.sources.workspace import snapshot
from tests.helpers import create_df, collect_records
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED_PASSAGE = generate_prose(999, 60)

CLEAN_DOCS = {
    doc_id: generate_prose(doc_id, 30_000 if doc_id == 1 else 400)
    for doc_id in range(60)
}
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    doc_id: generate_prose(doc_id, 200).upper().replace(" ", "!! ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1] + " One more."}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_prose(doc_id, 300)}\n{SHARED_PASSAGE}"
    for doc_id in (300, 301, 302)
}
BLANK_DOCS = {400: None, 401: ""}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | SHARED_PASSAGE_DOCS
            | BLANK_DOCS
        ).items(),
        (5, CLEAN_DOCS[5]),
        (None, generate_prose(500, 100)),
    ]
    rows = [
        (doc_id, text, None, ["web", "books", None][i % 3], None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    write_parquet(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
        f"{path}/documents.parquet",
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    write_parquet(
        create_df(spark, labels, "doc_id long, quality int"), f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, folder):
    outputs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == outputs[0].dtypes
        outputs.append(snapshot(stage(spark, outputs[-1], folder)))
    filtered, doc_deduped, passage_deduped, mixed, encoded = map(
        collect_records, outputs[1:]
    )

    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS, 5, None]
    )
    assert Counter(row["doc_id"] for row in doc_deduped) == Counter(
        [*CLEAN_DOCS, *SHARED_PASSAGE_DOCS, None]
    )
    texts = {row["doc_id"]: row["text"] for row in passage_deduped}
    assert texts == CLEAN_DOCS | {
        300: SHARED_PASSAGE_DOCS[300],
        301: generate_prose(301, 300),
        302: generate_prose(302, 300),
        None: generate_prose(500, 100),
    }
    assert all(row["n_chars"] == len(row["text"]) for row in passage_deduped)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert max(copy_counts.values()) > 1 and all(
        row["text"] == texts[row["doc_id"]] for row in mixed
    )
    assert_conflicting_columns_preserved(mixed)

    tokenizer = Vocabulary.load(TRAINING_VOCABULARY).tokenizer
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    for row in encoded:
        expected = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["tokens"] == expected


def test_stages_handle_null_empty_and_duplicate_rows(spark, folder):
    docs = create_df(
        spark,
        [(None,) * 5, (1, "", None, None, 0), (1, "", None, None, 0)],
        DOCUMENTS_SCHEMA,
    )
    counts = {
        name: len(collect_records(stage(spark, docs, folder)))
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("source_mixing") < 20
    assert counts == {
        "quality_classifier": 0,
        "simhash_near_dedup": 1,
        "substring_dedup": 3,
        "bpe_encoding": 3,
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_parquet(
        create_df(spark, [], DOCUMENTS_SCHEMA), f"{tmp_path}/documents.parquet"
    )
    write_parquet(
        create_df(spark, [], "doc_id long, quality int"), f"{tmp_path}/labels.parquet"
    )
    assert not collect_records(corpus_pipeline.run(spark, str(tmp_path)))
