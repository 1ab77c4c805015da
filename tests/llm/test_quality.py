"""Tests for the CRF against brute-force enumeration and for the quality classifier against held-out labels."""

from itertools import product

import numpy as np
import pytest

from claimspark.llm import queries
from claimspark.llm.chain_crf import ChainCrf
from claimspark.llm.quality import QualityModel
from tests.helpers import create_df, collect_records, read_stored_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int, words: int) -> str:
    """Generate deliberately corrupted prose for testing."""
    text = generate_prose(seed, words)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * words,
    ][seed % 3]


@pytest.fixture(scope="module")
def training(spark):
    docs = create_documents_df(
        spark,
        [
            (generate_prose if doc_id % 4 else generate_low_quality_text)(doc_id, 100)
            for doc_id in range(240)
        ],
    )
    return docs, create_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return QualityModel.fit(*training)


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 0, 1, 6])
    crf = ChainCrf(rng.normal(size=8))
    features = rng.normal(size=(11, 2))
    labels = rng.integers(0, 2, 11)
    expected_marginals, expected_loss = [], 0
    for chain in filter(len, np.split(np.arange(11), lengths.cumsum())):
        padded = features[[chain[0], *chain, chain[-1]]]
        emission_scores = (
            crf.parameters[1]
            + np.hstack([padded[:-2], padded[1:-1], padded[2:]]) @ crf.parameters[2:]
        )
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            label_sequences @ emission_scores
            + crf.parameters[0]
            * (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(axis=1)
        )
        expected_marginals += list(weights @ label_sequences / weights.sum())
        expected_loss -= np.log(
            weights[(label_sequences == labels[chain]).all(axis=1)].item()
            / weights.sum()
        )
    actual_loss, gradient = crf.loss(features, lengths, labels)
    perturbed_losses = np.array(
        [
            ChainCrf(crf.parameters + step).loss(features, lengths, labels)[0]
            for step in 1e-6 * np.eye(8)
        ]
    )
    assert crf.marginals(features, lengths) == pytest.approx(
        expected_marginals
    ) and actual_loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx((perturbed_losses - actual_loss) / 1e-6, abs=1e-4)


def test_detects_low_quality_lines_and_weights_scores_by_length(spark, model):
    good_line, bad_line = (
        generate(901, 60).replace("\n", " ").strip()
        for generate in (generate_prose, generate_low_quality_text)
    )
    lines = [
        good_line,
        generate_prose(5, 12).replace("\n", " "),
        "",
        bad_line,
        bad_line[::-1],
        generate_prose(6, 70).replace("\n", " "),
    ]
    [row] = collect_records(model.score(create_documents_df(spark, ["\n".join(lines)])))
    assert [score > 0.5 for score in row["line_scores"]] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=[len(line) for line in lines if line])
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(700, 50_000),
        generate_low_quality_text(702, 50_000),
        generate_prose(703, 40),
        generate_prose(703, 40),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "score"
    )
    rows = collect_records(model.score(docs))
    scores = [row["score"] for row in rows]
    assert scores[:4] == [0] * 4 and all(0 <= score <= 1 for score in scores)
    assert scores[-4] > 0.9 and scores[-3] < 0.1 and scores[-2] == scores[-1]
    assert_conflicting_columns_preserved(rows)
    filtered_rows = [
        (row["text"], row["score"]) for row in collect_records(model.keep_good(docs))
    ]
    assert filtered_rows == [
        (text, "score") for text, score in zip(texts, scores) if score >= 0.5
    ]
    assert not collect_records(model.score(docs.limit(0)))


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    models = [
        QualityModel.fit(
            docs.repartition(num_partitions), labels, max_fit_docs=60, max_fit_lines=150
        )
        for num_partitions in (1, 5)
    ]
    assert models[0].crf.parameters == pytest.approx(models[1].crf.parameters)


def test_line_scores_are_neutral_without_usable_labels(spark):
    docs = create_documents_df(spark, ["Some text.", None])
    neutral_model = QualityModel.fit(
        docs,
        create_df(spark, [(0, None), (0, 7), (1, 1), (None, 1), (5, 0)], LABELS_SCHEMA),
    )
    assert [row["score"] for row in collect_records(neutral_model.score(docs))] == [
        0.5,
        0,
    ]


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_records(data_dir, "labels")
    }
    rows = collect_records(queries.quality_scores(spark, data_dir))
    assert len(rows) == len(read_stored_records(data_dir, "documents"))
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9
