"""Tests for evaluation metrics, champion selection, staged rollout and fairness."""

import math
import random
from collections import defaultdict

import pytest

from claimspark.operators import evaluation, fairness
from claimspark.operators.roc import roc_auc, roc_auc_approx
from claimspark.operators.rollout import staged_rollout_check
from claimspark.plans import evaluation as evaluation_queries
from claimspark.schemas import SCORED_CLAIMS
from tests.helpers import (
    NAN,
    assert_rows_equal,
    create_df,
    pairwise_auc,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.samples import make_predictions


def create_scored_claims_df(spark, *groups):
    rows = [row for group in groups for row in group]
    return create_df(
        spark,
        [{"score_id": score_id, **row} for score_id, row in enumerate(rows)],
        SCORED_CLAIMS,
    )


def make_probability_records(model, *pairs):
    return [
        {"model": model, "fraud_reported": label, "fraud_probability": probability}
        for label, probability in pairs
    ]


def test_metrics_use_fraud_as_positive_class(spark):
    incomplete_rows = [
        {"model": "forest", "prediction": 1},
        {"model": "absent", "fraud_reported": 1},
    ]
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("forest", tp=124, fp=36, fn=26, tn=814),
        make_predictions("never", tn=3),
        incomplete_rows,
    )
    expected = [
        ("forest", 1000, 0.938, 0.775, 124 / 150, 0.8),
        ("never", 3, 1.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(evaluation.binary_metrics(scored_df), expected)


def test_report_and_confusion_matrix_zero_fill_missing_class(spark):
    scored_df = create_scored_claims_df(spark, make_predictions("m", fp=1, tn=3))
    expected_matrix = [
        ("Legit", "Legit", 3),
        ("Legit", "Fraud", 1),
        ("Fraud", "Legit", 0),
        ("Fraud", "Fraud", 0),
    ]
    assert_rows_equal(
        evaluation.confusion_matrix(scored_df).drop("model"), expected_matrix
    )
    expected_report = [
        ("Legit", 1.0, 0.75, 6 / 7, 4),
        ("Fraud", 0.0, 0.0, 0.0, 0),
        ("accuracy", None, None, 0.75, 4),
        ("macro avg", 0.5, 0.375, 3 / 7, 4),
        ("weighted avg", 1.0, 0.75, 6 / 7, 4),
    ]
    assert_rows_equal(
        evaluation.classification_report(scored_df).drop("model"), expected_report
    )


def test_champion_selection_breaks_ties_by_candidate_order(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("svm", tp=1, fn=1, tn=2),
        make_predictions("boosted", tp=1, fp=1, tn=2),
        make_predictions("x", tp=9),
    )
    assert_rows_equal(
        evaluation.select_champion(scored_df), [("boosted", 2 / 3, 0.75, True)]
    )


def test_low_accuracy_champion_is_rejected_without_fallback(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("forest", fn=1, tn=9),
        make_predictions("svm", tp=1, fp=5, tn=4),
    )
    assert collect_sorted_tuples(
        evaluation.select_champion(scored_df).select("model", "accepted")
    ) == [("svm", False)]


def test_quality_gate_fails_on_null_metric(spark):
    gates_df = evaluation.quality_gates(
        create_scored_claims_df(
            spark, make_predictions("svm", tn=2, fraud_probability=0.1)
        )
    )
    expected = [
        ("accuracy", 0.75, "svm", 1.0, True),
        ("f1", 0.3, "svm", 0.0, False),
        ("roc_auc", 0.6, None, None, False),
    ]
    assert_rows_equal(gates_df, expected)


def test_variant_comparison_returns_zeros_without_shared_claims(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("forest", tp=1, claim_id=1),
        make_predictions("forest_int8", tp=1, claim_id=2),
    )
    assert collect_sorted_tuples(evaluation.compare_variants(scored_df)) == [
        (0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_auc_gives_ties_half_credit_and_requires_both_classes(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_probability_records(
            "tied", (0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, NAN), (None, 0.2)
        ),
        make_probability_records("constant", (0, 0.0), (1, -0.0)),
        make_probability_records("one class", (1, 0.3)),
    )
    assert_rows_equal(
        roc_auc(scored_df),
        [("tied", 2, 2, 0.875), ("constant", 1, 1, 0.5), ("one class", 1, 0, None)],
    )


def test_approximate_auc_is_recomputed_when_bins_are_too_coarse(spark):
    rng = random.Random(3)
    wide_range_pairs = [
        (int(rng.random() < score), score)
        for score in (rng.random() for _ in range(400))
    ]
    narrow_range_pairs = [(label, score * 1e-9) for label, score in wide_range_pairs]
    auc_rows = collect_records(
        roc_auc_approx(
            create_scored_claims_df(
                spark,
                make_probability_records("wide", *wide_range_pairs),
                make_probability_records("narrow", *narrow_range_pairs),
            )
        )
    )
    assert [row["roc_auc"] for row in auc_rows] == pytest.approx(
        [pairwise_auc(wide_range_pairs)] * 2, abs=0.005
    )


def test_monthly_approximate_auc_is_within_tolerance(spark, data_dir):
    pairs_by_model_month = defaultdict(list)
    for row in read_stored_records(data_dir, "scored_claims"):
        pair = (row["fraud_reported"], row["fraud_probability"])
        if None not in pair and not math.isnan(pair[1]):
            pairs_by_model_month[
                row["model"], row["scored_at"].strftime("%Y-%m")
            ].append(pair)
    expected = [
        (
            *key,
            sum(label for label, _ in pairs),
            sum(1 - label for label, _ in pairs),
            pairwise_auc(pairs),
        )
        for key, pairs in pairs_by_model_month.items()
    ]
    assert_rows_equal(
        evaluation_queries.roc_auc_approx(spark, data_dir), expected, tolerance=0.005
    )


def test_rollout_samples_exact_sizes_and_stops_at_the_first_failure(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("good", tp=199, tn=800),
        make_predictions("bad", fp=100),
        make_predictions("tiny", tn=3),
    )
    expected = [
        *(
            ("good", traffic_pct, size, 1.0, 1.0, "OK")
            for traffic_pct, size in ((5, 49), (25, 249), (50, 499), (100, 999))
        ),
        *(
            ("tiny", traffic_pct, size, 1.0, 0.0, "OK")
            for traffic_pct, size in ((5, 1), (25, 1), (50, 1), (100, 3))
        ),
        ("bad", 5, 5, 0.0, 0.0, "ROLLBACK"),
    ]
    assert_rows_equal(staged_rollout_check(scored_df, "score_id"), expected)


def test_rollout_samples_are_representative_of_full_log(spark, data_dir):
    metrics_by_model = {
        row["model"]: row
        for row in collect_records(evaluation_queries.binary_metrics(spark, data_dir))
    }
    stages = collect_records(evaluation_queries.rollout_backtest(spark, data_dir))
    assert {stage["model"] for stage in stages} == set(metrics_by_model)
    for stage in stages:
        overall_metrics = metrics_by_model[stage["model"]]
        assert (
            stage["sample_size"]
            == overall_metrics["claims"] * stage["traffic_pct"] // 100
        )
        tolerance = (
            0 if stage["traffic_pct"] == 100 else 2.5 / math.sqrt(stage["sample_size"])
        )
        assert abs(stage["accuracy"] - overall_metrics["accuracy"]) <= tolerance


def test_fairness_gap_at_threshold_is_not_flagged(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("m", tp=15, fp=1, tn=4, region="edge"),
        make_predictions("m", tp=1, fn=1, tn=1, region="Edge"),
        make_predictions("m", fp=1, region=None),
    )
    expected = [
        ("m", "edge", 20, 0.75, 0.8, 0.05, False),
        ("m", "Edge", 3, 2 / 3, 1 / 3, 1 / 3, True),
    ]
    assert_rows_equal(fairness.fairness_audit(scored_df), expected)


def test_false_positive_rate_gap_is_relative_to_overall_rate(spark):
    scored_df = create_scored_claims_df(
        spark,
        make_predictions("m", fp=1, tn=1, region="a"),
        make_predictions("m", fn=1, gender="F"),
        make_predictions("m", tn=2),
    )
    expected = [
        ("m", "region", "a", 2, 0, 0.5, None, 0.25),
        ("m", "gender", "F", 0, 1, None, 1.0, None),
    ]
    assert_rows_equal(fairness.error_rates(scored_df), expected)
