"""End-to-end query tests on small synthetic inputs with hand-calculated expected results."""

import numpy as np
import pytest

from claimspark.models.store import save_model
from claimspark.models.trees import TreeModel
from claimspark.operators.cleaning import transform_claims
from claimspark.operators.dashboard import aggregate_panel_groups
from claimspark.operators.drift import drift_by_period
from claimspark.plans import claims, evaluation, governance, monitoring, scoring
from claimspark.schemas import TABLES
from claimspark.sources.datasets import read_table
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    create_df,
    physical_plan,
    collect_sorted_tuples,
)
from tests.samples import make_claim, make_event, make_request_body, make_tree_model


@pytest.fixture
def folder(tmp_path):
    """Return a helper that writes the named tables as Parquet and returns the data directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            write_input_file(tmp_path / f"{name}.parquet", rows, TABLES[name])
        return str(tmp_path)

    return write_tables


@pytest.fixture
def modelled(spark, folder):
    """Return a data directory with saved tree models, four valid labelled claims and two invalid claims.

    The forest scores the valid claims 0.1, 0.4, 0.9 and 0.9; its first tree scores them 0.2, 0.8, 0.8 and 0.8.
    """
    trees = [("age", 30.0, (0.2, 1), (0.8, 1)), ("age", 50.0, (0.0, 1), (1.0, 1))]
    forest = make_tree_model(spark, trees, features=("age", "claim_amount"))
    boosted = make_tree_model(
        spark,
        [(-1.0, 1), ("age", 70.0, (0.0, 1), (3.0, 1))],
        "boosted",
        ("age", "claim_amount"),
    )
    claimants = [
        (20, "North", 0),
        (40, "North", 0),
        (60, "South", 0),
        (80, "South", 1),
        (None, "South", 1),
    ]
    rows = [
        {
            "claim_id": claim_id,
            "age": age,
            "claim_amount": 1.0,
            "region": region,
            "fraud_reported": label,
        }
        for claim_id, (age, region, label) in enumerate(claimants)
    ]
    data_dir = folder(
        fraud_claims=[*rows, {"claim_id": 9, "age": 20, "claim_amount": INF}]
    )
    save_model(
        spark,
        TreeModel("forest", forest.space, forest.nodes.union(boosted.nodes)),
        data_dir,
    )
    return data_dir


def test_preview_is_ordered_by_id_with_nulls_last(spark, folder):
    rows = [
        make_claim(None),
        make_claim(5, claim_amount=1000.0),
        make_claim(5),
        make_claim(2, claim_amount=0.0),
        make_claim(3, claim_date="x"),
    ]
    preview_df = claims.claims_preview(spark, folder(claims=rows))
    assert collect_sorted_tuples(
        preview_df.select(
            "row_no", "claim_id", "region", "claim_month", "amount_category"
        )
    ) == [
        (1, 3, "NORTH", None, "Low"),
        (2, 5, "NORTH", 4, "Low"),
        (3, 5, "NORTH", 4, "Medium"),
        (4, None, "NORTH", 4, "Low"),
    ]


def test_dashboard_counts_claims_with_null_dimension_in_other_panels(spark, folder):
    rows = [
        make_claim(claim_amount=500.0),
        make_claim(
            claim_amount=1500.0,
            region="north",
            insurance_type="Home",
            claim_date="2024-01-31",
        ),
        make_claim(
            claim_amount=10_000.0, region="", insurance_type="", claim_date="2023-02-30"
        ),
        make_claim(claim_amount=400.0, region="South"),
        make_claim(claim_amount=NAN),
    ]
    metrics_by_panel = {
        "kpi": {"claims": 4, "total_amount": 12_400, "mean_amount": 3100, "regions": 2},
        "type_count": {"Auto": 2, "Home": 1},
        "type_share": {"Auto": 2 / 3, "Home": 1 / 3},
        "region_amount": {"NORTH": 2000, "SOUTH": 400},
        "category_count": {"Low": 2, "Medium": 1, "High": 1},
        "month_count": {"2023-04": 2, "2024-01": 1},
    }
    expected = [
        (panel, item, float(value))
        for panel, metrics in metrics_by_panel.items()
        for item, value in metrics.items()
    ]
    assert_rows_equal(claims.dashboard_refresh(spark, folder(claims=rows)), expected)


def test_dashboard_scans_claims_once(spark, small_data_dir):
    groups_df = aggregate_panel_groups(
        transform_claims(read_table(spark, small_data_dir, "claims"))
    )
    assert physical_plan(groups_df).count("FileScan") == 1


def test_history_lookup_filters_customers_before_shuffle(spark, small_data_dir):
    plan = physical_plan(claims.claim_history_lookup(spark, small_data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_ensemble_size_curve_evaluates_first_n_trees(spark, modelled):
    expected_forest = [("forest", 1, 4, 0.5, 0.5, 1), ("forest", 2, 4, 0.75, 2 / 3, 0)]
    expected_boosted = [("boosted", 1, 4, 0.75, 0.0, 1), ("boosted", 2, 4, 1.0, 1.0, 0)]
    assert_rows_equal(
        scoring.ensemble_size_curve(spark, modelled), expected_forest + expected_boosted
    )


def test_audit_detects_bias_introduced_by_model_reduction(spark, modelled):
    assert collect_sorted_tuples(
        governance.score_and_audit_variants(spark, modelled)
    ) == [
        ("fp32", "North", 2, 0.0, 0.0, 0.0, False),
        ("fp32", "South", 2, 0.5, 1.0, 0.5, True),
        ("int8", "North", 2, 0.0, 0.5, 0.5, True),
        ("int8", "South", 2, 0.5, 1.0, 0.5, True),
    ]


def test_variant_comparison_uses_latest_scores_of_shared_claims(spark, folder):
    full_scores = [(1, 1, 0), (1, 1, 1), (2, 0, 0), (3, 1, 1), (4, 0, 1)]
    reduced_scores = [(1, 1, 1), (2, 0, 1), (3, 1, 0), (3, 1, None)]
    scores = [("forest", *row) for row in full_scores] + [
        ("forest_int8", *row) for row in reduced_scores
    ]
    rows = [
        (i, claim_id, model, timestamp_at(i), None, None, actual, predicted)
        for i, (model, claim_id, actual, predicted) in enumerate(scores)
    ]
    assert_rows_equal(
        evaluation.compare_variants(spark, folder(scored_claims=rows)),
        [(3, 2, 1.0, 1 / 3, 1.0, 0.5, -2 / 3)],
    )


def test_errors_are_deduplicated_and_counted_by_type(spark, folder):
    not_loaded_event = make_event(
        1, status="error", error_type="model_not_loaded", endpoint="/predict-int8"
    )
    events = [
        not_loaded_event,
        not_loaded_event,
        make_event(2, status="error"),
        make_event(3, status="error"),
        make_event(4, error_type="timeout"),
    ]
    expected = [("/predict", "unknown", 2), ("/predict-int8", "model_not_loaded", 1)]
    assert (
        collect_sorted_tuples(
            monitoring.error_counters_stream(spark, folder(request_log=events))
        )
        == expected
    )


def test_prediction_mix_is_reported_per_model_and_overall(spark, folder):
    prediction_events = [
        make_event(1),
        make_event(1),
        make_event(2, prediction="fraud"),
        make_event(3, model_type="int8"),
        make_event(4, model_type="int8"),
    ]
    events = [
        *prediction_events,
        make_event(5, status="error"),
        make_event(6, prediction=None),
    ]
    assert collect_sorted_tuples(
        monitoring.prediction_mix_stream(spark, folder(request_log=events))
    ) == [
        ("all", "fraud", 1, 0.25),
        ("all", "legit", 3, 0.75),
        ("fp32", "fraud", 1, 0.5),
        ("fp32", "legit", 1, 0.5),
        ("int8", "legit", 2, 1.0),
    ]


def test_drift_compares_deduplicated_valid_requests_to_finite_baseline(
    spark, folder, modelled
):
    requests = [(1, 0, 40), (1, 0, 40), (2, 3599, 90), (3, 3600, 10), (4, 3600, "old")]
    folder(
        score_requests=[
            (request_id, timestamp_at(seconds), "/any", make_request_body(age=age))
            for request_id, seconds, age in requests
        ]
    )
    expected = [
        (timestamp_at(0), "age", 4, 2, 50.0, 65.0, 0.5),
        (timestamp_at(0), "claim_amount", 4, 2, 1.0, 1.0, 0.0),
        (timestamp_at(0), "fraud_probability", 4, 2, 0.575, 0.65, 0.25),
        (timestamp_at(3600), "age", 4, 1, 50.0, 10.0, 1.0),
        (timestamp_at(3600), "claim_amount", 4, 1, 1.0, 1.0, 0.0),
        (timestamp_at(3600), "fraud_probability", 4, 1, 0.575, 0.1, 0.75),
    ]
    assert_rows_equal(scoring.request_drift_report(spark, modelled), expected)


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    rng = np.random.default_rng(0)
    schema = "period int, measures array<double>"
    samples = {
        period: rng.normal(period or 0, 3, 500).round(1).clip(-1, None)
        for period in (None, 0, 1, 5)
    }
    samples_df = create_df(
        spark,
        [(period, [value]) for period, values in samples.items() for value in values],
        schema,
    )
    baseline = samples.pop(None)
    grid = np.arange(-20, 300)[:, None] / 10
    expected = [
        (
            period,
            0,
            500,
            500,
            baseline.mean(),
            values.mean(),
            abs((values <= grid).mean(1) - (baseline <= grid).mean(1)).max(),
        )
        for period, values in samples.items()
    ]
    assert_rows_equal(
        drift_by_period(samples_df.filter("period IS NULL"), samples_df.dropna()),
        expected,
    )
    assert drift_by_period(samples_df.limit(0), samples_df.dropna()).count() == 0
