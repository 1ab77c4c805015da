"""Tests for service monitoring metrics on small request logs."""

import math
from collections import defaultdict

from claimspark.operators import monitoring
from claimspark.operators.service_history import counter_rate, latency_summary
from claimspark.plans.monitoring import latency_percentiles_approx
from claimspark.schemas import METRIC_SAMPLES, REQUEST_LOG
from tests.helpers import (
    NAN,
    assert_near_quantile,
    assert_rows_equal,
    timestamp_at,
    create_df,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.samples import make_event


def create_latency_log_df(spark, **latencies):
    rows = [
        (model, latency) for model, values in latencies.items() for latency in values
    ]
    events = [
        make_event(event_id, model_type=model, latency_ms=latency)
        for event_id, (model, latency) in enumerate(rows)
    ]
    return create_df(spark, events + events[:3], REQUEST_LOG)


def test_bucket_quantile_interpolates_and_is_capped_at_last_bound(spark):
    log_df = create_latency_log_df(
        spark, mixed=[20.0] * 10 + [80.0] * 10 + [NAN, None], slow=[5000.0], fast=[0.0]
    )
    estimates_df = monitoring.latency_quantile(log_df, slide_seconds=60).drop(
        "window_start"
    )
    assert_rows_equal(
        estimates_df, [("mixed", 20, 95.0), ("slow", 1, 1000.0), ("fast", 1, 4.75)]
    )


def test_histogram_upper_bound_is_inclusive(spark):
    histogram_df = monitoring.latency_histogram(
        create_latency_log_df(spark, fp32=[5.0, 5.01, 99.0]), bounds=(5, 10)
    )
    assert collect_sorted_tuples(
        histogram_df.select("upper_bound", "cumulative_count")
    ) == [("+Inf", 3), ("10", 2), ("5", 1)]


def test_event_falls_in_twelve_end_exclusive_sliding_windows(spark):
    rates_df = monitoring.request_rate(
        create_df(spark, [make_event(1, 60)], REQUEST_LOG)
    )
    assert collect_sorted_tuples(rates_df.select("window_start")) == [
        (timestamp_at(start),) for start in range(5, 65, 5)
    ]


def test_minute_without_valid_responses_has_null_metrics(spark):
    rows = [
        make_event(1, status="error", error_type="model_not_loaded"),
        make_event(2, 60, latency_ms=NAN, prediction="Fraud"),
    ]
    expected = [
        (timestamp_at(0), "fp32", 0, 0.0, 1, None, None),
        (timestamp_at(60), "fp32", 1, 1 / 60, 0, None, None),
    ]
    assert_rows_equal(
        monitoring.service_metrics_by_minute(create_df(spark, rows, REQUEST_LOG)),
        expected,
    )


def test_latency_summary_has_exact_percentiles_and_avoids_division_by_zero(spark):
    summary_df = latency_summary(
        create_latency_log_df(spark, fp32=[10.0, 20.0, 30.0, NAN], int8=[0.0])
    )
    expected = [
        ("fp32", 3, 20.0, 20.0, 29.0, 29.8, 50.0, 1.0),
        ("int8", 1, 0.0, 0.0, 0.0, 0.0, None, 20_000.0),
    ]
    assert_rows_equal(summary_df, expected)


def test_hourly_approx_percentiles_are_within_tolerance(spark, data_dir):
    latencies_by_key = defaultdict(dict)
    for row in read_stored_records(data_dir, "request_log"):
        if (
            row["status"] == "success"
            and row["latency_ms"] is not None
            and not math.isnan(row["latency_ms"])
        ):
            hour = row["ts"].replace(minute=0, second=0, microsecond=0)
            latencies_by_key[hour, row["model_type"]][row["event_id"]] = row[
                "latency_ms"
            ]
    estimates = collect_records(latency_percentiles_approx(spark, data_dir))
    estimates_by_key = {
        (row["hour_start"], row["model_type"]): row for row in estimates
    }
    assert {key: row["requests"] for key, row in estimates_by_key.items()} == {
        key: len(group) for key, group in latencies_by_key.items()
    }
    for key, row in estimates_by_key.items():
        for column, probability in (
            ("p50_ms", 0.5),
            ("p95_ms", 0.95),
            ("p99_ms", 0.99),
        ):
            assert_near_quantile(
                row[column], list(latencies_by_key[key].values()), probability, 0.001
            )


def test_counter_rate_handles_resets_missing_samples_and_duplicates(spark):
    samples = [(0, 100.0), (5, 130.0), (10, NAN), (15, None), (20, 4.0), (600, 10.0)]
    labels = {"endpoint": None, "model_type": "fp32", "status": None}
    rows = [
        (i, timestamp_at(seconds), "w1", "request_count", labels, value)
        for i, (seconds, value) in enumerate(samples)
    ]
    rows += [rows[4], (9, timestamp_at(60), "w2", "request_count", labels, 500.0)]
    rates_df = counter_rate(create_df(spark, rows, METRIC_SAMPLES)).select(
        "minute_start", "endpoint", "requests"
    )
    assert collect_sorted_tuples(rates_df) == [
        (timestamp_at(0), None, 34.0),
        (timestamp_at(60), None, 0.0),
        (timestamp_at(600), None, 6.0),
    ]
