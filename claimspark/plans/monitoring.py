"""Queries on the scoring service's request log and scraped metrics."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs.release import benchmark_latency
from claimspark.operators.monitoring import prediction_mix
from claimspark.operators.service_history import counter_rate, hourly_latency
from claimspark.sources.datasets import read_table, get_table_path
from claimspark.sources.workspace import new_scratch_path
from claimspark.streaming.monitoring import monitor_service, track_model_status


def _run_monitor(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    return monitor_service(
        spark,
        get_table_path(data_dir, "request_log"),
        new_scratch_path(spark, series),
        series=series,
    )


def service_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track throughput, errors, fraud rate and p95 latency per minute and model."""
    return _run_monitor(spark, data_dir, "service")


def request_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative request counts by endpoint, model and status."""
    return _run_monitor(spark, data_dir, "requests")


def error_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative error counts by endpoint and error type."""
    return _run_monitor(spark, data_dir, "errors")


def latency_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram of successful requests by endpoint and model."""
    return _run_monitor(spark, data_dir, "latency_histogram")


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track requests per second by endpoint and model over a one-minute sliding window."""
    return _run_monitor(spark, data_dir, "request_rate")


def latency_p95_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's p95 latency over a one-minute sliding window."""
    return _run_monitor(spark, data_dir, "latency_p95")


def prediction_mix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative counts and shares of fraud and legit predictions, per model and overall."""
    return prediction_mix(_run_monitor(spark, data_dir, "predictions"))


def model_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest load status of each model on each worker."""
    return track_model_status(
        spark,
        get_table_path(data_dir, "metric_samples"),
        new_scratch_path(spark, "model-status"),
    )


def scraped_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second from cumulative worker counters, handling counter resets on restart."""
    return counter_rate(read_table(spark, data_dir, "metric_samples"))


def latency_benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact latency percentiles, throughput and speedup for the full and reduced models."""
    return benchmark_latency(
        spark,
        get_table_path(data_dir, "request_log"),
        new_scratch_path(spark, "latency"),
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per hour and model."""
    return hourly_latency(read_table(spark, data_dir, "request_log"))
