"""Streaming metrics for the scoring service. Each job returns the contents of its target table on termination."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimspark.functions.dates import DAY, period_number
from claimspark.operators import monitoring
from claimspark.schemas import METRIC_SAMPLES, REQUEST_LOG
from claimspark.streaming.io import StreamConfig, upsert_stream, read_stream


class MetricSeries(NamedTuple):
    """A request log aggregation with its label columns and optional time column."""

    compute: Callable[[DataFrame], DataFrame]
    labels: tuple[str, ...]
    time: str | None = None


METRIC_SERIES = {
    "service": MetricSeries(
        monitoring.service_metrics_by_minute, ("model_type",), "minute_start"
    ),
    "requests": MetricSeries(
        monitoring.request_counters, ("endpoint", "model_type", "status")
    ),
    "errors": MetricSeries(monitoring.error_counters, ("endpoint", "error_type")),
    "latency_histogram": MetricSeries(
        monitoring.latency_histogram, ("endpoint", "model_type", "upper_bound")
    ),
    "request_rate": MetricSeries(
        monitoring.request_rate, ("endpoint", "model_type"), "window_start"
    ),
    "latency_p95": MetricSeries(
        monitoring.latency_quantile, ("model_type",), "window_start"
    ),
    "predictions": MetricSeries(
        monitoring.prediction_counts, ("model_type", "prediction")
    ),
}


def monitor_service(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    series: str = "service",
    lateness: str | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert service metrics computed from a directory of request logs. Late events update existing rows.

    The series are service, requests, errors, latency_histogram, request_rate, latency_p95 and predictions.

    By default every event is counted once regardless of lateness, and the state grows by a few bytes per event.
    ``lateness`` sets a watermark delay, such as "2 hours": older state is evicted and events behind the watermark
    may be dropped. Time series are partitioned by day, so a batch rewrites only the affected days.
    """
    aggregate, label_cols, time_col = METRIC_SERIES[series]
    request_log = read_stream(spark, source, REQUEST_LOG, pace)
    metrics = aggregate(
        request_log.withWatermark("ts", lateness) if lateness else request_log
    )
    if time_col is None:
        return upsert_stream(metrics, label_cols, target, pace)
    return upsert_stream(
        metrics,
        (time_col, *label_cols),
        target,
        pace,
        shard=period_number(time_col, DAY),
    )


def track_model_status(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert the load status for each worker and model from the latest gauge sample."""
    status = monitoring.latest_gauge(read_stream(spark, source, METRIC_SAMPLES, pace))
    return upsert_stream(status, ["worker", "model_type"], target, pace)
