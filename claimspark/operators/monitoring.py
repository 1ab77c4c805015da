"""Traffic, error and latency metrics for the scoring service.

Each operator takes the request log or the metric samples as a batch or a stream, and deduplicates redelivered
events. Filters run before deduplication so that streaming state holds only the events being counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    window,
)

from claimspark.functions.dates import MINUTE
from claimspark.functions.histogram import cumulative_counts, histogram_quantile
from claimspark.functions.numbers import is_number
from claimspark.operators.deliveries import drop_duplicate_deliveries

# Inclusive upper bounds of the latency buckets. A final +Inf bucket catches larger values.
LATENCY_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000)
SLIDE_SECONDS = 5
MODEL_NOT_LOADED = "model_not_loaded"
PREDICTIONS = ("fraud", "legit")


def get_distinct_events(log: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """Return the id, timestamp and ``columns`` of the deduplicated events that match ``condition``."""
    dedup_keys = ["event_id", "ts"]
    return drop_duplicate_deliveries(
        log.filter(condition).select(*dedup_keys, *columns), dedup_keys
    )


def _is_model_loaded() -> Column:
    return ~col("error_type").eqNullSafe(MODEL_NOT_LOADED)


def _is_success() -> Column:
    return col("status") == "success"


def get_successes_with_latency(log: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated successful requests that have a latency measurement."""
    return get_distinct_events(
        log, _is_success() & is_number("latency_ms"), "latency_ms", *columns
    )


def _sliding_window(window_seconds: int, slide_seconds: int) -> Column:
    return window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")


def _request_count() -> Column:
    return count("*").alias("requests")


def request_counters(log: DataFrame) -> DataFrame:
    """Count requests by endpoint, model and status, excluding ``model_not_loaded`` errors."""
    labels = ("endpoint", "model_type", "status")
    return (
        get_distinct_events(log, _is_model_loaded(), *labels)
        .groupBy(*labels)
        .agg(_request_count())
    )


def error_counters(log: DataFrame) -> DataFrame:
    """Count errors by endpoint and type. A null type is reported as "unknown"."""
    labels = ("endpoint", "error_type")
    errors = get_distinct_events(log, col("status") == "error", *labels).fillna(
        "unknown", "error_type"
    )
    return errors.groupBy(*labels).agg(count("*").alias("errors"))


def latency_histogram(
    log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS_MS
) -> DataFrame:
    """Build a cumulative latency histogram of successful requests per endpoint and model. Bounds are inclusive."""
    labels = ("endpoint", "model_type")
    grouped = get_successes_with_latency(log, *labels).groupBy(*labels)
    totals = grouped.agg(
        lit([*map(str, bounds), "+Inf"]).alias("upper_bound"),
        cumulative_counts("latency_ms", bounds).alias("cumulative_count"),
        _request_count(),
        F.sum("latency_ms").alias("total_ms"),
    )
    return totals.select(
        *labels,
        inline(arrays_zip("upper_bound", "cumulative_count")),
        "requests",
        "total_ms",
    )


def request_rate(
    log: DataFrame, window_seconds: int = MINUTE, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Compute requests per second over a sliding window, by endpoint and model. Empty windows are omitted."""
    labels = ("endpoint", "model_type")
    windows = get_distinct_events(log, _is_model_loaded(), *labels).groupBy(
        _sliding_window(window_seconds, slide_seconds), *labels
    )
    rate = (col("requests") / window_seconds).alias("requests_per_second")
    return windows.agg(_request_count()).select(
        col("window.start").alias("window_start"), *labels, "requests", rate
    )


def latency_quantile(
    log: DataFrame,
    quantile: float = 0.95,
    window_seconds: int = MINUTE,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Estimate a latency quantile per model and sliding window from histogram buckets; 0.95 is named ``p95_ms``."""
    windows = get_successes_with_latency(log, "model_type").groupBy(
        _sliding_window(window_seconds, slide_seconds), "model_type"
    )
    histograms = windows.agg(
        _request_count(),
        cumulative_counts("latency_ms", LATENCY_BOUNDS_MS).alias("counts"),
    )
    estimate = histogram_quantile(col("counts"), LATENCY_BOUNDS_MS, quantile).alias(
        f"p{100 * quantile:g}_ms"
    )
    return histograms.select(
        col("window.start").alias("window_start"), "model_type", "requests", estimate
    )


def prediction_counts(log: DataFrame) -> DataFrame:
    """Count successful requests by model and prediction (fraud or legit)."""
    labels = ("model_type", "prediction")
    predictions = get_distinct_events(
        log, _is_success() & col("prediction").isin(*PREDICTIONS), *labels
    )
    return predictions.groupBy(*labels).agg(_request_count())


def prediction_mix(counts: DataFrame) -> DataFrame:
    """Compute each prediction's share from ``prediction_counts`` output, per model and overall (model "all")."""
    scopes = explode(array_distinct(array("model_type", lit("all"))))
    grouped = counts.withColumn("model_type", scopes).groupBy(
        "model_type", "prediction"
    )
    share = col("requests") / F.sum("requests").over(Window.partitionBy("model_type"))
    return grouped.agg(F.sum("requests").alias("requests")).withColumn("share", share)


def service_metrics_by_minute(log: DataFrame) -> DataFrame:
    """Compute throughput, errors, fraud rate and p95 latency per minute and model for the live dashboard."""
    events = get_distinct_events(
        log, lit(True), "model_type", "status", "error_type", "latency_ms", "prediction"
    )
    masked = events.withColumns(
        {name: when(_is_success(), col(name)) for name in ("latency_ms", "prediction")}
    )
    fraud_count, legit_count = (
        count_if(col("prediction") == prediction) for prediction in PREDICTIONS
    )
    minute_metrics = masked.groupBy(_sliding_window(MINUTE, MINUTE), "model_type").agg(
        count_if(_is_model_loaded()).alias("requests"),
        count_if(col("status") == "error").alias("errors"),
        try_divide(fraud_count, fraud_count + legit_count).alias("fraud_rate"),
        cumulative_counts("latency_ms", LATENCY_BOUNDS_MS).alias("counts"),
    )
    return minute_metrics.select(
        col("window.start").alias("minute_start"),
        "model_type",
        "requests",
        (col("requests") / MINUTE).alias("requests_per_second"),
        "errors",
        "fraud_rate",
        histogram_quantile(col("counts"), LATENCY_BOUNDS_MS, 0.95).alias("p95_ms"),
    )


def latest_gauge(samples: DataFrame) -> DataFrame:
    """Return the latest valid ``model_loaded`` reading and its timestamp for each worker and model."""
    readings = samples.filter(
        "metric = 'model_loaded' AND tags.model_type IS NOT NULL AND reading IN (0, 1)"
    )
    latest_reading = F.max(struct("ts", "sample_id", "reading")).alias("newest")
    return (
        readings.groupBy("worker", "tags.model_type")
        .agg(latest_reading)
        .selectExpr(
            "worker",
            "model_type",
            "CAST(newest.reading AS INT) AS loaded",
            "newest.ts AS as_of",
        )
    )
