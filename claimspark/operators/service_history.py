"""Batch reports on scoring service history: latency percentiles and request rates from scraped counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
)

from claimspark.functions.dates import HOUR, MINUTE, period_start
from claimspark.functions.numbers import is_number
from claimspark.operators.deliveries import drop_duplicate_deliveries
from claimspark.operators.monitoring import get_successes_with_latency
from claimspark.operators.ordering import exact_quantiles, with_previous_row
from claimspark.sources.workspace import snapshot

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_MIN_MEAN_MS = 0.001
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _percentile_columns() -> list[Column]:
    return [
        col("quantiles")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]


def latency_summary(
    request_log: DataFrame, by: str = "model_type", baseline: str = "fp32"
) -> DataFrame:
    """Compute mean latency, exact percentiles, serial throughput and speedup over ``baseline`` per model."""
    latencies = snapshot(
        get_successes_with_latency(request_log, by).select(by, "latency_ms")
    )
    totals = latencies.groupBy(by).agg(
        count("*").alias("requests"),
        avg("latency_ms").alias("mean_ms"),
        try_divide(count("*"), F.sum("latency_ms") / 1000).alias("throughput_rps"),
    )
    baseline_mean = (
        latencies.filter(col(by) == baseline).agg(avg("latency_ms")).scalar()
    )
    speedup = (baseline_mean / greatest("mean_ms", lit(_MIN_MEAN_MS))).alias("speedup")
    metrics = totals.join(
        exact_quantiles(latencies, "latency_ms", list(PERCENTILES.values()), [by]), by
    )
    return metrics.select(
        by, "requests", "mean_ms", *_percentile_columns(), "throughput_rps", speedup
    )


def hourly_latency(request_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per UTC hour and model, using sketches aggregated before the shuffle."""
    hour = period_start("ts", HOUR).alias("hour_start")
    approx_quantiles = percentile_approx(
        "latency_ms", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        get_successes_with_latency(request_log, "model_type")
        .groupBy(hour, "model_type")
        .agg(count("*").alias("requests"), approx_quantiles.alias("quantiles"))
        .select("hour_start", "model_type", "requests", *_percentile_columns())
    )


def counter_rate(samples: DataFrame, metric: str = "request_count") -> DataFrame:
    """Compute request counts and rates per minute, endpoint and model from cumulative worker counters.

    Each reading contributes its delta from the previous one in its series. A decrease indicates a counter
    reset after a worker restart, so the full reading is counted. Gaps are not extrapolated.
    """
    readings = samples.filter((col("metric") == metric) & is_number("reading"))
    columns = ["sample_id", "ts", "worker", "tags", "reading"]
    deduped = snapshot(drop_duplicate_deliveries(readings.select(columns), columns))
    series = with_previous_row(
        deduped, ["worker", "tags"], [unix_micros("ts"), col("sample_id")], ["reading"]
    )

    reading = col("reading")
    previous = col("previous.reading")
    increase = (
        when(reading >= previous, reading - previous)
        .when(reading < previous, reading)
        .otherwise(0.0)
    )
    grouped = series.groupBy(
        period_start("ts", MINUTE).alias("minute_start"),
        "tags.endpoint",
        "tags.model_type",
    )
    return grouped.agg(F.sum(increase).alias("requests")).withColumn(
        "requests_per_second", col("requests") / MINUTE
    )
