"""DuckDB SQL reference queries for ``plans.monitoring``."""

_EVENTS = "(SELECT DISTINCT * FROM request_log)"
_IS_MODEL_LOADED = "error_type IS DISTINCT FROM 'model_not_loaded'"
_SUCCESSES_WITH_LATENCY = (
    f"(SELECT * FROM {_EVENTS} WHERE status = 'success' AND NOT isnan(latency_ms))"
)
_MINUTE = "to_timestamp(floor(epoch(ts) / 60) * 60)"
_SLIDING_WINDOW_STARTS = "to_timestamp((floor(epoch(ts) / 5) - unnest(range(12))) * 5)"
_BUCKET_UPPER_BOUNDS = (
    "unnest([5, 10, 25, 50, 100, 250, 500, 1000, 'Infinity'::DOUBLE])"
)


def _build_p95_sql(window_start_expr: str) -> str:
    return f"""
        SELECT
            start, model_type, n,
            if(isinf(upper), 1000, lower + (upper - lower) * (95e-2 * n - below) / (reached - below)) AS p95_ms
        FROM (
            SELECT
                start, model_type, upper, count(*) AS n, count(*) FILTER (latency_ms <= upper) AS reached,
                lag(upper, 1, 0) OVER buckets AS lower, lag(reached, 1, 0) OVER buckets AS below
            FROM (SELECT *, {_BUCKET_UPPER_BOUNDS} AS upper FROM (SELECT *, {window_start_expr} AS start FROM {_SUCCESSES_WITH_LATENCY}))
            GROUP BY start, model_type, upper
            WINDOW buckets AS (PARTITION BY start, model_type ORDER BY upper)
        )
        WHERE 20 * below < 19 * n AND 20 * reached >= 19 * n
    """


SERVICE_MONITOR_STREAM = f"""
    SELECT
        start AS minute_start,
        model_type,
        count(*) FILTER ({_IS_MODEL_LOADED}) AS requests,
        requests / 60 AS requests_per_second,
        count(*) FILTER (status = 'error') AS errors,
        avg((prediction = 'fraud')::INT) FILTER (status = 'success' AND prediction IN ('fraud', 'legit')) AS fraud_rate,
        any_value(p95_ms) AS p95_ms
    FROM (SELECT *, {_MINUTE} AS start FROM {_EVENTS}) LEFT JOIN ({_build_p95_sql(_MINUTE)}) USING (start, model_type)
    GROUP BY start, model_type
"""

REQUEST_COUNTERS_STREAM = f"""
    SELECT endpoint, model_type, status, count(*) AS requests FROM {_EVENTS} WHERE {_IS_MODEL_LOADED} GROUP BY ALL
"""

ERROR_COUNTERS_STREAM = f"""
    SELECT endpoint, coalesce(error_type, 'unknown') AS error_type, count(*) AS errors
    FROM {_EVENTS}
    WHERE status = 'error'
    GROUP BY 1, 2
"""

LATENCY_HISTOGRAM_STREAM = f"""
    SELECT
        endpoint, model_type, coalesce(try_cast(upper AS INT)::VARCHAR, '+Inf') AS upper_bound,
        count(*) FILTER (latency_ms <= upper) AS cumulative_count, count(*) AS requests, sum(latency_ms) AS total_ms
    FROM (SELECT *, {_BUCKET_UPPER_BOUNDS} AS upper FROM {_SUCCESSES_WITH_LATENCY})
    GROUP BY ALL
"""

REQUEST_RATE_STREAM = f"""
    SELECT window_start, endpoint, model_type, count(*) AS requests, count(*) / 60 AS requests_per_second
    FROM (SELECT *, {_SLIDING_WINDOW_STARTS} AS window_start FROM {_EVENTS} WHERE {_IS_MODEL_LOADED})
    GROUP BY ALL
"""

LATENCY_P95_STREAM = f"SELECT start AS window_start, model_type, n AS requests, p95_ms FROM ({_build_p95_sql(_SLIDING_WINDOW_STARTS)})"

PREDICTION_MIX_STREAM = f"""
    SELECT
        scope AS model_type, prediction, count(*) AS requests,
        count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
    FROM (SELECT *, unnest(list_distinct([model_type, 'all'])) AS scope FROM {_EVENTS})
    WHERE status = 'success' AND prediction IN ('fraud', 'legit')
    GROUP BY scope, prediction
"""

MODEL_STATUS_STREAM = """
    SELECT worker, tags.model_type, reading::INT AS loaded, ts AS as_of
    FROM metric_samples
    WHERE metric = 'model_loaded' AND tags.model_type IS NOT NULL AND reading IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY worker, tags.model_type ORDER BY ts DESC, sample_id DESC) = 1
"""

SCRAPED_COUNTER_RATE = f"""
    SELECT
        {_MINUTE} AS minute_start, tags.endpoint, tags.model_type,
        sum(if(reading < earlier, reading, reading - earlier)) AS requests, requests / 60 AS requests_per_second
    FROM (
        SELECT *, lag(reading, 1, reading) OVER (PARTITION BY worker, tags ORDER BY ts, sample_id) AS earlier
        FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'request_count' AND NOT isnan(reading))
    )
    GROUP BY 1, 2, 3
"""

LATENCY_BENCHMARK_REPORT = f"""
    SELECT
        model_type,
        count(*) AS requests,
        avg(latency_ms) AS mean_ms,
        quantile_cont(latency_ms, 0.5) AS p50_ms,
        quantile_cont(latency_ms, 0.95) AS p95_ms,
        quantile_cont(latency_ms, 0.99) AS p99_ms,
        1000 * count(*) / nullif(sum(latency_ms), 0) AS throughput_rps,
        (SELECT avg(latency_ms) FROM {_SUCCESSES_WITH_LATENCY} WHERE model_type = 'fp32') / greatest(mean_ms, 0.001) AS speedup
    FROM {_SUCCESSES_WITH_LATENCY}
    GROUP BY model_type
"""
