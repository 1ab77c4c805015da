"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from claimspark.plans.claims_sql import CLEANED, IN_INSURANCE_TYPES, IN_STATUSES, RAW

VALIDATE_CLAIMS_SUITE = f"""
    WITH raw AS ({RAW}),
    results(rule, column_name, unexpected_count) AS (
        SELECT 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS(['claim_id', 'customer_id', 'policy_id', 'claim_date', 'claim_amount']))
            FROM raw
        ) ON COLUMNS(*))
        UNION ALL SELECT 'between', 'claim_amount', count(*) FROM raw WHERE claim_amount NOT BETWEEN 1e-2 AND 1e6
        UNION ALL SELECT 'in_set', 'status', count(*) FROM raw WHERE status NOT {IN_STATUSES}
        UNION ALL SELECT 'in_set', 'insurance_type', count(*) FROM raw WHERE insurance_type NOT {IN_INSURANCE_TYPES}
    ),
    suites AS (
        SELECT 'job' AS suite, * FROM results
        UNION ALL SELECT 'stored', * FROM results WHERE column_name NOT IN ('policy_id', 'claim_date')
    )
    SELECT
        suite, rule, column_name, (SELECT count(*) FROM raw) AS element_count, unexpected_count,
        unexpected_count = 0 AS success, max(unexpected_count) OVER (PARTITION BY suite) = 0 AS suite_success
    FROM suites
"""

WAREHOUSE_DATA_TESTS = f"""
    WITH raw AS ({RAW}), cleaned AS ({CLEANED}),
    results(target, test, column_name, failures) AS (
        SELECT 'source', 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS(* EXCLUDE (insurance_type, status, received_at))) FROM raw
        ) ON COLUMNS(*))
        UNION ALL SELECT 'source', 'unique', 'claim_id', count(claim_id)
            FROM (SELECT claim_id FROM raw GROUP BY claim_id HAVING count(*) > 1)
        UNION ALL SELECT 'source', 'accepted_values', 'status', count(*) FROM raw WHERE status NOT {IN_STATUSES}
        UNION ALL SELECT 'source', 'accepted_values', 'insurance_type', count(*)
            FROM raw WHERE insurance_type NOT {IN_INSURANCE_TYPES}
        UNION ALL SELECT 'transformed', 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS(['claim_id', 'region', 'claim_amount', 'claim_year', 'claim_month']))
            FROM cleaned
        ) ON COLUMNS(*))
        UNION ALL SELECT 'transformed', 'unique', 'claim_id', count(claim_id)
            FROM (SELECT claim_id FROM cleaned GROUP BY claim_id HAVING count(*) > 1)
        UNION ALL SELECT 'transformed', 'accepted_values', 'amount_category', count(*)
            FROM cleaned WHERE amount_category NOT IN ('Low', 'Medium', 'High')
    )
    SELECT *, failures = 0 AS passed FROM results
"""

QUARANTINE_INVALID_CLAIMS = f"""
    SELECT
        *,
        list_filter([
            if(claim_id IS NULL, 'claim_id', NULL),
            if(customer_id IS NULL, 'customer_id', NULL),
            if(policy_id IS NULL, 'policy_id', NULL),
            if(claim_date IS NULL, 'claim_date', NULL),
            if(claim_amount BETWEEN 1e-2 AND 1e6, NULL, 'claim_amount'),
            if(insurance_type NOT {IN_INSURANCE_TYPES}, 'insurance_type', NULL),
            if(status NOT {IN_STATUSES}, 'status', NULL)
        ], lambda name: name IS NOT NULL) AS failed_columns
    FROM ({RAW})
    WHERE len(failed_columns) > 0
"""

DUPLICATE_CLAIM_IDS = f"""
    SELECT
        claim_id,
        count(*) AS row_count,
        count(DISTINCT (customer_id, policy_id, claim_date, claim_amount, insurance_type, region, status)) AS versions,
        min(received_at) AS first_received,
        max(received_at) AS last_received
    FROM ({RAW})
    WHERE claim_id IS NOT NULL
    GROUP BY claim_id
    HAVING count(*) > 1
"""

DAILY_QUALITY_TREND = f"""
    WITH days AS (
        SELECT
            make_timestamp(epoch_us(received_at))::DATE AS received_day,
            count(*) AS row_count,
            100 * count(*) FILTER (claim_amount > 0) / count(*) AS completeness_pct,
            100 - 100 * (count(claim_id) + count(customer_id) + count(claim_amount)) / (3 * count(*)) AS null_pct,
            100 - 100 * count(*) FILTER (status {IN_STATUSES}) / count(*) AS invalid_pct
        FROM ({RAW})
        GROUP BY ALL
    )
    SELECT today.*, today.null_pct - earlier.null_pct AS null_pct_change
    FROM days AS today LEFT JOIN days AS earlier ON earlier.received_day = today.received_day - 1
"""
