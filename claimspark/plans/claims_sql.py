"""DuckDB SQL reference queries for ``plans.claims``. DuckDB sorts nulls last for both ASC and DESC."""

IN_STATUSES = "IN ('Approved', 'Denied', 'Pending', 'Under Review', 'Settled')"
IN_INSURANCE_TYPES = "IN ('Auto', 'Health', 'Home', 'Life', 'Travel')"

RAW = """
    SELECT * REPLACE (
        nullif(claim_date, '') AS claim_date,
        if(isnan(claim_amount), NULL, claim_amount) AS claim_amount,
        nullif(insurance_type, '') AS insurance_type,
        nullif(region, '') AS region,
        nullif(status, '') AS status
    )
    FROM claims
"""


def _build_cleaning_sql(source_sql: str) -> str:
    return f"""
        SELECT
            claim_id, customer_id, policy_id, filed AS claim_date, claim_amount, insurance_type,
            upper(region) AS region, status, year(filed)::INT AS claim_year, month(filed)::INT AS claim_month,
            CASE WHEN claim_amount < 1000 THEN 'Low' WHEN claim_amount < 10000 THEN 'Medium' ELSE 'High' END
                AS amount_category,
            received_at
        FROM (
            SELECT *, if(regexp_full_match(claim_date, '[0-9]{{4}}(-[0-9]{{2}}){{2}}') AND claim_date >= '0001',
                try_cast(claim_date AS DATE), NULL) AS filed
            FROM ({source_sql})
        )
        WHERE claim_amount > 0
    """


CLEANED = _build_cleaning_sql(RAW)

WAREHOUSE_MODEL_BUILD = f"SELECT * EXCLUDE (received_at) FROM ({CLEANED})"

CLAIMS_LOAD_STREAM = _build_cleaning_sql(f"SELECT DISTINCT * FROM ({RAW})")

AMOUNT_BY_REGION = f"""
    SELECT region, sum(claim_amount) AS total_amount FROM ({CLEANED}) WHERE region IS NOT NULL GROUP BY region
"""

CLAIMS_PREVIEW = f"""
    SELECT
        (row_number() OVER (
            ORDER BY claim_id, customer_id, policy_id, claim_date, claim_amount, insurance_type, region, status
        ))::INT AS row_no,
        *
    FROM ({WAREHOUSE_MODEL_BUILD})
    QUALIFY row_no <= 100
"""

MONTHLY_CLAIMS_STREAM = f"""
    SELECT left(claim_date::VARCHAR, 7) AS month_label, count(*) AS claims, sum(claim_amount) AS total_amount
    FROM ({CLEANED})
    WHERE claim_date IS NOT NULL
    GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
    WITH c AS ({CLEANED}),
    figures(panel, item, figure) AS (
        SELECT 'kpi', 'claims', count(*)::DOUBLE FROM c
        UNION ALL SELECT 'kpi', 'total_amount', sum(claim_amount) FROM c
        UNION ALL SELECT 'kpi', 'mean_amount', avg(claim_amount) FROM c
        UNION ALL SELECT 'kpi', 'regions', count(DISTINCT region) FROM c
        UNION ALL SELECT 'type_count', insurance_type, count(*) FROM c GROUP BY 2
        UNION ALL SELECT 'type_share', insurance_type, count(*) / (SELECT count(insurance_type) FROM c)
            FROM c WHERE insurance_type IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'region_amount', region, sum(claim_amount) FROM c GROUP BY 2
        UNION ALL SELECT 'category_count', amount_category, count(*) FROM c GROUP BY 2
        UNION ALL SELECT 'month_count', left(claim_date::VARCHAR, 7), count(*) FROM c GROUP BY 2
    )
    SELECT * FROM figures WHERE item IS NOT NULL AND EXISTS (FROM c)
"""

DASHBOARD_DRILLDOWN = f"""
    SELECT
        coalesce(nullif(concat_ws(
            ',',
            if(grouping(region) = 0, 'region', NULL),
            if(grouping(insurance_type) = 0, 'insurance_type', NULL),
            if(grouping(amount_category) = 0, 'amount_category', NULL),
            if(grouping(claim_year) = 0, 'claim_year', NULL)
        ), ''), 'all') AS grouped_by,
        region, insurance_type, amount_category, claim_year,
        count(*) AS claims, sum(claim_amount) AS total_amount, avg(claim_amount) AS mean_amount
    FROM ({CLEANED})
    GROUP BY CUBE (region, insurance_type, amount_category, claim_year)
    HAVING count(*) > 0
"""

CONFORM_WAREHOUSE_ROWS = f"""
    SELECT
        CASE
            WHEN coalesce(claim_id, -1) NOT BETWEEN 0 AND 4294967295 THEN 'claim_id'
            WHEN coalesce(customer_id, -1) NOT BETWEEN 0 AND 4294967295 THEN 'customer_id'
            WHEN coalesce(policy_id, -1) NOT BETWEEN 0 AND 4294967295 THEN 'policy_id'
            WHEN claim_date IS NULL THEN 'claim_date'
            WHEN insurance_type IS NULL THEN 'insurance_type'
            WHEN region IS NULL THEN 'region'
            WHEN status IS NULL THEN 'status'
            ELSE 'loaded'
        END AS outcome,
        count(*) AS row_count,
        sum(claim_amount) AS total_amount
    FROM ({CLEANED})
    GROUP BY ALL
"""

CLAIM_HISTORY_LOOKUP = """
    SELECT
        customer_id,
        (row_number() OVER (
            PARTITION BY customer_id
            ORDER BY claim_id, received_at, policy_id, claim_date, claim_amount, insurance_type, region, status
        ))::INT AS history_rank,
        * EXCLUDE (customer_id)
    FROM claims
    WHERE customer_id IN (SELECT customer_id FROM chat_messages)
    QUALIFY history_rank <= 5
"""

RISK_FROM_CLAIM_HISTORY = f"""
    WITH kept AS (
        SELECT * FROM ({CLEANED})
        WHERE claim_id IS NOT NULL AND customer_id IS NOT NULL AND claim_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY claim_id ORDER BY received_at DESC, claim_amount DESC, claim_date DESC, customer_id DESC
        ) = 1
    )
    SELECT
        claim_id,
        customer_id,
        rank() OVER (PARTITION BY customer_id ORDER BY claim_date) - 1 AS past_claims,
        5e-4 * claim_amount + 15e-1 * past_claims AS risk_score,
        if(risk_score > 10, 'HIGH', 'LOW') AS risk
    FROM kept
"""
