"""DuckDB SQL reference queries for ``plans.features``."""

from claimspark.schemas import FEATURES

RULE_RISK_SCORES = """
    SELECT
        claim_id,
        nullif(5e-4 * claim_amount + 15e-1 * num_previous_claims, 'NaN') AS risk_score,
        CASE WHEN risk_score > 10 THEN 'HIGH' WHEN risk_score <= 10 THEN 'LOW' END AS risk
    FROM fraud_claims
"""

LABEL_TOP_RISK = """
    WITH scores AS (
        SELECT
            claim_id,
            2e-1 * num_previous_claims + 3e-1 * (1 - police_report_filed)
                + 5e-1 * (injury_claim + vehicle_claim) / 100000 AS risk_score
        FROM fraud_claims
        WHERE NOT isnan(risk_score)
    )
    SELECT
        *,
        (SELECT quantile_cont(risk_score, 0.85) FROM scores) AS threshold,
        (risk_score >= (SELECT quantile_cont(risk_score, 0.85) FROM scores))::INT AS risk_label
    FROM scores
"""

LABEL_PROFILE = """
    WITH members(scope, item, fraud_reported) AS (
        SELECT 'all', 'all', fraud_reported FROM fraud_claims
        UNION ALL SELECT 'insurance_type', insurance_type, fraud_reported FROM fraud_claims
        UNION ALL SELECT 'region', region, fraud_reported FROM fraud_claims
    )
    SELECT
        scope, item, count(*) AS claims, count(fraud_reported) AS labelled,
        count(*) FILTER (fraud_reported = 1) AS frauds, avg(fraud_reported) AS fraud_rate, 12 AS feature_count
    FROM members
    WHERE item IS NOT NULL
    GROUP BY scope, item
"""

_ENCODED_COLUMNS = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}_encoded"
    for name in ("insurance_type", "region")
)

ENCODE_CATEGORIES = f"SELECT claim_id, {_ENCODED_COLUMNS} FROM fraud_claims"

_SCALED_COLUMNS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in FEATURES
)

STANDARDIZE_FEATURES = f"""
    SELECT claim_id, {_SCALED_COLUMNS}, fraud_reported
    FROM (
        SELECT *, {_ENCODED_COLUMNS} FROM fraud_claims
        WHERE COLUMNS(*) IS NOT NULL AND COLUMNS('premium|_claim$|_amount')::VARCHAR <> 'nan'
    )
"""

CLASS_WEIGHTS = """
    SELECT
        claim_id,
        fraud_reported,
        count(*) OVER () / (2 * count(*) OVER (PARTITION BY fraud_reported)) AS balanced_weight,
        if(fraud_reported = 1, 17 / 3, 1) AS positive_weight
    FROM fraud_claims
    WHERE fraud_reported IS NOT NULL
"""

STRATIFIED_FOLDS = """
    SELECT claim_id, fraud_reported, (ntile(5) OVER (PARTITION BY fraud_reported ORDER BY claim_id) - 1)::INT AS fold
    FROM fraud_claims
    WHERE fraud_reported IS NOT NULL
"""
