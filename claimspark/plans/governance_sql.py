"""DuckDB SQL reference queries for ``plans.governance``."""

from claimspark.plans.evaluation_sql import EVALUABLE_CLAIMS
from claimspark.plans.governance import EXAMPLE_SALT
from claimspark.plans.scoring_sql import predictions

PSEUDONYMIZE_STREAM = f"""
    SELECT
        * EXCLUDE (customer_name, email, ip_address),
        sha256(nullif(ip_address, '') || '{EXAMPLE_SALT}') AS ip_address_hash
    FROM claimants
"""

MASK_CHAT_TEXT = "SELECT message_id, left(sha256(message_text), 10) AS masked_text FROM chat_messages"

_RATES = """
    count(*) AS claims,
    avg(fraud_reported) AS actual_rate,
    avg(prediction) AS predicted_rate,
    abs(avg(fraud_reported - prediction)) AS disparity,
    20 * abs(sum(fraud_reported - prediction)) > count(*) AS needs_review
"""

FAIRNESS_AUDIT = f"SELECT model, region, {_RATES} FROM {EVALUABLE_CLAIMS} WHERE region IS NOT NULL GROUP BY model, region"

SCORE_AND_AUDIT_VARIANTS = f"""
    SELECT model_type, region, {_RATES}
    FROM ({predictions("model = 'forest'")}) JOIN fraud_claims USING (claim_id)
    WHERE fraud_reported IS NOT NULL
    GROUP BY model_type, region
"""

FAIRNESS_ERROR_RATES = f"""
    SELECT
        model, attribute, group_value,
        count(*) FILTER (fraud_reported = 0) AS legits,
        count(*) FILTER (fraud_reported = 1) AS frauds,
        avg(prediction) FILTER (fraud_reported = 0) AS false_positive_rate,
        avg(1 - prediction) FILTER (fraud_reported = 1) AS false_negative_rate,
        false_positive_rate - any_value(overall) AS false_positive_gap
    FROM (
        UNPIVOT (
            SELECT *, avg(prediction) FILTER (fraud_reported = 0) OVER (PARTITION BY model) AS overall FROM {EVALUABLE_CLAIMS}
        ) ON region, gender INTO NAME attribute VALUE group_value
    )
    GROUP BY model, attribute, group_value
"""

IMPURITY_IMPORTANCE = """
    WITH splits AS (
        SELECT
            n.model, n.tree_no, n.feature_no,
            n.cover * n.impurity - l.cover * l.impurity - r.cover * r.impurity AS decrease,
            sum(decrease) OVER (PARTITION BY n.model, n.tree_no) AS whole
        FROM model_nodes AS n
        JOIN model_nodes AS l ON l.node_id = n.left_id
        JOIN model_nodes AS r ON r.node_id = n.right_id
        WHERE n.feature_no >= 0
        QUALIFY whole > 0
    ),
    shares AS (SELECT *, decrease / whole / count(DISTINCT tree_no) OVER (PARTITION BY model) AS share FROM splits)
    SELECT
        model,
        feature,
        coalesce(sum(share), 0) AS importance,
        (row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature_no))::INT AS feature_rank
    FROM (SELECT *, unnest((SELECT list(DISTINCT model) FROM model_nodes)) AS model FROM model_features)
    LEFT JOIN shares USING (model, feature_no)
    GROUP BY model, feature, feature_no
"""
