"""DuckDB SQL equivalents of the queries in ``plans.scoring``, using a recursive CTE for tree traversal."""

from claimspark.plans.evaluation_sql import accuracy, f1
from claimspark.plans.features_sql import RULE_RISK_SCORES

_SCALED_INPUTS = """
    SELECT claim_id, list((input - center) / spread ORDER BY feature_no) AS scaled
    FROM (
        SELECT *, if(len(categories) > 0, list_position(categories, cell) - 1, try_cast(cell AS DOUBLE)) AS input
        FROM (
            UNPIVOT (SELECT claim_id, COLUMNS(* EXCLUDE (claim_id))::VARCHAR FROM fraud_claims)
            ON COLUMNS(* EXCLUDE (claim_id)) INTO NAME source_column VALUE cell
        ) JOIN model_features USING (source_column)
    )
    WHERE NOT isnan(input)
    GROUP BY claim_id
    HAVING count(*) = 12
"""

_FLOAT16_SPACING = "pow(2, floor(log2(greatest(abs(threshold), pow(2, -14)))) - 10)"

_VARIANT_NODES = f"""
    SELECT 'fp32' AS model_type, * FROM model_nodes
    UNION ALL
    SELECT 'int8', * REPLACE (
        if(model = 'boosted', threshold, round_even(threshold / {_FLOAT16_SPACING}, 0) * {_FLOAT16_SPACING}) AS threshold
    )
    FROM model_nodes
    QUALIFY tree_no < greatest((max(tree_no) OVER (PARTITION BY model) + 1) // 2, 1)
"""


def _build_tree_traversal_sql(model_filter: str) -> str:
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED ({_SCALED_INPUTS}),
        nodes AS MATERIALIZED (SELECT * FROM ({_VARIANT_NODES}) WHERE {model_filter}),
        walk AS (
            SELECT claim_id, unnest((
                SELECT list({{model_type: model_type, node_id: node_id}}) FROM nodes WHERE node_depth = 0
            ), recursive := true)
            FROM inputs
            UNION ALL
            SELECT claim_id, model_type, if(scaled[feature_no + 1] <= threshold, left_id, right_id)
            FROM walk JOIN nodes USING (model_type, node_id) JOIN inputs USING (claim_id)
            WHERE feature_no >= 0
        )
        SELECT claim_id, model, model_type, tree_no, leaf_value
        FROM walk JOIN nodes USING (model_type, node_id)
        WHERE feature_no < 0
    """


def predictions(model_filter: str) -> str:
    """Build SQL for each scorable claim's probability and prediction per variant matching ``model_filter``."""
    return f"""
        SELECT
            claim_id, model, model_type,
            if(model = 'boosted', 1 / (1 + exp(-sum(leaf_value))), avg(leaf_value)) AS p,
            (p > 0.5)::INT AS prediction
        FROM ({_build_tree_traversal_sql(model_filter)})
        GROUP BY claim_id, model, model_type
    """


def _build_scoring_sql(model: str, model_type: str) -> str:
    model_filter = f"model = '{model}' AND model_type = '{model_type}'"
    return f"""
        SELECT
            claim_id, prediction, ['LEGIT', 'FRAUD'][prediction + 1] AS label, round(p, 6) AS fraud_probability,
            round(greatest(p, 1 - p), 6) AS confidence, '{model_type}' AS model_type
        FROM fraud_claims LEFT JOIN ({predictions(model_filter)}) USING (claim_id)
    """


SCORE_FOREST = _build_scoring_sql("forest", "fp32")

SCORE_COMPACT_FOREST = _build_scoring_sql("forest", "int8")

SCORE_TRUNCATED_BOOSTING = _build_scoring_sql("boosted", "int8")

ENSEMBLE_SIZE_CURVE = f"""
    WITH sizes AS (
        SELECT
            claim_id, model, tree_no + 1 AS trees,
            (sum(leaf_value) OVER (PARTITION BY claim_id, model ORDER BY tree_no)
                > if(model = 'boosted', 0, trees / 2))::INT AS prediction
        FROM ({_build_tree_traversal_sql("model IN ('forest', 'boosted') AND model_type = 'fp32'")})
    )
    SELECT
        model, trees, count(*) AS claims, {accuracy()} AS accuracy, {f1()} AS f1,
        count(*) FILTER (prediction <> whole) AS changed
    FROM (SELECT *, arg_max(prediction, trees) OVER (PARTITION BY claim_id, model) AS whole FROM sizes)
    JOIN fraud_claims USING (claim_id)
    WHERE fraud_reported IS NOT NULL
    GROUP BY model, trees
"""

RULE_VERSUS_MODEL = f"""
    SELECT
        risk, label, count(claim_id) AS claims, count(fraud_reported) AS labelled,
        count(*) FILTER (fraud_reported = 1) AS frauds, coalesce(sum(claim_amount), 0) AS total_amount
    FROM (VALUES ('HIGH', 'FRAUD'), ('HIGH', 'LEGIT'), ('LOW', 'FRAUD'), ('LOW', 'LEGIT')) AS pairs(risk, label)
    LEFT JOIN (
        FROM fraud_claims JOIN ({RULE_RISK_SCORES}) USING (claim_id) JOIN ({SCORE_FOREST}) USING (claim_id)
    ) USING (risk, label)
    GROUP BY risk, label
"""

REDUCE_AND_COMPARE_MODELS = f"""
    WITH variants AS MATERIALIZED (
        FROM (
            SELECT model, model_type, count(DISTINCT tree_no) AS trees, count(*) AS nodes
            FROM ({_VARIANT_NODES}) GROUP BY ALL
        ) JOIN (
            SELECT model, model_type, count(*) AS claims, {accuracy()} AS accuracy, {f1()} AS f1
            FROM ({predictions("model IN ('forest', 'boosted')")}) JOIN fraud_claims USING (claim_id)
            WHERE fraud_reported IS NOT NULL
            GROUP BY model, model_type
        ) USING (model, model_type)
    )
    SELECT
        model, a.trees AS trees_fp32, b.trees AS trees_int8, a.nodes AS nodes_fp32, b.nodes AS nodes_int8, a.claims,
        a.accuracy AS accuracy_fp32, b.accuracy AS accuracy_int8, a.f1 AS f1_fp32, b.f1 AS f1_int8,
        b.accuracy - a.accuracy AS accuracy_delta
    FROM variants AS a JOIN variants AS b USING (model)
    WHERE a.model_type = 'fp32' AND b.model_type = 'int8'
"""
