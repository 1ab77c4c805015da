"""DuckDB SQL reference queries for ``plans.evaluation``."""

EVALUABLE_CLAIMS = "(SELECT * FROM scored_claims WHERE fraud_reported IS NOT NULL AND prediction IS NOT NULL)"

_CANDIDATE_ORDER = "list_position(['forest', 'boosted', 'svm'], model)"


def accuracy(actual: str = "fraud_reported", predicted: str = "prediction") -> str:
    """Return a SQL aggregate expression for accuracy."""
    return f"coalesce(avg(({actual} = {predicted})::INT), 0)"


def f1(actual: str = "fraud_reported", predicted: str = "prediction") -> str:
    """Return a SQL aggregate expression for the F1 score of the positive class (1)."""
    return f"coalesce(2 * sum({actual} * {predicted}) / nullif(sum({actual} + {predicted}), 0), 0)"


def _build_class_metrics_sql(actual: str, predicted: str) -> str:
    return f"""
        coalesce(avg({actual}) FILTER ({predicted} = 1), 0) AS precision,
        coalesce(avg({predicted}) FILTER ({actual} = 1), 0) AS recall,
        {f1(actual, predicted)} AS f1
    """


def _build_roc_auc_sql(table: str) -> str:
    return f"""
        SELECT
            model,
            count(*) FILTER (fraud_reported = 1) AS frauds,
            count(*) FILTER (fraud_reported = 0) AS legits,
            (sum(mid_rank * fraud_reported) - frauds * (frauds + 1) / 2) / nullif(frauds * legits, 0) AS roc_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
            FROM {table}
            WHERE fraud_reported IS NOT NULL AND NOT isnan(fraud_probability)
            WINDOW rising AS (PARTITION BY model ORDER BY fraud_probability)
        )
        GROUP BY model
    """


BINARY_METRICS = f"""
    SELECT model, count(*) AS claims, {accuracy()} AS accuracy, {_build_class_metrics_sql("fraud_reported", "prediction")}
    FROM {EVALUABLE_CLAIMS}
    GROUP BY model
"""

ROC_AUC = _build_roc_auc_sql("scored_claims")

CONFUSION_COUNTS = f"""
    SELECT
        model,
        ['Legit', 'Fraud'][cell // 2 + 1] AS actual,
        ['Legit', 'Fraud'][cell % 2 + 1] AS predicted,
        count(*) FILTER (2 * fraud_reported + prediction = cell) AS claims
    FROM (SELECT *, unnest(range(4)) AS cell FROM {EVALUABLE_CLAIMS})
    GROUP BY ALL
"""

PER_CLASS_REPORT = f"""
    WITH classes AS (
        SELECT
            model,
            ['Legit', 'Fraud'][class + 1] AS entry,
            {_build_class_metrics_sql("(fraud_reported = class)::INT", "(prediction = class)::INT")},
            count(*) FILTER (fraud_reported = class) AS support
        FROM (SELECT *, unnest([0, 1]) AS class FROM {EVALUABLE_CLAIMS})
        GROUP BY model, class
    )
    SELECT * FROM classes
    UNION ALL SELECT model, 'accuracy', NULL, NULL, {accuracy()}, count(*) FROM {EVALUABLE_CLAIMS} GROUP BY model
    UNION ALL SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
        FROM classes GROUP BY model
    UNION ALL SELECT model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
        weighted_avg(f1, support), sum(support)::BIGINT
        FROM classes GROUP BY model
"""

SELECT_CHAMPION = f"""
    SELECT model, f1, accuracy, accuracy >= 0.75 AS accepted
    FROM ({BINARY_METRICS})
    WHERE {_CANDIDATE_ORDER} > 0
    ORDER BY f1 DESC, {_CANDIDATE_ORDER}
    LIMIT 1
"""

MODEL_QUALITY_GATES = f"""
    WITH used AS (SELECT * FROM {EVALUABLE_CLAIMS} WHERE {_CANDIDATE_ORDER} > 0 AND NOT isnan(fraud_probability)),
    figures(metric, model, figure) AS (
        SELECT 'accuracy', model, {accuracy()} FROM used GROUP BY model
        UNION ALL SELECT 'f1', model, {f1()} FROM used GROUP BY model
        UNION ALL SELECT 'roc_auc', model, roc_auc FROM ({_build_roc_auc_sql("used")}) WHERE roc_auc IS NOT NULL
    )
    SELECT metric, required, model AS best_model, figure AS best_value, coalesce(figure >= required, false) AS passed
    FROM (VALUES ('accuracy', 75e-2), ('f1', 3e-1), ('roc_auc', 6e-1)) AS gates(metric, required)
    LEFT JOIN figures USING (metric)
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY figure DESC, {_CANDIDATE_ORDER}) = 1
"""

COMPARE_VARIANTS = f"""
    WITH latest AS (
        SELECT * FROM {EVALUABLE_CLAIMS}
        QUALIFY row_number() OVER (PARTITION BY model, claim_id ORDER BY scored_at DESC, score_id DESC) = 1
    )
    SELECT
        count(*) AS claims,
        count(*) FILTER (a.prediction <> b.prediction) AS disagreements,
        {accuracy("a.fraud_reported", "a.prediction")} AS accuracy_fp32,
        {accuracy("b.fraud_reported", "b.prediction")} AS accuracy_int8,
        {f1("a.fraud_reported", "a.prediction")} AS f1_fp32,
        {f1("b.fraud_reported", "b.prediction")} AS f1_int8,
        accuracy_int8 - accuracy_fp32 AS accuracy_delta
    FROM latest AS a JOIN latest AS b USING (claim_id)
    WHERE a.model = 'forest' AND b.model = 'forest_int8'
"""
