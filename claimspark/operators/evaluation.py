"""Model-agnostic evaluation metrics computed from a table of labels and predictions.

Rows with a null label or prediction are excluded, and a claim scored twice is counted twice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from claimspark.functions.metrics import CONFUSION_CELLS, Confusion
from claimspark.functions.numbers import is_number
from claimspark.operators.roc import roc_auc
from claimspark.schemas import LABEL

# Candidate models for production. Ties go to the one listed first.
CANDIDATES = ("forest", "boosted", "svm")
MIN_ACCURACY = 0.75
RELEASE_GATES = {"accuracy": MIN_ACCURACY, "f1": 0.30, "roc_auc": 0.60}

METRICS = ("accuracy", "precision", "recall", "f1")
BY_MODEL = ("model",)


def filter_evaluable(scored: DataFrame) -> DataFrame:
    """Keep rows that have both a label and a prediction."""
    return scored.filter(isnotnull(LABEL) & isnotnull("prediction"))


def count_outcomes(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count tp, fp, fn and tn per group, with fraud as the positive class."""
    return (
        filter_evaluable(scored)
        .groupBy(*by)
        .agg(*Confusion.counting(LABEL, "prediction").named(*CONFUSION_CELLS))
    )


def binary_metrics(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the claim count, accuracy, and fraud-class precision, recall and F1 per group."""
    counts = Confusion.counted()
    return count_outcomes(scored, by).select(
        *by, counts.total.alias("claims"), *counts.named(*METRICS)
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return four rows per group with claim counts by actual and predicted class, including zero counts."""
    stack_expr = """
        stack(4, 'Legit', 'Legit', tn, 'Legit', 'Fraud', fp, 'Fraud', 'Legit', fn, 'Fraud', 'Fraud', tp)
        AS (actual, predicted, claims)
    """
    return count_outcomes(scored, by).select(*by, expr(stack_expr))


def classification_report(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return five rows per group: one per class, accuracy (in column f1), and the macro and weighted averages."""
    fraud = Confusion.counted()
    legit = fraud.swapped()
    metrics = ("precision", "recall", "f1")
    class_metrics = count_outcomes(scored, by).select(
        *by,
        *fraud.named("total", "accuracy"),
        struct(legit.named(*metrics, "positives")).alias("legit"),
        struct(fraud.named(*metrics, "positives")).alias("fraud"),
    )
    macro_avg = ", ".join(f"(legit.{name} + fraud.{name}) / 2" for name in metrics)
    weighted_avg = ", ".join(
        f"(legit.{name} * legit.positives + fraud.{name} * fraud.positives) / total"
        for name in metrics
    )
    stack_expr = f"""
        stack(
            5,
            'Legit', legit.precision, legit.recall, legit.f1, legit.positives,
            'Fraud', fraud.precision, fraud.recall, fraud.f1, fraud.positives,
            'accuracy', NULL, NULL, accuracy, total,
            'macro avg', {macro_avg}, total,
            'weighted avg', {weighted_avg}, total
        ) AS (entry, precision, recall, f1, support)
    """
    return class_metrics.select(*by, expr(stack_expr))


def candidate_priority(candidates: Sequence[str] = CANDIDATES) -> Column:
    """Return the model's position in ``candidates``, used as a tiebreaker."""
    return array_position(lit(list(candidates)), col("model"))


def select_champion(
    scored: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Return the candidate with the best F1, ``accepted`` if it meets ``min_accuracy``. No runner-up is tried."""
    metrics = binary_metrics(scored.filter(col("model").isin(*candidates)))
    best = metrics.orderBy(desc("f1"), candidate_priority(candidates)).limit(1)
    return best.select(
        "model", "f1", "accuracy", (col("accuracy") >= min_accuracy).alias("accepted")
    )


def quality_gates(
    scored: DataFrame,
    candidates: Sequence[str] = CANDIDATES,
    gates: Mapping[str, float] = RELEASE_GATES,
) -> DataFrame:
    """Return the best value of each gated metric across candidates and whether it meets the threshold."""
    evaluable = filter_evaluable(scored).filter(
        col("model").isin(*candidates) & is_number("fraud_probability")
    )
    metrics = binary_metrics(evaluable).unionByName(
        roc_auc(evaluable), allowMissingColumns=True
    )
    tiebreaker = -candidate_priority(candidates)

    def build_gate_result(metric: str, threshold: float) -> Column:
        sort_key = when(isnotnull(metric), struct(metric, tiebreaker))
        return struct(
            lit(metric).alias("metric"),
            lit(threshold).alias("required"),
            max_by("model", sort_key).alias("best_model"),
            F.max(metric).alias("best_value"),
        )

    results = metrics.agg(
        array([build_gate_result(*item) for item in gates.items()]).alias("gates")
    )
    passed = coalesce(col("best_value") >= col("required"), lit(False))
    return results.select(inline("gates")).withColumn("passed", passed)


def variant_metrics(full: Confusion, reduced: Confusion) -> list[Column]:
    """Return accuracy and F1 for a model's full (fp32) and reduced (int8) variants, and the accuracy delta."""
    full_accuracy = full.accuracy
    reduced_accuracy = reduced.accuracy
    return [
        full_accuracy.alias("accuracy_fp32"),
        reduced_accuracy.alias("accuracy_int8"),
        full.f1.alias("f1_fp32"),
        reduced.f1.alias("f1_int8"),
        (reduced_accuracy - full_accuracy).alias("accuracy_delta"),
    ]


def compare_variants(
    scored: DataFrame, full: str = "forest", reduced: str = "forest_int8"
) -> DataFrame:
    """Return one row comparing the latest predictions of two models on the claims that both have scored."""
    score_record = struct(
        "scored_at", "score_id", col(LABEL).alias("actual"), "prediction"
    )
    variants = {"base": full, "candidate": reduced}
    latest = [
        F.max(when(col("model") == model, score_record)).alias(role)
        for role, model in variants.items()
    ]
    pairs = (
        filter_evaluable(scored)
        .filter(col("model").isin(full, reduced))
        .groupBy("claim_id")
        .agg(*latest)
        .dropna()
    )
    return pairs.agg(
        count("*").alias("claims"),
        count_if(col("base.prediction") != col("candidate.prediction")).alias(
            "disagreements"
        ),
        *variant_metrics(
            *(
                Confusion.counting(f"{role}.actual", f"{role}.prediction")
                for role in variants
            )
        ),
    )
