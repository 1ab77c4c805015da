"""Queries that evaluate models on their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.functions.dates import format_month, utc_day
from claimspark.operators import evaluation, roc
from claimspark.operators.rollout import staged_rollout_check
from claimspark.sources.datasets import read_table


def _read_scored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_claims")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, plus precision, recall and F1 for the fraud class."""
    return evaluation.binary_metrics(_read_scored_claims(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return roc.roc_auc(_read_scored_claims(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and UTC month to monitor performance degradation."""
    monthly = _read_scored_claims(spark, data_dir).withColumn(
        "month_label", format_month(utc_day("scored_at"))
    )
    return roc.roc_auc_approx(monthly, ["model", "month_label"])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return evaluation.confusion_matrix(_read_scored_claims(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with accuracy and averages."""
    return evaluation.classification_report(_read_scored_claims(spark, data_dir))


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate model with the highest F1 and report whether it passes the accuracy gate."""
    return evaluation.select_champion(_read_scored_claims(spark, data_dir))


def model_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the best accuracy, F1 and ROC AUC against their minimum thresholds."""
    return evaluation.quality_gates(_read_scored_claims(spark, data_dir))


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full (fp32) and reduced (int8) forests on claims scored by both."""
    return evaluation.compare_variants(_read_scored_claims(spark, data_dir))


def rollout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the staged rollout to identify which models would have been rolled back."""
    return staged_rollout_check(_read_scored_claims(spark, data_dir), "score_id")
