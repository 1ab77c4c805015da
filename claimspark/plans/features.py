"""Queries that label and prepare the fraud training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from claimspark.functions.numbers import is_number
from claimspark.jobs import preparation
from claimspark.jobs.synthetic import write_training_set
from claimspark.operators import labels, risk
from claimspark.operators.sampling import assign_folds
from claimspark.schemas import CATEGORY_COLUMNS, LABEL
from claimspark.sources.datasets import read_table, get_table_path
from claimspark.sources.workspace import new_scratch_path

_RANK_ERROR = 0.0002


def _read_fraud_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_claims")


def _compute_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        risk.add_latent_risk_score(_read_fraud_claims(spark, data_dir))
        .select("claim_id", "risk_score")
        .filter(is_number("risk_score"))
    )


def generate_fraud_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic training set with the source table's row count and a 15% fraud rate."""
    return write_training_set(
        spark,
        _read_fraud_claims(spark, data_dir).count(),
        new_scratch_path(spark, "synthetic-training-set"),
    )


def rule_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the assistant's rule-based risk score and risk level for each claim."""
    scored = risk.add_rule_risk_score(
        _read_fraud_claims(spark, data_dir), past_claims="num_previous_claims"
    )
    return scored.select("claim_id", "risk_score", "risk")


def label_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top 15% of claims by risk score, using an exact percentile threshold."""
    return risk.label_by_percentile(_compute_risk_scores(spark, data_dir))


def label_top_risk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label roughly the top 15% of claims by risk score, using a single-pass approximate percentile."""
    return risk.label_by_percentile(
        _compute_risk_scores(spark, data_dir), rank_error=_RANK_ERROR
    )


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training set's size and class balance, overall and by insurance type and region."""
    return labels.profile_labels(_read_fraud_claims(spark, data_dir), CATEGORY_COLUMNS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode insurance type and region, saving the category mappings for scoring."""
    return preparation.encode_claims(
        spark,
        get_table_path(data_dir, "fraud_claims"),
        new_scratch_path(spark, "codes"),
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale the 12 features of claims with no missing values, saving the mappings and scaler for scoring."""
    return preparation.standardize_claims(
        spark,
        get_table_path(data_dir, "fraud_claims"),
        new_scratch_path(spark, "scaler"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 split stratified by label, writing each split to its own directory."""
    splits = preparation.split_claims(
        spark,
        get_table_path(data_dir, "fraud_claims"),
        new_scratch_path(spark, "split"),
    )
    return splits.select("claim_id", LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class training weights to offset class imbalance."""
    return labels.add_class_weights(
        _read_fraud_claims(spark, data_dir).select("claim_id", LABEL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled claim to one of five stratified folds."""
    return assign_folds(
        _read_fraud_claims(spark, data_dir)
        .select("claim_id", LABEL)
        .filter(isnotnull(LABEL))
    )
