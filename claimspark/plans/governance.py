"""Privacy, fairness and explainability queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from claimspark.jobs import governance
from claimspark.models import importance, shapley
from claimspark.models.features import FeatureSpace
from claimspark.models.scoring import predict_with_models, build_variants
from claimspark.models.store import load_model
from claimspark.models.surrogate import lime_explain
from claimspark.operators import fairness
from claimspark.operators.privacy import mask_text
from claimspark.schemas import LABEL
from claimspark.sources.datasets import (
    read_table,
    get_table_path,
    ensure_min_partitions,
)
from claimspark.sources.workspace import new_scratch_path
from claimspark.streaming.claims import pseudonymize_claimants

# This salt is public, so use it only for demos and tests.
EXAMPLE_SALT = "test-salt"

_EXPLAINED_MODEL = "audit"


def _read_fraud_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "fraud_claims"))


def pseudonymize_stream(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Pseudonymize a stream of claimants, removing direct identifiers. Pass your own salt for real data."""
    return pseudonymize_claimants(
        spark,
        get_table_path(data_dir, "claimants"),
        new_scratch_path(spark, "claimants"),
        salt,
    )


def mask_chat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each chat message's text with a truncated hash."""
    return mask_text(
        read_table(spark, data_dir, "chat_messages"), "message_text"
    ).select("message_id", "masked_text")


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted fraud rates per model and region, flagging disparities for manual review."""
    return governance.audit_fairness(
        spark,
        get_table_path(data_dir, "scored_claims"),
        new_scratch_path(spark, "fairness"),
    )


def fairness_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false positive and false negative rates by region and by gender."""
    return fairness.error_rates(read_table(spark, data_dir, "scored_claims"))


def score_and_audit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the full and reduced forests for regional fairness to check whether model compression adds bias."""
    labelled = _read_fraud_claims(spark, data_dir).filter(isnotnull(LABEL))
    scored = predict_with_models(
        labelled, build_variants(load_model(spark, data_dir, "forest")), "model_type"
    )
    return fairness.fairness_audit(scored, by=["model_type"])


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each claim's fraud probability into a base value and one SHAP value per feature."""
    model = load_model(spark, data_dir, _EXPLAINED_MODEL)
    return shapley.tree_shap(_read_fraud_claims(spark, data_dir), model).drop(
        "feature_no"
    )


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value across all claims."""
    model = load_model(spark, data_dir, _EXPLAINED_MODEL)
    return shapley.shap_summary(
        shapley.tree_shap(_read_fraud_claims(spark, data_dir), model)
    )


def flagged_claim_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each claim flagged as fraud."""
    return shapley.get_top_reasons(
        _read_fraud_claims(spark, data_dir),
        load_model(spark, data_dir, _EXPLAINED_MODEL),
    )


def local_surrogate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-feature LIME explanation for each claim flagged as fraud."""
    model = load_model(spark, data_dir, _EXPLAINED_MODEL)
    flagged = shapley.get_flagged_claims(_read_fraud_claims(spark, data_dir), model)
    return lime_explain(flagged, read_table(spark, data_dir, "fraud_claims"), model)


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by mean decrease in impurity."""
    feature_space = FeatureSpace.from_table(
        read_table(spark, data_dir, "model_features")
    )
    return importance.impurity_importance(
        read_table(spark, data_dir, "model_nodes"), feature_space
    )


def explainability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small forest and report its most important features."""
    return governance.explain_fraud(
        spark,
        get_table_path(data_dir, "fraud_claims"),
        new_scratch_path(spark, "explanations"),
    )
