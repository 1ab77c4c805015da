"""Scoring queries for the stored models. Models are loaded from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs import governance, release
from claimspark.models.comparison import crosstab_with_risk_rule, size_curve
from claimspark.models.scoring import REDUCED, score, score_features
from claimspark.models.store import load_model, load_models
from claimspark.plans.quality import align_request_features
from claimspark.sources.datasets import (
    read_table,
    get_table_path,
    ensure_min_partitions,
)
from claimspark.sources.workspace import create_scratch_database, new_scratch_path
from claimspark.streaming.serving import serve_requests

_ENSEMBLES = ("forest", "boosted")


def _read_fraud_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "fraud_claims"))


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all claims with the production random forest."""
    table = f"{create_scratch_database(spark)}.claim_scores"
    return release.score_claims(
        spark, data_dir, get_table_path(data_dir, "fraud_claims"), table
    )


def score_compact_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all claims using half of the forest's trees and half-precision thresholds."""
    return score(
        _read_fraud_claims(spark, data_dir),
        load_model(spark, data_dir, "forest").reduced(),
        REDUCED,
    )


def score_truncated_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all claims using the first half of the boosted trees."""
    return score(
        _read_fraud_claims(spark, data_dir),
        load_model(spark, data_dir, "boosted").reduced(),
        REDUCED,
    )


def score_incomplete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the forest to score each request whose body is a JSON object, defaulting missing features to 0."""
    return score_features(
        align_request_features(spark, data_dir), load_model(spark, data_dir, "forest")
    )


def ensemble_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and changed prediction counts at each ensemble size to guide model reduction."""
    claims = _read_fraud_claims(spark, data_dir)
    models = load_models(spark, data_dir)
    forest_curve, boosted_curve = (
        size_curve(claims, models[name]) for name in _ENSEMBLES
    )
    return forest_curve.union(boosted_curve)


def rule_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the assistant's risk rule against the forest's predictions, with actual fraud counts."""
    return crosstab_with_risk_rule(
        _read_fraud_claims(spark, data_dir), load_model(spark, data_dir, "forest")
    )


def reduce_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the forest and boosted models and compare their size and accuracy with the full models."""
    claims_path = get_table_path(data_dir, "fraud_claims")
    return release.reduce_models(
        spark,
        data_dir,
        claims_path,
        new_scratch_path(spark, "variants"),
        names=_ENSEMBLES,
    )


def deploy_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production forest's accuracy on increasing fractions of the labelled claims."""
    return release.roll_out(
        spark,
        data_dir,
        get_table_path(data_dir, "fraud_claims"),
        new_scratch_path(spark, "rollout"),
    )


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each scoring request with the full or reduced forest and return the responses."""
    responses = serve_requests(
        spark,
        get_table_path(data_dir, "score_requests"),
        data_dir,
        new_scratch_path(spark, "answers"),
    )
    return responses.drop("model", "model_version")


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feature and fraud probability drift of scoring requests against the training set."""
    requests_path, baseline_path = (
        get_table_path(data_dir, table) for table in ("score_requests", "fraud_claims")
    )
    return governance.report_drift(
        spark, data_dir, baseline_path, requests_path, new_scratch_path(spark, "drift")
    )
