"""Privacy, fairness, drift and explainability jobs. Each job overwrites its previous output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    col,
    get,
    lit,
    window,
)

from claimspark.concurrency import run_concurrently
from claimspark.models.forest import Forest
from claimspark.models.importance import impurity_importance
from claimspark.models.scoring import build_response_fields
from claimspark.models.shapley import shap_summary, tree_shap
from claimspark.models.store import load_model, save_model
from claimspark.models.surrogate import lime_explain
from claimspark.models.training_set import TrainingSet
from claimspark.operators.deliveries import drop_duplicate_deliveries
from claimspark.operators.drift import drift_by_period
from claimspark.operators.fairness import fairness_audit
from claimspark.operators.filters import where_computed
from claimspark.operators.privacy import DIRECT_IDENTIFIERS, anonymize
from claimspark.operators.sampling import split_train_test
from claimspark.operators.score_requests import validate_requests
from claimspark.schemas import CLAIMANTS, FRAUD_CLAIMS, SCORE_REQUESTS, SCORED_CLAIMS
from claimspark.sources.datasets import ensure_min_partitions
from claimspark.sources.files import (
    read_csv,
    read_files,
    read_parquet,
    write_csv,
    write_json,
    write_parquet,
)
from claimspark.sources.workspace import snapshot

# Kept small so explanations are fast, and trained without class weights so they reflect the actual fraud rate.
EXPLAINED_FOREST = Forest(name="audit", trees=10, max_depth=8, balanced=False)


def anonymize_file(
    spark: SparkSession,
    source: str,
    output: str,
    salt: str,
    secret: str,
    *,
    epsilon: float = 1.0,
    sensitivity: float = 1.0,
    multiline: bool = False,
) -> DataFrame:
    """Write an anonymized copy of a claimants CSV and return its rows.

    Nothing is written if a record is malformed, because PII could then appear in any column. Set ``multiline`` if
    values may contain line breaks.
    """
    claimants_df = read_csv(
        spark, source, CLAIMANTS, optional=DIRECT_IDENTIFIERS, multiline=multiline
    )
    return write_csv(
        anonymize(claimants_df, salt, secret, epsilon, sensitivity), output
    )


def audit_fairness(
    spark: SparkSession, source: str, report: str, *, group: str = "region"
) -> DataFrame:
    """Compare actual and predicted fraud rates per group in a Parquet prediction log and write a JSON report."""
    return write_json(
        fairness_audit(read_parquet(spark, source, SCORED_CLAIMS), group), report
    )


def report_drift(
    spark: SparkSession, model_location: str, baseline: str, requests: str, report: str
) -> DataFrame:
    """Compare valid scoring requests with baseline claims per UTC hour and write a Parquet drift report.

    For each model input and the fraud probability, the report gives the baseline mean, the request mean and the
    Kolmogorov-Smirnov distance. Requests are deduplicated, and baseline claims with non-finite inputs are excluded.
    """
    model = load_model(spark, model_location)
    measures = array_append(
        "inputs",
        build_response_fields(*model.predict(col("inputs")))["fraud_probability"],
    ).alias("measures")
    claims_df = model.space.scorable(
        ensure_min_partitions(read_files(spark, baseline, FRAUD_CLAIMS))
    )
    baseline_df = claims_df.filter(
        (array_min("inputs") > -math.inf) & (array_max("inputs") < math.inf)
    )
    deduplicated_df = drop_duplicate_deliveries(
        read_parquet(spark, requests, SCORE_REQUESTS), SCORE_REQUESTS.names
    )
    valid_df = where_computed(validate_requests(deduplicated_df), col("valid"))
    hourly_df = valid_df.select(
        window("ts", "1 hour")["start"].alias("period"),
        array(model.space.names).alias("inputs"),
    )
    drift_df = drift_by_period(
        baseline_df.select(measures), hourly_df.select("period", measures)
    )
    report_df = drift_df.withColumn(
        "measure_no", get(lit([*model.space.names, "fraud_probability"]), "measure_no")
    )
    column_renames = {
        "period": "hour_start",
        "measure_no": "measure",
        "rows": "requests",
        "mean": "request_mean",
    }
    return write_parquet(report_df.withColumnsRenamed(column_renames), report)


def explain_fraud(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit a small random forest on labelled claims and rank its features by SHAP value on the test set.

    One fifth of the claims is held out for testing. Writes the ``model``, per-claim ``contributions``, the feature
    ``ranking`` and a ``local_explanation`` of the test claim with the lowest ID under ``output``. Returns the ranking.
    """
    split_df = snapshot(
        split_train_test(
            read_files(spark, source, FRAUD_CLAIMS).dropna(), stratify=None
        )
    )
    train_df = split_df.filter("split = 'train'")
    test_df = split_df.filter("split = 'test'")
    model = save_model(
        spark, EXPLAINED_FOREST.fit(TrainingSet.prepare(train_df)), f"{output}/model"
    )

    def rank_features() -> DataFrame:
        summary_df = shap_summary(
            write_parquet(tree_shap(test_df, model), f"{output}/contributions"),
            ties_by="feature",
        )
        importance_df = impurity_importance(model.nodes, model.space).select(
            "feature", "importance"
        )
        ranking_df = summary_df.join(importance_df, "feature").select(
            "feature",
            col("claims").alias("test_rows"),
            "mean_abs_contribution",
            col("importance").alias("impurity_importance"),
            "feature_rank",
        )
        return write_json(ranking_df, f"{output}/ranking")

    def explain_first_claim() -> DataFrame:
        first_claim_df = test_df.orderBy("claim_id").limit(1)
        return write_json(
            lime_explain(first_claim_df, train_df, model), f"{output}/local_explanation"
        )

    ranking_df, _ = run_concurrently(spark, rank_features, explain_first_claim)
    return ranking_df
