"""Model release jobs: quantization, staged rollout, scoring and latency benchmarking."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from claimspark.concurrency import map_concurrently
from claimspark.jobs.training import LEARNERS, Contest, read_split
from claimspark.models.comparison import reduction_report
from claimspark.models.scoring import predict, score, build_variants
from claimspark.models.store import (
    choose_model,
    resolve_current_version,
    load_model,
    load_models,
    publish_model,
    save_model,
    withdraw_version,
)
from claimspark.models.training_set import MAX_FIT_ROWS
from claimspark.models.validation import Learner
from claimspark.operators.evaluation import MIN_ACCURACY
from claimspark.operators.rollout import staged_rollout_check
from claimspark.operators.service_history import latency_summary
from claimspark.schemas import FRAUD_CLAIMS, LABEL, REQUEST_LOG
from claimspark.sources.datasets import ensure_min_partitions
from claimspark.sources.files import (
    REPORT_DECIMALS,
    read_files,
    read_parquet,
    write_json,
)
from claimspark.sources.tables import overwrite_table
from claimspark.sources.workspace import snapshot
from claimspark.streaming.io import StreamConfig
from claimspark.streaming.serving import serve_requests

_log = logging.getLogger(__name__)


def _read_claims(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_partitions(read_files(spark, source, FRAUD_CLAIMS))


def _publish_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write the report as JSON, rounded for readability, and return the unrounded values."""
    unrounded_df = snapshot(report_df)
    write_json(unrounded_df, path, REPORT_DECIMALS)
    return unrounded_df


def score_claims(
    spark: SparkSession, model_location: str, source: str, table: str
) -> DataFrame:
    """Score claims with a stored model and overwrite ``table`` with the predictions."""
    return overwrite_table(
        score(_read_claims(spark, source), load_model(spark, model_location)), table
    )


def _write_rollout_log(predictions_df: DataFrame, report: str) -> DataFrame:
    stages_df = staged_rollout_check(predictions_df, "claim_id").drop("model")
    return _publish_report(stages_df.sortWithinPartitions("traffic_pct"), report)


def _was_rolled_back(stages_df: DataFrame) -> bool:
    if failed_stage := stages_df.filter("status = 'ROLLBACK'").first():
        _log.warning(
            "Rolled back at an accuracy of %.4f on %d claims",
            failed_stage.accuracy,
            failed_stage.sample_size,
        )
    return failed_stage is not None


def roll_out(
    spark: SparkSession, model_location: str, source: str, report: str
) -> DataFrame:
    """Evaluate a stored model on progressively larger samples of labelled claims and write the rollout log as JSON.

    If the model location is versioned, a rollback withdraws the current version so later loads use the previous one.
    """
    model_path, version = resolve_current_version(spark, model_location)
    model = load_model(spark, model_path)
    scored_df = predict(_read_claims(spark, source).filter(isnotnull(LABEL)), model)
    predictions_df = snapshot(
        scored_df.select(
            "claim_id", lit(model.name).alias("model"), LABEL, "prediction"
        )
    )
    stages_df = _write_rollout_log(predictions_df, report)
    if version is not None and _was_rolled_back(stages_df):
        withdraw_version(spark, model_location, version)
    return stages_df


def train_and_serve(
    spark: SparkSession,
    source: str,
    requests: str,
    model_location: str,
    output: str,
    *,
    min_accuracy: float = MIN_ACCURACY,
    max_fit_rows: int = MAX_FIT_ROWS,
    learners: Sequence[Learner] = LEARNERS,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Train a champion model, roll it out, publish both variants as a new version and serve scoring requests.

    If the champion misses ``min_accuracy`` or is rolled back on the test set, it is not published and the previous
    version keeps serving. The rollout log is written to ``output/rollout`` and responses to ``output/answers``, from
    which ``serve_requests`` can resume without retraining.
    """
    selection = Contest.hold(
        *read_split(spark, source), learners, min_accuracy, max_fit_rows
    )
    if champion := selection.champion:
        stages_df = _write_rollout_log(
            selection.predictions.filter(col("model") == champion.name),
            f"{output}/rollout",
        )
        if not _was_rolled_back(stages_df):
            publish_model(spark, build_variants(champion), model_location)
    return serve_requests(
        spark, requests, model_location, f"{output}/answers", pace=pace
    )


def reduce_models(
    spark: SparkSession,
    model_location: str,
    source: str,
    output: str,
    *,
    names: Sequence[str] = (),
) -> DataFrame:
    """Save full-precision and quantized variants of stored models and compare the saved variants on labelled claims.

    Variants are written to ``output/<model>/fp32`` and ``output/<model>/int8``, and the comparison to
    ``output/comparison`` as JSON. If ``names`` is empty, all models in ``model_location`` are processed.
    """
    models = load_models(spark, model_location)
    claims_df = _read_claims(spark, source)

    def save_and_compare_variants(name: str) -> DataFrame:
        variants = build_variants(choose_model(models, name))
        saved_models = map_concurrently(
            spark,
            lambda variant: save_model(
                spark, variants[variant], f"{output}/{name}/{variant}"
            ),
            variants,
        )
        return reduction_report(claims_df, *saved_models)

    reports = map_concurrently(
        spark, save_and_compare_variants, names or sorted(models)
    )
    return _publish_report(reduce(DataFrame.union, reports), f"{output}/comparison")


def benchmark_latency(spark: SparkSession, source: str, report: str) -> DataFrame:
    """Compare model latency and throughput from a Parquet request log and write a JSON report."""
    return write_json(latency_summary(read_parquet(spark, source, REQUEST_LOG)), report)
