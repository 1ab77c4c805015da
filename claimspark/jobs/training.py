"""Model training jobs. Claims with a null or NaN are dropped, and test rows never influence a model.

A model is fitted on a reproducible stratified sample of at most ``max_fit_rows`` training claims. Splitting, encoding,
scaling, scoring and metrics always cover all claims.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimspark.concurrency import map_concurrently, run_concurrently
from claimspark.functions.metrics import CONFUSION_CELLS, Confusion
from claimspark.models.boosting import Boosting
from claimspark.models.forest import Forest
from claimspark.models.scoring import predict, predict_with_models
from claimspark.models.store import Model, load_model, publish_model, save_model
from claimspark.models.svm import KernelSvm
from claimspark.models.training_set import MAX_FIT_ROWS, TrainingSet
from claimspark.models.validation import Learner, cross_validate_f1, fit_all
from claimspark.operators import evaluation
from claimspark.operators.roc import roc_auc
from claimspark.operators.sampling import FOLDS, split_train_test
from claimspark.schemas import FRAUD_CLAIMS, LABEL
from claimspark.sources.datasets import ensure_min_partitions
from claimspark.sources.files import REPORT_DECIMALS, read_files, write_json
from claimspark.sources.workspace import snapshot

LEARNERS = (Forest(), Boosting(), KernelSvm())
REPORTED_METRICS = (*evaluation.METRICS, "roc_auc", "cv_f1_mean", "cv_f1_std")

_log = logging.getLogger(__name__)


def train_and_score(
    claims: DataFrame,
    learner: Learner,
    model_dir: str,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit one learner on a stratified 80% training split, save it, and score all claims with the saved model."""
    split_df = split_train_test(claims.dropna())
    model = learner.fit(
        TrainingSet.prepare(
            split_df.filter("split = 'train'"), max_fit_rows=max_fit_rows
        )
    )
    scored_df = predict(
        ensure_min_partitions(split_df),
        save_model(claims.sparkSession, model, model_dir),
    )
    return scored_df.select(
        "claim_id", LABEL, "split", "prediction", "fraud_probability"
    )


def read_split(
    spark: SparkSession, source: str, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read labelled claims, drop rows with missing values, and return a stratified 80/20 train/test split."""
    complete_df = snapshot(
        read_files(spark, source, FRAUD_CLAIMS, multiline=multiline).dropna()
    )
    split_df = snapshot(split_train_test(complete_df))
    return split_df.filter("split = 'train'"), split_df.filter("split = 'test'")


@dataclass(frozen=True)
class Contest:
    """Model selection result: each candidate's test ``predictions``, and the ``champion`` if one was accepted."""

    predictions: DataFrame
    champion: Model | None

    @classmethod
    def hold(
        cls,
        train: DataFrame,
        test: DataFrame,
        learners: Sequence[Learner],
        min_accuracy: float,
        max_fit_rows: int,
    ) -> "Contest":
        """Fit all learners and select the model with the best test F1, breaking ties by learner order.

        If its accuracy is below ``min_accuracy``, there is no champion and no fallback to the next best model.
        """
        models = fit_all(train, learners, max_fit_rows)
        prediction_cols = (
            "claim_id",
            "model",
            LABEL,
            "prediction",
            "fraud_probability",
        )
        predictions = snapshot(
            predict_with_models(test, models, "model").select(*prediction_cols)
        )
        best = evaluation.select_champion(
            predictions, list(models), min_accuracy
        ).first()
        if not best.accepted:
            _log.warning(
                "No champion: %s has the best F1 but an accuracy of only %.4f",
                best.model,
                best.accuracy,
            )
        return cls(predictions, models[best.model] if best.accepted else None)


def _publish_champion(model: Model, test: DataFrame, location: str) -> None:
    spark = test.sparkSession
    version = publish_model(spark, model, location)
    expected_df = predict(test, model).withColumnRenamed("fraud_probability", "fitted")
    if (
        predict(expected_df, load_model(spark, location))
        .filter("NOT fitted <=> fraud_probability")
        .count()
    ):
        raise RuntimeError(
            f"Version {version} at {location} does not score like the model that was saved"
        )
    _log.info("The champion is %s, saved as version %d", model.name, version)


def _build_leaderboard(
    predictions: DataFrame, folds: DataFrame, train_rows: int, champion: str | None
) -> DataFrame:
    confusion = Confusion.counted()
    cv_stats_df = folds.select("model", "cv_f1_mean", "cv_f1_std").dropDuplicates(
        ["model"]
    )
    metrics_df = (
        evaluation.count_outcomes(predictions)
        .join(roc_auc(predictions), "model")
        .join(cv_stats_df, "model")
    )
    return metrics_df.select(
        "model",
        lit(train_rows).cast("long").alias("train_rows"),
        confusion.total.alias("test_rows"),
        *confusion.named(*CONFUSION_CELLS, *evaluation.METRICS),
        "roc_auc",
        "cv_f1_mean",
        "cv_f1_std",
        col("model").eqNullSafe(champion).alias("champion"),
    )


def train_and_select(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    min_accuracy: float = evaluation.MIN_ACCURACY,
    folds: int = FOLDS,
    max_fit_rows: int = MAX_FIT_ROWS,
    multiline: bool = False,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Fit and cross-validate the learners on a training set, and select the model with the best test F1.

    The champion is published as the next version under ``output/models``, unless its accuracy is too low. JSON reports
    for all models are written to ``metrics``, ``parameters``, ``confusion`` and ``class_report``. Each fit uses at most
    ``max_fit_rows`` claims. Pass ``multiline`` if CSV values may contain line breaks. Returns one row per model.
    """
    train, test = read_split(spark, source, multiline)
    selection, fold_results = run_concurrently(
        spark,
        lambda: Contest.hold(train, test, learners, min_accuracy, max_fit_rows),
        lambda: cross_validate_f1(train, learners, folds, max_fit_rows),
    )
    predictions = selection.predictions
    champion = selection.champion
    if champion:
        _publish_champion(champion, test, f"{output}/models")

    leaderboard = snapshot(
        _build_leaderboard(
            predictions,
            fold_results,
            train.count(),
            champion.name if champion else None,
        )
    )
    hyperparameters = [
        {"model": learner.name, "parameters": json.dumps(asdict(learner))}
        for learner in learners
    ]
    reports = {
        "metrics": leaderboard.select("model", *REPORTED_METRICS),
        "parameters": spark.createDataFrame(
            pa.Table.from_pylist(hyperparameters)
        ).coalesce(1),
        "confusion": evaluation.confusion_matrix(predictions),
        "class_report": evaluation.classification_report(predictions),
    }
    map_concurrently(
        spark,
        lambda name: write_json(reports[name], f"{output}/{name}", REPORT_DECIMALS),
        reports,
    )
    return leaderboard
