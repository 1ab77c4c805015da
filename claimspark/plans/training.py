"""Queries that train fraud models."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs.release import train_and_serve
from claimspark.jobs.training import train_and_score
from claimspark.models.boosting import Boosting
from claimspark.models.forest import Forest
from claimspark.models.svm import KernelSvm
from claimspark.models.validation import Learner, cross_validate_f1
from claimspark.sources.datasets import read_table, get_table_path
from claimspark.sources.workspace import new_scratch_path


def _train(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    return train_and_score(
        read_table(spark, data_dir, "fraud_claims"),
        learner,
        new_scratch_path(spark, learner.name),
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest on 80% of the complete claims, then score all complete claims."""
    return _train(spark, data_dir, Forest())


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on 80% of the complete claims, then score all complete claims."""
    return _train(spark, data_dir, Boosting())


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an RBF-kernel SVM on 80% of the complete claims, then score all complete claims."""
    return _train(spark, data_dir, KernelSvm())


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified 5-fold cross-validation on the forest and return confusion counts and F1 per fold."""
    return cross_validate_f1(
        read_table(spark, data_dir, "fraud_claims").dropna(), [Forest()]
    ).drop("model")


def champion_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, roll out and release a champion model, then return its response to each scoring request."""
    claims_path, requests_path = (
        get_table_path(data_dir, table) for table in ("fraud_claims", "score_requests")
    )
    return train_and_serve(
        spark,
        claims_path,
        requests_path,
        new_scratch_path(spark, "releases"),
        new_scratch_path(spark, "serving"),
    )
