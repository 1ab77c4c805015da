"""Model training and cross-validation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, stddev_pop

from claimspark.concurrency import map_concurrently
from claimspark.functions.metrics import CONFUSION_CELLS, Confusion
from claimspark.models.boosting import Boosting
from claimspark.models.forest import Forest
from claimspark.models.scoring import predict_with_models
from claimspark.models.store import Model
from claimspark.models.svm import KernelSvm
from claimspark.models.training_set import MAX_FIT_ROWS, TrainingSet
from claimspark.operators.evaluation import count_outcomes
from claimspark.operators.sampling import FOLDS, assign_folds
from claimspark.sources.workspace import snapshot

Learner = Forest | Boosting | KernelSvm


def fit_all(
    claims: DataFrame, learners: Sequence[Learner], max_fit_rows: int = MAX_FIT_ROWS
) -> dict[str, Model]:
    """Fit all learners on the same claims, which must have no missing values, and return the models by name."""
    train = TrainingSet.prepare(claims, max_fit_rows=max_fit_rows)
    models = map_concurrently(
        claims.sparkSession, lambda learner: learner.fit(train), learners
    )
    return {model.name: model for model in models}


def cross_validate_f1(
    claims: DataFrame,
    learners: Sequence[Learner],
    folds: int = FOLDS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Return confusion counts and F1 per model and stratified fold, with F1's mean and standard deviation.

    Each fold is scored by models, encoders and scalers fitted only on the other folds.
    """
    with_folds = snapshot(assign_folds(claims, folds=folds))

    def predict_fold(fold: int) -> DataFrame:
        models = fit_all(with_folds.filter(col("fold") != fold), learners, max_fit_rows)
        return predict_with_models(
            with_folds.filter(col("fold") == fold), models, "model"
        )

    predictions = reduce(
        DataFrame.union,
        map_concurrently(claims.sparkSession, predict_fold, range(folds)),
    )
    counts = Confusion.counted()
    results = count_outcomes(predictions, ["model", "fold"]).select(
        "model",
        "fold",
        counts.total.alias("test_rows"),
        counts.positives.alias("frauds"),
        *counts.named(*CONFUSION_CELLS, "f1")
    )
    model_window = Window.partitionBy("model")
    return results.withColumns(
        {
            "cv_f1_mean": avg("f1").over(model_window),
            "cv_f1_std": stddev_pop("f1").over(model_window),
        }
    )
