"""Row-wise claim scoring for batch and streaming DataFrames. Only a very large category code table needs a shuffle."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, greatest, inline_outer, lit, struct

from claimspark.models.store import (
    Model,
    ModelNotFound,
    resolve_current_version,
    load_model,
)
from claimspark.operators.score_requests import align_features

# The service's model types for the full and reduced variants.
FULL, REDUCED = "fp32", "int8"
VERDICTS = ("LEGIT", "FRAUD")

_RESPONSE_DECIMALS = 6


def build_variants(model: Model) -> dict[str, Model]:
    """Return the full and reduced variants, keyed by model type."""
    return {FULL: model, REDUCED: model.reduced()}


def load_variants(
    spark: SparkSession, location: str
) -> tuple[dict[str, Model], int | None]:
    """Return the available variants of a location's current version, and the version number if there is one.

    Saved variants are loaded independently, so either may be missing. A model saved without variants yields both.
    """
    model_dir, version = resolve_current_version(spark, location)
    with suppress(ModelNotFound):
        return build_variants(load_model(spark, model_dir)), version
    variants = {}
    for model_type in (FULL, REDUCED):
        with suppress(ModelNotFound):
            variants[model_type] = load_model(spark, f"{model_dir}/{model_type}")
    return variants, version


def predict(claims: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` and the unrounded ``fraud_probability``; both are null for unscorable claims."""
    probability, prediction = model.predict(col("_inputs"))
    output_cols = {"prediction": prediction, "fraud_probability": probability}
    return (
        model.space.with_inputs(claims, "_inputs")
        .withColumns(output_cols)
        .drop("_inputs")
    )


def predict_with_models(
    claims: DataFrame, models: Mapping[str, Model], key_col: str
) -> DataFrame:
    """Predict with several models in one pass. Returns a row per claim and model, with the model key in ``key_col``."""
    df, results = claims, []
    for idx, (key, model) in enumerate(models.items()):
        df = model.space.with_inputs(df, f"_inputs_{idx}")
        probability, prediction = model.predict(col(f"_inputs_{idx}"))
        fields = (
            lit(key).alias(key_col),
            prediction.alias("prediction"),
            probability.alias("fraud_probability"),
        )
        results.append(struct(*fields))
    return df.withColumn("_answers", array(results)).select(
        *claims.columns, inline_outer("_answers")
    )


def to_verdict(prediction: Column) -> Column:
    """Map a prediction to its label, LEGIT or FRAUD."""
    return get(lit(list(VERDICTS)), prediction)


def build_response_fields(probability: Column, prediction: Column) -> dict[str, Column]:
    """Build the four service response fields. Confidence is the probability of the more likely class."""
    return {
        "prediction": prediction,
        "label": to_verdict(prediction),
        "fraud_probability": F.round(probability, _RESPONSE_DECIMALS),
        "confidence": F.round(
            greatest(probability, 1 - probability), _RESPONSE_DECIMALS
        ),
    }


def _build_responses(
    df: DataFrame, inputs: Column, model: Model, model_type: str, key: str
) -> DataFrame:
    fields = {
        **build_response_fields(*model.predict(inputs)),
        "model_type": lit(model_type),
    }
    return df.withColumns(fields).select(key, *fields)


def score(
    claims: DataFrame, model: Model, model_type: str = FULL, key: str = "claim_id"
) -> DataFrame:
    """Return the service response for each claim, with null fields for unscorable claims."""
    return _build_responses(
        model.space.with_inputs(claims), col("inputs"), model, model_type, key
    )


def score_features(
    df: DataFrame, model: Model, model_type: str = FULL, key: str = "request_id"
) -> DataFrame:
    """Like ``score``, for already encoded inputs with one column per feature. Missing columns default to 0."""
    names = model.space.names
    return _build_responses(
        align_features(df, names, keep=[key]), array(names), model, model_type, key
    )
