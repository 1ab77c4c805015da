"""Batch and streaming operators that parse and validate the scoring service's JSON request bodies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
)

from claimspark.functions.flags import collect_flag_names
from claimspark.functions.json_text import parse_finite_number, parse_object
from claimspark.operators.filters import where_computed
from claimspark.schemas import FEATURES


def _parse_features(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the parsed ``_object`` and a double column per feature, null unless the value is a finite number."""
    parsed = requests.withColumn("_object", parse_object(col("body"), features))
    return parsed.withColumns(
        {name: parse_finite_number(parsed["_object"][name]) for name in features}
    )


def validate_requests(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a typed column per feature, a ``bad_fields`` array and a ``valid`` flag.

    Every feature must be a top-level key with a finite number, quoted or unquoted. Other keys are ignored.
    """
    bad_fields = collect_flag_names({name: isnull(name) for name in features})
    validated = (
        _parse_features(requests, features)
        .drop("_object")
        .withColumn("bad_fields", bad_fields)
    )
    return validated.withColumn("valid", size("bad_fields") == 0)


def align_requests(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse requests leniently, filling missing features with 0 and counting them in ``absent_features``.

    Features that are present but non-numeric stay null. Rows whose body is not a JSON object are dropped.
    """
    parsed = where_computed(_parse_features(requests, features), isnotnull("_object"))
    with_absent = parsed.withColumn(
        "_absent", array_except(lit(list(features)), json_object_keys("body"))
    )
    feature_cols = [
        when(array_contains("_absent", name), 0.0).otherwise(col(name)).alias(name)
        for name in features
    ]
    return with_absent.select(
        *requests.columns, *feature_cols, size("_absent").alias("absent_features")
    )


def align_features(
    df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select features from tabular requests as doubles in training order, filling missing columns with 0."""
    feature_cols = [
        (col(name) if name in df.columns else lit(0)).cast("double").alias(name)
        for name in features
    ]
    return df.select(*keep, *feature_cols)
