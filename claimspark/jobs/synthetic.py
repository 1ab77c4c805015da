"""Jobs that write synthetic datasets as CSV with a header. Each job overwrites its previous output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.operators.labels import label_counts
from claimspark.operators.risk import FRAUD_RATE
from claimspark.sources.files import write_csv
from claimspark.sources.synthetic import generate_claims, generate_fraud_claims

_log = logging.getLogger(__name__)


def write_claims_extract(
    spark: SparkSession, rows: int, output: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a synthetic claims extract for the daily ETL job and return its rows."""
    claims_df = generate_claims(spark, rows, seed)
    write_csv(claims_df, output)
    return claims_df


def write_training_set(
    spark: SparkSession,
    rows: int,
    output: str,
    *,
    fraud_rate: float = FRAUD_RATE,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a synthetic training set and return its rows, including the ``risk_score`` used to derive each label.

    The score is excluded from the file to prevent label leakage.
    """
    claims_df = generate_fraud_claims(spark, rows, fraud_rate, seed)
    write_csv(claims_df.drop("risk_score"), output)
    counts = claims_df.agg(*label_counts()).first()
    _log.info(
        "Wrote %d claims, %d of them frauds, to %s",
        counts.claims,
        counts.frauds,
        output,
    )
    return claims_df
