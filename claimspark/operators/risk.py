"""Rule-based risk scores and the labels derived from them."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, when

from claimspark.functions.numbers import round_to_cents
from claimspark.operators.ordering import exact_quantiles

FRAUD_RATE = 0.15
HIGH_RISK_THRESHOLD = 10
RISK_LEVELS = ("HIGH", "LOW")


def add_rule_risk_score(
    df: DataFrame, amount: str = "claim_amount", past_claims: str = "past_claims"
) -> DataFrame:
    """Add the assistant's ``risk_score`` and ``risk`` level. Both are null if an input is null or NaN."""
    high, low = RISK_LEVELS
    score = nanvl(0.0005 * col(amount) + 1.5 * col(past_claims), lit(None))
    level = when(score > HIGH_RISK_THRESHOLD, high).when(
        score <= HIGH_RISK_THRESHOLD, low
    )
    return df.withColumns({"risk_score": score, "risk": level})


def add_claim_totals(df: DataFrame) -> DataFrame:
    """Add ``total_claim_amount`` and ``claim_amount``: both are injury plus vehicle damage, rounded to cents."""
    total = round_to_cents(col("injury_claim") + col("vehicle_claim"))
    return df.withColumns({"total_claim_amount": total, "claim_amount": total})


def add_latent_risk_score(df: DataFrame, noise: Column | None = None) -> DataFrame:
    """Add ``risk_score``, which increases with previous claims, a missing police report and the amount claimed.

    ``noise``, a random value from 0 to 1, keeps synthetic labels from being fully determined by the features.
    """
    score = (
        0.2 * col("num_previous_claims")
        + 0.3 * (1 - col("police_report_filed"))
        + 0.5 * (col("injury_claim") + col("vehicle_claim")) / 100_000
    )
    return df.withColumn("risk_score", score if noise is None else score + 0.2 * noise)


def label_by_percentile(
    df: DataFrame,
    rate: float = FRAUD_RATE,
    score_column: str = "risk_score",
    rank_error: float = 0.0,
) -> DataFrame:
    """Add the ``threshold`` for the top ``rate`` fraction of scores, and the binary ``risk_label``.

    Scores must not be null or NaN, and equal scores get equal labels. The threshold is exact by default. A nonzero
    ``rank_error`` approximates it within that fraction of the rows, which takes one pass instead of three.
    """
    level = float(1 - Decimal(str(rate)))
    if rank_error:
        quantiles = df.approxQuantile(score_column, [level], rank_error)
    else:
        quantiles = [
            row.quantiles[0]
            for row in exact_quantiles(df, score_column, [level]).collect()
        ]
    threshold = lit(quantiles[0] if quantiles else None).cast("double")
    return df.withColumns(
        {
            "threshold": threshold,
            "risk_label": (col(score_column) >= threshold).cast("int"),
        }
    )
