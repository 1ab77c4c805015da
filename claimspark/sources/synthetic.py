"""Synthetic claims generators. Output is deterministic for a given row count and seed on any cluster."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_add, greatest, lit, when

from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.functions.numbers import round_to_cents
from claimspark.operators.risk import (
    FRAUD_RATE,
    add_claim_totals,
    label_by_percentile,
    add_latent_risk_score,
)
from claimspark.schemas import INSURANCE_TYPES, LABEL, STATUSES

# Sampling parameters for the synthetic claims extract.
EXTRACT_REGIONS = ("Casablanca", "Rabat", "Tangier", "Marrakech", "Fes", "Agadir")
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2024, 12, 31)
# Mixture components for small, medium and large claims: (probability, min amount, max amount).
AMOUNT_MIXTURE = ((0.80, 100, 5_000), (0.15, 5_000, 25_000), (0.05, 25_000, 100_000))

# Sampling parameters for the synthetic training set.
TRAINING_REGIONS = ("North", "South", "East", "West", "Central")
TRAINING_TYPES = ("Auto", "Home", "Life", "Health")
FIRST_TRAINING_ID = 1000


def _amount_mixture_quantile(quantile: Column) -> Column:
    """Evaluate the inverse CDF of the claim amount mixture distribution at ``quantile``."""
    branches, cumulative_prob = [], 0.0
    for probability, low, high in AMOUNT_MIXTURE:
        branches.append(
            when(
                quantile >= cumulative_prob,
                low + (quantile - cumulative_prob) * ((high - low) / probability),
            )
        )
        cumulative_prob += probability
    return coalesce(*reversed(branches))


def generate_claims(
    spark: SparkSession, num_rows: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a valid claims extract with IDs starting at 1, for testing the daily job at any scale."""
    rng = RandomColumnGenerator("claim_id", seed)
    day_offset = rng.integer("day", 0, (LAST_DAY - FIRST_DAY).days).cast("int")
    claim_ids = spark.range(1, num_rows + 1).toDF("claim_id")
    return claim_ids.withColumns(
        {
            "customer_id": rng.integer("customer", 1000, 9999),
            "policy_id": rng.integer("policy", 100_000, 999_999),
            "claim_date": date_add(lit(FIRST_DAY), day_offset),
            "claim_amount": round_to_cents(
                _amount_mixture_quantile(rng.uniform("amount"))
            ),
            "insurance_type": rng.choice("type", INSURANCE_TYPES),
            "region": rng.choice("region", EXTRACT_REGIONS),
            "status": rng.choice("status", STATUSES),
        }
    )


def generate_fraud_claims(
    spark: SparkSession,
    num_rows: int = 5000,
    fraud_rate: float = FRAUD_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a training set, labelling the top ``fraud_rate`` fraction of claims by ``risk_score`` as fraud."""
    rng = RandomColumnGenerator("claim_id", seed)

    def sample_amount(name: str, mean: float, stddev: float) -> Column:
        return round_to_cents(greatest(rng.normal(name, mean, stddev), lit(0.0)))

    claim_ids = spark.range(FIRST_TRAINING_ID, FIRST_TRAINING_ID + num_rows).toDF(
        "claim_id"
    )
    claims = claim_ids.withColumns(
        {
            "age": rng.normal("age", 40, 12).cast("int"),
            "months_as_customer": rng.integer("months", 1, 479).cast("int"),
            "policy_annual_premium": round_to_cents(rng.normal("premium", 1200, 300)),
            "region": rng.choice("region", TRAINING_REGIONS),
            "insurance_type": rng.choice("type", TRAINING_TYPES),
            "num_previous_claims": rng.poisson("previous claims", 0.5),
            "police_report_filed": (rng.uniform("police report") < 0.3).cast("int"),
            "witnesses": rng.integer("witnesses", 0, 3).cast("int"),
            "injury_claim": sample_amount("injury", 5_000, 10_000),
            "vehicle_claim": sample_amount("vehicle", 15_000, 20_000),
        }
    )
    scored_claims = add_latent_risk_score(
        add_claim_totals(claims), noise=rng.uniform("risk")
    )
    return (
        label_by_percentile(scored_claims, fraud_rate)
        .drop("threshold")
        .withColumnRenamed("risk_label", LABEL)
    )
