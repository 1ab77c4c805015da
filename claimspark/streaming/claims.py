"""Streaming jobs for claims and claimants. Each job returns the contents of its target table on termination."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators.cleaning import (
    blank_to_null,
    filter_positive,
    transform_claims,
)
from claimspark.operators.dashboard import monthly_counts
from claimspark.operators.deliveries import drop_duplicate_deliveries
from claimspark.operators.privacy import drop_identifiers, pseudonymize
from claimspark.schemas import CLAIMANTS, CLAIMS, WAREHOUSE_CLAIMS
from claimspark.streaming.io import (
    StreamConfig,
    append_stream,
    upsert_stream,
    read_stream,
)


def load_claims(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    forget_after: str | None = None,
    pace: StreamConfig = StreamConfig()
) -> DataFrame:
    """Clean incoming claims, deduplicate redelivered rows and append the result to the warehouse.

    Deduplication state is retained indefinitely unless ``forget_after`` sets a duration, such as "30 days".
    """
    incoming_df = blank_to_null(
        filter_positive(read_stream(spark, source, CLAIMS, pace))
    )
    cleaned_df = transform_claims(
        drop_duplicate_deliveries(incoming_df, CLAIMS.names, forget_after)
    )
    return append_stream(
        cleaned_df.select(*WAREHOUSE_CLAIMS.names, "received_at"), target, pace
    )


def track_monthly_totals(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    pace: StreamConfig = StreamConfig()
) -> DataFrame:
    """Upsert monthly claim counts and totals, including arbitrarily late claims.

    The state is one row per month, so no watermark is needed.
    """
    monthly_df = monthly_counts(
        transform_claims(read_stream(spark, source, CLAIMS, pace))
    )
    return upsert_stream(monthly_df, ["month_label"], target, pace)


def pseudonymize_claimants(
    spark: SparkSession,
    source: str,
    target: str,
    salt: str,
    *,
    pace: StreamConfig = StreamConfig()
) -> DataFrame:
    """Append incoming claimants after dropping names and emails and pseudonymizing addresses."""
    claimants = read_stream(spark, source, CLAIMANTS, pace)
    return append_stream(pseudonymize(drop_identifiers(claimants), salt), target, pace)
