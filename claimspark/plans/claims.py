"""Queries on raw claims: warehouse loads, dashboards and customer history."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs import synthetic, warehouse
from claimspark.operators import dashboard, history
from claimspark.operators.cleaning import conform_schema, transform_claims
from claimspark.operators.risk import add_rule_risk_score
from claimspark.sources.datasets import read_table, get_table_path
from claimspark.sources.tables import overwrite_table
from claimspark.sources.workspace import create_scratch_database, new_scratch_path
from claimspark.streaming import claims as claim_streams


def _read_cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_schema(transform_claims(read_table(spark, data_dir, "claims")))


def amount_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum valid claim amounts by region."""
    return dashboard.amount_by_region(_read_cleaned_claims(spark, data_dir))


def claims_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 cleaned claims in a deterministic order."""
    return dashboard.preview(_read_cleaned_claims(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned claims table, then compute all dashboard metrics from it."""
    table = f"{create_scratch_database(spark)}.claims_transformed"
    overwrite_table(_read_cleaned_claims(spark, data_dir), table)
    return warehouse.refresh_dashboard(spark, table)


def dashboard_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim count, total and mean over a cube of region, insurance type, amount band and year."""
    return dashboard.drilldown(_read_cleaned_claims(spark, data_dir))


def claim_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts and claim amount percentiles per insurance type."""
    return dashboard.sketch_profile(_read_cleaned_claims(spark, data_dir))


def warehouse_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned claims table from the raw source table using its SQL model."""
    return warehouse.build_models(
        spark, get_table_path(data_dir, "claims"), create_scratch_database(spark)
    )


def conform_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with a strict schema and report counts and amounts for loaded rows and for rejects by failing column."""
    table = f"{create_scratch_database(spark)}.claims_transformed"
    return warehouse.load_with_strict_schema(
        spark,
        get_table_path(data_dir, "claims"),
        table,
        new_scratch_path(spark, "refused"),
    )


def claims_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned, deduplicated claims into the warehouse and return the loaded rows."""
    return claim_streams.load_claims(
        spark, get_table_path(data_dir, "claims"), new_scratch_path(spark, "claims")
    )


def monthly_claims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claim counts and totals with a streaming aggregation."""
    return claim_streams.track_monthly_totals(
        spark, get_table_path(data_dir, "claims"), new_scratch_path(spark, "months")
    )


def claim_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five raw claims for each customer referenced in the assistant's chat messages."""
    return history.get_claim_history(
        read_table(spark, data_dir, "claims"),
        read_table(spark, data_dir, "chat_messages"),
    )


def risk_from_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's rule-based risk score, counting the customer's prior claims from the claims table."""
    claims = history.with_past_claims(
        history.get_latest_valid_claims(read_table(spark, data_dir, "claims"))
    )
    return add_rule_risk_score(claims).select(
        "claim_id", "customer_id", "past_claims", "risk_score", "risk"
    )


def generate_claims_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic extract with the same row count as the claims table."""
    row_count = read_table(spark, data_dir, "claims").count()
    return synthetic.write_claims_extract(
        spark, row_count, new_scratch_path(spark, "synthetic-claims")
    )
