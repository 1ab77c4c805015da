"""Data quality queries for ingested claims, branch office files and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs import intake
from claimspark.operators import quality
from claimspark.operators.claim_files import profile_files
from claimspark.operators.deliveries import drop_duplicate_deliveries
from claimspark.operators.rules import SOURCE_SUITE, TRANSFORMED_SUITE
from claimspark.operators.score_requests import align_requests
from claimspark.sources.datasets import read_table, get_table_path
from claimspark.sources.workspace import new_scratch_path


def validate_claims_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-rule results for the daily job's validation suite and the stored suite."""
    return intake.validate_claims(
        spark, get_table_path(data_dir, "claims"), new_scratch_path(spark, "validation")
    )


def warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse data tests against the raw source table and the cleaned table."""
    return quality.run_data_tests(
        read_table(spark, data_dir, "claims"), SOURCE_SUITE, TRANSFORMED_SUITE
    )


def quarantine_invalid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that fail validation, along with the columns that failed."""
    return intake.quarantine_claims(
        spark,
        get_table_path(data_dir, "claims"),
        new_scratch_path(spark, "screened-claims"),
    )


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim IDs and report whether their rows match."""
    return quality.find_duplicate_claims(read_table(spark, data_dir, "claims"))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, null and invalid percentages by date received."""
    return quality.quality_by_day(read_table(spark, data_dir, "claims"))


def parse_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse branch office CSV lines into typed claims and flag malformed lines."""
    return intake.import_claim_files(
        spark,
        get_table_path(data_dir, "claim_lines"),
        new_scratch_path(spark, "claim-files"),
    )


def profile_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and record count of each input file."""
    return profile_files(read_table(spark, data_dir, "claim_lines"))


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and list its invalid fields."""
    return intake.screen_requests(
        spark,
        get_table_path(data_dir, "score_requests"),
        new_scratch_path(spark, "requests"),
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 12 features from each scoring request in training order, defaulting missing ones to 0."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", "body"
    )
    return align_requests(drop_duplicate_deliveries(requests, requests.columns)).drop(
        "body"
    )
