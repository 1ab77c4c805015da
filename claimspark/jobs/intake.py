"""Jobs that validate incoming data and quarantine invalid records. Each job overwrites its previous output."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from claimspark.concurrency import run_concurrently
from claimspark.operators.claim_files import parse_lines
from claimspark.operators.deliveries import drop_duplicate_deliveries
from claimspark.operators.quality import run_suites, with_failed_columns
from claimspark.operators.rules import JOB_SUITE, load_stored_suite, suite_from_json
from claimspark.operators.score_requests import validate_requests
from claimspark.schemas import (
    CLAIM_EXTRACT,
    CLAIM_LINES,
    CLAIMS,
    FEATURES,
    SCORE_REQUESTS,
)
from claimspark.sources.datasets import ensure_min_partitions
from claimspark.sources.files import (
    read_files,
    read_parquet,
    write_partitioned,
    write_json,
    write_parquet,
)
from claimspark.sources.workspace import snapshot


def validate_claims(
    spark: SparkSession, source: str, report: str, *, suite_file: str | None = None
) -> DataFrame:
    """Validate raw claims against the daily job's suite and a JSON-defined suite, and write a JSON report."""
    stored_suite = (
        suite_from_json(Path(suite_file).read_text("utf-8"))
        if suite_file
        else load_stored_suite()
    )
    claims_df = read_files(spark, source, CLAIM_EXTRACT)
    return write_json(
        run_suites(claims_df, {"job": JOB_SUITE, "stored": stored_suite}), report
    )


def quarantine_claims(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Divide raw claims between ``output/verdict=accepted`` and ``output/verdict=quarantined``.

    Returns the quarantined rows, each with the columns in which it breaks the daily job's rules.
    """
    validated_df = with_failed_columns(read_parquet(spark, source, CLAIMS), JOB_SUITE)
    verdict = when(size("failed_columns") > 0, "quarantined").otherwise("accepted")
    output_df = write_partitioned(
        validated_df.withColumn("verdict", verdict), output, "verdict"
    )
    return output_df.filter(col("verdict") == "quarantined").drop("verdict")


def _write_accepted_and_rejected(
    accepted_df: DataFrame, rejected_df: DataFrame, output: str
) -> None:
    run_concurrently(
        accepted_df.sparkSession,
        lambda: write_parquet(accepted_df, f"{output}/accepted"),
        lambda: write_parquet(rejected_df, f"{output}/quarantine"),
    )


def import_claim_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse lines from branch office files into ``output/accepted`` and ``output/quarantine``.

    Returns one row per data line. Claim columns are null for malformed lines.
    """
    parsed_df = snapshot(
        parse_lines(ensure_min_partitions(read_parquet(spark, source, CLAIM_LINES)))
    )
    claims_df = parsed_df.filter("NOT malformed").select(
        "line_id", *CLAIM_EXTRACT.names
    )
    _write_accepted_and_rejected(
        claims_df, parsed_df.filter("malformed").select(CLAIM_LINES.names), output
    )
    return parsed_df.select("line_id", "malformed", *CLAIM_EXTRACT.names)


def screen_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write valid scoring requests as typed columns to ``output/accepted`` and invalid ones to ``output/quarantine``.

    Returns one row per request with its validation result and invalid fields.
    """
    requests_df = read_parquet(spark, source, SCORE_REQUESTS).select(
        "request_id", "body"
    )
    validated_df = snapshot(
        validate_requests(drop_duplicate_deliveries(requests_df, requests_df.columns))
    )
    valid_df = validated_df.filter("valid").select("request_id", *FEATURES)
    _write_accepted_and_rejected(
        valid_df,
        validated_df.filter("NOT valid").select("request_id", "body", "bad_fields"),
        output,
    )
    return validated_df.select("request_id", "valid", "bad_fields")
