"""Daily ETL job: extract, validate, clean, load and report."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from claimspark.concurrency import run_concurrently
from claimspark.operators.cleaning import conform_schema, transform_claims
from claimspark.operators.quality import invalid_value_pct, null_cell_pct, run_suites
from claimspark.operators.rules import JOB_SUITE
from claimspark.schemas import CLAIM_EXTRACT, RUN_SUMMARY
from claimspark.sources.datasets import from_records
from claimspark.sources.files import (
    CORRUPT_RECORD_COLUMN,
    scan_csv,
    write_csv,
    write_json,
    write_parquet,
)
from claimspark.sources.tables import overwrite_table

_log = logging.getLogger(__name__)


class ValidationFailed(ValueError):
    """Raised when the extract fails a validation rule and ``stop_on_failure`` is set."""


@dataclass
class RunSummary:
    """Metrics for an ETL run. Metrics of steps that did not complete remain 0."""

    rows_extracted: int = 0
    rows_transformed: int = 0
    rows_loaded: int = 0
    null_pct: float = 0.0
    invalid_pct: float = 0.0
    rules_evaluated: int = 0
    rules_passed: int = 0
    validation_success: bool = False


def reconcile_run(spark: SparkSession, summary: RunSummary) -> DataFrame:
    """Return the summary as a single-row DataFrame, adding the percentage of extracted rows that were loaded."""
    completeness_pct = 100 * summary.rows_loaded / max(summary.rows_extracted, 1)
    return from_records(
        spark, [{**asdict(summary), "completeness_pct": completeness_pct}], RUN_SUMMARY
    )


def _validate(extract_df: DataFrame) -> RunSummary:
    results = run_suites(
        extract_df, {"job": JOB_SUITE}, null_cell_pct(), invalid_value_pct()
    ).collect()
    failures = [result for result in results if not result.success]
    for result in failures:
        _log.warning(
            "Rule %s on %s is broken by %d rows",
            result.rule,
            result.column_name,
            result.unexpected_count,
        )
    return RunSummary(
        rows_extracted=results[0].element_count,
        null_pct=results[0].null_pct,
        invalid_pct=results[0].invalid_pct,
        rules_evaluated=len(results),
        rules_passed=len(results) - len(failures),
        validation_success=not failures,
    )


def _extract(
    spark: SparkSession, source: str, output: str, multiline: bool
) -> DataFrame:
    """Parse the CSV once and stage it as Parquet, so downstream steps read only the columns they need."""
    observation = Observation()
    raw_df = scan_csv(spark, source, CLAIM_EXTRACT, multiline=multiline)
    parsed_df = write_parquet(
        raw_df.observe(observation, count(CORRUPT_RECORD_COLUMN).alias("broken")),
        f"{output}/parsed",
    )
    parsed_df.select(CORRUPT_RECORD_COLUMN).dropna().write.mode("overwrite").text(
        f"{output}/quarantine"
    )
    if observation.get["broken"]:
        _log.warning(
            "%d records have too few or too many fields; see %s/quarantine",
            observation.get["broken"],
            output,
        )
    return parsed_df.drop(CORRUPT_RECORD_COLUMN)


def run_etl(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    *,
    stop_on_failure: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite the warehouse table with cleaned claims from a CSV extract and return the run summary.

    Validation failures are logged and abort the load only if ``stop_on_failure`` is set. Records with the wrong field
    count are written to ``output/quarantine`` and counted as all-null extracted rows. Set ``multiline`` if values may
    contain line breaks. Cleaned rows are also written to ``output/cleaned`` as CSV. The summary is written to
    ``output/summary`` as JSON, even if a step fails. Every step overwrites its output, so the job is idempotent.
    """
    summary = RunSummary()
    try:
        extract_df = _extract(spark, source, output, multiline)
        summary = _validate(extract_df)
        if stop_on_failure and not summary.validation_success:
            raise ValidationFailed(
                f"{summary.rules_evaluated - summary.rules_passed} rules failed on {source}"
            )
        cleaned_df = conform_schema(transform_claims(extract_df))

        def export_csv() -> None:
            observation = Observation()
            write_csv(
                cleaned_df.observe(observation, count("*").alias("rows")),
                f"{output}/cleaned",
            )
            summary.rows_transformed = observation.get["rows"]

        def load_table() -> None:
            summary.rows_loaded = overwrite_table(
                cleaned_df, table, sort_by="claim_id"
            ).count()

        run_concurrently(spark, export_csv, load_table)
    finally:
        _log.info("Run ended: %s", summary)
        report_df = write_json(
            reconcile_run(spark, summary), f"{output}/summary", decimals=2
        )
    return report_df
