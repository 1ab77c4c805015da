"""Alternative warehouse loading jobs: a SQL model, a strict-schema load and an incremental upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit

from claimspark.concurrency import run_concurrently
from claimspark.operators.cleaning import (
    LOADED,
    blank_to_null,
    conform_schema,
    load_status,
    transform_claims,
)
from claimspark.operators.dashboard import compute_panel_metrics
from claimspark.operators.history import get_latest_records
from claimspark.schemas import CLAIM_EXTRACT, CLAIMS, WAREHOUSE_CLAIMS
from claimspark.sources.files import read_files, read_parquet, write_parquet
from claimspark.sources.merging import UpsertTable
from claimspark.sources.tables import overwrite_table, materialize, read_table_or_empty

# ``transform_claims`` as a SQL model, for analysts who maintain the warehouse in SQL.
CLEANED_CLAIMS_MODEL = r"""
    SELECT
        claim_id,
        customer_id,
        policy_id,
        filed_on AS claim_date,
        claim_amount,
        nullif(insurance_type, '') AS insurance_type,
        upper(nullif(region, '')) AS region,
        nullif(status, '') AS status,
        year(filed_on) AS claim_year,
        month(filed_on) AS claim_month,
        CASE WHEN claim_amount < 1000 THEN 'Low' WHEN claim_amount < 10000 THEN 'Medium' ELSE 'High' END
            AS amount_category
    FROM (
        SELECT *, try_cast(regexp_substr(claim_date, r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z') AS DATE) AS filed_on
        FROM {claims}
        WHERE claim_amount > 0 AND NOT isnan(claim_amount)
    )
"""

_IDS_PER_RUN = 100_000
_PARTITIONS = 1_024


def build_models(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Load raw claims into table ``claims``, and rebuild ``claims_transformed`` from it."""
    raw_table = f"{database}.claims"
    overwrite_table(read_files(spark, source, CLAIM_EXTRACT), raw_table)
    target = f"{database}.claims_transformed"
    return materialize(
        spark, CLEANED_CLAIMS_MODEL, {"claims": raw_table}, target, sort_by="claim_id"
    )


def refresh_dashboard(spark: SparkSession, table: str) -> DataFrame:
    """Compute all dashboard metrics from the cleaned claims table. Returns no rows if the table is missing."""
    return compute_panel_metrics(read_table_or_empty(spark, table, WAREHOUSE_CLAIMS))


def load_with_strict_schema(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> DataFrame:
    """Load the cleaned claims that conform to the strict schema, and quarantine the rest with their outcome.

    Returns the row count and total amount per outcome, computed from the written data.
    """
    validated_df = transform_claims(read_parquet(spark, source, CLAIMS)).withColumn(
        "outcome", load_status()
    )
    is_valid = col("outcome") == LOADED
    loaded_df, rejected_df = run_concurrently(
        spark,
        lambda: overwrite_table(
            conform_schema(validated_df.filter(is_valid)), table, sort_by="claim_id"
        ),
        lambda: write_parquet(validated_df.filter(~is_valid), quarantine),
    )
    audit_df = rejected_df.select("outcome", "claim_amount").union(
        loaded_df.select(lit(LOADED), "claim_amount")
    )
    return audit_df.groupBy("outcome").agg(
        count("*").alias("row_count"), F.sum("claim_amount").alias("total_amount")
    )


def latest_claims_table(
    spark: SparkSession, path: str, ids_per_run: int = _IDS_PER_RUN
) -> UpsertTable:
    """Return the upsert table that ``merge_claims`` maintains.

    Ranges of consecutive ids share a partition, so an extract of recent claims rewrites only a few partitions. Set
    ``ids_per_run`` near the number of new claims in an extract, and do not change it once the table exists.
    """
    return UpsertTable(
        spark, path, CLAIMS, expr(f"pmod(claim_id DIV {ids_per_run}, {_PARTITIONS})")
    )


def merge_claims(
    extract_df: DataFrame, table: UpsertTable, quarantine: str
) -> DataFrame:
    """Upsert raw claims into a table that holds the latest received version of each, and return its rows.

    Extracts may arrive out of order or be replayed. Rows without a ``claim_id`` overwrite ``quarantine``, so use a
    separate quarantine path for each extract.
    """
    claims = blank_to_null(extract_df)

    def merge_latest_records(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return get_latest_records(
            existing_df.unionByName(incoming_df), ["claim_id"], ["received_at"]
        )

    run_concurrently(
        extract_df.sparkSession,
        lambda: table.merge(claims.filter(isnotnull("claim_id")), merge_latest_records),
        lambda: write_parquet(claims.filter(isnull("claim_id")), quarantine),
    )
    return table.read()


def merge_extract(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    *,
    ids_per_run: int = _IDS_PER_RUN,
) -> DataFrame:
    """Upsert a Parquet extract into the table of latest claim versions.

    ``ids_per_run`` determines the table's partitioning, and must be the same for every merge into it.
    """
    table = latest_claims_table(spark, target, ids_per_run)
    return merge_claims(read_parquet(spark, source, CLAIMS), table, quarantine)
