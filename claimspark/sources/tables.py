"""Read, write and export warehouse catalog tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from claimspark.sources.files import create_empty_df


def _range_partition_and_sort(df: DataFrame, sort_key: str) -> DataFrame:
    # Salt the range key with the input partition ID so that a skewed key is split across tasks.
    salted_df = df.withColumn("_origin", spark_partition_id())
    return (
        salted_df.repartitionByRange(sort_key, "_origin")
        .drop("_origin")
        .sortWithinPartitions(sort_key)
    )


def overwrite_table(df: DataFrame, table: str, sort_by: str | None = None) -> DataFrame:
    """Overwrite ``table``, creating it and its database if missing, and return the table.

    With ``sort_by``, files hold consecutive key ranges, enabling data skipping on key lookups. An explicit location
    lets the write overwrite files left by an interrupted run, which would cause a managed table write to fail.
    """
    spark = df.sparkSession
    database, _, table_name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    location = f"{spark.catalog.getDatabase(database).locationUri}/{table_name.lower()}"
    output_df = _range_partition_and_sort(df, sort_by) if sort_by else df
    output_df.write.saveAsTable(
        table, format="parquet", mode="overwrite", path=location
    )
    return spark.table(table)


def materialize(
    spark: SparkSession,
    query: str,
    sources: Mapping[str, str],
    table: str,
    sort_by: str | None = None,
) -> DataFrame:
    """Rebuild ``table`` from a SELECT query, resolving each ``{name}`` placeholder to the table ``sources[name]``."""
    source_dfs = {name: spark.table(source) for name, source in sources.items()}
    return overwrite_table(spark.sql(query, **source_dfs), table, sort_by)


def read_table_or_empty(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Read ``table``, or return an empty DataFrame if it does not exist."""
    return (
        spark.table(table)
        if spark.catalog.tableExists(table)
        else create_empty_df(spark, schema)
    )


def export_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None
) -> None:
    """Truncate and reload a table in an external warehouse over JDBC, preserving its definition."""
    df.write.option("truncate", True).jdbc(
        url, table, mode="overwrite", properties=dict(properties or {})
    )
