"""Helpers for a data directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claimspark.schemas import TABLES
from claimspark.sources.files import read_parquet


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_parquet(spark, get_table_path(data_dir, table), TABLES[table])


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism before expensive per-row work. No-op with enough partitions."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """A small frame that lives in the plan itself, so reading it starts no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
