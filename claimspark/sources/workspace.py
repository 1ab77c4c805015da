"""Shared scratch storage that survives executor loss.

All data is stored under the shared directory set by ``spark.checkpoint.dir``. Returned DataFrames read from it
lazily, so the library does not delete it; use a storage retention policy for cleanup.
"""

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimspark.sources.files import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "CLAIMSPARK_SCRATCH"


def _get_local_scratch_dir(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return (
        os.environ.get(LOCAL_SCRATCH_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset.

    The directory must be configured except in local mode, where it defaults to the ``CLAIMSPARK_SCRATCH``
    environment variable, then to a subdirectory of the warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
        or _get_local_scratch_dir(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch storage."""
    return f"{get_checkpoint_dir(spark)}/claimspark/{prefix}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in scratch storage and return its name."""
    name = f"claims_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION '{new_scratch_path(spark, 'warehouse')}'"
    )
    return name


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage so that downstream steps can reuse it without recomputation."""
    return write_parquet(df, new_scratch_path(df.sparkSession, "snapshot"))


def snapshot_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Return a ``snapshot`` of ``df`` and the aggregate metrics observed during the write."""
    observation = Observation()
    snapshot_df = snapshot(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return snapshot_df, observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``snapshot``, this preserves partitioning and row order within partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
