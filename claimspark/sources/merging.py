"""Upserts into plain Parquet, for warehouses without a table format that supports MERGE."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from claimspark.sources.files import (
    exists,
    read_parquet_or_empty,
    touch,
    write_partitioned,
)

_SHARD_COLUMN = "shard"


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table that supports upserts by rewriting only the affected partitions.

    ``shard`` maps a row's key to a small integer partition value. Merged partitions are written to a sibling
    staging directory and then copied into the table. If the copy is interrupted, ``read`` loads them from
    staging and the next merge completes the copy. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    shard: Column

    def is_created(self) -> bool:
        """Return whether the table exists. It is created by the first merge."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current rows, including staged partitions from an interrupted copy."""
        df = self._read(self.path)
        if self._copy_is_unfinished():
            staged_df = self._read(self._staging)
            df = df.filter(
                ~col(_SHARD_COLUMN).isin(self._shards_of(staged_df))
            ).unionByName(staged_df)
        return df.drop(_SHARD_COLUMN)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions by applying ``merge_fn`` to their existing rows and ``updates_df``.

        ``merge_fn`` must preserve every key and be idempotent so that a merge can be safely retried.
        """
        if self._copy_is_unfinished():
            self._copy_staged()
        existing_df = self._read(self.path)
        if not self.is_created():
            self._replace_partitions(
                self._laid_out(merge_fn(existing_df.drop(_SHARD_COLUMN), updates_df))
            )
            return
        affected_df = existing_df.filter(
            col(_SHARD_COLUMN).isin(self._shards_of(updates_df))
        ).drop(_SHARD_COLUMN)
        write_partitioned(
            self._laid_out(merge_fn(affected_df, updates_df)),
            self._staging,
            _SHARD_COLUMN,
        )
        touch(self.spark, f"{self._staging}/_READY")
        self._copy_staged()

    @property
    def _staging(self) -> str:
        return f"{self.path.rstrip('/')}.staging"

    def _read(self, path: str) -> DataFrame:
        schema = StructType([*self.schema, StructField(_SHARD_COLUMN, LongType())])
        return read_parquet_or_empty(self.spark, path, schema)

    def _shards_of(self, df: DataFrame) -> list[int]:
        return [shard for (shard,) in df.select(self.shard).distinct().collect()]

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SHARD_COLUMN, self.shard).hint("rebalance", _SHARD_COLUMN)

    def _copy_is_unfinished(self) -> bool:
        is_ready, is_copied = (
            exists(self.spark, f"{self._staging}/{marker}")
            for marker in ("_READY", "_COPIED")
        )
        return is_ready and not is_copied

    def _copy_staged(self) -> None:
        self._replace_partitions(self._read(self._staging))
        touch(self.spark, f"{self._staging}/_COPIED")

    def _replace_partitions(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=_SHARD_COLUMN)
