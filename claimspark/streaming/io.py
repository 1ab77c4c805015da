"""Shared source and sinks for the streaming jobs.

Each job stores its checkpoint next to its output, in ``<output>.checkpoint``. By default it processes all available
files and returns; if ``every`` is set, such as "30 seconds", it keeps running with that trigger interval.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from claimspark.sources.files import is_file, read_parquet_or_empty, write_parquet
from claimspark.sources.merging import UpsertTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Use RocksDB to keep unbounded state off the heap. Changelog checkpointing uploads only each batch's changes, and
# disabling row tracking avoids an extra lookup per key just to report the row count.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and state partitioning options for a streaming query.

    ``every`` is the trigger interval; None processes the available files and stops. ``files_per_batch`` limits the
    number of new files per micro-batch.

    ``state_partitions`` is fixed for the lifetime of the checkpoint, so choose it for the eventual state size.
    It defaults to the session's shuffle partitions if explicitly set, and otherwise to its default parallelism.
    """

    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


def read_stream(
    spark: SparkSession, path: str, schema: StructType, pace: StreamConfig
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in a glob that matches only itself.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet(path)


@contextmanager
def _apply_state_settings(spark: SparkSession, pace: StreamConfig) -> Iterator[None]:
    """Apply state settings and restore the session config on exit. Queries started in the context keep a copy."""
    defaults = {
        **_STATE_SETTINGS,
        _SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
    }
    original_conf = {name: spark.conf.get(name, None) for name in defaults}
    overrides = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    }
    if pace.state_partitions:
        overrides[_SHUFFLE_PARTITIONS_KEY] = pace.state_partitions
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])


def _get_sibling_path(output: str, suffix: str) -> str:
    return f"{output.rstrip('/')}.{suffix}"


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: StreamConfig
) -> None:
    writer = writer.option(
        "checkpointLocation", _get_sibling_path(output, "checkpoint")
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_settings(spark, pace):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, output: str, pace: StreamConfig) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the resulting table."""
    _run_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", output),
        output,
        pace,
    )
    return read_parquet_or_empty(stream.sparkSession, output, stream.schema)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    pace: StreamConfig,
) -> None:
    """Call ``write_batch`` on each micro-batch of new or updated rows. A restart may replay the last batch."""
    _run_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        pace,
    )


def upsert_stream(
    aggregates: DataFrame,
    key_cols: Sequence[str],
    output: str,
    pace: StreamConfig,
    shard: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into a table keyed by ``key_cols`` and return the table.

    ``shard`` is the partition expression. Each batch rewrites only the partitions that contain changed rows.
    """
    table = UpsertTable(
        aggregates.sparkSession,
        output,
        aggregates.schema,
        lit(0) if shard is None else shard,
    )

    def upsert_rows(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return stored_df.join(updates_df, list(key_cols), "left_anti").unionByName(
            updates_df
        )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        # Merging into an existing table reads the updates more than once, so stage them to avoid repeating the state update.
        table.merge(
            (
                write_parquet(updates_df, _get_sibling_path(output, "changes"))
                if table.is_created()
                else updates_df
            ),
            upsert_rows,
        )

    for_each_batch(aggregates, write_batch, output, pace)
    return table.read()
