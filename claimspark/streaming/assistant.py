"""Assistant streaming pipeline: retrieve memory entries for each question, build its prompt and store the exchange.

The output directory contains four tables: ``prompts``, the ``hits`` they quote, ``exchanges``, and the
``transcript`` used to match replies to questions from earlier batches. Each micro-batch writes its own partition
of each table, so a batch replayed after a restart overwrites only its own rows.
"""

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import LongType, StructField, StructType

from claimspark.concurrency import run_concurrently
from claimspark.operators.conversations import (
    build_context,
    format_exchanges,
    user_messages,
)
from claimspark.operators.history import get_latest_records
from claimspark.operators.joins import lookup_join
from claimspark.operators.neighbours import MemoryIndex
from claimspark.schemas import CHAT_MESSAGES, EXCHANGES, MEMORY_ENTRIES, PROMPTS
from claimspark.sources.datasets import ensure_min_partitions
from claimspark.sources.files import read_parquet, read_parquet_or_empty, write_parquet
from claimspark.streaming.io import StreamConfig, for_each_batch, read_stream


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_parquet_or_empty(
        spark, path, StructType([*schema, StructField("batch", LongType())])
    )


def _select_questions(messages: DataFrame) -> DataFrame:
    return user_messages(messages, "message_text", "embedding")


def _get_answered_exchanges(transcript: DataFrame) -> DataFrame:
    return format_exchanges(transcript).join(
        _select_questions(transcript), "message_id", "left_semi"
    )


def _get_current_exchanges(changelog: DataFrame) -> DataFrame:
    return (
        get_latest_records(changelog, ["message_id"], ["batch"])
        .filter(isnotnull("reply_id"))
        .drop("batch")
    )


def read_exchanges(spark: SparkSession, output: str) -> DataFrame:
    """Return the current version of each stored exchange.

    The table is append-only. If a late message falls between a question and its reply, a later row
    corrects the exchange, or retracts it with a null reply (a tombstone).
    """
    return _get_current_exchanges(
        _read_batches(spark, f"{output}/exchanges", EXCHANGES)
    )


def _get_changed_exchanges(
    messages: DataFrame, batch_no: int, output: str
) -> DataFrame:
    """Recompute exchanges for sessions with new messages and return those that differ from the stored ones."""
    if batch_no == 0:
        return _get_answered_exchanges(messages)
    sessions = messages.select("session_id").distinct()
    # The range predicate lets Parquet min/max statistics skip files that contain only old sessions.
    in_session_range = col("session_id").between(
        *messages.agg(F.min("session_id"), F.max("session_id")).first()
    )

    def read_history(table: str, schema: StructType) -> DataFrame:
        rows = _read_batches(messages.sparkSession, f"{output}/{table}", schema)
        return lookup_join(
            rows.filter(in_session_range & (col("batch") < batch_no)),
            sessions,
            ["session_id"],
        )

    current_df = _get_answered_exchanges(
        messages.unionByName(read_history("transcript", CHAT_MESSAGES).drop("batch"))
    )
    stored_df = _get_current_exchanges(read_history("exchanges", EXCHANGES)).selectExpr(
        "message_id", "session_id", "reply_id AS was"
    )
    joined_df = current_df.join(stored_df, ["message_id", "session_id"], "full")
    return joined_df.filter("NOT reply_id <=> was").select(EXCHANGES.names)


def _write_batch(output: str, batch_no: int, table: str, rows: DataFrame) -> DataFrame:
    return write_parquet(rows, f"{output}/{table}/batch={batch_no}")


def track_exchanges(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update and return the table of completed exchanges. Messages may arrive out of order.

    Equivalent to ``run_assistant`` without prompt building, so no memory table is required.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        write_table = partial(_write_batch, output, batch_no)
        write_table(
            "exchanges",
            _get_changed_exchanges(
                write_table("transcript", batch_df), batch_no, output
            ),
        )

    for_each_batch(
        read_stream(spark, source, CHAT_MESSAGES, pace), process_batch, output, pace
    )
    return read_exchanges(spark, output)


def run_assistant(
    spark: SparkSession,
    source: str,
    memory: str,
    output: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Build a prompt for each incoming question from its two nearest earlier memory entries, and store exchanges.

    Returns the prompts. A question is a user message with both text and an embedding. The memory index is rebuilt
    whenever the set of memory files changes, so a running stream picks up entries added after it started.
    """

    @lru_cache(1)
    def get_memory_index(files: frozenset[str]) -> MemoryIndex:
        return MemoryIndex(
            read_parquet(spark, memory, MEMORY_ENTRIES), earlier_only=True
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        def build_prompts() -> DataFrame:
            questions = ensure_min_partitions(_select_questions(messages))
            index = get_memory_index(
                frozenset(read_parquet(spark, memory, MEMORY_ENTRIES).inputFiles())
            )
            hits = write_table("hits", index.nearest(questions))
            return build_context(
                questions, hits, read_parquet(spark, memory, MEMORY_ENTRIES)
            )

        write_table = partial(_write_batch, output, batch_no)
        messages = write_table("transcript", batch_df)
        run_concurrently(
            spark,
            lambda: write_table("prompts", build_prompts()),
            lambda: write_table(
                "exchanges", _get_changed_exchanges(messages, batch_no, output)
            ),
        )

    for_each_batch(
        read_stream(spark, source, CHAT_MESSAGES, pace), process_batch, output, pace
    )
    return _read_batches(spark, f"{output}/prompts", PROMPTS).drop("batch")
