"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.functions.sizes import estimate_row_bytes
from claimspark.sources.workspace import snapshot_with_metrics, snapshot

BROADCAST_MAX_ROWS = 250_000
BROADCAST_MAX_BYTES = 64 * 2**20
SAMPLE_PER_BLOCK = 20

_BLOCKS_PER_TASK = 4
_NUM_SALT_BUCKETS = 2**8


def block_count(spark: SparkSession) -> int:
    """Return the number of blocks to split a table into, so that each is a fraction of a typical shuffle partition."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return _BLOCKS_PER_TASK * num_tasks


def salt_from_key(key: str) -> Column:
    """Derive a deterministic salt from a row's key, to spread a skewed group across tasks."""
    return F.hash(key).bitwiseAND(_NUM_SALT_BUCKETS - 1)


def _find_hot_keys(facts: DataFrame) -> DataFrame:
    """Return the key hashes that fill multiple blocks, with their salt counts. The block count bounds the result size."""
    fraction = min(
        1.0, SAMPLE_PER_BLOCK * block_count(facts.sparkSession) / max(facts.count(), 1)
    )
    sample = facts.select("_key_hash").sample(fraction, DEFAULT_SEED)
    salt_counts = sample.groupBy("_key_hash").agg(
        floor(count("*") / SAMPLE_PER_BLOCK).alias("_salts")
    )
    return snapshot(salt_counts.filter("_salts > 1"))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    # Cast join keys to string so that both sides hash identically even if their integer types differ.
    key_hash = xxhash64(*(col(key).cast("string") for key in on))
    facts, lookup = (df.withColumn("_key_hash", key_hash) for df in (facts, lookup))
    hot_keys = _find_hot_keys(facts)
    if hot_keys.isEmpty():
        return facts.drop("_key_hash").join(
            lookup.drop("_key_hash").hint("merge"), on, how
        )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), "_key_hash", "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )

    replicated = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(facts, spark_partition_id() % num_salts)
        .join(replicated.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup table with few rows per key (inner or left).

    The lookup is first materialized and measured on the cluster. If it is small it is broadcast, which avoids
    shuffling ``facts``. Otherwise both sides are shuffled, and each hot key is salted across a number of tasks
    proportional to its share of ``facts``.
    """
    lookup, size = snapshot_with_metrics(
        lookup, rows=count("*"), bytes=F.sum(estimate_row_bytes(lookup))
    )
    if (
        size["rows"] <= BROADCAST_MAX_ROWS
        and (size["bytes"] or 0) <= BROADCAST_MAX_BYTES
    ):
        return facts.join(broadcast(lookup), list(on), how)
    return _salted_join(facts, lookup, list(on), how)
