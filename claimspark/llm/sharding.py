"""Write a corpus as evenly sized, randomly ordered shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.functions.sizes import estimate_value_bytes
from claimspark.llm.columns import pack_columns
from claimspark.llm.groups import replicate_rows
from claimspark.llm.sharing import enable_worker_idle_timeout
from claimspark.operators.joins import lookup_join
from claimspark.operators.ordering import exclusive_running_sum
from claimspark.sources.files import read_parquet
from claimspark.sources.workspace import snapshot_with_metrics

SHARD_COLUMNS = ("slot", "shard")

_MIN_BUCKETS = 512
_BUCKETS_PER_RUN = 64


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of 0 to ``count`` - 1."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _hash_row(row_schema: StructType) -> Column:
    """Hash an entire row. Spark cannot hash maps and skips nulls, so values are hashed as strings with a null flag."""
    values = [col("row")[name] for name in row_schema.names]
    return xxhash64(
        *(part for value in values for part in (isnull(value), value.cast("string")))
    )


def _number_duplicates(
    rows: DataFrame, digest_counts: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``copy_no`` to distinguish duplicate rows so that each is assigned a bucket independently."""
    if max_copies <= 1:
        return rows.withColumn("copy_no", lit(0).cast("long"))
    joined = lookup_join(
        rows,
        digest_counts.filter("copies > 1").select("digest", "copies"),
        ["digest"],
        "left",
    )
    duplicates = (
        joined.filter("copies IS NOT NULL")
        .groupBy("digest", "row")
        .agg(F.count("*").alias("copies"))
    )
    unique_rows = joined.filter("copies IS NULL").withColumn(
        "copy_no", lit(0).cast("long")
    )
    return unique_rows.unionByName(replicate_rows(duplicates, max_copies))


def _compute_bucket_offsets(buckets: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and starting offset (``before``) of each ``bucket``.

    Offsets use a two-level prefix sum: first within runs of buckets, then across runs.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("rows"))
    sizes = sizes.withColumn("run", floor(col("bucket") / _BUCKETS_PER_RUN))
    run_offsets = (
        sizes.groupBy("run")
        .agg(F.sum("rows").alias("rows"))
        .select("run", exclusive_running_sum("rows", [], "run").alias("base"))
    )
    offset = col("base") + exclusive_running_sum("rows", ["run"], "bucket")
    return sizes.join(run_offsets, "run").select(
        "bucket", "rows", offset.alias("before")
    )


def _shuffle_bucket(
    total: int, shards: int, seed: int, bucket: pa.Table, starts: pa.Table
) -> pa.Table:
    if starts["rows"].to_pylist() != [bucket.num_rows]:
        raise RuntimeError(
            "The input changed between counting and scattering it; shard a stored table instead"
        )
    bucket_info = starts.to_pylist()[0]
    # Input order is nondeterministic. Sort by draw first so that a retried task produces the same result.
    draw_order = np.argsort(bucket["draw"].to_numpy())
    order = draw_order[
        fisher_yates(
            bucket.num_rows,
            np.random.default_rng([seed % 2**64, bucket_info["bucket"]]),
        )
    ]
    position = bucket_info["before"] + np.arange(bucket.num_rows)
    shard = position * shards // total
    slot = position - (shard * total + shards - 1) // shards
    return pa.table(
        {
            "row": bucket["row"].take(order),
            "slot": slot,
            "shard": shard.astype(np.int32),
        }
    )


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    bucket_bytes: int = 32 * 2**20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all rows to ``path`` in random order, partitioned by 0-based ``shard``, and return the written data.

    Shard row counts differ by at most one. ``slot`` is a contiguous 0-based row index within each shard, and each
    file is sorted by it. Existing ``shard`` and ``slot`` columns are replaced. The order depends on the rows, the seed
    and ``bucket_bytes`` (the mean bucket size), but not on the input partitioning or the cluster.

    Null, empty and long texts get no special handling. Duplicate rows are all kept and shuffled independently.
    If there are fewer rows than shards, some shards have no directory. Fails if ``path`` already exists.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    enable_worker_idle_timeout(docs.sparkSession)
    rows = docs.select(pack_columns(docs, SHARD_COLUMNS))
    row_field = rows.schema["row"]
    rows = rows.withColumn("digest", _hash_row(row_field.dataType))
    row_bytes = estimate_value_bytes(col("row"), row_field.dataType)
    digest_counts, metrics = snapshot_with_metrics(
        rows.groupBy("digest").agg(
            F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        ),
        rows=F.sum("copies"),
        bytes=F.sum("bytes"),
        most=F.max("copies"),
    )
    max_copies = metrics["most"] or 0
    draw = RandomColumnGenerator("digest", seed).bits("scatter", "copy_no")
    bucket = pmod(
        draw, lit(max(_MIN_BUCKETS, math.ceil((metrics["bytes"] or 0) / bucket_bytes)))
    ).alias("bucket")

    bucketed = _number_duplicates(rows, digest_counts, max_copies).select(
        bucket, draw.alias("draw"), "row"
    )
    bucket_offsets = _compute_bucket_offsets(
        replicate_rows(digest_counts, max_copies).select(bucket)
    )
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(
            partial(_shuffle_bucket, metrics["rows"], shards, seed),
            StructType([row_field]).add("slot", "long").add("shard", "integer"),
        )
        .select("row.*", *SHARD_COLUMNS)
    )
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return read_parquet(docs.sparkSession, path, shuffled.schema)
