"""Mix sources to target weights by Poisson replication, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.llm.columns import pack_columns, text_size
from claimspark.llm.groups import replicate_rows
from claimspark.operators.joins import lookup_join
from claimspark.sources.workspace import snapshot_with_metrics

MIX_COLUMNS = ("target_share", "repetition_rate", "copy_no", "shuffle_key")

_TAIL_DEVIATIONS = 10
_STIRLING_THRESHOLD = 20


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    To support any mean, the PMF is computed in log space and summed only within ten standard deviations.
    """
    half_width = _TAIL_DEVIATIONS * (sqrt(mean) + 1)
    lower_bound = floor(mean - half_width)
    start = when(lower_bound >= _STIRLING_THRESHOLD, lower_bound).otherwise(0)
    stirling_log_pmf = (
        start * log(mean / start)
        + (start - mean)
        - log(math.tau * start) / 2
        - 1 / (12 * start)
    )
    start_log_pmf = when(start > 0, stirling_log_pmf).otherwise(-mean)

    def build_state(count: Column, log_pmf: Column, previous_cdf: Column) -> Column:
        return struct(
            count.alias("count"),
            log_pmf.alias("log_mass"),
            (previous_cdf + exp(log_pmf)).alias("reached"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_mass"] + log(mean / count), acc["reached"]
        )
        return when(acc["reached"] >= probability, acc).otherwise(next_state)

    counts = sequence(start + 1, ceil(mean + half_width))
    return aggregate(counts, build_state(start, start_log_pmf, lit(0.0)), update_state)[
        "count"
    ]


def _get_source_weight(
    weights: Mapping[str | None, float] | None, source: Column
) -> Column:
    if weights is None:
        return lit(1.0)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    weight_exprs = [
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    ]
    return coalesce(*weight_exprs, lit(0.0))


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort by ``shuffle_key``. Keys are uniformly distributed, so range partitioning needs no sampling pass."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    total_size: float | None = None,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` makes up its target share, then shuffle them.

    A source's ``target_share`` is its weight normalized over the sources present. Sources omitted from ``weights`` get
    weight 0, and without ``weights`` all are weighted equally. Shares are measured in ``size``, by default the text's
    byte length plus one. ``total_size`` is the expected output size and defaults to the input size. Each document's
    copy count is Poisson distributed with its source's ``repetition_rate`` as the mean. Copies are numbered in
    ``copy_no``, and all rows are sorted by the hash ``shuffle_key``. The result is independent of input partitioning.

    A null source is a separate source, keyed by None. A null or negative size counts as 0, and a source whose sizes
    are all 0 counts as absent. Rows with the same id and text, including nulls, get the same copy count. The result is
    empty if the input is empty or no source has positive weight. Existing columns in ``MIX_COLUMNS`` are replaced.
    """
    packed_docs = docs.select(
        pack_columns(docs, MIX_COLUMNS),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("name")).alias("origin"),
        greatest(text_size() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        xxhash64("doc_id", "text").alias("identity"),
    )
    source_sizes = (
        packed_docs.groupBy("origin")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    sources, metrics = snapshot_with_metrics(
        source_sizes.withColumn(
            "weight", _get_source_weight(weights, col("origin.name"))
        ),
        size=F.sum("size"),
        weight=F.sum("weight"),
        densest=F.max(col("weight") / col("size")),
    )
    target_size = (metrics["size"] or 0) if total_size is None else total_size
    total_weight = metrics["weight"] or 1.0
    target_share = col("weight") / total_weight
    rate = target_share * float(target_size) / col("size")
    rates = sources.filter(rate > 0).select(
        "origin", target_share.alias("target_share"), rate.alias("repetition_rate")
    )

    rng = RandomColumnGenerator("identity", seed)
    docs_with_rates = lookup_join(
        packed_docs.withColumn("level", rng.uniform("copies")), rates, ["origin"]
    )
    docs_with_counts = docs_with_rates.withColumn(
        "copies", poisson_quantile(col("level"), col("repetition_rate"))
    )
    replicated = replicate_rows(
        docs_with_counts, most=(metrics["densest"] or 0) * target_size / total_weight
    )
    return _sort_by_shuffle_key(
        replicated.select(
            "row.*",
            *MIX_COLUMNS[:-1],
            rng.bits("order", "copy_no").alias("shuffle_key")
        )
    )
