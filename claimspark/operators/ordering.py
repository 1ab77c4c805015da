"""Ranking, lag and exact quantiles within groups of any size.

A window function sends each group to one task, which fails on skewed data where a class, model or chat session
holds a third of the table. These operators first range-partition the rows into blocks of similar size. Windows
run within a block, and cross-block information comes from a summary with one row per block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lag,
    lit,
    map_from_entries,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

from claimspark.operators.fetching import fetch_sample
from claimspark.operators.joins import SAMPLE_PER_BLOCK, block_count, lookup_join

BLOCK = "_block"


def _with_slot(df: DataFrame, key: Column, cuts: np.ndarray) -> DataFrame:
    """Add ``_slot``, the bucket of ``key`` among the sorted cut points: odd on a cut point, even between two."""
    splits = [-math.inf, *(cuts + 0.0).tolist(), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_passed", handleInvalid="keep"
    )
    # Adding zero normalizes -0.0 to 0.0. Compare the cut point in the key's own type, as a double may lose precision.
    bucketed = bucketizer.transform(df.withColumn("_key", key + 0.0))
    bucket_index = col("_passed").cast("int")
    cut = get(lit(cuts), bucket_index - 1)
    slot = coalesce(
        2 * bucket_index - (key <= cut).cast("long") - (key < cut).cast("long"), lit(0)
    )
    return bucketed.withColumn("_slot", slot).drop("_key", "_passed")


@dataclass(frozen=True)
class RangeBlocks:
    """Range-partitions rows into blocks of similar size by numeric ``keys``, which must not be null or NaN.

    The cut points are sample quantiles, so a value too frequent for one block becomes a cut point, and its rows
    are split further by the next key. A row's block depends only on its keys, so it is stable across retries.
    """

    keys: Sequence[Column]
    cuts: Sequence[np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, *keys: Column) -> "RangeBlocks":
        """Compute the cut points from a sample whose size depends only on the number of blocks."""
        key_values = df.select(
            [key.alias(f"key_{index}") for index, key in enumerate(keys)]
        )
        num_blocks = block_count(df.sparkSession)
        cuts = []
        for column in fetch_sample(
            key_values, num_blocks * SAMPLE_PER_BLOCK, df.count()
        ).columns:
            sample = np.sort(column.to_numpy())
            candidates = sample[np.isfinite(sample)][
                :: max(1, len(sample) // num_blocks)
            ]
            _, unique_indices = np.unique(
                candidates.astype(np.float64), return_index=True
            )
            cuts.append(
                candidates[unique_indices]
                if len(candidates)
                else np.zeros(1, sample.dtype)
            )
        return cls(keys, cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK``, a block id that is non-decreasing in key order."""
        df = _with_slot(df, self.keys[0], self.cuts[0]).withColumnRenamed(
            "_slot", BLOCK
        )
        for key, cuts in zip(self.keys[1:], self.cuts[1:]):
            sub_block = expr(
                f"{BLOCK} * {2 * len(cuts) + 2} + IF({BLOCK} % 2 = 1, _slot, 0)"
            )
            df = _with_slot(df, key, cuts).withColumn(BLOCK, sub_block).drop("_slot")
        return df


def with_range_block(df: DataFrame, column: str) -> DataFrame:
    """Add ``BLOCK`` by range-partitioning a numeric column of unknown distribution."""
    return RangeBlocks.fit(df, col(column)).assign(df)


def with_hash_block(df: DataFrame, column: str) -> DataFrame:
    """Add ``BLOCK`` from the high bits of a column of uniform 64-bit hashes, without scanning the data."""
    num_bits = math.ceil(math.log2(block_count(df.sparkSession)))
    return df.withColumn(BLOCK, shiftright(column, 64 - num_bits))


def exclusive_running_sum(column: str, by: Sequence[str], order_by: str) -> Column:
    """Sum ``column`` over the preceding rows of the group. ``order_by`` must be unique within each group."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window) - col(column)


def _block_offsets(blocked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the block size, start offset and group size for each group and block."""
    sizes = blocked.groupBy(*by, BLOCK).agg(count("*").alias("_block_size"))
    if by:
        group_size = F.sum("_block_size").over(Window.partitionBy(*by))
        return sizes.withColumns(
            {
                "_block_start": exclusive_running_sum("_block_size", by, BLOCK),
                "group_size": group_size,
            }
        )
    # Without groups there is only one row per block, so compute offsets on the driver to avoid another shuffle.
    blocks = sizes.toArrow().sort_by(BLOCK)
    counts = blocks["_block_size"].to_numpy()
    blocks = blocks.append_column("_block_start", [counts.cumsum() - counts])
    blocks = blocks.append_column("group_size", [np.full_like(counts, counts.sum())])
    return blocked.sparkSession.createDataFrame(blocks)


def with_position(df: DataFrame, order_by: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's 0-based ``position`` by the numeric column ``order_by``, and its ``group_size``.

    Rows with a null in ``by`` belong to no group and are dropped.
    """
    blocked = with_range_block(df, order_by)
    with_offsets = lookup_join(blocked, _block_offsets(blocked, by), [*by, BLOCK])
    index_in_block = (
        row_number().over(Window.partitionBy(*by, BLOCK).orderBy(order_by)) - 1
    )
    return with_offsets.select(
        *df.columns,
        (col("_block_start") + index_in_block).alias("position"),
        "group_size",
    )


def get_values_at_positions(
    blocked: DataFrame,
    column: str,
    by: Sequence[str],
    positions_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the values at the given 0-based positions of each group's sorted ``column``.

    ``positions_fn`` maps a group's size to an array of positions. Only blocks containing one are shuffled.
    The output columns are ``by``, ``group_size``, ``position`` and ``column``.
    """
    target_blocks = (
        _block_offsets(blocked, by)
        .withColumn(
            "position", explode(array_distinct(positions_fn(col("group_size"))))
        )
        .withColumn("_within", col("position") - col("_block_start"))
        .filter("_within >= 0 AND _within < _block_size")
    )
    position_keys = [*by, "group_size", "position"]
    candidates = lookup_join(
        blocked.select(*by, BLOCK, column), target_blocks, [*by, BLOCK]
    )
    return (
        candidates.groupBy(*position_keys, "_within", column)
        .agg(count("*").alias("_ties"))
        .withColumn("_below", exclusive_running_sum("_ties", position_keys, column))
        .filter("_within >= _below AND _within < _below + _ties")
        .select(*position_keys, column)
    )


def exact_quantiles(
    df: DataFrame, column: str, levels: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``quantiles`` array per group, interpolating linearly at position ``level * (size - 1)``.

    The result matches Spark's ``percentile``, which would hold all distinct values of a group in one task's memory.
    """

    def get_positions(size: Column) -> list[Column]:
        return [lit(Decimal(str(level))) * (size - 1) for level in levels]

    def get_bounding_positions(size: Column) -> Column:
        return array(
            [
                round_fn(pos).cast("long")
                for pos in get_positions(size)
                for round_fn in (floor, ceil)
            ]
        )

    def interpolate(pos: Column) -> Column:
        low, high = (
            col("_values")[round_fn(pos).cast("long")] for round_fn in (floor, ceil)
        )
        return when(low == high, low).otherwise(
            low + (high - low) * (pos % 1).cast("double")
        )

    bounds = get_values_at_positions(
        with_range_block(df.select(*by, column), column),
        column,
        by,
        get_bounding_positions,
    )
    values_by_position = map_from_entries(
        collect_list(struct("position", column))
    ).alias("_values")
    quantiles = array(
        [interpolate(pos) for pos in get_positions(col("group_size"))]
    ).alias("quantiles")
    return (
        bounds.groupBy(*by, "group_size").agg(values_by_position).select(*by, quantiles)
    )


def with_previous_row(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    lag_columns: Sequence[str],
) -> DataFrame:
    """Add the struct ``previous``: the ``lag_columns`` of the preceding row, or null on a group's first row.

    Only large groups span multiple blocks. The last row of each of their blocks is copied into the next block
    as a boundary row, which is dropped after the window is applied.
    """
    blocks = RangeBlocks.fit(df, F.hash(*by), *order_by)
    with_structs = df.withColumns(
        {"_order": struct(*order_by), "_carried": struct(*lag_columns)}
    )
    split_groups = with_structs.filter(F.hash(*by).isin(blocks.cuts[0].tolist()))
    boundary_rows = (
        blocks.assign(split_groups)
        .groupBy(*by, BLOCK)
        .agg(max_by("_carried", "_order").alias("_last"))
        .select(
            *by,
            BLOCK,
            lag("_last").over(Window.partitionBy(*by).orderBy(BLOCK)).alias("_carried"),
        )
    )
    block_window = Window.partitionBy(*by, BLOCK).orderBy(asc_nulls_first("_order"))
    return (
        blocks.assign(with_structs)
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", lag("_carried").over(block_window))
        .filter(col("_order").isNotNull())
        .select(*df.columns, "previous")
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so skewed groups are safe.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= k)
