"""Exact linking of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node partitions its fingerprints by their distance to a vantage point. By the triangle inequality, the distances
of two fingerprints within r bits of each other differ by at most r. Extending the inner branch r bits past the
boundary puts both members of every such pair in one branch, so no cross-branch comparison is needed. The top levels
of a tree partition the fingerprints into overlapping shards, and each task builds the subtree for its shard.

Distances between 64-bit hashes concentrate around 32, so an overlap of 4 bits would replicate a third of the
fingerprints at every level. Several trees are therefore used, each measuring distance on its own bit range. A matching
pair differs in at most one bit in one of the ranges, which reduces the overlap to a single distance value.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.llm.sharing import share

BITS = 64
SHARD_SIZE = 2**15
MAX_SAMPLE = 2**19

_SAMPLE_PER_SHARD = 64
_LEAF_SIZE = 256
_VANTAGE_TRIALS = 3
_MAX_BRANCH_FRACTION = 0.75


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``. Matching pairs are at most ``reach`` apart under this metric."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        """Return the masked Hamming distance from each point to ``vantage``."""
        return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(self.mask))


class Split(NamedTuple):
    """A node's vantage point and distance threshold. Points within ``boundary`` go only to the inner branch."""

    metric: HammingMetric
    vantage: int
    boundary: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points of the inner and outer branches."""
        distances = self.metric.distances(points, self.vantage)
        return distances <= self.boundary + self.metric.reach, distances > self.boundary


class InternalNode(NamedTuple):
    """An internal node of a partition tree, with its inner and outer branches."""

    split: Split
    branches: tuple


class Shard(NamedTuple):
    """A leaf of a partition tree. A shard too dense to split is hash-partitioned into ``tiles`` buckets instead."""

    number: int
    tiles: int


def tree_metrics(max_distance: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return each tree's bit-range metric and a full-width fallback for fingerprints that range cannot separate."""
    num_trees = max_distance // 2 + 1
    bit_offsets = [tree * BITS // num_trees for tree in range(num_trees + 1)]
    full_metric = HammingMetric(2**BITS - 1, max_distance)
    return [
        (HammingMetric(2**high - 2**low, max_distance // num_trees), full_metric)
        for low, high in pairwise(bit_offsets)
    ]


def _choose_split(
    points: np.ndarray, metrics: Sequence[HammingMetric], rng: np.random.Generator
) -> Split | None:
    """Return the sampled split that minimizes the larger branch, or None if every candidate leaves it too large."""
    for metric in metrics:
        candidates = []
        for vantage in points[rng.integers(len(points), size=_VANTAGE_TRIALS)].tolist():
            cum_counts = np.bincount(
                metric.distances(points, vantage), minlength=BITS + 1 + metric.reach
            ).cumsum()
            max_branch_sizes = np.maximum(
                cum_counts[metric.reach :], len(points) - cum_counts[: BITS + 1]
            )
            candidates.append(
                (
                    max_branch_sizes.min(),
                    Split(metric, vantage, int(max_branch_sizes.argmin())),
                )
            )
        size, split = min(candidates)
        if size <= _MAX_BRANCH_FRACTION * len(points):
            return split
    return None


def _build_partition_tree(
    sample: np.ndarray, metrics: Sequence[HammingMetric], per_shard: float
) -> InternalNode | Shard:
    """Recursively split a sample until each leaf has at most ``per_shard`` points or cannot be split further."""
    rng = np.random.default_rng(DEFAULT_SEED)
    shards = []

    def build_subtree(points: np.ndarray) -> InternalNode | Shard:
        if len(points) > per_shard and (split := _choose_split(points, metrics, rng)):
            return InternalNode(
                split,
                tuple(build_subtree(points[mask]) for mask in split.sides(points)),
            )
        shards.append(Shard(len(shards), max(1, math.ceil(len(points) / per_shard))))
        return shards[-1]

    return build_subtree(sample)


def _route_to_shards(
    node: InternalNode | Shard, points: np.ndarray
) -> Iterator[tuple[Shard, np.ndarray]]:
    if isinstance(node, Shard):
        yield node, points
    elif len(points):
        for branch, mask in zip(node.branches, node.split.sides(points)):
            yield from _route_to_shards(branch, points[mask])


def _assign_shards(
    tops: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree_id, root in enumerate(tops.value):
            shards, points = zip(
                *_route_to_shards(root, batch["fingerprint"].to_numpy().view(np.uint64))
            )
            shard_ids, tile_counts = np.repeat(shards, list(map(len, points)), axis=0).T
            columns = [
                np.full(len(shard_ids), tree_id),
                shard_ids,
                tile_counts,
                np.concatenate(points).view(np.int64),
            ]
            yield pa.record_batch(columns, ["tree", "shard", "tiles", "fingerprint"])


def leaves(
    points: np.ndarray, metrics: Sequence[HammingMetric]
) -> Iterator[np.ndarray]:
    """Build a tree on ``points`` and yield each leaf's point indices. Every matching pair shares at least one leaf."""
    rng = np.random.default_rng(DEFAULT_SEED)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) > _LEAF_SIZE and (
            split := _choose_split(points[indices], metrics, rng)
        ):
            stack += [indices[mask] for mask in split.sides(points[indices])]
        else:
            yield indices


def _union_components(roots: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Merge the components joined by ``pairs`` and return the smallest index in each point's component."""
    edges = np.hstack([np.empty((2, 0), np.int64), *pairs])
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return links that preserve the connected components of a shard's matching pairs, at most one per fingerprint."""
    points = np.sort(shard["fingerprint"].to_numpy()).view(np.uint64)
    roots = np.arange(len(points))
    pairs = []
    num_pending = 0
    for indices in leaves(points, tree_metrics(max_distance)[shard["tree"][0].as_py()]):
        blocks = [
            indices[start : start + _LEAF_SIZE]
            for start in range(0, len(indices), _LEAF_SIZE)
        ]
        for left, right in combinations_with_replacement(blocks, 2):
            matches = np.flatnonzero(
                np.bitwise_count(points[left][:, None] ^ points[right]) <= max_distance
            )
            pairs.append(
                np.stack([left[matches // len(right)], right[matches % len(right)]])
            )
            num_pending += len(matches)
            if num_pending > len(points):
                roots = _union_components(roots, pairs)
                pairs = []
                num_pending = 0
    roots = _union_components(roots, pairs)
    linked = np.flatnonzero(roots != np.arange(len(points)))
    return pa.table(
        {
            "fingerprint": points[linked].view(np.int64),
            "other": points[roots[linked]].view(np.int64),
        }
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return links (``fingerprint``, ``other``) with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must contain distinct longs. The link count of a dense cluster is linear in its size, not
    quadratic. Partition trees are built from 64 sampled fingerprints per ``shard_size``, capped at about
    ``MAX_SAMPLE``; beyond that cap, shards get larger. Sampling affects only load balancing, not the components.
    """
    if not 0 <= max_distance <= BITS:
        raise ValueError(f"The distance must be 0 to {BITS} bits")
    points = fingerprints.select("fingerprint")
    fraction = min(
        1.0, _SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE / max(points.count(), 1)
    )
    sampled = points.filter(
        RandomColumnGenerator("fingerprint").uniform("plan") < fraction
    ).toArrow()["fingerprint"]
    sample = np.sort(sampled.to_numpy()).view(np.uint64)
    partition_trees = [
        _build_partition_tree(sample, metrics, min(_SAMPLE_PER_SHARD, shard_size))
        for metrics in tree_metrics(max_distance)
    ]

    assign_shards = partial(_assign_shards, share(points.sparkSession, partition_trees))
    sharded = points.mapInArrow(
        assign_shards, "tree long, shard long, tiles long, fingerprint long"
    )
    tile = pmod(xxhash64("fingerprint"), "tiles")
    other_tile = explode(sequence(lit(0), col("tiles") - 1))
    tile_pairs = sharded.withColumn("partner", other_tile).select(
        "tree",
        "shard",
        least(tile, "partner").alias("low"),
        greatest(tile, "partner").alias("high"),
        "fingerprint",
    )

    def link_shard(shard: pa.Table) -> pa.Table:
        return _link_shard(shard, max_distance)

    return tile_pairs.groupBy("tree", "shard", "low", "high").applyInArrow(
        link_shard, "fingerprint long, other long"
    )
