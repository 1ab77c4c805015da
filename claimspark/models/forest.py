"""Random forest classifier (Breiman, 2001).

All trees are trained together, one level per Spark job, without shuffling the training rows. Each block builds
histograms by node and candidate feature value, which Spark then merges. The histograms are not binned, so every
threshold is evaluated. Only the best splits are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql.pandas.types import to_arrow_schema

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.models.training_set import TrainingSet
from claimspark.models.trees import TreeModel
from claimspark.operators.labels import compute_balanced_weights
from claimspark.schemas import MODEL_NODES
from claimspark.sources.workspace import snapshot

_LEAF = -1


class _TreeLevel(NamedTuple):
    """The nodes at one tree depth. ``counts`` has three rows: legit samples, fraud samples and distinct rows."""

    counts: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


def _make_leaf_level(counts: np.ndarray) -> _TreeLevel:
    return _TreeLevel(
        counts, np.full(counts.shape[1], _LEAF), np.zeros(counts.shape[1])
    )


def _apply_class_weights(
    counts: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total sample weight and the weight of the fraud samples."""
    fraud_weight = counts[1] * class_weights[1]
    return counts[0] * class_weights[0] + fraud_weight, fraud_weight


def _build_histogram(node: np.ndarray, value: np.ndarray, counts: np.ndarray) -> tuple:
    """Sum counts by (node, value), sorted ascending and downcast to the smallest integer dtypes."""
    node = node.astype(np.min_scalar_type(node.max()))
    order = value.argsort()
    order = order[node[order].argsort(kind="stable")]
    node, value = node[order], value[order]
    group_ends = np.flatnonzero(
        np.append((node[1:] != node[:-1]) | (value[1:] != value[:-1]), True)
    )
    sums = np.diff(
        counts.take(order, axis=1)
        .cumsum(axis=1, dtype=np.int64)
        .take(group_ends, axis=1),
        prepend=0,
    )
    return (
        node[group_ends],
        value[group_ends],
        sums.astype(np.min_scalar_type(sums.max())),
    )


def _find_best_splits(histograms: Iterable[tuple], class_weights: np.ndarray) -> tuple:
    """Return the splittable nodes with the purity, threshold and left counts of their lowest Gini impurity split."""
    node, value, counts = _build_histogram(
        *(np.concatenate(parts, axis=-1) for parts in zip(*histograms))
    )
    candidates = np.flatnonzero(node[1:] == node[:-1])
    parent = node[candidates].astype(np.intp)
    totals = np.array([np.bincount(node, row) for row in counts], np.int64)
    offsets = (totals.cumsum(axis=1) - totals).take(parent, axis=1)
    left = counts.cumsum(axis=1, dtype=np.int64).take(candidates, axis=1) - offsets
    child_weights = (
        _apply_class_weights(side, class_weights)
        for side in (left, totals.take(parent, axis=1) - left)
    )
    purity = sum(fraud_weight**2 / cover for cover, fraud_weight in child_weights)
    max_purity = np.zeros(totals.shape[1])
    np.maximum.at(max_purity, parent, purity)
    best_candidates = np.flatnonzero(purity == max_purity[parent])
    split_nodes, first_idx = np.unique(parent[best_candidates], return_index=True)
    best = best_candidates[first_idx]
    lower = value[candidates[best]]
    upper = value[candidates[best] + 1]
    return (
        split_nodes,
        purity[best],
        np.minimum((lower + upper) / 2, np.nextafter(upper, lower)),
        left[:, best],
    )


class _Bootstrap(NamedTuple):
    """Samples n of n rows with replacement: first the sample size per block, then the rows within each block."""

    seed: int
    block_sizes: np.ndarray

    def draw(
        self, tree_no: int, block_no: int, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of a block's rows in a tree's bootstrap sample."""
        size = self.block_sizes.sum()
        quotas = np.random.default_rng([self.seed, tree_no, 0, 1]).multinomial(
            size, self.block_sizes / size
        )
        sample = np.random.default_rng([self.seed, tree_no, block_no]).integers(
            len(labels), size=quotas[block_no]
        )
        counts = np.bincount(sample, minlength=len(labels))
        rows = np.flatnonzero(counts)
        return rows, np.array(
            [counts * (1 - labels), counts * labels, counts > 0]
        ).take(rows, axis=1)


def _find_level_splits(
    blocks: RDD, bootstrap: _Bootstrap, active_trees: dict, class_weights: np.ndarray
) -> dict:
    """Return the best splits, keyed by tree number and candidate number.

    ``active_trees`` maps each tree to its existing splits, splittable node mask and candidate features.
    """
    broadcast_trees = blocks.context.broadcast(active_trees)

    def build_block_histograms(indexed_block: tuple) -> Iterator[tuple]:
        block_no, (inputs, labels) = indexed_block
        for tree_no, (
            splits,
            splittable,
            candidate_features,
        ) in broadcast_trees.value.items():
            rows, counts = bootstrap.draw(tree_no, block_no, labels)
            offsets = rows * inputs.shape[1]
            node = np.zeros(len(rows), np.intp)
            for feature, threshold in splits:
                # Rows that have reached a leaf stay at sentinel node -1, which is appended to every level.
                is_split = feature != _LEAF
                left_child = np.append(
                    np.where(is_split, 2 * (is_split.cumsum() - 1), _LEAF), _LEAF
                )
                padded_threshold = np.append(
                    np.where(is_split, threshold, np.inf), np.inf
                )
                node = left_child[node] + (
                    inputs.take(offsets + feature[node]) > padded_threshold[node]
                )
            active_rows = np.flatnonzero(np.append(splittable, False)[node])
            if len(active_rows):
                offsets = offsets[active_rows]
                node = node[active_rows]
                counts = counts.take(active_rows, axis=1)
                for candidate_no, feature in enumerate(candidate_features):
                    yield (tree_no, candidate_no), _build_histogram(
                        node, inputs.take(offsets + feature[node]), counts
                    )

    num_partitions = max(blocks.context.defaultParallelism, len(bootstrap.block_sizes))
    splits_rdd = (
        blocks.flatMap(build_block_histograms)
        .groupByKey(num_partitions)
        .mapValues(lambda parts: _find_best_splits(parts, class_weights))
    )
    best_splits = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies()
    broadcast_trees.destroy()
    return best_splits


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. If ``balanced``, both classes get the same total weight."""

    name: str = "forest"
    trees: int = 200
    max_depth: int = 12
    min_rows_to_split: int = 5
    balanced: bool = True
    seed: int = DEFAULT_SEED

    def fit(self, train: TrainingSet) -> TreeModel:
        """Fit each tree on a bootstrap sample, evaluating every threshold of a random feature subset at each split."""
        spark = train.rows.sparkSession
        name = self.name
        schema = to_arrow_schema(MODEL_NODES)
        class_weights = np.array(
            compute_balanced_weights(train.class_sizes) if self.balanced else [1.0, 1.0]
        )
        # Truncate the lineage, or the first level's shuffle cleanup would also remove the upstream shuffle files.
        blocks = train.blocks.map(tuple)
        blocks.checkpoint()
        trees = self._grow(blocks, len(train.space.names), class_weights)
        broadcast_trees = spark.sparkContext.broadcast(
            [list(map(tuple, levels)) for levels in trees]
        )

        def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_no in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                levels = broadcast_trees.value[tree_no]
                counts, feature, threshold = (
                    np.concatenate(parts, axis=-1) for parts in zip(*levels)
                )
                cover, fraud_weight = _apply_class_weights(counts, class_weights)
                root_id = tree_no << 32
                is_split = feature != _LEAF
                fraud_rate = fraud_weight / cover
                left_id = root_id + 2 * is_split.cumsum() - 1
                columns = {
                    "node_id": root_id + np.arange(len(feature)),
                    "model": pa.repeat(name, len(feature)),
                    "tree_no": np.full(len(feature), tree_no),
                    "node_depth": np.arange(len(levels)).repeat(
                        [len(features) for _, features, _ in levels]
                    ),
                    "feature_no": feature,
                    "threshold": threshold,
                    "left_id": np.where(is_split, left_id, _LEAF),
                    "right_id": np.where(is_split, left_id + 1, _LEAF),
                    "leaf_value": fraud_rate,
                    "cover": cover,
                    "impurity": 2 * fraud_rate * (1 - fraud_rate),
                }
                yield pa.record_batch(columns).select(schema.names).cast(schema)

        tree_ids = spark.range(
            self.trees,
            numPartitions=min(self.trees, spark.sparkContext.defaultParallelism),
        )
        return TreeModel(
            self.name,
            train.space,
            snapshot(tree_ids.mapInArrow(build_nodes, MODEL_NODES)),
        )

    def _grow(
        self, blocks: RDD, num_features: int, class_weights: np.ndarray
    ) -> list[list[_TreeLevel]]:
        block_ids, sizes = zip(*blocks.mapValues(lambda block: len(block[1])).collect())
        bootstrap = _Bootstrap(self.seed, np.bincount(block_ids, sizes).astype(int))
        tree_ids = range(self.trees)

        def count_root_samples(indexed_block: tuple) -> np.ndarray:
            block_no, (_, labels) = indexed_block
            return np.array(
                [
                    bootstrap.draw(tree_no, block_no, labels)[1].sum(axis=1)
                    for tree_no in tree_ids
                ]
            )

        trees = [
            [_make_leaf_level(counts[:, None])]
            for counts in blocks.map(count_root_samples).reduce(np.add)
        ]
        for depth in range(self.max_depth):
            active_trees = {}
            for tree_no, (*prior_levels, level) in enumerate(trees):
                splittable = level.counts.all(axis=0) & (
                    level.counts[2] >= self.min_rows_to_split
                )
                if splittable.any():
                    sort_keys = np.random.default_rng(
                        [self.seed, tree_no, depth, 2]
                    ).random((num_features, len(splittable)))
                    candidate_features = sort_keys.argsort(axis=0)[
                        : math.isqrt(num_features)
                    ]
                    active_trees[tree_no] = (
                        [(split.feature, split.threshold) for split in prior_levels],
                        splittable,
                        candidate_features,
                    )
            if not active_trees:
                break
            best_splits = _find_level_splits(
                blocks, bootstrap, active_trees, class_weights
            )
            for tree_no, (_, _, candidate_features) in active_trees.items():
                level = trees[tree_no][-1]
                max_purity = np.zeros(len(level.feature))
                left = np.zeros_like(level.counts)
                for candidate_no, feature in enumerate(candidate_features):
                    nodes, purity, threshold, counts = best_splits[
                        tree_no, candidate_no
                    ]
                    is_better = purity > max_purity[nodes]
                    nodes = nodes[is_better]
                    max_purity[nodes], left[:, nodes] = (
                        purity[is_better],
                        counts[:, is_better],
                    )
                    level.feature[nodes], level.threshold[nodes] = (
                        feature[nodes],
                        threshold[is_better],
                    )
                children = np.stack([left, level.counts - left], axis=2)[
                    :, level.feature != _LEAF
                ]
                trees[tree_no].append(
                    _make_leaf_level(children.reshape(len(children), -1))
                )
        return trees
