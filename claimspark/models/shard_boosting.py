"""Boosting that adds many trees per pass over the training shards.

A pass has two jobs. In the first, each shard boosts on its own rows for a few steps and proposes the splits of
those trees. In the second, each shard boosts through all proposed trees in order and reports its gradient sums
per leaf. The pooled sums give the leaf values. So every tree takes its splits from a random share of the rows,
as in stochastic gradient boosting (Friedman, 2002), and its values from all of them. With a single shard this
is plain sequential boosting.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimspark.arrays import get_row_slices, to_matrix
from claimspark.models.trees import BOOSTED
from claimspark.schemas import LABEL, MODEL_NODES
from claimspark.sources.datasets import from_records

_TREES_PER_PASS = 50
_BINS = 64
_CACHED_CELLS = 50_000
# The usual safeguards against overfitting: an L2 penalty on leaf values, and a least weight for a child.
_L2_REGULARIZATION = 1.0
_MIN_HESSIAN = 1.0


class _TreeSplits(NamedTuple):
    """A full tree in which node i has the children 2i + 1 and 2i + 2. An infinite threshold is no split."""

    feature: np.ndarray
    threshold: np.ndarray

    def goes_right(self, inputs: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Whether each row, standing at its ``node``, exceeds that node's threshold."""
        cells = np.arange(0, inputs.size, inputs.shape[1]) + self.feature.take(
            node, mode="wrap"
        )
        return inputs.take(cells, mode="wrap") > self.threshold.take(node, mode="wrap")

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches, counted from the left."""
        node = np.zeros(len(inputs), np.intp)
        for rows in get_row_slices(*inputs.shape, _CACHED_CELLS):
            for _ in range(len(self.feature).bit_length()):
                node[rows] = (
                    2 * node[rows] + 1 + self.goes_right(inputs[rows], node[rows])
                )
        return node - len(self.feature)


class _GradientStats(NamedTuple):
    """Weighted sums over rows of the residual, the loss's curvature, 1 and the squared residual."""

    residual: np.ndarray
    curvature: np.ndarray
    weight: np.ndarray
    squares: np.ndarray

    def newton_step(self) -> np.ndarray:
        """The change in log odds that minimizes these rows' loss, to second order."""
        return self.residual / (self.curvature + _L2_REGULARIZATION)


class _Shard:
    """One task's rows, with their log odds under the trees so far."""

    def __init__(
        self,
        batches: list[pa.RecordBatch],
        fitted: list[tuple[_TreeSplits, np.ndarray]],
        shards: int,
    ):
        rows = pa.Table.from_batches(batches)
        self.inputs = to_matrix(rows["inputs"])
        # A shard stands in for the whole set, so that the safeguards are no stricter for it than for all rows.
        self.labels = rows[LABEL].to_numpy()
        self.weights = rows["weight"].to_numpy() * shards
        self.log_odds = np.zeros(rows.num_rows)
        for splits, values in fitted:
            self.log_odds += values[splits.leaves(self.inputs)]

    def terms(self) -> _GradientStats:
        """Each row's own part in the sums."""
        probability = 1 / (1 + np.exp(-self.log_odds))
        residual = self.labels - probability
        return _GradientStats(
            *(
                self.weights * term
                for term in (residual, probability * (1 - probability), 1, residual**2)
            )
        )

    def step(self, splits: _TreeSplits, rate: float) -> _GradientStats:
        """Add a tree with the leaf values that suit this shard, and return its sums per leaf."""
        leaves = splits.leaves(self.inputs)
        sums = _GradientStats(
            *(
                np.bincount(leaves, term, len(splits.feature) + 1)
                for term in self.terms()
            )
        )
        self.log_odds += rate * sums.newton_step()[leaves]
        return sums

    def proposals(self, count: int, depth: int, rate: float) -> Iterator[_TreeSplits]:
        """Grow one tree after another, each level from histograms over the inputs' quantile bins."""
        cuts = np.quantile(self.inputs, np.arange(1, _BINS + 1) / _BINS, axis=0).T
        bins = [
            np.searchsorted(*pair).astype(np.uint8) for pair in zip(cuts, self.inputs.T)
        ]
        for _ in range(count):
            terms = self.terms()
            node = np.zeros(len(self.labels), np.intp)
            levels = []
            for level in range(depth):
                levels.append(
                    _find_best_splits(
                        _build_histograms(bins, node, 2**level, terms), cuts
                    )
                )
                node = 2 * node + levels[-1].goes_right(self.inputs, node)
            splits = _TreeSplits(*map(np.concatenate, zip(*levels)))
            self.step(splits, rate)
            yield splits


def _build_histograms(
    bins: list[np.ndarray], node: np.ndarray, nodes: int, terms: _GradientStats
) -> np.ndarray:
    """The summed residuals and the summed curvature, each by node, feature and bin."""
    sums = np.empty((2, nodes, len(bins), _BINS))
    first_bin = node * _BINS
    for feature, column in enumerate(bins):
        cell = first_bin + column
        for kind, term in enumerate((terms.residual, terms.curvature)):
            sums[kind, :, feature] = np.bincount(cell, term, nodes * _BINS).reshape(
                nodes, _BINS
            )
    return sums


def _find_best_splits(histograms: np.ndarray, cuts: np.ndarray) -> _TreeSplits:
    """Each node's feature and threshold of the greatest gain."""
    left = histograms.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left
    left_fit, right_fit, whole_fit = (
        side[0] ** 2 / (side[1] + _L2_REGULARIZATION) for side in (left, right, whole)
    )
    allowed = np.minimum(left[1], right[1]) >= _MIN_HESSIAN
    gains = ((left_fit + right_fit - whole_fit) * allowed).reshape(-1, cuts.size)
    best = gains.argmax(axis=1)
    return _TreeSplits(
        best // _BINS, np.where(gains.max(axis=1) > 0, cuts.ravel()[best], np.inf)
    )


def _iter_node_rows(
    tree_no: int, splits: _TreeSplits, values: np.ndarray, sums: np.ndarray
) -> Iterator[dict]:
    """A tree's rows of the node table. A node without a split takes the value of its leftmost leaf."""
    first_id = tree_no * 2 * len(values)
    pending = [(0, 0, 0)]
    while pending:
        node, depth, first_leaf = pending.pop()
        width = len(values) >> depth
        total = _GradientStats(*sums[:, first_leaf : first_leaf + width].sum(axis=1))
        is_split = width > 1 and np.isfinite(splits.threshold[node])
        if is_split:
            pending += [
                (2 * node + 1, depth + 1, first_leaf),
                (2 * node + 2, depth + 1, first_leaf + width // 2),
            ]
        yield {
            "node_id": first_id + node,
            "model": BOOSTED,
            "tree_no": tree_no,
            "node_depth": depth,
            "feature_no": splits.feature[node] if is_split else -1,
            "threshold": splits.threshold[node] if is_split else 0.0,
            "left_id": first_id + 2 * node + 1 if is_split else -1,
            "right_id": first_id + 2 * node + 2 if is_split else -1,
            "leaf_value": 0.0 if is_split else values[first_leaf],
            "cover": total.weight,
            "impurity": total.squares / total.weight
            - (total.residual / total.weight) ** 2,
        }


def fit_sharded_boosting(
    rows: DataFrame, shards: int, trees: int, depth: int, rate: float
) -> DataFrame:
    """The node table of a model boosted on (inputs, label, weight) rows in random partitions of bounded size."""
    fitted, proposed, nodes = [], [], []
    turns = math.ceil(min(trees, _TREES_PER_PASS) / shards)
    # The shards' proposals are interleaved, so each stands for as many steps as there are shards.
    proposal_rate = 1 - (1 - rate) ** shards

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := list(batches):
            for turn, splits in enumerate(
                _Shard(own, fitted, shards).proposals(turns, depth, proposal_rate)
            ):
                yield pa.RecordBatch.from_pylist([{"turn": turn, **splits._asdict()}])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := list(batches):
            shard = _Shard(own, fitted, shards)
            yield pa.record_batch(
                {"sums": [np.ravel([shard.step(splits, rate) for splits in proposed])]}
            )

    while len(fitted) < trees:
        offers = rows.mapInArrow(
            propose, "turn bigint, feature array<bigint>, threshold array<double>"
        ).collect()
        offers = sorted(offers, key=lambda offer: offer.turn)[: trees - len(fitted)]
        proposed = [
            _TreeSplits(np.array(offer.feature), np.array(offer.threshold))
            for offer in offers
        ]
        reports = to_matrix(
            rows.mapInArrow(measure, "sums array<double>").toArrow()["sums"]
        )
        pooled = (
            reports.sum(axis=0).reshape(len(proposed), len(_GradientStats._fields), -1)
            / shards
        )
        for splits, sums in zip(proposed, pooled):
            values = rate * _GradientStats(*sums).newton_step()
            nodes += _iter_node_rows(len(fitted), splits, values, sums)
            fitted.append((splits, values))
    return from_records(rows.sparkSession, nodes, MODEL_NODES)
