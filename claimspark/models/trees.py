"""Random forests and boosted trees represented as DataFrames with one row per node.

This lets a model be pruned with a filter, measured with an aggregation and stored as Parquet. For scoring, the
nodes are broadcast as flat arrays, and each task traverses the trees level by level for whole batches of claims.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, greatest, lit

from claimspark.arrays import apply_to_complete_arrays, get_row_slices
from claimspark.functions.numbers import to_half_precision
from claimspark.models.features import FeatureSpace
from claimspark.operators.fetching import fetch_if_small

# A model with this name sums its leaf values as log odds. All others average them as probabilities.
BOOSTED = "boosted"
REDUCED_TREE_FRACTION = 0.5

# Model size is bounded by hyperparameters, not data volume: 200 trees of depth 12 have under 1.7 million nodes.
MAX_NODES = 4_000_000

# Small enough for a traversal's working arrays to fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 2_000
_TRAVERSAL_BATCH_CELLS = 12_000


class Trees(NamedTuple):
    """A model's nodes as flat arrays. Each leaf is its own child, so extra traversal steps stay on the leaf."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int
    boosted: bool
    centers: np.ndarray
    spreads: np.ndarray

    def scale(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self.centers) / self.spreads

    def running_sums(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every row's cumulative sum of leaf values after each tree."""
        scaled = self.scale(inputs).ravel()
        row_offsets = np.arange(len(inputs)) * len(self.centers)
        total = np.zeros(len(inputs))
        for tree_slice in get_row_slices(
            len(self.roots), len(inputs), _TRAVERSAL_BATCH_CELLS
        ):
            node = self.roots[tree_slice, None]
            # All indices are in range; mode="wrap" is only used to skip NumPy's slow bounds check.
            for _ in range(self.depth):
                values = scaled.take(
                    row_offsets + self.feature.take(node, mode="wrap"), mode="wrap"
                )
                node = self.children.take(
                    2 * node + (values > self.threshold.take(node, mode="wrap")),
                    mode="wrap",
                )
            for leaf_values in self.value[node]:
                total = total + leaf_values
                yield total

    def link(self, leaf_sum: np.ndarray, trees: int) -> np.ndarray:
        """Convert the sum of leaf values over the given number of trees to a fraud probability."""
        return 1 / (1 + np.exp(-leaf_sum)) if self.boosted else leaf_sum / trees

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the full ensemble's fraud probability for each row of unscaled inputs."""
        leaf_sum = np.empty(len(inputs))
        for row_slice in get_row_slices(len(inputs), 1, _TRAVERSAL_BATCH_ROWS):
            *_, leaf_sum[row_slice] = self.running_sums(inputs[row_slice])
        return self.link(leaf_sum, len(self.roots))


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble with its encoder and scaler. Thresholds are in scaled units; values <= threshold go left."""

    name: str
    space: FeatureSpace
    nodes: DataFrame

    @cached_property
    def trees(self) -> Trees:
        """The nodes collected into arrays. Raises ``ValueError`` if there are more than ``MAX_NODES``."""
        nodes = fetch_if_small(self.nodes.drop("model", "impurity"), MAX_NODES)
        if nodes is None:
            raise ValueError(f"Model {self.name} has more than {MAX_NODES} nodes")
        nodes = nodes.sort_by(
            [
                ("tree_no", "ascending"),
                ("node_depth", "ascending"),
                ("node_id", "ascending"),
            ]
        )
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        is_leaf = columns["feature_no"] < 0
        node_indices = np.arange(nodes.num_rows)
        children = [
            np.where(
                is_leaf,
                node_indices,
                pc.index_in(nodes[child_column], nodes["node_id"])
                .fill_null(0)
                .to_numpy(),
            )
            for child_column in ("left_id", "right_id")
        ]
        return Trees(
            node_indices[columns["node_depth"] == 0],
            np.maximum(columns["feature_no"], 0).astype(np.intp),
            columns["threshold"],
            np.column_stack(children),
            columns["leaf_value"],
            columns["cover"],
            int(columns["node_depth"].max()),
            self.name == BOOSTED,
            *self.space.scaler,
        )

    @cached_property
    def shared(self) -> Broadcast:
        """A broadcast variable holding the fields of ``trees``."""
        return self.nodes.sparkSession.sparkContext.broadcast(tuple(self.trees))

    def predict(self, inputs: Column) -> tuple[Column, Column]:
        """Return the fraud probability and 0/1 prediction for unscaled inputs. Exactly 0.5 predicts non-fraud."""
        broadcast_trees = self.shared

        @arrow_udf("double")
        def fraud_probability(rows: pa.Array) -> pa.Array:
            return apply_to_complete_arrays(
                rows, Trees(*broadcast_trees.value).probability
            )

        probability = fraud_probability(inputs)
        return probability, (probability > 0.5).cast("int")

    def reduced(self, share: float = REDUCED_TREE_FRACTION) -> "TreeModel":
        """Return a model with the first ``share`` of the trees. Forest thresholds are quantized to half precision."""
        num_trees = self.nodes.agg(
            greatest(floor((F.max("tree_no") + 1) * share), lit(1))
        ).scalar()
        nodes = self.nodes.filter(col("tree_no") < num_trees)
        if self.name != BOOSTED:
            nodes = nodes.withColumn("threshold", to_half_precision(col("threshold")))
        return replace(self, nodes=nodes)
