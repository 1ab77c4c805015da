"""LIME: local linear explanations of a model's prediction for a claim (Ribeiro, Singh and Guestrin, 2016).

Each feature of a synthetic neighbour is sampled from a random claim, independently of the claim being explained,
so a single fixed-size set of neighbours is sampled and scored once. Only the sample weights and the regression
vary by claim, and they depend only on the quartile bins of the claim's features.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from claimspark.arrays import to_arrays, to_matrix
from claimspark.concurrency import run_concurrently
from claimspark.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from claimspark.models.trees import TreeModel
from claimspark.operators.ordering import exact_quantiles, with_position
from claimspark.sources.workspace import snapshot

DEFAULT_NEIGHBOURS = 5_000
MAX_NEIGHBOURS = 100_000
DEFAULT_TOP_FEATURES = 10
QUARTILES = (0.25, 0.5, 0.75)
RIDGE_PENALTY = 1.0
# Multiplied by the square root of the number of features to get the kernel width.
KERNEL_WIDTH = 0.75


def _compute_quartile_edges(background: DataFrame) -> np.ndarray:
    values = background.select(posexplode("inputs").alias("feature_no", "value"))
    quartiles = exact_quantiles(values, "value", QUARTILES, ["feature_no"]).toArrow()
    return to_matrix(quartiles.sort_by("feature_no")["quantiles"])


def _sample_neighbours(
    background: DataFrame, key: str, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Build the neighbour matrix by sampling each feature value from the background claims with replacement."""
    num_neighbours, num_features = shape
    source_position = RandomColumnGenerator("id", seed).integer(
        "neighbour", 0, max(background.count(), 1) - 1
    )
    cells = background.sparkSession.range(num_neighbours * num_features).withColumn(
        "position", source_position
    )
    sampled = with_position(background, key).join(broadcast(cells), "position")
    values = sampled.select(
        "id", get("inputs", (col("id") % num_features).cast("int")).alias("value")
    ).toArrow()
    return values.sort_by("id")["value"].to_numpy().reshape(-1, num_features)


def _discretize(inputs: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    return (inputs[:, :, None] > bin_edges).sum(axis=2, dtype=np.int8)


def _fit_local_ridge(
    claim_bins: np.ndarray, neighbour_bins: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    """Fit a weighted ridge regression of the outputs on whether each neighbour's bins match the claim's."""
    num_features = len(claim_bins)
    bin_matches = neighbour_bins == claim_bins[:, None]
    kernel = np.exp(
        (np.arange(num_features + 1) - num_features)
        / (2 * KERNEL_WIDTH**2 * num_features)
    )
    weights = kernel[bin_matches.sum(axis=0, dtype=np.int16)]
    indicators = bin_matches.astype(np.float64)
    weighted = indicators * weights
    # Centering on the weighted means fits the intercept without penalizing it.
    totals = weighted.sum(axis=1)
    means = totals / weights.sum()
    gram = (
        weighted @ indicators.T
        - np.outer(totals, means)
        + RIDGE_PENALTY * np.eye(num_features)
    )
    return np.linalg.solve(gram, weighted @ outputs - means * (weights @ outputs))


def lime_explain(
    claims: DataFrame,
    background: DataFrame,
    model: TreeModel,
    key: str = "claim_id",
    num_neighbours: int = DEFAULT_NEIGHBOURS,
    top_k: int = DEFAULT_TOP_FEATURES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``top_k`` features by absolute ``weight`` in each scorable claim's local model.

    Quartiles and neighbours come from ``background``, which must contain at least one scorable claim.
    """
    if num_neighbours > MAX_NEIGHBOURS:
        raise ValueError(
            f"Neighbours are broadcast, so there may be at most {MAX_NEIGHBOURS}"
        )
    spark, space = claims.sparkSession, model.space
    reference = snapshot(space.scorable(background).select(key, "inputs"))
    shape = (num_neighbours, len(space.features))
    bin_edges, neighbours = run_concurrently(
        spark,
        lambda: _compute_quartile_edges(reference),
        lambda: _sample_neighbours(reference, key, shape, seed),
    )
    broadcast_data = spark.sparkContext.broadcast(
        (bin_edges, neighbours, model.trees.probability(neighbours))
    )

    @arrow_udf("array<double>")
    def fit_local_weights(rows: pa.Array) -> pa.Array:
        bin_edges, neighbours, outputs = broadcast_data.value
        neighbour_bins = np.ascontiguousarray(_discretize(neighbours, bin_edges).T)
        unique_bins, inverse = np.unique(
            _discretize(to_matrix(rows), bin_edges), axis=0, return_inverse=True
        )
        return to_arrays(
            np.array(
                [
                    _fit_local_ridge(bins, neighbour_bins, outputs)
                    for bins in unique_bins
                ]
            )[inverse]
        )

    terms = transform(
        "_weights",
        lambda weight, index: struct(
            -F.abs(weight), index.alias("place"), weight.alias("weight")
        ),
    )
    with_weights = space.scorable(claims).withColumn(
        "_weights", fit_local_weights("inputs")
    )
    return with_weights.select(
        key, posexplode(F.slice(sort_array(terms), 1, top_k))
    ).select(
        key,
        (col("pos") + 1).alias("feature_rank"),
        get(lit(space.names), "col.place").alias("feature"),
        "col.weight",
    )
