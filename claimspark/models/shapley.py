"""Exact per-feature SHAP values for tree models (Lundberg, Erion and Lee, 2018).

The value of a feature subset is the expected output when splits on those features follow the claim and all other
splits weight both children by cover. This game decomposes into one game per leaf, which depends only on which of
the leaf's path conditions a claim satisfies. All outcomes are therefore precomputed in a small lookup table per
leaf and applied to a batch of claims. Boosted models are explained in log odds.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from claimspark.arrays import to_arrays, to_matrix
from claimspark.models.scoring import predict
from claimspark.models.trees import TreeModel, Trees
from claimspark.operators.filters import where_computed

DEFAULT_NUM_REASONS = 3


class _PathCondition(NamedTuple):
    """Bounds on one feature along the path to a leaf, and the fraction of cover that passes that feature's splits."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


def _iter_leaves(trees: Trees) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    """Yield each leaf's contribution to the model output and its path conditions, keyed by feature."""
    weight = 1 if trees.boosted else 1 / len(trees.roots)
    stack = [(root, {}) for root in trees.roots]
    while stack:
        node, path = stack.pop()
        left, right = trees.children[node]
        if left == node:
            yield weight * trees.value[node], path
            continue
        feature = trees.feature[node]
        threshold = trees.threshold[node]
        lower, upper, frac = path.get(feature, _PathCondition())
        frac /= trees.cover[left] + trees.cover[right]
        stack.append(
            (
                left,
                {
                    **path,
                    feature: _PathCondition(
                        lower, min(upper, threshold), frac * trees.cover[left]
                    ),
                },
            )
        )
        stack.append(
            (
                right,
                {
                    **path,
                    feature: _PathCondition(
                        max(lower, threshold), upper, frac * trees.cover[right]
                    ),
                },
            )
        )


def base_value(model: TreeModel) -> float:
    """Return the expected model output when no features are known."""
    return float(
        sum(
            value * math.prod(c.share for c in path.values())
            for value, path in _iter_leaves(model.trees)
        )
    )


def _build_shapley_table(
    cover_fractions: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Shapley values for a leaf of value 1, indexed by feature and bitmask of satisfied conditions.

    A Shapley value is the integral over t from 0 to 1 of a feature's effect when each other feature is known
    with probability t (Owen, 1972). The integrand is a polynomial in t, so the quadrature is exact.
    """
    satisfied = (
        np.arange(2 ** len(cover_fractions)) >> np.arange(len(cover_fractions))[:, None]
    ) & 1
    effect = satisfied - cover_fractions[:, None]
    pass_probabilities = (
        cover_fractions[:, None] + effect * (points[:, None, None] + 1) / 2
    )
    leave_one_out = pass_probabilities.prod(axis=1, keepdims=True) / pass_probabilities
    return effect * (leave_one_out * weights[:, None, None] / 2).sum(axis=0)


def _compute_contributions(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(np.nan_to_num(trees.scale(inputs)).T)
    totals = np.zeros_like(columns)
    quadrature = np.polynomial.legendre.leggauss(
        min(trees.depth, len(columns)) // 2 + 1
    )
    for value, path in _iter_leaves(trees):
        mask = np.zeros(len(inputs), np.uint32)
        for feature, condition in reversed(path.items()):
            mask += mask + (
                (columns[feature] > condition.above)
                & (columns[feature] <= condition.at_most)
            )
        mask = mask.astype(np.intp)
        table = value * _build_shapley_table(
            np.array([condition.share for condition in path.values()]), *quadrature
        )
        for feature, contributions in zip(path, table):
            totals[feature] += contributions.take(mask, mode="wrap")
    return totals.T


def _with_contributions(scorable_claims: DataFrame, model: TreeModel) -> DataFrame:
    broadcast_trees = model.shared

    @arrow_udf("array<double>")
    def shapley_values(inputs: pa.Array) -> pa.Array:
        return to_arrays(
            _compute_contributions(Trees(*broadcast_trees.value), to_matrix(inputs))
        )

    return scorable_claims.withColumn("contributions", shapley_values("inputs"))


def tree_shap(claims: DataFrame, model: TreeModel, key: str = "claim_id") -> DataFrame:
    """Return a row per scorable claim and feature. A claim's contributions plus ``base_value`` sum to its output."""
    explained = _with_contributions(model.space.scorable(claims), model)
    exploded = explained.select(
        key, posexplode_outer("contributions").alias("feature_no", "contribution")
    )
    feature = get(lit(model.space.names), "feature_no").alias("feature")
    return exploded.select(
        key,
        "feature_no",
        feature,
        "contribution",
        lit(base_value(model)).alias("base_value"),
    )


def shap_summary(contributions: DataFrame, ties_by: str = "feature_no") -> DataFrame:
    """Rank the features in ``tree_shap`` output by mean absolute contribution."""
    feature_stats = contributions.groupBy("feature_no", "feature").agg(
        count("*").alias("claims"),
        avg(F.abs("contribution")).alias("mean_abs_contribution"),
    )
    metrics = struct("feature", "claims", "mean_abs_contribution").alias("figures")
    ranking = sort_array(
        collect_list(struct(-col("mean_abs_contribution"), ties_by, metrics))
    )
    return feature_stats.select(posexplode(ranking)).selectExpr(
        "col.figures.*", "pos + 1 AS feature_rank"
    )


def get_flagged_claims(claims: DataFrame, model: TreeModel) -> DataFrame:
    """Return the claims predicted as fraud, with their ``inputs`` and ``fraud_probability``."""
    scored = model.space.with_inputs(predict(claims, model))
    return where_computed(scored, col("prediction") == 1)


def get_top_reasons(
    claims: DataFrame,
    model: TreeModel,
    top_k: int = DEFAULT_NUM_REASONS,
    key: str = "claim_id",
) -> DataFrame:
    """Return the features that raise each flagged claim's fraud probability most, with their input values."""
    explained = _with_contributions(get_flagged_claims(claims, model), model)
    ranking = sort_array(
        transform(
            "contributions", lambda value, idx: struct(-value, idx.alias("place"))
        )
    )
    exploded = explained.select(
        "*",
        posexplode(F.slice(ranking, 1, top_k)["place"]).alias("_rank", "_feature_no"),
    )
    return exploded.select(
        key,
        (col("_rank") + 1).alias("reason_rank"),
        get(lit(model.space.names), "_feature_no").alias("feature"),
        get("inputs", "_feature_no").alias("input_value"),
        get("contributions", "_feature_no").alias("contribution"),
        "fraud_probability",
    )
