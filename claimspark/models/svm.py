"""A support vector classifier with an RBF kernel.

An exact kernel compares all pairs of rows. The Nystroem method (Williams and Seeger, 2001) compares each row with a
fixed number of landmarks instead, giving a linear problem that an interior-point method solves to optimality.
Platt scaling (Platt, 1999), fitted on a holdout set, converts margins to probabilities.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, explode, lit, var_pop, xxhash64

from claimspark.arrays import apply_to_complete_arrays, get_row_slices, to_matrix
from claimspark.concurrency import map_concurrently
from claimspark.functions.draws import DEFAULT_SEED
from claimspark.functions.numbers import sigmoid
from claimspark.models.features import FeatureSpace
from claimspark.models.margins import fit_platt_scaling, fit_linear_svm
from claimspark.models.training_set import TrainingSet
from claimspark.operators.labels import compute_balanced_weights

_MAX_CHUNK_CELLS = 16_000
# Eigenvalues below this threshold, such as those caused by duplicate landmarks, are rounding noise.
_MIN_EIGENVALUE = 1e-8
_HOLDOUT_DIVISOR = 5


def _rbf_kernel(scaled: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    # Avoid BLAS: its rounding can depend on a row's position in the batch, and identical claims must score the same.
    products = np.einsum("ri,il->rl", scaled, np.ascontiguousarray(landmarks.T))
    return np.exp(
        gamma
        * (
            2 * products
            - np.square(scaled).sum(axis=1)[:, None]
            - np.square(landmarks).sum(axis=1)
        )
    )


def _weighted_kernel_sum(
    scaled: np.ndarray, landmarks: np.ndarray, gamma: float, weights: np.ndarray
) -> np.ndarray:
    sums = np.empty((len(scaled), *weights.shape[1:]))
    for row_slice in get_row_slices(len(scaled), len(landmarks), _MAX_CHUNK_CELLS):
        sums[row_slice] = _rbf_kernel(scaled[row_slice], landmarks, gamma) @ weights
    return sums


@dataclass(frozen=True)
class KernelModel:
    """A fitted classifier with its encoder and scaler. ``slope`` and ``offset`` map margins to log odds."""

    name: str
    space: FeatureSpace
    landmarks: np.ndarray
    weights: np.ndarray
    gamma: float
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, inputs: Column) -> Column:
        """Return the signed distance from the decision boundary. Positive values indicate fraud."""
        centers, scales = self.space.scaler
        landmarks = self.landmarks
        weights = self.weights
        gamma = self.gamma

        def compute_kernel_sums(rows: np.ndarray) -> np.ndarray:
            chunks = (
                (rows[s] - centers) / scales
                for s in get_row_slices(len(rows), len(weights), _MAX_CHUNK_CELLS)
            )
            return np.concatenate(
                [
                    (_rbf_kernel(chunk, landmarks, gamma) * weights).sum(axis=1)
                    for chunk in chunks
                ]
            )

        @arrow_udf("double")
        def kernel_margin(rows: pa.Array) -> pa.Array:
            return apply_to_complete_arrays(rows, compute_kernel_sums)

        return kernel_margin(inputs) + self.intercept

    def predict(self, inputs: Column) -> tuple[Column, Column]:
        """Return the fraud probability and the 0/1 prediction, which is based on the margin, not the probability."""
        margin = self.margin(inputs)
        return sigmoid(self.slope * margin + self.offset), (margin > 0).cast("int")

    def reduced(self) -> "KernelModel":
        """Return the model unchanged, since kernel models have no reduced variant."""
        return self


@dataclass(frozen=True)
class KernelSvm:
    """A kernel SVM learner with balanced class weights. ``penalty`` is C, the cost of a margin violation."""

    name: str = "svm"
    penalty: float = 10.0
    landmarks: int = 256
    seed: int = DEFAULT_SEED

    def fit(self, train: TrainingSet) -> KernelModel:
        """Fit with gamma = 1 / (number of features x variance of all scaled training values).

        The SVM is fitted twice: on all rows for the final model, and with a 20% holdout whose margins are used for
        Platt scaling. Only the landmarks and per-block aggregates are collected to the driver.
        """
        seed = self.seed
        sampled = train.rows.orderBy(
            xxhash64(lit("landmark"), lit(seed), "key"), "key"
        ).limit(self.landmarks)
        landmarks = to_matrix(sampled.toArrow()["inputs"])
        variance = (
            train.rows.select(explode("inputs").alias("value"))
            .agg(var_pop("value"))
            .first()[0]
        )
        gamma = 1 / (landmarks.shape[1] * (variance or 1))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        above_tolerance = eigenvalues > _MIN_EIGENVALUE
        basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        class_costs = self.penalty * np.array(
            compute_balanced_weights(train.class_sizes)
        )

        def select_split(indexed_block: tuple, held_out: bool) -> tuple:
            block_id, (inputs, labels) = indexed_block
            permutation = np.random.default_rng([seed, block_id]).permutation(
                len(labels)
            )
            mask = (permutation < len(labels) // _HOLDOUT_DIVISOR) == held_out
            return inputs[mask], labels[mask]

        def apply_feature_map(block: tuple) -> tuple:
            inputs, labels = block
            return (
                _weighted_kernel_sum(inputs, landmarks, gamma, basis),
                labels,
                class_costs[labels],
            )

        def fit_weights(blocks: RDD) -> np.ndarray:
            coefficients, intercept = fit_linear_svm(blocks.map(apply_feature_map))
            return np.append(basis @ coefficients, intercept)

        def compute_holdout_margins(block: tuple) -> tuple:
            inputs, labels = block
            return (
                _weighted_kernel_sum(inputs, landmarks, gamma, split_coef[:-1])
                + split_coef[-1],
                labels,
            )

        train_split, holdout_split = (
            train.blocks.map(partial(select_split, held_out=flag))
            for flag in (False, True)
        )
        coef, split_coef = map_concurrently(
            train.rows.sparkSession, fit_weights, [train.blocks.values(), train_split]
        )
        platt_params = fit_platt_scaling(holdout_split.map(compute_holdout_margins))
        return KernelModel(
            self.name,
            train.space,
            landmarks,
            coef[:-1],
            gamma,
            float(coef[-1]),
            *platt_params,
        )
