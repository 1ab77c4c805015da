"""Distributed solver for a linear support vector classifier. Row blocks stay on the executors.

Each iteration aggregates a few partial sums per block, whose size depends only on the number of columns. The large
ones are merged on the executors, so the data collected to the driver does not grow with the partition count.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from claimspark.arrays import get_row_slices
from claimspark.sources.workspace import get_checkpoint_dir

# The solver stops once the duality gap shows that the loss is within this relative tolerance of the optimum.
TOLERANCE = 1e-6

_MAX_ITERATIONS = 500
_CHECKPOINT_INTERVAL = 64
_WORKING_CELLS = 2**17
_MAX_PLATT_ITERATIONS = 50
_RIDGE_EPSILON = 1e-8


def _weighted_gram(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    chunks = (
        rows[idx] * np.sqrt(weights[idx, None])
        for idx in get_row_slices(*rows.shape, _WORKING_CELLS)
    )
    return sum(chunk.T @ chunk for chunk in chunks)


def _add_tuples(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right))


class _NewtonStep(NamedTuple):
    """A coefficient update ``move`` with its complementarity ``target``, ``predictor`` and predictor step ``share``."""

    predictor: np.ndarray
    share: float
    target: float
    move: np.ndarray


class _RowBlock:
    """Solver state for a block. Each row has two slacks (margin surplus and violation), each with a dual multiplier."""

    def __init__(self, state: tuple):
        self.signed, self.prices, self.slacks, self.multipliers = state
        self.stiffness = 1 / (self.slacks / self.multipliers).sum(axis=0)

    def _pull(self, residual: np.ndarray) -> np.ndarray:
        return (self.stiffness * (residual[0] - residual[1])) @ self.signed

    def _follow(
        self, coef_delta: np.ndarray, target: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slack and multiplier updates that bring their products to ``target``, to first order."""
        residual = target / self.multipliers - self.slacks
        dual_delta = np.outer(
            [1, -1],
            self.stiffness * (residual[0] - residual[1] - self.signed @ coef_delta),
        )
        return residual - self.slacks * dual_delta / self.multipliers, dual_delta

    def _corrected(self, step: _NewtonStep) -> tuple[np.ndarray, np.ndarray]:
        slack_delta, dual_delta = self._follow(step.predictor, 0.0)
        return self._follow(
            step.move, step.target - step.share * slack_delta * dual_delta
        )

    def _room(self, slack_delta: np.ndarray, dual_delta: np.ndarray) -> float:
        return 1 / max(
            1.0,
            (-slack_delta / self.slacks).max(),
            (-dual_delta / self.multipliers).max(),
        )

    def equations(self) -> tuple:
        """Return this block's part of the slack count, duality gap, hinge loss and both sides of the Newton system."""
        gap = (self.slacks * self.multipliers).sum()
        gram = _weighted_gram(self.signed, self.stiffness)
        rhs = self.multipliers[0] @ self.signed - self._pull(self.slacks)
        return self.slacks.size, gap, self.prices @ self.slacks[1], gram, rhs

    def foresee(self, predictor: np.ndarray) -> tuple[float, tuple]:
        """Return the predictor's maximum step size, its linear and quadratic gap terms, and two corrector RHS terms."""
        slack_delta, dual_delta = self._follow(predictor, 0.0)
        linear = self.slacks * dual_delta + self.multipliers * slack_delta
        quadratic = slack_delta * dual_delta
        rhs_terms = self._pull(1 / self.multipliers), self._pull(
            quadratic / self.multipliers
        )
        return self._room(slack_delta, dual_delta), (
            linear.sum(),
            quadratic.sum(),
            *rhs_terms,
        )

    def room(self, step: _NewtonStep) -> float:
        """Return the largest step size, at most 1, that keeps all slacks and multipliers non-negative."""
        return self._room(*self._corrected(step))

    def after(self, step: _NewtonStep, share: float) -> tuple:
        slack_delta, dual_delta = self._corrected(step)
        return (
            self.signed,
            self.prices,
            self.slacks + share * slack_delta,
            self.multipliers + share * dual_delta,
        )


def _init_block_state(block: tuple) -> list[tuple]:
    rows, labels, costs = block
    signed_rows = np.column_stack([rows, np.ones(len(rows))])
    signed_rows *= 2 * labels[:, None] - 1
    slacks = np.outer([1.0, 2.0], np.ones(len(rows)))
    multipliers = np.outer([0.5, 0.5], costs)
    row_slices = get_row_slices(*signed_rows.shape, _WORKING_CELLS)
    return [
        (signed_rows[idx], costs[idx], slacks[:, idx], multipliers[:, idx])
        for idx in row_slices
    ]


def _aggregate_equations(state: RDD) -> tuple:
    """Sum ``equations`` over all blocks. One task merges the partitions and sends the Gram matrix's upper triangle."""

    def sum_partition(block_sums: Iterator[tuple]) -> Iterator[tuple]:
        if first := next(block_sums, None):
            yield reduce(_add_tuples, block_sums, first)

    def pack_gram(sums: tuple) -> tuple:
        *totals, gram, rhs = sums
        return *totals, gram[np.triu_indices(len(rhs))], rhs

    partial_sums = (
        state.map(lambda block: _RowBlock(block).equations())
        .mapPartitions(sum_partition)
        .map(pack_gram)
    )
    partial_sums.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if partial_sums.getNumPartitions() > 1:
            # Materialize in parallel first, or coalesce(1) would compute every partition in a single task.
            partial_sums.count()
        *totals, upper_triangle, rhs = partial_sums.coalesce(1).reduce(_add_tuples)
    finally:
        partial_sums.unpersist()
    gram, (rows, columns) = np.empty((len(rhs), len(rhs))), np.triu_indices(len(rhs))
    gram[rows, columns] = gram[columns, rows] = upper_triangle
    return *totals, gram, rhs


def fit_linear_svm(blocks: RDD) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept minimizing half the squared L2 norm plus the cost-weighted hinge loss.

    Each block holds a feature matrix, labels and per-row costs. Uses Mehrotra's predictor-corrector method, reduced
    to one equation per column (Ferris and Munson, 2002).
    """
    get_checkpoint_dir(SparkSession.active())
    states = [blocks.flatMap(_init_block_state).persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        num_cols = states[0].map(lambda block: block[0].shape[1]).max()
        penalties, coefs, infeasibility = (
            np.append(np.ones(num_cols - 1), _RIDGE_EPSILON),
            np.zeros(num_cols),
            1.0,
        )
        for iteration in range(1, _MAX_ITERATIONS + 1):
            state = states[-1]
            if iteration % _CHECKPOINT_INTERVAL == 0:
                state.checkpoint()
            num_slacks, gap, hinge_loss, gram, rhs = _aggregate_equations(state)
            if len(states) > 1:
                states.pop(0).unpersist()
            if (
                gap <= TOLERANCE * (1 + coefs**2 @ penalties / 2 + hinge_loss)
                and infeasibility <= TOLERANCE
            ):
                return coefs[:-1], float(coefs[-1])
            solve, rhs = (
                partial(np.linalg.solve, np.diag(penalties) + gram),
                rhs - penalties * coefs,
            )
            predictor = solve(rhs)
            stats = state.map(_RowBlock).map(
                partial(_RowBlock.foresee, predictor=predictor)
            )
            step_size, sums = stats.reduce(
                lambda left, right: (
                    min(left[0], right[0]),
                    _add_tuples(left[1], right[1]),
                )
            )
            linear, quadratic, centering, correction = sums
            target = (
                ((gap + step_size * linear + step_size**2 * quadratic) / gap) ** 3
                * gap
                / num_slacks
            )
            step = _NewtonStep(
                predictor,
                step_size,
                target,
                solve(rhs + target * centering - step_size * correction),
            )
            step_size = (
                0.99
                * state.map(_RowBlock).map(partial(_RowBlock.room, step=step)).min()
            )
            next_state = state.map(_RowBlock).map(
                partial(_RowBlock.after, step=step, share=step_size)
            )
            states.append(next_state.persist(StorageLevel.MEMORY_AND_DISK))
            coefs = coefs + step_size * step.move
            # The starting point is dual infeasible; each step shrinks the residual in proportion to its step size.
            infeasibility *= 1 - step_size
        raise ArithmeticError("The classifier did not converge; are all inputs finite?")
    finally:
        for state in states:
            state.unpersist()


def _build_platt_equations(
    block: tuple, curve: np.ndarray, targets: np.ndarray
) -> tuple:
    margins, labels = block
    design = np.column_stack([margins, np.ones(len(margins))])
    probabilities = (1 + np.tanh(design @ curve / 2)) / 2
    return (
        _weighted_gram(design, probabilities * (1 - probabilities)),
        (targets[labels] - probabilities) @ design,
    )


def fit_platt_scaling(blocks: RDD) -> tuple[float, float]:
    """Return the slope and intercept mapping margins to log odds, or the identity if no increasing sigmoid fits.

    Each block holds margins and their labels.
    """
    num_legit, num_fraud = blocks.map(
        lambda block: np.bincount(block[1], minlength=2)
    ).fold(np.zeros(2), np.add)
    if not (num_legit and num_fraud):
        return 1.0, 0.0
    targets = np.array([1 / (num_legit + 2), (num_fraud + 1) / (num_fraud + 2)])
    coefs = np.zeros(2)
    for _ in range(_MAX_PLATT_ITERATIONS):
        hessian, rhs = blocks.map(
            partial(_build_platt_equations, curve=coefs, targets=targets)
        ).reduce(_add_tuples)
        coef_delta = np.linalg.solve(hessian + np.eye(2), rhs)
        coefs = coefs + coef_delta
        if np.abs(coef_delta).max() <= TOLERANCE:
            break
    return tuple(coefs.tolist()) if coefs[0] > 0 else (1.0, 0.0)
