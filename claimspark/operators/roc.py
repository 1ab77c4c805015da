"""Area under the ROC curve: the fraction of fraud-legit pairs that are concordant (the fraud scores higher).

Ties count as half. Pairs are never materialized; each fraud contributes a running count of lower-scored legit rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from claimspark.functions.numbers import is_number
from claimspark.operators.joins import lookup_join
from claimspark.operators.ordering import BLOCK, RangeBlocks, exclusive_running_sum
from claimspark.schemas import LABEL
from claimspark.sources.workspace import snapshot

_PROBABILITY_COLUMN = "fraud_probability"


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(isnotnull(LABEL) & is_number(_PROBABILITY_COLUMN))


def _tied_counts() -> list[Column]:
    """Return aggregates for rows with tied scores: fraud count, legit count and concordant pairs (half per tie)."""
    fraud_count, legit_count = (count_if(col(LABEL) == label) for label in (1, 0))
    return [
        fraud_count.alias("frauds"),
        legit_count.alias("legits"),
        (0.5 * fraud_count * legit_count).alias("_won"),
    ]


def _merge_ranges(
    ranges: DataFrame, by: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive probability ranges. Each fraud is also concordant with every legit row in a lower range."""
    cumulative = ranges.withColumn(
        "_lower", exclusive_running_sum("legits", by, order_by).cast("double")
    )
    return cumulative.groupBy(*by).agg(
        F.sum("frauds").alias("frauds"),
        F.sum("legits").alias("legits"),
        F.sum(col("_won") + col("frauds") * col("_lower")).alias("_won"),
        *extra_aggs,
    )


def _pair_fraction(column: str) -> Column:
    return try_divide(column, col("frauds").cast("double") * col("legits"))


def _compute_auc(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.select(
        *by, "frauds", "legits", _pair_fraction("_won").alias("roc_auc")
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute ``frauds``, ``legits`` and the exact ``roc_auc`` per group. The AUC is null if a class is absent."""
    valid_df = _filter_valid_scores(scored)
    ties = valid_df.groupBy(*by, _PROBABILITY_COLUMN).agg(*_tied_counts())
    blocks = _merge_ranges(
        RangeBlocks.fit(valid_df, col(_PROBABILITY_COLUMN)).assign(ties),
        [*by, BLOCK],
        _PROBABILITY_COLUMN,
    )
    return _compute_auc(_merge_ranges(blocks, by, BLOCK), by)


def roc_auc_approx(
    scored: DataFrame,
    by: Sequence[str] = ("model",),
    tolerance: float = 0.004,
    num_bins: int = 2**16,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, usually in one pass with a shuffle of bounded size.

    Probabilities in the same bin count as tied. This only affects pairs in bins with multiple distinct values,
    so the error bound is known. The rare groups whose bound exceeds ``tolerance`` are recomputed exactly.
    """
    valid_df = _filter_valid_scores(scored)
    is_mixed = (F.min(_PROBABILITY_COLUMN) < F.max(_PROBABILITY_COLUMN)).alias("_mixed")
    binned = valid_df.groupBy(
        *by, floor(col(_PROBABILITY_COLUMN) * num_bins).alias("_bin")
    ).agg(*_tied_counts(), is_mixed)
    max_pair_error = F.sum(when(col("_mixed"), col("_won"))).alias("_doubtful")
    totals = snapshot(_merge_ranges(binned, by, "_bin", max_pair_error))

    exceeds_tolerance = coalesce(_pair_fraction("_doubtful") > tolerance, lit(False))
    estimates = _compute_auc(totals.filter(~exceeds_tolerance), by)
    fallback_groups = totals.filter(exceeds_tolerance).select(*by)
    return (
        estimates
        if fallback_groups.isEmpty()
        else estimates.unionByName(
            roc_auc(lookup_join(valid_df, fallback_groups, by), by)
        )
    )
