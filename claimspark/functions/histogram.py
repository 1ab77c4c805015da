"""Fixed-bucket histograms for estimating quantiles from a few counters per group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count_if, lit, when


def cumulative_counts(column: str, bounds: Sequence[float]) -> Column:
    """Aggregate into an array of counts at or below each bound, followed by the total excluding null and NaN."""
    value = col(column)
    return array([count_if(value <= bound) for bound in (*bounds, float("inf"))])


def histogram_quantile(
    counts: Column, bounds: Sequence[float], quantile: float
) -> Column:
    """Estimate a quantile from ``cumulative_counts`` by linear interpolation within each bucket.

    The first bucket starts at 0, and estimates are capped at the last bound. Returns null for an empty histogram.
    """
    rank = quantile * counts[len(bounds)]
    estimate = when(rank == 0, None)
    lower, prev_count = 0, lit(0)
    for bucket, upper in enumerate(bounds):
        count = counts[bucket]
        estimate = estimate.when(
            count >= rank,
            lower + (upper - lower) * (rank - prev_count) / (count - prev_count),
        )
        lower, prev_count = upper, count
    return estimate.otherwise(float(lower))
