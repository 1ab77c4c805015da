"""Distribution drift per period, measured against a baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from claimspark.operators.joins import lookup_join
from claimspark.operators.ordering import BLOCK, RangeBlocks, exclusive_running_sum
from claimspark.sources.workspace import snapshot


def _baseline_sum(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(when(isnull("period"), col(column))).over(window), lit(0))


def _summarize_blocks(with_blocks: DataFrame) -> DataFrame:
    """Return baseline and observed totals, and row counts in preceding blocks, per measure, period and block."""
    block_stats = with_blocks.groupBy("measure_no", "period", BLOCK).agg(
        F.sum("ties").alias("size"), F.sum(col("ties") * col("value")).alias("total")
    )
    measure_window = Window.partitionBy("measure_no")
    period_window = Window.partitionBy("measure_no", "period")
    preceding_window = measure_window.orderBy(BLOCK).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return block_stats.select(
        "measure_no",
        "period",
        BLOCK,
        _baseline_sum("size", measure_window).alias("baseline_rows"),
        _baseline_sum("total", measure_window).alias("baseline_total"),
        _baseline_sum("size", preceding_window).alias("baseline_before"),
        F.sum("size").over(period_window).alias("rows"),
        F.sum("total").over(period_window).alias("total"),
        exclusive_running_sum("size", ["measure_no", "period"], BLOCK).alias("before"),
    ).filter("period IS NOT NULL AND baseline_rows > 0")


def drift_by_period(baseline: DataFrame, observed: DataFrame) -> DataFrame:
    """Compare each ``period`` of ``observed`` with ``baseline`` for each element of the ``measures`` array.

    Returns ``period``, ``measure_no``, ``baseline_rows``, ``rows``, ``baseline_mean``, ``mean`` and ``ks_distance``:
    the exact Kolmogorov-Smirnov distance, the largest gap between the two empirical CDFs. That gap occurs at or just
    below one of the period's values, so the baseline is sorted once rather than once per period. Cumulative counts
    are computed in range blocks, which distributes even a single measure across all tasks.

    Measures must be finite and periods non-null. Returns no rows if the baseline is empty.
    """
    combined = observed.select("period", "measures").unionByName(
        baseline.select("measures"), allowMissingColumns=True
    )
    values = combined.select(
        "period", posexplode_outer("measures").alias("measure_no", "value")
    )
    counts = snapshot(
        values.groupBy("measure_no", "value", "period").agg(count("*").alias("ties"))
    )
    with_blocks = RangeBlocks.fit(counts, col("value")).assign(counts)

    cumulative_window = Window.partitionBy("measure_no", BLOCK).orderBy("value")
    cumulative_counts = with_blocks.repartition("measure_no", BLOCK).withColumns(
        {
            "baseline_up_to": _baseline_sum("ties", cumulative_window),
            "baseline_ties": _baseline_sum(
                "ties", Window.partitionBy("measure_no", BLOCK, "value")
            ),
            "below": exclusive_running_sum(
                "ties", ["measure_no", BLOCK, "period"], "value"
            ),
        }
    )
    cdf_gap_at = "(before + below + ties) / rows - (baseline_before + baseline_up_to) / baseline_rows"
    cdf_gap_below = "(before + below) / rows - (baseline_before + baseline_up_to - baseline_ties) / baseline_rows"
    joined = lookup_join(
        cumulative_counts,
        _summarize_blocks(with_blocks),
        ["measure_no", "period", BLOCK],
    )
    return joined.groupBy("period", "measure_no", "baseline_rows", "rows").agg(
        F.max(col("baseline_total") / col("baseline_rows")).alias("baseline_mean"),
        F.max(col("total") / col("rows")).alias("mean"),
        F.max(expr(f"greatest(abs({cdf_gap_at}), abs({cdf_gap_below}))")).alias(
            "ks_distance"
        ),
    )
