"""Metrics for the claims dashboard. All operators expect cleaned claims."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count_distinct,
    desc,
    format_string,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from claimspark.sources.workspace import snapshot_with_metrics

DRILLDOWN_DIMENSIONS = ("region", "insurance_type", "amount_category", "claim_year")

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def claim_kpis(claims: DataFrame) -> DataFrame:
    """Return one row with the claim count, total and mean amount, and distinct region count."""
    return claims.agg(
        F.count("*").alias("claims"),
        F.sum("claim_amount").alias("total_amount"),
        avg("claim_amount").alias("mean_amount"),
        count_distinct("region").alias("regions"),
    )


def _counts(claims: DataFrame, *columns: str) -> DataFrame:
    return (
        claims.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("claims"))
    )


def value_counts(claims: DataFrame, column: str = "amount_category") -> DataFrame:
    """Count claims per non-null value, most frequent first."""
    return _counts(claims, column).orderBy(desc("claims"), column)


def share_by(claims: DataFrame, column: str = "insurance_type") -> DataFrame:
    """Return the claim count for each non-null value and its share of the non-null total."""
    counts = _counts(claims, column)
    return counts.withColumn(
        "share", col("claims") / counts.agg(F.sum("claims")).scalar()
    )


def amount_by_region(claims: DataFrame) -> DataFrame:
    """Return the total claim amount for each non-null region."""
    totals = claims.groupBy("region").agg(F.sum("claim_amount").alias("total_amount"))
    return totals.filter(isnotnull("region"))


def _month_label() -> Column:
    return format_string("%04d-%02d", "claim_year", "claim_month")


def monthly_counts(claims: DataFrame) -> DataFrame:
    """Return the claim count and total amount per month (YYYY-MM), omitting empty months. Supports streaming."""
    monthly_totals = (
        claims.filter(isnotnull("claim_year"))
        .groupBy("claim_year", "claim_month")
        .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("total_amount"))
    )
    return monthly_totals.select(
        _month_label().alias("month_label"), "claims", "total_amount"
    )


def aggregate_panel_groups(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts ``overall`` and by type, region, amount category and month in one pass."""
    grouping_sets = [
        [],
        ["insurance_type"],
        ["region"],
        ["amount_category"],
        ["claim_year", "claim_month"],
    ]
    columns = [name for names in grouping_sets for name in names]
    return claims.groupingSets(grouping_sets, *columns).agg(
        (grouping_id() == 2 ** len(columns) - 1).alias("overall"),
        F.count("*").alias("claims"),
        F.sum("claim_amount").alias("total_amount"),
        avg("claim_amount").alias("mean_amount"),
    )


def compute_panel_metrics(claims: DataFrame) -> DataFrame:
    """Return all dashboard metrics as (panel, item, figure) rows, omitting null items and items without claims."""
    count = col("claims")
    groups, totals = snapshot_with_metrics(
        aggregate_panel_groups(claims),
        regions=F.count("region"),
        typed=F.sum(when(isnotnull("insurance_type"), count)),
    )
    kpis = {name: col(name) for name in ("claims", "total_amount", "mean_amount")}
    kpis["regions"] = lit(totals["regions"])
    metrics = [
        *(("kpi", when(col("overall"), name), value) for name, value in kpis.items()),
        ("type_count", col("insurance_type"), count),
        ("type_share", col("insurance_type"), count / lit(totals["typed"])),
        ("region_amount", col("region"), col("total_amount")),
        ("category_count", col("amount_category"), count),
        ("month_count", when(isnotnull("claim_year"), _month_label()), count),
    ]
    rows = [
        struct(
            lit(panel).alias("panel"),
            item.alias("item"),
            value.cast("double").alias("figure"),
        )
        for panel, item, value in metrics
    ]
    return (
        groups.filter(count > 0).select(inline(array(rows))).filter(isnotnull("item"))
    )


def preview(claims: DataFrame, num_rows: int = 100) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by all columns from left to right, numbered by ``row_no``."""
    sort_order = [asc_nulls_last(name) for name in claims.columns]
    first_rows = claims.orderBy(sort_order).limit(num_rows)
    return first_rows.select(
        row_number().over(Window.orderBy(sort_order)).alias("row_no"), "*"
    )


def drilldown(
    claims: DataFrame, dimensions: tuple[str, ...] = DRILLDOWN_DIMENSIONS
) -> DataFrame:
    """Compute the count, total and mean for every subset of ``dimensions``, identified by ``grouped_by``.

    A cube replicates its input once per subset, so the claims are pre-aggregated at the finest grain.
    """
    aggregated = claims.groupBy(*dimensions).agg(
        F.count("*").alias("rows"), F.sum("claim_amount").alias("amount")
    )
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    cube = aggregated.cube(*dimensions).agg(
        grouping_label.alias("subset"),
        F.sum("rows").alias("claims"),
        F.sum("amount").alias("total_amount"),
    )
    return cube.select(
        when(col("subset") == "", "all").otherwise(col("subset")).alias("grouped_by"),
        *dimensions,
        "claims",
        "total_amount",
        (col("total_amount") / col("claims")).alias("mean_amount"),
    )


def _approx_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_REGISTER_BITS))


def sketch_profile(claims: DataFrame, by: str = "insurance_type") -> DataFrame:
    """Estimate distinct customers and the median and 95th percentile amount per group using fixed-size sketches."""
    groups = claims.filter(isnotnull(by)).groupBy(by)
    estimates = groups.agg(
        F.count("*").alias("claims"),
        _approx_distinct_count("customer_id").alias("customers"),
        percentile_approx("claim_amount", [0.5, 0.95], _QUANTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    quantiles = col("amounts")
    return estimates.withColumns(
        {"median_amount": quantiles[0], "p95_amount": quantiles[1]}
    ).drop("amounts")
