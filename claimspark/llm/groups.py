"""Skew-tolerant operations on duplicate groups, any one of which may contain much of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from claimspark.operators.joins import block_count, salt_from_key
from claimspark.sources.workspace import snapshot

COPIES_PER_STEP = 1024


def replicate_rows(df: DataFrame, most: float) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, adding a zero-based ``copy_no``.

    ``most`` is the approximate maximum count. If it is large, high-count rows are first split into chunks and
    repartitioned, so that no single task has to write all copies of a row.
    """
    chunks = df.filter("copies > 0").withColumn("_first", lit(0).cast("long"))
    last_copy_no = col("copies") - 1
    if most > COPIES_PER_STEP:
        needs_split = col("copies") > COPIES_PER_STEP
        split_rows = chunks.filter(needs_split).withColumn(
            "_first", explode(sequence("_first", last_copy_no, lit(COPIES_PER_STEP)))
        )
        chunks = chunks.filter(~needs_split).unionByName(
            split_rows.repartition(block_count(df.sparkSession))
        )
        last_copy_no = least(last_copy_no, col("_first") + COPIES_PER_STEP - 1)
    return chunks.withColumn("copy_no", explode(sequence("_first", last_copy_no))).drop(
        "_first"
    )


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` for each non-null ``key_col`` as ``output_col``.

    A window function would send a whole group to one task. Instead, rows are salted by value, and the minimum is
    replicated only to the salts that occur in its group.
    """
    minima = df.groupBy(key_col).agg(
        F.min(value_col).alias(output_col),
        collect_set(salt_from_key(value_col)).alias("_salts"),
    )
    salted_minima = minima.select(key_col, output_col, explode("_salts").alias("_salt"))
    return (
        df.withColumn("_salt", salt_from_key(value_col))
        .join(salted_minima, [key_col, "_salt"])
        .drop("_salt")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = with_group_minimum(
        _symmetrize_edges(edges), "node", "other", "lowest"
    ).filter("other > node")
    return neighbours.select(
        col("other").alias("node"), least("node", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    neighbours = with_group_minimum(edges, "node", "root", "lowest")
    new_edges = neighbours.select(
        explode(array("node", "root")).alias("moved"), "lowest"
    ).toDF("node", "root")
    return new_edges.filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return nodes.filter("degree > 1 AND lowest < node").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component. Roots get no row of their own.

    ``input_edges`` has two columns of the same type. Uses the alternating large-star and small-star algorithm (Kiveris
    et al., 2014), which shortens paths geometrically. Each iteration is materialized to the shared directory.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = snapshot(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = snapshot(_small_star(_large_star(edges)))
    return edges
