"""Feature importance computed from the node table alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, rint, row_number

from claimspark.functions.numbers import safe_divide
from claimspark.models.features import FeatureSpace


def impurity_importance(nodes: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return each feature's mean decrease in impurity, normalized per tree, and its rank within each model.

    Trees with no impurity decrease are excluded. Unused features have importance 0.
    """
    tree_keys = ["model", "tree_no"]
    feature_keys = ["model", "feature_no"]
    weighted_nodes = nodes.withColumn("mass", col("cover") * col("impurity"))
    # A split's decrease is its weighted impurity minus its children's. Each of its two edges gets half the parent term.
    edges = weighted_nodes.filter("feature_no >= 0").selectExpr(
        *tree_keys,
        "feature_no",
        "mass AS parent",
        "explode(array(left_id, right_id)) AS node_id",
    )
    decreases = (
        edges.join(weighted_nodes.select("node_id", "mass"), "node_id")
        .groupBy(*tree_keys, "feature_no")
        .agg(F.sum(col("parent") / 2 - col("mass")).alias("decrease"))
        .withColumn("whole", F.sum("decrease").over(Window.partitionBy(tree_keys)))
    )
    tree_importances = decreases.filter("whole > 0").selectExpr(
        *feature_keys, "decrease / whole AS share"
    )
    all_features = nodes.filter("node_depth = 0").selectExpr(
        "model",
        f"explode(sequence(0, {len(space.features) - 1})) AS feature_no",
        "0D AS share",
    )
    totals = (
        tree_importances.union(all_features)
        .groupBy(feature_keys)
        .agg(F.sum("share").alias("shares"))
    )

    # Importances sum to 1 per included tree, so their total per model equals the number of included trees.
    model_window = Window.partitionBy("model")
    return totals.select(
        "model",
        get(lit(space.names), "feature_no").alias("feature"),
        safe_divide(col("shares"), rint(F.sum("shares").over(model_window))).alias(
            "importance"
        ),
        row_number()
        .over(model_window.orderBy(desc("shares"), "feature_no"))
        .alias("feature_rank"),
    )
