"""Compare a model with its reduced variants and with the risk rule, each in a single pass over the claims."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit

from claimspark.arrays import to_matrix
from claimspark.functions.metrics import CONFUSION_CELLS, Confusion
from claimspark.models.scoring import FULL, REDUCED, VERDICTS, predict, to_verdict
from claimspark.models.store import Model
from claimspark.models.trees import TreeModel, Trees
from claimspark.operators.evaluation import variant_metrics
from claimspark.operators.labels import label_counts
from claimspark.operators.risk import RISK_LEVELS, add_rule_risk_score
from claimspark.schemas import LABEL


def _get_model_size(model: Model) -> dict[str, int]:
    if isinstance(model, TreeModel):
        return {"trees": len(model.trees.roots), "nodes": len(model.trees.value)}
    return {"trees": 0, "nodes": 0}


def reduction_report(claims: DataFrame, full: Model, reduced: Model) -> DataFrame:
    """Return one row with the size of both variants and their accuracy on the labelled, scorable claims."""
    models = {FULL: full, REDUCED: reduced}
    labelled = reduced.space.with_inputs(
        full.space.with_inputs(claims.filter(isnotnull(LABEL)), FULL), REDUCED
    )
    predictions = labelled.select(
        LABEL,
        *(
            model.predict(col(variant))[1].alias(variant)
            for variant, model in models.items()
        ),
    )
    size_cols = [
        lit(_get_model_size(model)[unit]).cast("long").alias(f"{unit}_{variant}")
        for unit in ("trees", "nodes")
        for variant, model in models.items()
    ]
    metrics = variant_metrics(
        Confusion.counting(LABEL, FULL), Confusion.counting(LABEL, REDUCED)
    )
    return predictions.agg(
        lit(full.name).alias("model"), *size_cols, count(FULL).alias("claims"), *metrics
    )


def size_curve(claims: DataFrame, model: TreeModel) -> DataFrame:
    """Return accuracy, F1 and the number of predictions ``changed`` from the full model for each ensemble prefix.

    Each tree is evaluated once per claim. Tasks pre-aggregate the results for all prefixes and emit only counts.
    """
    broadcast_trees = model.shared
    count_cols = (*CONFUSION_CELLS, "changed")

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*broadcast_trees.value)
        sizes = np.arange(1, len(trees.roots) + 1, dtype=np.int32)
        for batch in batches:
            sums = trees.running_sums(to_matrix(batch["inputs"]))
            flagged = np.array(
                [trees.link(total, size) > 0.5 for size, total in zip(sizes, sums)]
            )
            fraud = batch[LABEL].to_numpy() == 1
            masks = (
                flagged & fraud,
                flagged & ~fraud,
                ~flagged & fraud,
                ~flagged & ~fraud,
                flagged != flagged[-1],
            )
            yield pa.record_batch(
                [sizes, *(mask.sum(axis=1) for mask in masks)],
                names=["trees", *count_cols],
            )

    labelled = model.space.scorable(claims.filter(isnotnull(LABEL))).select(
        "inputs", LABEL
    )
    partial_counts = labelled.mapInArrow(
        count_outcomes,
        ", ".join(["trees int", *(f"{name} bigint" for name in count_cols)]),
    )
    totals = partial_counts.groupBy("trees").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    confusion = Confusion.counted()
    model_name = lit(model.name).alias("model")
    return totals.select(
        model_name,
        "trees",
        confusion.total.alias("claims"),
        *confusion.named("accuracy", "f1"),
        "changed",
    )


def crosstab_with_risk_rule(claims: DataFrame, model: Model) -> DataFrame:
    """Aggregate claim counts, fraud counts and amounts for all four combinations of risk level and model verdict."""
    scored = predict(
        add_rule_risk_score(
            model.space.scorable(claims), past_claims="num_previous_claims"
        ),
        model,
    )
    grouped = scored.groupBy("risk", to_verdict(col("prediction")).alias("label"))
    totals = grouped.agg(*label_counts(), F.sum("claim_amount").alias("total_amount"))
    levels = claims.sparkSession.tvf.explode(lit(list(RISK_LEVELS))).toDF("risk")
    grid = levels.withColumn("label", explode(lit(list(VERDICTS))))
    zero_filled = totals.unionByName(grid, allowMissingColumns=True).fillna(0)
    return zero_filled.groupBy(grid.columns).agg(
        *(F.sum(name).alias(name) for name in totals.columns[2:])
    )
