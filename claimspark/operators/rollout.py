"""Staged rollout checks: a model must meet a minimum accuracy on increasing percentages of traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, when

from claimspark.functions.draws import DEFAULT_SEED
from claimspark.operators.evaluation import BY_MODEL, binary_metrics, filter_evaluable
from claimspark.operators.sampling import mark_sample

STAGE_PERCENTAGES = (5, 25, 50, 100)
ACCURACY_FLOOR = 0.70


def staged_rollout_check(
    scored: DataFrame,
    key: str,
    by: Sequence[str] = BY_MODEL,
    stages: Sequence[int] = STAGE_PERCENTAGES,
    min_accuracy: float = ACCURACY_FLOOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per group and stage reached, with accuracy and F1 on that stage's own random sample.

    The first stage with an accuracy below ``min_accuracy`` gets status ROLLBACK and ends the group's rollout.
    """

    def get_sample_size(row_count: Column) -> Column:
        return greatest(floor(row_count * col("traffic_pct") / 100), lit(1))

    stage_keys = [*by, "traffic_pct"]
    traffic = filter_evaluable(scored).withColumn(
        "traffic_pct", explode(lit(list(stages)))
    )
    metrics = binary_metrics(
        mark_sample(traffic, key, stage_keys, get_sample_size, seed).filter("sampled"),
        stage_keys,
    )

    failed = col("accuracy") < min_accuracy
    first_failure = F.min(when(failed, col("traffic_pct"))).over(
        Window.partitionBy(*by)
    )
    reached_stages = metrics.withColumn("_stop", first_failure).filter(
        "_stop IS NULL OR traffic_pct <= _stop"
    )
    status = when(failed, "ROLLBACK").otherwise("OK").alias("status")
    return reached_stages.select(
        *stage_keys, col("claims").alias("sample_size"), "accuracy", "f1", status
    )
