"""Label distribution of a training set, and class weights to correct for imbalance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide, when

from claimspark.operators.risk import FRAUD_RATE
from claimspark.operators.sampling import class_sizes
from claimspark.schemas import LABEL

FRAUD_WEIGHT = (1 - FRAUD_RATE) / FRAUD_RATE


def label_counts() -> list[Column]:
    """Return aggregate expressions that count all ``claims``, ``labelled`` claims and ``frauds``."""
    return [
        count("*").alias("claims"),
        count(LABEL).alias("labelled"),
        count_if(col(LABEL) == 1).alias("frauds"),
    ]


def profile_labels(
    df: DataFrame, by: Sequence[str] = (), key: str = "claim_id"
) -> DataFrame:
    """Compute counts and fraud rate overall (scope "all") and for each non-null value of each column in ``by``."""
    profile = df.agg(
        lit("all").alias("scope"), lit("all").alias("item"), *label_counts()
    )
    if by:
        unpivoted = df.unpivot([LABEL], list(by), "scope", "item").filter(
            isnotnull("item")
        )
        profile = profile.union(
            unpivoted.groupBy("scope", col("item").cast("string")).agg(*label_counts())
        )
    feature_columns = set(df.columns) - {key, LABEL}
    return profile.withColumns(
        {
            "fraud_rate": try_divide("frauds", "labelled"),
            "feature_count": lit(len(feature_columns)),
        }
    )


def compute_balanced_weights(class_counts: Mapping[int, int]) -> list[float]:
    """Return the legit and fraud row weights that give each class half of the total weight."""
    return [
        sum(class_counts.values()) / (2 * class_counts.get(label, 1))
        for label in (0, 1)
    ]


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return each row's class weight from ``compute_balanced_weights``."""
    legit_weight, fraud_weight = compute_balanced_weights(class_counts)
    return when(col(LABEL) == 1, fraud_weight).otherwise(legit_weight)


def positive_weight(fraud_weight: float = FRAUD_WEIGHT) -> Column:
    """Return a fixed weight for fraud rows and 1 for all others, regardless of the observed fraud rate."""
    return when(col(LABEL) == 1, fraud_weight).otherwise(1.0)


def add_class_weights(df: DataFrame) -> DataFrame:
    """Drop unlabelled rows and add ``balanced_weight`` and ``positive_weight``."""
    weights = {
        "balanced_weight": balanced_weight(class_sizes(df)),
        "positive_weight": positive_weight(),
    }
    return df.filter(isnotnull(LABEL)).withColumns(weights)
