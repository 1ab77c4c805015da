"""Model fairness metrics across claimant groups. Comparisons are exact, and small groups are not filtered out."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from claimspark.functions.metrics import Confusion
from claimspark.operators.evaluation import BY_MODEL, count_outcomes
from claimspark.schemas import LABEL

REVIEW_THRESHOLD = 0.05


def fairness_audit(
    scored: DataFrame,
    group: str = "region",
    by: Sequence[str] = BY_MODEL,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Compute actual and predicted fraud rates per non-null group, and flag disparities above ``threshold``."""
    confusion = Confusion.counted()
    claim_count = confusion.total
    count_diff = F.abs(confusion.fp - confusion.fn)
    return count_outcomes(scored.filter(isnotnull(group)), [*by, group]).select(
        *by,
        group,
        claim_count.alias("claims"),
        (confusion.positives / claim_count).alias("actual_rate"),
        ((confusion.tp + confusion.fp) / claim_count).alias("predicted_rate"),
        (count_diff / claim_count).alias("disparity"),
        # Compare as decimals so that floating-point error cannot flag a disparity equal to the threshold.
        (count_diff > claim_count * lit(Decimal(str(threshold)))).alias("needs_review"),
    )


def error_rates(
    scored: DataFrame,
    attributes: Sequence[str] = ("region", "gender"),
    by: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Compute false positive (FPR) and false negative rates per attribute value, and the gap to the overall FPR."""
    confusion = Confusion.counted()
    false_positive_rate = try_divide(confusion.fp, confusion.negatives)
    overall_rates = count_outcomes(scored, by).select(
        *by, false_positive_rate.alias("_overall")
    )
    unpivoted = scored.unpivot(
        [*by, LABEL, "prediction"], list(attributes), "attribute", "group_value"
    )
    group_columns = [*by, "attribute", "group_value"]
    group_counts = count_outcomes(
        unpivoted.filter(isnotnull("group_value")), group_columns
    )
    return group_counts.join(overall_rates, list(by)).select(
        *group_columns,
        confusion.negatives.alias("legits"),
        confusion.positives.alias("frauds"),
        false_positive_rate.alias("false_positive_rate"),
        try_divide(confusion.fn, confusion.positives).alias("false_negative_rate"),
        (false_positive_rate - col("_overall")).alias("false_positive_gap"),
    )
