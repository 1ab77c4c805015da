"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but evaluate the columns in ``condition`` only once.

    Predicate pushdown moves a plain filter below a projection by inlining the expressions it references, which
    would parse or score each row twice. Exploding a one-element or null array keeps the same rows without pushdown.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
