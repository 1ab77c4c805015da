"""Label encoding for string columns of any cardinality."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from claimspark.functions.sizes import estimate_row_bytes
from claimspark.operators.joins import (
    BROADCAST_MAX_BYTES,
    BROADCAST_MAX_ROWS,
    lookup_join,
)
from claimspark.operators.ordering import with_position
from claimspark.sources.workspace import snapshot_with_metrics, snapshot

CODE_SUFFIX = "_encoded"


def build_category_codes(
    df: DataFrame, column: str, max_local_values: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Return the distinct non-null values of ``column`` with their 0-based index in code point order.

    Values within the row and byte limits are indexed in a single partition; otherwise indexing is distributed.
    """
    code_column = column + CODE_SUFFIX
    distinct = df.select(column).dropna().distinct()
    values, size = snapshot_with_metrics(
        distinct, rows=count("*"), bytes=F.sum(estimate_row_bytes(distinct))
    )
    if size["rows"] <= max_local_values and (size["bytes"] or 0) <= BROADCAST_MAX_BYTES:
        sorted_values = values.coalesce(1).sortWithinPartitions(column)
        return sorted_values.withColumn(
            code_column, monotonically_increasing_id().cast("int")
        )
    # The ids follow the sort order but are not consecutive. Materialize them because recomputation may change them.
    with_ids = snapshot(
        values.orderBy(column).withColumn("_id", monotonically_increasing_id())
    )
    return with_position(with_ids, "_id").select(
        column, col("position").cast("int").alias(code_column)
    )


def label_encode(df: DataFrame, codes: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``<column>_encoded`` using lookups from ``build_category_codes``. Null and unseen values map to null."""
    encoded = df
    for column, lookup in codes.items():
        encoded = lookup_join(encoded, lookup, [column], "left")
    return encoded.select(*df.columns, *(column + CODE_SUFFIX for column in codes))
