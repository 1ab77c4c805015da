"""Row size estimates for deciding whether data can be broadcast, collected or held in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the uncompressed size of a value in bytes."""
    if isinstance(data_type, StructType):
        data_bytes = sum(
            (
                estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        data_bytes = array_size(value).cast("long") * _SLOT_BYTES
    elif isinstance(data_type, ArrayType | MapType):
        data_bytes = octet_length(value.cast("string"))
    else:
        data_bytes = lit(0)
    return coalesce(data_bytes, lit(0)).cast("long") + _SLOT_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row of ``df`` in bytes."""
    return sum(
        (
            estimate_value_bytes(quoted_col(field.name), field.dataType)
            for field in df.schema
        ),
        lit(0),
    )
