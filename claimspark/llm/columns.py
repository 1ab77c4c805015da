"""Column expressions shared by the corpus operators."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length, struct

from claimspark.functions.sizes import quoted_col


def sanitize_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the end-of-document marker."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def pack_columns(df: DataFrame, exclude: Collection[str] = ()) -> Column:
    """Pack the input columns into a single ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(
        *(quoted_col(name) for name in df.columns if name.lower() not in exclude)
    ).alias("row")
