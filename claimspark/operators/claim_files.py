"""Line-by-line parsing and profiling of branch office CSV files. Each file has its own header and column order."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    size,
    struct,
    when,
)

from claimspark.functions.csv_text import split_fields, cast_field
from claimspark.operators.joins import lookup_join
from claimspark.schemas import CLAIM_EXTRACT


def _is_header() -> Column:
    return col("line_no") == 1


def _is_record() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def profile_extract(df: DataFrame) -> DataFrame:
    """Return one row with the ordered column names and the row count of a loaded extract."""
    return df.agg(lit(df.columns).alias("column_names"), count("*").alias("row_count"))


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's column names, record count and whether its header exactly matches the claims schema."""
    files = lines.groupBy("file_name").agg(
        F.max(when(_is_header(), col("line_text"))).alias("header"),
        count_if(_is_record()).alias("row_count"),
    )
    profiles = files.select(
        "file_name", split_fields(col("header")).alias("column_names"), "row_count"
    )
    return profiles.withColumn(
        "matches_schema", col("column_names").eqNullSafe(lit(CLAIM_EXTRACT.names))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the 0-based index of each claims column (-1 if missing)."""
    headers = lines.filter(_is_header()).select(
        "file_name", split_fields(col("line_text")).alias("names")
    )
    indices = [
        expr(f"int(array_position(names, '{name}') - 1) AS {name}")
        for name in CLAIM_EXTRACT.names
    ]
    return headers.select(
        "file_name", size("names").alias("_width"), struct(indices).alias("_places")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty data lines, adding a ``malformed`` flag and the typed claims columns.

    A line is malformed if its quoting is invalid, its field count differs from the header's or a numeric field
    cannot be parsed. Its claims columns are then null. A malformed line never affects other lines.
    """
    records = lookup_join(
        lines.filter(_is_record()), _parse_headers(lines), ["file_name"], "left"
    )
    split = records.withColumn("_fields", split_fields(col("line_text")))
    fields = {
        name: expr(f"nullif(get(_fields, _places.{name}), '')")
        for name in CLAIM_EXTRACT.names
    }
    typed = split.withColumns(
        {
            name: cast_field(text, CLAIM_EXTRACT[name].dataType)
            for name, text in fields.items()
        }
    )

    invalid_structure = isnull("_fields") | ~size("_fields").eqNullSafe(col("_width"))
    cast_failures = [text.isNotNull() & isnull(name) for name, text in fields.items()]
    flagged = typed.withColumn(
        "malformed", reduce(or_, cast_failures, invalid_structure)
    )
    is_valid = ~col("malformed")
    return flagged.select(
        *lines.columns,
        "malformed",
        *(when(is_valid, col(name)).alias(name) for name in fields),
    )
