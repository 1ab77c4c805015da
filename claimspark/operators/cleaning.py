"""Cleaning of raw claims for the warehouse. All steps are row-level, need no shuffle and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    month,
    raise_error,
    upper,
    when,
    year,
)
from pyspark.sql.types import StructType

from claimspark.functions.dates import parse_iso_date
from claimspark.functions.numbers import is_positive
from claimspark.schemas import AMOUNT_BANDS, WAREHOUSE_CLAIMS

AMOUNT_BAND_BOUNDARIES = (1_000, 10_000)
MAX_WAREHOUSE_ID = 2**32 - 1
LOADED = "loaded"


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null so that missing values are represented consistently."""
    blanks = {"string": "", "double": float("nan")}
    return df.withColumns(
        {
            name: when(df[name] != blanks[dtype], df[name])
            for name, dtype in df.dtypes
            if dtype in blanks
        }
    )


def filter_positive(df: DataFrame, column: str = "claim_amount") -> DataFrame:
    """Keep rows with a positive amount; drop zero, negative, null and NaN amounts."""
    return df.filter(is_positive(column))


def normalize_region(df: DataFrame, column: str = "region") -> DataFrame:
    """Convert the region to upper case, preserving whitespace and accents."""
    return df.withColumn(column, upper(column))


def parse_claim_date(
    df: DataFrame, column: str = "claim_date", strict: bool = False
) -> DataFrame:
    """Parse YYYY-MM-DD strings as dates. Invalid values become null, or fail the query if ``strict``."""
    text = col(column).cast("string")
    parsed_date = parse_iso_date(text)
    if strict:
        parse_error = raise_error(
            concat(lit(f"{column} is not a YYYY-MM-DD date: "), text)
        )
        parsed_date = coalesce(parsed_date, when(text.isNotNull(), parse_error))
    return df.withColumn(column, parsed_date)


def add_date_parts(df: DataFrame, column: str = "claim_date") -> DataFrame:
    """Add ``claim_year`` and ``claim_month`` (1 to 12)."""
    return df.withColumns({"claim_year": year(column), "claim_month": month(column)})


def band_amount(
    df: DataFrame,
    column: str = "claim_amount",
    cuts: tuple[float, float] = AMOUNT_BAND_BOUNDARIES,
) -> DataFrame:
    """Add ``amount_category``: Low, Medium or High. An amount equal to a boundary falls in the upper band."""
    amount = col(column)
    low, medium, high = AMOUNT_BANDS
    band = (
        when(amount < cuts[0], low)
        .when(amount < cuts[1], medium)
        .when(amount >= cuts[1], high)
    )
    return df.withColumn("amount_category", band)


def clean_values(raw: DataFrame) -> DataFrame:
    """Apply the cleaning steps that do not drop rows."""
    return (
        raw.transform(blank_to_null)
        .transform(normalize_region)
        .transform(parse_claim_date)
        .transform(add_date_parts)
        .transform(band_amount)
    )


def transform_claims(raw: DataFrame) -> DataFrame:
    """Apply all cleaning steps. Duplicate rows, unknown categories and extra columns pass through."""
    return clean_values(filter_positive(raw))


def conform_schema(df: DataFrame, schema: StructType = WAREHOUSE_CLAIMS) -> DataFrame:
    """Select, order and cast columns to match ``schema``."""
    return df.select(schema.names).to(schema)


def load_status() -> Column:
    """Return the name of a cleaned claim's first column that violates a warehouse constraint, or ``LOADED``.

    The strict warehouse rejects nulls and ids outside the unsigned 32-bit integer range.
    """

    def is_valid(name: str) -> Column:
        not_null = col(name).isNotNull()
        return (
            not_null & col(name).between(0, MAX_WAREHOUSE_ID)
            if name.endswith("_id")
            else not_null
        )

    return coalesce(
        *(when(~is_valid(name), name) for name in WAREHOUSE_CLAIMS.names), lit(LOADED)
    )
