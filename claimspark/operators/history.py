"""Claim version deduplication and customer claim history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, unix_date

from claimspark.operators.cleaning import filter_positive, parse_claim_date
from claimspark.operators.joins import lookup_join, salt_from_key
from claimspark.operators.ordering import top_k_per_group

HISTORY_LENGTH = 5


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest."""
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    return top_k_per_group(
        df, key, [desc(name) for name in (*order_by, *tiebreakers)], 1, "_rank"
    ).drop("_rank")


def get_claim_history(
    claims: DataFrame, customers: DataFrame | int, k: int = HISTORY_LENGTH
) -> DataFrame:
    """Return up to ``k`` raw claims, by ascending id, for one customer or for each ``customer_id`` in a DataFrame."""
    detail_columns = [name for name in claims.columns if name != "customer_id"]
    primary_sort_columns = [
        name for name in ("claim_id", "received_at") if name in detail_columns
    ]
    order_by = [
        asc_nulls_last(name)
        for name in dict.fromkeys([*primary_sort_columns, *detail_columns])
    ]
    if isinstance(customers, DataFrame):
        customer_claims = lookup_join(
            claims, customers.select("customer_id").distinct(), ["customer_id"]
        )
    else:
        customer_claims = claims.filter(col("customer_id") == customers)
    ranked_claims = top_k_per_group(
        customer_claims, ["customer_id"], order_by, k, "history_rank"
    )
    return ranked_claims.select("customer_id", "history_rank", *detail_columns)


def get_latest_valid_claims(claims: DataFrame) -> DataFrame:
    """Return the latest valid version of each claim: one with a customer, a valid date and a positive amount."""
    order_by = ["received_at", "claim_amount", "claim_date", "customer_id"]
    valid_claims = (
        parse_claim_date(filter_positive(claims)).select("claim_id", *order_by).dropna()
    )
    return get_latest_records(valid_claims, ["claim_id"], order_by)


def with_past_claims(claims: DataFrame) -> DataFrame:
    """Add ``past_claims``: the number of claims by the same customer with an earlier ``claim_date``.

    The running sum uses daily counts, so the date range bounds the window size even for the largest customer.
    Also grouping by salt spreads a skewed day across many tasks when the counts are joined back.
    """
    join_keys = ["customer_id", "claim_date", "_salt"]
    salted = claims.withColumn("_salt", salt_from_key("claim_id"))
    date_window = Window.partitionBy("customer_id").orderBy(unix_date("claim_date"))
    prior_count = F.sum("count").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        salted.groupBy(join_keys)
        .count()
        .select(*join_keys, coalesce(prior_count, lit(0)).alias("past_claims"))
    )
    return salted.join(counts, join_keys).select(*claims.columns, "past_claims")
