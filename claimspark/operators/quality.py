"""Data quality checks for claims: rule results, failing rows, duplicates and trends.

Empty strings and NaN are treated as null throughout.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimspark.functions.dates import utc_day
from claimspark.functions.flags import collect_flag_names
from claimspark.functions.numbers import is_positive, percentage
from claimspark.operators.cleaning import blank_to_null, clean_values
from claimspark.operators.rules import RowRule, Rule, Unique
from claimspark.schemas import CLAIM_EXTRACT, STATUSES

CRITICAL_COLUMNS = ("claim_id", "customer_id", "claim_amount")


def null_cell_pct(columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Return the ``null_pct`` aggregate: the percentage of null cells in ``columns``."""
    null_count = reduce(add, (count_if(isnull(column)) for column in columns))
    return percentage(null_count, F.count("*") * len(columns)).alias("null_pct")


def invalid_value_pct(
    column: str = "status", allowed_values: Sequence[str] = STATUSES
) -> Column:
    """Return the ``invalid_pct`` aggregate: the percentage of values that are null or not in ``allowed_values``."""
    row_count = F.count("*")
    return percentage(
        row_count - count_if(col(column).isin(*allowed_values)), row_count
    ).alias("invalid_pct")


def _count_failures(df: DataFrame, rule: Rule) -> Column:
    if not isinstance(rule, Unique):
        return count_if(rule.broken())
    counts = (
        df.filter(isnotnull(rule.column))
        .groupBy(rule.column)
        .agg(F.count("*").alias("_rows"))
    )
    return counts.agg(count_if(col("_rows") > 1)).scalar()


def _suite_results(df: DataFrame, suite: str, rules: Sequence[Rule]) -> list[Column]:
    failure_counts = [_count_failures(df, rule) for rule in rules]
    all_passed = (reduce(add, failure_counts) == 0).alias("suite_success")
    return [
        struct(
            lit(suite).alias("suite"),
            lit(rule.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            F.count("*").alias("element_count"),
            count.alias("unexpected_count"),
            (count == 0).alias("success"),
            all_passed,
        )
        for rule, count in zip(rules, failure_counts)
    ]


def run_suites(
    df: DataFrame, suites: Mapping[str, Sequence[Rule]], *extra_aggs: Column
) -> DataFrame:
    """Run the validation suites and return one row per suite and rule with its failure count.

    All row rules and any ``extra_aggs`` are computed in a single pass. Each uniqueness rule adds a separate
    aggregation on its column.
    """
    df = blank_to_null(df)
    results = [
        result
        for suite, rules in suites.items()
        for result in _suite_results(df, suite, rules)
    ]
    totals = df.agg(array(results).alias("_results"), *extra_aggs)
    return totals.select(inline_outer("_results"), "*").drop("_results")


class _DataTest(NamedTuple):
    """A ``rule`` bound to the ``target`` table: ``applies`` selects its rows and ``column`` holds the values to check."""

    target: str
    rule: Rule
    column: str
    applies: Column

    def result(self, is_failure: Column) -> Column:
        return struct(
            lit(self.target).alias("target"),
            lit(self.rule.name).alias("test"),
            lit(self.rule.column).alias("column_name"),
            count_if(is_failure).alias("failures"),
        )


def _row_test_results(df: DataFrame, tests: Sequence[_DataTest]) -> DataFrame:
    results = [
        test.result(test.applies & replace(test.rule, column=test.column).broken())
        for test in tests
    ]
    return df.agg(array(results).alias("results"))


def _unique_test_results(df: DataFrame, tests: Sequence[_DataTest]) -> DataFrame:
    """Evaluate uniqueness tests in one shared aggregation. All tests must be on the same column."""
    column = tests[0].column
    aliases = [f"_rows_{index}" for index in range(len(tests))]
    counts = (count_if(test.applies).alias(name) for test, name in zip(tests, aliases))
    results = [test.result(col(name) > 1) for test, name in zip(tests, aliases)]
    return (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(*counts)
        .agg(array(results).alias("results"))
    )


def run_data_tests(
    raw: DataFrame, source_rules: Sequence[Rule], transformed_rules: Sequence[Rule]
) -> DataFrame:
    """Count ``failures`` per rule, running ``source_rules`` on raw claims and ``transformed_rules`` on cleaned claims.

    Each row holds both raw and cleaned values, so one pass covers the row rules of both tables. Each column that
    must be unique adds an aggregation. Cleaning does not change ids, so both tables share an id's aggregation.
    """
    combined = clean_values(blank_to_null(raw).withColumn("_raw", struct("*")))
    raw_columns = {
        name: name if dtype == "bigint" else f"_raw.{name}"
        for name, dtype in raw.dtypes
    }
    tests = [
        _DataTest("source", rule, raw_columns[rule.column], lit(True))
        for rule in source_rules
    ]
    tests += [
        _DataTest("transformed", rule, rule.column, is_positive("claim_amount"))
        for rule in transformed_rules
    ]
    row_tests, unique_tests = [], {}
    for test in tests:
        (
            unique_tests.setdefault(test.column, [])
            if isinstance(test.rule, Unique)
            else row_tests
        ).append(test)
    results = [_row_test_results(combined, row_tests)] if row_tests else []
    results += [
        _unique_test_results(combined, column_tests)
        for column_tests in unique_tests.values()
    ]
    return (
        reduce(DataFrame.union, results)
        .select(inline("results"))
        .withColumn("passed", col("failures") == 0)
    )


def with_failed_columns(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add ``failed_columns``: the columns in which the row violates a rule, in schema order."""
    violations = {
        column: reduce(or_, conditions)
        for column in df.columns
        if (conditions := [rule.broken() for rule in rules if rule.column == column])
    }
    return blank_to_null(df).withColumn(
        "failed_columns", collect_flag_names(violations)
    )


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return duplicated claim ids. One version indicates identical redeliveries; more indicate conflicting rows."""
    versions = (
        blank_to_null(claims.filter(isnotnull("claim_id")))
        .groupBy(CLAIM_EXTRACT.names)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    per_claim = versions.groupBy("claim_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    return per_claim.filter("row_count > 1")


def quality_by_day(claims: DataFrame) -> DataFrame:
    """Compute quality percentages per UTC day of ``received_at``, with the day-over-day change in ``null_pct``."""
    daily = (
        blank_to_null(claims)
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            percentage(count_if(is_positive("claim_amount")), F.count("*")).alias(
                "completeness_pct"
            ),
            null_cell_pct(),
            invalid_value_pct(),
        )
    )
    # Emit each day's metrics for the next day too, which avoids both a second scan and a global window.
    day_offset = col("age")
    exploded = daily.select(
        "day",
        struct(daily.columns[1:]).alias("figures"),
        explode(lit([0, 1])).alias("age"),
    )
    paired = exploded.groupBy(date_add("day", day_offset).alias("received_day")).agg(
        F.max(when(day_offset == 0, col("figures"))).alias("today"),
        F.max(when(day_offset == 1, col("figures.null_pct"))).alias("earlier_null_pct"),
    )
    change = col("today.null_pct") - col("earlier_null_pct")
    return paired.filter(isnotnull("today")).select(
        "received_day", "today.*", change.alias("null_pct_change")
    )
