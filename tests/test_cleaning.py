"""Tests for the claims cleaning model and its downstream dashboard metrics and claim histories."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import PySparkException

from claimspark.jobs.warehouse import CLEANED_CLAIMS_MODEL
from claimspark.operators import dashboard, history
from claimspark.operators.cleaning import (
    band_amount,
    conform_schema,
    parse_claim_date,
    transform_claims,
)
from claimspark.plans import claims as claim_queries
from claimspark.schemas import CLAIMS
from tests.helpers import (
    NAN,
    assert_near_quantile,
    assert_rows_equal,
    timestamp_at,
    create_df,
    physical_plan,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.samples import make_claim

AMOUNTS = [0.005, 999.99, 1000.0, 9999.99, 10_000.0, 2e6, 0.0, -3.0, NAN, None]
MALFORMED_DATES = [
    "2024-3-01",
    "2024-03",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01T00",
]
INVALID_DATES = [*MALFORMED_DATES, "2023-02-29", "0000-01-01", "", None]


def run_cleaning(spark, rows):
    return conform_schema(transform_claims(create_df(spark, rows, CLAIMS)))


def test_keeps_only_positive_amounts_and_band_lower_bounds_are_inclusive(spark):
    rows = [
        make_claim(claim_id, claim_amount=amount)
        for claim_id, amount in enumerate(AMOUNTS)
    ]
    bands = ["Low", "Low", "Medium", "Medium", "High", "High"]
    assert_rows_equal(
        run_cleaning(spark, rows).select("claim_id", "amount_category"),
        enumerate(bands),
    )


def test_null_amount_has_null_band(spark):
    assert collect_sorted_tuples(
        band_amount(create_df(spark, [(None,)], "claim_amount double"))
    ) == [(None, None)]


def test_parses_only_valid_iso_dates(spark):
    rows = [make_claim(claim_date=text) for text in ["2024-02-29", *INVALID_DATES]]
    expected = [
        (date(2024, 2, 29), 2024, 2),
        *[(None, None, None)] * len(INVALID_DATES),
    ]
    assert_rows_equal(
        run_cleaning(spark, rows).select("claim_date", "claim_year", "claim_month"),
        expected,
    )


def test_strict_parsing_error_includes_invalid_date(spark):
    assert (
        parse_claim_date(
            create_df(spark, [make_claim(claim_date=None)], CLAIMS), strict=True
        )
        .first()
        .claim_date
        is None
    )
    with pytest.raises(PySparkException, match="31/12/2023"):
        parse_claim_date(
            create_df(spark, [make_claim(claim_date="31/12/2023")], CLAIMS), strict=True
        ).collect()


def test_regions_are_upper_cased_but_not_trimmed(spark):
    rows = [make_claim(region=region) for region in ("île", "ÎLE", " île", "", None)]
    assert_rows_equal(
        dashboard.amount_by_region(run_cleaning(spark, rows)),
        [("ÎLE", 500.0), (" ÎLE", 250.0)],
    )


def test_sql_model_matches_dataframe_operators(spark):
    rows = [make_claim(claim_amount=amount, status="", region="") for amount in AMOUNTS]
    rows += [make_claim(claim_date=text, insurance_type="") for text in INVALID_DATES]
    assert_rows_equal(
        spark.sql(CLEANED_CLAIMS_MODEL, claims=create_df(spark, rows, CLAIMS)),
        collect_sorted_tuples(run_cleaning(spark, rows)),
    )


def test_region_totals_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = physical_plan(claim_queries.amount_by_region(spark, data_dir))
    assert "ReadSchema: struct<claim_amount:double,region:string>" in plan
    assert "GreaterThan(claim_amount,0.0)" in plan


def test_value_counts_are_sorted_by_descending_frequency(spark):
    rows = [make_claim(claim_amount=amount) for amount in (5.0, 2000.0, 3000.0)]
    assert [
        tuple(row)
        for row in dashboard.value_counts(run_cleaning(spark, rows)).collect()
    ] == [("Medium", 2), ("Low", 1)]


def test_dashboard_is_empty_without_claims(spark):
    empty_df = run_cleaning(spark, [make_claim(claim_amount=0.0)])
    assert dashboard.compute_panel_metrics(empty_df).count() == 0
    assert dashboard.drilldown(empty_df).count() == 0


def test_drilldown_distinguishes_null_values_from_rolled_up_dimensions(spark):
    cube_df = dashboard.drilldown(
        run_cleaning(spark, [make_claim(), make_claim(region=None, claim_amount=50.0)]),
        ("region",),
    )
    expected = [
        ("all", None, 2, 300.0, 150.0),
        ("region", None, 1, 50.0, 50.0),
        ("region", "NORTH", 1, 250.0, 250.0),
    ]
    assert_rows_equal(cube_df, expected)


def test_approximate_profile_is_within_tolerance(spark, data_dir):
    claims_by_type = defaultdict(list)
    for row in read_stored_records(data_dir, "claims"):
        if row["insurance_type"] and (row["claim_amount"] or 0) > 0:
            claims_by_type[row["insurance_type"]].append(row)
    profile = collect_records(claim_queries.claim_profile_approx(spark, data_dir))
    assert {row["insurance_type"]: row["claims"] for row in profile} == {
        key: len(rows) for key, rows in claims_by_type.items()
    }
    for row in profile:
        claims = claims_by_type[row["insurance_type"]]
        customer_ids = {claim["customer_id"] for claim in claims} - {None}
        assert row["customers"] == pytest.approx(len(customer_ids), rel=0.05, abs=2)
        for column, quantile in (("median_amount", 0.5), ("p95_amount", 0.95)):
            assert_near_quantile(
                row[column],
                [claim["claim_amount"] for claim in claims],
                quantile,
                0.005,
            )


def test_customer_history_is_limited_and_ordered(spark):
    rows = [make_claim(claim_id) for claim_id in (9, None, 3, 3, 8, 1, 5)] + [
        make_claim(2, customer_id=8)
    ]
    history_df = history.get_claim_history(create_df(spark, rows, CLAIMS), 7)
    assert collect_sorted_tuples(history_df.select("history_rank", "claim_id")) == [
        (1, 1),
        (2, 3),
        (3, 3),
        (4, 5),
        (5, 8),
    ]


def test_history_limit_is_applied_before_shuffle(spark, data_dir):
    assert "row_number(), 5, Partial" in physical_plan(
        claim_queries.claim_history_lookup(spark, data_dir)
    )


def test_past_claims_counts_deduplicated_claims_from_earlier_dates(spark):
    rows = [
        make_claim(1, claim_date="2023-01-01"),
        make_claim(2, claim_date="2023-01-02"),
        make_claim(3, claim_date="2023-01-02"),
        make_claim(4, claim_date="2022-01-01"),
        make_claim(4, claim_date="2023-01-03", received_at=timestamp_at(1)),
        make_claim(5, claim_date="never"),
        make_claim(6, claim_date="2023-01-04", customer_id=8),
    ]
    counts_df = history.with_past_claims(
        history.get_latest_valid_claims(create_df(spark, rows, CLAIMS))
    )
    assert collect_sorted_tuples(counts_df.select("claim_id", "past_claims")) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 3),
        (6, 0),
    ]
