"""Tests for validation rules and data quality metrics."""

import json
from datetime import date

import pytest

from claimspark.jobs.intake import quarantine_claims, validate_claims
from claimspark.operators import quality
from claimspark.operators.rules import (
    JOB_SUITE,
    SOURCE_SUITE,
    InSet,
    NotNull,
    Unique,
    load_stored_suite,
    suite_from_json,
)
from claimspark.plans.quality import warehouse_data_tests
from claimspark.schemas import CLAIMS, STATUSES
from tests.helpers import (
    NAN,
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    create_df,
    read_json_lines,
    physical_plan,
    collect_sorted_tuples,
)
from tests.samples import make_claim

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            make_claim(1, claim_amount=0.01),
            make_claim(2, claim_amount=1e6, status=None),
        ],
    ],
)
def test_valid_claims_pass_all_suites(spark, rows):
    suites = {"job": JOB_SUITE, "stored": load_stored_suite(), "source": SOURCE_SUITE}
    results_df = quality.run_suites(create_df(spark, rows, CLAIMS), suites)
    assert (
        collect_sorted_tuples(
            results_df.select("element_count", "unexpected_count", "suite_success")
        )
        == [(len(rows), 0, True)] * 23
    )


def test_rule_violation_fails_only_suites_containing_the_rule(spark):
    results_df = quality.run_suites(
        create_df(spark, [make_claim(claim_date="")], CLAIMS),
        {"a": JOB_SUITE, "b": load_stored_suite()},
    )
    failed_df = results_df.filter("NOT success").select("suite", "rule", "column_name")
    assert collect_sorted_tuples(failed_df) == [("a", "not_null", "claim_date")]
    assert set(collect_sorted_tuples(results_df.select("suite", "suite_success"))) == {
        ("a", False),
        ("b", True),
    }


def test_unique_rule_counts_duplicated_values_and_ignores_nulls(spark):
    claims_df = create_df(
        spark, [make_claim(claim_id) for claim_id in (1, 1, 1, 2, None, None)], CLAIMS
    )
    assert (
        quality.run_suites(claims_df, {"ids": [Unique("claim_id")]})
        .first()
        .unexpected_count
        == 1
    )


def test_data_tests_validate_source_and_transformed_tables_independently(spark):
    rows = [
        make_claim(1, region="north", claim_date="junk"),
        make_claim(1, region="", claim_date="", claim_amount=-5.0),
        make_claim(2, region="North", claim_date="2024-02-30"),
        make_claim(None, region=None, claim_amount=NAN),
    ]
    rules = [
        Unique("claim_id"),
        Unique("region"),
        NotNull("claim_date"),
        NotNull("region"),
    ]
    failure_counts = {"source": (1, 0, 1, 2), "transformed": (0, 1, 2, 0)}
    expected = [
        (target, rule.name, rule.column, count, count == 0)
        for target, counts in failure_counts.items()
        for rule, count in zip(rules, counts)
    ]
    assert_rows_equal(
        quality.run_data_tests(create_df(spark, rows, CLAIMS), rules, rules), expected
    )
    assert (
        collect_sorted_tuples(
            quality.run_data_tests(create_df(spark, [], CLAIMS), rules, rules).select(
                "passed"
            )
        )
        == [(True,)] * 8
    )


def test_warehouse_tests_use_one_row_scan_and_one_pruned_id_scan(spark, small_data_dir):
    plan = physical_plan(warehouse_data_tests(spark, small_data_dir))
    assert (
        plan.count("ReadSchema") == 2
        and "ReadSchema: struct<claim_id:bigint,claim_amount:double>" in plan
    )


def test_null_passes_in_set_rule_but_counts_as_invalid(spark):
    claims_df = create_df(
        spark,
        [
            make_claim(status=status)
            for status in ("Approved", "approved", "Denied", None)
        ],
        CLAIMS,
    )
    result = quality.run_suites(
        claims_df, {"s": [InSet("status", STATUSES)]}, quality.invalid_value_pct()
    ).first()
    assert (result.unexpected_count, result.invalid_pct) == (1, 50.0)


def test_exported_expectations_are_parsed_as_rules():
    kwargs = {"column": "x", "value_set": ["a"]}
    expectation = {
        "expectation_type": "expect_column_values_to_be_in_set",
        "kwargs": kwargs,
    }
    assert suite_from_json(json.dumps({"expectations": [expectation]})) == [
        InSet("x", ["a"])
    ]


def test_unknown_rule_raises_error():
    with pytest.raises(ValueError, match="Unknown rule 'positive'"):
        suite_from_json('[{"rule": "positive", "column": "x"}]')


def test_validation_job_accepts_suite_file(spark, tmp_path):
    (tmp_path / "suite.json").write_text(
        '[{"rule": "between", "column": "claim_amount", "high": 100}]'
    )
    input_path = write_input_file(tmp_path / "claims.parquet", [make_claim()], CLAIMS)
    validate_claims(
        spark,
        input_path,
        str(tmp_path / "report"),
        suite_file=str(tmp_path / "suite.json"),
    )
    assert [
        row["suite"]
        for row in read_json_lines(tmp_path / "report")
        if not row["success"]
    ] == ["stored"]


def test_input_is_split_into_accepted_and_quarantined_rows(spark, tmp_path):
    rows = [
        make_claim(1),
        make_claim(2, claim_date="junk"),
        make_claim(None, claim_amount=NAN, status="Lost", insurance_type="Pet"),
    ]
    output_dir = tmp_path / "out"
    quarantined_df = quarantine_claims(
        spark, write_input_file(tmp_path / "a.parquet", rows, CLAIMS), str(output_dir)
    )
    assert collect_sorted_tuples(quarantined_df.select("failed_columns")) == [
        (["claim_id", "claim_amount", "insurance_type", "status"],)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "verdict=accepted")).select("claim_id")
    ) == [(1,), (2,)]
    assert (
        quarantine_claims(
            spark,
            write_input_file(tmp_path / "b.parquet", rows[:1], CLAIMS),
            str(output_dir),
        ).count()
        == 0
    )


def test_duplicate_detection_distinguishes_redeliveries_from_conflicts(spark):
    rows = [
        make_claim(1, region=""),
        make_claim(1, region=None, received_at=timestamp_at(9)),
        make_claim(2),
        make_claim(2, status="Denied"),
    ]
    duplicates_df = quality.find_duplicate_claims(
        create_df(
            spark, [*rows, make_claim(3), make_claim(None), make_claim(None)], CLAIMS
        )
    )
    assert collect_sorted_tuples(duplicates_df) == [
        (1, 2, 1, timestamp_at(0), timestamp_at(9)),
        (2, 2, 2, timestamp_at(0), timestamp_at(0)),
    ]


def test_quality_trend_compares_only_with_previous_calendar_day(spark):
    rows = [
        make_claim(received_at=timestamp_at(SECONDS_PER_DAY - 1)),
        make_claim(
            claim_amount=NAN, status="", received_at=timestamp_at(SECONDS_PER_DAY)
        ),
        make_claim(received_at=timestamp_at(3 * SECONDS_PER_DAY)),
    ]
    expected = [
        (date(2024, 1, 1), 1, 100.0, 0.0, 0.0, None),
        (date(2024, 1, 2), 1, 0.0, 100 / 3, 100.0, 100 / 3),
        (date(2024, 1, 4), 1, 100.0, 0.0, 0.0, None),
    ]
    assert_rows_equal(quality.quality_by_day(create_df(spark, rows, CLAIMS)), expected)
