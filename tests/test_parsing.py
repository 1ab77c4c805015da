"""Tests for parsing CSV lines and JSON request bodies. The malformed inputs are synthetic."""

import csv
import json
import math
import re

import numpy as np
import pytest

from claimspark.jobs.intake import import_claim_files, screen_requests
from claimspark.operators.claim_files import profile_extract, parse_lines, profile_files
from claimspark.operators.score_requests import (
    align_features,
    align_requests,
    validate_requests,
)
from claimspark.plans import quality, scoring
from claimspark.schemas import CLAIM_EXTRACT, CLAIM_LINES, FEATURES, SCORE_REQUESTS
from claimspark.streaming.serving import ROUTES
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    create_df,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.samples import make_request_body

NUMERIC_COLUMN_TYPES = {
    "claim_id": np.int64,
    "customer_id": np.int64,
    "policy_id": np.int64,
    "claim_amount": float,
}


def make_claim_lines(*lines, file_name="a.csv"):
    return [
        (line_no, file_name, line_no, text) for line_no, text in enumerate(lines, 1)
    ]


def test_lines_are_parsed_using_file_header(spark):
    long_text = 'x,""' * 20_000
    cases = {
        "north,1,2.5,": (1, 2.5, "north"),
        '" a ""b"", c\\","-7","",x': (-7, None, ' a "b", c\\'),
        f',9223372036854775807,0,"{long_text}"': (2**63 - 1, 0.0, None),
    }
    parsed_df = parse_lines(
        create_df(
            spark,
            make_claim_lines('region,"claim_id",claim_amount,remark', "", *cases),
            CLAIM_LINES,
        )
    )
    assert_rows_equal(
        parsed_df.select("claim_id", "claim_amount", "region"), cases.values()
    )
    assert set(collect_sorted_tuples(parsed_df.select("malformed", "status"))) == {
        (False, None)
    }


def test_malformed_lines_are_flagged_with_null_fields(spark, no_broadcast):
    invalid_csv_lines = ["1,2", "1,2,a,b", '1,2,"a', '1,2,"a"b', '1,2,a"b', " "]
    invalid_number_lines = [
        "x,2,a",
        " 1,2,a",
        "+1,2,a",
        "1.0,2,a",
        "9223372036854775808,2,a",
        "1,2.,a",
        "1,1e3,a",
        "1,NaN,a",
    ]
    malformed_lines = invalid_csv_lines + invalid_number_lines
    parsed_df = parse_lines(
        create_df(
            spark,
            make_claim_lines("claim_id,claim_amount,region", *malformed_lines),
            CLAIM_LINES,
        )
    )
    assert collect_sorted_tuples(
        parsed_df.select("malformed", *CLAIM_EXTRACT.names)
    ) == [(True, *[None] * 8)] * len(malformed_lines)


def parse_with_standard_library(header, text):
    try:
        (fields,) = csv.reader([text], strict=True)
        values = dict(zip(header, fields, strict=True))
        typed_values = [
            (
                NUMERIC_COLUMN_TYPES.get(column, str)(values[column])
                if values.get(column)
                else None
            )
            for column in CLAIM_EXTRACT.names
        ]
    except (csv.Error, ValueError, OverflowError):
        return (True, *[None] * 8)
    return (False, *typed_values)


def test_claim_file_parsing_matches_standard_library(spark, data_dir):
    rows = read_stored_records(data_dir, "claim_lines")
    headers = {
        row["file_name"]: next(csv.reader([row["line_text"]]))
        for row in rows
        if row["line_no"] == 1
    }
    data_rows = [row for row in rows if row["line_no"] > 1 and row["line_text"]]
    expected_rows = [
        (
            r["line_id"],
            *parse_with_standard_library(headers[r["file_name"]], r["line_text"]),
        )
        for r in data_rows
    ]
    assert_rows_equal(quality.parse_claim_files(spark, data_dir), expected_rows)

    row_counts = {
        name: sum(row["file_name"] == name for row in data_rows) for name in headers
    }
    expected_profiles = [
        (name, header, row_counts[name], header == CLAIM_EXTRACT.names)
        for name, header in headers.items()
    ]
    assert_rows_equal(quality.profile_claim_files(spark, data_dir), expected_profiles)


def test_profiles_header_only_file_and_dataframe(spark):
    header_only_df = create_df(spark, make_claim_lines('"a,b", C'), CLAIM_LINES)
    assert collect_sorted_tuples(profile_files(header_only_df)) == [
        ("a.csv", ["a,b", " C"], 0, False)
    ]
    assert collect_sorted_tuples(profile_extract(header_only_df)) == [
        (CLAIM_LINES.names, 1)
    ]


def test_import_quarantines_malformed_lines_with_source_metadata(spark, tmp_path):
    import_claim_files(
        spark,
        write_input_file(
            tmp_path / "a.parquet", make_claim_lines("claim_id", "5", "x"), CLAIM_LINES
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "accepted")).select("claim_id")
    ) == [(5,)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (3, "a.csv", 3, "x")
    ]


def make_body_with_raw_age(text):
    return make_request_body(age="?").replace('"?"', text)


def collect_validated_requests(spark, bodies, *columns):
    validated_df = validate_requests(
        create_df(spark, enumerate(bodies), "n int, body string")
    )
    return [tuple(row) for row in validated_df.orderBy("n").select(*columns).collect()]


def test_accepts_quoted_numbers_and_uses_last_duplicate_key(spark):
    cases = {
        "-2.5e1": -25.0,
        '"1E2"': 100.0,
        '"\\u0037"': 7.0,
        '1, "age": 2': 2.0,
        '3, "x": {"age": "no"}': 3.0,
    }
    assert collect_validated_requests(
        spark, map(make_body_with_raw_age, cases), "valid", "age"
    ) == [(True, age) for age in cases.values()]


def test_invalid_or_missing_values_are_reported_in_bad_fields(spark):
    invalid_ages = [
        "null",
        "true",
        "[1]",
        "{}",
        '""',
        '" 1"',
        '"01"',
        '"1d"',
        '"NaN"',
        "1e999",
        '1, "age": null',
    ]
    bodies = [
        *map(make_body_with_raw_age, invalid_ages),
        make_request_body().replace('"age"', '"Age"'),
    ]
    assert collect_validated_requests(spark, bodies, "valid", "bad_fields") == [
        (False, ["age"])
    ] * len(bodies)


def test_body_must_be_single_strict_json_object(spark):
    valid_body = make_request_body()
    trailing_data_bodies = [
        valid_body + suffix
        for suffix in ("x", valid_body, "," + valid_body, "]", ",{}]", "}")
    ]
    nonstandard_bodies = [
        valid_body.replace('"', "'"),
        make_body_with_raw_age("NaN"),
        make_body_with_raw_age('"1\n'),
    ]
    bodies = [
        None,
        "",
        "null",
        "3",
        valid_body[:-1],
        f"[{valid_body}]",
        *nonstandard_bodies,
        *trailing_data_bodies,
    ]
    assert collect_validated_requests(spark, bodies, "bad_fields") == [
        (list(FEATURES),)
    ] * len(bodies)
    assert collect_validated_requests(spark, [f"\n {valid_body}\t"], "valid") == [
        (True,)
    ]


def test_alignment_zero_fills_missing_but_not_invalid_features(spark):
    bodies = [
        "{}",
        '{"a": null, "b": "2"}',
        '{"b": 3, "c": {"a": 1}}',
        "[]",
        "{} x",
        None,
    ]
    aligned_df = align_requests(
        create_df(spark, enumerate(bodies), "n int, body string"), ["a", "b"]
    )
    assert collect_sorted_tuples(aligned_df.drop("body")) == [
        (0, 0.0, 0.0, 2),
        (1, None, 2.0, 0),
        (2, 0.0, 3.0, 1),
    ]
    features_df = align_features(
        create_df(spark, [(1, None)], "c int, b int"), ["a", "b", "c"]
    )
    assert collect_sorted_tuples(features_df) == [(0.0, None, 1.0)]


def parse_finite_number(value):
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", value
    ):
        value = float(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


@pytest.fixture(scope="module")
def posted(data_dir):
    """Map each request ID to its body parsed with json.loads, or None if it is not a JSON object."""
    bodies_by_id = {}
    for row in read_stored_records(data_dir, "score_requests"):
        try:
            body = json.loads(row["body"] or "")
        except json.JSONDecodeError:
            body = None
        bodies_by_id[row["request_id"]] = body if isinstance(body, dict) else None
    return bodies_by_id


def test_request_validation_matches_standard_library(spark, data_dir, posted):
    bad_fields = {
        request_id: [
            f for f in FEATURES if parse_finite_number((body or {}).get(f)) is None
        ]
        for request_id, body in posted.items()
    }
    assert_rows_equal(
        quality.validate_score_requests(spark, data_dir),
        [
            (request_id, not bad_fields[request_id], bad_fields[request_id])
            for request_id in bad_fields
        ],
    )


def test_request_alignment_matches_standard_library(spark, data_dir, posted):
    expected = [
        (
            request_id,
            *(parse_finite_number(body.get(name, 0)) for name in FEATURES),
            len(set(FEATURES) - set(body)),
        )
        for request_id, body in posted.items()
        if body is not None
    ]
    assert_rows_equal(quality.align_request_features(spark, data_dir), expected)


@pytest.fixture(scope="module")
def walk_forest(data_dir):
    """Return a reference scorer that traverses the stored forest for a rounded probability (None if a field is invalid)."""
    nodes = {
        row["node_id"]: row
        for row in read_stored_records(data_dir, "model_nodes")
        if row["model"] == "forest"
    }
    roots = sorted(
        (row for row in nodes.values() if row["node_depth"] == 0),
        key=lambda row: row["tree_no"],
    )
    features = sorted(
        read_stored_records(data_dir, "model_features"),
        key=lambda row: row["feature_no"],
    )

    def predict_probability(body, model_type):
        inputs = [
            parse_finite_number(body.get(feature["feature"])) for feature in features
        ]
        if None in inputs:
            return None
        scaled = [
            (value - feature["center"]) / feature["spread"]
            for value, feature in zip(inputs, features)
        ]
        trees, threshold_dtype = (
            (roots, float) if model_type == "fp32" else (roots[:100], np.float16)
        )
        total = 0
        for node in trees:
            while node["feature_no"] >= 0:
                goes_left = scaled[node["feature_no"]] <= float(
                    threshold_dtype(node["threshold"])
                )
                node = nodes[node["left_id" if goes_left else "right_id"]]
            total += node["leaf_value"]
        return round(total / len(trees), 6)

    return predict_probability


def test_streaming_responses_match_reference_scorer(
    spark, data_dir, posted, walk_forest
):
    expected = set()
    for row in read_stored_records(data_dir, "score_requests"):
        request_id = row["request_id"]
        model_type = ROUTES.get(row["endpoint"])
        probability = (
            walk_forest(posted[request_id] or {}, model_type) if model_type else None
        )
        error_status = "invalid_request" if model_type else "not_found"
        expected.add(
            (
                request_id,
                model_type,
                error_status if probability is None else "success",
                probability,
            )
        )
    responses_df = scoring.serve_requests_stream(spark, data_dir)
    assert_rows_equal(
        responses_df.select("request_id", "model_type", "status", "fraud_probability"),
        expected,
    )


def test_incomplete_requests_are_scored_with_zero_filled_features(
    spark, data_dir, posted, walk_forest
):
    defaults = dict.fromkeys(FEATURES, 0)
    expected = [
        (request_id, walk_forest(defaults | body, "fp32"))
        for request_id, body in posted.items()
        if body is not None
    ]
    assert_rows_equal(
        scoring.score_incomplete_requests(spark, data_dir).select(
            "request_id", "fraud_probability"
        ),
        expected,
    )


def test_screening_accepts_valid_and_quarantines_invalid_requests(spark, tmp_path):
    rows = [(1, timestamp_at(0), "/predict", make_request_body())] * 2 + [
        (2, timestamp_at(0), "/predict", make_request_body(age="old"))
    ]
    screen_requests(
        spark,
        write_input_file(tmp_path / "a.parquet", rows, SCORE_REQUESTS),
        str(tmp_path),
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "accepted"))) == [
        (1, *[1.0] * 12)
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (2, rows[2][3], ["age"])
    ]
