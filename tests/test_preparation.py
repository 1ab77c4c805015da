"""Tests for training data preparation: risk labels, label encoding, feature scaling and class weights."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from claimspark.models.features import Feature, FeatureSpace
from claimspark.models.scoring import predict
from claimspark.models.store import save_model
from claimspark.operators.encoding import build_category_codes, label_encode
from claimspark.operators.labels import add_class_weights, profile_labels
from claimspark.operators.risk import label_by_percentile, add_rule_risk_score
from claimspark.plans.features import label_top_risk_approx, stratified_split
from tests.helpers import (
    NAN,
    assert_near_quantile,
    assert_rows_equal,
    create_df,
    collect_records,
    collect_sorted_tuples,
)
from tests.samples import make_tree_model

LABELLED_SCHEMA = "claim_id bigint, fraud_reported int"


def create_labelled_df(spark, legit_count, fraud_count):
    return create_df(
        spark, enumerate([0] * legit_count + [1] * fraud_count), LABELLED_SCHEMA
    )


def test_risk_is_high_only_when_score_exceeds_ten(spark):
    rows = [(30_000.0, 5), (20_000.0, 0), (-100.0, 0), (NAN, 1), (5.0, None)]
    scored_df = add_rule_risk_score(
        create_df(spark, rows, "claim_amount double, past_claims int")
    )
    expected = [
        (22.5, "HIGH"),
        (10.0, "LOW"),
        (-0.05, "LOW"),
        (None, None),
        (None, None),
    ]
    assert_rows_equal(scored_df.select("risk_score", "risk"), expected)


def test_scores_equal_to_threshold_are_labelled_positive(spark):
    scores_df = create_df(spark, [(1.0,)] * 6 + [(2.0,)] * 4, "risk_score double")
    assert Counter(collect_sorted_tuples(label_by_percentile(scores_df))) == {
        (1.0, 2.0, 0): 6,
        (2.0, 2.0, 1): 4,
    }


def test_approx_percentile_threshold_is_within_tolerance(spark, data_dir):
    rows = collect_records(label_top_risk_approx(spark, data_dir))
    (threshold,) = {row["threshold"] for row in rows}
    assert_near_quantile(threshold, [row["risk_score"] for row in rows], 0.85, 0.001)
    assert all(row["risk_label"] == (row["risk_score"] >= threshold) for row in rows)


@pytest.mark.parametrize("max_local_values", [100, 2])
def test_label_encoding_uses_code_point_order_for_low_and_high_cardinality(
    spark, max_local_values
):
    sorted_values = ["", " b", "B", "a", "é", "ｚ", "😀"]
    df = create_df(
        spark, [(value,) for value in [None, *reversed(sorted_values), "a"]], "v string"
    )
    encoded_df = label_encode(
        df, {"v": build_category_codes(df, "v", max_local_values)}
    )
    assert_rows_equal(
        encoded_df,
        [
            (None, None),
            ("a", 3),
            *((value, code) for code, value in enumerate(sorted_values)),
        ],
    )


def test_feature_space_scales_by_training_stats_and_encodes_unseen_categories(spark):
    schema = "x double, same double, kind string"
    train_df = create_df(spark, [(1.0, 0.1, "b"), (3.0, 0.1, "a")] * 3, schema)
    feature_space = FeatureSpace.fit(train_df, ["x", "same", "kind_encoded"])
    reloaded_space = FeatureSpace.from_table(feature_space.to_table(spark))
    scaled_df = reloaded_space.standardize(
        create_df(spark, [(5.0, 0.1, "a"), (2.0, 0.1, "new")], schema)
    )
    assert collect_sorted_tuples(scaled_df.select(feature_space.names)) == [
        (0.0, 0.0, 3.0),
        (3.0, 0.0, -1.0),
    ]


def test_claims_with_missing_values_or_unknown_categories_are_not_scorable(spark):
    feature_space = FeatureSpace(
        [Feature("x", "x"), Feature("kind_encoded", "kind", ["a", "b"])]
    )
    rows = [(1.0, "b"), (NAN, "a"), (None, "a"), (1.0, "B"), (1.0, None), (NAN, None)]
    assert collect_sorted_tuples(
        feature_space.scorable(create_df(spark, rows, "x double, kind string"))
    ) == [(1.0, "b", [1.0, 1.0])]


def test_high_cardinality_categories_get_unique_codes(spark, tmp_path):
    schema = "region string, kind string"
    feature_names = ("region_encoded", "kind_encoded")
    train_df = create_df(
        spark,
        [(f"r{i:05}", "Travel" if i == 7 else "Auto") for i in range(10_100)],
        schema,
    )
    feature_space = FeatureSpace.fit(train_df, feature_names)
    model = replace(
        make_tree_model(
            spark, [("region_encoded", 0.0, (0.0, 1), (1.0, 1))], features=feature_names
        ),
        space=feature_space,
    )
    reloaded_model = save_model(spark, model, str(tmp_path))

    claims_df = train_df.union(
        create_df(spark, [("s", "Boat"), (None, "Auto")], schema)
    )
    expected = [[i, i == 7] for i in range(10_100)] + [[10_100, 2]]
    assert [
        inputs
        for *_, inputs in collect_sorted_tuples(
            reloaded_model.space.scorable(claims_df)
        )
    ] == expected
    predictions = collect_sorted_tuples(predict(claims_df, reloaded_model))
    assert predictions == collect_sorted_tuples(predict(claims_df, model))
    assert Counter(row[2] for row in predictions) == {0: 5050, 1: 5051, None: 1}


def test_balanced_weights_sum_equally_per_class(spark):
    totals_df = (
        add_class_weights(create_labelled_df(spark, 8, 2))
        .groupBy("fraud_reported")
        .sum("balanced_weight", "positive_weight")
    )
    assert_rows_equal(totals_df, [(0, 5.0, 8.0), (1, 5.0, 34 / 3)])


def test_label_profile_has_null_rate_for_empty_input(spark):
    assert collect_sorted_tuples(profile_labels(create_labelled_df(spark, 0, 0))) == [
        ("all", "all", 0, 0, 0, None, 0)
    ]
