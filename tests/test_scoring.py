"""Tests for model scoring, reduction, versioning and rollout."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from claimspark.functions.numbers import to_half_precision
from claimspark.jobs.release import reduce_models, roll_out
from claimspark.models import trees
from claimspark.models.comparison import crosstab_with_risk_rule
from claimspark.models.scoring import predict, score
from claimspark.models.store import (
    ModelNotFound,
    list_versions,
    load_model,
    publish_model,
    save_model,
)
from claimspark.models.svm import KernelModel
from claimspark.plans.evaluation_sql import accuracy, f1
from claimspark.plans.scoring import deploy_model_rollout
from claimspark.plans.scoring_sql import SCORE_FOREST
from claimspark.schemas import FRAUD_CLAIMS
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    write_input_file,
    create_df,
    read_json_lines,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)
from tests.samples import make_tree_model

STUMPS = [("x", 0.1, (0.2, 60), (0.7, 40)), ("y", 0.5, (0.3, 50), (0.5, 50))]


def create_points_df(spark, *rows):
    return create_df(
        spark,
        [(claim_id, *row) for claim_id, row in enumerate(rows)],
        "claim_id bigint, x double, y double",
    )


def predict_probabilities(model, claims_df):
    return [
        row.fraud_probability
        for row in predict(claims_df, model).orderBy("claim_id").collect()
    ]


def test_score_handles_ties_infinities_and_missing_values(spark):
    claims_df = create_points_df(
        spark, (1.0, 1.0), (0.1, 0.5), (INF, -INF), (NAN, 1.0), (1.0, None)
    )
    expected = [
        (0, 1, "FRAUD", 0.6, 0.6, "fp32"),
        (1, 0, "LEGIT", 0.25, 0.75, "fp32"),
        (2, 0, "LEGIT", 0.5, 0.5, "fp32"),
        (3, None, None, None, None, "fp32"),
        (4, None, None, None, None, "fp32"),
    ]
    assert_rows_equal(score(claims_df, make_tree_model(spark, STUMPS)), expected)


def test_leaf_only_model_predicts_constant_probability(spark):
    assert predict_probabilities(
        make_tree_model(spark, [(0.25, 1)]).reduced(),
        create_points_df(spark, (0.0, 0.0), (9.0, 9.0)),
    ) == [0.25, 0.25]


def test_reduced_forest_keeps_first_trees_and_quantizes_thresholds(spark):
    assert predict_probabilities(
        make_tree_model(spark, [*STUMPS, (1.0, 5)]).reduced(),
        create_points_df(spark, (0.1, 0.0)),
    ) == [0.7]


def test_reduced_boosted_model_preserves_thresholds(spark):
    reduced_model = make_tree_model(spark, STUMPS, "boosted").reduced()
    assert predict_probabilities(
        reduced_model, create_points_df(spark, (0.1, 0.0))
    ) == [pytest.approx(1 / (1 + math.exp(-0.2)))]


def test_half_precision_matches_numpy(spark):
    rng = np.random.default_rng(0)
    edge_cases = [
        0.0,
        2.0**-25,
        3 * 2.0**-25,
        1 + 2.0**-11,
        1 + 3 * 2.0**-11,
        np.nextafter(8, 0),
        65519.9,
        65520.0,
        -1e9,
    ]
    values = np.concatenate(
        [edge_cases, rng.normal(size=500) * 10.0 ** rng.integers(-9, 5, 500)]
    )
    with np.errstate(over="ignore"):
        expected = sorted(zip(values, values.astype(np.float16).astype(float)))
    rounded_df = create_df(spark, zip(values), "x double").withColumn(
        "half", to_half_precision(col("x"))
    )
    assert collect_sorted_tuples(rounded_df) == expected


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="more than 5 nodes"):
        predict(create_points_df(spark), make_tree_model(spark, STUMPS))


def test_risk_rule_crosstab_includes_all_four_combinations(spark):
    model = make_tree_model(
        spark, [(0.9, 1)], features=("claim_amount", "num_previous_claims")
    )
    claims_df = create_df(
        spark,
        [{"claim_amount": 50.0, "num_previous_claims": 0}, {"claim_amount": 9.0}],
        FRAUD_CLAIMS,
    )
    zero_count_rows = [
        (risk, label, 0, 0, 0, 0.0)
        for risk, label in (("HIGH", "FRAUD"), ("HIGH", "LEGIT"), ("LOW", "LEGIT"))
    ]
    assert_rows_equal(
        crosstab_with_risk_rule(claims_df, model),
        [("LOW", "FRAUD", 1, 0, 0, 50.0), *zero_count_rows],
    )


def test_loads_latest_complete_model_version(spark, tmp_path):
    model_dir = str(tmp_path)
    with pytest.raises(ModelNotFound, match="No model is stored"):
        load_model(spark, model_dir)
    assert publish_model(spark, make_tree_model(spark, [(0.1, 1)]), model_dir) == 1
    assert publish_model(spark, make_tree_model(spark, [(0.2, 1)]), model_dir) == 2
    (tmp_path / "version=3" / "model_nodes.parquet").mkdir(parents=True)
    assert list_versions(spark, model_dir) == [1, 2]
    assert predict_probabilities(
        load_model(spark, model_dir), create_points_df(spark, (0.0, 0.0))
    ) == [0.2]
    with pytest.raises(ModelNotFound, match="found: forest"):
        load_model(spark, model_dir, "svm")


@pytest.fixture
def aged_claims(tmp_path):
    rows = [
        {"claim_id": age, "age": age, "fraud_reported": int(age >= 60)}
        for age in range(20, 100)
    ]
    return write_input_file(
        tmp_path / "claims.parquet",
        [*rows, {"claim_id": 1, "age": 30}, {"claim_id": 2}],
        FRAUD_CLAIMS,
    )


def test_reduction_saves_both_variants_and_comparison_report(
    spark, aged_claims, tmp_path
):
    model = make_tree_model(
        spark,
        [("age", 49.5, (0.0, 1), (0.6, 1)), ("age", 59.5, (0.0, 1), (1.0, 1))],
        features=("age",),
    )
    save_model(spark, model, str(tmp_path / "model"))
    report_df = reduce_models(
        spark, str(tmp_path / "model"), aged_claims, str(tmp_path / "out")
    )
    assert_rows_equal(
        report_df, [("forest", 2, 1, 6, 3, 80, 1.0, 0.875, 1.0, 8 / 9, -0.125)]
    )
    assert read_json_lines(tmp_path / "out" / "comparison")[0]["f1_int8"] == 0.8889

    claims_df = spark.read.parquet(aged_claims)
    for model_type, variant in (("fp32", model), ("int8", model.reduced())):
        assert predict_probabilities(
            load_model(spark, str(tmp_path / "out" / "forest" / model_type)), claims_df
        ) == predict_probabilities(variant, claims_df)


def test_kernel_model_overwrites_tree_model_and_is_unchanged_by_reduction(
    spark, aged_claims, tmp_path
):
    forest = make_tree_model(spark, [(0.1, 1)], features=("age",))
    save_model(spark, forest, str(tmp_path / "model"))
    kernel_model = KernelModel(
        "svm",
        forest.space,
        np.array([[39.0], [80.0]]),
        np.array([-1.0, 1.0]),
        0.001,
        0.0,
    )
    save_model(spark, kernel_model, str(tmp_path / "model"))
    report_df = reduce_models(
        spark, str(tmp_path / "model"), aged_claims, str(tmp_path / "out")
    )
    assert_rows_equal(report_df, [("svm", 0, 0, 0, 0, 80, 1.0, 1.0, 1.0, 1.0, 0.0)])


def test_rollback_is_logged(spark, aged_claims, tmp_path):
    with pytest.raises(ModelNotFound):
        roll_out(spark, str(tmp_path / "model"), aged_claims, str(tmp_path / "log"))
    inverted_model = make_tree_model(
        spark, [("age", 59.5, (1.0, 1), (0.0, 1))], features=("age",)
    )
    save_model(spark, inverted_model, str(tmp_path / "model"))
    roll_out(spark, str(tmp_path / "model"), aged_claims, str(tmp_path / "log"))
    expected_stage = {
        "traffic_pct": 5,
        "sample_size": 4,
        "accuracy": 0.0,
        "f1": 0.0,
        "status": "ROLLBACK",
    }
    assert read_json_lines(tmp_path / "log") == [expected_stage]


def test_rollback_restores_previous_version(spark, aged_claims, tmp_path):
    model_dir = str(tmp_path / "models")
    for name, left_leaf_value in (("right", 0.0), ("wrong", 1.0)):
        publish_model(
            spark,
            make_tree_model(
                spark,
                [("age", 59.5, (left_leaf_value, 1), (1 - left_leaf_value, 1))],
                name,
                ("age",),
            ),
            model_dir,
        )
    roll_out(spark, model_dir, aged_claims, str(tmp_path / "log"))
    assert (list_versions(spark, model_dir), load_model(spark, model_dir).name) == (
        [1],
        "right",
    )


def test_final_rollout_stage_evaluates_all_labelled_scorable_claims(
    spark, small_data_dir
):
    sql = f"""
        SELECT count(*) AS sample_size, {accuracy()} AS accuracy, {f1()} AS f1
        FROM ({SCORE_FOREST}) JOIN fraud_claims USING (claim_id)
        WHERE prediction IS NOT NULL AND fraud_reported IS NOT NULL
    """
    (expected_metrics,) = run_sql(sql, small_data_dir).to_pylist()
    stages = {
        stage.pop("traffic_pct"): stage
        for stage in collect_records(deploy_model_rollout(spark, small_data_dir))
    }
    assert sorted(stages) == [5, 25, 50, 100]
    assert stages[100] == pytest.approx({**expected_metrics, "status": "OK"})
