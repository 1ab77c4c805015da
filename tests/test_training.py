"""Tests for learner quality on held-out claims and for model selection across training runs."""

import math
import pickle
from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from claimspark.jobs.release import train_and_serve
from claimspark.jobs.training import train_and_select
from claimspark.models import training_set
from claimspark.models.boosting import Boosting
from claimspark.models.forest import Forest
from claimspark.models.margins import fit_platt_scaling, fit_linear_svm
from claimspark.models.scoring import predict
from claimspark.models.svm import KernelSvm
from claimspark.models.training_set import TrainingSet
from claimspark.models.validation import cross_validate_f1
from claimspark.operators.evaluation import count_outcomes
from claimspark.plans import scoring, training
from claimspark.schemas import FRAUD_CLAIMS, SCORE_REQUESTS
from claimspark.sources.datasets import read_table, get_table_path
from tests.helpers import (
    timestamp_at,
    write_input_file,
    create_df,
    read_json_lines,
    pairwise_auc,
    collect_records,
    collect_sorted_tuples,
)
from tests.samples import make_request_body, make_tree_model


@pytest.mark.parametrize(
    ("query", "min_f1"),
    [
        (training.train_forest, 0.65),
        (training.train_boosted, 0.65),
        (training.train_kernel_svm, 0.6),
    ],
)
def test_learner_meets_quality_thresholds_on_held_out_claims(
    spark, data_dir, query, min_f1
):
    scored_pdf = query(spark, data_dir).toArrow().to_pandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert (
        scored_pdf.claim_id.is_unique
        and len(scored_pdf)
        == read_table(spark, data_dir, "fraud_claims").dropna().count()
    )
    assert len(test_pdf) == math.ceil(len(scored_pdf) / 5)
    assert scored_pdf.fraud_probability.between(0, 1).all()
    assert (
        scored_pdf.fraud_probability[scored_pdf.prediction == 0].max()
        <= scored_pdf.fraud_probability[scored_pdf.prediction == 1].min()
    )

    actual = test_pdf.fraud_reported
    predicted = test_pdf.prediction
    assert (actual == predicted).mean() > 0.86
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) > min_f1
    assert pairwise_auc(list(zip(actual, test_pdf.fraud_probability))) > 0.9


@pytest.fixture(scope="module")
def ring(spark):
    """Return claims labelled as fraud outside a circle, so the classes are not linearly separable."""
    points = np.random.default_rng(0).normal(size=(1200, 2))
    rows = [
        (claim_id, x, y, int(x * x + y * y > 2))
        for claim_id, (x, y) in enumerate(points)
    ]
    return create_df(
        spark, rows, "claim_id bigint, x double, y double, fraud_reported int"
    )


@pytest.fixture(scope="module")
def ring_training(ring):
    return TrainingSet.prepare(ring.where("claim_id >= 300"), ["x", "y"])


@pytest.mark.parametrize(
    ("max_fit_rows", "fitted"), [(300, 300), (1200, 1200), (5000, 1200)]
)
def test_fit_sample_is_stratified_and_deterministic_but_scaler_uses_all_rows(
    ring, max_fit_rows, fitted
):
    train_set, repartitioned_set = (
        TrainingSet.prepare(df, ["x", "y"], max_fit_rows=max_fit_rows)
        for df in (ring, ring.repartition(5))
    )
    fraud_rate, mean_x = ring.agg(avg("fraud_reported"), avg("x")).first()
    rows = collect_sorted_tuples(train_set.rows.drop("inputs"))
    assert (
        rows == collect_sorted_tuples(repartitioned_set.rows.drop("inputs"))
        and len(rows) == train_set.size == fitted
    )
    assert (
        sum(label for _, label in rows)
        == train_set.class_sizes[1]
        == pytest.approx(fraud_rate * fitted, abs=0.51)
    )
    assert train_set.space.features[0].center == pytest.approx(mean_x)


def weighted_gini_impurity(weights, labels):
    return 2 * weights[labels == 1].sum() * weights[labels == 0].sum() / weights.sum()


def test_every_tree_split_minimizes_impurity_on_bootstrap_sample(ring):
    train_set = TrainingSet.prepare(ring.where("claim_id < 300"), ["x"])
    learner = Forest(trees=1, max_depth=6)
    nodes = {
        row["node_id"]: row for row in collect_records(learner.fit(train_set).nodes)
    }
    features, labels = map(
        np.array,
        zip(
            *train_set.rows.orderBy("key").select("inputs", "fraud_reported").collect()
        ),
    )
    bootstrap_counts = np.bincount(
        np.random.default_rng([learner.seed, 0]).integers(300, size=300), minlength=300
    )
    values = features[:, 0]
    weights = bootstrap_counts * 150 / np.bincount(labels)[labels]

    def compute_split_impurity(node_mask, threshold):
        child_masks = node_mask & (values <= threshold), node_mask & (
            values > threshold
        )
        return sum(
            weighted_gini_impurity(weights[mask], labels[mask]) for mask in child_masks
        )

    stack = [(nodes[0], bootstrap_counts > 0)]
    while stack:
        node, node_mask = stack.pop()
        assert node["cover"] == pytest.approx(weights[node_mask].sum())
        assert node["leaf_value"] == pytest.approx(
            np.average(labels[node_mask], weights=weights[node_mask])
        )
        assert (node["feature_no"] == 0) == (
            node_mask.sum() >= 5
            and len(set(labels[node_mask])) > 1
            and node["node_depth"] < 6
        )
        if node["feature_no"] == 0:
            min_impurity = min(
                compute_split_impurity(node_mask, value)
                for value in np.unique(values[node_mask])[:-1]
            )
            assert compute_split_impurity(
                node_mask, node["threshold"]
            ) == pytest.approx(min_impurity)
            left_mask = values <= node["threshold"]
            stack += [
                (nodes[node["left_id"]], node_mask & left_mask),
                (nodes[node["right_id"]], node_mask & ~left_mask),
            ]


def test_merged_histograms_find_exact_class_boundary_across_blocks(ring, monkeypatch):
    monkeypatch.setattr(training_set, "BLOCK_ROWS", 200)
    train_set = TrainingSet.prepare(
        ring.withColumn("fraud_reported", (col("x") > 0.37).cast("int")), ["x"]
    )
    nodes_df = Forest(trees=5, balanced=False).fit(train_set).nodes
    assert (
        collect_sorted_tuples(nodes_df.where("node_depth = 0").select("cover"))
        == [(1200,)] * 5
    )
    assert (
        collect_sorted_tuples(
            nodes_df.where("node_depth > 0").select("node_depth", "impurity")
        )
        == [(1, 0)] * 10
    )


def test_forest_has_distinct_trees_and_respects_min_split_size(ring_training):
    nodes_pdf = (
        Forest(trees=60, max_depth=6, balanced=False)
        .fit(ring_training)
        .nodes.toArrow()
        .to_pandas()
    )
    assert sorted(nodes_pdf.tree_no[nodes_pdf.node_depth == 0]) == list(range(60))
    assert nodes_pdf.node_depth.max() == 6
    assert nodes_pdf.cover[nodes_pdf.feature_no >= 0].min() >= 5
    assert (
        (nodes_pdf.cover * nodes_pdf.impurity)
        .groupby(nodes_pdf.tree_no)
        .sum()
        .is_unique
    )


def test_sharded_boosting_is_deterministic_and_uses_every_row(ring, ring_training):
    learner = Boosting(trees=50, max_depth=4, fraud_weight=2.0)
    model = learner.fit(ring_training)
    nodes_pdf = model.nodes.toArrow().to_pandas()
    assert collect_sorted_tuples(
        learner.fit(ring_training).nodes
    ) == collect_sorted_tuples(model.nodes)
    assert (
        nodes_pdf.node_id.is_unique
        and nodes_pdf.node_depth.max() == 4
        and nodes_pdf.cover.min() > 0
    )
    assert (
        list(nodes_pdf.cover[nodes_pdf.node_depth == 0])
        == [900 + ring_training.class_sizes[1]] * 50
    )
    assert (
        predict(ring.where("claim_id < 300"), model)
        .where("prediction = fraud_reported")
        .count()
        > 280
    )


def test_sharded_boosting_matches_sequential_auc_on_held_out_claims(spark, data_dir):
    claims_df = read_table(spark, data_dir, "fraud_claims").dropna()
    train_df = claims_df.where("claim_id % 5 != 0")
    test_df = claims_df.where("claim_id % 5 = 0")

    def evaluate_auc(**prepare_kwargs):
        model = Boosting().fit(TrainingSet.prepare(train_df, **prepare_kwargs))
        return pairwise_auc(
            collect_sorted_tuples(
                predict(test_df, model).select("fraud_reported", "fraud_probability")
            )
        )

    assert evaluate_auc() > evaluate_auc(shards=1) - 0.01


def find_leaf_id(nodes, node, features):
    while node["feature_no"] >= 0:
        node = nodes[
            node[
                (
                    "left_id"
                    if features[node["feature_no"]] <= node["threshold"]
                    else "right_id"
                )
            ]
        ]
    return node["node_id"]


def test_pooled_leaf_values_approximate_sequential_newton_steps_on_all_rows(
    ring_training,
):
    model = Boosting(trees=60, fraud_weight=1.0).fit(ring_training)
    nodes = {
        row["node_id"]: row for row in collect_records(model.nodes.orderBy("tree_no"))
    }
    scaled_features, labels = map(
        np.array, zip(*ring_training.rows.select("inputs", "fraud_reported").collect())
    )
    log_odds = np.zeros(len(labels))
    for root in (node for node in nodes.values() if node["node_depth"] == 0):
        leaf_ids = [find_leaf_id(nodes, root, features) for features in scaled_features]
        probabilities = 1 / (1 + np.exp(-log_odds))
        newton_steps = np.bincount(leaf_ids, labels - probabilities) / (
            np.bincount(leaf_ids, probabilities * (1 - probabilities)) + 1
        )
        log_odds += 0.1 * newton_steps[leaf_ids]
    centers, scales = model.space.scaler
    assert (
        np.abs(
            model.trees.probability(scaled_features * scales + centers)
            - 1 / (1 + np.exp(-log_odds))
        ).mean()
        < 0.01
    )


def test_first_boosted_tree_takes_the_exact_newton_step(ring, ring_training):
    model = Boosting(trees=1, max_depth=2, fraud_weight=1.0).fit(ring_training)
    leaf_groups = predict(ring.where("claim_id >= 300"), model).groupBy(
        "fraud_probability"
    )
    for probability, row_count, fraud_count in leaf_groups.agg(
        count("*"), F.sum("fraud_reported")
    ).collect():
        assert math.log(probability / (1 - probability)) == pytest.approx(
            0.1 * (fraud_count - row_count / 2) / (row_count / 4 + 1)
        )


def create_block_rdd(spark, *columns):
    return spark.sparkContext.parallelize(
        zip(*(np.array_split(column, 3) for column in columns)), 2
    )


def test_linear_svm_loss_is_no_worse_than_mllib(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    labels = (features @ [1, -2, 0] + rng.normal(size=200) > 1).astype(int)
    sample_weights = np.where(labels, 3.0, 1.0)
    train_df = create_df(
        spark,
        zip(features.tolist(), labels, sample_weights),
        "features array<double>, label long, weight double",
    )
    learner = LinearSVC(
        regParam=1 / sample_weights.sum(), standardization=False, weightCol="weight"
    )
    mllib_model = learner.fit(
        train_df.withColumn("features", array_to_vector("features")).coalesce(1)
    )

    def compute_loss(coefficients, intercept):
        hinge_losses = np.maximum(
            0, 1 - (2 * labels - 1) * (features @ coefficients + intercept)
        )
        return coefficients @ coefficients / 2 + sample_weights @ hinge_losses

    mllib_loss = compute_loss(mllib_model.coefficients.toArray(), mllib_model.intercept)
    assert (
        0.99 * mllib_loss
        < compute_loss(
            *fit_linear_svm(create_block_rdd(spark, features, labels, sample_weights))
        )
        < mllib_loss * (1 + 1e-6)
    )


def test_solver_step_collects_less_than_one_full_matrix_to_driver(spark, monkeypatch):
    features = np.random.default_rng(0).normal(size=(30, 100))
    original_collect = RDD.collect
    result_sizes = []
    labels = (features[:, 0] > 0).astype(int)

    def collect_and_record_size(rdd):
        results = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    coefficients, intercept = fit_linear_svm(
        create_block_rdd(spark, features, labels, np.ones(30))
    )
    assert ((features @ coefficients + intercept > 0) == labels).all()
    assert max(result_sizes) < 0.6 * np.zeros((101, 101)).nbytes


def test_platt_scaling_recovers_true_sigmoid_parameters(spark):
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * margins))).astype(int)
    assert fit_platt_scaling(create_block_rdd(spark, margins, labels)) == pytest.approx(
        (2, -1), abs=0.1
    )
    negated_rdd = create_block_rdd(spark, -margins, labels)
    empty_rdd = create_block_rdd(spark, margins[:0], labels[:0])
    assert fit_platt_scaling(negated_rdd) == fit_platt_scaling(empty_rdd) == (1, 0)


@pytest.mark.parametrize(
    "learner", [KernelSvm(landmarks=32), Forest(trees=20, max_depth=8)]
)
def test_learner_fits_multiple_blocks_without_collecting_training_set(
    ring, learner, monkeypatch
):
    train_set = TrainingSet.prepare(ring.where("claim_id >= 300"), ["x", "y"])

    def enforce_row_limit(action):
        def wrapper(df):
            assert len(rows := action(df)) <= 32
            return rows

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(training_set, "BLOCK_ROWS", 200)
        for method_name in ("collect", "toArrow", "toPandas"):
            patch.setattr(
                type(ring),
                method_name,
                enforce_row_limit(getattr(type(ring), method_name)),
            )
        model = learner.fit(train_set)
    assert train_set.blocks.count() == 5 and train_set.blocks.getNumPartitions() > 1
    assert (
        predict(ring.where("claim_id < 300"), model)
        .where("prediction = fraud_reported")
        .count()
        > 0.93 * 300
    )


def test_kernel_svm_learns_circular_boundary_and_scores_duplicates_identically(
    ring, ring_training
):
    test_df = ring.where("claim_id < 300")
    scored_rows = collect_records(
        predict(
            test_df.union(test_df.repartition(3)),
            KernelSvm(landmarks=32).fit(ring_training),
        )
    )
    assert sum(
        row["prediction"] == row["fraud_reported"] for row in scored_rows
    ) > 0.93 * len(scored_rows)
    assert (
        len({(row["claim_id"], row["fraud_probability"]) for row in scored_rows}) == 300
    )


@pytest.mark.parametrize(
    "learner", [Forest(trees=2), Boosting(trees=3), KernelSvm(landmarks=4)]
)
def test_learner_handles_small_single_class_dataset(spark, learner):
    claims_df = create_df(
        spark,
        [(1, 5.0, 0), (2, 5.0, 0)],
        "claim_id bigint, x double, fraud_reported int",
    )
    model = learner.fit(TrainingSet.prepare(claims_df, ["x"]))
    assert collect_sorted_tuples(predict(claims_df, model).select("prediction")) == [
        (0,),
        (0,),
    ]


def test_empty_training_set_raises_value_error(spark):
    with pytest.raises(ValueError, match="no complete labelled claims"):
        TrainingSet.prepare(create_df(spark, [], FRAUD_CLAIMS))


@dataclass
class AlwaysFraudLearner:
    """Stub learner that predicts fraud for every claim and records the size of each training set."""

    name: str = "always"
    seen: list = field(default_factory=list)

    def fit(self, train_set):
        self.seen.append(train_set.size)
        return make_tree_model(
            train_set.rows.sparkSession, [(1.0, 1)], self.name, ("age",)
        )


def test_cross_validation_holds_out_each_fold_from_training(spark, small_data_dir):
    claims_df = read_table(spark, small_data_dir, "fraud_claims").dropna()
    learner = AlwaysFraudLearner()
    folds = collect_records(cross_validate_f1(claims_df, [learner]))
    total_rows = claims_df.count()
    assert sorted(learner.seen) == sorted(
        total_rows - fold["test_rows"] for fold in folds
    )
    assert sum(fold["test_rows"] for fold in folds) == total_rows
    expected_f1 = [
        2 * fold["frauds"] / (fold["frauds"] + fold["test_rows"]) for fold in folds
    ]
    assert [fold["f1"] for fold in folds] == pytest.approx(expected_f1)
    assert (folds[0]["cv_f1_mean"], folds[0]["cv_f1_std"]) == pytest.approx(
        (np.mean(expected_f1), np.std(expected_f1))
    )


def test_forest_is_stable_across_folds(spark, data_dir):
    folds = collect_records(training.cross_validate_forest(spark, data_dir))
    assert sorted(fold["fold"] for fold in folds) == [0, 1, 2, 3, 4]
    assert (
        max(fold["frauds"] for fold in folds) - min(fold["frauds"] for fold in folds)
        <= 1
    )
    assert 0.65 < folds[0]["cv_f1_mean"] < 0.85 and folds[0]["cv_f1_std"] < 0.08


def test_champion_predictions_are_similar_to_production_forest(spark, data_dir):
    champion_pdf = training.champion_serving(spark, data_dir).toArrow().to_pandas()
    production_pdf = (
        scoring.serve_requests_stream(spark, data_dir).toArrow().to_pandas()
    )
    joined_pdf = champion_pdf.merge(
        production_pdf,
        on=["request_id", "model_type", "status"],
        suffixes=("", "_known"),
    )
    assert len(joined_pdf) == len(champion_pdf) == len(production_pdf)
    success_pdf = joined_pdf[joined_pdf.status == "success"]
    assert (
        success_pdf.model.nunique() == 1
        and set(success_pdf.model_version) == {1}
        and joined_pdf.model.count() == len(success_pdf)
    )
    for _, variant_pdf in success_pdf.groupby("model_type"):
        champion_preds = variant_pdf.prediction
        production_preds = variant_pdf.prediction_known
        assert (
            2
            * (champion_preds * production_preds).sum()
            / (champion_preds.sum() + production_preds.sum())
            > 0.6
        )


def test_previous_version_keeps_serving_after_champion_rejection_or_rollback(
    spark, data_dir, tmp_path
):
    source_path = get_table_path(data_dir, "fraud_claims")
    job_dirs = [str(tmp_path / name) for name in ("requests", "models", "out")]
    runs = [
        (AlwaysFraudLearner(), 0.75),
        (Forest(trees=20, balanced=False), 0.75),
        (AlwaysFraudLearner(), 0.0),
    ]
    for request_id, (learner, min_accuracy) in enumerate(runs):
        request = (request_id, timestamp_at(0), "/predict", make_request_body())
        write_input_file(
            tmp_path / "requests" / f"{request_id}.parquet", [request], SCORE_REQUESTS
        )
        responses_df = train_and_serve(
            spark, source_path, *job_dirs, learners=[learner], min_accuracy=min_accuracy
        )
    expected = [
        (0, "model_not_loaded", None, None),
        (1, "success", "forest", 1),
        (2, "success", "forest", 1),
    ]
    assert (
        collect_sorted_tuples(
            responses_df.select("request_id", "status", "model", "model_version")
        )
        == expected
    )
    assert read_json_lines(tmp_path / "out" / "rollout")[-1]["status"] == "ROLLBACK"
