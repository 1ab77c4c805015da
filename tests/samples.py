"""Factories for test records. All values are synthetic."""

import json

from claimspark.models.features import Feature, FeatureSpace
from claimspark.models.trees import TreeModel
from claimspark.schemas import FEATURES, MODEL_NODES
from tests.helpers import timestamp_at, create_df


def make_claim(claim_id=1, **overrides):
    """Build a raw claim that passes all validation rules by default."""
    return {
        "claim_id": claim_id,
        "customer_id": 7,
        "policy_id": 70,
        "claim_date": "2023-04-09",
        "claim_amount": 250.0,
        "insurance_type": "Auto",
        "region": "North",
        "status": "Approved",
        "received_at": timestamp_at(0),
        **overrides,
    }


def make_event(event_id, seconds=0, **overrides):
    """Build a service log event for a successful request."""
    return {
        "event_id": event_id,
        "ts": timestamp_at(seconds),
        "worker": "w1",
        "endpoint": "/predict",
        "model_type": "fp32",
        "status": "success",
        "latency_ms": 20.0,
        "prediction": "legit",
        **overrides,
    }


def make_message(
    message_id, speaker, text="hello", seconds=None, session_id=1, **overrides
):
    """Build a chat message, deriving its timestamp from ``message_id`` unless ``seconds`` is given."""
    return {
        "message_id": message_id,
        "session_id": session_id,
        "sent_at": timestamp_at(message_id if seconds is None else seconds),
        "speaker": speaker,
        "message_text": text,
        **overrides,
    }


def make_request_body(**overrides):
    """Build a valid JSON scoring request in which every feature defaults to 1."""
    return json.dumps({**dict.fromkeys(FEATURES, 1), **overrides})


def make_predictions(model, tp=0, fp=0, fn=0, tn=0, **common_fields):
    """Build prediction log records with the given confusion matrix counts."""
    pairs = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return [
        {
            "model": model,
            "fraud_reported": actual,
            "prediction": predicted,
            **common_fields,
        }
        for actual, predicted in pairs
    ]


def make_tree_model(spark, trees, name="forest", features=("x", "y")):
    """Build a model on unscaled features. Each tree is (leaf value, cover) or (feature, threshold, left, right)."""
    nodes = []

    def add_subtree(tree, tree_no, depth):
        node = {
            "node_id": len(nodes),
            "model": name,
            "tree_no": tree_no,
            "node_depth": depth,
            "impurity": 0.0,
        }
        nodes.append(node)
        if len(tree) == 2:
            node.update(
                feature_no=-1,
                threshold=0.0,
                left_id=-1,
                right_id=-1,
                leaf_value=tree[0],
                cover=tree[1],
            )
        else:
            left, right = (add_subtree(child, tree_no, depth + 1) for child in tree[2:])
            node.update(
                feature_no=features.index(tree[0]),
                threshold=tree[1],
                leaf_value=0.0,
                impurity=0.5,
            )
            node.update(
                left_id=left["node_id"],
                right_id=right["node_id"],
                cover=left["cover"] + right["cover"],
            )
        return node

    for tree_no, tree in enumerate(trees):
        add_subtree(tree, tree_no, 0)
    feature_space = FeatureSpace([Feature(feature, feature) for feature in features])
    return TreeModel(
        name, feature_space, create_df(spark, reversed(nodes), MODEL_NODES)
    )
