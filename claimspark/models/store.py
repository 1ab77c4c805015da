"""Save and load models, always together with their encoder and scaler.

A model directory is a data directory with the tables ``model_features``, either ``model_nodes`` or ``model_kernel``,
and ``model_codes`` for high-cardinality categories. A versioned location contains ``version=1``, ``version=2`` and so
on. Each version is either a model directory or a release with one model directory per variant.
"""

import re
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimspark.concurrency import map_concurrently
from claimspark.models.features import FeatureSpace
from claimspark.models.svm import KernelModel
from claimspark.models.trees import TreeModel
from claimspark.operators.fetching import fetch_if_small
from claimspark.schemas import MODEL_KERNEL, TABLES
from claimspark.sources.datasets import from_records, read_table, get_table_path
from claimspark.sources.files import (
    create_empty_df,
    exists,
    list_directory,
    touch,
    write_parquet,
)

Model = TreeModel | KernelModel

MAX_MODELS = 100

# Marker files in a version directory.
_PUBLISHED = "_PUBLISHED"
_WITHDRAWN = "_WITHDRAWN"


class ModelNotFound(LookupError):
    """Raised when a location does not contain the requested model."""


def save_feature_space(
    spark: SparkSession, space: FeatureSpace, model_dir: str
) -> None:
    """Write the encoder and scaler to ``model_dir``."""
    if space.codes is not None:
        write_parquet(space.codes, get_table_path(model_dir, "model_codes"))
    write_parquet(space.to_table(spark), get_table_path(model_dir, "model_features"))


def save_model(spark: SparkSession, model: Model, model_dir: str) -> Model:
    """Save a model, overwriting any existing one in ``model_dir``, and return the reloaded model.

    The feature table is written last, so it marks a completed save.
    """
    if isinstance(model, TreeModel):
        df = model.nodes
        table = "model_nodes"
        stale_table = "model_kernel"
    else:
        record = {
            **vars(model),
            "model": model.name,
            "landmarks": model.landmarks.tolist(),
        }
        df = from_records(spark, [record], MODEL_KERNEL)
        table = "model_kernel"
        stale_table = "model_nodes"
    write_parquet(df, get_table_path(model_dir, table))
    if exists(spark, get_table_path(model_dir, stale_table)):
        write_parquet(
            create_empty_df(spark, TABLES[stale_table]),
            get_table_path(model_dir, stale_table),
        )
    save_feature_space(spark, model.space, model_dir)
    return load_model(spark, model_dir)


def _version_path(location: str, version: int) -> str:
    return f"{location}/version={version}"


def _list_all_versions(spark: SparkSession, location: str) -> list[int]:
    matches = (
        re.fullmatch(r"version=([0-9]+)", name)
        for name in list_directory(spark, location)
    )
    return sorted(int(match[1]) for match in matches if match)


def list_versions(spark: SparkSession, location: str) -> list[int]:
    """List the fully published versions that have not been withdrawn, oldest first."""
    return [
        version
        for version in _list_all_versions(spark, location)
        if {_PUBLISHED, _WITHDRAWN}.intersection(
            list_directory(spark, _version_path(location, version))
        )
        == {_PUBLISHED}
    ]


def resolve_current_version(
    spark: SparkSession, location: str
) -> tuple[str, int | None]:
    """Return the path and number of the latest version in ``list_versions``, or ``(location, None)`` if none exists."""
    version = max(list_versions(spark, location), default=None)
    return location if version is None else _version_path(location, version), version


def publish_model(
    spark: SparkSession, model: Model | Mapping[str, Model], location: str
) -> int:
    """Save a model, or its variants by name, as the next version of ``location`` and return the version number."""
    version = max(_list_all_versions(spark, location), default=0) + 1
    version_dir = _version_path(location, version)
    if isinstance(model, Mapping):
        map_concurrently(
            spark,
            lambda name: save_model(spark, model[name], f"{version_dir}/{name}"),
            model,
        )
    else:
        save_model(spark, model, version_dir)
    touch(spark, f"{version_dir}/{_PUBLISHED}")
    return version


def withdraw_version(spark: SparkSession, location: str, version: int) -> None:
    """Mark a version as withdrawn so that loading falls back to the previous one. Its files are not deleted."""
    touch(spark, f"{_version_path(location, version)}/{_WITHDRAWN}")


def _collect_model_rows(df: DataFrame) -> list[tuple]:
    arrow_table = fetch_if_small(df, MAX_MODELS)
    if arrow_table is None:
        raise ValueError(f"A model folder may hold at most {MAX_MODELS} models")
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def load_models(spark: SparkSession, location: str) -> dict[str, Model]:
    """Load all models from a model directory or a versioned location's current version, keyed by name."""
    model_dir, _ = resolve_current_version(spark, location)
    names = (
        name.removesuffix(".parquet")
        for name in list_directory(spark, model_dir)
        if name.startswith("model_")
    )
    tables = {
        name: read_table(spark, model_dir, name) for name in names if name in TABLES
    }
    if "model_features" not in tables:
        raise ModelNotFound(f"No model is stored at {location}")
    space = FeatureSpace.from_table(tables["model_features"], tables.get("model_codes"))
    models = {}
    if "model_nodes" in tables:
        nodes = tables["model_nodes"]
        for (name,) in _collect_model_rows(
            nodes.filter("tree_no = 0 AND node_depth = 0").select("model")
        ):
            models[name] = TreeModel(name, space, nodes.filter(col("model") == name))
    if "model_kernel" in tables:
        for name, landmarks, weights, *scalar_params in _collect_model_rows(
            tables["model_kernel"]
        ):
            models[name] = KernelModel(
                name, space, np.array(landmarks), np.array(weights), *scalar_params
            )
    return models


def choose_model(models: dict[str, Model], name: str | None = None) -> Model:
    """Return the model called ``name``. Defaults to the only model, or to the forest if there are several."""
    name = name or (next(iter(models)) if len(models) == 1 else "forest")
    if name not in models:
        raise ModelNotFound(
            f"There is no model {name!r}; found: {', '.join(sorted(models)) or 'none'}"
        )
    return models[name]


def load_model(spark: SparkSession, location: str, name: str | None = None) -> Model:
    """Load a single model from ``location``, selected by ``choose_model``."""
    return choose_model(load_models(spark, location), name)
