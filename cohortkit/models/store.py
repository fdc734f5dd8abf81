"""Save fitted models with their feature encoders, and load them for scoring.

A saved model is a directory with a human-readable ``model.json``. Trees and large vocabularies are
stored alongside it as Parquet. Nothing is pickled, so loading a model does not execute arbitrary code.
"""

import dataclasses
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cohortkit.models.boosting import BoostedModel
from cohortkit.models.branches import read_branches
from cohortkit.models.categories import ValueTable
from cohortkit.models.features import FeatureEncoder
from cohortkit.models.forest import ForestModel, ForestSettings
from cohortkit.models.kmeans import KMeansModel
from cohortkit.models.linear import LinearModel
from cohortkit.models.nodes import NODE_DTYPE
from cohortkit.models.pca import PcaModel
from cohortkit.models.segmentation import Segmentation
from cohortkit.models.trials import Model
from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        FeatureEncoder,
        LinearModel,
        KMeansModel,
        PcaModel,
        Segmentation,
        ForestModel,
        BoostedModel,
    )
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write an encoder or a model to a new directory."""
    class_name = type(model).__name__
    if class_name not in _MODEL_CLASSES:
        raise TypeError(f"Cannot save a {class_name}")
    encoder = model if isinstance(model, FeatureEncoder) else model.encoder
    state = _save_encoder(encoder, path)
    if model is not encoder:
        state = vars(model) | {"encoder": state}
    if isinstance(model, ForestModel):
        _save_trees(spark, state.pop("trees"), path)
        state["branches"] = model.branches is not None
        if state["branches"]:
            files.write_table(model.branches, f"{path}/branches")
        state["settings"] = dataclasses.asdict(model.settings)
    elif isinstance(model, BoostedModel):
        _save_trees(spark, state.pop("trees"), path)
    all_values_inline = not any(
        isinstance(feature.values, ValueTable) for feature in encoder.categories
    )
    metadata = {
        "kind": class_name,
        "numeric_features": [feature.name for feature in encoder.numeric],
        "categorical_features": [feature.name for feature in encoder.categories],
        "feature_order": (
            encoder.feature_names if all_values_inline else encoder.columns
        ),
        "state": state,
    }
    files.write_json(spark, f"{path}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> Model:
    metadata = files.read_json(spark, f"{path}/model.json")
    model_class = _MODEL_CLASSES[metadata["kind"]]
    state = metadata["state"]
    if model_class is FeatureEncoder:
        return _load_encoder(spark, state, path)
    state["encoder"] = _load_encoder(spark, state["encoder"], path)
    if model_class is ForestModel:
        state |= {
            "settings": ForestSettings(**state["settings"]),
            "trees": _load_trees(spark, path),
        }
        state["branches"] = (
            read_branches(spark, f"{path}/branches") if state["branches"] else None
        )
    elif model_class is BoostedModel:
        state["trees"] = _load_trees(spark, path)
    return model_class(**state)


def save_model_version(output: OutputFolder, name: str, model: Model) -> str:
    """Save a model as the current version of ``name``, and return its path."""
    return output.publish(name, lambda path: save_model(output.spark, model, path))


def load_or_fit_model(
    output: OutputFolder, name: str, fit_fn: Callable[[], Model]
) -> Model:
    """Load the current version of ``name``, fitting and saving it first if there is none."""
    path = output.publish_once(
        name, lambda path: save_model(output.spark, fit_fn(), path)
    )
    return load_model(output.spark, path)


def _save_trees(spark: SparkSession, trees: Sequence[np.ndarray], path: str) -> None:
    nodes = np.concatenate(trees)
    tree_sizes = [len(tree) for tree in trees]
    fields = {"id": np.concatenate([*map(np.arange, tree_sizes)])}
    fields |= {name: nodes[name].copy() for name in NODE_DTYPE.names}
    node_data = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    table = pa.table(
        {"treeID": np.repeat(np.arange(len(trees)), tree_sizes), "nodeData": node_data}
    )
    files.write_table(spark.createDataFrame(table), f"{path}/trees/trunks/data")


def _load_trees(spark: SparkSession, path: str) -> list[np.ndarray]:
    nodes_df = files.read_table(spark, f"{path}/trees/trunks/data").select(
        "treeID", "nodeData.*"
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = np.empty(len(table), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = table[name].to_numpy()
    return np.split(nodes, np.flatnonzero(table["id"].to_numpy() == 0)[1:])


def _save_encoder(encoder: FeatureEncoder, path: str) -> dict[str, Any]:
    def serialize_values(index: int, values: Any) -> Any:
        if not isinstance(values, ValueTable):
            return values
        files.write_table(values.rows, f"{path}/values/{index}")
        return {"size": values.size, "null_code": values.null_code}

    return dataclasses.asdict(encoder.with_values(serialize_values))


def _load_encoder(
    spark: SparkSession, state: dict[str, Any], path: str
) -> FeatureEncoder:
    def deserialize_values(index: int, values: Any) -> Any:
        if not isinstance(values, dict):
            return values
        return ValueTable(files.read_table(spark, f"{path}/values/{index}"), **values)

    return FeatureEncoder.from_dict(state).with_values(deserialize_values)
