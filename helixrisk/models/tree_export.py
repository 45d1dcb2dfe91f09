"""Convert fitted trees to and from an MLlib model.

MLlib accepts prebuilt trees only by loading a saved model, so the export goes through its on-disk format.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from helixrisk.models.boosting import Split, Tree
from helixrisk.sources import filesystem
from helixrisk.staging import shared_folder

# Impurities are not tracked: predictions and MLlib's feature importances need only values, gains and counts.
_NODE_DATA_EXPR = """struct(
    int(id) AS id, prediction, 0D AS impurity,
    array(double(n), n * prediction, n * prediction * prediction) AS impurityStats, n AS rawCount, gain,
    int(low) AS leftChild, int(high) AS rightChild,
    struct(
        int(feature) AS featureIndex, if(low < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_LEAF_DEFAULTS = {"gain": -1.0, "low": -1, "high": -1, "feature": -1, "threshold": 0.0}


def _flatten_tree(tree: Tree, thresholds: Sequence[np.ndarray]) -> list[dict]:
    """Return the tree's nodes in preorder."""
    nodes = []

    def add_subtree(depth: int, position: int) -> int:
        while depth < len(tree.levels) and not tree.levels[depth][position]:
            depth, position = depth + 1, 2 * position
        nodes.append(
            node := {
                "tree": tree.number,
                "id": len(nodes),
                "prediction": 0.0,
                **_LEAF_DEFAULTS,
            }
        )
        if depth == len(tree.levels):
            node.update(
                prediction=float(tree.values[position]), n=int(tree.counts[position])
            )
        else:
            feature, threshold_idx, n_rows, gain = tree.levels[depth][position]
            node.update(
                feature=feature,
                threshold=float(thresholds[feature][threshold_idx]),
                n=n_rows,
                gain=gain,
            )
            node.update(
                low=add_subtree(depth + 1, 2 * position),
                high=add_subtree(depth + 1, 2 * position + 1),
            )
        return node["id"]

    add_subtree(0, 0)
    return nodes


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    params: Mapping,
) -> GBTClassificationModel:
    """Build an MLlib GBT classifier from ``trees``, recording ``params`` as its parameter map."""

    def build_metadata(
        class_name: str, uid: str, param_map: Mapping, **sizes: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            {
                **header,
                "paramMap": {"impurity": "variance", **param_map},
                "defaultParamMap": {},
                **sizes,
            }
        )

    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = pa.table(
        {
            "value": [
                build_metadata(
                    "classification.GBTClassificationModel",
                    "boosted_trees",
                    params,
                    **sizes,
                )
            ]
        }
    )
    trees_metadata = {
        "treeID": pa.array([tree.number for tree in trees], pa.int32()),
        "metadata": [
            build_metadata(
                "regression.DecisionTreeRegressionModel", f"tree_{tree.number}", {}
            )
            for tree in trees
        ],
        "weights": pa.array([tree.weight for tree in trees], pa.float64()),
    }
    nodes_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [node for tree in trees for node in _flatten_tree(tree, thresholds)]
        )
    )
    with filesystem.temporary_folder(spark, shared_folder(spark)) as tmp_dir:
        spark.createDataFrame(model_metadata).coalesce(1).write.text(
            f"{tmp_dir}/metadata"
        )
        spark.createDataFrame(pa.table(trees_metadata)).coalesce(1).write.parquet(
            f"{tmp_dir}/treesMetadata"
        )
        nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA_EXPR).write.parquet(
            f"{tmp_dir}/data"
        )
        return GBTClassificationModel.read().session(spark).load(tmp_dir)


def _iter_node_positions(
    nodes: Iterator[tuple[str, str, str]], depth: int = 0, position: int = 0
) -> Iterator[tuple]:
    """Yield (depth, position in level, feature, threshold) for each parsed debug-string node, in preorder.

    For a leaf, the feature is None and the last element is its prediction.
    """
    feature, threshold, value = next(nodes)
    yield depth, position, int(feature) if feature else None, float(threshold or value)
    if feature:
        yield from _iter_node_positions(nodes, depth + 1, 2 * position)
        yield from _iter_node_positions(nodes, depth + 1, 2 * position + 1)


def extract_trees(model: GBTClassificationModel) -> tuple[list[Tree], list[np.ndarray]]:
    """Return a model's trees, with only the fields needed for scoring, and each feature's sorted split thresholds."""
    tree_strings = model.toDebugString.split("  Tree ")[1:]
    parsed_trees = [
        list(_iter_node_positions(iter(_DEBUG_NODE_PATTERN.findall(text))))
        for text in tree_strings
    ]
    splits = {
        (feature, value)
        for nodes in parsed_trees
        for *_, feature, value in nodes
        if feature is not None
    }
    thresholds = [
        np.sort([value for feature, value in splits if feature == i])
        for i in range(model.numFeatures)
    ]
    trees = []
    for nodes, weight in zip(parsed_trees, model.treeWeights, strict=True):
        height = max(depth for depth, *_ in nodes)
        levels = tuple([None] * (1 << depth) for depth in range(height))
        leaf_values = np.zeros(1 << height)
        for depth, position, feature, value in nodes:
            if feature is None:
                leaf_values[position << (height - depth)] = value
            else:
                levels[depth][position] = Split(
                    feature, int(thresholds[feature].searchsorted(value))
                )
        trees.append(Tree(len(trees), weight, levels, leaf_values))
    return trees, thresholds
