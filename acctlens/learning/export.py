"""Conversion of Newton-boosted trees to an MLlib model via MLlib's persistence format."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from acctlens import filesystem
from acctlens.learning.binned import Bins
from acctlens.learning.newton import Node, Tree
from acctlens.plans.scratch import scratch_folder, scratch_scope


def _get_split_rule(node: Node, bins: Bins) -> tuple[int, list[float], int]:
    """Return the split's feature index, left categories or threshold, and number of categories."""
    if node.left < 0:
        return -1, [], -1
    left_bins = np.flatnonzero(node.goes_left)
    edges = bins.edges[node.feature]
    if node.feature in bins.categorical:
        return node.feature, left_bins.astype(float).tolist(), len(edges) + 1
    return node.feature, [float(edges[left_bins[-1]])], -1


def _iter_node_records(tree: Tree, bins: Bins) -> Iterator[dict]:
    """Yield an MLlib record for each node.

    Impurity is the variance of the Newton steps below a node, which reproduces the training gains.
    """
    node_scores = [node.slope * node.step for node in tree]
    sum_squares = node_scores.copy()
    for node_id, node in reversed(list(enumerate(tree))):
        is_split = node.left >= 0
        children = slice(node.left, node.left + 2)
        if is_split:
            sum_squares[node_id] = sum(sum_squares[children])
        yield {
            "id": node_id,
            "prediction": node.step,
            "impurity": (
                (sum_squares[node_id] - node_scores[node_id]) / node.curvature
                if is_split
                else 0.0
            ),
            "impurityStats": [node.curvature, node.slope, sum_squares[node_id]],
            "rawCount": int(node.rows),
            "gain": (
                (sum(node_scores[children]) - node_scores[node_id]) / node.curvature
                if is_split
                else -1
            ),
            "leftChild": node.left,
            "rightChild": node.left + is_split,
            "split": _get_split_rule(node, bins),
        }


@scratch_scope()
def as_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], bins: Bins, like: GBTClassificationModel
) -> GBTClassificationModel:
    """Convert ``trees`` to an MLlib model with unit tree weights, using ``like`` as a template."""
    scratch_dir = scratch_folder(spark, "trees")
    like.write().save(f"{scratch_dir}/like")

    def write_parquet(name: str, rows: list[tuple]) -> None:
        schema = spark.read.parquet(f"{scratch_dir}/like/{name}").schema
        table = pa.Table.from_struct_array(pa.array(rows, to_arrow_type(schema)))
        spark.createDataFrame(table, schema).write.parquet(
            f"{scratch_dir}/model/{name}"
        )

    tree_metadata = spark.read.parquet(f"{scratch_dir}/like/treesMetadata").first()[1]
    write_parquet(
        "treesMetadata",
        [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))],
    )
    write_parquet(
        "data",
        [
            (tree_id, record)
            for tree_id, tree in enumerate(trees)
            for record in _iter_node_records(tree, bins)
        ],
    )
    metadata = json.loads(spark.read.text(f"{scratch_dir}/like/metadata").first().value)
    metadata_json = json.dumps(metadata | {"numTrees": len(trees)})
    filesystem.write_text(
        spark, f"{scratch_dir}/model/metadata/part-00000", metadata_json
    )
    return GBTClassificationModel.load(f"{scratch_dir}/model")
