"""Extract root-to-leaf decision paths from the node tables of saved MLlib models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DEPTH = 30

# Sentinel feature index for the base value, which is the root node's mean label.
BASE_AXIS = -1

_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<id int, prediction double, leftChild int,
    rightChild int, split struct<featureIndex int>>"""

# Node ids are in preorder, so a leaf is in the right subtree if and only if its id >= rightChild.
_NEXT_CHILD_SQL = (
    "if(leaf.id < way.node.rightChild, way.node.leftChild, way.node.rightChild)"
)
_PATH_TO_LEAF_SQL = f"""aggregate(
    sequence(1, {MAX_DEPTH}),
    struct(nodes[0] AS node, array(struct({BASE_AXIS} AS axis, nodes[0].prediction AS move)) AS moves),
    (way, level) -> if(way.node.id = leaf.id, way, struct(
        nodes[{_NEXT_CHILD_SQL}] AS node,
        array_append(way.moves, struct(
            way.node.split.featureIndex AS axis,
            nodes[{_NEXT_CHILD_SQL}].prediction - way.node.prediction AS move)) AS moves))).moves"""


def read_leaf_contributions(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the decision path contributions (`moves`) for each `horizon`, `tree` and `leaf`.

    Each contribution holds the split feature's index (`axis`) and the change in mean label (`move`).
    Each folder holds one ensemble and is named after its horizon. Leaves are indexed left to right.
    """
    horizon_expr = "int(split_part(_metadata.file_path, '/', -3)) AS horizon"
    saved_nodes = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
        *(f"{folder}/data" for folder in folders)
    )
    trees = saved_nodes.selectExpr(horizon_expr, "treeID AS tree", "nodeData").groupBy(
        "horizon", "tree"
    )
    paths_expr = f"transform(filter(nodes, node -> node.leftChild < 0), leaf -> {_PATH_TO_LEAF_SQL})"
    nodes = trees.agg(F.sort_array(F.collect_list("nodeData")).alias("nodes"))
    return nodes.selectExpr(
        "horizon", "tree", f"posexplode({paths_expr}) AS (leaf, moves)"
    )
