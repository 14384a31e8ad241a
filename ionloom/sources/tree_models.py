"""Persistence for tree ensembles, stored in `model_trees` as one row per split or leaf node.

Node 0 is the root of each tree. A split has a `feature`, a `threshold` and the child nodes `below` and `above`;
a leaf has only a `value`. Trees trained with other libraries can also be stored in this format.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.trees import Split, TreeEnsemble
from ionloom.schemas import MODEL_TREES
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df

# Models are embedded in the query plan, so any that exceed these limits are rejected.
MAX_NODES = 200_000
MAX_DEPTH = 40


def find_ensembles(
    nodes: DataFrame, model_ids: Sequence[str], inputs: Sequence[str]
) -> dict[str, TreeEnsemble]:
    """Load the models in `model_ids` that exist in `nodes`. Raises on a malformed tree or a feature not in `inputs`."""
    rows = nodes.filter(F.col("model_id").isin(*model_ids)).take(MAX_NODES + 1)
    if len(rows) > MAX_NODES:
        raise ValueError(f"models {list(model_ids)} have more than {MAX_NODES} nodes")
    stored_ids = {row.model_id for row in rows}
    return {
        model_id: _parse_ensemble(
            model_id, [row for row in rows if row.model_id == model_id], inputs
        )
        for model_id in stored_ids
    }


def _parse_ensemble(
    model_id: str, rows: list[Row], inputs: Sequence[str]
) -> TreeEnsemble:
    required_features = {
        feature for row in rows for feature in (*(row.inputs or ()), row.feature)
    } - {None}
    if missing_features := sorted(required_features - set(inputs)):
        raise ValueError(
            f"model {model_id!r} names inputs that the data lacks: {missing_features}"
        )
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    try:
        for row in rows:
            if (
                row.tree_no is None
                or trees[row.tree_no].setdefault(row.node_no, row) != row
            ):
                raise ValueError(
                    f"node {row.node_no} belongs to no tree or has rows that contradict each other"
                )
        return TreeEnsemble(
            sorted(required_features),
            [_build_tree(trees[tree_no]) for tree_no in sorted(trees)],
        )
    except ValueError as error:
        raise ValueError(f"model {model_id!r} has a broken tree: {error}") from None


def _build_tree(nodes: dict[int, Row]) -> Split | float:
    """Build a tree, popping each visited node from `nodes` to detect cycles, shared nodes and missing nodes."""

    def build_subtree(node_no: int | None, depth: int) -> Split | float:
        if node_no not in nodes or depth > MAX_DEPTH:
            raise ValueError(
                f"node {node_no} is missing, reached twice or deeper than {MAX_DEPTH}"
            )
        node = nodes.pop(node_no)
        if {node.feature, node.threshold, node.below, node.above} == {
            None
        } and _is_finite(node.value):
            return node.value
        if (
            node.feature is None
            or node.value is not None
            or not _is_finite(node.threshold)
        ):
            raise ValueError(f"node {node_no} is neither a split nor a leaf")
        return Split(
            node.feature,
            node.threshold,
            build_subtree(node.below, depth + 1),
            build_subtree(node.above, depth + 1),
        )

    root = build_subtree(0, 0)
    if nodes:
        raise ValueError(f"nothing leads to the nodes {list(nodes)}")
    return root


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def build_model_trees_df(
    spark: SparkSession, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Convert the models to a DataFrame with the `model_trees` schema, numbering each tree's nodes breadth-first."""
    records = []
    for model_id, model in models.items():
        for tree_no, root in enumerate(model.trees):
            queue = [root]
            for node_no, node in enumerate(queue):
                fields = (None, None, None, None, node)
                if isinstance(node, Split):
                    fields = (
                        node.feature,
                        node.threshold,
                        len(queue),
                        len(queue) + 1,
                        None,
                    )
                    queue += [node.below, node.above]
                records.append(
                    (model_id, tree_no, node_no, *fields, list(model.inputs))
                )
    return create_local_df(spark, records, MODEL_TREES)


def save_ensembles(
    output: OutputStore, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Upsert the models into `model_trees` and return their rows. Other models are left unchanged."""
    if conflicting_ids := sorted(
        output.split("model_weights", "model_id").subfolders(models)
    ):
        raise ValueError(
            f"the ids {conflicting_ids} belong to linear models in {output.folder}"
        )
    return output.replace(
        "model_trees",
        build_model_trees_df(output.spark, models),
        list(models),
        by="model_id",
    )
