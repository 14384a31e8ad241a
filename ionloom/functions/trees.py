"""Decision tree ensembles, evaluated as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ionloom.functions.columns import all_not_null


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows with `feature` < `threshold` go to `below`, the rest to `above`. Leaves are floats."""

    feature: str
    threshold: float
    below: Split | float
    above: Split | float


@dataclass(frozen=True)
class TreeEnsemble:
    """Scores rows as the sum of one leaf value per tree; higher means more likely a target."""

    inputs: Sequence[str]
    trees: Sequence[Split | float]

    def score(self) -> Column:
        """Return the score of each row, or null if any feature is null, even one that no tree uses."""
        # With a plain sum, codegen would put all trees in a single method too large for the JVM to compile.
        leaf_values = F.expr(f"array({', '.join(map(_node_to_sql, self.trees))})")
        return F.when(
            all_not_null(self.inputs),
            F.aggregate(leaf_values, F.lit(0.0), lambda acc, x: acc + x),
        )


def _node_to_sql(node: Split | float) -> str:
    if isinstance(node, Split):
        return f"if(`{node.feature}` < {node.threshold!r}D, {_node_to_sql(node.below)}, {_node_to_sql(node.above)})"
    return f"{node!r}D"
