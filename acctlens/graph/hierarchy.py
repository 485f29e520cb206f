"""Graph contraction, and resolution of the original nodes to their roots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.plans.skew import Salting

_ENDPOINTS = ("src", "dst")


def with_parents(edges: DataFrame, edge_count: int, parents: DataFrame) -> DataFrame:
    """Add ``src_parent`` and ``dst_parent`` to the edges from a ``(node, parent)`` lookup table."""
    joined = edges
    for col in _ENDPOINTS:
        lookup = parents.select(
            F.col("node").alias(col), F.col("parent").alias(f"{col}_parent")
        )
        joined = Salting.of(edges, [col], at_most=edge_count).join(joined, lookup)
    return joined


def map_endpoints_to_parents(
    edges: DataFrame, edge_count: int, parents: DataFrame
) -> DataFrame:
    joined = with_parents(edges, edge_count, parents).drop(*_ENDPOINTS)
    return joined.withColumnsRenamed({f"{col}_parent": col for col in _ENDPOINTS})


class Hierarchy:
    """The ``(node, parent)`` mappings for each level of a graph contraction."""

    def __init__(self) -> None:
        self._levels: list[tuple[DataFrame, int]] = []

    def contract(
        self, edges: DataFrame, edge_count: int, parents: DataFrame
    ) -> DataFrame:
        """Record a level and return the edges with each endpoint replaced by its parent."""
        self._levels.append((parents, 2 * edge_count))
        return map_endpoints_to_parents(edges, edge_count, parents)

    def roots(self) -> DataFrame:
        """Return ``(node, root)`` for the first-level nodes, joining the smallest levels first."""
        *lower_levels, (roots, _) = self._levels
        for parents, max_nodes in reversed(lower_levels):
            salting = Salting.of(parents, ["parent"], at_most=max_nodes)
            joined = salting.join(parents, roots.toDF("parent", "root"), "left")
            roots = joined.selectExpr("node", "coalesce(root, parent)")
        return roots.toDF("node", "root")
