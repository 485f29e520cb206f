"""Integer indices for account ids, for graph searches that shuffle the same edges repeatedly."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.graph.hierarchy import map_endpoints_to_parents
from acctlens.operators.ledger import active_accounts
from acctlens.plans.ordering import with_row_number
from acctlens.plans.scratch import materialize, materialize_measured
from acctlens.plans.skew import Salting


def _fingerprint(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


class AccountIndex:
    """A 1-based index of the accounts in the transfers, ordered by id to preserve tie-breaking.

    Edges are joined to the index on a hash of the account id, so ids are never shuffled with them.
    The hash is checked for collisions first, and the next seed is tried if there are any.
    """

    def __init__(self, transfers: DataFrame) -> None:
        self._transfers = transfers
        self.accounts = materialize(
            with_row_number(active_accounts(transfers), ["acct"], "node")
        )
        self._seed = next(filter(self._tells_apart, count()))

    def _tells_apart(self, seed: int) -> bool:
        hash_counts = self.accounts.groupBy(_fingerprint("acct", seed)).count()
        return hash_counts.where("count > 1").isEmpty()

    def _hashed(self, edges: DataFrame) -> DataFrame:
        return edges.withColumns(
            {col: _fingerprint(col, self._seed) for col in ("src", "dst")}
        )

    def _looked_up(self, hashed_edges: DataFrame) -> DataFrame:
        index_lookup = self.accounts.select(_fingerprint("acct", self._seed), "node")
        materialized, edge_count = materialize_measured(hashed_edges, "count(*)")
        return map_endpoints_to_parents(
            materialized, edge_count, index_lookup.toDF("node", "parent")
        )

    def edges(self, edges: DataFrame) -> DataFrame:
        """Replace ``src`` and ``dst`` with node indices. Both accounts must be in the index."""
        return self._looked_up(self._hashed(edges))

    def mutual_edges(self) -> DataFrame:
        """Return symmetric ``(src, dst, weight)`` transfer counts, excluding self-loops."""
        edges = self._transfers.selectExpr("from_acct AS src", "to_acct AS dst").where(
            "src != dst"
        )
        pair_keys = exprs("least(src, dst) AS src", "greatest(src, dst) AS dst")
        pairs = self._looked_up(self._hashed(edges).groupBy(*pair_keys).count())
        return pairs.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)", "count AS weight"
        )

    def numbers_of(self, accounts: DataFrame) -> DataFrame:
        """Return the given accounts' distinct indices as ``acct``, skipping unknown accounts."""
        matched = self.accounts.join(
            accounts.select("acct").distinct(), "acct", "left_semi"
        )
        return materialize(matched.selectExpr("node AS acct"))

    def named(self, df: DataFrame, other: str, everyone: bool = False) -> DataFrame:
        """Map the indices in ``acct`` (unique per row) and column ``other`` back to account ids.

        If ``everyone`` is set, accounts missing from ``df`` are included with null values.
        """
        materialized, row_count = materialize_measured(
            df.withColumnRenamed("acct", "node"), "count(*)"
        )
        id_lookup = self.accounts.selectExpr(f"node AS {other}", "acct AS _id")
        joined = Salting.of(materialized, [other], at_most=row_count).join(
            materialized, id_lookup
        )
        resolved = self.accounts.join(joined, "node", "left" if everyone else "inner")
        return resolved.withColumn(other, F.col("_id")).select(df.columns)
