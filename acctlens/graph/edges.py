"""Edge lists of the account graph, with transfer counts and amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.operators.ledger import UNORDERED_PAIR, sum_amount_where, to_legs
from acctlens.plans.ordering import top_n_per_group
from acctlens.plans.scratch import ScratchChain, materialize_measured
from acctlens.plans.skew import AccountSet, Salting


def build_directed_edges(transfers: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` edges weighted by transfer count, excluding self-loops."""
    return (
        transfers.where("from_acct != to_acct")
        .groupBy(*exprs("from_acct AS src", "to_acct AS dst"))
        .agg(F.expr("count(*) AS weight"))
    )


def mutual_edges(transfers: DataFrame) -> DataFrame:
    """Return symmetric ``(src, dst, weight)`` edges weighted by leg count per counterparty.

    Each transfer is shuffled once, keyed by its unordered pair. A transfer from an account to
    itself counts as two legs on a self-loop.
    """
    edges_expr = """IF(low = high,
        array(struct(low AS src, high AS dst, 2 * count AS weight)),
        array(struct(low AS src, high AS dst, count AS weight),
              struct(high AS src, low AS dst, count AS weight)))"""
    valid_transfers = transfers.where("from_acct IS NOT NULL AND to_acct IS NOT NULL")
    return (
        valid_transfers.groupBy(*exprs(*UNORDERED_PAIR))
        .count()
        .selectExpr(f"inline({edges_expr})")
    )


class Adjacency:
    """Edges partitioned once by ``src``, so each iteration shuffles only nodes and messages.

    A hub's edges are salted across partitions. The partitioned edges are cached and backed by a
    materialized table, from which lost partitions are recomputed. Use as a context manager to
    release both.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._versions = ScratchChain()
        self._lay_out(edges)

    def _lay_out(self, edges: DataFrame) -> None:
        with self._versions.step():
            self.edges, self.size = materialize_measured(edges, "count(*)")
            self._salting = Salting.of(self.edges, ["src"], at_most=self.size)
        salted = self._salting.spread(self.edges)
        keys = self._salting.join_keys
        self._layout = salted.repartition(*keys).sortWithinPartitions(*keys).persist()

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *exc_info) -> None:
        self._layout.unpersist()
        self._versions.close()

    def narrow_to(self, edges: DataFrame) -> None:
        """Replace ``self.edges`` with the given subset and release the previous version."""
        self._layout.unpersist()
        self._lay_out(edges)

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join ``nodes`` to their outgoing edges on ``src``."""
        return self._layout.join(
            self._salting.replicate(nodes), self._salting.join_keys
        )


def compute_counterparty_flows(transfers: DataFrame) -> DataFrame:
    """Return the forward and reverse flow in TWD for each directed edge.

    Both directions are aggregated by unordered pair to avoid a self-join of the edges.
    """

    def build_flow_expr(condition: str) -> str:
        return f"""struct(
            count_if({condition}) AS transfers,
            {sum_amount_where(condition)} AS amount,
            min(IF({condition}, txn_date, NULL)) AS first_day,
            max(IF({condition}, txn_date, NULL)) AS last_day)"""

    return (
        transfers.where("from_acct != to_acct")
        .selectExpr("*", "from_acct < to_acct AS ascends")
        .groupBy(*exprs(*UNORDERED_PAIR))
        .agg(
            *exprs(
                f"{build_flow_expr('ascends')} AS up",
                f"{build_flow_expr('NOT ascends')} AS down",
            )
        )
        .selectExpr(
            "stack(2, low, high, up, down, high, low, down, up)"
            " AS (from_acct, to_acct, along, back)"
        )
        .where("along.transfers > 0")
        .selectExpr(
            "from_acct",
            "to_acct",
            "along.transfers AS txn_count",
            "along.amount AS amt_twd_sum",
            "along.first_day",
            "along.last_day",
            "back.transfers AS reverse_count",
            "back.amount AS reverse_amt_twd_sum",
        )
    )


def top_counterparties(
    transfers: DataFrame, alerts: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each account's most frequent counterparties, with their leg share and alert status."""
    pairs = mutual_edges(transfers).toDF("acct", "partner", "leg_count")
    totals = pairs.groupBy("acct").agg(F.expr("sum(leg_count) AS all_legs"))
    top_pairs = (
        top_n_per_group(pairs, ["acct"], [F.desc("leg_count"), "partner"], top_n)
        .join(totals, "acct")
        .selectExpr(
            "acct", "place", "partner", "leg_count", "leg_count / all_legs AS leg_share"
        )
    )
    alerted = AccountSet.of(alerts)
    return alerted.flag(
        top_pairs, {"partner_alerted": "partner"}, skewed_like=to_legs(transfers)
    )
