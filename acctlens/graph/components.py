"""Connected components of the account graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.graph.hierarchy import Hierarchy
from acctlens.operators.cohorts import label_accounts
from acctlens.operators.screening import Watchlist
from acctlens.plans.scratch import materialize, materialize_measured
from acctlens.plans.skew import Salting


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    pairs = edges.where("src != dst").selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    return materialize_measured(pairs.toDF("src", "dst").distinct(), "count(*)")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_exprs = (
        f"struct(xxhash64({seed}, {col}) AS draw, {col} AS id)"
        for col in ("node", "other")
    )
    return (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
        .groupBy("node")
        .agg(F.expr(f"min(least({', '.join(hash_exprs)})).id AS parent"))
    )


def connected_components(account_pairs: DataFrame) -> DataFrame:
    """Return ``(acct, root)`` for each account with a ``(from_acct, to_acct)`` edge to another.

    Two accounts are connected if and only if they have the same root. Uses randomised contraction
    (Boegeholz, Brand and Todor, 2020): each node's parent is the node with the lowest hash among
    itself and its neighbours, and the parents become the next graph's nodes. Each iteration shrinks
    the graph by a constant factor, so even a long chain needs only O(log n) iterations.
    """
    hierarchy = Hierarchy()
    edges, edge_count = _deduplicate_edges(
        account_pairs.selectExpr("from_acct AS src", "to_acct AS dst")
    )
    for seed in count():
        parents = _find_min_neighbours(edges, seed)
        edges, edge_count = _deduplicate_edges(
            hierarchy.contract(edges, edge_count, parents)
        )
        if edge_count == 0:
            break
    return hierarchy.roots().withColumnRenamed("node", "acct")


def _add_component_aggregates(members: DataFrame, *aggregates: str) -> DataFrame:
    """Join per-``root`` aggregates to each member, salting as one component may hold most rows."""
    members, member_count = materialize_measured(members, "count(*)")
    component_stats = members.groupBy("root").agg(*exprs(*aggregates))
    salting = Salting.of(members, ["root"], at_most=member_count)
    return salting.join(members.select("acct", "root"), component_stats).drop("root")


def find_alert_rings(transfers: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return each watchlisted account's ring: its connected component in the watchlist subgraph."""
    watchlist_edges = materialize(
        watchlist.route(transfers.select("from_acct", "to_acct"))
        .where("route = 'both'")
        .groupBy("from_acct", "to_acct")
        .count()
    )
    sent_counts = watchlist_edges.groupBy(F.expr("from_acct AS acct")).agg(
        F.expr("sum(count) AS sent")
    )
    members = (
        watchlist.entries.join(connected_components(watchlist_edges), "acct", "left")
        .join(sent_counts, "acct", "left")
        .selectExpr("acct", "coalesce(root, acct) AS root", "coalesce(sent, 0) AS sent")
    )
    return _add_component_aggregates(
        members,
        "min(acct) AS ring_id",
        "count(*) AS ring_size",
        "sum(sent) AS ring_transfers",
    )


def same_owner_groups(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the owner group of each account linked to another by a same-owner transfer."""
    members = label_accounts(
        connected_components(transfers.where("is_self_txn = 'Y'")), alerts
    )
    return _add_component_aggregates(
        members,
        "min(acct) AS owner_id",
        "count(*) AS group_size",
        "sum(label) AS alerted_accounts",
    )
