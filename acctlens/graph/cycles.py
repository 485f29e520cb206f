"""Detection of directed three-account cycles in the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.graph.edges import build_directed_edges
from acctlens.operators.cohorts import label_accounts
from acctlens.plans.scratch import materialize, materialize_measured
from acctlens.plans.skew import Salting

_CYCLE_NODE_COLUMNS = ("src", "dst", "top")


def _join_endpoints(
    edges: DataFrame, edge_count: int, src_attrs: DataFrame, dst_attrs: DataFrame
) -> DataFrame:
    src_salting, dst_salting = (
        Salting.of(edges, [col], at_most=edge_count) for col in ("src", "dst")
    )
    return dst_salting.join(src_salting.join(edges, src_attrs), dst_attrs)


def _rank_edges(edges: DataFrame, edge_count: int, nodes: DataFrame) -> DataFrame:
    """Map endpoints to node indices and set ``climbs`` where ``src`` ranks below ``dst``."""
    endpoint_ranks = (
        nodes.selectExpr(f"acct AS {col}", f"struct(degree, node) AS {col}_rank")
        for col in ("src", "dst")
    )
    return _join_endpoints(edges, edge_count, *endpoint_ranks).selectExpr(
        "src_rank.node AS src",
        "dst_rank.node AS dst",
        "weight",
        "src_rank < dst_rank AS climbs",
    )


def _find_closing_nodes(ranked_edges: DataFrame, edge_count: int) -> DataFrame:
    """Return a row per edge and ``top``, a node that closes a cycle and outranks both endpoints."""

    def collect_neighbours(
        condition: str, node_col: str, neighbour_col: str
    ) -> DataFrame:
        weight_map = F.expr(
            f"map_from_entries(collect_list(struct({neighbour_col}, weight)))"
        )
        return ranked_edges.where(condition).groupBy(node_col).agg(weight_map)

    payers = collect_neighbours("NOT climbs", "dst", "src").toDF("src", "payers")
    payees = collect_neighbours("climbs", "src", "dst").toDF("dst", "payees")
    return (
        _join_endpoints(ranked_edges, edge_count, payers, payees)
        .selectExpr(
            "*", "explode(array_intersect(map_keys(payers), map_keys(payees))) AS top"
        )
        .selectExpr(
            *_CYCLE_NODE_COLUMNS,
            "least(weight, payees[top], payers[top]) AS weakest_edge_count",
        )
    )


def _resolve_cycle_accounts(
    cycles: DataFrame, cycle_count: int, nodes: DataFrame
) -> DataFrame:
    """Map node indices back to account ids and rotate each cycle to start at the smallest id."""
    resolved = cycles
    for col in _CYCLE_NODE_COLUMNS:
        account_lookup = nodes.selectExpr(
            f"node AS {col}", f"acct AS {col}_acct", f"label AS {col}_label"
        )
        resolved = Salting.of(cycles, [col], at_most=cycle_count).join(
            resolved, account_lookup
        )
    acct_cols = [f"{col}_acct" for col in _CYCLE_NODE_COLUMNS]
    rotations = (F.array(*acct_cols[i:], *acct_cols[:i]) for i in range(len(acct_cols)))
    return resolved.withColumn("ring", F.least(*rotations)).selectExpr(
        "ring[0] AS acct_a",
        "ring[1] AS acct_b",
        "ring[2] AS acct_c",
        "weakest_edge_count",
        "src_label + dst_label + top_label AS alerted_members",
    )


def find_three_account_cycles(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return every directed three-account cycle, starting from its smallest account id.

    Accounts are ranked by degree, and adjacency lists hold only higher-ranked neighbours. With m
    edges, no list is longer than sqrt(2m), and the lists of hubs are nearly empty. Each cycle is
    found once, on the edge opposite its highest-ranked account: that account is both a payee of
    the edge's receiver and a payer of its sender. Neighbour pairs are never generated. The lists
    are shuffled with the edges, so they hold node indices; ids are restored only for the cycles.
    """
    edges, row_count = materialize_measured(build_directed_edges(transfers), "count(*)")
    degrees = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (acct, pays)")
        .groupBy("acct")
        .agg(
            *exprs(
                "count(*) AS degree", "bool_or(pays) AND bool_or(NOT pays) AS passes_on"
            )
        )
        .where("passes_on")
    )
    labelled = label_accounts(degrees, alerts)
    nodes = materialize(labelled.withColumn("node", F.monotonically_increasing_id()))
    ranked_edges, row_count = materialize_measured(
        _rank_edges(edges, row_count, nodes), "count(*)"
    )
    cycles, row_count = materialize_measured(
        _find_closing_nodes(ranked_edges, row_count), "count(*)"
    )
    return _resolve_cycle_accounts(cycles, row_count, nodes)
