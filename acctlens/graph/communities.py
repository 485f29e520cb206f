"""Account community detection using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted into a single node, and the process repeats on the smaller graph. Modularity discounts
the expected edges of a high-degree account, so a payment processor does not collapse the whole
graph into one community, as it would under plain label propagation.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.graph.components import connected_components
from acctlens.graph.edges import Adjacency
from acctlens.graph.hierarchy import Hierarchy, with_parents
from acctlens.graph.numbering import AccountIndex
from acctlens.operators.cohorts import label_accounts
from acctlens.plans.ordering import with_row_number
from acctlens.plans.scratch import materialize, materialize_measured
from acctlens.plans.shipping import ship_package
from acctlens.plans.skew import Salting

# The percentage of nodes that may move in one sweep. If all moved at once, neighbours would swap.
_ACTIVE_NODE_PERCENT = 60
# Simultaneous moves can cancel out, so a single low-gain sweep does not imply convergence.
_MAX_LOW_GAIN_SWEEPS = 2
# Each task holds its candidate rows in memory, at about 150 bytes per row.
_FEWEST_OFFERS_PER_TASK = 100_000
_MOST_OFFERS_PER_TASK = 1_000_000
_CANDIDATE_SCHEMA = """node long, strength long, gain double, is_own boolean, community long,
    former long, held double"""


def _find_group_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def _combine_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> list[pa.RecordBatch]:
    """Combine a task's candidates into at most one batch, pre-aggregating if a hub has too many."""
    buffered = []
    num_rows = 0
    row_limit = 2 * _MOST_OFFERS_PER_TASK
    for batch in filter(len, batches):
        buffered.append(batch)
        if (num_rows := num_rows + len(batch)) > row_limit:
            keys = [name for name in batch.schema.names if name != "weight"]
            aggregated = (
                pa.Table.from_batches(buffered)
                .group_by(keys)
                .aggregate([("weight", "sum")])
            )
            aggregated = aggregated.rename_columns({"weight_sum": "weight"}).select(
                batch.schema.names
            )
            buffered = aggregated.cast(batch.schema).to_batches()
            num_rows = len(aggregated)
            row_limit = max(row_limit, 2 * num_rows)
    return (
        pa.Table.from_batches(buffered).combine_chunks().to_batches()
        if buffered
        else []
    )


def _select_best_communities(
    total_weight: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each node's candidate weights by community and pick max ``(gain, is_own, community)``.

    Each node has a zero-weight row carrying its ``strength`` and current community. For a hub,
    that row is replicated once for each of its salts in the partition.
    """
    if not (combined := _combine_candidate_batches(batches)):
        return
    [candidates] = combined
    nodes, communities = (
        candidates[name].dictionary_encode() for name in ("node", "community")
    )
    node_idx = nodes.indices.to_numpy().astype(np.int64)
    community, volume, weight, strength, is_active = (
        candidates[name].to_numpy(zero_copy_only=False)
        for name in ("community", "volume", "weight", "strength", "is_drawn")
    )
    state_rows = np.flatnonzero(strength >= 0)
    state_rows = state_rows[np.unique(node_idx[state_rows], return_index=True)[1]]
    strength = strength[state_rows]
    current_community = community[state_rows]

    group_key = node_idx * len(communities.dictionary) + communities.indices.to_numpy()
    order = group_key.argsort()
    starts = _find_group_starts(group_key[order])
    weight = np.add.reduceat(weight[order], starts)
    first_rows = order[starts]
    node_idx = node_idx[first_rows]
    community = community[first_rows]
    volume = volume[first_rows]

    is_current = community == current_community[node_idx]
    starts = _find_group_starts(node_idx)
    gain = weight - (strength / total_weight)[node_idx] * (
        volume - is_current * strength[node_idx]
    )
    current_gain = gain[is_current]
    best_gain = np.where(
        is_active[state_rows], np.maximum.reduceat(gain, starts), current_gain
    )
    best_community = np.maximum.reduceat(
        np.where(gain == best_gain[node_idx], community, community.min()), starts
    )
    is_unchanged = best_gain == current_gain
    yield pa.record_batch(
        {
            "node": nodes.dictionary,
            "strength": strength,
            "gain": best_gain,
            "is_own": is_unchanged,
            "community": np.where(is_unchanged, current_community, best_community),
            "former": current_community,
            "held": current_gain / total_weight,
        }
    )


def _run_sweep(
    graph: Adjacency,
    members: DataFrame,
    hub_salting: Salting,
    node_count: int,
    total_weight: int,
    sweep_id: int,
) -> DataFrame:
    """Move the nodes sampled for ``sweep_id`` to their best community.

    ``former`` is a node's community before the sweep, and ``held`` its modularity contribution
    there. Candidates are shuffled once. Hub candidates are salted by community to spread them
    across tasks.
    """
    volumes = members.groupBy("community").agg(F.expr("sum(strength) AS volume"))
    members_with_volume = Salting.of(members, ["community"], at_most=node_count).join(
        members, volumes
    )
    candidates = graph.follow(
        members_with_volume.selectExpr("node AS src", "community", "volume")
    ).selectExpr("dst AS node", "-1L AS strength", "community", "volume", "weight")
    state_rows = hub_salting.replicate(
        members_with_volume.selectExpr("*", "0L AS weight")
    )
    num_rows = graph.size + node_count
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_rows / _FEWEST_OFFERS_PER_TASK, parallelism),
        num_rows / _MOST_OFFERS_PER_TASK,
    )
    assignments = (
        hub_salting.spread(candidates, by="community")
        .unionByName(state_rows)
        .repartition(ceil(num_partitions), *hub_salting.join_keys)
        .selectExpr(
            "*",
            f"pmod(xxhash64({sweep_id}, node), 100) < {_ACTIVE_NODE_PERCENT} AS is_drawn",
        )
        .mapInArrow(partial(_select_best_communities, total_weight), _CANDIDATE_SCHEMA)
    )
    if not hub_salting.is_needed:
        return assignments.drop("gain", "is_own")
    # A task without the candidates for a hub's current community can only underestimate its gain.
    assignments = materialize(hub_salting.mark(assignments, "is_hub"))
    agg_exprs = exprs(
        "max(struct(gain, is_own, community)).community AS community",
        "max(held) AS held",
    )
    hub_assignments = (
        assignments.where("is_hub")
        .groupBy("node", "strength", "former")
        .agg(*agg_exprs)
    )
    return (
        assignments.where("NOT is_hub")
        .select(hub_assignments.columns)
        .union(hub_assignments)
    )


def _move_nodes(
    edges: DataFrame, size: int, sweep_ids: Iterator[int], tolerance: float
) -> tuple[DataFrame, float]:
    """Sweep from singleton communities to convergence. Return ``(node, parent)`` and the gain."""
    singletons = edges.groupBy(*exprs("src AS node", "src AS community"))
    members, node_count, total_weight = materialize_measured(
        singletons.agg(F.expr("sum(weight) AS strength")), "count(*)", "sum(strength)"
    )
    hub_salting = Salting.of(edges, ["dst"], at_most=min(size, node_count)).on("node")
    # Start the counter at -1 because the first sweep only measures the baseline, with no gain.
    best_assignments = members.select("node", "community")
    best_gain = 0.0
    low_gain_sweeps = -1
    with Adjacency(edges.where("src != dst")) as graph:
        while graph.size and low_gain_sweeps < _MAX_LOW_GAIN_SWEEPS:
            assignments, gain = materialize_measured(
                _run_sweep(
                    graph,
                    members,
                    hub_salting,
                    node_count,
                    total_weight,
                    next(sweep_ids),
                ),
                "sum(held)",
            )
            members = assignments.drop("former", "held")
            low_gain_sweeps = (
                0 if gain >= best_gain + tolerance else low_gain_sweeps + 1
            )
            if gain > best_gain:
                best_assignments, best_gain = assignments.select("node", "former"), gain
    return best_assignments.toDF("node", "parent"), best_gain


def _split_disconnected_communities(
    edges: DataFrame, size: int, parents: DataFrame
) -> DataFrame:
    """Split communities into connected components, as moving a bridge node can disconnect them."""
    internal_edges = with_parents(edges.where("src < dst"), size, parents).where(
        "src_parent = dst_parent"
    )
    return connected_components(
        internal_edges.selectExpr("src AS from_acct", "dst AS to_acct")
    )


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return ``(node, community)`` for symmetric ``(src, dst, weight)`` edges, omitting singletons.

    Sweeps and levels repeat until the modularity gain falls below ``tolerance``. Every community
    is internally connected. All three input columns must be of type long.
    """
    ship_package(edges.sparkSession)
    original_graph = level_edges, size = materialize_measured(edges, "count(*)")
    hierarchy, sweep_ids = Hierarchy(), count()
    while True:
        parents, gain = _move_nodes(level_edges, size, sweep_ids, tolerance)
        contracted = hierarchy.contract(level_edges, size, parents).groupBy(
            "src", "dst"
        )
        if gain < tolerance:
            break
        level_edges, size = materialize_measured(
            contracted.agg(F.expr("sum(weight) AS weight")), "count(*)"
        )
    assignments = materialize(hierarchy.roots().toDF("node", "parent"))
    return _split_disconnected_communities(*original_graph, assignments).toDF(
        "node", "community"
    )


def rank_account_communities(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's community, ranked from 1 by descending share of alerted accounts.

    A community's id is its smallest account id. Ties rank the larger community first, and an
    account with no counterparties forms a singleton community. Accounts are mapped to integer
    indices first to avoid shuffling string ids during community detection.
    """
    account_index = AccountIndex(transfers)
    accounts = label_accounts(account_index.accounts, alerts)
    edges = account_index.mutual_edges()
    members, size = materialize_measured(
        accounts.join(find_communities(edges), "node", "left").selectExpr(
            "acct", "label", "coalesce(community, -node) AS community"
        ),
        "count(*)",
    )
    community_stats = members.groupBy("community").agg(
        *exprs(
            "min(acct) AS community_id",
            "count(*) AS community_size",
            "sum(label) AS alerted_accounts",
            "avg(label) AS alert_share",
        )
    )
    order = [F.desc("alert_share"), F.desc("community_size"), "community_id"]
    ranked = with_row_number(community_stats, order, "community_rank")
    salting = Salting.of(members, ["community"], at_most=size)
    return salting.join(members.drop("label"), ranked).drop("community")
