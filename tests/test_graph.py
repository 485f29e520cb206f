"""Tests for graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from acctlens import filesystem
from acctlens.graph import communities, queries
from acctlens.graph.communities import rank_account_communities
from acctlens.graph.components import connected_components
from acctlens.graph.diffusion import propagate_risk
from acctlens.graph.edges import Adjacency
from acctlens.graph.neighbourhoods import alert_lookalikes
from acctlens.graph.reach import hops_to_alert, trace_funds
from acctlens.plans.scratch import create_small_df
from acctlens.sources.tables import Tables
from tests.helpers import (
    make_accounts_df,
    assert_rows_equal,
    collect_by_key,
    compute_reference_rows,
    plan_of,
    run_sql_definition,
    transfer,
    make_transfers_df,
)


@pytest.fixture
def alerted(tables_dir):
    return {row["acct"] for row in compute_reference_rows("alerted", tables_dir)}


@pytest.fixture
def accounts(tables_dir):
    return {row["acct"] for row in compute_reference_rows("class_weights", tables_dir)}


def _read_edges(tables_dir):
    """Return ``(sender, receiver, timestamp)`` for each transfer between distinct accounts."""
    timed_transfers = compute_reference_rows("timed_transfers", tables_dir)
    rows = [
        (row["from_acct"], row["to_acct"], row["moment"]) for row in timed_transfers
    ]
    return [row for row in rows if None not in row[:2] and row[0] != row[1]]


def _group_by_label(labels):
    members = defaultdict(set)
    for acct, label in labels:
        members[label].add(acct)
    return {frozenset(group) for group in members.values()}


def test_hops_to_alert(spark, tables_dir, accounts, alerted):
    edges = [pair for a, b, _ in _read_edges(tables_dir) for pair in ((a, b), (b, a))]
    nearest_alert = {acct: (0, acct) for acct in alerted}
    previous = None
    while nearest_alert != previous:
        previous = dict(nearest_alert)
        for src, dst in edges:
            if src in nearest_alert:
                candidate = (nearest_alert[src][0] + 1, nearest_alert[src][1])
                nearest_alert[dst] = min(nearest_alert.get(dst, candidate), candidate)
    expected = [(acct, *nearest_alert.get(acct, (None, None))) for acct in accounts]
    assert_rows_equal(queries.hops_to_alert(spark, tables_dir), expected)


def test_trace_funds(spark, tables_dir, alerted):
    timed_edges = [
        (timestamp, a, b)
        for a, b, timestamp in _read_edges(tables_dir)
        if timestamp is not None
    ]
    earliest_arrivals = {}
    for timestamp, sender, receiver in sorted(timed_edges):
        if sender in alerted or (
            sender in earliest_arrivals and earliest_arrivals[sender][0] < timestamp
        ):
            earliest_arrivals.setdefault(receiver, (timestamp, sender))
    expected = [
        (acct, *arrival)
        for acct, arrival in earliest_arrivals.items()
        if acct not in alerted
    ]
    assert_rows_equal(queries.trace_funds(spark, tables_dir), expected)


def test_trace_funds_finds_earliest_arrival_with_strictly_increasing_timestamps(spark):
    day_by_edge = {"sc": 9, "sa": 1, "ab": 2, "bc": 3, "cd": 4, "de": 4}
    rows = [
        transfer(*edge, txn_date=day, txn_time="0:0:0")
        for edge, day in day_by_edge.items()
    ]
    assert_rows_equal(
        trace_funds(make_transfers_df(spark, rows), make_accounts_df(spark, "s")),
        [
            ("a", 0, "s"),
            ("b", 86400, "a"),
            ("c", 2 * 86400, "b"),
            ("d", 3 * 86400, "c"),
        ],
    )


@pytest.mark.parametrize("search", [hops_to_alert, trace_funds])
def test_long_chain_traversal_avoids_rescanning_full_graph(spark, monkeypatch, search):
    cluster_rows = [transfer("s", f"n{n}") for n in range(500)]
    cluster_rows += [
        transfer(f"n{n % 500}", f"n{n * 7 % 499}", txn_date=2) for n in range(1000)
    ]
    chain = ["n0", *(f"c{n}" for n in range(10))]
    chain_rows = [
        transfer(*edge, txn_date=day) for day, edge in enumerate(pairwise(chain), 2)
    ]
    scans, original_follow = [], Adjacency.follow

    def record_scan(graph, nodes):
        scans.append((graph.size, graph.edges.inputFiles()[0]))
        return original_follow(graph, nodes)

    monkeypatch.setattr(Adjacency, "follow", record_scan)
    actual = collect_by_key(
        search(
            make_transfers_df(spark, cluster_rows + chain_rows),
            make_accounts_df(spark, "s"),
        )
    )
    assert actual["c9"][1:] in [(11, "s"), (10 * 86_400 + 43_200, "c8")]
    assert scans[0][0] > 1000 and max(size for size, _ in scans[2:]) <= 20
    assert not any(filesystem.exists(spark, path) for _, path in scans)


@pytest.mark.parametrize("fan_out", [0, 2])
def test_lookalikes_are_independent_of_hub_threshold(spark, sample_dir, fan_out):
    tables = Tables(spark, sample_dir)
    actual_df = alert_lookalikes(tables.transfers, tables.alerts, fan_out)
    assert_rows_equal(actual_df, run_sql_definition("alert_lookalikes", sample_dir)[1])


def test_risk_propagation(spark, tables_dir, alerted):
    edges = _read_edges(tables_dir)
    nodes = {node for edge in edges for node in edge[:2]}
    sources = nodes & alerted
    out_degree = Counter(sender for sender, *_ in edges)
    risk = {acct: (acct in sources) / len(sources) for acct in nodes}
    for _ in range(20):
        restart_mass = sum(
            risk[acct] * (0.15 if out_degree[acct] else 1) for acct in nodes
        )
        next_risk = {
            acct: (acct in sources) * restart_mass / len(sources) for acct in nodes
        }
        for sender, receiver, _ in edges:
            next_risk[receiver] += 0.85 * risk[sender] / out_degree[sender]
        risk = next_risk
    actual = collect_by_key(queries.risk_propagation(spark, tables_dir))
    assert {acct for acct, row in actual.items() if row.is_source} == sources
    assert {acct: row.risk for acct, row in actual.items()} == pytest.approx(
        risk, rel=1e-9, abs=0
    )


def test_risk_is_zero_without_source_nodes(spark):
    transfers_df = make_transfers_df(spark, [transfer("a", "b"), transfer("c", "c")])
    actual_df = propagate_risk(transfers_df, make_accounts_df(spark, "c"))
    assert_rows_equal(actual_df, [("a", False, 0.0), ("b", False, 0.0)])


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain = [f"c{n:04}" for n in range(1500)]
    star = [f"s{n}" for n in range(300)]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        ("x", "x"),
        ("y", None),
    ]
    components_df = connected_components(
        make_transfers_df(spark, [transfer(*edge) for edge in edges])
    )
    assert _group_by_label(components_df.collect()) == {
        frozenset(chain),
        frozenset(star),
    }


def test_detects_planted_communities_despite_hub(spark):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "abcdefgh"]
    members = [acct for clique in cliques for acct in clique]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] * 2
    edges += [("hub", acct) for acct in members] + [("alone", "alone")]
    edges += pairwise(random.Random(3).sample(members, 8))
    transfers_df = make_transfers_df(spark, [transfer(*edge) for edge in edges])
    actual = collect_by_key(
        rank_account_communities(
            transfers_df, make_accounts_df(spark, "c1", "c2", "c3", "f1")
        )
    )
    groups = _group_by_label(
        (acct, row.community_id) for acct, row in actual.items() if acct != "hub"
    )
    assert groups == {*map(frozenset, cliques), frozenset(["alone"])}
    assert (actual["c5"].community_rank, actual["f5"].community_rank) == (1, 2)


def test_move_nodes_avoids_sort_aggregate(spark, monkeypatch):
    plans = []
    original_materialize = communities.materialize_measured

    def record_plan(df, *aggregates):
        plans.append(plan_of(df))
        return original_materialize(df, *aggregates)

    monkeypatch.setattr(communities, "materialize_measured", record_plan)
    edges = [(1, 2, 1), (2, 1, 1), (3, 4, 1), (4, 3, 1)]
    edges_df = create_small_df(spark, edges, "src long, dst long, weight long")
    communities._move_nodes(edges_df, len(edges), iter(range(100)), 1e-3)
    assert len(plans) > 3 and not any("SortAggregate" in plan for plan in plans)


def test_hub_candidates_are_pre_aggregated_to_limit_task_memory(monkeypatch):
    monkeypatch.setattr(communities, "_MOST_OFFERS_PER_TASK", 3)
    columns = ("node", "strength", "community", "volume", "weight", "is_drawn")
    rows = [(1, 100, 1, 100, 0, True), *[(1, -1, 2, 60, 1, True)] * 60]
    rows += [(1, -1, 3, 40, 1, True)] * 40 + rows[:1]
    batches = [pa.RecordBatch.from_pylist([dict(zip(columns, row))]) for row in rows]
    assert len(communities._combine_candidate_batches(batches)[0]) <= 6
    [[best]] = (
        batch.to_pylist()
        for batch in communities._select_best_communities(200, batches)
    )
    assert (best["community"], best["gain"], best["former"], best["held"]) == (
        2,
        30,
        1,
        0,
    )


def test_communities_are_connected_dense_and_ranked(
    spark, tables_dir, sample_dir, accounts, alerted
):
    actual = collect_by_key(queries.account_communities(spark, tables_dir))
    assert actual.keys() == accounts
    groups = _group_by_label((acct, row.community_id) for acct, row in actual.items())
    ranked_groups = sorted(
        groups, key=lambda g: (-len(g & alerted) / len(g), -len(g), min(g))
    )
    neighbours = defaultdict(set)
    for a, b, _ in _read_edges(tables_dir):
        neighbours[a].add(b)
        neighbours[b].add(a)
    for rank, group in enumerate(ranked_groups, start=1):
        visited = frontier = {min(group)}
        while (
            frontier := {dst for src in frontier for dst in neighbours[src] & group}
            - visited
        ):
            visited = visited | frontier
        assert visited == group
        size = len(group)
        alerted_count = len(group & alerted)
        assert {actual[acct][1:] for acct in group} == {
            (min(group), size, alerted_count, alerted_count / size, rank)
        }

    community_pairs = [
        (actual[a].community_id, actual[b].community_id)
        for a, b, _ in _read_edges(tables_dir)
    ]
    volumes = Counter(community_id for pair in community_pairs for community_id in pair)
    internal_edge_fraction = sum(a == b for a, b in community_pairs) / len(
        community_pairs
    )
    null_model_fraction = sum(
        (volume / (2 * len(community_pairs))) ** 2 for volume in volumes.values()
    )
    assert internal_edge_fraction - null_model_fraction > (
        0.5 if tables_dir == sample_dir else 0
    )
