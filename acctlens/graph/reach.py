"""Hop distance and temporal reachability from alerted accounts.

Each step materializes only the accounts it updates, so losing an executor costs at most part of one
step. Each time the step count doubles, edges that can no longer affect the result are pruned.
Steps along a long chain then process only the chain's edges instead of the whole graph.
The searches run on node indices, and account ids are restored only in the results.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.clock import to_elapsed_seconds
from acctlens.functions.expressions import exprs
from acctlens.graph.edges import Adjacency
from acctlens.graph.numbering import AccountIndex
from acctlens.plans.scratch import ScratchChain, materialize, materialize_measured
from acctlens.plans.skew import lookup_join


def _should_prune(step: int) -> bool:
    return step > 1 and step.bit_count() == 1


def hops_to_alert(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's nearest alerted account and the hop count to it.

    Runs a multi-source breadth-first search from the alerted accounts on the undirected graph.
    """
    index = AccountIndex(transfers)
    layers = [
        index.numbers_of(alerts).selectExpr(
            "acct", "0 AS hops", "acct AS nearest_alert"
        )
    ]
    with Adjacency(index.mutual_edges().selectExpr("src", "dst AS acct")) as graph:
        for step in count(1):
            # A neighbour that was already visited must be in the current or previous layer.
            visited = reduce(DataFrame.unionByName, layers[-2:])
            layer, layer_size = materialize_measured(
                graph.follow(layers[-1].withColumnRenamed("acct", "src"))
                .groupBy("acct")
                .agg(
                    *exprs(
                        "min(hops) + 1 AS hops", "min(nearest_alert) AS nearest_alert"
                    )
                )
                .join(visited, "acct", "left_anti"),
                "count(*)",
            )
            if layer_size == 0:
                break
            layers.append(layer)
            if _should_prune(step):
                settled = reduce(DataFrame.unionByName, layers[step // 2 - 1 :]).select(
                    "acct"
                )
                graph.narrow_to(
                    lookup_join(graph.edges, settled, ["acct"], "left_anti")
                )
    return index.named(
        reduce(DataFrame.unionByName, layers), "nearest_alert", everyone=True
    )


def _merge_earliest_arrivals(dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("acct")
        .agg(F.expr("min(arrival) AS arrival"))
    )


def trace_funds(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the earliest time funds from an alerted account could reach each unalerted account.

    Paths are time-respecting: funds can leave an account only after they arrive. Each step follows
    the outgoing transfers of accounts whose arrival just improved, until convergence.
    """
    index = AccountIndex(transfers)
    sources = index.numbers_of(alerts)
    temporal_edges = index.edges(
        transfers.where("from_acct != to_acct")
        .selectExpr(
            "from_acct AS src",
            "to_acct AS dst",
            f"{to_elapsed_seconds('txn_date', 'txn_time')} AS moment",
        )
        .where("moment IS NOT NULL")
    ).withColumnRenamed("dst", "acct")
    all_updates = []
    tentative_arrivals = []
    checkpoints = ScratchChain()
    with Adjacency(
        lookup_join(temporal_edges, sources, ["acct"], "left_anti")
    ) as graph:
        active_edges = graph.follow(sources.withColumnRenamed("acct", "src"))
        for step in count(1):
            candidates = _merge_earliest_arrivals(
                [active_edges.selectExpr("acct", "struct(moment, src) AS arrival")]
            )
            if tentative_arrivals:
                joined = candidates.join(
                    _merge_earliest_arrivals(tentative_arrivals).toDF("acct", "before"),
                    "acct",
                    "left",
                )
                candidates = joined.where("before IS NULL OR arrival < before").drop(
                    "before"
                )
            updates, min_arrival_time = materialize_measured(
                candidates, "min(arrival.moment)"
            )
            all_updates.append(updates)
            tentative_arrivals.append(updates)
            if min_arrival_time is None:
                break
            if _should_prune(step):
                # Future arrivals are later than this step's earliest, and matter only if they
                # improve on the best known arrival. Accounts with no such inbound edge are settled.
                best_arrivals = _merge_earliest_arrivals(tentative_arrivals)
                later_edges = graph.edges.where(f"moment > {min_arrival_time}")
                cutoffs = best_arrivals.selectExpr("acct", "arrival.moment AS due")
                joined = lookup_join(later_edges, cutoffs, ["acct"], "left")
                graph.narrow_to(
                    joined.where("due IS NULL OR moment <= due").drop("due")
                )
                with checkpoints.step():
                    unsettled = graph.edges.select("acct").distinct()
                    tentative_arrivals = [
                        materialize(best_arrivals.join(unsettled, "acct", "left_semi"))
                    ]
            frontier = updates.selectExpr("acct AS src", "arrival.moment AS since")
            active_edges = graph.follow(frontier).where("moment > since")
    checkpoints.close()
    reached = _merge_earliest_arrivals(all_updates).selectExpr(
        "acct", "arrival.moment AS reached_second", "arrival.src AS reached_from"
    )
    return index.named(reached, "reached_from")
