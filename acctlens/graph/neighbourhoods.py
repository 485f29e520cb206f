"""Counterparty feature aggregation and neighbourhood similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.functions.ids import short_key
from acctlens.graph.edges import build_directed_edges
from acctlens.graph.numbering import AccountIndex
from acctlens.operators.cohorts import label_accounts
from acctlens.operators.ledger import active_accounts
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import AccountSet, Salting, lookup_join
from acctlens.schemas import NUMERIC_FEATURES

_MIN_SHARED_NEIGHBOURS = 2
_SHARED_HUB_COUNT = "bigint(size(array_intersect(hubs, alerted_hubs)))"


def counterparty_profiles(
    transfers: DataFrame, features: DataFrame, complete: bool = False
) -> DataFrame:
    """Return the mean numeric features of each account's senders and of its receivers.

    Edges use short keys instead of account ids. A task sees only one or two counterparties of a
    typical account, so map-side aggregation would only widen the rows. Hubs are aggregated in two
    stages using salting.

    Set ``complete`` if the features cover every account and were computed from the same transfers.
    All ids and hubs are then taken from the features, which avoids scanning the edges for them.
    """
    key_exprs = (f"{short_key(col)} AS {col}" for col in ("from_acct", "to_acct"))
    edges = materialize(
        build_directed_edges(transfers.selectExpr(*key_exprs)).drop("weight")
    ).selectExpr(
        "stack(2, dst, 'senders', src, src, 'receivers', dst) AS (key, side, partner)"
    )
    partner_features = materialize(
        features.selectExpr(
            "acct", f"{short_key('acct')} AS partner", *NUMERIC_FEATURES
        )
    )
    feature_salting = (
        Salting.of_counts(partner_features, ["partner"], "unique_counterparty")
        if complete
        else None
    )
    # Every edge appears in both directions, so both endpoints have the same hot keys.
    salting = (
        feature_salting.on("key") if feature_salting else Salting.of(edges, ["key"])
    )
    id_lookup = _build_id_lookup(transfers, edges, partner_features, complete)
    edge_features = (
        salting.on("partner").join(edges, partner_features.drop("acct")).drop("partner")
    )
    aggregates = {"partner_count": "count(*)"}
    for name in NUMERIC_FEATURES:
        aggregates |= {
            f"{name}_sum": f"sum(double({name}))",
            f"{name}_known": f"count({name})",
        }
    totals = (
        salting.spread(edge_features)
        .repartition(*salting.join_keys)
        .groupBy(*salting.join_keys, "side")
        .agg(*exprs(*(f"{sql} AS {name}" for name, sql in aggregates.items())))
        .join(salting.replicate(id_lookup), salting.join_keys)
    )
    if salting.is_needed:
        merge_exprs = exprs(*(f"sum({name}) AS {name}" for name in aggregates))
        totals = totals.groupBy("acct", "side").agg(*merge_exprs)
    means = (
        f"try_divide({name}_sum, {name}_known) AS mean_{name}"
        for name in NUMERIC_FEATURES
    )
    return totals.selectExpr("acct", "side", "partner_count", *means)


def _build_id_lookup(
    transfers: DataFrame, edges: DataFrame, partner_features: DataFrame, complete: bool
) -> DataFrame:
    """Build ``(acct, key)`` from the features, or from the transfers if any account is missing."""
    feature_ids = partner_features.selectExpr("acct", "partner AS key")
    if complete:
        return feature_ids
    has_all_keys = (
        edges.select("key").distinct().join(feature_ids, "key", "left_anti").isEmpty()
    )
    accounts = (
        feature_ids.select("acct").distinct()
        if has_all_keys
        else active_accounts(transfers)
    )
    return accounts.selectExpr("acct", f"{short_key('acct')} AS key")


def _match_by_hub_sets(unalerted: DataFrame, alerted: DataFrame) -> DataFrame:
    """Find candidate matches by joining distinct hub sets instead of individual accounts.

    Among alerted accounts sharing the same number of hubs with a set, the one with the lowest
    degree is the most similar. The join uses prefix filtering: hubs are sorted by frequency, and
    sets with enough overlap must share a hub before their last, so the most frequent hub overall
    is never a join key.
    """

    def explode_prefix(hub_sets: DataFrame, hubs_col: str) -> DataFrame:
        prefix_expr = f"slice({hubs_col}, 1, greatest(size({hubs_col}) - {_MIN_SHARED_NEIGHBOURS - 1}, 0))"
        return hub_sets.selectExpr("*", f"explode({prefix_expr}) AS hub")

    best_match_expr = "min(struct(alerted_degree, alerted_acct)) AS best"
    alerted_sets = alerted.groupBy("alerted_hubs").agg(F.expr(best_match_expr))
    unalerted_prefixes = materialize(
        explode_prefix(unalerted.select("hubs").distinct(), "hubs")
    )
    matched = (
        Salting.of(unalerted_prefixes, ["hub"])
        .join(
            unalerted_prefixes,
            explode_prefix(
                alerted_sets.select("alerted_hubs", "best.*"), "alerted_hubs"
            ),
        )
        .groupBy("hubs", F.expr(f"{_SHARED_HUB_COUNT} AS shared_count"))
        .agg(F.expr(best_match_expr))
    )
    return Salting.of(unalerted, ["hubs"]).join(
        unalerted, matched.select("*", "best.*")
    )


def alert_lookalikes(
    transfers: DataFrame, alerts: DataFrame, max_fan_out: int = 16
) -> DataFrame:
    """Match each unalerted account to the alerted account with the most similar counterparties.

    Uses Jaccard similarity, requires at least two shared counterparties, and breaks ties by
    smallest id. Candidate pairs are generated only through counterparties of up to ``max_fan_out``
    alerted accounts, which bounds the pairs per edge. Counterparties above that limit are hubs,
    stored as a set per account. The result is exact for any ``max_fan_out``. Pairs and sets hold
    node indices instead of account ids.
    """
    index = AccountIndex(transfers)
    matches = _find_similar_alerted_accounts(
        index.mutual_edges(), index.numbers_of(alerts), max_fan_out
    )
    return index.named(matches, "alerted_acct")


def _find_similar_alerted_accounts(
    indexed_edges: DataFrame, alerts: DataFrame, max_fan_out: int
) -> DataFrame:
    edges = materialize(indexed_edges.selectExpr("src AS acct", "dst AS partner"))
    alerted_edges = materialize(AccountSet.of(alerts).own_rows(edges))
    hubs = materialize(
        alerted_edges.groupBy("partner").count().where(f"count > {max_fan_out}")
    )
    hubs_expr = (
        "sort_array(collect_list(nvl2(count, struct(count, partner), NULL))).partner"
    )
    edges_by_acct = lookup_join(edges, hubs, ["partner"], "left").groupBy("acct")
    accounts = materialize(
        label_accounts(
            edges_by_acct.agg(*exprs("count(*) AS degree", f"{hubs_expr} AS hubs")),
            alerts,
        )
    )
    unalerted = accounts.where("label = 0").drop("label")
    alerted = (
        accounts.where("label = 1")
        .drop("label")
        .toDF("alerted_acct", "alerted_degree", "alerted_hubs")
    )

    non_hub_edges = lookup_join(alerted_edges, hubs, ["partner"], "left_anti")
    non_hub_edges = non_hub_edges.withColumnRenamed("acct", "alerted_acct")
    shared_neighbours = lookup_join(edges, non_hub_edges, ["partner"], costly=True)
    pairs = materialize(shared_neighbours.groupBy("acct", "alerted_acct").count())
    joined = Salting.of(pairs, ["acct"]).join(pairs, unalerted)
    joined = Salting.of(pairs, ["alerted_acct"]).join(joined, alerted)
    columns = ("acct", "degree", "alerted_acct", "alerted_degree", "shared_count")
    candidates = joined.withColumn(
        "shared_count", F.expr(f"count + {_SHARED_HUB_COUNT}")
    )
    jaccard_expr = "shared_count / (degree + alerted_degree - shared_count)"
    return (
        candidates.select(*columns)
        .union(_match_by_hub_sets(unalerted, alerted).select(*columns))
        .where(f"shared_count >= {_MIN_SHARED_NEIGHBOURS}")
        .groupBy("acct")
        .agg(
            F.expr(
                f"min(struct(-{jaccard_expr} AS gap, alerted_acct, shared_count)) AS best"
            )
        )
        .selectExpr(
            "acct", "best.alerted_acct", "best.shared_count", "-best.gap AS similarity"
        )
    )
