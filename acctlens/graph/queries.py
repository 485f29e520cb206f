"""Predefined transfer graph queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from acctlens.features.accounts import account_features
from acctlens.graph import (
    communities,
    components,
    cycles,
    diffusion,
    edges,
    neighbourhoods,
    reach,
)
from acctlens.operators.currency import convert_currency
from acctlens.operators.screening import Watchlist
from acctlens.sources.tables import Tables


def counterparty_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weighted edge list with forward and reverse flows."""
    tables = Tables(spark, sf_dir)
    return edges.compute_counterparty_flows(
        convert_currency(tables.transfers, tables.rates)
    )


def top_counterparties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's three most frequent counterparties."""
    tables = Tables(spark, sf_dir)
    return edges.top_counterparties(tables.transfers, tables.alerts)


def three_account_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the directed three-account cycles in the transfer graph."""
    tables = Tables(spark, sf_dir)
    return cycles.find_three_account_cycles(tables.transfers, tables.alerts)


def alert_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group watchlisted accounts connected by transfers, so each group forms one case."""
    tables = Tables(spark, sf_dir)
    return components.find_alert_rings(
        tables.transfers, Watchlist.from_alerts(tables.alerts)
    )


def same_owner_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts by owner and count the alerted accounts in each group."""
    tables = Tables(spark, sf_dir)
    return components.same_owner_groups(tables.transfers, tables.alerts)


def hops_to_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hop count from each account to the nearest alerted account."""
    tables = Tables(spark, sf_dir)
    return reach.hops_to_alert(tables.transfers, tables.alerts)


def trace_funds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest possible arrival time and sender of suspect funds for each account."""
    tables = Tables(spark, sf_dir)
    return reach.trace_funds(tables.transfers, tables.alerts)


def risk_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score accounts with personalised PageRank seeded from the alerted accounts."""
    tables = Tables(spark, sf_dir)
    return diffusion.propagate_risk(tables.transfers, tables.alerts)


def account_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each account to a community and rank communities by how many members are alerted."""
    tables = Tables(spark, sf_dir)
    return communities.rank_account_communities(tables.transfers, tables.alerts)


def alert_lookalikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each unalerted account to the alerted account with the most similar counterparties."""
    tables = Tables(spark, sf_dir)
    return neighbourhoods.alert_lookalikes(tables.transfers, tables.alerts)


def counterparty_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean features of each account's senders and of its receivers."""
    tables = Tables(spark, sf_dir)
    features = account_features(tables.transfers, tables.rates)
    return neighbourhoods.counterparty_profiles(
        tables.transfers, features, complete=True
    )
