"""Predefined queries over the transfer tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from acctlens.operators import (
    amounts,
    cohorts,
    ledger,
    patterns,
    quality,
    screening,
    sketches,
    timelines,
)
from acctlens.operators.currency import convert_currency, revalue_turnover
from acctlens.operators.screening import Watchlist
from acctlens.sources.rates import parse_rate_sheets
from acctlens.sources.tables import Tables


def _load_twd_transfers(tables: Tables) -> DataFrame:
    return convert_currency(tables.transfers, tables.rates)


def _load_routed_twd_transfers(tables: Tables) -> DataFrame:
    return Watchlist.from_alerts(tables.alerts).route(_load_twd_transfers(tables))


def enrich_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the TWD amount, the hour and a numeric same-owner flag to each transfer."""
    tables = Tables(spark, sf_dir)
    return ledger.enrich(tables.transfers, tables.rates)


def account_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each transfer into the sender's outgoing leg and the receiver's incoming leg."""
    return ledger.to_legs(enrich_transfers(spark, sf_dir)).selectExpr(
        "acct",
        "partner",
        "int(is_out) AS is_out",
        "amt_twd",
        "txn_date",
        "txn_hour",
        "self_flag",
        "channel_type",
        "currency_type",
    )


def account_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the statement for the first account in the roster."""
    tables = Tables(spark, sf_dir)
    return ledger.account_statement(
        tables.transfers, cohorts.get_first_roster_account(tables.roster)
    )


def cohort_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transfers that involve a roster account."""
    tables = Tables(spark, sf_dir)
    return cohorts.cohort_transactions(tables.transfers, tables.roster)


def exclude_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transfers that do not involve any roster account."""
    tables = Tables(spark, sf_dir)
    return cohorts.exclude_transactions(tables.transfers, tables.roster)


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label the active accounts and compute balanced class weights."""
    tables = Tables(spark, sf_dir)
    accounts = ledger.active_accounts(tables.transfers)
    return cohorts.class_weights(cohorts.label_accounts(accounts, tables.alerts))


def large_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the legs counted by the ``big_amt_count_twd`` feature, for investigator review."""
    legs = ledger.to_legs(_load_twd_transfers(Tables(spark, sf_dir))).selectExpr(
        "acct", "partner", "int(is_out) AS is_out", "txn_date", "txn_time", "amt_twd"
    )
    return amounts.filter_large_legs(legs)


def rate_sheet_revaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change in each account's turnover under each alternative rate sheet."""
    tables = Tables(spark, sf_dir)
    rate_sheets = parse_rate_sheets(tables.rate_sheets).rows
    return revalue_turnover(ledger.to_legs(tables.transfers), tables.rates, rate_sheets)


def build_watchlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate alert reports into one entry per normalized account id."""
    return Watchlist(
        screening.build_watchlist_entries(Tables(spark, sf_dir).alerts)
    ).entries


def route_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each transfer by which party is on the watchlist: sender, receiver, both or neither."""
    tables = Tables(spark, sf_dir)
    return Watchlist.from_alerts(tables.alerts).route(tables.transfers)


def route_volume_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up screened transfer volume by route, day and channel."""
    return screening.route_volume_rollup(
        _load_routed_twd_transfers(Tables(spark, sf_dir))
    )


def watchlist_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unlisted accounts that transact with watchlisted accounts, with their exposure."""
    return screening.watchlist_exposure(
        _load_routed_twd_transfers(Tables(spark, sf_dir))
    )


def rolling_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's trailing-window features for every day it was active."""
    return timelines.rolling_activity(_load_twd_transfers(Tables(spark, sf_dir)))


def dormant_reactivations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts reactivated after more than a month, with their flow over the next week."""
    return timelines.dormant_reactivations(_load_twd_transfers(Tables(spark, sf_dir)))


def activity_around_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the activity of alerted accounts by day offset from their first alert."""
    tables = Tables(spark, sf_dir)
    return timelines.activity_around_alerts(_load_twd_transfers(tables), tables.alerts)


def fan_in_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each account's week with the most distinct senders, to detect collection accounts."""
    return timelines.fan_in_peaks(Tables(spark, sf_dir).transfers)


def rapid_pass_through(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how quickly each account forwards funds, and how much it sends within an hour."""
    return timelines.rapid_pass_through(_load_twd_transfers(Tables(spark, sf_dir)))


def structured_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts whose below-threshold payments reach a reportable total within three days."""
    return patterns.find_structured_payments(_load_twd_transfers(Tables(spark, sf_dir)))


def round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find funds returned to their sender within three days, with a 10% amount tolerance."""
    return patterns.find_round_trips(_load_twd_transfers(Tables(spark, sf_dir)))


def delivery_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid ids, amounts, days, times, currencies and flags in each delivery."""
    tables = Tables(spark, sf_dir)
    return quality.count_delivery_defects(tables.transfers, tables.rates)


def repeated_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact duplicate transfers within or across deliveries."""
    return quality.find_duplicate_transfers(Tables(spark, sf_dir).transfers)


def id_spelling_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts whose features or labels are affected by matching on unnormalized ids."""
    tables = Tables(spark, sf_dir)
    return quality.audit_id_spellings(tables.transfers, tables.alerts)


def exclusion_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts whose training features lose transfers when the roster is excluded."""
    tables = Tables(spark, sf_dir)
    return quality.exclusion_impact(_load_twd_transfers(tables), tables.roster)


def approx_counterparties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per account."""
    return sketches.estimate_counterparties(Tables(spark, sf_dir).transfers)


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily, weekly, monthly and quarterly active accounts for every day."""
    return sketches.estimate_active_accounts(Tables(spark, sf_dir).transfers)


def approx_hub_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which accounts hold at least 0.1% of all legs, without shuffling the legs."""
    return sketches.estimate_hub_accounts(Tables(spark, sf_dir).transfers)


def approx_large_amount_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each account's large amounts using an approximate median."""
    return sketches.estimate_large_amount_counts(
        _load_twd_transfers(Tables(spark, sf_dir))
    )
