"""Time-series analysis of account activity.

Legs are pre-aggregated by day before window functions run, so even the busiest account contributes
at most one row per calendar day to a window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.clock import to_elapsed_seconds
from acctlens.functions.expressions import exprs
from acctlens.operators.cohorts import get_first_alerts
from acctlens.operators.ledger import (
    DIRECTED_AMOUNTS,
    DIRECTED_COUNTS,
    IS_SELF_LOOP,
    sum_amount_where,
    to_legs,
)
from acctlens.plans.ordering import median_expr, with_running_totals
from acctlens.plans.skew import lookup_join, split_hubs

# An N-day trailing window starts N days before its last day, so it covers N + 1 calendar days.
TRAILING_DAYS = (7, 30, 90)

_ACCOUNT_DAY_WINDOW = "PARTITION BY acct ORDER BY day"


def _aggregate_daily_activity(transfers: DataFrame) -> DataFrame:
    return (
        to_legs(transfers.where("txn_date IS NOT NULL"))
        .groupBy("acct", F.expr("bigint(txn_date) AS day"))
        .agg(
            *exprs(
                "count(*) AS legs",
                f"{sum_amount_where()} AS amt_twd",
                *DIRECTED_AMOUNTS,
            )
        )
    )


def rolling_activity(
    transfers: DataFrame, lookback_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute trailing counts and ``amt_twd`` sums for each account and active day."""
    rolling_exprs = []
    for days in lookback_days:
        window = f"OVER ({_ACCOUNT_DAY_WINDOW} RANGE {days} PRECEDING)"
        rolling_exprs.append(f"sum(legs) {window} AS txn_count_{days}d")
        rolling_exprs.append(f"sum(amt_twd) {window} AS amt_twd_sum_{days}d")
    return _aggregate_daily_activity(transfers).selectExpr(
        "acct", "int(day) AS txn_date", *rolling_exprs
    )


def dormant_reactivations(
    transfers: DataFrame, dormancy_days: int = 30, followup_days: int = 7
) -> DataFrame:
    """Find reactivations after a gap of more than ``dormancy_days``, with follow-up activity."""
    window = f"OVER ({_ACCOUNT_DAY_WINDOW} RANGE BETWEEN CURRENT ROW AND {followup_days} FOLLOWING)"
    return (
        _aggregate_daily_activity(transfers)
        .selectExpr(
            "acct",
            "int(day) AS wake_day",
            f"int(day - lag(day) OVER ({_ACCOUNT_DAY_WINDOW})) AS gap_days",
            f"sum(legs) {window} AS txn_count",
            f"sum(incoming_amt_twd) {window} AS incoming_amt_twd",
            f"sum(outgoing_amt_twd) {window} AS outgoing_amt_twd",
        )
        .where(f"gap_days > {dormancy_days}")
    )


def activity_around_alerts(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate the activity of alerted accounts by day offset from each account's first alert."""
    legs = to_legs(transfers.where("txn_date IS NOT NULL"))
    return (
        lookup_join(legs, get_first_alerts(alerts), ["acct"])
        .groupBy(F.expr("txn_date - alert_day AS day_offset"))
        .agg(
            *exprs(
                "count(DISTINCT acct) AS active_accounts",
                *DIRECTED_COUNTS,
                *DIRECTED_AMOUNTS,
            )
        )
    )


def fan_in_peaks(transfers: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Find each account's trailing window with the most distinct senders (earliest on ties).

    Each sender emits a +1 delta on a payment day, and a -1 delta when that day leaves the window
    or the sender pays again. The running sum of these deltas gives the exact distinct count
    without collecting a set of senders.
    """
    sender_window = "OVER (PARTITION BY acct, from_acct ORDER BY day)"
    daily_payments = (
        transfers.where("txn_date IS NOT NULL AND from_acct != to_acct")
        .groupBy(*exprs("to_acct AS acct", "from_acct", "bigint(txn_date) AS day"))
        .agg(F.expr("count(*) AS received"))
        .selectExpr(
            "*",
            f"least(day + {lookback_days + 1}, lead(day) {sender_window}) AS leaves",
            f"lag(day) {sender_window} IS NULL AS is_new",
        )
    )
    deltas = daily_payments.selectExpr(
        "acct",
        "stack(2, day, 1, received, is_new, leaves, -1, 0L, false)"
        " AS (day, step, received, is_new)",
    )
    rolling_counts = (
        deltas.groupBy("acct", "day")
        .agg(
            *exprs(
                "sum(step) AS step",
                "sum(received) AS received",
                "count_if(is_new) AS new",
            )
        )
        .selectExpr(
            "*",
            f"sum(step) OVER ({_ACCOUNT_DAY_WINDOW}) AS senders",
            f"sum(received) OVER ({_ACCOUNT_DAY_WINDOW} RANGE {lookback_days} PRECEDING) AS transfers",
        )
        .where("received > 0")
    )
    return (
        rolling_counts.groupBy("acct")
        .agg(
            *exprs(
                "max_by(struct(day, senders, transfers), struct(senders, -day)) AS peak",
                "sum(new) AS all_senders",
            )
        )
        .selectExpr(
            "acct",
            "int(peak.day) AS peak_day",
            "peak.senders AS peak_senders",
            "peak.transfers AS peak_transfers",
            "all_senders",
        )
    )


def rapid_pass_through(transfers: DataFrame, max_wait_seconds: int = 3600) -> DataFrame:
    """Summarize each account's wait times between receiving and sending funds.

    Every outgoing transfer is matched with the account's latest incoming one at or before it.
    """
    timestamped = transfers.where(f"NOT {IS_SELF_LOOP}").selectExpr(
        "*", f"{to_elapsed_seconds('txn_date', 'txn_time')} AS moment"
    )
    legs = to_legs(timestamped.where("moment IS NOT NULL"))
    non_hubs, hubs = split_hubs(
        legs.select("acct", "txn_date", "moment", "is_out", "amt_twd")
    )

    def summarize_waits(waits: DataFrame, median_sql: str) -> DataFrame:
        is_rapid = f"wait <= {max_wait_seconds}"
        return waits.groupBy("acct").agg(
            *exprs(
                "sum(sent) AS matched_count",
                f"{median_sql} AS median_wait_seconds",
                f"sum(IF({is_rapid}, sent, 0)) AS rapid_count",
                f"{sum_amount_where(is_rapid)} AS rapid_amt_twd",
            )
        )

    last_receipt_time = (
        "max(IF(is_out, NULL, moment)) OVER (PARTITION BY acct ORDER BY moment)"
    )
    waits = non_hubs.selectExpr(
        "*", f"moment - {last_receipt_time} AS wait", "1L AS sent"
    )
    result = summarize_waits(waits.where("is_out AND wait IS NOT NULL"), "median(wait)")
    if hubs is None:
        return result
    hub_waits = with_running_totals(
        _compute_hub_wait_times(hubs), ["acct"], ["wait"], ["sent"]
    )
    return result.unionByName(summarize_waits(hub_waits, median_expr("wait", "sent")))


def _compute_hub_wait_times(legs: DataFrame) -> DataFrame:
    """Sum ``sent`` and ``amt_twd`` by account and ``wait``, partitioning by day to limit skew."""
    per_second = legs.groupBy("acct", "txn_date", "moment").agg(
        *exprs(
            "max(IF(is_out, NULL, moment)) AS receipt",
            "count_if(is_out) AS sent",
            f"{sum_amount_where('is_out')} AS amt_twd",
        )
    )
    prior_days = "ORDER BY txn_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_receipts = (
        legs.groupBy("acct", "txn_date")
        .agg(F.expr("max(IF(is_out, NULL, moment)) AS receipt"))
        .selectExpr(
            "acct",
            "txn_date",
            f"max(receipt) OVER (PARTITION BY acct {prior_days}) AS carried",
        )
    )
    same_day_receipt = "max(receipt) OVER (PARTITION BY acct, txn_date ORDER BY moment)"
    return (
        per_second.join(prior_receipts, ["acct", "txn_date"])
        .selectExpr("*", f"moment - coalesce({same_day_receipt}, carried) AS wait")
        .where("sent > 0 AND wait IS NOT NULL")
        .groupBy("acct", "wait")
        .agg(*exprs("sum(sent) AS sent", "sum(amt_twd) AS amt_twd"))
    )
