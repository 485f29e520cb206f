"""Screen transfers against a watchlist. Ids on both sides are normalized before matching."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.functions.ids import clean_id
from acctlens.operators.ledger import sum_amount_where, to_legs
from acctlens.plans.scratch import materialize_measured
from acctlens.plans.skew import AccountSet, total_bytes_expr

log = logging.getLogger(__name__)

ACCOUNT_COLUMNS = ("from_acct", "to_acct")
ROUTES = ("both", "from_only", "to_only", "neither")

# Aggregate expressions that count the transfers on each route.
ROUTE_COUNTS = tuple(f"count_if(route = '{route}') AS {route}_rows" for route in ROUTES)

_ROUTE_EXPR = """CASE WHEN from_listed AND to_listed THEN 'both'
                 WHEN from_listed THEN 'from_only'
                 WHEN to_listed THEN 'to_only'
                 ELSE 'neither' END"""


def normalize_ids(
    df: DataFrame, columns: Sequence[str], blank_as_null: bool = False
) -> DataFrame:
    """Normalize id columns. Missing ids become empty strings, or null if ``blank_as_null``."""
    normalized = df.withColumns({name: F.expr(clean_id(name)) for name in columns})
    if blank_as_null:
        return normalized.withColumns(
            {name: F.expr(f"nullif({name}, '')") for name in columns}
        )
    return normalized


def build_watchlist_entries(alerts: DataFrame) -> DataFrame:
    """Return the report count, spelling count and first and last alert day per normalized id."""
    reports = alerts.selectExpr(
        f"{clean_id('acct')} AS acct", "acct AS spelling", "alert_day"
    )
    return (
        reports.where("acct != ''")
        .groupBy("acct")
        .agg(
            *exprs(
                "count(*) AS reports",
                "count(DISTINCT spelling) AS spellings",
                "min(alert_day) AS first_alert_day",
                "max(alert_day) AS last_alert_day",
            )
        )
    )


class Watchlist:
    """A snapshot of distinct, normalized account ids, materialized at construction."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries, self.size, size_bytes = materialize_measured(
            entries, "count(*)", total_bytes_expr(entries.select("acct"))
        )
        self._accounts = AccountSet(self.entries.select("acct"), size_bytes)
        log.info("the watchlist has %d accounts", self.size)
        if self.size == 0:
            log.warning("the watchlist is empty, so no transfer will match it")

    @classmethod
    def from_alerts(cls, alerts: DataFrame) -> "Watchlist":
        return cls(
            normalize_ids(alerts.select("acct"), ["acct"])
            .where("acct != ''")
            .distinct()
        )

    def route(self, transfers: DataFrame) -> DataFrame:
        """Normalize both account ids and add ``route``, indicating which parties are listed."""
        return self.route_cleaned(normalize_ids(transfers, ACCOUNT_COLUMNS))

    def route_cleaned(self, transfers: DataFrame) -> DataFrame:
        """Add ``route`` to transfers whose ids are already normalized."""
        flagged = self._accounts.flag_ends(transfers, "listed")
        return flagged.withColumn("route", F.expr(_ROUTE_EXPR)).drop(
            "from_listed", "to_listed"
        )


def route_summary(routed: DataFrame) -> DataFrame:
    """Return a single row with the total and per-route transfer counts."""
    return routed.selectExpr("count(*) AS total_rows", *ROUTE_COUNTS)


def route_volume_rollup(routed: DataFrame) -> DataFrame:
    """Roll up count and ``amt_twd`` by route, day and channel, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null day.
    Transfers are pre-aggregated at the finest grain so the rollup does not expand each one fourfold.
    """
    group_cols = ("route", "txn_date", "channel_type")
    depth_expr = f"{len(group_cols)} - " + " - ".join(
        f"grouping({name})" for name in group_cols
    )
    return (
        routed.groupBy(*group_cols)
        .agg(*exprs("count(*) AS txn_count", "sum(amt_twd) AS amt_twd"))
        .rollup(*group_cols)
        .agg(
            *exprs(
                f"{depth_expr} AS depth",
                "sum(txn_count) AS txn_count",
                f"{sum_amount_where()} AS amt_twd_sum",
            )
        )
        .select("depth", *group_cols, "txn_count", "amt_twd_sum")
    )


def watchlist_exposure(routed: DataFrame) -> DataFrame:
    """Compute each unlisted account's exposure to listed accounts from routed transfers in TWD."""
    unlisted_legs = to_legs(routed, loops_once=True).where(
        "acct != '' AND route IN ('neither', IF(is_out, 'to_only', 'from_only'))"
    )
    sent_to_listed = "route = 'to_only'"
    received_from_listed = "route = 'from_only'"
    return (
        unlisted_legs.groupBy("acct")
        .agg(
            *exprs(
                "count(DISTINCT IF(route != 'neither', partner, NULL)) AS listed_partners",
                f"count_if({sent_to_listed}) AS sent_count",
                f"{sum_amount_where(sent_to_listed)} AS sent_amt_twd",
                f"count_if({received_from_listed}) AS received_count",
                f"{sum_amount_where(received_from_listed)} AS received_amt_twd",
                "count_if(route != 'neither') / count(*) AS exposure_ratio",
            )
        )
        .where("listed_partners > 0")
    )
