"""Data quality checks for transfer defects that silently affect features and routes."""

from pyspark.sql import DataFrame

from acctlens.functions.clock import is_valid_time
from acctlens.functions.expressions import exprs
from acctlens.functions.ids import clean_id
from acctlens.operators.currency import with_quoted_factor
from acctlens.operators.ledger import sum_amount_where, to_legs
from acctlens.plans.skew import AccountSet
from acctlens.schemas import TRANSFER_SCHEMA

_DEFECT_CONDITIONS = {
    "blank_id": "clean_from = '' OR clean_to = ''",
    "misspelt_id": "from_acct != clean_from OR to_acct != clean_to",
    "no_amount": "txn_amt IS NULL OR isnan(txn_amt)",
    "negative": "txn_amt < 0",
    "no_day": "txn_date IS NULL",
    "late": "txn_date < load_day",
    "bad_time": f"NOT {is_valid_time('txn_time')}",
    "unconverted": "quoted_factor IS NULL AND currency_type IS DISTINCT FROM 'TWD'",
    "unknown_flag": "is_self_txn IS NULL OR is_self_txn NOT IN ('Y', 'N')",
}


def count_delivery_defects(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Count the transfers with each type of defect per ``load_day``."""
    counts = (
        f"count_if({cond}) AS {defect}_rows"
        for defect, cond in _DEFECT_CONDITIONS.items()
    )
    return (
        with_quoted_factor(transfers, rates)
        .selectExpr(
            "*",
            f"{clean_id('from_acct')} AS clean_from",
            f"{clean_id('to_acct')} AS clean_to",
        )
        .groupBy("load_day")
        .agg(*exprs("count(*) AS row_count", *counts))
    )


def find_duplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Find duplicate transfers, with the number and range of load days they appear in."""
    return (
        transfers.groupBy(*TRANSFER_SCHEMA)
        .agg(
            *exprs(
                "count(*) AS copies",
                # Days have low cardinality, so collect_set is safe and avoids a second wide shuffle.
                "bigint(size(collect_set(load_day))) AS deliveries",
                "min(load_day) AS first_load_day",
                "max(load_day) AS last_load_day",
            )
        )
        .where("copies > 1")
    )


def audit_id_spellings(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find accounts with non-canonical ids in transfers, or matched by screening but not labelling.

    ``missed_spellings`` counts a watchlisted account's raw id variants that match no alert exactly.
    Legs are aggregated first, so each distinct raw id is normalized only once.
    """
    transfer_ids = to_legs(transfers).selectExpr(
        "acct AS spelling", "false AS is_alert"
    )
    alert_ids = alerts.selectExpr("acct AS spelling", "true AS is_alert")
    return (
        transfer_ids.unionByName(alert_ids)
        .groupBy("spelling")
        .agg(*exprs("count_if(NOT is_alert) AS legs", "bool_or(is_alert) AS alerted"))
        .selectExpr("*", f"{clean_id('spelling')} AS acct")
        .where("acct != ''")
        .groupBy("acct")
        .agg(
            *exprs(
                "sum(legs) AS leg_count",
                "count_if(legs > 0) AS spellings",
                "sum(IF(spelling != acct, legs, 0)) AS misspelt_legs",
                "bool_or(alerted) AS on_watchlist",
                "IF(bool_or(alerted), count_if(NOT alerted), 0) AS missed_spellings",
            )
        )
        .where("misspelt_legs > 0 OR missed_spellings > 0")
    )


def exclusion_impact(transfers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Measure the legs, partners and TWD amount that remaining accounts lose to the exclusions."""
    legs = to_legs(AccountSet.of(excluded).flag_ends(transfers, "excluded"))
    is_excluded = "from_excluded OR to_excluded"
    return (
        legs.where("NOT IF(is_out, from_excluded, to_excluded)")
        .groupBy("acct")
        .agg(
            *exprs(
                "count(*) AS leg_count",
                f"count_if({is_excluded}) AS lost_legs",
                f"count(DISTINCT IF({is_excluded}, partner, NULL)) AS lost_partners",
                f"{sum_amount_where(is_excluded)} AS lost_amt_twd",
                f"bool_and({is_excluded}) AS vanishes",
            )
        )
        .where("lost_legs > 0")
    )
