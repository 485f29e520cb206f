"""Detection of outlier amounts: at least three standard deviations above the account's median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acctlens.functions.expressions import exprs
from acctlens.plans.ordering import stddev_expr, median_expr, with_running_totals
from acctlens.plans.skew import lookup_join, split_hubs

LARGE_DEVIATIONS = 3


def amount_stddev_expr(over: str = "") -> str:
    """Build SQL for the sample standard deviation of ``amt_twd``; exactly 0 if all are equal."""
    return f"IF(min(amt_twd) {over} = max(amt_twd) {over}, 0D, stddev_samp(amt_twd) {over})"


def large_threshold_expr(median: str, stddev: str) -> str:
    return f"{median} + {LARGE_DEVIATIONS} * {stddev}"


def is_large(amount: str) -> str:
    """Build SQL for ``amount >= threshold_twd``, tolerating rounding error in distributed sums."""
    return f"{amount} >= threshold_twd - 1e-9 * abs(threshold_twd)"


def compute_thresholds_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median_twd``, ``spread`` and ``threshold_twd``.

    ``counts`` holds the number of ``legs`` per ``amt_twd``. No group has to fit in a single task.
    """
    weighted = counts.selectExpr("*", "amt_twd * legs AS mass")
    median = median_expr("amt_twd", "legs")
    stddev = stddev_expr("amt_twd", "legs", "mass")
    return (
        with_running_totals(weighted, keys, ["amt_twd"], ["legs", "mass"])
        .groupBy(*keys)
        .agg(*exprs(f"{median} AS median_twd", f"{stddev} AS spread"))
        .selectExpr(
            "*", f"{large_threshold_expr('median_twd', 'spread')} AS threshold_twd"
        )
    )


def with_hub_thresholds(hub_legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``median_twd`` and ``threshold_twd`` of each leg's group."""
    amounts = hub_legs.where("amt_twd IS NOT NULL").groupBy(*keys, "amt_twd")
    thresholds = compute_thresholds_from_counts(
        amounts.agg(*exprs("count(*) AS legs")), keys
    ).drop("spread")
    return lookup_join(hub_legs, thresholds, keys, "left", costly=True)


def filter_large_legs(legs: DataFrame) -> DataFrame:
    """Keep legs whose ``amt_twd`` is large for their account, adding its median and threshold."""
    non_hub_legs, hub_legs = split_hubs(legs.where("amt_twd IS NOT NULL"))
    window = "OVER (PARTITION BY acct)"
    with_thresholds = non_hub_legs.selectExpr(
        "*",
        f"median(amt_twd) {window} AS median_twd",
        f"{amount_stddev_expr(window)} AS spread",
    ).selectExpr(
        "* EXCEPT (spread)",
        f"{large_threshold_expr('median_twd', 'spread')} AS threshold_twd",
    )
    if hub_legs is not None:
        with_thresholds = with_thresholds.unionByName(
            with_hub_thresholds(hub_legs, ["acct"])
        )
    return with_thresholds.where(is_large("amt_twd"))
