"""Approximate aggregates using mergeable sketches, bounded in size regardless of account volume."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.operators.amounts import (
    amount_stddev_expr,
    is_large,
    large_threshold_expr,
)
from acctlens.operators.ledger import to_legs
from acctlens.operators.timelines import TRAILING_DAYS
from acctlens.plans.skew import lookup_join, split_hubs

# 2^14 registers give a standard error of 0.8%. Small sets take a few bytes and are nearly exact.
_HLL_BITS = 14
# The relative rank error of the approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000
# Per-partition frequent-items sketches are merged in this many tasks before a final single merge.
_MERGE_TASKS = 256


def _hll_sketch_expr(id_col: str) -> str:
    """Return SQL for an HLL sketch of non-null ids, hashed first since HLL skips empty strings."""
    return (
        f"hll_sketch_agg(IF({id_col} IS NULL, NULL, xxhash64({id_col})), {_HLL_BITS})"
    )


def _hll_estimate_expr(sketch: str) -> str:
    """Return SQL for an HLL estimate. The self-union makes it independent of insertion order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def estimate_counterparties(transfers: DataFrame) -> DataFrame:
    """Return each account's exact leg count and approximate distinct counterparty count."""
    return (
        to_legs(transfers)
        .groupBy("acct")
        .agg(
            *exprs(
                "count(*) AS txn_count", f"{_hll_sketch_expr('partner')} AS partners"
            )
        )
        .selectExpr(
            "acct",
            "txn_count",
            f"{_hll_estimate_expr('partners')} AS approx_counterparties",
        )
    )


def estimate_active_accounts(
    transfers: DataFrame, lookback_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct active accounts for each day and its trailing windows.

    Transfers are scanned once to build daily sketches, which are then unioned for each window.
    """
    daily_sketches = (
        transfers.where("txn_date IS NOT NULL")
        .selectExpr("txn_date", "explode(array(from_acct, to_acct)) AS acct")
        .groupBy("txn_date")
        .agg(
            *exprs(
                "count(*) DIV 2 AS txn_count", f"{_hll_sketch_expr('acct')} AS accounts"
            )
        )
    )
    windows = {"active_day": 0, **{f"active_{days}d": days for days in lookback_days}}
    estimate_exprs = (
        f"{_hll_estimate_expr(f'hll_union_agg(accounts) FILTER (WHERE age <= {days})')} AS {name}"
        for name, days in windows.items()
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0L, {max(lookback_days)}L)) AS age"
        )
        .groupBy(F.expr("txn_date + age AS day"))
        .agg(*exprs("max(IF(age = 0, txn_count, NULL)) AS txn_count", *estimate_exprs))
        .where("txn_count IS NOT NULL")
        .selectExpr("int(day) AS txn_date", "txn_count", *windows)
    )


def estimate_hub_accounts(transfers: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all accounts with at least ``share`` of the legs, none below half that.

    A frequent-items sketch that tracks n items has an error below 2.7 / n of the total, so
    n = 12 / share keeps the error under a quarter of ``share``.
    """
    capacity = ceil(12 / share)
    return (
        to_legs(transfers)
        .selectExpr("acct", f"spark_partition_id() % {_MERGE_TASKS} AS merger")
        .groupBy("merger")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(acct, {capacity}) AS seen", "count(*) AS legs"
            )
        )
        # Without a grouping key Spark would combine empty partitions too, and fail on them.
        .groupBy(F.lit(True))
        .agg(
            *exprs(
                f"approx_top_k_combine(seen, {capacity}) AS seen",
                "sum(legs) AS total_legs",
            )
        )
        .selectExpr(
            "total_legs", f"inline(approx_top_k_estimate(seen, {ceil(2 / share)}))"
        )
        .selectExpr("item AS acct", "count AS approx_legs", "total_legs")
        .where(f"approx_legs >= {0.75 * share!r}D * total_legs")
    )


def estimate_large_amount_counts(transfers: DataFrame) -> DataFrame:
    """Count large ``amt_twd`` values per account, using an approximate median for the threshold.

    Hub account amounts are never shuffled: one pass merges their sketches and a second counts them.
    """

    def build_stats_exprs(over: str = "") -> list[str]:
        median = f"percentile_approx(amt_twd, 0.5, {_MEDIAN_ACCURACY}) {over}"
        return [
            f"{amount_stddev_expr(over)} AS amt_twd_std",
            f"{median} AS approx_median",
        ]

    def count_large(legs_with_stats: DataFrame) -> DataFrame:
        stat_cols = ("amt_twd_std", "approx_median", "threshold_twd")
        threshold = large_threshold_expr("approx_median", "amt_twd_std")
        counts = (
            "count(*) AS amount_count",
            f"count_if({is_large('amt_twd')}) AS big_amt_count",
        )
        return (
            legs_with_stats.selectExpr("*", f"{threshold} AS threshold_twd")
            .groupBy("acct", *stat_cols)
            .agg(*exprs(*counts))
            .select("acct", "amount_count", *stat_cols, "big_amt_count")
        )

    legs = to_legs(transfers.where("amt_twd IS NOT NULL"))
    non_hubs, hubs = split_hubs(legs.select("acct", "amt_twd"))
    result = count_large(
        non_hubs.selectExpr("*", *build_stats_exprs("OVER (PARTITION BY acct)"))
    )
    if hubs is None:
        return result
    hub_stats = hubs.groupBy("acct").agg(*exprs(*build_stats_exprs()))
    return result.unionByName(
        count_large(lookup_join(hubs, hub_stats, ["acct"], costly=True))
    )
