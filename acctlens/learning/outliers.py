"""Unsupervised anomaly scoring that ranks accounts by the rarity of their feature values.

The score follows ECOD (Li et al., 2022). A value's surprisal is the negative base-2 logarithm of
its empirical tail probability, so a probability of 1 in 1,024 scores 10 bits. Using ranks makes
amounts, counts and ratios comparable regardless of their distributions.

Each account is compared with peers that have a similar transaction count. A night ratio of 50% is
common for an account with two legs, but anomalous for one with forty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.plans.ordering import with_row_number
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import lookup_join
from acctlens.schemas import CATEGORICAL_FEATURES, FEATURE_SCHEMA

# Features within a group are correlated. Only the highest surprisal in each group contributes to
# the score, to avoid counting account size many times.
FEATURE_GROUPS = {
    "activity": (
        "txn_count",
        "incoming_count",
        "outgoing_count",
        "txn_count_30d",
        "txn_count_90d",
        "unique_counterparty",
        "big_amt_count_twd",
    ),
    "turnover": (
        "total_amt_twd",
        "incoming_amt_twd_sum",
        "outgoing_amt_twd_sum",
        "amt_twd_sum_30d",
        "amt_twd_sum_90d",
    ),
    "last week": ("txn_count_7d", "amt_twd_sum_7d"),
    "amounts": ("avg_amt_twd", "max_amt_twd", "amt_twd_std"),
    "direction": ("incoming_outgoing_ratio",),
    "time of day": ("hour_mean", "night_ratio"),
    "rhythm": ("interarrival_days_mean", "interarrival_days_std"),
    "channels": ("unique_channel", "channel_type_mode"),
    "ownership": ("self_txn_ratio",),
    "currencies": ("ratio_twd", "ratio_usd", "ratio_other"),
}

# Peer groups: 1 leg, 2 to 3, 4 to 7, 8 to 15, 16 to 31, and 32 or more.
_PEER_GROUP_EXPR = "least(floor(log2(txn_count)), 5)"


def _build_bin_expr(name: str) -> str:
    """Build SQL to bin a feature. Numeric bins are 1.6% wide; under 100,000 cover all doubles."""
    if name in CATEGORICAL_FEATURES:
        return f"double(pmod(xxhash64({name}), 100000))"
    return f"rint(64 * asinh(100 * {name}))"


def _compute_surprisal(exploded_df: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) of each non-empty bin per feature. The median scores 0."""
    categorical_slots = ", ".join(
        str(list(FEATURE_SCHEMA).index(name)) for name in CATEGORICAL_FEATURES
    )

    def build_ecdf_expr(order_by: str) -> str:
        partition = "PARTITION BY peers, slot"
        return f"sum(count) OVER ({partition} ORDER BY {order_by}) / sum(count) OVER ({partition})"

    # Categories are unordered, so use the combined frequency of those that are at most as common.
    tail_prob = f"""IF(slot IN ({categorical_slots}),
        {build_ecdf_expr("count")}, least(1, 2 * {build_ecdf_expr("bin")}, 2 * {build_ecdf_expr("bin DESC")}))"""
    histograms_df = exploded_df.groupBy("peers", "slot", "bin").count()
    return histograms_df.selectExpr(
        "peers", "slot", "bin", f"log2(1 / {tail_prob}) AS bits"
    )


def score_account_anomalies(features_df: DataFrame, reasons: int = 3) -> DataFrame:
    """Return each account's 1-based rank (``place``), ``anomaly_score`` and rarest features.

    Scores are in bits. Missing values score 0, as they nearly always just mean that the account
    has few legs.
    """
    bins_expr = f"array({', '.join(map(_build_bin_expr, FEATURE_SCHEMA))}) AS bins"
    binned_df = materialize(
        features_df.selectExpr("acct", f"{_PEER_GROUP_EXPR} AS peers", bins_expr)
    )
    exploded_df = binned_df.selectExpr(
        "acct", "peers", "posexplode(bins) AS (slot, bin)"
    )
    surprisal_df = _compute_surprisal(exploded_df.where("bin IS NOT NULL"))
    pivot_exprs = (
        f"max(IF(slot = {slot}, coalesce(bits, 0D), 0D)) AS {name}"
        for slot, name in enumerate(FEATURE_SCHEMA)
    )

    def build_max_expr(group: tuple[str, ...]) -> str:
        structs = (f"struct({name} AS bits, '{name}' AS feature)" for name in group)
        return f"array_max(array({', '.join(structs)}))"

    group_maxima = f"sort_array(array({', '.join(map(build_max_expr, FEATURE_GROUPS.values()))}), false) AS found"
    top_reasons = f"slice(filter(found, family -> family.bits > 0), 1, {reasons})"
    scored_df = (
        lookup_join(
            exploded_df, surprisal_df, ["peers", "slot", "bin"], "left", costly=True
        )
        .groupBy("acct")
        .agg(*exprs(*pivot_exprs))
        .selectExpr("acct", group_maxima)
        .selectExpr(
            "acct",
            "aggregate(found, 0D, (total, family) -> total + family.bits) AS anomaly_score",
            f"array_join({top_reasons}.feature, ', ') AS rarest_features",
        )
    )
    ranked_df = with_row_number(scored_df, [F.desc("anomaly_score"), "acct"])
    return ranked_df.select("acct", "place", "anomaly_score", "rarest_features")
