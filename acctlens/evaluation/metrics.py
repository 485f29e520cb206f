"""Classification metrics for ``prob`` against a 0/1 ``label``, for any number of rows and groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.plans.ordering import with_running_totals

DEFAULT_THRESHOLD = 0.5

# Aggregate expressions over the output of ``count_outcomes_by_score``. Each is null when undefined.
ROC_AUC = """try_divide(
    sum(pos * (neg_total - neg_through + neg / 2)), double(sum(pos)) * sum(neg))"""
_AVERAGE_PRECISION = """try_divide(
    sum(pos * (pos_through / (pos_through + neg_through))), sum(pos))"""
_LOG_LOSS = """try_divide(
    sum(0 - pos * ln(greatest(prob, 1e-15)) - neg * ln(greatest(1 - prob, 1e-15))),
    sum(pos + neg))"""

_Z_SCORE_95 = 1.96

_NUM_QUANTILES = 1_000
_QUANTILE_ACCURACY = 10_000


def count_outcomes_by_score(
    scores: DataFrame, keys: Sequence[str], score_col: str = "prob"
) -> DataFrame:
    """Count ``pos`` and ``neg`` per distinct score, with running totals in descending score order."""
    counts = scores.groupBy(*keys, score_col).agg(
        *exprs("count_if(label = 1) AS pos", "count_if(label = 0) AS neg")
    )
    return with_running_totals(counts, keys, [F.desc(score_col)], ["pos", "neg"])


def compute_score_metrics(
    scores: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute exact ROC-AUC, average precision, F1 and log-loss, grouped by ``keys``.

    Tied scores count as 0.5 in the AUC. Average precision is the step-wise sum, not the
    trapezoidal area returned by MLlib's evaluator. F1 is computed for the positive class.
    """
    is_flagged = f"prob >= {float(threshold)!r}D"
    return (
        count_outcomes_by_score(scores, keys)
        .groupBy(*keys)
        .agg(
            *exprs(
                "coalesce(sum(pos + neg), 0) AS scored",
                "coalesce(sum(pos), 0) AS positives",
                f"{ROC_AUC} AS roc_auc",
                f"{_AVERAGE_PRECISION} AS average_precision",
                f"coalesce(sum(IF({is_flagged}, pos, 0)), 0) AS tp",
                f"coalesce(sum(IF({is_flagged}, neg, 0)), 0) AS fp",
                f"coalesce(sum(IF({is_flagged}, 0, pos)), 0) AS fn",
                f"{_LOG_LOSS} AS log_loss",
            )
        )
        .selectExpr(
            "* EXCEPT (log_loss)",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1",
            "log_loss",
        )
    )


def compute_roc_auc_intervals(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ROC-AUC with its standard error and 95% confidence interval.

    An AUC based on few positives has high variance. The standard error follows DeLong et al.
    (1988), using each class's variance in placement values: the fraction of the other class that
    an account is ranked correctly against. It is null if a class has fewer than two accounts.
    """
    placements = count_outcomes_by_score(scores, keys).selectExpr(
        "*",
        "try_divide(neg_total - neg_through + neg / 2, neg_total) AS pos_share",
        "try_divide(pos_through - pos / 2, pos_total) AS neg_share",
    )

    def variance_of_mean_expr(class_col: str) -> str:
        placement = f"IF({class_col} > 0, {class_col}_share, NULL)"
        class_size = f"sum({class_col})"
        variance = f"try_divide(sum({class_col} * pow({placement}, 2)), {class_size}) - pow({ROC_AUC}, 2)"
        return f"try_divide(IF(min({placement}) = max({placement}), 0D, abs({variance})), {class_size} - 1)"

    def bound_expr(clip_func: str, z_score: float, limit: int) -> str:
        return f"nvl2(standard_error, {clip_func}(roc_auc + {z_score}D * standard_error, {limit}), NULL)"

    return (
        placements.groupBy(*keys)
        .agg(
            *exprs(
                "sum(pos) AS positives",
                "sum(neg) AS negatives",
                f"{ROC_AUC} AS roc_auc",
                f"sqrt({variance_of_mean_expr('pos')} + {variance_of_mean_expr('neg')}) AS standard_error",
            )
        )
        .selectExpr(
            "*",
            f"{bound_expr('greatest', -_Z_SCORE_95, 0)} AS auc_low",
            f"{bound_expr('least', _Z_SCORE_95, 1)} AS auc_high",
        )
    )


def compute_threshold_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 using each distinct score as the threshold.

    ``is_best`` marks each group's maximum F1, with ties broken by the highest threshold.
    """
    curve = count_outcomes_by_score(scores, keys).selectExpr(
        *keys,
        "prob AS threshold",
        "pos_through AS tp",
        "neg_through AS fp",
        "pos_total - pos_through AS fn",
        "pos_through / (pos_through + neg_through) AS precision_at",
        "try_divide(pos_through, pos_total) AS recall_at",
        "2 * pos_through / (pos_through + neg_through + pos_total) AS f1",
    )
    best_thresholds = curve.groupBy(*keys).agg(
        *exprs("max(struct(f1, threshold)).threshold AS threshold", "true AS is_best")
    )
    return curve.join(best_thresholds, [*keys, "threshold"], "left").fillna(
        False, ["is_best"]
    )


def calibration(
    scores: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width score bins."""
    bin_expr = f"int(least(floor({num_bins} * prob), {num_bins - 1})) AS band"
    return scores.groupBy(*keys, F.expr(bin_expr)).agg(
        *exprs(
            "count(*) AS accounts",
            "count_if(label = 1) AS positives",
            "avg(prob) AS mean_prob",
            "avg(label) AS alert_rate",
            "avg(pow(prob - label, 2)) AS brier",
        )
    )


def estimate_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's ROC-AUC and 99th percentile in one aggregation, without sorting rows.

    Each class is approximated by 1,000 evenly spaced quantiles, whose CDF is within 0.0006 of the
    true CDF. The estimated AUC is therefore within 0.0012 of the exact value.
    """
    levels = ", ".join(
        f"{(index + 0.5) / _NUM_QUANTILES}D" for index in range(_NUM_QUANTILES)
    )

    def quantiles_expr(label: int) -> str:
        class_scores = f"IF(label = {label}, prob, NULL)"
        return (
            f"percentile_approx({class_scores}, array({levels}), {_QUANTILE_ACCURACY})"
        )

    # A positive's overall rank minus its rank among positives is the number of negatives below it.
    # Sorting tied negatives first, then last, and averaging the rank sums counts each tie as 0.5.
    def rank_sum_expr(negative_tiebreaker: int) -> str:
        merged = f"""sort_array(transform(high, score -> struct(score, 0 AS side))
            || transform(low, score -> struct(score, {negative_tiebreaker} AS side)))"""
        positive_ranks = (
            f"transform({merged}, (entry, place) -> IF(entry.side = 0, place, 0))"
        )
        return f"aggregate({positive_ranks}, 0L, (total, place) -> total + place)"

    mann_whitney_u = f"({rank_sum_expr(-1)} + {rank_sum_expr(1)}) / 2 - {_NUM_QUANTILES * (_NUM_QUANTILES - 1) // 2}"
    return (
        scores.groupBy(*keys)
        .agg(
            *exprs(
                "count_if(label = 1) AS positives",
                "count_if(label = 0) AS negatives",
                f"{quantiles_expr(1)} AS high",
                f"{quantiles_expr(0)} AS low",
                f"percentile_approx(prob, 0.99, {_QUANTILE_ACCURACY}) AS approx_p99",
            )
        )
        .selectExpr(
            *keys,
            "positives",
            "negatives",
            f"({mann_whitney_u}) / {_NUM_QUANTILES**2} AS approx_auc",
            "approx_p99",
        )
    )
