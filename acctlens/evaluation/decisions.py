"""Score thresholding, review queues for investigators, and model comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.evaluation.metrics import DEFAULT_THRESHOLD
from acctlens.functions.expressions import exprs
from acctlens.operators.ledger import DIRECTED_AMOUNTS, to_legs
from acctlens.plans.ordering import top_n_per_group
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import AccountSet

# Aggregate expressions over the output of ``apply_threshold``.
DECISION_COUNTS = {"flagged": "count_if(label = 1)", "scored": "count(*)"}


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Drop failed scores and duplicates from the log, leaving one score per model and account."""
    return (
        score_log.where("prob BETWEEN 0 AND 1")
        .select("model_name", "acct", "prob")
        .distinct()
    )


def apply_threshold(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Set ``label`` to 1 when ``prob`` is at or above the threshold, else 0."""
    return scores.withColumn("label", (F.col("prob") >= threshold).cast("int"))


def decision_summary(decisions: DataFrame) -> DataFrame:
    """Count the ``flagged`` and ``scored`` accounts for each model."""
    count_exprs = (f"{sql} AS {name}" for name, sql in DECISION_COUNTS.items())
    return decisions.groupBy("model_name").agg(*exprs(*count_exprs))


def build_review_queue(
    scores: DataFrame, alerts: DataFrame, transfers: DataFrame, queue_size: int = 100
) -> DataFrame:
    """Return each model's highest-risk unalerted accounts, with their inflow and outflow in TWD.

    The queue is materialized first, so only the legs of queued accounts are shuffled.
    """
    unalerted = scores.join(alerts.select("acct").distinct(), "acct", "left_anti")
    queue = materialize(
        top_n_per_group(unalerted, ["model_name"], [F.desc("prob"), "acct"], queue_size)
    )
    legs = AccountSet.of(queue).own_rows(to_legs(transfers))
    flows = (
        AccountSet.of(alerts)
        .flag(legs, {"is_alerted": "partner"})
        .groupBy("acct")
        .agg(
            *exprs(
                "count(*) AS txn_count",
                *DIRECTED_AMOUNTS,
                "count(DISTINCT IF(is_alerted, partner, NULL)) AS alerted_partners",
            )
        )
    )
    metric_cols = flows.columns[1:]
    enriched_queue = queue.join(flows, "acct", "left").fillna(0, metric_cols)
    return enriched_queue.select("model_name", "place", "acct", "prob", *metric_cols)


def compute_model_disagreement(
    labelled_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare each model pair's flags on shared accounts, and count the true positives unique to each.

    An account has at most one score per model, so the self-join's fan-out is bounded by the number
    of models, and its output feeds directly into a partial aggregation.
    """

    def select_join_side(alias: str) -> DataFrame:
        return labelled_scores.selectExpr(
            "acct",
            "label",
            f"model_name AS model_{alias}",
            f"prob AS prob_{alias}",
            f"prob >= {float(threshold)!r}D AS {alias}_flags",
        )

    return (
        select_join_side("a")
        .join(select_join_side("b"), ["acct", "label"])
        .where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            *exprs(
                "count(*) AS shared_accounts",
                "count_if(a_flags AND b_flags) AS both_flag",
                "count_if(a_flags AND NOT b_flags) AS only_a_flags",
                "count_if(b_flags AND NOT a_flags) AS only_b_flags",
                "count_if(a_flags AND NOT b_flags AND label = 1) AS only_a_hits",
                "count_if(b_flags AND NOT a_flags AND label = 1) AS only_b_hits",
                "avg(abs(prob_a - prob_b)) AS mean_abs_diff",
            )
        )
    )
