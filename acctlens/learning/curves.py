"""Per-round validation metrics and early stopping for boosting."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.evaluation.metrics import ROC_AUC, count_outcomes_by_score
from acctlens.learning.boosting import Run, add_margin
from acctlens.learning.encoding import VECTOR_COLUMN
from acctlens.learning.model import margin_to_log_odds
from acctlens.learning.params import AUC
from acctlens.plans.scratch import materialize, create_small_df

_TREES_PER_PASS = 50


class ValidationCurve(NamedTuple):
    """Metric values per completed round, the best round, and whether training stopped early."""

    metric: str
    values: list[float]
    best_round: int
    stopped_early: bool

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark, enumerate(self.values), f"iteration int, {self.metric} double"
        )


def apply_early_stopping(
    metric: str, values: Iterable[float], patience: int
) -> ValidationCurve:
    """Consume values until ``patience`` consecutive rounds fail to strictly improve on the best."""
    sign = -1 if metric == AUC else 1
    history, best_round = [], 0
    for iteration, value in enumerate(values):
        history.append(value)
        if sign * value < sign * history[best_round]:
            best_round = iteration
        if iteration - best_round >= patience:
            return ValidationCurve(metric, history, best_round, stopped_early=True)
    return ValidationCurve(metric, history, best_round, stopped_early=False)


def compute_metric_by_round(
    metric: str, run: Run, valid: DataFrame, first_round: int
) -> Iterable[float]:
    """Compute the metric on encoded rows after each boosting round, starting at ``first_round``."""
    if metric == AUC:
        return _compute_auc_by_round(run, valid, first_round)
    return run.log_losses()[first_round:]


def _compute_auc_by_round(
    run: Run, valid: DataFrame, first_round: int
) -> Iterator[float]:
    """Yield each round's ROC-AUC from cumulative margins, evaluating multiple rounds per pass."""
    ensemble = run.stretch(first_round)
    df = valid.selectExpr(VECTOR_COLUMN, "label", "0D AS margin")
    trees = list(zip(ensemble.trees, ensemble.treeWeights))
    if first_round:
        df = add_margin(run.stretch(0, first_round), df)
    for start in range(0, len(trees), _TREES_PER_PASS):
        if start:
            df = materialize(df.select(VECTOR_COLUMN, "label", "margin"))
        margin_cols = []
        for tree, weight in trees[start : start + _TREES_PER_PASS]:
            margin_cols.append(f"margin_{len(margin_cols)}")
            predictions_df = tree.setFeaturesCol(VECTOR_COLUMN).transform(df)
            margin = F.expr(f"margin + {weight!r}D * prediction")
            df = predictions_df.withColumns(
                {"margin": margin, margin_cols[-1]: margin}
            ).drop("prediction")
        margins_df = df.selectExpr(
            "label",
            f"posexplode(array({', '.join(margin_cols)})) AS (iteration, margin)",
        )
        scored_df = margins_df.withColumn(
            "log_odds", margin_to_log_odds(F.col("margin"))
        )
        counts_df = count_outcomes_by_score(scored_df, ["iteration"], "log_odds")
        auc_rows = counts_df.groupBy("iteration").agg(F.expr(ROC_AUC)).collect()
        yield from (auc for _, auc in sorted(auc_rows))
