"""Probability calibration with Platt scaling.

MLlib's first tree cannot predict a probability below 0.12, and later trees lower it at a
diminishing rate. When alerts are rare, the model therefore overestimates the risk of nearly every
account. Platt scaling (Platt, 1999) corrects this with a linear transform of the log-odds that
preserves the ranking.
"""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.plans.scratch import materialize_measured

# Log-odds are clipped and rounded to limit the fit to about 60,000 distinct values.
_MAX_LOG_ODDS = 30.0
_DECIMALS = 3


class Calibration(NamedTuple):
    """Linear transform from raw to calibrated log-odds. Defaults to the identity."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * log_odds + self.intercept)))


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Fit a logistic regression of the 0/1 ``label`` on ``log_odds``, using held-out rows.

    Platt's label smoothing keeps the coefficients finite when the scores perfectly separate the
    classes.
    """
    clipped_log_odds = f"greatest(least(log_odds, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
    counts_df, positive_count, negative_count = materialize_measured(
        scored_df.groupBy(
            "label", F.expr(f"round({clipped_log_odds}, {_DECIMALS}) AS level")
        ).count(),
        "sum(IF(label = 1, count, 0))",
        "sum(IF(label = 0, count, 0))",
    )
    if not (positive_count and negative_count):
        raise ValueError("calibration needs both classes among the validation rows")
    smoothing = f"count / (IF(label = 1, {positive_count}L, {negative_count}L) + 2)"
    weighted_df = counts_df.select(
        array_to_vector(F.array("level")).alias("features"),
        F.expr(
            f"stack(2, int(label), count - {smoothing}, int(1 - label), {smoothing}) AS (label, weight)"
        ),
    )
    model = LogisticRegression(weightCol="weight").fit(weighted_df)
    return Calibration(float(model.coefficients[0]), model.intercept)
