"""Hyperparameters for the gradient-boosted tree classifier."""

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import SparkSession

LOG_LOSS = "binary_logloss"
AUC = "auc"
METRICS = (LOG_LOSS, AUC)

QUERY_ROUNDS = "spark.acctlens.queryRounds"
QUERY_PATIENCE = "spark.acctlens.queryPatience"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for tree growth and early stopping."""

    learning_rate: float = 0.05
    # Maximum number of boosting rounds, with one tree per round.
    max_rounds: int = 5000
    # Stop early after this many rounds without improvement in the validation ``metric``.
    patience: int = 200
    metric: str = LOG_LOSS
    # Number of rounds between reports of the validation metric.
    report_every: int = 50
    # Trees grow level-wise, to the minimum depth that allows this many leaves.
    num_leaves: int = 63
    # Additional limit on tree depth, applied only if positive.
    max_depth: int = -1
    min_child_samples: int = 100
    # Fractions of rows sampled per tree and of features sampled per split.
    row_share: float = 0.8
    feature_share: float = 0.7
    max_bin: int = 127
    # Positive class weight: None, a number, or "auto" for the negative-to-positive ratio.
    pos_weight: float | str | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {', '.join(METRICS)}, not {self.metric}"
            )
        if (
            min(self.max_rounds, self.patience, self.report_every) < 1
            or self.num_leaves < 2
        ):
            raise ValueError(
                "numbers of rounds must be at least 1, and num_leaves at least 2"
            )
        weight = self.pos_weight
        if weight not in (None, "auto") and (isinstance(weight, str) or weight <= 0):
            raise ValueError(
                f"pos_weight must be None, 'auto' or above 0, not {weight!r}"
            )

    @property
    def depth(self) -> int:
        required_depth = ceil(log2(self.num_leaves))
        return (
            min(required_depth, self.max_depth)
            if self.max_depth > 0
            else required_depth
        )


def get_query_params(spark: SparkSession) -> BoostingParams:
    """Read the built-in queries' hyperparameters from the session config.

    The default is a short run, which is enough to rank accounts but overestimates probabilities
    unless the model is calibrated.
    """
    return BoostingParams(
        max_rounds=int(spark.conf.get(QUERY_ROUNDS, "12")),
        patience=int(spark.conf.get(QUERY_PATIENCE, "4")),
    )
