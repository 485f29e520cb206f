"""Incremental training of gradient-boosted trees.

MLlib fits the initial trees in one call, but it cannot resume training and re-bins the data on
every call. Additional trees use Newton boosting on rows that are binned once. A single tree barely
changes the gradients and Hessians, so several trees, each with its own row and feature sample,
share them and are grown in the same passes over the data.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.learning.binned import BinnedRows, Bins
from acctlens.learning.encoding import VECTOR_COLUMN
from acctlens.learning.export import as_mllib_model
from acctlens.learning.model import LOG_ODDS_PER_MARGIN
from acctlens.learning.newton import Tree, grow_trees, loss_sums, iter_tree_outputs
from acctlens.learning.params import BoostingParams

# Upper bound on the combined learning rate of trees that share gradients and Hessians.
_SHARED_LEARNING_RATE = 0.25


def build_ensemble(
    uid: str, trees: Sequence, weights: Sequence[float]
) -> GBTClassificationModel:
    """Build a GBT model from JVM trees. Only the JVM API exposes this constructor."""
    gateway = SparkContext._gateway
    ml = SparkContext._jvm.org.apache.spark.ml
    tree_array = gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, len(trees)
    )
    weight_array = gateway.new_array(gateway.jvm.double, len(trees))
    tree_array[:], weight_array[:] = trees, weights
    java_model = ml.classification.GBTClassificationModel(uid, tree_array, weight_array)
    java_model.setFeaturesCol(VECTOR_COLUMN)
    return (
        GBTClassificationModel(java_model)._resetUid(uid).setFeaturesCol(VECTOR_COLUMN)
    )


def add_margin(ensemble: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add the ensemble's raw prediction to the ``margin`` column."""
    ensemble = (
        ensemble.setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
    )
    updated_margin = F.col("margin") + vector_to_array("_raw")[1]
    return ensemble.transform(df).withColumn("margin", updated_margin).drop("_raw")


class Run:
    """An incremental boosting run on encoded rows with ``label`` and ``weight`` columns.

    Use it as a context manager to unpersist its cached data on exit.
    """

    def __init__(
        self,
        train: DataFrame,
        params: BoostingParams,
        rounds: int,
        valid: DataFrame | None = None,
    ) -> None:
        self.params = params
        self._first = GBTClassifier(
            featuresCol=VECTOR_COLUMN,
            weightCol="weight",
            maxDepth=params.depth,
            minInstancesPerNode=params.min_child_samples,
            subsamplingRate=params.row_share,
            featureSubsetStrategy=str(float(params.feature_share)),
            maxBins=params.max_bin,
            maxIter=rounds,
            stepSize=params.learning_rate,
            seed=params.seed,
        ).fit(train)
        self._first_rounds = rounds
        self._train = train
        self._valid = valid
        # Trees in MLlib format. Newton trees are converted and appended when a model is requested.
        self._trees, self._weights = (
            list(self._first._java_obj.trees()),
            self._first.treeWeights,
        )
        self._later: list[Tree] = []
        self._later_weight = params.learning_rate / LOG_ODDS_PER_MARGIN
        self._losses: list[float] = []
        self._binned_train = self._binned_valid = None

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, *exc_info) -> None:
        for binned_rows in filter(None, (self._binned_train, self._binned_valid)):
            binned_rows.close()

    def __len__(self) -> int:
        return self._first_rounds + len(self._later)

    def stretch(self, start: int, stop: int | None = None) -> GBTClassificationModel:
        stop = len(self) if stop is None else stop
        if stop > len(self._trees):
            new_trees = self._later[
                len(self._trees) - self._first_rounds : stop - self._first_rounds
            ]
            model = as_mllib_model(
                self._train.sparkSession, new_trees, self._bins, self._first
            )
            self._trees += model._java_obj.trees()
            self._weights += [self._later_weight] * len(new_trees)
        return build_ensemble(
            self._first.uid, self._trees[start:stop], self._weights[start:stop]
        )

    def extend_to(self, rounds: int) -> None:
        trees_per_batch = max(1, int(_SHARED_LEARNING_RATE / self.params.learning_rate))
        while (num_trees := min(trees_per_batch, rounds - len(self))) > 0:
            self._later += self._next_trees(num_trees)

    def log_losses(self) -> list[float]:
        """Return the mean validation log-loss after each round. Only new rounds are evaluated."""
        if not self._losses:
            # MLlib's logistic loss is twice the log-loss.
            mllib_losses = self.stretch(0, self._first_rounds).evaluateEachIteration(
                self._valid
            )
            self._losses = [loss / 2 for loss in mllib_losses]
        if new_trees := self._later[len(self._losses) - self._first_rounds :]:
            if not self._binned_valid:
                self._binned_valid = self._binned(
                    self._valid.withColumn("weight", F.lit(1.0))
                )
            row_count, *loss_totals = self._binned_valid.total(
                partial(loss_sums, new_trees, self._later_weight)
            )
            self._losses += [float(total / row_count) for total in loss_totals]
            self._advance(self._binned_valid, new_trees)
        return self._losses

    @cached_property
    def _bins(self) -> Bins:
        return Bins.of(self._train, self.params.max_bin, self.params.seed)

    def _binned(self, df: DataFrame) -> BinnedRows:
        unscored_df = df.withColumn("margin", F.lit(0.0))
        return BinnedRows(
            add_margin(self.stretch(0, self._first_rounds), unscored_df), self._bins
        )

    def _advance(self, binned_rows: BinnedRows, trees: Sequence[Tree]) -> None:
        weight = self._later_weight
        binned_rows.add_to_margin(
            lambda block: sum(iter_tree_outputs(trees, weight, block))
        )

    def _next_trees(self, num_trees: int) -> list[Tree]:
        if not self._binned_train:
            self._binned_train = self._binned(self._train)
        rounds = range(len(self), len(self) + num_trees)
        trees = grow_trees(self._binned_train, self._bins, self.params, rounds)
        self._advance(self._binned_train, trees)
        return trees
