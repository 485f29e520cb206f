"""Scoring, calibration and persistence for a trained risk model."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import filesystem
from acctlens.functions.expressions import identifier
from acctlens.learning.calibration import Calibration, fit_calibration
from acctlens.learning.encoding import VECTOR_COLUMN, Encoder
from acctlens.learning.params import BoostingParams
from acctlens.sources.specs import FeatureSpec

MODEL = "model"

# MLlib's margin (the sum of the tree outputs) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2

_DESCRIPTION_FILE = "description.json"


def margin_to_log_odds(margin: Column) -> Column:
    """Convert a margin to log-odds, finely rounded so tree summation order cannot break ties."""
    return F.rint(LOG_ODDS_PER_MARGIN * margin * 2.0**36) / 2.0**36


@dataclass(frozen=True)
class RiskModel:
    """A tree ensemble truncated at the best round, with its feature encoder and parameters."""

    encoder: Encoder
    ensemble: GBTClassificationModel
    params: BoostingParams
    # Positive class weight used in training.
    pos_weight: float
    calibration: Calibration = Calibration()

    def __post_init__(self) -> None:
        self.ensemble.setFeaturesCol(VECTOR_COLUMN).setRawPredictionCol("_margins")
        self.ensemble.setProbabilityCol("").setPredictionCol("")

    @property
    def spec(self) -> FeatureSpec:
        return self.encoder.spec

    @property
    def best_round(self) -> int:
        """The zero-based index of the last boosting round in the model."""
        return self.ensemble.getNumTrees - 1

    def score(self, features_df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add a column with each row's alert probability. Does not trigger a shuffle."""
        probability = self.calibration.probability(F.col("_log_odds"))
        return (
            self._with_log_odds(features_df)
            .withColumn(output_col, probability)
            .drop("_log_odds")
        )

    def calibrated_on(self, valid_df: DataFrame) -> "RiskModel":
        """Return a copy of the model calibrated to the alert rates in labelled validation data."""
        label_expr = f"{identifier(self.spec.label)} AS label"
        scored_df = self._with_log_odds(valid_df).selectExpr(
            "_log_odds AS log_odds", label_expr
        )
        return replace(self, calibration=fit_calibration(scored_df))

    def _with_log_odds(self, features_df: DataFrame) -> DataFrame:
        scored_df = self.ensemble.transform(self.encoder.encode(features_df))
        log_odds = margin_to_log_odds(vector_to_array("_margins")[1])
        return scored_df.withColumn("_log_odds", log_odds).drop(
            VECTOR_COLUMN, "_margins"
        )

    def save(self, out_dir: str) -> None:
        """Overwrite ``<out_dir>/model``. Metadata is written last so a partial save cannot load."""
        writer = self.ensemble.write().overwrite()
        writer.save(f"{out_dir}/{MODEL}")
        metadata = {
            "best_round": self.best_round,
            "pos_weight": self.pos_weight,
            "calibration": self.calibration._asdict(),
            "params": asdict(self.params),
            "spec": asdict(self.spec),
            "categories": self.encoder.categories,
        }
        text = json.dumps(metadata, indent=2)
        filesystem.write_text(
            writer.sparkSession, f"{out_dir}/{MODEL}/{_DESCRIPTION_FILE}", text
        )

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> "RiskModel":
        """Load the model saved under ``out_dir``."""
        metadata = json.loads(
            filesystem.read_text(spark, f"{out_dir}/{MODEL}/{_DESCRIPTION_FILE}")
        )
        return cls(
            encoder=Encoder(FeatureSpec(**metadata["spec"]), metadata["categories"]),
            ensemble=GBTClassificationModel.load(f"{out_dir}/{MODEL}"),
            params=BoostingParams(**metadata["params"]),
            pos_weight=metadata["pos_weight"],
            calibration=Calibration(**metadata["calibration"]),
        )
