"""Built-in ML queries over a directory of tables. Roster accounts are held out of all training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from acctlens.features.accounts import account_features
from acctlens.features.datasets import Datasets, prepare_datasets
from acctlens.features.snapshots import compute_point_in_time_features
from acctlens.learning import explanation, outliers, segments
from acctlens.learning.curves import ValidationCurve
from acctlens.learning.model import RiskModel
from acctlens.learning.params import LOG_LOSS, METRICS, BoostingParams, get_query_params
from acctlens.learning.training import Trainer, log_progress
from acctlens.plans.scratch import scratch_folder, create_small_df
from acctlens.sources.tables import Tables


def _load_datasets(spark: SparkSession, sf_dir: str, predict: bool = False) -> Datasets:
    tables = Tables(spark, sf_dir)
    roster_df = tables.roster
    cohort_df = roster_df if predict else None
    return prepare_datasets(
        tables.transfers, tables.rates, tables.alerts, roster_df, cohort_df
    )


def train_without_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on all labelled accounts and score the roster before and after a save/load round trip."""
    datasets = _load_datasets(spark, sf_dir, predict=True)
    model = Trainer(datasets.labelled).fit(get_query_params(spark)).model
    model_dir = scratch_folder(spark, "model")
    model.save(model_dir)
    reloaded = RiskModel.load(spark, model_dir)
    return reloaded.score(model.score(datasets.predict), "reloaded_prob").selectExpr(
        "acct",
        "prob",
        "reloaded_prob",
        f"{reloaded.params.max_rounds} AS max_rounds",
        f"{reloaded.best_round + 1} AS rounds_used",
    )


def calibrated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the roster before and after calibrating the model on the validation set."""
    datasets = _load_datasets(spark, sf_dir, predict=True)
    model = Trainer(datasets.train, datasets.valid).fit(get_query_params(spark)).model
    scored_df = model.calibrated_on(datasets.valid).score(
        model.score(datasets.predict, "raw_prob")
    )
    return scored_df.select("acct", "raw_prob", "prob")


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model and compute its split-gain and permutation feature importance."""
    datasets = _load_datasets(spark, sf_dir)
    model = Trainer(datasets.train, datasets.valid).fit(get_query_params(spark)).model
    return explanation.compute_feature_importance(model, datasets.valid)


def explain_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the roster accounts and return the top five contributing features for each."""
    datasets = _load_datasets(spark, sf_dir, predict=True)
    model = Trainer(datasets.train, datasets.valid).fit(get_query_params(spark)).model
    return explanation.explain_scores(model, datasets.predict)


def account_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster accounts into eight behavioural segments and report each segment's alert rate."""
    tables = Tables(spark, sf_dir)
    return segments.segment_accounts(tables.transfers, tables.alerts)


def unusual_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all accounts by descending anomaly score and list their most anomalous features."""
    tables = Tables(spark, sf_dir)
    return outliers.score_account_anomalies(
        account_features(tables.transfers, tables.rates)
    )
