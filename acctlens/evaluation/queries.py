"""Built-in queries over the score log in a table directory."""

from pyspark.sql import DataFrame, SparkSession

from acctlens.evaluation import decisions, metrics
from acctlens.features.aggregation import compute_channel_mode
from acctlens.features.profiles import BATCH
from acctlens.operators.cohorts import label_accounts
from acctlens.operators.currency import convert_currency
from acctlens.operators.ledger import to_legs
from acctlens.sources.tables import Tables

_BY_MODEL = ["model_name"]


def _load_labelled_scores(tables: Tables) -> DataFrame:
    return label_accounts(decisions.get_valid_scores(tables.score_log), tables.alerts)


def score_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each logged model using the alerts as ground truth."""
    return metrics.compute_score_metrics(
        _load_labelled_scores(Tables(spark, sf_dir)), _BY_MODEL
    )


def roc_auc_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC confidence interval, which can be wide when alerts are rare."""
    return metrics.compute_roc_auc_intervals(
        _load_labelled_scores(Tables(spark, sf_dir)), _BY_MODEL
    )


def threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every threshold, for threshold selection."""
    return metrics.compute_threshold_curve(
        _load_labelled_scores(Tables(spark, sf_dir)), _BY_MODEL
    )


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed alert rates."""
    return metrics.calibration(_load_labelled_scores(Tables(spark, sf_dir)), _BY_MODEL)


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and 99th percentile score."""
    return metrics.estimate_roc_auc(
        _load_labelled_scores(Tables(spark, sf_dir)), _BY_MODEL
    )


def metrics_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each model with accounts segmented by their most frequent channel."""
    tables = Tables(spark, sf_dir)
    channel_modes = compute_channel_mode(to_legs(tables.transfers), BATCH)
    keys = [*_BY_MODEL, "channel_type_mode"]
    channel_metrics = metrics.compute_score_metrics(
        _load_labelled_scores(tables).join(channel_modes, "acct"), keys
    )
    return channel_metrics.select(*keys, "scored", "positives", "roc_auc", "f1")


def model_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the flags that would be gained and lost by replacing one model with another."""
    return decisions.compute_model_disagreement(
        _load_labelled_scores(Tables(spark, sf_dir))
    )


def review_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's 100 highest-scoring unalerted accounts for investigation."""
    tables = Tables(spark, sf_dir)
    scores = decisions.get_valid_scores(tables.score_log)
    transfers = convert_currency(tables.transfers, tables.rates)
    return decisions.build_review_queue(scores, tables.alerts, transfers)
