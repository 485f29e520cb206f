"""Predefined job runs that read a directory of tables and write to scratch space.

The roster supplies both the accounts to score and the accounts to exclude from training.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.evaluation.decisions import get_valid_scores
from acctlens.features.datasets import Datasets
from acctlens.jobs import audit, datasets, scoring, screening, workflow
from acctlens.jobs.datasets import PREDICT, TRAIN, VALID
from acctlens.learning.params import get_query_params
from acctlens.operators.cohorts import get_first_roster_account
from acctlens.operators.screening import Watchlist
from acctlens.plans.scratch import scratch_folder, create_small_df
from acctlens.schemas import FEATURE_SCHEMA, to_ddl
from acctlens.sources.sinks import DECISIONS, PROBABILITIES, read_features
from acctlens.sources.tables import Tables


def _write_datasets(tables: Tables, predict: bool) -> str:
    out_dir = scratch_folder(tables.spark, "run")
    roster = tables.roster
    inputs = (tables.transfers, tables.rates, tables.alerts)
    datasets.build_datasets(
        tables.spark, *inputs, out_dir, roster, roster if predict else None
    )
    return out_dir


def _read_labelled(spark: SparkSession, dataset_dir: str) -> DataFrame:
    train, valid = (
        read_features(spark, f"{dataset_dir}/{name}") for name in (TRAIN, VALID)
    )
    return Datasets(train, valid, predict=None).labelled


def build_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the train, validation and predict tables, then read back their union."""
    out_dir = _write_datasets(Tables(spark, sf_dir), predict=True)
    predict = read_features(spark, f"{out_dir}/{PREDICT}").selectExpr(
        "*", "'predict' AS split"
    )
    all_splits = _read_labelled(spark, out_dir).unionByName(
        predict, allowMissingColumns=True
    )
    return all_splits.select("acct", "split", *FEATURE_SCHEMA, "label")


def build_train_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the build stage, resume through train and score, and return each output's row count."""
    tables = Tables(spark, sf_dir)
    out_dir = scratch_folder(spark, "run")
    inputs = (tables.transfers, tables.rates, tables.alerts, tables.roster)
    params = get_query_params(spark)
    for last_stage in ("build", "score"):
        workflow.build_train_score(
            spark, *inputs, out_dir, params=params, stop_after=last_stage
        )
    counts = (
        spark.read.schema("acct string")
        .parquet(f"{out_dir}/{name}")
        .selectExpr(f"'{name}' AS output_name", "count(*) AS row_count")
        for name in (TRAIN, VALID, PREDICT, PROBABILITIES, DECISIONS)
    )
    return reduce(DataFrame.unionByName, counts)


def threshold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag logged scores of 0.5 or higher and write each model's decisions."""
    scores = get_valid_scores(Tables(spark, sf_dir).score_log)
    return scoring.publish_decisions(scores, scratch_folder(spark, "decisions"))


def screen_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transfers by route and return row counts for reconciliation."""
    tables = Tables(spark, sf_dir)
    out_dir = scratch_folder(spark, "screening")
    summary = screening.screen_transactions(
        spark, tables.raw_transfers, tables.alerts, out_dir
    )
    counts = create_small_df(
        spark, [summary], to_ddl(dict.fromkeys(summary._fields, "bigint"))
    )
    return counts.drop("quarantined")


def rescreen_new_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the transfers by route as of day 90, then return those rerouted by later alerts."""
    tables = Tables(spark, sf_dir)
    initial_watchlist = Watchlist.from_alerts(
        tables.alerts.where("alert_day IS NULL OR alert_day <= 90")
    )
    store = screening.RoutedStore(spark, scratch_folder(spark, "screening"))
    store.replace(initial_watchlist.route(tables.transfers))
    return store.rescreen(Watchlist.from_alerts(tables.alerts))


def input_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every list, rate sheet and feature spec for each use, reporting failure reasons."""
    tables = Tables(spark, sf_dir)
    files = (tables.list_files, tables.rate_sheets, tables.feature_specs)
    return audit.audit_inputs(*files, scratch_folder(spark, "report"))
