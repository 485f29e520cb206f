"""Predefined backfills that replay a folder of tables through each streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.features.datasets import prepare_datasets
from acctlens.learning.params import get_query_params
from acctlens.learning.training import Trainer
from acctlens.operators.screening import Watchlist
from acctlens.plans.scratch import scratch_folder
from acctlens.sources.tables import Tables
from acctlens.streaming.accounts import LiveFeatures, LiveScores
from acctlens.streaming.cases import AlertLookback
from acctlens.streaming.monitoring import ActivityBursts, HourlyVolume
from acctlens.streaming.runner import split_into_deliveries, replay
from acctlens.streaming.screening import (
    RouteCounters,
    TransferScreening,
    UploadScreening,
)

_NUM_DELIVERIES = 3


def _create_workspace(spark: SparkSession, sf_dir: str) -> tuple[Tables, str]:
    return Tables(spark, sf_dir), scratch_folder(spark, "stream")


def _transfer_history(tables: Tables) -> list[DataFrame]:
    return split_into_deliveries(tables.transfers, "load_day", _NUM_DELIVERIES)


def stream_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen each delivery of transfers and return all routed rows."""
    tables, folder = _create_workspace(spark, sf_dir)
    job = TransferScreening(spark, folder, Watchlist.from_alerts(tables.alerts))
    return replay(job, _transfer_history(tables))


def stream_route_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed transfers per route and return the final counts."""
    tables, folder = _create_workspace(spark, sf_dir)
    job = RouteCounters(spark, folder, Watchlist.from_alerts(tables.alerts))
    return replay(job, _transfer_history(tables))


def stream_transfer_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen raw uploads as they arrive and count the stored rows by file and route."""
    tables, folder = _create_workspace(spark, sf_dir)
    job = UploadScreening(spark, folder, Watchlist.from_alerts(tables.alerts))
    # Uploads have no load date, so split them into deliveries by file name hash.
    history = split_into_deliveries(
        tables.transfer_files, "hash(file_name)", _NUM_DELIVERIES
    )
    return (
        replay(job, history)
        .groupBy("file_name", "route")
        .agg(F.expr("count(*) AS row_count"))
    )


def stream_account_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the live features of the accounts in each delivery and return the final table."""
    tables, folder = _create_workspace(spark, sf_dir)
    return replay(LiveFeatures(spark, folder, tables.rates), _transfer_history(tables))


def stream_hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate on-time transfers by hour and count those more than three days late."""
    tables, folder = _create_workspace(spark, sf_dir)
    return replay(HourlyVolume(spark, folder, tables.rates), _transfer_history(tables))


def stream_activity_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return account sessions with at least three legs and no gap longer than 30 minutes."""
    tables, folder = _create_workspace(spark, sf_dir)
    return replay(
        ActivityBursts(spark, folder, tables.rates), _transfer_history(tables)
    )


def stream_alert_lookback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the legs in each alert's 30-day lookback window by direction."""
    tables, folder = _create_workspace(spark, sf_dir)
    alerts = split_into_deliveries(tables.alerts, "alert_day", _NUM_DELIVERIES)
    return replay(
        AlertLookback(spark, folder, tables.rates), _transfer_history(tables), alerts
    )


def stream_rescore_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model, then rescore the accounts affected by each delivery."""
    tables, folder = _create_workspace(spark, sf_dir)
    datasets = prepare_datasets(
        tables.transfers, tables.rates, tables.alerts, tables.roster
    )
    Trainer(datasets.train, datasets.valid).fit(get_query_params(spark)).model.save(
        folder
    )
    return replay(
        LiveScores(spark, folder, tables.rates, folder), _transfer_history(tables)
    )
