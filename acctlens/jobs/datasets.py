"""Job that builds the training and scoring feature tables from transfers."""

import logging

from pyspark.sql import SparkSession

from acctlens.features.datasets import prepare_datasets
from acctlens.plans.concurrency import run_together
from acctlens.plans.scratch import scratch_scope
from acctlens.sources.files import Source
from acctlens.sources.lists import read_account_list, read_alerts
from acctlens.sources.rates import read_rates
from acctlens.sources.sinks import truncate_table, write_table
from acctlens.sources.transfers import read_transfers

log = logging.getLogger(__name__)

TRAIN = "account_features_train"
VALID = "account_features_valid"
PREDICT = "account_features_predict"


@scratch_scope()
def build_datasets(
    spark: SparkSession,
    transfers: Source,
    rates: Source,
    alerts: Source,
    out_dir: str,
    exclude: Source | None = None,
    predict: Source | None = None,
    valid_ratio: float = 0.2,
    file_format: str = "parquet",
    quarantine: bool = False,
) -> dict[str, int]:
    """Write the train and validation tables, plus the predict table if ``predict`` is given.

    Transfers involving an account in ``exclude`` are omitted from the train and validation tables.
    The predict table covers the accounts in ``predict`` and uses all transfers; without that list,
    any existing predict table is truncated. Malformed CSV lines fail the job unless ``quarantine``
    is set. Returns each table's row count.
    """
    excluded = read_account_list(spark, exclude)
    cohort = excluded if predict == exclude else read_account_list(spark, predict)
    datasets = prepare_datasets(
        read_transfers(
            spark, transfers, quarantine_dir=out_dir if quarantine else None
        ),
        read_rates(spark, rates),
        read_alerts(spark, alerts),
        excluded,
        cohort,
        valid_ratio,
    )
    tables = {TRAIN: datasets.train, VALID: datasets.valid}
    if datasets.predict is None:
        truncate_table(datasets.train.drop("label"), out_dir, PREDICT, file_format)
    else:
        tables[PREDICT] = datasets.predict

    def write_dataset(name: str) -> int:
        row_count = write_table(tables[name], out_dir, name, file_format)
        log.info("%s: %d rows", name, row_count)
        return row_count

    return dict(zip(tables, run_together(spark, write_dataset, tables)))
