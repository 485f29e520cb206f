"""Jobs that ingest a single delivery of transfers."""

from pyspark.sql import DataFrame, SparkSession

from acctlens.features.store import IncrementalFeatures
from acctlens.plans.scratch import scratch_scope
from acctlens.schemas import DELIVERED_TRANSFER_SCHEMA
from acctlens.sources.files import Source
from acctlens.sources.rates import read_rates
from acctlens.sources.transfers import read_transfers
from acctlens.sources.uploads import validate_folder, load_uploads


@scratch_scope()
def load_upload_folder(spark: SparkSession, uploads: str, out_dir: str) -> DataFrame:
    """Load the valid lines from a folder of raw CSV uploads and quarantine the rest."""
    return load_uploads(validate_folder(spark, uploads), out_dir)


@scratch_scope()
def merge_delivery(
    spark: SparkSession,
    transfers: Source,
    rates: Source,
    load_day: int,
    out_dir: str,
    quarantine: bool = False,
) -> DataFrame:
    """Merge one day's delivery into the stored feature table, and return that table.

    Days must be merged in ascending order; a day already merged is skipped. If the transfers have
    no ``load_day`` column, it is set to the delivery day. Malformed CSV lines fail the job unless
    ``quarantine`` is set, in which case they are written under ``<out_dir>/deliveries/<day>``.
    """
    quarantine_dir = f"{out_dir}/deliveries/{load_day}" if quarantine else None
    delivery = read_transfers(spark, transfers, quarantine_dir=quarantine_dir)
    if "load_day" not in delivery.columns:
        delivery = delivery.selectExpr("*", f"{load_day:d} AS load_day")
    columns = [name for name in DELIVERED_TRANSFER_SCHEMA if name in delivery.columns]
    store = IncrementalFeatures(spark, out_dir, read_rates(spark, rates))
    store.apply(load_day, delivery.select(*columns))
    return store.read()
