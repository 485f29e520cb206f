"""Predefined queries that parse raw files stored in a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from acctlens.operators.currency import with_fx_factor
from acctlens.plans.scratch import scratch_folder
from acctlens.sources import lists, uploads
from acctlens.sources.rates import parse_rate_sheets
from acctlens.sources.tables import Tables


def read_transfer_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid lines from all uploads as typed transfers and quarantine invalid lines."""
    lines_df = uploads.validate_lines(Tables(spark, sf_dir).transfer_files)
    return uploads.load_uploads(lines_df, scratch_folder(spark, "uploads"))


def transfer_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each upload is valid and the outcome of its lines."""
    return uploads.audit_uploads(Tables(spark, sf_dir).transfer_files)


def read_account_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct accounts in each plain-text or CSV list file."""
    return lists.parse_account_lists(Tables(spark, sf_dir).list_files)


def read_alert_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accounts each CSV list provides for labelling and for watchlist screening."""
    parsed = lists.parse_alert_files(Tables(spark, sf_dir).list_files)
    return parsed.reported(scratch_folder(spark, "report"))


def read_roster_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered entries of each CSV list that is a valid scoring roster."""
    parsed = lists.parse_roster_files(Tables(spark, sf_dir).list_files)
    return parsed.reported(scratch_folder(spark, "report"))


def read_rate_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the TWD conversion factor for each currency in each valid rate sheet."""
    parsed = parse_rate_sheets(Tables(spark, sf_dir).rate_sheets)
    quotes_df = parsed.reported(scratch_folder(spark, "report"))
    return with_fx_factor(quotes_df).select("file_name", "currency", "fx_factor")
