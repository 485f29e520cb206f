"""Bulk transfer ingestion. See ``uploads`` for files that each have their own column layout."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions.text_formats import NULL_TOKENS, parse_day, is_decimal
from acctlens.plans.scratch import create_small_df
from acctlens.schemas import DELIVERED_TRANSFER_SCHEMA, TRANSFER_SCHEMA, require_columns
from acctlens.sources.bulk_csv import ORIGIN_EXPR, BulkCsv, drop_line_metadata
from acctlens.sources.files import Source, is_csv, read_table
from acctlens.sources.sinks import QUARANTINE, write_table

log = logging.getLogger(__name__)

# The account type columns are optional because no feature uses them.
_REQUIRED_COLUMNS = [
    name for name in TRANSFER_SCHEMA if name not in ("from_acct_type", "to_acct_type")
]

_AMOUNT_EXPR = """IF(txn_amt IS NULL, NULL, coalesce(
    try_cast(txn_amt AS double), raise_error('txn_amt is not a number: ' || txn_amt)))"""


class IngestResult(NamedTuple):
    """The full input (``read``), typed ``rows``, and ``malformed`` lines with file and reason."""

    read: DataFrame
    rows: DataFrame
    malformed: DataFrame


def nullify_nan_amounts(transfers: DataFrame) -> DataFrame:
    """Replace NaN amounts with null, as NaN sorts above all numbers and propagates through sums."""
    return transfers.withColumn("txn_amt", F.expr("nanvl(txn_amt, NULL)"))


def _cast_expr(name: str, dtype: str) -> str:
    if name == "txn_amt":
        return _AMOUNT_EXPR
    if dtype == "int":
        return f"try_cast(try_cast({name} AS double) AS int)"
    return f"CAST({name} AS {dtype})"


def _cast_to_declared_types(df: DataFrame) -> DataFrame:
    require_columns(df, _REQUIRED_COLUMNS, "the transfers")
    casts = {
        name: F.expr(_cast_expr(name, DELIVERED_TRANSFER_SCHEMA[name]))
        for name, dtype in df.dtypes
        if DELIVERED_TRANSFER_SCHEMA.get(name, dtype) != dtype
    }
    return df.withColumns(casts)


def ingest_transfers(
    spark: SparkSession,
    source: Source,
    null_tokens: Sequence[str] = NULL_TOKENS,
    quarantine_dir: str | None = None,
) -> IngestResult:
    """Read transfers from a table, Parquet or CSV with a header, and cast to the declared types.

    Columns are matched by name, extra columns are kept, and non-numeric days become null. A CSV
    line is malformed if it has an unclosed quote, the wrong field count, or an amount that is not a
    plain decimal. Malformed lines overwrite the ``<quarantine_dir>/quarantine`` table, or raise
    ``ValueError`` if ``quarantine_dir`` is not set.
    """
    if is_csv(spark, source):
        bulk_csv = BulkCsv(spark, source, null_tokens)
        require_columns(bulk_csv, _REQUIRED_COLUMNS, "the transfers")
        input_df = bulk_csv.judged(
            f"IF(NOT {is_decimal('txn_amt')}, 'bad_amount', NULL)"
        )
        valid_df = input_df.where("_flaw IS NULL")
        invalid_df = input_df.where("_flaw IS NOT NULL")
        transfers = drop_line_metadata(valid_df).withColumn(
            "txn_date", F.expr(parse_day("txn_date"))
        )
        malformed_df = invalid_df.selectExpr(
            "_file AS file_name", "_flaw AS reason", "_line AS raw_line"
        )
        if quarantine_dir is None and (
            first_invalid := invalid_df.orderBy(F.expr(ORIGIN_EXPR)).first()
        ):
            raise ValueError(
                f"{first_invalid['_file']}: {first_invalid['_flaw']} in the line {first_invalid['_line']!r};"
                f" {invalid_df.count()} malformed in all"
            )
    else:
        input_df = transfers = read_table(spark, source)
        malformed_df = create_small_df(
            spark, [], "file_name string, reason string, raw_line string"
        )
    result = IngestResult(input_df, _cast_to_declared_types(transfers), malformed_df)
    if quarantine_dir is not None and (
        count := write_table(malformed_df, quarantine_dir, QUARANTINE)
    ):
        log.warning(
            "%d malformed lines are in %s/%s", count, quarantine_dir, QUARANTINE
        )
    return result


def read_transfers(
    spark: SparkSession,
    source: Source,
    null_tokens: Sequence[str] = NULL_TOKENS,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return the typed rows from ``ingest_transfers``, with NaN amounts replaced by null."""
    return nullify_nan_amounts(
        ingest_transfers(spark, source, null_tokens, quarantine_dir).rows
    )
