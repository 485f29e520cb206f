"""Readers for account lists: cohorts, exclusions, alerts and scoring rosters.

The ``read_`` functions load a single list of any size and raise if it is invalid. The ``parse_``
functions take a DataFrame of files, ``(file_name, body)``, and skip the invalid ones.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens import filesystem
from acctlens.functions.expressions import identifier, evaluate_once
from acctlens.functions.ids import clean_id, strip_white_space
from acctlens.functions.text_formats import (
    parse_csv_fields,
    get_first_line,
    known,
    split_lines,
)
from acctlens.plans.ordering import with_row_number
from acctlens.plans.scratch import create_small_df
from acctlens.schemas import require_columns
from acctlens.sources.bulk_csv import ORIGIN_EXPR, BulkCsv
from acctlens.sources.files import ParseResult, Source, is_csv, read_table

# Accepted names for the account column of an alert file, in order of preference.
LABEL_KEY_COLUMNS = ("acct", "account", "acct_id", "id", "from_acct", "to_acct")

_PLAIN_TEXT_NAME = r"(?is).*\.(txt|list)"
IS_PLAIN_TEXT = rf"file_name RLIKE r'\A{_PLAIN_TEXT_NAME}\z'"
_DEFAULT_KEY_COLUMN_EXPR = "IF(array_contains(header, 'acct'), 'acct', header[0])"


def _ids(df: DataFrame, key_col: str) -> DataFrame:
    return df.selectExpr(f"string({identifier(key_col)}) AS acct").where(
        "acct IS NOT NULL"
    )


def _read_list(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, str):
        if re.fullmatch(
            _PLAIN_TEXT_NAME, filesystem.find_first_data_file(spark, source)
        ):
            lines_df = spark.read.text(source, lineSep="\n")
            return lines_df.selectExpr(f"{strip_white_space('value')} AS acct").where(
                "acct != ''"
            )
    return read_table(spark, source)


def read_account_list(spark: SparkSession, source: Source | None) -> DataFrame | None:
    """Read IDs from a ``.txt`` or ``.list`` file, or a table's ``acct`` (else first) column.

    Returns ``None`` if there is no source, which jobs treat as "no filter". Duplicates are kept.
    """
    if source is None:
        return None
    df = _read_list(spark, source)
    if not df.columns:
        return create_small_df(spark, [], "acct string")
    return _ids(df, "acct" if "acct" in df.columns else df.columns[0])


def read_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the accounts to label as positive. Requires one of the ``LABEL_KEY_COLUMNS``."""
    df = _read_list(spark, source)
    for name in LABEL_KEY_COLUMNS:
        if name in df.columns:
            return _ids(df, name)
    raise ValueError(
        f"the alerts have none of the columns {', '.join(LABEL_KEY_COLUMNS)}"
    )


def read_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``(pos, acct)`` entries to score, keeping duplicates.

    If there is no ``pos`` column, rows are numbered from 1 in input order, with files sorted by name.
    """
    if is_csv(spark, source):
        df = BulkCsv(spark, source).forgiving(f"{ORIGIN_EXPR} AS _origin")
        origin_expr = "_origin"
    else:
        df = read_table(spark, source)
        split_fields = (
            "_metadata.file_path, _metadata.file_block_start,"
            if df is not source
            else ""
        )
        origin_expr = f"struct({split_fields} monotonically_increasing_id())"
    require_columns(df, ["acct"], "the roster")
    entries_df = df.where("acct IS NOT NULL")
    if "pos" not in df.columns:
        entries_df = with_row_number(
            entries_df.selectExpr("acct", f"{origin_expr} AS origin"), ["origin"], "pos"
        )
    return entries_df.selectExpr("bigint(pos) AS pos", "string(acct) AS acct")


def _parse_csv_headers(files_df: DataFrame) -> DataFrame:
    return (
        files_df.where(f"NOT {IS_PLAIN_TEXT}")
        .selectExpr(
            "file_name",
            "body",
            f"{evaluate_once(get_first_line('body'))} AS first_line",
        )
        .selectExpr(
            "file_name",
            "body",
            f"{evaluate_once(parse_csv_fields('first_line'))} AS header",
        )
    )


def _explode_entries(files_df: DataFrame) -> DataFrame:
    """Explode each file's non-null ``key_column`` values into ``(entry, acct)``, in line order."""
    values_expr = f"""transform({split_lines("body")},
        (line, index) -> IF(index = 0, NULL, get({parse_csv_fields("line")}, slot)))"""
    ids_expr = f"filter({values_expr}, cell -> {known('cell')} IS NOT NULL)"
    return (
        files_df.selectExpr("*", "int(array_position(header, key_column)) - 1 AS slot")
        .where("slot >= 0")
        .selectExpr("* EXCEPT (body)", f"posexplode({ids_expr}) AS (entry, acct)")
    )


def parse_account_lists(files_df: DataFrame) -> DataFrame:
    """Parse plain-text and CSV lists into distinct ``(file_name, acct)`` rows."""
    text_ids_df = (
        files_df.where(IS_PLAIN_TEXT)
        .selectExpr("file_name", r"explode(split(body, '\n')) AS line")
        .selectExpr("file_name", f"{strip_white_space('line')} AS acct")
        .where("acct != ''")
    )
    csv_ids_df = _explode_entries(
        _parse_csv_headers(files_df).withColumn(
            "key_column", F.expr(_DEFAULT_KEY_COLUMN_EXPR)
        )
    )
    return text_ids_df.unionByName(csv_ids_df.select("file_name", "acct")).distinct()


def parse_alert_files(files_df: DataFrame) -> ParseResult:
    """Extract each CSV file's distinct IDs, once for labelling and once for routing.

    Labelling requires one of the ``LABEL_KEY_COLUMNS`` and keeps IDs verbatim. Routing uses
    ``acct``, falling back to the first column, and normalizes the IDs.
    """
    key_col_literals = ", ".join(f"'{name}'" for name in LABEL_KEY_COLUMNS)
    csv_files_df = _parse_csv_headers(files_df).selectExpr(
        "*", f"get(array_intersect(array({key_col_literals}), header), 0) AS label_key"
    )
    stacked_df = csv_files_df.selectExpr(
        "*",
        f"stack(2, 'label', label_key, 'route', {_DEFAULT_KEY_COLUMN_EXPR}) AS (used_for, key_column)",
    )
    ids_df = (
        _explode_entries(stacked_df)
        .selectExpr(
            "file_name",
            "used_for",
            f"IF(used_for = 'route', {clean_id('acct')}, acct) AS acct",
            "key_column",
        )
        .where("acct != ''")
    )
    missing_key_df = csv_files_df.where("label_key IS NULL").selectExpr(
        "file_name", "'error' AS severity", "'no account column to label by' AS reason"
    )
    routable_df = ids_df.where("used_for = 'route'").select("file_name").distinct()
    empty_watchlists_df = csv_files_df.join(
        routable_df, "file_name", "left_anti"
    ).selectExpr(
        "file_name", "'warning' AS severity", "'the watchlist is empty' AS reason"
    )
    return ParseResult(
        ids_df.distinct(), missing_key_df.unionByName(empty_watchlists_df)
    )


def parse_roster_files(files_df: DataFrame) -> ParseResult:
    """Parse each CSV roster into entries numbered from 1 in line order, keeping duplicates."""
    csv_files_df = _parse_csv_headers(files_df).withColumn("key_column", F.lit("acct"))
    entries_df = _explode_entries(csv_files_df).selectExpr(
        "file_name", "entry + 1 AS entry_no", "acct"
    )
    rejected_df = csv_files_df.where(
        "array_contains(header, 'acct') IS NOT TRUE"
    ).selectExpr("file_name", "'error' AS severity", "'no column named acct' AS reason")
    return ParseResult(entries_df, rejected_df)
