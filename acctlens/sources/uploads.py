"""Ingestion of raw CSV transfer uploads. Each file has its own header and may be malformed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from acctlens import filesystem
from acctlens.functions.expressions import exprs, evaluate_once
from acctlens.functions.text_formats import (
    parse_csv_fields,
    parse_day,
    get_first_line,
    is_decimal,
    known,
    split_lines,
)
from acctlens.plans.concurrency import run_together
from acctlens.plans.ordering import with_running_totals
from acctlens.plans.scratch import materialize_measured
from acctlens.plans.skew import lookup_join
from acctlens.schemas import TRANSFER_SCHEMA
from acctlens.sources.bulk_csv import read_lines
from acctlens.sources.sinks import QUARANTINE, write_table

log = logging.getLogger(__name__)

# Files up to this size are read as a single row.
WHOLE_FILE_BYTES = 32 * 2**20

_CAST_EXPRS = {"txn_amt": "double(txn_amt)", "txn_date": parse_day("txn_date")}


def _parse_header(files: DataFrame, is_empty_expr: str) -> DataFrame:
    """Replace ``first_line`` with ``width`` (field count), ``slots`` (column indices), ``status``."""
    index_exprs = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in TRANSFER_SCHEMA
    )
    return (
        files.selectExpr(
            "* EXCEPT (first_line)",
            f"{evaluate_once(parse_csv_fields('first_line'))} AS header",
        )
        .selectExpr(
            "* EXCEPT (header)",
            "size(header) AS width",
            f"array({index_exprs}) AS slots",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN {is_empty_expr} THEN 'empty'
                     WHEN array_min(slots) >= 0 THEN 'ok'
                     ELSE 'missing_columns' END AS status""",
        )
    )


def _validate_fields(lines: DataFrame) -> DataFrame:
    field_exprs = [
        f"{known(f'get(fields, slots[{index}])')} AS {name}"
        for index, name in enumerate(TRANSFER_SCHEMA)
    ]
    return (
        lines.where("index = 0 OR line != ''")
        .selectExpr("*", f"{evaluate_once(parse_csv_fields('line'))} AS fields")
        .selectExpr("*", *field_exprs)
        .selectExpr(
            "file_name",
            "index + 1 AS line_no",
            "line",
            "status",
            f"""CASE WHEN status != 'ok' THEN status
                     WHEN index = 0 THEN 'header'
                     WHEN fields IS NULL OR size(fields) != width THEN 'bad_width'
                     WHEN NOT {is_decimal("txn_amt")} THEN 'bad_amount'
                     ELSE 'accepted' END AS verdict""",
            *TRANSFER_SCHEMA,
        )
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Validate the first line and all later non-empty lines of each ``(file_name, body)`` row.

    ``status`` is the file-level result: ``empty``, ``missing_columns`` or ``ok``. Lines of an invalid
    file inherit it as their ``verdict``. Otherwise ``verdict`` is ``header``, ``bad_width``,
    ``bad_amount`` or ``accepted``. Transfer columns are returned as strings. No shuffle is needed.
    """
    with_header = files.selectExpr(
        "file_name", "body", f"{evaluate_once(get_first_line('body'))} AS first_line"
    )
    explode_expr = f"posexplode({split_lines('body')}) AS (index, line)"
    return _validate_fields(
        _parse_header(with_header, "body = ''").selectExpr(
            "* EXCEPT (body)", explode_expr
        )
    )


def validate_large_files(text_df: DataFrame) -> DataFrame | None:
    """Like ``validate_lines``, for text files read in splits. Return ``None`` for empty input."""
    lines, line_count = materialize_measured(
        read_lines(text_df).selectExpr("*", "1 AS one"), "count(*)"
    )
    if not line_count:
        return None
    numbered_lines = with_running_totals(
        lines, ["_file"], ["_split", "_place"], ["one"]
    ).selectExpr("_file AS file_name", "int(one_through - 1) AS index", "_line AS line")
    first_splits = lines.where("_split = 0").groupBy(*exprs("_file AS file_name"))
    headers = _parse_header(
        first_splits.agg(*exprs("min_by(_line, _place) AS first_line")), "false"
    )
    return _validate_fields(
        lookup_join(numbered_lines, headers, ["file_name"], costly=True)
    )


def validate_folder(
    spark: SparkSession, path: str, whole_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Like ``validate_lines``, for all files at or below ``path``, regardless of size."""
    filesystem.find_first_data_file(spark, path)
    is_small = f"_metadata.file_size <= {whole_bytes}"
    small_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).where(
        is_small
    )
    validated_small = validate_lines(
        small_files.selectExpr("_metadata.file_path AS file_name", "value AS body")
    )
    large_file_lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).where(f"NOT {is_small}")
    validated_large = validate_large_files(large_file_lines)
    return (
        validated_small
        if validated_large is None
        else validated_small.unionByName(validated_large)
    )


def get_accepted_transfers(lines: DataFrame) -> DataFrame:
    """Return accepted lines as typed transfers, with their source file and line number."""
    cast_exprs = (
        f"{_CAST_EXPRS.get(name, name)} AS {name}" for name in TRANSFER_SCHEMA
    )
    return lines.where("verdict = 'accepted'").selectExpr(
        "file_name", "line_no", *cast_exprs
    )


def get_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines and all lines of rejected files, with their raw text and reason."""
    rejected = lines.where("verdict NOT IN ('header', 'accepted')")
    return rejected.selectExpr("file_name", "line_no", "verdict AS reason", "line")


def audit_uploads(files: DataFrame) -> DataFrame:
    """Return one row per file with its status and data line counts by validation result."""
    verdicts = ("bad_width", "bad_amount", "accepted")
    count_exprs = (
        f"count_if(verdict = '{verdict}') AS {verdict}" for verdict in verdicts
    )
    by_file = validate_lines(files).groupBy("file_name", "status")
    return by_file.agg(*exprs("count_if(line_no > 1) AS data_lines", *count_exprs))


def load_uploads(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write validated lines to the ``accepted`` and ``quarantine`` tables; return ``accepted``."""
    spark = lines.sparkSession
    tables = {
        "accepted": get_accepted_transfers(lines),
        QUARANTINE: get_quarantined_lines(lines),
    }
    counts = run_together(
        spark, lambda name: write_table(tables[name], out_dir, name), tables
    )
    log.info("%d lines accepted, %d quarantined", *counts)
    return spark.read.schema(tables["accepted"].schema).parquet(f"{out_dir}/accepted")
