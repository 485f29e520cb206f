"""JSON rate sheets: ``{"rates": {"JPY": {"unit": "per_100", "twd": 21.4}, ...}}``."""

from pyspark.sql import DataFrame, SparkSession

from acctlens import filesystem
from acctlens.functions.expressions import evaluate_once
from acctlens.functions.text_formats import parse_json_object
from acctlens.plans.scratch import create_small_df
from acctlens.schemas import RATE_SCHEMA, RAW_FILE_SCHEMA, to_ddl, require_columns
from acctlens.sources.files import ParseResult, Source, read_table

# Parse values as variants to distinguish the number 1 from the string "1".
_SHEET_SCHEMA = "rates map<string, struct<unit variant, twd variant>>"

_ENTRIES_EXPR = """transform(map_entries(sheet.rates), (entry, place) -> named_struct(
    'currency', entry.key,
    'place', place,
    'unit', IF(schema_of_variant(entry.value.unit) = 'STRING', string(entry.value.unit), NULL),
    'twd', IF(schema_of_variant(entry.value.twd) RLIKE '^(BIGINT|DECIMAL|DOUBLE)',
              double(entry.value.twd), NULL)))"""

# Default TWD rate. It sorts before other TWD entries, so a rate in the sheet overrides it.
_TWD_AT_PAR = "named_struct('currency', 'TWD', 'place', -1, 'unit', 'per_1', 'twd', 1D)"

_LAST_PER_CURRENCY_EXPR = """filter(entries,
    (entry, index) -> entry.currency IS DISTINCT FROM get(entries, index + 1).currency)"""

_REJECT_REASON_EXPR = """IF(quotes IS NULL,
    'not a JSON object with an object of rates',
    'no text unit or numeric twd for '
        || get(filter(quotes, quote -> quote.unit IS NULL OR quote.twd IS NULL), 0).currency)"""


def parse_rate_sheets(files_df: DataFrame) -> ParseResult:
    """Parse ``(file_name, currency, unit, twd)`` quotes, rejecting any sheet with an error.

    Duplicate currencies keep their last entry, and TWD is added at par if missing.
    """
    entries_expr = f"sort_array(array_append({_ENTRIES_EXPR}, {_TWD_AT_PAR}))"
    sheets_df = (
        files_df.selectExpr(
            "file_name",
            f"{evaluate_once(parse_json_object('body', _SHEET_SCHEMA))} AS sheet",
        )
        .selectExpr("file_name", f"{evaluate_once(entries_expr)} AS entries")
        .selectExpr("file_name", f"{evaluate_once(_LAST_PER_CURRENCY_EXPR)} AS quotes")
        .selectExpr("*", f"{_REJECT_REASON_EXPR} AS reason")
    )
    quotes_df = sheets_df.where("reason IS NULL").selectExpr(
        "file_name", "inline(quotes)"
    )
    invalid_df = sheets_df.where("reason IS NOT NULL")
    return ParseResult(
        quotes_df.select("file_name", *RATE_SCHEMA),
        invalid_df.selectExpr("file_name", "'error' AS severity", "reason"),
    )


def read_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``(currency, unit, twd)`` rates from a table or a single ``.json`` rate sheet."""
    if isinstance(source, str) and source.lower().endswith(".json"):
        file_df = create_small_df(
            spark,
            [(source, filesystem.read_text(spark, source))],
            to_ddl(RAW_FILE_SCHEMA),
        )
        rates_df, problems_df = parse_rate_sheets(file_df)
        if problem := problems_df.first():
            raise ValueError(f"{source}: {problem.reason}")
    else:
        rates_df = read_table(spark, source)
        require_columns(rates_df, RATE_SCHEMA, "the rates")
    return rates_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in RATE_SCHEMA.items())
    )
