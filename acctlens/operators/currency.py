"""Conversion of amounts to New Taiwan dollars (TWD)."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.plans.skew import lookup_join, measure_bytes

# TWD per unit of the currency; null if the quote's unit is not recognised.
_QUOTED_FACTOR = "CASE unit WHEN 'per_1' THEN twd WHEN 'per_100' THEN twd / 100 END"

# Exceeds the number of currencies in circulation.
_MAX_INLINED_RATES = 200
# Target size of the rate sheets attached through a scalar subquery in each pass.
_SHEET_BYTES_PER_PASS = 2**20


def with_fx_factor(rates: DataFrame) -> DataFrame:
    """Add each quote's TWD conversion factor as ``fx_factor``. An unknown unit converts 1:1."""
    return rates.selectExpr("*", f"coalesce({_QUOTED_FACTOR}, 1D) AS fx_factor")


def with_quoted_factor(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``quoted_factor`` by exact match on ``currency_type``; null if there is no valid quote.

    A small rate table is inlined as a map literal to avoid a join.
    """
    factors = rates.selectExpr(
        "currency AS currency_type", f"{_QUOTED_FACTOR} AS quoted_factor"
    )
    quotes = factors.dropna().take(_MAX_INLINED_RATES + 1)
    if len(quotes) > _MAX_INLINED_RATES:
        joined = lookup_join(df, factors, ["currency_type"], "left")
        return joined.select(*df.columns, "quoted_factor")
    by_currency = F.create_map(*(F.lit(value) for quote in quotes for value in quote))
    factor = F.try_element_at(by_currency.cast("map<string, double>"), "currency_type")
    return df.withColumn("quoted_factor", factor)


def convert_currency(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_factor`` and ``amt_twd``. A currency without a valid quote converts 1:1."""
    return with_quoted_factor(df, rates).selectExpr(
        "* EXCEPT (quoted_factor)",
        "coalesce(quoted_factor, 1D) AS fx_factor",
        "nanvl(txn_amt * coalesce(quoted_factor, 1D), NULL) AS amt_twd",
    )


def revalue_turnover(legs: DataFrame, rates: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute each account's turnover under ``rates`` and each sheet from ``parse_rate_sheets``.

    Legs are pre-aggregated by account and currency, so extra sheets add no per-transfer cost.
    """
    sums = legs.groupBy("acct", "currency_type").agg(F.expr("sum(txn_amt) AS txn_amt"))
    turnover = convert_currency(sums, rates)
    num_passes = max(1, ceil(measure_bytes(sheets) / _SHEET_BYTES_PER_PASS))
    by_sheet = (
        with_fx_factor(sheets)
        .groupBy("file_name")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(currency, fx_factor))) AS factors"
            )
        )
    )

    def revalue(pass_index: int) -> DataFrame:
        sheet_batch = by_sheet.where(
            f"pmod(hash(file_name), {num_passes}) = {pass_index}"
        )
        subquery = sheet_batch.selectExpr(
            "collect_list(struct(file_name, factors))"
        ).scalar()
        factor = "coalesce(try_element_at(sheet.factors, currency_type), 1D)"
        revalued = (
            f"transform(sheets, sheet -> struct(sheet.file_name, txn_amt * {factor}))"
        )
        return turnover.withColumn("sheets", subquery).selectExpr(
            "acct", "amt_twd", f"inline({revalued}) AS (file_name, sheet_twd)"
        )

    return (
        reduce(DataFrame.unionByName, map(revalue, range(num_passes)))
        .groupBy("file_name", "acct")
        .agg(
            *exprs(
                "sum(amt_twd) AS current_total_twd", "sum(sheet_twd) AS sheet_total_twd"
            )
        )
    )
