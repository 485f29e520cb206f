"""Per-account ledger views of transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions.clock import extract_hour
from acctlens.operators.currency import convert_currency

IS_SELF_LOOP = "coalesce(from_acct = to_acct, false)"
# Grouping keys that identify an account pair regardless of transfer direction.
UNORDERED_PAIR = (
    "least(from_acct, to_acct) AS low",
    "greatest(from_acct, to_acct) AS high",
)

# Aggregates over legs.
DIRECTED_COUNTS = (
    "count_if(is_in) AS incoming_count",
    "count_if(is_out) AS outgoing_count",
)


def sum_amount_where(condition: str = "true") -> str:
    """Build SQL that sums non-null ``amt_twd`` over rows matching ``condition``; 0 if none."""
    return f"coalesce(sum(IF({condition}, amt_twd, NULL)), 0D)"


DIRECTED_AMOUNTS = (
    f"{sum_amount_where('is_in')} AS incoming_amt_twd",
    f"{sum_amount_where('is_out')} AS outgoing_amt_twd",
)


def enrich(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_factor``, ``amt_twd``, ``txn_hour`` and ``self_flag`` to transfers or their legs.

    ``self_flag`` is 1 if both accounts have the same owner, 0 if not and null if unknown.
    """
    return convert_currency(df, rates).selectExpr(
        "*",
        f"{extract_hour('txn_time')} AS txn_hour",
        "CASE is_self_txn WHEN 'Y' THEN 1D WHEN 'N' THEN 0D END AS self_flag",
    )


def to_legs(transfers: DataFrame, loops_once: bool = False) -> DataFrame:
    """Explode each transfer into one leg per non-null sender or receiver.

    Adds ``acct``, ``partner``, ``is_in`` and ``is_out``. A self-loop produces two legs, or with
    ``loops_once`` a single leg that is both incoming and outgoing. The transfers are scanned once
    and all their columns are preserved.
    """
    legs = transfers.selectExpr("*", "explode(array(true, false)) AS is_out")
    if loops_once:
        legs = legs.where(f"is_out OR NOT {IS_SELF_LOOP}")
    return legs.selectExpr(
        "*",
        "IF(is_out, from_acct, to_acct) AS acct",
        "IF(is_out, to_acct, from_acct) AS partner",
        f"NOT is_out OR {IS_SELF_LOOP if loops_once else 'false'} AS is_in",
    ).where("acct IS NOT NULL")


def active_accounts(transfers: DataFrame) -> DataFrame:
    """Return the distinct accounts that sent or received a transfer."""
    return to_legs(transfers).select("acct").distinct()


def account_statement(transfers: DataFrame, acct: str | None) -> DataFrame:
    """Return one account's transfers with a ``direction`` of ``in``, ``out`` or ``loop``."""
    is_sender = F.col("from_acct") == acct
    is_receiver = F.col("to_acct") == acct
    direction = (
        F.when(is_sender & is_receiver, "loop").when(is_sender, "out").otherwise("in")
    )
    return transfers.where(is_sender | is_receiver).withColumn("direction", direction)
