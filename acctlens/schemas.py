"""Table schemas. Types are always explicit: schema inference would turn channel 03 into 3."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

TRANSFER_SCHEMA = {
    "from_acct": "string",
    "from_acct_type": "string",
    "to_acct": "string",
    "to_acct_type": "string",
    "is_self_txn": "string",
    "txn_amt": "double",
    "txn_date": "int",
    "txn_time": "string",
    "currency_type": "string",
    "channel_type": "string",
}

# A transfer plus the load day of the delivery that contained it.
DELIVERED_TRANSFER_SCHEMA = {**TRANSFER_SCHEMA, "load_day": "int"}

ALERT_SCHEMA = {"acct": "string", "alert_day": "int"}

RAW_FILE_SCHEMA = {"file_name": "string", "body": "string"}

RATE_SCHEMA = {"currency": "string", "unit": "string", "twd": "double"}

# The 28 behavioural features of an account, in feature table column order.
FEATURE_SCHEMA = {
    "txn_count": "bigint",
    "total_amt_twd": "double",
    "avg_amt_twd": "double",
    "max_amt_twd": "double",
    "amt_twd_std": "double",
    "big_amt_count_twd": "bigint",
    "incoming_count": "bigint",
    "outgoing_count": "bigint",
    "incoming_amt_twd_sum": "double",
    "outgoing_amt_twd_sum": "double",
    "incoming_outgoing_ratio": "double",
    "hour_mean": "double",
    "night_ratio": "double",
    "interarrival_days_mean": "double",
    "interarrival_days_std": "double",
    "txn_count_7d": "bigint",
    "amt_twd_sum_7d": "double",
    "txn_count_30d": "bigint",
    "amt_twd_sum_30d": "double",
    "txn_count_90d": "bigint",
    "amt_twd_sum_90d": "double",
    "unique_channel": "bigint",
    "channel_type_mode": "string",
    "unique_counterparty": "bigint",
    "self_txn_ratio": "double",
    "ratio_twd": "double",
    "ratio_usd": "double",
    "ratio_other": "double",
}
NUMERIC_FEATURES = tuple(
    name for name, dtype in FEATURE_SCHEMA.items() if dtype != "string"
)
CATEGORICAL_FEATURES = tuple(
    name for name, dtype in FEATURE_SCHEMA.items() if dtype == "string"
)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"missing from {dataset_name}: {', '.join(missing_cols)}")
