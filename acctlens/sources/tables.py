"""Typed access to the Parquet tables used by the predefined queries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acctlens.schemas import (
    ALERT_SCHEMA,
    DELIVERED_TRANSFER_SCHEMA,
    RATE_SCHEMA,
    RAW_FILE_SCHEMA,
    to_ddl,
)
from acctlens.sources.transfers import nullify_nan_amounts


@dataclass(frozen=True)
class Tables:
    """Reads the tables at ``<folder>/<name>.parquet`` with explicit schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def raw_transfers(self) -> DataFrame:
        return self._read("transfers", DELIVERED_TRANSFER_SCHEMA)

    @property
    def transfers(self) -> DataFrame:
        return nullify_nan_amounts(self.raw_transfers)

    @property
    def rates(self) -> DataFrame:
        return self._read("fx_rates", RATE_SCHEMA)

    @property
    def alerts(self) -> DataFrame:
        return self._read("acct_alerts", ALERT_SCHEMA)

    @property
    def roster(self) -> DataFrame:
        return self._read("acct_roster", {"pos": "bigint", "acct": "string"})

    @property
    def score_log(self) -> DataFrame:
        return self._read(
            "score_log", {"acct": "string", "model_name": "string", "prob": "double"}
        )

    @property
    def transfer_files(self) -> DataFrame:
        return self._read("transfer_files", RAW_FILE_SCHEMA)

    @property
    def list_files(self) -> DataFrame:
        return self._read("list_files", RAW_FILE_SCHEMA)

    @property
    def rate_sheets(self) -> DataFrame:
        return self._read("rate_sheets", RAW_FILE_SCHEMA)

    @property
    def feature_specs(self) -> DataFrame:
        return self._read("feature_specs", RAW_FILE_SCHEMA)
