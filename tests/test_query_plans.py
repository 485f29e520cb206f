"""Tests for the physical plan properties that the main queries need to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from acctlens import settings
from acctlens.catalog import get_queries
from acctlens.sources.tables import Tables
from tests.helpers import plan_of


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Return a function that gets the plans of a query's materialized tables, then its result."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    def get_plans(query_name):
        result_df = get_queries()[query_name](spark, sample_dir)
        return "\n\n".join(map(plan_of, [*written_dfs, result_df]))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return get_plans


def _find_transfer_scans(plan_text: str) -> list[str]:
    return [block for block in plan_text.split("\n\n") if "transfers.parquet" in block]


def _count_shuffles_with_column(column: str, plan_text: str) -> int:
    return len(re.findall(rf"\(\d+\) Exchange\nInput .*\b{column}#", plan_text))


@pytest.mark.parametrize("broadcast_bytes", ["0", "3000"])
@pytest.mark.parametrize(
    "name", ["account_features", "roster_features", "route_transactions"]
)
def test_hubs_and_large_account_lists_require_at_most_two_scans(
    spark, sample_dir, as_if_huge, monkeypatch, name, broadcast_bytes
):
    spark.conf.set(settings.HEAVY_KEY_ROWS, "1000")
    spark.conf.set(settings.BROADCAST_BYTES, broadcast_bytes)
    transfers_df = Tables(spark, sample_dir).transfers
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = transfers_df.coalesce(2).mapInArrow(
        count_batch_rows, transfers_df.schema
    )
    monkeypatch.setattr(Tables, "transfers", instrumented_df)
    get_queries()[name](spark, sample_dir).collect()
    assert 0 < rows_read.value <= 2 * transfers_df.count()


def test_account_features_scan_once_and_shuffle_legs_once(plan):
    plan_text = plan("account_features")
    [scan] = _find_transfer_scans(plan_text)
    assert "acct_type" not in scan and "load_day" not in scan
    assert _count_shuffles_with_column("partner", plan_text) == 1
    assert plan_text.count("hashpartitioning") == 2, "the legs and the alerts"
    assert "Expand" not in plan_text and "Window" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transfers",
        "route_transactions",
        "cohort_transactions",
        "exclude_transactions",
    ],
)
def test_row_level_queries_do_not_shuffle_transfers(plan, name):
    plan_text = plan(name)
    assert len(_find_transfer_scans(plan_text)) == 1
    assert _count_shuffles_with_column("txn_amt", plan_text) == 0


@pytest.mark.parametrize("name", ["account_transactions", "single_account_features"])
def test_account_filter_is_pushed_down_to_scan(plan, name):
    [scan] = _find_transfer_scans(plan(name))
    assert "PushedFilters: [Or(EqualTo(from_acct" in scan


def test_top_counterparties_apply_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 3, Partial", plan("top_counterparties"))
