"""Tests that jobs limit repeated reads without changing their results, using synthetic data."""

import pytest

from acctlens import settings
from acctlens.catalog import get_queries
from acctlens.features.accounts import account_features
from acctlens.features.profiles import PROFILES
from acctlens.features.store import IncrementalFeatures
from acctlens.graph.neighbourhoods import counterparty_profiles
from acctlens.plans import skew
from acctlens.sources.tables import Tables
from tests.helpers import (
    assert_rows_equal,
    make_rates_df,
    count_rows_read,
    transfer,
    make_transfers_df,
)

_EDGE_CASE_ROWS = [
    transfer(None, None),
    transfer("a", None, txn_amt=None, channel_type=None),
    transfer(None, "b", txn_date=None, txn_time=None),
    transfer("", " ", channel_type="nan"),
    transfer("", " ", channel_type=None),
    transfer("loop", "loop", txn_amt=7.0),
    transfer("hub", "hub", txn_amt=9.0, channel_type=None),
    *[transfer("x" * 40, "a", currency_type=None)] * 2,
    *(transfer("hub", f"p{n % 40}", txn_amt=float(n), txn_date=n) for n in range(80)),
    *(transfer(f"p{n}", "hub") for n in range(20)),
]


def _measure_reads_per_transfer(spark, query_name, data_dir):
    rows_read = count_rows_read(
        spark, lambda: get_queries()[query_name](spark, data_dir).collect()
    )
    return rows_read / Tables(spark, data_dir).transfers.count()


def test_counterparty_profiles_read_edges_once(spark, sample_dir):
    assert _measure_reads_per_transfer(spark, "counterparty_profiles", sample_dir) < 4


@pytest.mark.parametrize(
    ("rows", "listed"), [(_EDGE_CASE_ROWS, 5_000), (_EDGE_CASE_ROWS, 0), ([], 5_000)]
)
def test_complete_flag_does_not_change_counterparty_profiles(
    spark, as_if_huge, monkeypatch, rows, listed
):
    transfers_df = make_transfers_df(spark, rows)
    features_df = account_features(transfers_df, make_rates_df(spark))
    expected = counterparty_profiles(transfers_df, features_df).collect()
    monkeypatch.setattr(skew, "_MOST_LISTED_KEYS", listed)
    assert_rows_equal(
        counterparty_profiles(transfers_df, features_df, complete=True), expected
    )


def test_detects_hot_keys_from_precomputed_counts(spark):
    threshold = settings.heavy_key_rows(spark)
    counts_df = spark.range(3).selectExpr("id", f"id * {threshold // 2} AS size")
    flagged_df = skew.Salting.of_counts(counts_df, ["id"], "size").mark(
        counts_df, "is_hot"
    )
    assert_rows_equal(flagged_df.where("is_hot").select("id"), [(2,)])


def test_incremental_batches_are_read_once(spark, sample_dir, monkeypatch):
    transfers_df = Tables(spark, sample_dir).transfers
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Tables,
        "transfers",
        transfers_df.mapInArrow(count_batch_rows, transfers_df.schema),
    )
    get_queries()["upsert_account_features"](spark, sample_dir)
    assert (
        rows_read.value == (2 + 3) * transfers_df.count()
    ), "the first load twice, three deliveries once"


def test_merge_with_hub_reads_history_once(spark, tmp_path):
    account_count = 40_000
    rows = [transfer(f"a{n}", None) for n in range(account_count)]
    store = IncrementalFeatures(spark, str(tmp_path), make_rates_df(spark))
    store.apply(0, make_transfers_df(spark, rows))
    # The batch touches most buckets and has enough legs for one account to make it a hub.
    batch_df = make_transfers_df(
        spark, rows[: account_count // 3] + [transfer("hub", None)] * 60_000
    )
    store._record(1, batch_df)
    assert (
        count_rows_read(spark, lambda: store.apply(1, batch_df)) < 3.5 * account_count
    )
    assert store.read().where("acct = 'hub'").first().txn_count == 60_000


def test_merges_empty_and_edge_case_batches_with_costly_flag(
    spark, as_if_huge, tmp_path
):
    store = IncrementalFeatures(spark, str(tmp_path), make_rates_df(spark))
    for batch_id, rows in enumerate([[], _EDGE_CASE_ROWS, _EDGE_CASE_ROWS[:9]]):
        store.apply(batch_id, make_transfers_df(spark, rows), costly=True)
    all_transfers_df = make_transfers_df(spark, _EDGE_CASE_ROWS + _EDGE_CASE_ROWS[:9])
    assert_rows_equal(
        store.read().drop("last_load_day"),
        account_features(all_transfers_df, store.rates),
    )


@pytest.mark.parametrize("heavy_key_rows", ["30", "100000"])
def test_multi_profile_features_match_single_profile_runs(
    spark, as_if_huge, heavy_key_rows
):
    inputs = make_transfers_df(spark, _EDGE_CASE_ROWS), make_rates_df(spark)
    spark.conf.set(settings.HEAVY_KEY_ROWS, heavy_key_rows)
    combined_rows = account_features(*inputs, profile=PROFILES).collect()
    spark.conf.set(settings.HEAVY_KEY_ROWS, "100000")
    for name, profile in PROFILES.items():
        profile_rows = [
            (row.acct, *row[2:]) for row in combined_rows if row.profile == name
        ]
        assert_rows_equal(profile_rows, account_features(*inputs, profile=profile))
