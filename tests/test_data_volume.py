"""Test shuffle and output volume, using synthetic IDs long enough to dominate the byte counts."""

import pytest

from acctlens import settings
from acctlens.features.accounts import account_features
from acctlens.features.aggregation import has_legacy_partner_ids
from acctlens.features.store import IncrementalFeatures
from acctlens.graph.neighbourhoods import alert_lookalikes, counterparty_profiles
from acctlens.graph.reach import hops_to_alert, trace_funds
from acctlens.operators.patterns import find_round_trips
from acctlens.schemas import NUMERIC_FEATURES
from acctlens.sources.batches import BatchTable
from acctlens.streaming.monitoring import ActivityBursts
from acctlens.streaming.runner import replay
from tests.helpers import (
    assert_rows_equal,
    measure_shuffle_and_output_bytes,
    make_rates_df,
    transfer,
    make_transfers_df,
)

_TRANSFERS = 10_000
_ACCOUNTS = 1_000
_ID_BYTES = 1_024


@pytest.fixture(scope="module")
def transfers(spark, tmp_path_factory):
    def build_account_id_expr(seed):
        index_expr = f"pmod(hash(id, {seed}), {_ACCOUNTS})"
        return " || ".join(
            f"sha2({index_expr} || '-{n}', 512)" for n in range(_ID_BYTES // 128)
        )

    path = str(tmp_path_factory.mktemp("volume") / "transfers")
    spark.range(0, _TRANSFERS, 1, 2).selectExpr(
        f"{build_account_id_expr(1)} AS from_acct",
        f"{build_account_id_expr(2)} AS to_acct",
        "'N' AS is_self_txn",
        "100D AS txn_amt",
        "int(1 + id % 120) AS txn_date",
        "id % 23 || ':0:0' AS txn_time",
        "'TWD' AS currency_type",
        "'03' AS channel_type",
        "int(id % 3) AS load_day",
    ).write.parquet(path)
    return spark.read.parquet(path)


def _measure_io_per_transfer(spark, action):
    """Return an action's shuffle and output bytes per transfer, in multiples of the ID size."""
    return [
        size / (_TRANSFERS * _ID_BYTES)
        for size in measure_shuffle_and_output_bytes(spark, action)
    ]


def _with_alerts(transfers):
    return transfers, transfers.where("txn_date = 1").selectExpr("from_acct AS acct")


def test_merges_do_not_shuffle_or_write_partner_ids(spark, transfers, tmp_path):
    store = IncrementalFeatures(spark, str(tmp_path), make_rates_df(spark))

    def merge_all():
        for day in range(3):
            store.apply(day, transfers.where(f"load_day = {day}"))

    assert sum(_measure_io_per_transfer(spark, merge_all)) < 6


@pytest.mark.parametrize("broadcast_bytes", ["0", "48"])
def test_batch_above_broadcast_threshold_writes_only_affected_accounts(
    spark, tmp_path, as_if_huge, broadcast_bytes
):
    spark.conf.set(settings.BROADCAST_BYTES, broadcast_bytes)
    store = IncrementalFeatures(spark, str(tmp_path), make_rates_df(spark))
    store.apply(0, make_transfers_df(spark, [transfer("a", "b"), transfer("c", "d")]))
    store.apply(1, make_transfers_df(spark, [transfer("a", f"n{n}") for n in range(6)]))
    written_counts = dict(
        store.accounts.batches.read([1]).select("acct", "txn_count").collect()
    )
    assert written_counts == {"a": 7, **{f"n{n}": 1 for n in range(6)}}


def test_incremental_load_supports_history_with_legacy_partner_ids(spark, tmp_path):
    transfers_df = make_transfers_df(spark, [transfer("a" * 20, "b" * 20)])
    rates_df = make_rates_df(spark)
    source_store, store = (
        IncrementalFeatures(spark, f"{tmp_path}/{name}", rates_df) for name in "xy"
    )
    source_store._record(0, transfers_df)
    legacy_entry_expr = """struct(e.day, e.amount, translate(acct, 'ab', 'ba') AS partner, e.channel_type,
        e.legs, e.amt_twd)"""
    legacy_df = source_store.history.read().selectExpr(
        "* EXCEPT (entries, batch)",
        f"transform(entries, e -> {legacy_entry_expr}) AS entries",
    )
    assert has_legacy_partner_ids(legacy_df)
    BatchTable(spark, store.history.path).write(0, legacy_df)
    store.apply(1, transfers_df)
    assert_rows_equal(
        store.read().drop("last_load_day"),
        account_features(transfers_df.union(transfers_df), rates_df),
    )


def test_alert_lookalikes_pairs_accounts_without_full_ids(spark, transfers):
    io_per_transfer = _measure_io_per_transfer(
        spark, lambda: alert_lookalikes(*_with_alerts(transfers)).collect()
    )
    assert sum(io_per_transfer) < 2


def test_initial_load_shuffles_only_transfer_legs(spark, transfers, tmp_path):
    store = IncrementalFeatures(spark, str(tmp_path), make_rates_df(spark))
    baseline_bytes, _ = measure_shuffle_and_output_bytes(
        spark, lambda: account_features(transfers, store.rates).collect()
    )
    shuffle_bytes, _ = measure_shuffle_and_output_bytes(
        spark, lambda: store.apply(0, transfers)
    )
    assert shuffle_bytes < 1.05 * baseline_bytes


@pytest.mark.parametrize("described", ["true", "acct < '8'"])
def test_counterparty_profiles_avoids_full_ids_on_edges(spark, transfers, described):
    accounts_df = transfers.selectExpr(
        "explode(array(from_acct, to_acct)) AS acct"
    ).distinct()
    features_df = accounts_df.selectExpr(
        "acct", *(f"2D AS {name}" for name in NUMERIC_FEATURES)
    )
    features_df, profiles = features_df.where(described), []
    io_per_transfer = _measure_io_per_transfer(
        spark,
        lambda: profiles.extend(
            counterparty_profiles(transfers, features_df).collect()
        ),
    )
    assert sum(io_per_transfer) < 2
    edges_df = transfers.where("from_acct != to_acct").selectExpr(
        "from_acct AS acct", "to_acct"
    )
    sender_counts = [
        (row.acct, row.partner_count) for row in profiles if row.side == "senders"
    ]
    assert_rows_equal(
        sender_counts, edges_df.where(described).distinct().groupBy("to_acct").count()
    )
    assert {mean for row in profiles for mean in row[3:]} == {2}


def test_trace_funds_avoids_full_ids_on_edges(spark, transfers):
    io_per_transfer = _measure_io_per_transfer(
        spark, lambda: trace_funds(*_with_alerts(transfers)).collect()
    )
    assert sum(io_per_transfer) < 2


def test_hops_to_alert_avoids_full_ids_on_edges(spark, transfers):
    io_per_transfer = _measure_io_per_transfer(
        spark, lambda: hops_to_alert(*_with_alerts(transfers)).collect()
    )
    assert sum(io_per_transfer) < 2


def test_activity_bursts_shuffles_transfer_legs_once(spark, transfers, tmp_path):
    job = ActivityBursts(spark, str(tmp_path), make_rates_df(spark))
    shuffle_per_transfer, _ = _measure_io_per_transfer(
        spark, lambda: replay(job, [transfers]).collect()
    )
    assert shuffle_per_transfer < 2.5


def test_round_trips_do_not_shuffle_unmatched_payments(spark, transfers):
    payments_df = transfers.selectExpr("*", "txn_amt AS amt_twd")
    assert (
        sum(
            _measure_io_per_transfer(
                spark, lambda: find_round_trips(payments_df).collect()
            )
        )
        < 0.5
    )


@pytest.mark.parametrize(("span", "senders"), [(3, "ae"), (1, "e")])
def test_round_trips_handle_day_bitmask_collisions(spark, span, senders):
    day_by_pair = {"ab": 63, "ba": 66, "cd": 1, "dc": 66, "ef": -1, "fe": 0}
    transfers_df = make_transfers_df(
        spark, [transfer(*pair, txn_date=day) for pair, day in day_by_pair.items()]
    )
    result_df = find_round_trips(
        transfers_df.selectExpr("*", "txn_amt AS amt_twd"), span
    )
    assert_rows_equal(result_df.select("from_acct"), senders)
