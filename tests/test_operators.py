"""Tests for transfer operator cases not covered by the reference SQL definitions."""

import logging
import statistics
from collections import Counter, defaultdict

import pytest

from acctlens.operators import currency, queries, sketches
from acctlens.operators.cohorts import exclude_transactions, get_first_roster_account
from acctlens.operators.ledger import account_statement
from acctlens.operators.patterns import find_round_trips, find_structured_payments
from acctlens.operators.screening import Watchlist, route_summary
from acctlens.plans.scratch import create_small_df
from tests.helpers import (
    RATES,
    make_accounts_df,
    assert_rows_equal,
    collect_by_key,
    compute_reference_rows,
    make_rates_df,
    run_sql_definition,
    transfer,
    make_transfers_df,
)


@pytest.fixture
def legs(tables_dir):
    legs_by_account = defaultdict(list)
    for leg in compute_reference_rows("account_legs", tables_dir):
        legs_by_account[leg["acct"]].append(leg)
    return legs_by_account


@pytest.mark.parametrize("more_rates", [0, 300])
def test_converts_currency_with_small_and_large_rate_tables(spark, more_rates):
    rates_df = make_rates_df(
        spark, RATES + [(f"C{n}", "per_1", 2.0) for n in range(more_rates)]
    )
    expected = {
        "USD": 3000.0,
        "JPY": 20.0,
        "XTS": 100.0,
        "usd": 100.0,
        "TWD": 100.0,
        None: 100.0,
    }
    transfers_df = make_transfers_df(
        spark, [transfer("a", "b", currency_type=code) for code in expected]
    )
    converted_df = currency.convert_currency(transfers_df, rates_df)
    assert converted_df.columns == [*transfers_df.columns, "fx_factor", "amt_twd"]
    assert_rows_equal(converted_df.select("currency_type", "amt_twd"), expected.items())


def test_many_rate_sheets_are_applied_in_several_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(currency, "_SHEET_BYTES_PER_PASS", 400)
    _, expected = run_sql_definition("rate_sheet_revaluation", awkward_dir)
    assert_rows_equal(queries.rate_sheet_revaluation(spark, awkward_dir), expected)


def test_empty_watchlist_warns_and_matches_nothing(spark, caplog):
    with caplog.at_level(logging.WARNING):
        watchlist = Watchlist.from_alerts(make_accounts_df(spark, None, " "))
    assert watchlist.size == 0 and "watchlist is empty" in caplog.text
    routed_df = watchlist.route(make_transfers_df(spark, [transfer(None, " ")]))
    assert_rows_equal(route_summary(routed_df), [(1, 0, 0, 0, 1)])


def test_routing_overwrites_existing_route_column(spark):
    routed_df = make_transfers_df(spark, [transfer("a", "b")]).selectExpr(
        "*", "'neither' AS route"
    )
    rerouted_df = Watchlist.from_alerts(make_accounts_df(spark, "b")).route(routed_df)
    assert (
        rerouted_df.columns == routed_df.columns
        and rerouted_df.first().route == "to_only"
    )


def test_missing_or_empty_exclusion_list_keeps_all_rows(spark):
    transfers_df = make_transfers_df(spark, [transfer("a", None)] * 2)
    assert exclude_transactions(transfers_df, None).count() == 2
    assert exclude_transactions(transfers_df, make_accounts_df(spark)).count() == 2


def test_roster_without_accounts_yields_empty_statement(spark):
    acct = get_first_roster_account(
        create_small_df(spark, [(1, None)], "pos long, acct string")
    )
    assert (
        account_statement(make_transfers_df(spark, [transfer(None, "a")]), acct).count()
        == 0
    )


def test_approx_counterparties(spark, tables_dir, legs):
    estimates = collect_by_key(queries.approx_counterparties(spark, tables_dir))
    assert estimates.keys() == legs.keys()
    for acct, account_legs in legs.items():
        exact_count = len({leg["partner"] for leg in account_legs} - {None})
        assert estimates[acct].txn_count == len(account_legs)
        assert (
            abs(estimates[acct].approx_counterparties - exact_count)
            <= 0.05 * exact_count
        )


def test_hub_counterparty_estimate_ignores_duplicates_order_and_partitioning(spark):
    transfers_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "'hub' AS from_acct", "string(id) AS to_acct"
    )
    variants = [
        transfers_df,
        transfers_df.union(transfers_df).repartition(7),
        transfers_df.sortWithinPartitions("to_acct"),
    ]
    [estimate] = {
        sketches.estimate_counterparties(df)
        .where("acct = 'hub'")
        .first()
        .approx_counterparties
        for df in variants
    }
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_approx_active_accounts(spark, tables_dir, legs):
    daily_txn_counts = Counter(
        row["txn_date"] for row in compute_reference_rows("typed_transfers", tables_dir)
    )
    del daily_txn_counts[None]
    accounts_by_day = defaultdict(set)
    for acct, account_legs in legs.items():
        for leg in account_legs:
            accounts_by_day[leg["txn_date"]].add(acct)
    rows_by_day = collect_by_key(
        queries.approx_active_accounts(spark, tables_dir), "txn_date"
    )
    assert {day: row.txn_count for day, row in rows_by_day.items()} == daily_txn_counts
    for day, (_, _, *estimates) in rows_by_day.items():
        for lookback_days, estimate in zip((0, 7, 30, 90), estimates, strict=True):
            exact_count = len(
                set().union(
                    *(
                        accounts_by_day[day - offset]
                        for offset in range(lookback_days + 1)
                    )
                )
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_estimates_hubs_when_account_count_exceeds_sketch_capacity(spark):
    sender_expr = """CASE WHEN id % 3 = 0 THEN 'giant' WHEN id % 1500 IN (1, 2, 4) THEN 'on the line'
        WHEN id % 1500 = 5 THEN 'too small' ELSE 's' || id END"""
    transfers_df = spark.range(300_000).selectExpr(
        f"{sender_expr} AS from_acct", "'r' || id % 90000 AS to_acct"
    )
    estimates = collect_by_key(sketches.estimate_hub_accounts(transfers_df))
    exact_counts = {"giant": 100_000, "on the line": 600}
    assert estimates.keys() == exact_counts.keys()
    for acct, row in estimates.items():
        assert (
            row.total_legs == 600_000
            and abs(row.approx_legs - exact_counts[acct]) <= 300
        )


def test_approx_hub_accounts(spark, tables_dir, legs):
    total_legs = sum(map(len, legs.values()))
    estimates = collect_by_key(queries.approx_hub_accounts(spark, tables_dir))
    assert estimates.keys() >= {
        acct
        for acct, account_legs in legs.items()
        if len(account_legs) >= total_legs / 1000
    }
    for acct, row in estimates.items():
        assert row.total_legs == total_legs and len(legs[acct]) >= total_legs / 2000
        assert abs(row.approx_legs - len(legs[acct])) <= total_legs / 2000


def test_large_amount_counts_use_approx_median(spark, tables_dir, legs):
    estimates = collect_by_key(queries.approx_large_amount_counts(spark, tables_dir))
    for acct, account_legs in legs.items():
        amounts = [leg["amt_twd"] for leg in account_legs if leg["amt_twd"] is not None]
        assert (acct in estimates) == bool(amounts)
        if amounts:
            _, count, stddev, median, threshold, large_count = estimates[acct]
            assert count == len(amounts)
            exact_stddev = statistics.stdev(amounts) if count > 1 else 0
            assert stddev == pytest.approx(exact_stddev, rel=1e-9, abs=0)
            assert sum(amount <= median for amount in amounts) >= 0.49 * count
            assert sum(amount >= median for amount in amounts) >= 0.49 * count
            assert threshold == median + 3 * stddev
            assert large_count == sum(
                amount >= threshold - 1e-9 * abs(threshold) for amount in amounts
            )


def _create_transfers_df(spark, payments):
    """Create a DataFrame of TWD transfers from ``((sender, receiver), day, time, amount)`` tuples."""
    rows = (
        transfer(*account_pair, txn_date=day, txn_time=time, txn_amt=float(amount))
        for account_pair, day, time, amount in payments
    )
    return currency.convert_currency(
        make_transfers_df(spark, rows), make_rates_df(spark)
    )


def test_structured_payments_include_small_amounts_unless_floor_is_set(spark):
    small_payments = [("ab", 1, None, 49_000)] * 10 + [
        (("a", None), 1, None, 49_000)
    ] * 10
    multi_day_payments = [
        ("cd", 1, None, 50_000),
        ("cd", 3, None, 450_000),
        ("cd", 6, None, 499_999),
    ]
    transfers_df = _create_transfers_df(
        spark,
        [
            *small_payments,
            *multi_day_payments,
            ("ef", 1, None, 500_000),
            ("ee", 1, None, 499_999),
        ],
    )
    expected = [("c", 3, 2, 500_000.0, 450_000.0), ("a", 1, 20, 980_000.0, 49_000.0)]
    assert_rows_equal(find_structured_payments(transfers_df), expected)
    assert_rows_equal(
        find_structured_payments(transfers_df, floor_twd=50_000), expected[:1]
    )


def test_round_trips_match_payments_one_to_one(spark):
    immediate_return = [("ab", 1, "10:00:00", 1000), ("ba", 1, "10:05:00", 1000)]
    with_unrelated = [
        ("cd", 1, "0:0:0", 1000),
        ("dc", 2, "0:0:0", 1000),
        ("dc", 2, "0:0:1", 200),
    ]
    single_return = [("ef", day, "0:0:0", 1000) for day in (1, 2, 3)] + [
        ("fe", 4, "0:0:0", 1000)
    ]
    at_limits = [("gh", 1, "0:0:0", 100), ("hg", 4, "bad", 110)]
    outside_limits = [("ij", 1, None, 100), ("ji", 1, None, 100)]
    outside_limits += [("ji", 2, None, 111), ("ji", 5, None, 100)]
    multiple_candidates = [
        ("kl", 1, "0:0:1", 100),
        ("kl", 1, "0:0:2", 105),
        ("lk", 1, "0:0:3", 101),
    ]
    multiple_candidates += [
        ("lk", 1, "0:0:4", 101),
        ("lk", 1, "0:0:5", 101),
        ("kk", 1, "0:0:6", 101),
    ]
    transfers_df = _create_transfers_df(
        spark,
        immediate_return
        + with_unrelated
        + single_return
        + at_limits
        + outside_limits
        + multiple_candidates,
    )
    assert_rows_equal(
        find_round_trips(transfers_df),
        [
            ("a", "b", 1, 36_000, 1000.0, 36_300, 1000.0),
            ("c", "d", 1, 0, 1000.0, 86_400, 1000.0),
            ("e", "f", 3, 2 * 86_400, 1000.0, 3 * 86_400, 1000.0),
            ("g", "h", 1, 0, 100.0, 3 * 86_400 + 43_200, 110.0),
            ("k", "l", 1, 1, 100.0, 3, 101.0),
            ("k", "l", 1, 2, 105.0, 4, 101.0),
        ],
    )


def test_round_trip_matching_is_valid_and_maximal(spark, tables_dir):
    def get_timestamp_seconds(row):
        return (
            row["txn_date"] * 86_400 - 43_200
            if row["moment"] is None
            else row["moment"]
        )

    payment_counts = Counter(
        (
            row["from_acct"],
            row["to_acct"],
            get_timestamp_seconds(row),
            round(row["amt_twd"], 6),
        )
        for row in compute_reference_rows("timed_transfers", tables_dir)
        if None
        not in (row["from_acct"], row["to_acct"], row["txn_date"], row["amt_twd"])
        and row["from_acct"] != row["to_acct"]
        and row["amt_twd"] > 0
    )

    def is_round_trip(outbound, inbound):
        within_window = (
            outbound[2] < inbound[2]
            and inbound[2] // 86_400 - outbound[2] // 86_400 <= 3
        )
        return within_window and round(abs(inbound[3] / outbound[3] - 1), 9) <= 0.1

    matches = queries.round_trips(spark, tables_dir).collect()
    outbound_payments = [
        (a, b, timestamp, round(amount, 6))
        for a, b, _, timestamp, amount, _, _ in matches
    ]
    inbound_payments = [
        (b, a, timestamp, round(amount, 6))
        for a, b, _, _, _, timestamp, amount in matches
    ]
    assert matches and all(map(is_round_trip, outbound_payments, inbound_payments))
    assert (
        Counter(outbound_payments) <= payment_counts
        and Counter(inbound_payments) <= payment_counts
    )
    unmatched_inbound = defaultdict(list)
    for inbound in payment_counts - Counter(inbound_payments):
        unmatched_inbound[inbound[1], inbound[0]].append(inbound)
    assert not any(
        is_round_trip(outbound, inbound)
        for outbound in payment_counts - Counter(outbound_payments)
        for inbound in unmatched_inbound[outbound[:2]]
    )


def test_round_trips_handle_account_pair_with_100_000_payments(spark):
    transfers_df = spark.range(100_000).selectExpr(
        "IF(id < 50000, 'a', 'b') AS from_acct",
        "IF(id < 50000, 'b', 'a') AS to_acct",
        "int(1 + id DIV 25000) AS txn_date",
        "id % 24 || ':0:0' AS txn_time",
        "1000D + id % 50 AS amt_twd",
    )
    assert find_round_trips(transfers_df).count() == 50_000
