"""Tests for account features against hand-computed values, and for the derived tables."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from acctlens.features.accounts import (
    account_features,
    roster_features,
    single_account_features,
)
from acctlens.features.datasets import prepare_datasets
from acctlens.features.profiles import BATCH, ON_DEMAND
from acctlens.features.store import IncrementalFeatures, remove_accounts
from acctlens.operators import cohorts
from acctlens.schemas import FEATURE_SCHEMA
from acctlens.settings import HEAVY_KEY_ROWS
from acctlens.sources.batches import BatchTable
from tests.helpers import (
    make_accounts_df,
    assert_rows_equal,
    collect_by_key,
    make_rates_df,
    transfer,
    make_transfers_df,
)

_INPUT_COLUMNS = (
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
)
_ROWS = [
    transfer(sender, receiver, **dict(zip(_INPUT_COLUMNS, values)))
    for sender, receiver, *values in [
        ("A", "B", "N", 100.0, 1, "05:59:59", "TWD", "04"),
        ("A", "B", "Y", 10.0, 10, "06:00:00", "USD", "03"),
        ("C", "A", "UNK", 1000.0, 93, "bad", "JPY", "04"),
        ("A", "A", "Y", 400.0, 100, "23:00:00", "TWD", "03"),
        ("C", "B", "N", 50.0, 92, "12:00:00", "MXN", "UNK"),
        ("D", "E", "N", None, 50, "00:00:00", "TWD", None),
        ("F", "G", "N", 70.0, 20, "10:00:00", "TWD", "03"),
        ("H", "I", "N", 80.1, 30, "10:00:00", "TWD", "03"),
        ("H", "I", "N", 80.1, 30, "10:00:00", "TWD", "03"),
    ]
]

# (account, feature, batch profile value, on-demand profile value)
_EXPECTED_FEATURES = [
    ("A", "txn_count", 5, 4),
    ("A", "total_amt_twd", 1400, 1000),
    ("A", "avg_amt_twd", 280, 250),
    ("A", "max_amt_twd", 400, 400),
    ("A", "amt_twd_std", 130.3840, 129.0994),
    ("A", "big_amt_count_twd", 0, 0),
    ("A", "incoming_count", 2, 2),
    ("A", "outgoing_count", 3, 3),
    ("A", "incoming_amt_twd_sum", 600, 600),
    ("A", "outgoing_amt_twd_sum", 800, 800),
    ("A", "incoming_outgoing_ratio", 0.6667, 0.6667),
    ("A", "hour_mean", 14.25, 11.3333),
    ("A", "night_ratio", 0.2, 0.25),
    ("A", "interarrival_days_mean", 24.75, 33),
    ("A", "interarrival_days_std", 39.0246, 43.3128),
    ("A", "txn_count_7d", 3, 2),
    ("A", "amt_twd_sum_7d", 1000, 600),
    ("A", "txn_count_30d", 3, 2),
    ("A", "amt_twd_sum_30d", 1000, 600),
    ("A", "txn_count_90d", 4, 3),
    ("A", "amt_twd_sum_90d", 1300, 900),
    ("A", "unique_channel", 2, 2),
    ("A", "channel_type_mode", "03", "03"),
    ("A", "unique_counterparty", 3, 3),
    ("A", "self_txn_ratio", 0.75, 0.6667),
    ("A", "ratio_twd", 0.6, 0.5),
    ("A", "ratio_usd", 0.2, 0.25),
    ("A", "ratio_other", 0.2, 0.25),
    ("B", "total_amt_twd", 450, 450),
    ("B", "incoming_outgoing_ratio", None, 3),
    ("B", "txn_count_7d", 1, 1),
    ("E", "total_amt_twd", None, 0),
    ("E", "incoming_amt_twd_sum", 0, 0),
    ("E", "unique_channel", 1, 0),
    ("E", "channel_type_mode", "nan", "UNK"),
    ("F", "big_amt_count_twd", 1, 0),
    ("F", "interarrival_days_mean", None, None),
    ("H", "big_amt_count_twd", 2, 2),
    ("H", "interarrival_days_mean", 0, 0),
    ("H", "interarrival_days_std", None, None),
]


@pytest.fixture
def inputs(spark):
    return make_transfers_df(spark, _ROWS), make_rates_df(spark)


def test_features_match_hand_computed_values(inputs):
    profile_results = [
        collect_by_key(account_features(*inputs, profile=profile))
        for profile in (BATCH, ON_DEMAND)
    ]
    for acct, feature, *expected in _EXPECTED_FEATURES:
        actual = [result[acct][feature] for result in profile_results]
        assert actual == pytest.approx(expected, abs=1e-4), (acct, feature)


_TRANSFER_STRATEGY = st.builds(
    transfer,
    st.sampled_from("abcdef"),
    st.sampled_from("defghi"),
    txn_amt=st.none() | st.integers(-100, 10**6).map(float),
    txn_date=st.none() | st.integers(1, 120),
    channel_type=st.sampled_from(["03", "04", None]),
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(_TRANSFER_STRATEGY, min_size=20, max_size=60))
def test_totals_reconcile_with_and_without_skew_handling(spark, as_if_huge, rows):
    def collect_features(heavy_key_threshold):
        spark.conf.set(HEAVY_KEY_ROWS, heavy_key_threshold)
        return account_features(
            make_transfers_df(spark, rows), make_rates_df(spark)
        ).collect()

    feature_rows = collect_features(10**6)
    assert_rows_equal(collect_features(1), feature_rows)
    assert sum(row.txn_count for row in feature_rows) == 2 * len(rows)
    assert (
        sum(row.incoming_amt_twd_sum - row.outgoing_amt_twd_sum for row in feature_rows)
        == 0
    )
    for row in feature_rows:
        assert (
            row.txn_count_7d <= row.txn_count_30d <= row.txn_count_90d <= row.txn_count
        )


def test_cohort_deduplicates_known_accounts_and_roster_keeps_non_null_entries(
    spark, inputs
):
    requested_df = make_accounts_df(spark, "A", "A", "Z", None)
    assert list(collect_by_key(account_features(*inputs, cohort=requested_df))) == ["A"]
    assert_rows_equal(
        roster_features(*inputs, requested_df),
        [
            *single_account_features(*inputs, "A").collect() * 2,
            ("Z", *[None] * len(FEATURE_SCHEMA)),
        ],
    )


def test_single_account_features_handles_unknown_and_null_ids(inputs):
    assert_rows_equal(
        single_account_features(*inputs, "Z"), [("Z", *[None] * len(FEATURE_SCHEMA))]
    )
    assert single_account_features(*inputs, None).count() == 0


def test_features_handle_extreme_days_and_amounts(spark):
    rows = [transfer("A", "B", txn_date=day) for day in (-(2**31), 0, 2**31 - 1)]
    rows += [transfer("C", "D", txn_amt=amount) for amount in (math.inf, 1.0)]
    actual = collect_by_key(
        account_features(make_transfers_df(spark, rows), make_rates_df(spark, []))
    )
    assert actual["A"].interarrival_days_mean == (2**32 - 1) / 2
    assert actual["A"].txn_count_90d == 1
    assert actual["C"].max_amt_twd == math.inf


@pytest.mark.parametrize(
    ("count", "share", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (9, 0.0, 0), (9, 1.0, 9)],
)
def test_validation_split_has_exact_size(spark, count, share, held_out):
    accounts_df = spark.range(count).selectExpr("string(id) AS acct")
    assert (
        cohorts.split_accounts(accounts_df, share).where("split = 'valid'").count()
        == held_out
    )


def test_split_depends_only_on_seed(spark, monkeypatch):
    accounts_df = spark.range(20_001).selectExpr("string(id) AS acct")

    def get_validation_ids(df, seed):
        return set(
            collect_by_key(
                cohorts.split_accounts(df, seed=seed).where("split = 'valid'")
            )
        )

    baseline_ids = get_validation_ids(accounts_df, 42)
    assert len(baseline_ids) == 4_001 and baseline_ids != get_validation_ids(
        accounts_df, 43
    )
    monkeypatch.setattr(cohorts, "_MOST_SORTED_DRAWS", 0)
    assert get_validation_ids(accounts_df.repartition(5), 42) == baseline_ids


def test_exclusion_and_predict_lists_may_differ(spark, inputs):
    alerts_df, excluded_df, cohort_df = (
        make_accounts_df(spark, *ids) for ids in ("BZ", "C", "ACZ")
    )
    datasets = prepare_datasets(*inputs, alerts_df, excluded_df, cohort_df)
    filtered_features_df = account_features(
        cohorts.exclude_transactions(inputs[0], excluded_df), inputs[1]
    )
    assert_rows_equal(
        datasets.labelled.drop("split"),
        cohorts.label_accounts(filtered_features_df, alerts_df),
    )
    assert_rows_equal(datasets.predict, account_features(*inputs, cohort=cohort_df))
    assert datasets.valid.count() == 2


def test_merge_upserts_affected_accounts_once_and_recovers_from_failure(
    spark, inputs, tmp_path
):
    history_df, rates_df = inputs
    late_arriving_df = make_transfers_df(
        spark, [transfer("A", "new", txn_date=2, load_day=120)]
    )
    next_day_df = make_transfers_df(spark, [transfer("F", None, load_day=121)])
    store = IncrementalFeatures(spark, str(tmp_path), rates_df)
    store.apply(1, history_df)
    rows_before = store.read().collect()

    def inject_failure(features_df):
        return features_df.where("acct != 'new' OR raise_error('stopped') IS NULL")

    with pytest.raises(Exception, match="stopped"):
        IncrementalFeatures(
            spark, str(tmp_path), rates_df, finish=inject_failure
        ).apply(2, late_arriving_df)
    assert_rows_equal(store.read(), rows_before)

    for batch_id, batch_df in [
        (3, next_day_df),
        (2, late_arriving_df),
        (3, next_day_df),
    ]:
        store.apply(batch_id, batch_df)
    assert store.accounts.batches.committed() == [1, 3]
    assert set(collect_by_key(store.accounts.batches.read([3]))) == {"A", "new", "F"}
    all_transfers_df = history_df.unionByName(late_arriving_df).unionByName(next_day_df)
    assert_rows_equal(
        store.read().drop("last_load_day"), account_features(all_transfers_df, rates_df)
    )


def test_history_is_compacted_and_pre_aggregates_heavy_keys(
    spark, tmp_path, as_if_huge
):
    store = IncrementalFeatures(
        spark, str(tmp_path), make_rates_df(spark), compact_every=2
    )
    all_rows = []
    for batch_id, hub_txn_count in enumerate([200, 12, 12, 12]):
        rows = [
            transfer("hub", None, txn_amt=100.0 + n % 3, txn_date=batch_id)
            for n in range(hub_txn_count)
        ]
        rows += [
            transfer("rising", f"p{n % 2}", txn_amt=float(n * batch_id))
            for n in range(12)
        ]
        store.apply(batch_id, make_transfers_df(spark, rows))
        all_rows += rows
    assert store.history.current() == [5, 6]
    entries_df = (
        store.history.read([5]).where("acct = 'hub'").selectExpr("explode(entries)")
    )
    assert entries_df.count() == 7, "three days, three amounts and a channel"
    expected_df = account_features(
        make_transfers_df(spark, all_rows), make_rates_df(spark)
    )
    assert_rows_equal(store.read().drop("last_load_day"), expected_df)


def test_small_batch_avoids_full_history_scan(spark, tmp_path):
    def get_records_read():
        metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
        return (
            metrics.getSourcesByName("executor")
            .head()
            .METRIC_INPUT_RECORDS_READ()
            .getCount()
        )

    store = IncrementalFeatures(spark, str(tmp_path), make_rates_df(spark))
    store.apply(
        0, make_transfers_df(spark, [transfer(f"a{n}", f"b{n}") for n in range(20_000)])
    )
    records_read_before = get_records_read()
    store.apply(1, make_transfers_df(spark, [transfer("a1", "b2")]))
    assert 0 < get_records_read() - records_read_before < 4_000
    assert collect_by_key(store.accounts.batches.read([1]))["a1"].txn_count == 2


def test_remove_accounts_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(0, make_accounts_df(spark, "007", "7", "a"))
    for _ in range(2):
        remove_accounts(table, make_accounts_df(spark, "7", "7", "A", None))
    assert table.committed() == [0, 1]
    assert set(collect_by_key(table.read())) == {"007", "a"}
