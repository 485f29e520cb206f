"""Tests for streaming jobs, including crash recovery and side outputs.

The malformed upload is synthetic test data.
"""

import shutil

import pytest

from acctlens import filesystem
from acctlens.cli import main
from acctlens.evaluation.decisions import apply_threshold
from acctlens.features import queries as features
from acctlens.jobs.streams import run_stream
from acctlens.learning.params import BoostingParams
from acctlens.learning.training import Trainer
from acctlens.operators.screening import Watchlist
from acctlens.plans.scratch import create_small_df
from acctlens.sources.tables import Tables
from acctlens.streaming import queries
from acctlens.streaming.accounts import LiveFeatures, LiveScores
from acctlens.streaming.cases import AlertLookback
from acctlens.streaming.monitoring import ActivityBursts, HourlyVolume
from acctlens.streaming.runner import split_into_deliveries, replay
from acctlens.streaming.screening import (
    RouteCounters,
    TransferScreening,
    UploadScreening,
    read_upload_stream,
)
from tests.awkward import HEADER
from tests.helpers import (
    make_accounts_df,
    assert_rows_equal,
    compute_reference_rows,
    pairwise_auc,
    make_rates_df,
    run_sql_definition,
    transfer,
    make_transfers_df,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def replay_with_crashes(monkeypatch):
    """Wrap ``replay`` to crash and restart the job just before and just after each commit."""
    write_text = filesystem.write_text
    injected_crashes = set()

    def crash_once(event):
        if "/_committed/" in event and event not in injected_crashes:
            injected_crashes.add(event)
            raise RuntimeError("simulated crash")

    def write_or_crash(spark, path, text):
        crash_once(f"before {path}")
        write_text(spark, path, text)
        crash_once(f"after {path}")

    def run(job, *batches_by_source):
        catch_up = job.catch_up

        def catch_up_with_retries(*streams):
            try:
                catch_up(*streams)
            except Exception as error:
                if "simulated crash" not in str(error):
                    raise
                catch_up_with_retries(*streams)

        monkeypatch.setattr(job, "catch_up", catch_up_with_retries)
        monkeypatch.setattr(filesystem, "write_text", write_or_crash)
        result_df = replay(job, *batches_by_source)
        assert len(injected_crashes) >= 4
        return result_df

    return run


def _create_out_of_order_batches(df, day_col):
    return split_into_deliveries(df, day_col, 2)[::-1]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (LiveFeatures, "stream_account_features"),
        (HourlyVolume, "stream_hourly_volume"),
        (ActivityBursts, "stream_activity_bursts"),
    ],
)
def test_results_unaffected_by_crashes_or_arrival_order(
    tables, tmp_path, replay_with_crashes, job, name
):
    batches = _create_out_of_order_batches(tables.transfers, "load_day")
    result_df = replay_with_crashes(
        job(tables.spark, str(tmp_path), tables.rates), batches
    )
    assert_rows_equal(result_df, run_sql_definition(name, tables.folder)[1])


def test_alert_lookback_recovers_from_crashes(tables, tmp_path, replay_with_crashes):
    result_df = replay_with_crashes(
        AlertLookback(tables.spark, str(tmp_path), tables.rates),
        _create_out_of_order_batches(tables.transfers, "load_day"),
        [tables.alerts.where("alert_day < 50"), tables.alerts],
    )
    assert_rows_equal(
        result_df, run_sql_definition("stream_alert_lookback", tables.folder)[1]
    )


def test_transfer_screening_recovers_from_crashes(
    tables, tmp_path, replay_with_crashes
):
    job = TransferScreening(
        tables.spark, str(tmp_path), Watchlist.from_alerts(tables.alerts)
    )
    result_df = replay_with_crashes(
        job, _create_out_of_order_batches(tables.transfers, "load_day")
    )
    assert_rows_equal(result_df, run_sql_definition("stream_routes", tables.folder)[1])


def test_batch_counts_sum_to_route_totals(tables, tmp_path, replay_with_crashes):
    job = RouteCounters(
        tables.spark, str(tmp_path), Watchlist.from_alerts(tables.alerts)
    )
    batches = split_into_deliveries(tables.transfers, "load_day", 2)
    result_df = replay_with_crashes(job, batches)
    assert_rows_equal(
        result_df, run_sql_definition("stream_route_counts", tables.folder)[1]
    )
    assert_rows_equal(
        job.batch_counts().groupBy("route").sum("batch_rows"),
        result_df.drop("total_rows"),
    )
    batch_sizes = enumerate(batch_df.count() for batch_df in batches)
    assert_rows_equal(
        job.batch_counts().groupBy("batch").sum("batch_rows"), batch_sizes
    )


def test_live_scores_equal_batch_scores(spark, tables, tmp_path, replay_with_crashes):
    features_df = features.account_features(spark, tables.folder)
    model, _ = Trainer(features_df).fit(
        BoostingParams(max_rounds=3, num_leaves=8, min_child_samples=2)
    )
    model.save(str(tmp_path))
    job = LiveScores(spark, str(tmp_path), tables.rates, str(tmp_path))
    result_df = replay_with_crashes(
        job, _create_out_of_order_batches(tables.transfers, "load_day")
    )
    expected_df = apply_threshold(model.score(features_df)).select(
        "acct", "txn_count", "prob", "label"
    )
    assert_rows_equal(result_df.drop("last_load_day"), expected_df)


def test_stream_rescore_accounts(spark, sample_dir):
    rows = queries.stream_rescore_accounts(spark, sample_dir).collect()
    expected = compute_reference_rows("upsert_account_features", sample_dir)
    assert_rows_equal(
        (row[:3] for row in rows),
        ((row["acct"], row["txn_count"], row["last_load_day"]) for row in expected),
    )
    alerted_accts = {
        row["acct"] for row in compute_reference_rows("alerted", sample_dir)
    }
    assert pairwise_auc((row.prob, row.acct in alerted_accts) for row in rows) > 0.7


def test_late_row_merges_two_bursts(spark, tmp_path):
    def make_batch(*times):
        return make_transfers_df(
            spark, [transfer("a", None, txn_time=time) for time in times]
        )

    initial_df = make_batch(
        "1:0:0", "1:0:0", "1:30:0", "2:30:0", "2:40:0", "2:50:0", "3:20:1"
    )
    job = ActivityBursts(spark, str(tmp_path), make_rates_df(spark))
    assert_rows_equal(
        replay(job, [initial_df, make_batch(), make_batch("2:0:0", "0:59:59")]),
        [("a", 3599, 10200, 8, 800.0)],
    )
    assert job.runs.batches.read([0]).count() == 3 and job.runs.read().count() == 2


def test_burst_spans_batches_at_exact_session_gap(spark, tmp_path):
    times = ("1:0:0", "1:30:0", "2:0:0", "2:30:1")
    batches = [
        make_transfers_df(spark, [transfer("a", None, txn_time=time)]) for time in times
    ]
    job = ActivityBursts(spark, str(tmp_path), make_rates_df(spark))
    assert_rows_equal(replay(job, batches), [("a", 3600, 7200, 3, 300.0)])


def test_lookback_covers_thirty_days_regardless_of_arrival_order(spark, tmp_path):
    transfers_df = make_transfers_df(
        spark, [transfer("a", None, txn_date=day) for day in (9, 10, 40, 41)]
    )
    alert_df = create_small_df(spark, [("a", 40)], "acct string, alert_day int")
    empty_df = alert_df.limit(0)
    job = AlertLookback(spark, str(tmp_path), make_rates_df(spark))
    assert_rows_equal(
        replay(job, [transfers_df] * 3, [empty_df, alert_df, alert_df]),
        [("a", 40, 0, 6, 0.0, 600.0)],
    )
    assert_rows_equal(job.case_legs.read().select("txn_date"), [(10,), (40,)] * 3)


def test_new_case_reads_only_batches_overlapping_lookback_window(
    spark, tmp_path, monkeypatch
):
    days_by_batch = ([1], [400], [2, 390], [100], [])
    batches = [
        make_transfers_df(spark, [transfer("a", None, txn_date=day) for day in days])
        for days in days_by_batch
    ]
    alerts_df = create_small_df(
        spark, [("a", 1), ("a", 400)], "acct string, alert_day int"
    )
    job = AlertLookback(spark, str(tmp_path), make_rates_df(spark))
    job.cases.snapshot_every = job.periods.snapshot_every = 3
    read_calls, original_read = [], job.transfers.read

    def spy_read(batch_ids):
        read_calls.append(batch_ids)
        return original_read(batch_ids)

    monkeypatch.setattr(job.transfers, "read", spy_read)
    result_df = replay(
        job, batches, [*[alerts_df.where("alert_day = 1")] * 4, alerts_df]
    )
    assert_rows_equal(
        result_df, [("a", 1, 0, 1, 0.0, 100.0), ("a", 400, 0, 2, 0.0, 200.0)]
    )
    assert read_calls == [[0], [1], [2], [3], [4], [1, 2]]
    assert job.cases.batches.current() == job.periods.batches.current() == [3, 4]


def test_late_rows_and_rows_without_event_time_are_quarantined(spark, tmp_path):
    rows = [
        transfer("punctual", "b", load_day=4),
        transfer("late", "b", load_day=5),
        transfer("no day", "b", txn_date=None),
        transfer("no time", "b", txn_time="", load_day=9),
    ]
    job = HourlyVolume(spark, str(tmp_path), make_rates_df(spark))
    assert_rows_equal(
        replay(job, [make_transfers_df(spark, rows)]), [(1, 12, 1, 100.0, 1)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "set_aside")).select("from_acct", "reason"),
        [("late", "too_late"), ("no day", "untimed"), ("no time", "untimed")],
    )


@pytest.mark.parametrize("whole_bytes", [10, 10_000])
def test_each_upload_is_processed_exactly_once(spark, file, tmp_path, whole_bytes):
    line = "A,01,b,01,N,5,1,01:00:00,TWD,03"
    uploads = {
        "1.csv": f"{HEADER}\n{line}\nshort\n",
        "a b/[2].csv": f"x,{HEADER}\n,{line}",
    }
    watchlist = Watchlist.from_alerts(make_accounts_df(spark, "a"))
    job = UploadScreening(spark, str(tmp_path / "out"), watchlist)
    for name, body in uploads.items():
        file(f"landing/{name}", body)
        for _ in range(2):
            job.catch_up(
                read_upload_stream(
                    spark, f"{tmp_path}/landing", whole_bytes=whole_bytes
                )
            )
    assert_rows_equal(
        job.result().select("from_acct", "txn_amt", "route"),
        [("a", 5.0, "from_only")] * 2,
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(
        quarantine_df.drop("file_name", "batch"), [(3, "bad_width", "short")]
    )


@pytest.fixture
def landed(awkward_dir, tmp_path):
    """Provide a function that copies a table to its own landing directory and returns that path."""

    def copy_to_landing(table_name):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{awkward_dir}/{table_name}.parquet", tmp_path / table_name)
        return str(tmp_path / table_name)

    return copy_to_landing


def test_stream_runs_from_cli(spark, awkward_dir, landed, tmp_path):
    dir_args = ["--landing", landed("transfers"), "--out-dir", str(tmp_path / "out")]
    for _ in range(2):
        main(
            [
                "stream",
                "routes",
                *dir_args,
                "--alerts",
                f"{awkward_dir}/acct_alerts.parquet",
            ]
        )
    _, expected = run_sql_definition("stream_routes", awkward_dir)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/routes")).drop("batch"), expected
    )


def test_stream_reads_two_landing_directories(spark, tables, landed, tmp_path):
    dir_args = (landed("transfers"), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="rates, alert_landing"):
        run_stream(spark, "lookback", *dir_args, rates=tables.rates)
    inputs = {"rates": tables.rates, "alert_landing": landed("acct_alerts")}
    job = run_stream(spark, "lookback", *dir_args, **inputs)
    assert_rows_equal(
        job.result(), run_sql_definition("stream_alert_lookback", tables.folder)[1]
    )


def test_running_job_stops_when_a_sink_fails(
    spark, tables, landed, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "write_text", lambda *_: 1 / 0)
    dir_args = (landed("transfers"), str(tmp_path / "out"))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_stream(
            spark, "hourly-volume", *dir_args, every="1 second", rates=tables.rates
        )
    assert not spark.streams.active


def test_resuming_output_without_checkpoint_raises(spark, tmp_path):
    transfers_df = make_transfers_df(spark, [transfer("a", "b")])
    replay(
        LiveFeatures(spark, str(tmp_path / "first"), make_rates_df(spark)),
        [transfers_df],
    )
    shutil.copytree(tmp_path / "first/accounts", tmp_path / "copy/accounts")
    with pytest.raises(FileNotFoundError, match="has no checkpoint"):
        replay(
            LiveFeatures(spark, str(tmp_path / "copy"), make_rates_df(spark)),
            [transfers_df],
        )
