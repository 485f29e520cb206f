"""End-to-end job tests covering file inputs, output directories and reruns after a failure.

The transfers and their malformed IDs are synthetic test data.
"""

import json
import logging
import math
import re
from pathlib import Path

import pytest

from acctlens.cli import main
from acctlens.features.profiles import BATCH
from acctlens.jobs import queries
from acctlens.jobs.audit import REPORT, audit_inputs
from acctlens.jobs.datasets import PREDICT, TRAIN, VALID, build_datasets
from acctlens.jobs.deliveries import merge_delivery
from acctlens.jobs.scoring import predict_accounts, publish_decisions
from acctlens.jobs.screening import RoutedStore, screen_transactions
from acctlens.jobs.workflow import build_train_score
from acctlens.learning.params import BoostingParams
from acctlens.operators.screening import Watchlist
from acctlens.plans.scratch import create_small_df
from acctlens.sources.sinks import read_features
from acctlens.sources.specs import FeatureSpec
from tests.awkward import BOM, HEADER
from tests.helpers import (
    make_accounts_df,
    assert_rows_equal,
    collect_by_key,
    make_files_df,
    plan_of,
    run_sql_definition,
    transfer,
    make_transfers_df,
)

TINY_BOOSTING_PARAMS = BoostingParams(
    max_rounds=2, num_leaves=2, min_child_samples=1, feature_share=1
)

MALFORMED_LINES = {
    "too_many_fields": "a,01,b,02,N,1,250.00,3,01:00:00,TWD,03",
    "too_few_fields": "a,01",
    "unclosed_quote": 'a,01,"b,02,N,5,3,01:00:00,TWD,03',
    "bad_amount": 'a,01,b,02,N,"1,250.00",3,01:00:00,TWD,03',
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> dict[str, str]:
    """Write inputs for 40 accounts paying a shop; the first 10 pay at night in USD and are alerted."""
    payments = [
        f"{n:03},01,shop,02,N,{100 + n},{n + 1},{'02:00:00,USD' if n < 10 else '14:00:00,TWD'},03"
        for n in range(40)
    ]
    spec = {
        "features": {"numeric": ["night_ratio"], "categorical": ["channel_type_mode"]}
    }
    file_contents = {
        "transfers.csv": "\r\n".join([BOM + HEADER, *payments]),
        "rates.json": json.dumps({"rates": {"USD": {"unit": "per_1", "twd": 30}}}),
        "alerts.csv": "\n".join(["account", *(f"{n:03}" for n in range(10))]),
        "cohort.csv": "acct\n039\n000\nghost\n039\n",
        "spec.json": json.dumps(
            {**spec, "label": "label", "id_cols": ["acct", "case_no"]}
        ),
    }
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, content in file_contents.items():
        (input_dir / name).write_bytes(content.encode())
    return {name.partition(".")[0]: str(input_dir / name) for name in file_contents}


def _run_cli(*args, **options):
    main(
        [
            *args,
            *(f"--{key.replace('_', '-')}={value}" for key, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def trained(spark, inputs, tmp_path_factory) -> str:
    """Build CSV feature tables and train a model via the CLI, returning the output directory."""
    out_dir = tmp_path_factory.mktemp("run")
    sources = {name: inputs[name] for name in ("transfers", "rates", "alerts")}
    account_lists = dict.fromkeys(["exclude", "predict"], inputs["cohort"])
    _run_cli("build", **sources, **account_lists, out_dir=out_dir, file_format="csv")
    hyperparams = {
        "max_rounds": 2,
        "num_leaves": 2,
        "min_child_samples": 1,
        "pos_weight": "auto",
    }
    table_paths = {"train": out_dir / TRAIN, "valid": out_dir / VALID}
    _run_cli(
        "train", **table_paths, spec=inputs["spec"], out_dir=out_dir, **hyperparams
    )
    return str(out_dir)


def test_roster_order_is_recoverable_from_scoring_output(
    spark, inputs, trained, tmp_path
):
    sources = {"transfers": inputs["transfers"], "rates": inputs["rates"]}
    result = predict_accounts(
        spark, trained, str(tmp_path), roster=inputs["cohort"], **sources
    )
    output_rows = sorted(spark.read.parquet(str(tmp_path / "predict_raw")).collect())
    assert [row.acct for row in output_rows] == [
        "039",
        "000",
        "ghost",
        "039",
    ] and result.scored == 4

    prob = output_rows[0].prob
    single_account_result = predict_accounts(
        spark,
        trained,
        str(tmp_path),
        acct="039",
        threshold=prob,
        profile=BATCH,
        **sources,
    )
    assert_rows_equal(
        single_account_result.rows.select("acct", "prob", "label"), [("039", prob, 1)]
    )
    assert spark.read.parquet(str(tmp_path / "predict")).count() == 1


def test_scoring_rejects_incomplete_requests(spark, inputs, trained, tmp_path):
    features_df = read_features(spark, f"{trained}/{PREDICT}")
    sources = {"transfers": inputs["transfers"], "rates": inputs["rates"]}
    for request, message in [
        (sources, "give a feature table"),
        ({"acct": "000", "rates": inputs["rates"]}, "needs transfers and rates"),
        ({"roster": inputs["alerts"], **sources}, "missing from the roster: acct"),
        ({"features": features_df.drop("night_ratio")}, "night_ratio"),
        ({"features": features_df, "spec": FeatureSpec()}, "other features"),
    ]:
        with pytest.raises(ValueError, match=message):
            predict_accounts(spark, trained, str(tmp_path), **request)


def test_build_allows_omitted_lists_but_rejects_empty_predict_list(
    spark, inputs, file, tmp_path
):
    paths = (inputs["transfers"], inputs["rates"], inputs["alerts"], str(tmp_path))
    assert build_datasets(spark, *paths, valid_ratio=0.5) == {TRAIN: 20, VALID: 21}
    with pytest.raises(ValueError, match="predict list names no account"):
        build_datasets(spark, *paths, predict=file("none.txt", "\n \n"))


def test_cli_reports_missing_input_path(spark, inputs, tmp_path):
    with pytest.raises(SystemExit, match="no data at .*none.csv"):
        _run_cli(
            "screen",
            transfers=tmp_path / "none.csv",
            alerts=inputs["alerts"],
            out_dir="out",
        )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_screening_overwrites_all_route_partitions(
    spark, inputs, file, tmp_path, caplog, file_format
):
    def run_screening(alerts_path):
        transfers_path = inputs["transfers"]
        summary = screen_transactions(
            spark, transfers_path, alerts_path, str(tmp_path), file_format
        )
        return summary, sorted(
            path.name for path in (tmp_path / "routes").glob("route=*")
        )

    watchlist_path = file("listed.csv", "holder,day\n SHOP ,1\n007,2\n7,3\n")
    assert run_screening(watchlist_path) == (
        (3, 40, 1, 0, 39, 0, 40, 0),
        ["route=both", "route=to_only"],
    )
    assert run_screening(file("empty.csv", "acct\n")) == (
        (0, 40, 0, 0, 0, 40, 40, 0),
        ["route=neither"],
    )
    assert "watchlist is empty" in caplog.text
    assert (tmp_path / "listed.csv").exists()


def test_rescreening_matches_full_screening_and_is_idempotent(spark, tmp_path):
    # Normalization is not idempotent for this ID: a second pass would change it again.
    unstable_id = "e\N{ZERO WIDTH SPACE}\N{COMBINING ACUTE ACCENT}"
    edges = [("A", "b"), ("A", "b"), ("b", "c"), ("c", None), (unstable_id, "c")]
    transfers_df = make_transfers_df(spark, [transfer(*edge) for edge in edges])
    store = RoutedStore(spark, str(tmp_path))
    store.replace(
        Watchlist.from_alerts(make_accounts_df(spark, "a", unstable_id)).route(
            transfers_df
        )
    )
    expanded_watchlist = Watchlist.from_alerts(
        make_accounts_df(spark, "a", unstable_id, "B")
    )
    assert [store.rescreen(expanded_watchlist).count() for _ in range(2)] == [3, 0]
    assert store.table.committed() == [0, 1]
    assert_rows_equal(store.read(), expanded_watchlist.route(transfers_df))


def test_rescreening_applies_watchlist_additions_and_removals(spark, tmp_path):
    transfers_df = make_transfers_df(
        spark, [transfer(*edge) for edge in ("ab", "ab", "bc", "cc", "de", "ef")]
    )
    store = RoutedStore(spark, str(tmp_path), snapshot_every=4)
    store.replace(Watchlist.from_alerts(make_accounts_df(spark)).route(transfers_df))
    for watchlist_ids, expected_rows_written in [
        ("a", 2),
        ("ac", 2),
        ("b", 4),
        ("bf", 6),
        ("b", 1),
    ]:
        watchlist = Watchlist.from_alerts(make_accounts_df(spark, *watchlist_ids))
        store.rescreen(watchlist)
        assert_rows_equal(store.read(), watchlist.route(transfers_df))
        assert (
            store.table.read(store.table.committed()[-1:]).count()
            == expected_rows_written
        )
    assert re.search(
        "PartitionFilters: .*= both", plan_of(store.read().where("route = 'both'"))
    )


def test_concurrent_commit_does_not_drop_rows_from_read(spark, tmp_path, monkeypatch):
    transfers_df = make_transfers_df(spark, [transfer("a", "b")])
    store = RoutedStore(spark, str(tmp_path))
    store.replace(Watchlist.from_alerts(make_accounts_df(spark)).route(transfers_df))
    store.rescreen(Watchlist.from_alerts(make_accounts_df(spark, "a")))
    batch_listings = iter([[0], [0, 1]])
    monkeypatch.setattr(store.table, "current", lambda: next(batch_listings))
    assert_rows_equal(store.read().select("route"), [("neither",)])


def test_cli_rescreen_updates_routes(spark, inputs, file, tmp_path):
    out_dir = tmp_path / "store"
    _run_cli(
        "rescreen",
        transfers=inputs["transfers"],
        alerts=inputs["alerts"],
        out_dir=out_dir,
    )
    _run_cli("rescreen", alerts=file("more.txt", "000\nSHOP"), out_dir=out_dir)
    routed_df = RoutedStore(spark, str(out_dir)).read()
    assert_rows_equal(
        routed_df.groupBy("route").count(), [("both", 1), ("to_only", 39)]
    )


def test_tuned_model_is_saved_and_explained(spark, inputs, trained, tmp_path):
    table_paths = {"train": f"{trained}/{TRAIN}", "valid": f"{trained}/{VALID}"}
    param_grid = {"leaf_counts": 2, "leaf_minimums": 1, "max_rounds": 2}
    _run_cli("tune", **table_paths, **param_grid, spec=inputs["spec"], out_dir=tmp_path)
    _run_cli(
        "explain", model_dir=tmp_path, features=f"{trained}/{PREDICT}", out_dir=tmp_path
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "explanations")).select(
            "acct", "feature", "direction"
        ),
        [("000", "night_ratio", "up"), ("039", "night_ratio", "down")],
    )


def test_merge_delivery_is_idempotent(spark, inputs, tmp_path):
    sources = {name: inputs[name] for name in ("transfers", "rates")}
    for day in (40, 41):
        _run_cli("merge", **sources, load_day=day, out_dir=tmp_path)
    shop = collect_by_key(
        merge_delivery(spark, **sources, load_day=41, out_dir=str(tmp_path))
    )["shop"]
    assert (shop.txn_count, shop.unique_counterparty, shop.last_load_day) == (
        80,
        40,
        41,
    )


def test_cli_load_uploads_accepts_transfers_and_quarantines_other_files(
    spark, inputs, tmp_path
):
    _run_cli("load-uploads", uploads=Path(inputs["transfers"]).parent, out_dir=tmp_path)
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == 40
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined_df.select("file_name").distinct().count() == len(inputs) - 1


def test_publish_decisions_overwrites_previous_model_output(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "acctlens")
    for model_name in ("old", "new"):
        scores = [(model_name, "a", 0.5), (model_name, "b", 0.49)]
        scores_df = create_small_df(
            spark, scores, "model_name string, acct string, prob double"
        )
        publish_decisions(scores_df, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "predict")),
        [("a", 1, "new"), ("b", 0, "new")],
    )
    assert "new at threshold 0.5: 1 flagged of 2 scored" in caplog.messages


def test_cli_runs_predefined_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "transfer_file_audit",
            "--tables",
            awkward_dir,
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "transfer_file_audit")).count() == 10


@pytest.mark.parametrize("command", ["build", "score", "screen", "merge"])
def test_malformed_lines_fail_job_unless_quarantined(
    spark, inputs, trained, file, tmp_path, command
):
    valid_csv = Path(inputs["transfers"]).read_text()
    transfers_path = file(
        "dirty.csv", "\n".join([valid_csv, *MALFORMED_LINES.values()])
    )
    options = {"transfers": transfers_path, "out_dir": tmp_path / "out"} | {
        "build": {"rates": inputs["rates"], "alerts": inputs["alerts"]},
        "score": {"rates": inputs["rates"], "model_dir": trained, "acct": "a"},
        "screen": {"alerts": inputs["alerts"]},
        "merge": {"rates": inputs["rates"], "load_day": 1},
    }[command]
    _run_cli(command, "--quarantine", **options)
    [quarantine_dir] = tmp_path.rglob("quarantine")
    assert_rows_equal(
        spark.read.parquet(str(quarantine_dir)).drop("file_name"),
        MALFORMED_LINES.items(),
    )

    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(
        SystemExit, match="dirty.csv: too_many_fields .*1,250.00.*4 malformed"
    ):
        _run_cli(command, **options)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_screening_counts_quarantined_lines_and_preserves_nan(
    spark, inputs, file, tmp_path
):
    transfers_path = file("dirty.csv", "\n".join([HEADER, *MALFORMED_LINES.values()]))
    out_dir = str(tmp_path)
    summary = screen_transactions(
        spark, transfers_path, inputs["alerts"], out_dir, quarantine=True
    )
    assert (summary.total_rows, summary.check_sum, summary.quarantined) == (4, 0, 4)

    transfers_df = make_transfers_df(spark, [transfer("a", "b", txn_amt=math.nan)])
    screen_transactions(spark, transfers_df, inputs["alerts"], out_dir)
    assert math.isnan(spark.read.parquet(f"{out_dir}/routes").first().txn_amt)
    assert spark.read.parquet(f"{out_dir}/quarantine").isEmpty()


def test_rebuild_clears_stale_predict_table(spark, inputs, tmp_path):
    paths = (inputs["transfers"], inputs["rates"], inputs["alerts"], str(tmp_path))
    for predict_path, expected_count in [(inputs["cohort"], 2), (None, 0)]:
        build_datasets(spark, *paths, predict=predict_path)
        assert read_features(spark, f"{tmp_path}/{PREDICT}").count() == expected_count


def test_workflow_rebuilds_only_when_input_data_changes(spark, inputs, tmp_path):
    def run_workflow(*ids):
        sources = (
            inputs["transfers"],
            inputs["rates"],
            inputs["alerts"],
            make_accounts_df(spark, *ids),
        )
        return build_train_score(spark, *sources, str(tmp_path), stop_after="build")

    assert [
        run_workflow("001", "002"),
        run_workflow("002", "001"),
        run_workflow("001", "003"),
    ] == [["build"], [], ["build"]]


def test_publish_decisions_reports_every_model(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "acctlens")
    scores_df = spark.range(120).selectExpr(
        "'m' || id AS model_name", "'a' AS acct", "1D AS prob"
    )
    publish_decisions(scores_df, str(tmp_path))
    assert caplog.text.count("1 flagged of 1 scored") == 120
    assert spark.read.parquet(str(tmp_path / "decision_summary")).count() == 120


def test_audit_covers_all_account_lists_and_rate_files(spark, tables_dir):
    report_df = queries.input_file_audit(spark, tables_dir)
    _, expected = run_sql_definition("audited_lists_and_rates", tables_dir)
    assert_rows_equal(report_df.where("used_for != 'spec'").drop("reason"), expected)
    assert report_df.where("isnull(reason) != (status = 'ok')").isEmpty()


def test_audit_validates_specs_and_overwrites_report(spark, tmp_path):
    specs = {
        "ok": json.dumps(
            {"features": {"numeric": ["txn_count"], "categorical": ["acct"]}}
        ),
        "empty": "{}",
        "alien": json.dumps({"features": {"numeric": ["shoe_size"]}}),
        "cut": '{"features":',
    }
    for file_contents in ({"earlier": "{}"}, specs):
        empty_df = make_files_df(spark, {})
        audit_inputs(
            empty_df, empty_df, make_files_df(spark, file_contents), str(tmp_path)
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / REPORT)).select(
            "file_name", "status", "entries"
        ),
        [
            ("ok", "ok", 2),
            ("empty", "empty", 0),
            ("alien", "error", None),
            ("cut", "error", None),
        ],
    )
