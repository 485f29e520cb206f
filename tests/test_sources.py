"""Tests for reading source files, reporting invalid files, and writing tables.

The malformed files and misspelled IDs are synthetic test data.
"""

import json

import pytest

from acctlens.plans.scratch import create_small_df
from acctlens.sources import lists
from acctlens.sources.batches import BatchTable, KeyedTable
from acctlens.sources.rates import parse_rate_sheets, read_rates
from acctlens.sources.sinks import read_features, write_table
from acctlens.sources.specs import FeatureSpec, read_feature_spec
from acctlens.sources.tables import Tables
from acctlens.sources.transfers import read_transfers
from acctlens.sources.uploads import WHOLE_FILE_BYTES, validate_folder, load_uploads
from tests.awkward import BOM, HEADER
from tests.helpers import (
    make_accounts_df,
    assert_rows_equal,
    collect_by_key,
    make_files_df,
)

CSV_LINE = "007,01,b,02,N,10.5,3,01:00:00,TWD,03"
PARSED_ROW = ("007", "01", "b", "02", "N", 10.5, 3, "01:00:00", "TWD", "03")


def _reverse_fields(line):
    return ",".join(line.split(",")[::-1])


def test_bulk_csv_maps_columns_by_name_with_declared_types(spark, file):
    edge_case_line = '"a,""x""",NA, b,,NULL,nan,3/14,,,3'
    path = file(
        "t.csv", f"{BOM}memo,{HEADER}\r\nm,{CSV_LINE}\r\nm,{edge_case_line}\r\n"
    )
    assert_rows_equal(
        read_transfers(spark, path).drop("memo"),
        [PARSED_ROW, ('a,"x"', None, " b", *[None] * 6, "3")],
    )


def test_bulk_csv_supports_custom_null_tokens(spark, file):
    path = file("t.csv", f"{HEADER}\nNA,,n'a,01,N,\\N,1,01:00:00,TWD,03")
    row = read_transfers(spark, path, null_tokens=["\\N", "n'a"]).first()
    assert row[:6] == ("NA", None, None, "01", "N", None)


def test_bulk_csv_raises_on_missing_or_invalid_input(spark, file, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_transfers(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="txn_amt"):
        read_transfers(spark, file("renamed.csv", HEADER.replace("txn_amt", "TXN_AMT")))
    bad_amount_path = file("words.csv", f"{HEADER}\n{CSV_LINE.replace('10.5', 'ten')}")
    with pytest.raises(ValueError, match="words.csv: bad_amount .*,ten,"):
        read_transfers(spark, bad_amount_path)
    with pytest.raises(Exception, match="not a number: ten"):
        read_transfers(spark, spark.read.csv(bad_amount_path, header=True)).collect()
    file("mixed/a.csv", f"{HEADER}\n{CSV_LINE}")
    file("mixed/b.csv", f"{_reverse_fields(HEADER)}\n{_reverse_fields(CSV_LINE)}")
    with pytest.raises(ValueError, match="header of .* differs"):
        read_transfers(spark, str(tmp_path / "mixed"))


def test_large_export_is_split_and_drops_only_first_header(
    spark, file, tmp_path, as_if_huge
):
    path = file("big.csv", "\n".join([HEADER, *[CSV_LINE] * 2000, "", HEADER, " "]))
    transfers_df = read_transfers(spark, path, quarantine_dir=str(tmp_path))
    assert len(transfers_df.inputFiles()) > 4
    assert_rows_equal(transfers_df, [PARSED_ROW] * 2000)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("file_name"),
        [("bad_amount", HEADER), ("too_few_fields", " ")],
    )


def test_large_upload_is_split_and_preserves_line_numbers(
    spark, file, tmp_path, as_if_huge
):
    file(
        "in/big.csv",
        "\r\n".join(
            [HEADER, *(CSV_LINE[n % 3 :] + "," * (n % 2) for n in range(2000))]
        ),
    )
    file("in/small.csv", f"{HEADER}\n{CSV_LINE}")
    assert_rows_equal(
        *(
            validate_folder(spark, str(tmp_path / "in"), limit)
            for limit in (1000, 10**6)
        )
    )


@pytest.mark.parametrize("whole_bytes", [0, WHOLE_FILE_BYTES])
def test_uploads_are_stored_or_quarantined_with_a_reason(
    spark, file, tmp_path, whole_bytes
):
    file("in/a.csv", f'{HEADER}\n{CSV_LINE}\n\n{HEADER}\n"{CSV_LINE}\n')
    file(
        "in/day 2/b.csv", f"{BOM}{_reverse_fields(HEADER)}\n{_reverse_fields(CSV_LINE)}"
    )
    file("in/c.csv", "from_acct\nx\n")
    lines_df = validate_folder(spark, str(tmp_path / "in"), whole_bytes)
    accepted_df = load_uploads(lines_df, str(tmp_path / "out"))
    assert_rows_equal(accepted_df.drop("file_name"), [(2, *PARSED_ROW)] * 2)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("file_name"),
        [
            (4, "bad_amount", HEADER),
            (5, "bad_width", f'"{CSV_LINE}'),
            (1, "missing_columns", "from_acct"),
            (2, "missing_columns", "x"),
        ],
    )


@pytest.mark.parametrize(
    ("name", "body", "ids"),
    [
        ("a.TXT", " 007\t\r\n\nNA\nacct", ["007", "NA", "acct"]),
        ("a.list", "", []),
        ("a.csv", f"{BOM}day,acct\r\n1,007\r\n2,NA\r\n3, b\r\n", ["007", " b"]),
        ("a.dat", "holder,ACCT\nx,y\n", ["x"]),
        ("a.csv", "", []),
        (
            "a.csv",
            'acct,note\n"open,x\n"a,b"\n\nc,d,e\n \nacct\n',
            ["a,b", "c", " ", "acct"],
        ),
        ("a.csv", "ACCT,,acct,acct\nw,x,y,z\nv\n", ["y"]),
        ("a.csv", '"acct\nx\n', []),
    ],
)
def test_account_lists(spark, file, name, body, ids):
    assert_rows_equal(lists.read_account_list(spark, file(name, body)), zip(ids))
    assert_rows_equal(
        lists.parse_account_lists(make_files_df(spark, {name: body})).select("acct"),
        zip(ids),
    )


def test_account_list_is_optional_but_missing_file_raises(spark, tmp_path):
    assert lists.read_account_list(spark, None) is None
    with pytest.raises(FileNotFoundError):
        lists.read_account_list(spark, str(tmp_path / "absent.txt"))


def test_alerts_require_known_key_column(spark, file):
    assert_rows_equal(
        lists.read_alerts(spark, file("a.csv", "to_acct,id,account\nx,y,z")), [("z",)]
    )
    with pytest.raises(ValueError, match="none of the columns"):
        lists.read_alerts(spark, file("b.csv", "holder\nx"))


def test_roster_preserves_order_across_partitions(spark, file, as_if_huge):
    ids = [f"{number % 9000:07}" for number in range(20_000, 0, -1)]
    roster_df = lists.read_roster(spark, file("r.csv", "\n".join(["acct", "NA", *ids])))
    assert [acct for _, acct in sorted(roster_df.collect())] == ids
    with pytest.raises(ValueError, match="acct"):
        lists.read_roster(spark, file("s.csv", "account\nx"))


def test_multi_file_roster_is_numbered_in_file_name_order(spark, file, tmp_path):
    file("roster/1.csv", "acct\nb\n")
    file("roster/2.csv", "acct\nlonger\nNA\nb\n")
    assert_rows_equal(
        lists.read_roster(spark, str(tmp_path / "roster")),
        [(1, "b"), (2, "longer"), (3, "b")],
    )
    input_df = create_small_df(spark, [("z",), (None,), ("a",)], "acct string")
    assert_rows_equal(lists.read_roster(spark, input_df), [(1, "z"), (2, "a")])


def test_invalid_list_files_are_reported(spark, awkward_dir):
    files_df = Tables(spark, awkward_dir).list_files
    assert_rows_equal(
        lists.parse_alert_files(files_df).problems.drop("reason"),
        [
            ("e.csv", "error"),
            ("g.csv", "error"),
            ("f.csv", "warning"),
            ("g.csv", "warning"),
        ],
    )
    assert_rows_equal(
        lists.parse_roster_files(files_df).problems,
        (
            (name, "error", "no column named acct")
            for name in ("d.dat", "e.csv", "g.csv")
        ),
    )


def test_stored_report_lists_every_problem(spark, tmp_path, caplog):
    bodies = {f"{n}.csv": "holder\nx" if n < 50 else "acct\n" for n in range(55)}
    lists.parse_alert_files(make_files_df(spark, bodies)).reported(str(tmp_path))
    problems = [("error", "no account column to label by")] * 50
    problems += [("warning", "the watchlist is empty")] * 5
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/problems"),
        ((name, *problem) for name, problem in zip(bodies, problems)),
    )
    assert caplog.messages == [
        f"{count}, listed by file and reason in {tmp_path}/problems"
        for count in ("50 errors", "5 warnings")
    ]


def test_rate_sheet_rejects_trailing_content_after_json(spark):
    suffixes = [
        '], "x": [1',
        ', "x": 1',
        ", {}",
        '], "closed": true} ',
        ', "closed": true} ',
        " ",
    ]
    sheets_df = make_files_df(
        spark, {suffix: '{"rates": {}}' + suffix for suffix in suffixes}
    )
    assert_rows_equal(parse_rate_sheets(sheets_df).rows.select("file_name"), [(" ",)])


def test_rate_sheets(spark, file, awkward_dir):
    quotes_df, problems_df = parse_rate_sheets(Tables(spark, awkward_dir).rate_sheets)
    assert (
        quotes_df.select("file_name").distinct().count() == 4
        and problems_df.count() == 8
    )
    sheet_path = file(
        "fx.json", '{"rates": {\n"JPY": {"unit": "per_100", "twd": 20}\n}}'
    )
    assert_rows_equal(
        read_rates(spark, sheet_path), [("JPY", "per_100", 20.0), ("TWD", "per_1", 1.0)]
    )
    with pytest.raises(ValueError, match="twd for JPY"):
        read_rates(spark, file("gap.json", '{"rates": {"JPY": {"unit": "per_100"}}}'))


def test_feature_specs(spark, file):
    raw_spec = {"features": {"numeric": ["a"]}, "id_cols": ["acct"], "note": 1}
    spec = read_feature_spec(spark, file("spec.json", json.dumps(raw_spec)))
    assert spec == FeatureSpec(
        numeric=("a",), categorical=(), label=None, id_cols=("acct",)
    )
    with pytest.raises(ValueError, match="not a JSON object"):
        read_feature_spec(spark, file("cut.json", '{"features": '))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_feature_table_round_trip_preserves_types_and_values(
    spark, tmp_path, file_format
):
    features_df = create_small_df(
        spark,
        [
            ("007", 1, None, "03", 0),
            ("", 2**40, 1 / 3, "nan", 1),
            (' a,"b" ', 3, 1e-20, "", 0),
            ("two\nlines\n", 1, 0.0, "03", 1),
        ],
        "acct string, txn_count long, hour_mean double, channel_type_mode string, label int",
    )
    assert write_table(features_df, str(tmp_path), "features", file_format) == 4
    restored_df = read_features(spark, str(tmp_path / "features"))
    assert restored_df.dtypes == features_df.dtypes
    assert sorted(restored_df.collect()) == sorted(features_df.collect())


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    write_table(make_accounts_df(spark, "half written"), str(tmp_path), "batch=5")
    with pytest.raises(FileNotFoundError):
        table.read()
    for acct in ("first try", "second try"):
        table.write(5, make_accounts_df(spark, acct))
    assert_rows_equal(table.read(), [("first try", 5)])
    with pytest.raises(ValueError, match="cannot follow"):
        table.write(4, make_accounts_df(spark, "too late"))


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["acct"], removed="n < 0", snapshot_every=2
    )
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": -1}, {"c": 3}, {"a": 4, "b": 4}, {}]
    ):
        table.upsert(
            batch_id, create_small_df(spark, updates.items(), "acct string, n int")
        )
        expected = {acct: n for acct, n in (expected | updates).items() if n >= 0}
        assert_rows_equal(table.read(), expected.items())
        assert len(table.batches.current()) <= 2
    assert list(
        collect_by_key(table.read(matching=make_accounts_df(spark, "c", "c", "z")))
    ) == ["c"]
