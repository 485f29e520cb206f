"""Small test tables with a high density of edge cases.

All data is synthetic, including the misspelt ids and malformed files.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from acctlens.schemas import (
    ALERT_SCHEMA,
    DELIVERED_TRANSFER_SCHEMA,
    RATE_SCHEMA,
    RAW_FILE_SCHEMA,
    TRANSFER_SCHEMA,
)
from tests.helpers import RATES, transfer

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ",".join(TRANSFER_SCHEMA)

SCHEMAS = {
    "transfers": DELIVERED_TRANSFER_SCHEMA,
    "fx_rates": RATE_SCHEMA,
    "acct_alerts": ALERT_SCHEMA,
    "acct_roster": {"pos": "bigint", "acct": "string"},
    "score_log": {"acct": "string", "model_name": "string", "prob": "double"},
    **dict.fromkeys(
        ["transfer_files", "list_files", "rate_sheets", "feature_specs"],
        RAW_FILE_SCHEMA,
    ),
}

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}

_PLAIN_IDS = [f"a{number}" for number in range(60)]
_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "nan",
    "A1",
    " a2\t",
    "a\N{ZERO WIDTH SPACE}3",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}4",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "E\N{COMBINING ACUTE ACCENT}",
    "o'brien\\",
    "\N{GRINNING FACE}",
    "x" * 3000,
]


def _transfers(rng: random.Random) -> list[tuple]:
    def random_account_id() -> str | None:
        return rng.choice(_EDGE_CASE_IDS if rng.random() < 0.2 else _PLAIN_IDS)

    rows = []
    for _ in range(900):
        day = rng.choice([1, 2, 3, 8, 9, 10, 40, 41, 72, 93, 100])
        time = f"{rng.choice([0, 5, 6, 23])}:{rng.choice(['0', '15', '30', '59'])}:00"
        rows.append(
            transfer(
                "hub" if rng.random() < 0.35 else random_account_id(),
                "hub" if rng.random() < 0.1 else random_account_id(),
                is_self_txn=rng.choice(["N"] * 12 + ["Y", "y", "N ", "UNK", None]),
                txn_amt=rng.choice(
                    [round(rng.lognormvariate(5, 2), 2)] * 6 + [80.1, 0.0, -5.0]
                ),
                txn_date=rng.choice([day] * 20 + [None]),
                txn_time=rng.choice(
                    [time] * 20 + [None, "", "24:00:00", "03:15", "01:00:00\n"]
                ),
                currency_type=rng.choice(
                    ["TWD"] * 6 + ["USD", "JPY", "XTS", "usd", "", None]
                ),
                channel_type=rng.choice(["03", "3", "04", "UNK", "", "nan", None]),
                load_day=rng.choice([day] * 6 + [day + 3, day + 4, 119, 120, 125]),
            )
        )
    null_fields = dict.fromkeys(
        ["txn_amt", "txn_date", "txn_time", "channel_type", "is_self_txn"]
    )
    rows += [transfer("blank hub", "blank", **null_fields)] * 40
    rows += [transfer("steady", "a5", txn_amt=80.1)] * 50
    rows += [
        transfer("a6", "a7", txn_amt=amount) for amount in (None, float("nan"), 1.0)
    ]
    rows += [transfer("lone", None), transfer("mirror", "mirror"), transfer(None, None)]
    rows += [transfer("quiet", "a8", **null_fields), transfer("island 1", "island 2")]
    rows += rng.sample(rows, 40)
    # Large transfers at the boundaries of the reporting threshold, day window and tolerance.
    for day, amount in [
        (1, 50_000),
        (1, 49_999),
        (3, 450_000),
        (3, 500_000),
        (6, 499_999),
    ]:
        rows.append(transfer("smurf", "mule", txn_date=day, txn_amt=float(amount)))
    for day, amount in [(1, 99_999), (4, 400_000), (6, 455_000), (10, 499_999)]:
        rows.append(transfer("mule", "smurf", txn_date=day, txn_amt=float(amount)))
    return rows


def _transfer_files() -> dict[str, str]:
    line = "a1,01,A2,02,N,10.5,3,01:00:00,TWD,03"
    return {
        "plain.csv": f"{HEADER}\n{line}\n{line}\n",
        "windows.csv": f"{BOM}{HEADER}\r\n{line}\r\n\r\n{HEADER}\r\n{line}",
        "reversed.csv": "\n".join(
            ",".join(text.split(",")[::-1]) for text in (HEADER, line)
        ),
        "memo.csv": f'memo,{HEADER}\n"a, ""b""",{line}\n"open,{line}\n"{"long " * 9000}",{line}\n',
        "fields.csv": f"""{HEADER}
"007",NA, b ,"",nan,-1e3,3/14,NULL,"NaN",03
a,01,b,01,N,"1,250.00",1,t,TWD,03
a,01,b,01,N, 5,1,t,TWD,03
a,01,b,01,N,,1234567890,t,TWD,03
5" disk,01,"b"c,01,N,5,1,t,TWD,03
{line},surplus
a,01
 
""",
        "upper.csv": f"{HEADER.upper()}\n{line}\n",
        "late header.csv": f"\n{HEADER}\n{line}\n",
        "header only.csv": HEADER,
        "bom only.csv": BOM,
        "empty.csv": "",
    }


_LIST_FILES = {
    "a.txt": " a1 \r\n\r\nNA\n\N{IDEOGRAPHIC SPACE}007\na1\nacct,x",
    "b.LIST": "\n",
    "c.txt.csv": "\r\n".join(
        [
            f"{BOM}note,acct",
            '"x, ""y""",007',
            "short",
            "z, A1 ,more",
            '"open,a9',
            ",NA",
            "w,007",
        ]
    ),
    "d.dat": "id,account\n1,a2\n2,\n",
    "e.csv": "holder,ACCT\nA3,a4\n \n",
    "f.csv": "acct\n",
    "g.csv": "",
    "h.txt\n": "acct\na1",
}


def _rate_sheets() -> dict[str, str]:
    def build_sheet_json(**quotes: tuple) -> str:
        rates = {
            code: {"unit": unit, "twd": twd} for code, (unit, twd) in quotes.items()
        }
        return json.dumps({"base_currency": "USD", "rates": rates}, indent=1)

    valid_json = build_sheet_json(
        USD=("per_1", 31), JPY=("per_100", 21.5), usd=("PER_1", 9.0)
    )
    return {
        "good.json": valid_json,
        "off par.json": build_sheet_json(TWD=("per_1", 1.25)),
        "repeated.json": valid_json.replace('"usd"', '"USD"'),
        "no rates.json": build_sheet_json(),
        "text price.json": build_sheet_json(USD=("per_1", "31")),
        "number unit.json": build_sheet_json(USD=(1, 31)),
        "bare entry.json": '{"rates": {"USD": 31}}',
        "list.json": '{"rates": []}',
        "wrapped.json": f"[{valid_json}]",
        "trailing.json": valid_json + " x",
        "cut.json": valid_json[:-5],
        "empty.json": "",
    }


def _feature_specs() -> dict[str, str]:
    def build_spec_json(numeric: list[str], categorical: list[str], **extra) -> str:
        return json.dumps(
            {"features": {"numeric": numeric, "categorical": categorical}, **extra}
        )

    valid_json = build_spec_json(
        ["hour_mean", "txn_count"], ["channel_type_mode", "txn_count"], label="label"
    )
    return {
        "good.json": valid_json,
        "label dropped.json": build_spec_json(
            ["amt_twd_std"], [], label="label", drop=["label", "unknown"]
        ),
        "other label.json": build_spec_json([], ["unique_channel"], label="target"),
        "text as number.json": build_spec_json(["channel_type_mode"], []),
        "unknown.json": build_spec_json(["txn_count", "age"], []),
        "drops its own.json": build_spec_json(["txn_count"], [], drop=["txn_count"]),
        "bare.json": "{}",
        "wrapped.json": f"[{valid_json}]",
        "cut.json": valid_json[:-5],
    }


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write every table as Parquet, leaving it empty if no rows are provided."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    alerted_ids = [
        "a1",
        "a1",
        "A2",
        " a3",
        "a9",
        "a10",
        "a11",
        "a12",
        "ghost",
        "mirror",
        "",
        " ",
        None,
    ]
    roster = [
        None,
        "hub",
        "a1",
        "a1",
        "A1",
        "ghost",
        "lone",
        "mirror",
        "blank",
        "quiet",
        "007",
        "",
    ]
    probs = [0.0, 0.1, 0.3, 0.3, 0.5, 0.7, 0.9, 1.0, None, float("nan"), 1.5, -0.1]
    scores = [
        (acct, model, rng.choice(probs) if model == "coarse" else rng.random())
        for model in ("coarse", "fine", "Fine")
        for acct in rng.sample(
            _PLAIN_IDS + _EDGE_CASE_IDS[1:] + [f"z{n}" for n in range(80)], 130
        )
    ]
    scores += [
        ("a20", "no positives", 0.2),
        ("a1", "no negatives", 0.6),
        ("a2", "failed", None),
    ]
    return write_tables(
        output_dir,
        transfers=_transfers(rng),
        fx_rates=RATES,
        acct_alerts=[
            (acct, rng.choice([None, 9, 30, 40, 70, 90, 91, 120]))
            for acct in alerted_ids
        ]
        + [("a13", 100), ("a13", 100), ("a13", 40), ("a14", 100), ("a15", None)],
        acct_roster=[(10 * index, acct) for index, acct in enumerate(roster)][::-1],
        score_log=scores + scores[:20],
        transfer_files=_transfer_files().items(),
        list_files=_LIST_FILES.items(),
        rate_sheets=_rate_sheets().items(),
        feature_specs=_feature_specs().items(),
    )
