"""Tests for row-level SQL expressions, using Python's standard library as the reference.

The malformed IDs and lines are synthetic test data.
"""

import csv
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from acctlens.functions.clock import extract_hour, to_elapsed_seconds
from acctlens.functions.ids import clean_id
from acctlens.functions.text_formats import (
    parse_csv_fields,
    parse_json_object,
    split_lines,
)
from acctlens.plans.scratch import create_small_df

ZERO_WIDTH = "\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def _evaluate_sql_expr(spark, sql_expr, texts):
    df = create_small_df(spark, enumerate(texts), "place int, text string")
    return [value for _, value in sorted(df.selectExpr("place", sql_expr).collect())]


def _reference_clean_text(raw):
    normalized = unicodedata.normalize("NFKC", raw or "")
    return (
        "".join(char for char in normalized if char not in ZERO_WIDTH + BOM)
        .strip()
        .lower()
    )


def test_clean_id_applies_each_normalization_step(spark):
    cases = {
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}\N{FULLWIDTH DIGIT ONE}": "a1",
        f"\N{IDEOGRAPHIC SPACE}Ab{ZERO_WIDTH}C\t": "abc",
        f"{BOM}Id": "id",
        "\N{LATIN SMALL LIGATURE FI}\N{CIRCLED DIGIT ONE}": "fi1",
        f"E{ACUTE}": "\N{LATIN SMALL LETTER E WITH ACUTE}",
        f"e{ZERO_WIDTH}{ACUTE}": f"e{ACUTE}",
        "\x1fx y\x85": "x y",
        "007\n": "007",
        ZERO_WIDTH: "",
        None: "",
    }
    assert _evaluate_sql_expr(spark, clean_id("text"), cases) == list(cases.values())


def test_clean_id_matches_python_for_basic_multilingual_plane(spark):
    characters = (chr(code_point) for code_point in range(0x10000))
    texts = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert _evaluate_sql_expr(spark, clean_id("text"), texts) == [
        _reference_clean_text(text) for text in texts
    ]


_EDGE_CASE_CHARS = f"aI1 \t{ZERO_WIDTH}{ACUTE}\N{GREEK CAPITAL LETTER SIGMA}\N{COMBINING DOT ABOVE}\xa0\xdf"


@few_large_examples
@given(st.lists(st.text(_EDGE_CASE_CHARS, max_size=6), min_size=60, max_size=100))
def test_clean_id_matches_python_for_mixed_characters(spark, texts):
    assert _evaluate_sql_expr(spark, clean_id("text"), texts) == [
        _reference_clean_text(text) for text in texts
    ]


@few_large_examples
@given(st.lists(st.text('a ,"', min_size=1, max_size=9), min_size=60, max_size=100))
def test_parse_csv_fields_matches_python_csv_reader(spark, lines):
    def parse_with_csv_reader(line):
        # An unclosed quote makes the reader consume the next line as part of the same record.
        records = list(csv.reader([line + "\n", "next"]))
        return records[0] if len(records) == 2 else None

    assert _evaluate_sql_expr(spark, parse_csv_fields("text"), lines) == [
        parse_with_csv_reader(line) for line in lines
    ]


def test_parse_csv_fields_does_not_truncate_long_quoted_fields(spark):
    field = 'say "no", ' * 50_000
    line = 'a,"' + field.replace('"', '""') + '",' + '"",' * 20_000
    assert _evaluate_sql_expr(spark, parse_csv_fields("text"), [line]) == [
        ["a", field] + [""] * 20_001
    ]


def test_split_lines_splits_only_on_lf_and_crlf(spark):
    content = f"{BOM}a\r\nb\rc\x85d\n\n{BOM}e"
    assert _evaluate_sql_expr(spark, split_lines("text"), [content]) == [
        ["a", "b\rc\x85d", "", f"{BOM}e"]
    ]


def test_extract_hour_requires_valid_hours_minutes_and_seconds(spark):
    valid_times = {"00:00:00": 0, "5:3:7": 5, "23:59:59": 23}
    invalid_times = [
        "24:00:00",
        "09:61:00",
        "23:59:60",
        "03:15",
        "02:30:00 PM",
        "001:00:00",
        "1:1:1\n",
    ]
    invalid_times += ["", None, "\N{FULLWIDTH DIGIT ONE}:00:00"]
    hours = _evaluate_sql_expr(
        spark, extract_hour("text"), [*valid_times, *invalid_times]
    )
    assert hours == [*valid_times.values(), *[None] * len(invalid_times)]


def test_to_elapsed_seconds_does_not_overflow(spark):
    max_day = 2**31 - 1
    [elapsed_seconds] = _evaluate_sql_expr(
        spark, to_elapsed_seconds(str(max_day), "text"), ["1:2:3"]
    )
    assert elapsed_seconds == (max_day - 1) * 86400 + 3723


def test_parse_json_object_requires_single_well_formed_object(spark):
    texts = [
        '{"n": 1, "more": []}',
        BOM + '\n{"n": 1}\n',
        "{'n': 1}",
        '{"n": 1} {"n": 2}',
    ]
    texts += ['{"n": 1}, {"n": 2}', '{"n": 1}]}', '[{"n": 1}]', '{"n": 1', "null", ""]
    assert (
        _evaluate_sql_expr(spark, parse_json_object("text", "n int") + ".n", texts)
        == [1, 1] + [None] * 8
    )
