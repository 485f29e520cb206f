"""Tests for exact deduplication against a reference that groups by full text."""

import re

import pytest
from pyspark.sql import functions as F

from acctlens.llm import exact_dedup, queries
from acctlens.llm.columns import lower_ascii
from acctlens.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.helpers import assert_rows_equal, run_sql_definition
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
)


def _compute_expected_rows(rows, select_id):
    for text in {text or "" for _, text in rows}:
        ids = [doc_id for doc_id, doc_text in rows if (doc_text or "") == text]
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id)


def _colliding_hash(text):
    return F.length(text) % 2


@pytest.mark.parametrize(
    ("best", "content_hash"), [(min, md5_bytes), (max, _colliding_hash)]
)
def test_marks_duplicates_with_edge_cases_skew_and_hash_collisions(
    spark, as_if_huge, best, content_hash
):
    rows = [*EDGE_CASE_ROWS, (10, LONG_TEXT), (11, LONG_TEXT[:-1] + "x")]
    rows += [
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id % 50}")
        for doc_id in range(20, 320)
    ]
    options = {"keep_largest": best is max, "content_hash": content_hash}
    assert_rows_equal(
        mark_exact_duplicates(create_docs_df(spark, rows), **options),
        _compute_expected_rows(rows, best),
    )


def test_skewed_group_is_split_into_slices(spark):
    hashes_df = spark.range(10_001).selectExpr(
        "sign(id) AS hash", "xxhash64(id) AS id_key"
    )
    assert_rows_equal(
        exact_dedup._find_duplicate_candidates(hashes_df).groupBy("slices").count(),
        [(100, 10_000)],
    )


@pytest.mark.parametrize("key", [7, None])
def test_duplicates_with_same_id_are_spread_across_slices_and_deduplicated(spark, key):
    docs_df = spark.range(0, 400, 1, 16).select(
        F.lit(key).cast("bigint").alias("doc_id"), F.lit("hot").alias("text")
    )
    sliced_df = exact_dedup._add_slice(
        docs_df.selectExpr("xxhash64(doc_id) AS id_key", "20 AS slices")
    )
    assert sliced_df.select("slice").distinct().count() >= 8
    assert_rows_equal(
        mark_exact_duplicates(docs_df),
        _compute_expected_rows([(key, "hot")] * 400, min),
    )
    assert drop_exact_duplicates(docs_df).collect() == [(key, "hot")]


def test_case_folding_is_ascii_only(spark):
    texts = ["Éa", "ÉA", "éa", "k", "K", "\N{KELVIN SIGN}"]
    result_df = mark_exact_duplicates(
        create_docs_df(spark, enumerate(texts)), normalise=lower_ascii
    )
    assert [row.keep_id for row in sorted(result_df.collect())] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduped_df = drop_exact_duplicates(
        odd_docs, normalise=lower_ascii, keep_largest=True
    )
    expected = [
        (2, ""),
        (3, " \t\n"),
        (4, LONG_TEXT),
        (5, generate_text(5, 40)),
        (5, generate_text(6, 40)),
    ]
    assert deduped_df.columns == odd_docs.columns
    assert_rows_equal(
        deduped_df,
        (
            (*row, *["extra"] * len(CONFLICTING_COLUMNS))
            for row in expected + EDGE_CASE_ROWS[-2:]
        ),
    )


def test_salted_join_preserves_columns_with_conflicting_names(spark, as_if_huge):
    docs_df = create_docs_df(spark, [(1, "hot")] * 300 + [(2, "cold"), (3, "cold")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df, docs_df.where("doc_id < 3").distinct())


def test_empty_input_returns_no_rows(no_docs):
    assert mark_exact_duplicates(no_docs).collect() == []
    assert drop_exact_duplicates(no_docs).collect() == []


def test_sample_matches_sql_definition_without_python_udfs(spark, sample_dir, plans):
    result_df = queries.exact_duplicates(spark, sample_dir)
    expected_dtypes, expected_rows = run_sql_definition("exact_duplicates", sample_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df, expected_rows)
    assert plans(result_df).count("documents.parquet") == 2
    assert not re.search("Python|Arrow|Pandas", plans(result_df))
