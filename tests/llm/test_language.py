"""Tests for language identification, evaluated by accuracy on held-out texts."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acctlens.llm import queries
from acctlens.llm.language import drop_rejected, fit_language_model, identify_language
from acctlens.llm.sampling import collect_texts, sample_balanced
from tests.helpers import assert_rows_equal, collect_by_key
from tests.llm.corpus import EDGE_CASE_ROWS, read_stored_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.language_model(spark, sample_dir)


@pytest.fixture(scope="module")
def held_out(sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "lang")
    return [row for row in rows if crc32(str(row[0]).encode()) % 4 == 2]


def _has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(
    spark, sample_dir, held_out
):
    predictions = collect_by_key(
        queries.language_predictions(spark, sample_dir), "doc_id"
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc_id for doc_id, *_ in held_out
    }
    assert (
        np.mean([predictions[doc_id].lang_pred == lang for doc_id, _, lang in held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions.values()]) < 0.005
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_short_text_scores_are_calibrated(model, held_out):
    pairs = [(word, lang) for _, text, lang in held_out for word in text.split()]
    words, langs = zip(*(pair for pair in pairs if _has_letter(pair[0])))
    predicted_langs, scores, rejected = model.predict(pa.array(words))
    is_correct = predicted_langs == np.array(langs)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[rejected].mean() < 0.7 < 0.9 < is_correct[~rejected].mean()


def test_prediction_uses_full_text(model, held_out):
    en, de = (
        " ".join(row[1] for row in held_out if row[2] == lang) for lang in ("en", "de")
    )
    predicted_langs, *_ = model.predict(pa.array([f"{en[:5000]} {de}"]))
    assert predicted_langs.tolist() == ["de"]


def test_unseen_scripts_are_rejected_but_assigned_a_known_language(model):
    predicted_langs, _, rejected = model.predict(
        pa.array(["Это обычное предложение.", "这是一个普通的句子"])
    )
    assert rejected.all() and set(predicted_langs) <= set(model.languages)


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, model, tmp_path
):
    docs_df = queries.read_table(spark, sample_dir, "documents").repartition(5)
    relabelled = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df.withColumn("lang", relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    retrained = queries.language_model(spark, str(tmp_path))
    assert (
        retrained.languages == model.languages
        and (retrained.embeddings == model.embeddings).all()
    )


def test_handles_edge_case_rows(odd_docs, model):
    result_df = identify_language(odd_docs, model)
    assert result_df.columns == odd_docs.columns
    assert_rows_equal(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0", "rejected"),
        (
            (
                (doc_id, "en", True, False)
                if _has_letter(text)
                else (doc_id, "und", False, True)
            )
            for doc_id, text in EDGE_CASE_ROWS
        ),
    )
    accepted_df = drop_rejected(odd_docs, model).select("doc_id", "text", "rejected")
    assert_rows_equal(
        accepted_df,
        (
            (doc_id, text, "extra")
            for doc_id, text in EDGE_CASE_ROWS
            if _has_letter(text)
        ),
    )


@pytest.mark.parametrize("lang", [None, "xx"])
def test_fits_with_zero_or_one_language(odd_docs, lang):
    fitted_model = fit_language_model(
        odd_docs.withColumn("lang", F.lit(lang)), steps=20
    )
    assert_rows_equal(
        identify_language(odd_docs, fitted_model).select("lang_pred", "rejected"),
        (
            (lang or "und", False) if _has_letter(text) else ("und", True)
            for _, text in EDGE_CASE_ROWS
        ),
    )


def test_empty_input_returns_no_rows(no_docs):
    fitted_model = fit_language_model(no_docs.withColumn("lang", F.lit("en")))
    assert identify_language(no_docs, fitted_model).collect() == []


def test_sample_is_balanced_and_respects_size_limits(spark):
    df = spark.range(20_000).selectExpr(
        "lpad(id, 10, '0') AS text", "id % 100 = 0 AS label"
    )
    sampled_df = sample_balanced(df, F.col("text"), 200)
    texts, labels = collect_texts(sampled_df, max_bytes=10**6)
    assert len(texts) <= 200 and min(Counter(labels).values()) > 70
    assert len(collect_texts(sampled_df, max_bytes=500)[0]) == 50
