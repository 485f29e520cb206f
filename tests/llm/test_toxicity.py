"""Tests for text deobfuscation and toxicity scoring. The insults are synthetic test data."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctlens.llm import deobfuscation, queries, toxicity
from acctlens.llm.deobfuscation import deobfuscate, fit_character_model
from acctlens.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from acctlens.plans.scratch import create_small_df
from acctlens.settings import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, collect_by_key, pairwise_auc
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_stored_rows,
    edge_case_texts,
)

OBFUSCATION_CASES = {
    "$tup1d 1d10t!!!": "stupid idiot",
    "a s t u p i d m.o.r.o.n,": "a stupid moron",
    "LOOOOSER the tr4$h": "loser the trash",
    "w0rthl3$$ c-l-o-w-n": "worthless clown",
    "p a t h 3 t 1 c scuuum": "pathetic scum",
    "1-0-5-3-r m.0.r.0.n": "loser moron",
    "st*pid id\N{ZERO WIDTH SPACE}i\N{CYRILLIC SMALL LETTER O}t": "stupid idiot",
    "ｍｏｒｏｎ,loser$$$": "moron loser",
}


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    return queries.toxicity_model(spark, large_sample_dir)


def _score_texts(model, texts):
    return model.score(pa.array(texts))[0]


def test_deobfuscate_restores_words(spark, model):
    result_df = deobfuscate(
        create_docs_df(spark, enumerate([*OBFUSCATION_CASES, None])), model.characters
    )
    assert dict(result_df.select("text", "restored").collect()) == {
        **OBFUSCATION_CASES,
        None: "",
    }


def _fit_clean_and_noisy_models(spark, data_dir, word_length):
    # Generate random words from a million ideographs; none occur in the obfuscated words.
    shape = (100, 10_000 // word_length, word_length + 1)
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, shape, np.uint32)
    code_points[..., -1] = ord(" ")
    noise_rows = [(text.tobytes().decode("utf-32-le") * 5,) for text in code_points]
    clean_df = queries.read_table(spark, data_dir, "documents").select("text")
    return map(
        fit_character_model,
        (clean_df, clean_df.union(create_small_df(spark, noise_rows, "text string"))),
    )


def test_unrelated_ngrams_do_not_affect_deobfuscation(spark, sample_dir):
    leet_text = generate_text(4, 300).translate(str.maketrans("eoat", "3047"))
    docs_df = create_docs_df(
        spark,
        enumerate([*OBFUSCATION_CASES, "a l o s e r", "and,clown", "1d107", leet_text]),
    )
    clean_result, noisy_result = (
        dict(deobfuscate(docs_df, char_model).select("text", "restored").collect())
        for char_model in _fit_clean_and_noisy_models(spark, sample_dir, 1000)
    )
    assert noisy_result == clean_result and noisy_result["a l o s e r"] == "a loser"


def test_unrelated_words_do_not_affect_costs_after_first_character(spark, sample_dir):
    spark.conf.set(BROADCAST_BYTES, str(2**30))
    try:
        clean_model, noisy_model = _fit_clean_and_noisy_models(spark, sample_dir, 10)
    finally:
        spark.conf.unset(BROADCAST_BYTES)
    for word in ("aloser ", "andclown ", "diot ", "idiot "):
        state = np.zeros(1, np.uint64)
        code_points = np.array([[ord(c)] for c in word], np.uint32)
        for previous, current in pairwise(code_points):
            state = deobfuscation._advance_states(state, previous)
            assert noisy_model.costs(state, current) == pytest.approx(
                clean_model.costs(state, current), abs=0.01
            )


def test_code_points_with_same_low_bits_do_not_collide(spark):
    supplementary_char = "\U00024e00"
    bmp_char = "\u4e00"
    char_model = fit_character_model(
        create_docs_df(spark, [(1, f"{supplementary_char}a {bmp_char}b " * 100)])
    )
    states = deobfuscation._advance_states(
        np.zeros(2, np.uint64), np.uint32([ord(supplementary_char), ord(bmp_char)])
    )
    seen_cost, unseen_cost = char_model.costs(states, np.full(2, ord("a"), np.uint32))
    assert seen_cost < 0.1 and unseen_cost > 5


def test_distributed_model_matches_broadcast_model(spark, sample_dir):
    broadcast_model = queries.toxicity_model(spark, sample_dir)
    spark.conf.set(BROADCAST_BYTES, "0")
    try:
        distributed_model = queries.toxicity_model(spark, sample_dir)
    finally:
        spark.conf.unset(BROADCAST_BYTES)
    assert isinstance(
        distributed_model.characters, deobfuscation.DistributedCharacterModel
    )
    assert dict(zip(distributed_model.lexicon, distributed_model.evidence)) == dict(
        zip(broadcast_model.lexicon, broadcast_model.evidence)
    )

    docs_df = create_docs_df(
        spark, [*EDGE_CASE_ROWS, *enumerate([*OBFUSCATION_CASES, f"x{7**700}y"])]
    )
    for operator in (score_toxicity, drop_toxic):
        assert_rows_equal(
            operator(docs_df, distributed_model),
            operator(docs_df, broadcast_model).collect(),
        )
    expected = deobfuscate(docs_df, broadcast_model.characters).collect()
    assert_rows_equal(deobfuscate(docs_df, distributed_model.characters), expected)
    for rows in ([], [(1, None)], [(1, "plain")]):
        assert score_toxicity(create_docs_df(spark, rows), distributed_model).where(
            "score = 0"
        ).count() == len(rows)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(span=st.text("aax11*.7 ", min_size=1, max_size=6))
def test_candidate_ngrams_cover_all_lattice_paths(span):
    normalised = deobfuscation._normalise_spans([span])
    expected = {""}
    for path in product(
        *(arcs.tolist() for arcs in deobfuscation._build_lattice(normalised)[0])
    ):
        for word in "".join(map(chr, filter(None, path))).split():
            expected |= {
                f" {word} "[i : i + n] for i in range(len(word) + 2) for n in range(6)
            }
    rows = pa.concat_tables(
        deobfuscation._iter_candidate_ngrams(normalised)
    ).to_pylist()
    expected_keys = {
        sum(ord(c) << 21 * i for i, c in enumerate(ngram[::-1])) for ngram in expected
    }
    assert expected_keys <= {row["head"] << 63 | row["tail"] for row in rows}


def test_plain_words_and_punctuation_are_not_treated_as_obfuscation(model):
    plain_text = generate_text(1, 2000)
    texts = pa.array([plain_text, "The$$$ of*** AND!! to, 1999 | in."])
    assert model.characters.restored_texts(texts)[0] == [plain_text, "the of and to in"]


@pytest.mark.parametrize("span", ["1d10t!", "th3e3", "a.n.d", "o f 7", "l0$$er"])
def test_viterbi_finds_minimum_cost_path(model, span):
    arcs, arc_costs = deobfuscation._build_lattice(
        deobfuscation._normalise_spans([span])
    )

    def score_path(path):
        words = "".join(
            chr(arcs.values[arc]) for arc in path if arcs.values[arc]
        ).split()
        cost = arc_costs[list(path)].sum()
        state = np.zeros(1, np.uint64)
        for character in "".join(f"{word} " for word in words):
            code_point = np.array([ord(character)], np.uint32)
            cost += model.characters.costs(state, code_point)[0]
            state = deobfuscation._advance_states(state, code_point)
        return cost, " ".join(words)

    _, expected = min(
        map(score_path, product(*map(range, arcs.offsets[:-1], arcs.offsets[1:])))
    )
    assert model.characters.restored_texts(pa.array([span]))[0] == [expected]


def test_detects_obfuscated_abuse_at_any_position(model):
    texts = [
        f"{generate_text(1, 80)} {abuse} {generate_text(2, 80)}"
        for abuse in OBFUSCATION_CASES
    ]
    assert min(_score_texts(model, texts)) > 0.7
    clean_score, toxic_score = _score_texts(
        model, [LONG_TEXT, f"{LONG_TEXT} stup1d m0r0n"]
    )
    assert clean_score < 0.5 and toxic_score > 0.7


def test_detects_abuse_in_concatenated_words(model):
    filler = generate_text(1, 300).replace(" ", "")
    toxic_texts = [
        "youstupididiot",
        f"{filler}stupididiot{filler}",
        f"{filler}worthlessmoron",
    ]
    assert min(_score_texts(model, toxic_texts)) > 0.7
    assert (
        max(_score_texts(model, [filler, "closer", LONG_TEXT.replace(" ", "")])) < 0.5
    )


@pytest.mark.parametrize("insult", ["笨蛋", " zq "])
def test_learns_and_detects_short_insults_in_unsegmented_text(spark, insult):
    # Generate synthetic clauses from random ideographs.
    def generate_clause(seed, length=40):
        return "".join(
            map(chr, np.random.default_rng(seed).integers(0x4E00, 0x4F00, length))
        )

    rows = [
        (
            doc_id,
            generate_clause(doc_id)
            + insult * (doc_id % 2)
            + generate_clause(doc_id + 500),
        )
        for doc_id in range(200)
    ]
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in rows], "doc_id bigint, toxic int"
    )
    fitted_model = fit_toxicity_model(create_docs_df(spark, rows), labels_df)
    filler = generate_clause(1000, 5000)
    texts = [
        filler,
        filler + insult + filler,
        insult.join([filler] * 3),
        filler + insult * 2 + filler,
    ]
    clean_score, single_score, distant_score, adjacent_score = _score_texts(
        fitted_model, texts
    )
    assert clean_score < 0.5 and 0.7 < single_score == distant_score < adjacent_score


def test_deobfuscates_at_any_offset_in_unbroken_span(model):
    spans = [
        f"{'.' * offset}$tup1d,,1d10t,,{'the,,' * 100}" for offset in range(230, 270)
    ]
    [restored] = model.characters.restored_texts(pa.array(spans))
    assert set(restored) == {"stupid idiot" + " the" * 100}


def test_windowed_decoding_matches_single_pass(model, monkeypatch):
    plain_text = generate_text(3, 400)
    obfuscated_text = plain_text.translate(str.maketrans("eoa ", "304,"))
    texts = pa.array(
        [obfuscated_text, " ".join(plain_text), f"the{'!' * 900}", "." * 900]
    )
    windowed_result = model.characters.restored_texts(texts)
    monkeypatch.setattr(deobfuscation, "_WINDOW", 10**6)
    assert windowed_result == model.characters.restored_texts(texts)


def test_decoding_steps_are_bounded_by_window_size(model, monkeypatch):
    calls = []
    original_best_paths = deobfuscation._best_paths

    def spy_best_paths(*args):
        calls.append(len(args))
        return original_best_paths(*args)

    monkeypatch.setattr(deobfuscation, "_best_paths", spy_best_paths)
    [score] = _score_texts(
        model, [f"{generate_text(1, 20_000)} stup1d m0r0n".replace(" ", ",")]
    )
    assert (
        score > 0.7 and len(calls) <= deobfuscation._WINDOW + 2 * deobfuscation._MARGIN
    )


def test_beam_pruning_keeps_lowest_cost_paths_per_span():
    span_ids = np.repeat([0, 1], [100, 2])
    states = np.arange(102, dtype=np.uint64)
    path_indices = deobfuscation._best_paths(span_ids, states, np.linspace(1, 0, 102))
    assert path_indices.tolist() == list(range(100 - deobfuscation._MAX_PATHS, 102))


@settings(max_examples=60, deadline=None, derandomize=True)
@given(texts=edge_case_texts)
def test_batched_results_match_per_text_results(model, texts):
    for compute in (model.score, model.characters.restored_texts):
        assert list(compute(pa.array(texts))[0]) == [
            compute(pa.array([t]))[0][0] for t in texts
        ]


def test_model_quality_on_held_out_documents(model, large_sample_dir):
    texts = dict(read_stored_rows(large_sample_dir, "documents", "doc_id", "text"))
    labels = read_stored_rows(large_sample_dir, "labels", "doc_id", "toxic")
    doc_ids, toxic = map(
        np.array, zip(*(row for row in labels if crc32(b"%d" % row[0]) % 3 == 1))
    )
    scores = _score_texts(model, [texts[doc_id] for doc_id in doc_ids])
    assert pairwise_auc(zip(scores.tolist(), toxic)) > 0.95
    assert (scores[toxic == 1] >= 0.7).mean() > 0.85 and (
        scores[toxic == 0] >= 0.7
    ).mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline = collect_by_key(queries.toxicity_scores(spark, sample_dir), "doc_id")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), baseline.values())
    for doc_id, held_out, score, predicted in baseline.values():
        assert (held_out, predicted) == (crc32(b"%d" % doc_id) % 3 == 1, score >= 0.7)


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    docs_df = create_docs_df(
        spark, [*EDGE_CASE_ROWS, (None, "you stupid idiot"), (5, "worthless scum")]
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert {row.score for row in scored_df.collect() if not row.text} == {0}
    filtered_df = drop_toxic(docs_df, model).select("doc_id", "text", "score")
    assert_rows_equal(filtered_df, ((*row, "extra") for row in EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (5, 1), (None, 0), (4, None), (8, 7), (1, 0)]]
)
def test_scores_are_zero_without_examples_of_both_classes(spark, odd_docs, labels):
    fitted_model = fit_toxicity_model(
        odd_docs, create_small_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert score_toxicity(odd_docs, fitted_model).select("score").collect() == [
        (0,)
    ] * len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark, no_docs):
    fitted_model = fit_toxicity_model(
        no_docs, create_small_df(spark, [(1, 1)], "doc_id bigint, toxic int")
    )
    assert score_toxicity(no_docs, fitted_model).collect() == []


def test_training_sample_respects_max_rows_with_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    original_collect_texts = toxicity.collect_texts

    def spy_collect_texts(sample_df, max_bytes):
        sample_sizes.append(sample_df.count())
        return original_collect_texts(sample_df, max_bytes)

    monkeypatch.setattr(toxicity, "collect_texts", spy_collect_texts)
    docs_df = create_docs_df(
        spark, [(seed % 2, generate_text(seed, 5)) for seed in range(300)]
    )
    labels_df = create_small_df(spark, [(0, 0), (1, 1)], "doc_id bigint, toxic int")
    fit_toxicity_model(docs_df, labels_df, max_rows=20)
    assert sample_sizes == [20]
