"""Test BPE encoding, decoding and token counting against the ``tokenizers`` library."""

import json
import random
from hashlib import sha256
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from acctlens.llm import bpe, queries, transducer
from acctlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from acctlens.llm.token_counts import count_block, count_tokens, running_counts
from acctlens.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from acctlens.plans.scratch import create_small_df
from tests.helpers import assert_rows_equal, plan_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    encode_with_reference_tokenizer,
    generate_text,
    read_stored_rows,
    edge_case_texts,
)

# Words that span many chunks. In the periodic ones, every token depends on the first character.
LONG_WORDS = [
    "a" * 5000,
    "x" + "ha" * 4000,
    "!" * 3001,
    "漢" * 700,
    "".join(random.Random(1).choices(ascii_lowercase, k=5000)),
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer(request):
    return request.param


@pytest.fixture(scope="module")
def vocabulary(tokenizer):
    return load_vocabulary(resolve_tokenizer_path(tokenizer))


@pytest.fixture(scope="module")
def agrees(tokenizer, vocabulary):
    codec = bpe.Codec(vocabulary)
    counting_transducer = transducer.CountingTransducer(vocabulary)

    def assert_matches_reference(texts):
        expected = encode_with_reference_tokenizer(tokenizer, texts)
        assert [ids.tolist() for ids in codec.encode(pa.array(texts))] == expected
        [counts] = count_block(
            vocabulary.pretokenizer, counting_transducer, pa.array(texts)
        )
        assert counts.tolist() == list(map(len, expected))

    return assert_matches_reference


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=edge_case_texts)
def test_token_ids_and_counts_match_reference(agrees, texts):
    agrees(texts)


def test_long_words_match_reference(agrees):
    agrees(LONG_WORDS)


@pytest.mark.parametrize("size", [1, 3, 7])
def test_splitting_words_preserves_token_ids(tokenizer, vocabulary, monkeypatch, size):
    monkeypatch.setattr(bpe, "_LONGEST_WHOLE_WORD", 4)
    monkeypatch.setattr(bpe, "_PIECE_SYMBOLS", size)
    texts = [
        *LONG_WORDS,
        generate_text(1, 60),
        generate_text(2, 60).replace(" ", ""),
        "😀漢字é" * 9,
    ]
    actual = bpe.Codec(vocabulary).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == encode_with_reference_tokenizer(
        tokenizer, texts
    )


def test_long_word_is_merged_in_bounded_chunks(tokenizer, vocabulary, monkeypatch):
    max_lengths = []
    original_merge_rounds = bpe.merge_rounds

    def spy_merge_rounds(vocabulary, words):
        max_lengths.append(words.lengths.max())
        return original_merge_rounds(vocabulary, words)

    monkeypatch.setattr(bpe, "merge_rounds", spy_merge_rounds)
    word = "".join(random.Random(2).choices(ascii_lowercase, k=100_000))
    actual = bpe.Codec(vocabulary).encode(pa.array([word]))
    assert [actual.values.tolist()] == encode_with_reference_tokenizer(
        tokenizer, [word]
    ) and max(max_lengths) < 5000


def test_word_and_state_cache_eviction_preserves_results(agrees, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(bpe, "_SYMBOLS_AT_ONCE", 50)
    monkeypatch.setattr(transducer, "_STATES_KEPT", 50)
    for seed in range(4):
        agrees([generate_text(seed, 60), generate_text(0, 10)])


def test_prefix_scan_matches_sequential_transitions():
    exit_states, counts = np.random.default_rng(0).integers(4, size=(2, 4, 37))
    state, expected = 0, [0]
    for chunk in range(37):
        expected.append(expected[-1] + counts[state, chunk])
        state = exit_states[state, chunk]
    assert running_counts(exit_states, counts).tolist() == expected[1:]


def test_tokenization_preserves_edge_case_rows_and_columns(odd_docs, tokenizer):
    path = resolve_tokenizer_path(tokenizer)
    result_df = count_tokens(bpe.encode(odd_docs, path), path)
    expected = zip(
        EDGE_CASE_ROWS,
        encode_with_reference_tokenizer(
            tokenizer, (text for _, text in EDGE_CASE_ROWS)
        ),
    )
    assert result_df.columns == odd_docs.columns
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "n_tokens", "score"),
        ((doc_id, ids, len(ids), "extra") for (doc_id, _), ids in expected),
    )


def test_empty_input_returns_no_rows(no_docs):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        count_tokens(bpe.decode(bpe.encode(no_docs, path), path), path).collect() == []
    )


def test_decode_restores_original_text(spark):
    rows = [*EDGE_CASE_ROWS, (10, "漢 😀\r\n<|endoftext|> é")]
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    result_df = bpe.decode(bpe.encode(create_docs_df(spark, rows), path), path)
    assert_rows_equal(
        result_df.select("doc_id", "decoded"),
        ((doc_id, text or "") for doc_id, text in rows),
    )


def test_decode_handles_invalid_ids_and_partial_characters(spark):
    [[partial_char_id, *_], [word_id]] = encode_with_reference_tokenizer(
        BYTE_TOKENIZER, ["😀", "word"]
    )
    tokens_df = create_small_df(
        spark,
        [(None,), ([word_id, None, -1, 10**9, partial_char_id],)],
        "token_ids array<int>",
    )
    result_df = bpe.decode(tokens_df, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "decoded"
    )
    assert_rows_equal(result_df, [("",), ("word\N{REPLACEMENT CHARACTER}",)])


def test_end_of_word_markers_decode_as_spaces(spark):
    result_df = bpe.round_trip(
        create_docs_df(spark, [(1, "Two  Words")]),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    assert result_df.first().decoded == "two words "


def test_invalid_utf8_decodes_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    result_df = bpe.round_trip(invalid_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert result_df.first().decoded == "a\N{REPLACEMENT CHARACTER}"


def test_rejects_unsupported_tokenizer_config(file):
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="way of cutting words"):
        load_vocabulary(
            file("a.json", json.dumps(config | {"normalizer": {"type": "NFKD"}}))
        )
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="before it is made"):
        load_vocabulary(file("b.json", json.dumps(config)))


def test_token_counts_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    counts = map(len, encode_with_reference_tokenizer(WORD_TOKENIZER, texts))
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        (
            (doc_id, len(text.encode()), n, n > 2048)
            for doc_id, text, n in zip(doc_ids, texts, counts)
        ),
    )


def test_round_trip_on_sample_data(spark, sample_dir):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert plan_of(result_df).count("in_blocks(") == 1 and "Exchange" not in plan_of(
        result_df
    )
    assert_rows_equal(
        result_df,
        (
            (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
            for doc_id, text, ids in zip(
                doc_ids, texts, encode_with_reference_tokenizer(BYTE_TOKENIZER, texts)
            )
        ),
    )
