"""Tests for sequence packing: each token packed once, contiguous windows and minimal padding."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acctlens.llm import queries
from acctlens.llm.packing import (
    Piece,
    assemble_windows,
    fill_windows,
    solve_subset_sum,
    pack_documents,
)
from acctlens.llm.queries import WORD_TOKENIZER
from acctlens.llm.vocabulary import resolve_tokenizer_path
from tests.helpers import assert_rows_equal, plan_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    encode_with_reference_tokenizer,
    generate_text,
    read_stored_rows,
)


def _max_subset_sum(length_counts, capacity):
    choices = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    return max(total for total in map(sum, choices) if total <= capacity)


def _pieces(lengths):
    return [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def _window_sizes(pieces):
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        windows[piece.sequence_id].append(piece)
    for window in windows.values():
        *starts, size = accumulate((piece.length for piece in window), initial=0)
        assert [piece.offset for piece in window] == starts
        yield size


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    selected_counts = solve_subset_sum(length_counts.items(), capacity)
    assert selected_counts <= Counter(length_counts)
    assert sum(selected_counts.elements()) == _max_subset_sum(length_counts, capacity)


@given(st.lists(st.integers(1, 31), max_size=10))
def test_each_window_is_optimally_filled_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for window in fill_windows(_pieces(lengths), 32, max_slack=32, pool_windows=100):
        used = Counter(piece.length for piece in window)
        assert (
            sum(used.elements()) == _max_subset_sum(remaining, 32) and used <= remaining
        )
        remaining -= used
    assert not remaining


def test_splits_pieces_to_limit_padding():
    windows = list(fill_windows(_pieces([60] * 500), 100, max_slack=2, pool_windows=7))
    assert all(
        98 <= sum(piece.length for piece in window) <= 100 for window in windows[:-1]
    )
    tokens = [
        (p.doc_id, p.start + n)
        for window in windows
        for p in window
        for n in range(p.length)
    ]
    assert sorted(tokens) == list(product(range(500), range(60)))


def test_packing_edge_case_rows_preserves_all_tokens(odd_docs):
    pieces = pack_documents(
        odd_docs, resolve_tokenizer_path(WORD_TOKENIZER), capacity=128
    ).collect()
    assert max(_window_sizes(pieces)) == 128
    token_counts = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    encoded = zip(
        EDGE_CASE_ROWS,
        encode_with_reference_tokenizer(
            WORD_TOKENIZER, (text for _, text in EDGE_CASE_ROWS)
        ),
    )
    assert token_counts == Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in encoded
        for token in enumerate([*ids, 1])
    )


def test_assembled_windows_preserve_piece_order_and_are_right_padded(odd_docs):
    pieces_df = pack_documents(
        odd_docs, resolve_tokenizer_path(WORD_TOKENIZER), capacity=128
    )
    unpacked_rows = []
    for window in assemble_windows(pieces_df, capacity=128, pad_id=70_000).collect():
        *piece_tokens, padding = np.split(
            np.frombuffer(window.token_ids, "<u4"),
            [*window.offsets[1:], window.n_tokens],
        )
        assert padding.tolist() == [70_000] * (128 - window.n_tokens)
        for doc_id, offset, ids in zip(
            window.doc_ids, window.offsets, piece_tokens, strict=True
        ):
            unpacked_rows.append(
                (window.sequence_id, offset, doc_id, crc32(ids.tobytes()))
            )
    assert_rows_equal(
        pieces_df.select("sequence_id", "offset", "doc_id", F.crc32("token_ids")),
        unpacked_rows,
    )


def test_empty_input_returns_no_pieces(no_docs):
    pieces_df = pack_documents(no_docs, resolve_tokenizer_path(WORD_TOKENIZER))
    assert pieces_df.collect() == assemble_windows(pieces_df).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 7 + 5)) for doc_id in range(60)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert_rows_equal(
        *(
            pack_documents(create_docs_df(spark, ordered_rows).coalesce(1), path, 64)
            for ordered_rows in (rows, rows[::-1])
        )
    )


def test_sample_is_packed_with_minimal_padding(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            doc_ids, encode_with_reference_tokenizer(WORD_TOKENIZER, texts)
        )
    }
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in plan_of(packed_df)
    pieces = sorted(packed_df.collect())
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    sizes = list(_window_sizes(pieces))
    assert max(sizes) == 2048 and sum(sizes) > 0.995 * 2048 * len(sizes)
