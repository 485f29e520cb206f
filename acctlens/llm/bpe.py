"""Byte-pair encoding (BPE) and decoding, with merges vectorised across batches of words."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.columns import column
from acctlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, slice_by_size
from acctlens.llm.vocabulary import NO_MERGE, Vocabulary, load_vocabulary
from acctlens.llm.workers import sanitize_text, with_computed

# Batch size small enough for the arrays of a merge round to fit in the CPU cache.
_SYMBOLS_AT_ONCE = 2**17
_REMEMBERED_BYTES = 12 * 2**20
# Longer words are merged in chunks, to avoid a full scan for each of thousands of merge ranks.
_LONGEST_WHOLE_WORD = 2048
_PIECE_SYMBOLS = 32


def _select_non_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in runs such as ``aaaa``, where adjacent pairs share a symbol."""
    overlaps_previous = np.diff(pairs, prepend=-2) == 1
    if not overlaps_previous.any():
        return pairs
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, pairs))
    return pairs[(pairs - run_starts) % 2 == 0]


def merge_rounds(vocabulary: Vocabulary, words: Ragged) -> Ragged:
    """Apply BPE merges to the symbols of non-empty words and return their tokens.

    Each round merges all occurrences of each word's lowest-ranked pair. Ranks are recomputed only
    for pairs adjacent to a merge, and finished words are removed from the flat array.
    """
    tokens = np.full(len(words.values), -1, np.int32)
    symbols = words.values.copy()
    out_offsets = words.offsets[:-1]
    lengths = words.lengths
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        done = min_ranks == NO_MERGE
        done_idx = concat_ranges(offsets[:-1][done], lengths[done])
        tokens[concat_ranges(out_offsets[done], lengths[done])] = symbols[done_idx]

        min_ranks[done] = -1
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        pairs = _select_non_overlapping_pairs(
            np.flatnonzero(ranks == min_ranks.take(word_ids))
        )
        symbols[pairs] = vocabulary.merges[ranks[pairs], 2]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[done_idx] = keep_mask[pairs + 1] = False
        lengths = (lengths - np.bincount(word_ids[pairs], minlength=len(lengths)))[
            ~done
        ]
        ranks[pairs] = -1
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols.take(keep_idx)
        ranks = ranks.take(keep_idx)
        out_offsets = out_offsets[~done]

        is_merged = ranks == -1
        stale_idx = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        ranks[stale_idx] = vocabulary.ranks(symbols[stale_idx], symbols[stale_idx + 1])
    return Ragged(tokens, words.offsets).where(tokens >= 0)


def _detect_cross_boundary_merges(
    vocabulary: Vocabulary, symbols: np.ndarray, boundaries: np.ndarray, chunks: Ragged
) -> np.ndarray:
    """Flag boundaries that a merge would cross if the two adjacent tokens were one word."""
    left, right = (chunks.values[chunks.offsets[1:-1] + shift] for shift in (-1, 0))
    lengths = vocabulary.spellings.lengths
    pair_symbols = Ragged.cut_from(
        symbols, boundaries - lengths[left], lengths[left] + lengths[right]
    )
    merged = merge_rounds(vocabulary, pair_symbols)
    return merged.values[merged.offsets[:-1]] != left


def _merge_in_chunks(vocabulary: Vocabulary, word: Ragged) -> Ragged:
    """Compute the ``merge_rounds`` result for one word, in only as many rounds as its chunks need.

    The tokens match those of the whole word if and only if re-encoding leaves every adjacent pair
    unchanged (Berglund, Martens and van der Merwe, 2024). Chunk boundaries are removed until this
    holds at every remaining boundary.
    """
    boundaries = np.arange(_PIECE_SYMBOLS, len(word.values), _PIECE_SYMBOLS)
    for attempt in count():
        chunks = merge_rounds(
            vocabulary, Ragged(word.values, np.insert(word.offsets, 1, boundaries))
        )
        invalid = _detect_cross_boundary_merges(
            vocabulary, word.values, boundaries, chunks
        )
        if not invalid.any():
            return chunks.joined(np.array([0, -1]))
        # In a periodic word, removing one boundary invalidates the next, so drop more per attempt.
        idx = np.arange(len(boundaries))
        boundaries = boundaries[
            idx - np.maximum.accumulate(np.where(invalid, idx, -np.inf)) >= 8**attempt
        ]


class Codec:
    """Batch BPE encoder and decoder with a size-limited cache of tokenized words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def _merged(self, words: pa.Array) -> Iterator[pa.ListArray]:
        inner_ids, final_ids = self.vocabulary.byte_ids
        lengths = Ragged.from_arrow(words).lengths
        is_long = lengths > _LONGEST_WHOLE_WORD
        for batch in slice_by_size(
            np.where(is_long, _SYMBOLS_AT_ONCE, lengths), _SYMBOLS_AT_ONCE
        ):
            word_bytes = Ragged.from_arrow(words[batch])
            symbols = inner_ids[word_bytes.values]
            last_idx = word_bytes.offsets[1:] - 1
            symbols[last_idx] = final_ids[word_bytes.values[last_idx]]
            merge_fn = _merge_in_chunks if is_long[batch.start] else merge_rounds
            yield merge_fn(
                self.vocabulary, Ragged(symbols, word_bytes.offsets)
            ).to_lists()

    def _tokens_of(self, words: pa.Array) -> Ragged:
        if self._words.nbytes + self._tokens.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_array = words.dictionary_encode()
        dict_idx = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        uncached_words = dict_array.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._tokens = pa.concat_arrays([self._tokens, *self._merged(uncached_words)])
        return Ragged.from_arrow(self._tokens.take(cache_idx)).take(
            dict_array.indices.to_numpy()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        words = self.vocabulary.pretokenizer.split(texts)
        passages = self._tokens_of(words.spellings.to_binary()).joined(words.passages)
        if (has_special := words.special_ids >= 0).any():
            end_offsets = passages.offsets[1:][has_special]
            ids = np.insert(
                passages.values, end_offsets, words.special_ids[has_special]
            )
            passages = Ragged(ids, lengths_to_offsets(passages.lengths + has_special))
        return passages.joined(words.texts)

    def decode(self, ids: Ragged) -> list[str]:
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.vocabulary)))
        token_bytes = Ragged.from_arrow(
            self.vocabulary.spellings.to_binary().take(ids.values)
        )
        if (ends_word := self.vocabulary.ends_word[ids.values]).any():
            data = np.insert(
                token_bytes.values, token_bytes.offsets[1:][ends_word], ord(" ")
            )
            token_bytes = Ragged(
                data, lengths_to_offsets(token_bytes.lengths + ends_word)
            )
        return [
            text.tobytes().decode(errors="replace")
            for text in token_bytes.joined(ids.offsets)
        ]


def _encoded(codec: Codec, texts: pa.Array) -> tuple:
    return (codec.encode(texts).to_lists(),)


def _decode_block(codec: Codec, ids: pa.Array) -> tuple:
    return (codec.decode(Ragged.from_arrow(ids)),)


def _round_trip_block(codec: Codec, texts: pa.Array) -> tuple:
    ids = codec.encode(texts)
    return ids.to_lists(), codec.decode(ids)


def encode(
    docs_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids``, matching the ``tokenizers`` library's output for the full text.

    No special tokens are added, but any that appear literally in the text map to their ids. Null
    and empty texts produce an empty array. All rows, including duplicates, and all other columns
    are preserved.
    """
    encode_fn = partial(_encoded, Codec(load_vocabulary(tokenizer_path)))
    return with_computed(
        docs_df, sanitize_text(text_col), encode_fn, "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add or replace ``decoded`` with the text for the token ids, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. A space is appended after each end-of-word token.
    """
    ids = F.coalesce(F.array_compact(column(ids_col)), F.array()).cast("array<bigint>")
    decode_fn = partial(_decode_block, Codec(load_vocabulary(tokenizer_path)))
    return with_computed(df, ids, decode_fn, "decoded string")


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python workers."""
    round_trip_fn = partial(_round_trip_block, Codec(load_vocabulary(tokenizer_path)))
    schema = "token_ids array<int>, decoded string"
    return with_computed(docs_df, sanitize_text(text_col), round_trip_fn, schema)
