"""Count tokens without materialising them, using a transducer vectorised over a block's chunks.

Each chunk defines a transition function from an entry state to an exit state and a token count.
These functions compose, so a parallel prefix scan gives the cumulative count (Mytkowicz, Musuvathi
and Schulte, 2014), and a long text takes no more steps than a short one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acctlens.llm.pretokenizer import Pretokenizer, Words
from acctlens.llm.ragged import lengths_to_offsets, concat_ranges
from acctlens.llm.transducer import START, WORD_END, CountingTransducer
from acctlens.llm.vocabulary import load_vocabulary
from acctlens.llm.workers import sanitize_text, with_computed

# Prime, so that the chunks of a periodic text cycle through all its phases within a few steps.
_CHUNK_SYMBOLS = 127
# Number of preceding symbols used to predict a chunk's entry state.
_LOOKBACK = 16


def _split_into_chunks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol matrix with one chunk per column, and the index of each text's first chunk.

    Texts are padded to whole chunks with ``WORD_END``, which emits no tokens between words.
    """
    word_offsets = words.passages[words.texts]
    word_counts = np.diff(word_offsets)
    unpadded_offsets = words.spellings.offsets[word_offsets] + word_offsets
    lengths = np.diff(unpadded_offsets)
    first_chunks = lengths_to_offsets(lengths // _CHUNK_SYMBOLS + 1)
    padded_offsets = first_chunks * _CHUNK_SYMBOLS

    word_ends = words.spellings.offsets[1:] + np.arange(len(words.spellings))
    is_byte = np.ones(padded_offsets[-1], bool)
    is_byte[
        word_ends + np.repeat((padded_offsets - unpadded_offsets)[:-1], word_counts)
    ] = False
    is_byte[
        concat_ranges(padded_offsets[:-1] + lengths, np.diff(padded_offsets) - lengths)
    ] = False
    symbols = np.full(padded_offsets[-1], WORD_END, np.int16)
    symbols[is_byte] = words.spellings.values
    return np.ascontiguousarray(symbols.reshape(-1, _CHUNK_SYMBOLS).T), first_chunks


def compute_chunk_transitions(
    machine: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each chunk's transition function over its few possible entry states.

    From its entry state ``k``, chunk ``c`` emits ``counts[k, c]`` tokens and leads to entry state
    ``exits[k, c]`` of the next chunk. State 0 is speculative, but is correct after any word end.
    Entry states are added until each chunk covers all exit states of its predecessor.
    """
    num_chunks = chunks.shape[1]
    pending, states = np.arange(num_chunks), np.full(num_chunks, START)
    states[1:], _ = machine.run(states[1:], chunks[-_LOOKBACK:, :-1])
    entries, exits, counts = [], [], []
    while len(pending):
        for table in (entries, exits, counts):
            table.append(np.zeros(num_chunks, np.int64))
        entries[-1][pending] = states
        states, counts[-1][pending] = machine.run(states, chunks.take(pending, axis=1))

        states, pending = (
            states[pending + 1 < num_chunks],
            pending[pending + 1 < num_chunks],
        )
        is_known = np.array(
            [entry_states[pending + 1] == states for entry_states in entries]
        )
        is_new = ~is_known.any(axis=0)
        exits[-1][pending] = np.where(is_new, len(entries), is_known.argmax(axis=0))
        states, pending = states[is_new], pending[is_new] + 1
    return np.array(exits), np.array(counts)


def running_counts(exits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, using a stride-doubling prefix scan."""
    exits = exits.copy()
    counts = counts.copy()
    stride = 1
    while stride < exits.shape[1]:
        mid_states = exits[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], mid_states, 0
        )
        exits[:, stride:] = np.take_along_axis(exits[:, stride:], mid_states, 0)
        stride *= 2
    return counts[0]


def count_block(
    pretokenizer: Pretokenizer, machine: CountingTransducer, texts: pa.Array
) -> tuple:
    machine.trim()
    words = pretokenizer.split(texts)
    chunks, first_chunks = _split_into_chunks(words)
    cumulative_counts = np.append(
        0, running_counts(*compute_chunk_transitions(machine, chunks))
    )
    special_token_counts = np.diff(words.texts) - 1
    return (np.diff(cumulative_counts[first_chunks]) + special_token_counts,)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the full text's token count, matching the ``tokenizers`` library.

    No special tokens are added, but each one that appears in the text counts as one token. Null and
    empty texts have 0 tokens. All rows, including duplicates, and all other columns are preserved.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    count_fn = partial(
        count_block, vocabulary.pretokenizer, CountingTransducer(vocabulary)
    )
    return with_computed(docs, sanitize_text(text_col), count_fn, "n_tokens bigint")
