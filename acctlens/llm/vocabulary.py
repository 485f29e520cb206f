"""Lookup tables for a byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from acctlens.llm.pretokenizer import Pretokenizer
from acctlens.llm.ragged import Ragged

NO_MERGE = np.iinfo(np.int32).max


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to itself if visible in Latin-1, otherwise to a code point from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merges stored as arrays, a few megabytes in total.

    ``merges`` has one ``(left, right, merged)`` row per rank. ``byte_ids`` has two rows: the token
    id of each byte inside a word, and at the end of one. They differ only if the tokenizer uses an
    end-of-word suffix.
    """

    pretokenizer: Pretokenizer
    spellings: Ragged
    ends_word: np.ndarray
    byte_ids: np.ndarray
    merges: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray

    def __len__(self) -> int:
        return len(self.spellings)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank by binary search, returning ``NO_MERGE`` if absent."""
        pairs = pa.array(left.astype(np.int64) * len(self) + right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.sorted_pairs, keys)
        found = self.sorted_pairs.take(indices, mode="clip") == keys
        ranks = np.where(found, self.pair_ranks.take(indices, mode="clip"), NO_MERGE)
        return ranks.take(pairs.indices.to_numpy())


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, rejecting tokenizers whose output the operators cannot reproduce."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported)):
        raise ValueError(f"{path} is not a plain BPE tokenizer")
    pretokenizer = Pretokenizer.of(config)
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = _build_byte_alphabet()

    size = max([*ids.values(), *pretokenizer.special_ids.values()]) + 1
    token_bytes = [b""] * size
    ends_word = np.zeros(size, bool)
    to_latin = {ord(char): byte for byte, char in enumerate(alphabet)}
    for token, token_id in ids.items():
        ends_word[token_id] = (stem := token.removesuffix(suffix)) != token
        token_bytes[token_id] = stem.translate(to_latin).encode("latin-1")
    for token, token_id in pretokenizer.special_ids.items():
        token_bytes[token_id] = token.encode()

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    )
    ranks = np.arange(len(merges))
    token_ranks = np.full(size, -1)
    token_ranks[merges[:, 2]] = ranks
    if (token_ranks[merges[:, 2]] != ranks).any() or (
        token_ranks[merges[:, :2]].T >= ranks
    ).any():
        raise ValueError(f"{path} makes a token twice, or merges one before it is made")
    keys = merges[:, 0].astype(np.int64) * size + merges[:, 1]
    return Vocabulary(
        pretokenizer=pretokenizer,
        spellings=Ragged.from_arrow(pa.array(token_bytes)),
        ends_word=ends_word,
        byte_ids=np.array(
            [[ids[char + end] for char in alphabet] for end in ("", suffix)], np.int32
        ),
        merges=merges,
        sorted_pairs=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
    )
