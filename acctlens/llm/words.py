"""Dictionary encoding of texts, so that each distinct word is processed once per block."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acctlens.llm.ragged import Ragged

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[list[str], Ragged]:
    """Lowercase ASCII letters and split on ASCII whitespace.

    Return the distinct words, and each text as indices into that list.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    indices = Ragged(
        encoded.indices.to_numpy(), words.offsets.to_numpy().astype(np.int64)
    )
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), indices


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def is_letter(code_points: np.ndarray) -> np.ndarray:
    return _letter_table().take(code_points)


def extend_hash(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Update each string hash with one more character. The empty string hashes to 0."""
    return (hashes + code_points) * _HASH_MULTIPLIER


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
