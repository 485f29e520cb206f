"""Encode and count n-grams of up to six characters using collision-free keys.

Each n-gram is an array column of two integers: ``tail`` packs its last three code points, and
``head`` packs the preceding ones. The empty n-gram is 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.ragged import lengths_to_offsets
from acctlens.llm.words import hash_to_bucket, extend_hash

NGRAM_COLUMNS = ["head", "tail"]
_CODE_POINT_BITS = 21


def _get_suffix_masks(length: int) -> list[int]:
    return [
        2 ** (_CODE_POINT_BITS * n_chars) - 1
        for n_chars in (max(length - 3, 0), min(length, 3))
    ]


def get_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` characters of each n-gram, or the whole n-gram if shorter."""
    return ngrams & np.array(_get_suffix_masks(length))[:, None]


def extend_ngrams(ngrams: np.ndarray, chars: np.ndarray) -> np.ndarray:
    head, tail = ngrams
    carry = tail >> 2 * _CODE_POINT_BITS
    remainder = tail & _get_suffix_masks(2)[1]
    return np.stack(
        [head << _CODE_POINT_BITS | carry, remainder << _CODE_POINT_BITS | chars]
    )


def ngrams_to_table(ngrams: np.ndarray, **columns: np.ndarray) -> pa.Table:
    return pa.table({**dict(zip(NGRAM_COLUMNS, ngrams)), **columns})


def ngrams_from_table(table: pa.Table) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in NGRAM_COLUMNS])


def count_suffixes(counts_df: DataFrame) -> DataFrame:
    """Aggregate ``(head, tail, count)`` by every n-gram suffix, including the empty suffix."""
    total = F.sum("count").alias("count")
    suffix_exprs = (
        f"struct(head & {h}L AS head, tail & {t}L AS tail)"
        for h, t in map(_get_suffix_masks, range(7))
    )
    explode_expr = f"inline(array_distinct(array({', '.join(suffix_exprs)})))"
    totals_df = counts_df.groupBy(NGRAM_COLUMNS).agg(total)
    return totals_df.selectExpr(explode_expr, "count").groupBy(NGRAM_COLUMNS).agg(total)


def _hash_to_buckets(ngrams: np.ndarray, bits: int) -> np.ndarray:
    head, tail = ngrams.view(np.uint64)
    hashes = extend_hash(extend_hash(head, 1), tail)
    return hash_to_bucket(extend_hash(hashes ^ hashes >> 32, 1), bits)


@dataclass(frozen=True)
class GramCounts:
    """In-memory hash table of n-gram counts. Collisions are resolved by comparing full keys."""

    grams: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    bits: int

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "GramCounts":
        ngrams = ngrams_from_table(table)
        bits = len(table).bit_length() + 1
        buckets = _hash_to_buckets(ngrams, bits)
        order = np.argsort(buckets)
        offsets = lengths_to_offsets(np.bincount(buckets, minlength=2**bits))
        return cls(
            ngrams.take(order, axis=1), table["count"].to_numpy()[order], offsets, bits
        )

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram, or 0 if it is unknown."""
        buckets = _hash_to_buckets(ngrams, self.bits)
        counts = np.zeros(ngrams.shape[1], np.int64)
        slots = self.offsets.take(buckets)
        ends = self.offsets.take(buckets + 1)
        pending = np.flatnonzero(slots < ends)
        slots = slots[pending]
        while len(pending):
            is_match = (
                self.grams.take(slots, axis=1) == ngrams.take(pending, axis=1)
            ).all(axis=0)
            counts[pending] = is_match * self.counts.take(slots)
            unresolved = np.flatnonzero(~is_match & (slots + 1 < ends.take(pending)))
            pending = pending[unresolved]
            slots = slots[unresolved] + 1
        return counts
