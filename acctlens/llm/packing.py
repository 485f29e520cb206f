"""Pack tokenised documents into training windows using minimum bin slack (Gupta and Ho, 1999).

Each task tokenises its documents and packs them from a buffer of a few thousand windows, which is
enough to fill nearly every window exactly. Packing therefore shuffles neither text nor token ids.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctlens.llm.bpe import Codec
from acctlens.llm.columns import column
from acctlens.llm.vocabulary import load_vocabulary
from acctlens.llm.workers import blocks, share, sanitize_text

_ID_TYPE = np.dtype("<u4")
# Window ids hold the partition id in the high bits and a per-partition counter in the low bits.
_WINDOW_BITS = 32
_PIECES_PER_BATCH = 256


class Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _ID_TYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        num_bytes = length * _ID_TYPE.itemsize
        tail = self._replace(
            start=self.start + length, token_ids=self.token_ids[num_bytes:]
        )
        return self._replace(token_ids=self.token_ids[:num_bytes]), tail


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Pick a count for each ``(length, available)`` pair to maximise the sum, up to ``target``.

    Reachable sums are tracked in an integer bitset, where bit ``s`` represents the sum ``s``. The
    search stops as soon as ``target`` is reachable, so earlier lengths are preferred.
    """
    mask = (2 << target) - 1
    reachable = 1
    history = []
    for length, available in length_counts:
        history.append((length, reachable))
        remaining = min(available, target // length)
        multiplier = 1
        while remaining:
            multiplier = min(multiplier, remaining)
            reachable |= (reachable << multiplier * length) & mask
            remaining = remaining - multiplier
            multiplier = 2 * multiplier
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    counts = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            counts[length] += 1
    return counts


class PiecePool:
    """Buffer of pieces not yet assigned to a window, indexed by length."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self.capacity = capacity
        self.max_slack = max_slack
        self.tokens = 0
        self._waiting: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if piece.length not in self._waiting:
            insort(self._lengths, piece.length)
        self._waiting.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def _take(self, length: int) -> Piece:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            del (
                self._waiting[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return piece

    def _fullest(self, free_space: int) -> list[int]:
        """Return the piece lengths that best fill ``free_space``.

        Long pieces are tried first, saving short ones to fill the last gaps.
        """
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, free_space)]
        )
        length_counts = (
            (length, len(self._waiting[length])) for length in candidate_lengths
        )
        return sorted(
            solve_subset_sum(length_counts, free_space).elements(), reverse=True
        )

    def drain(self, leaving: int) -> Iterator[list[Piece]]:
        """Yield windows, each as full as possible, until at most ``leaving`` tokens remain."""
        # Emit exact fits first, starting with the longest pieces as they are the hardest to place.
        for length in self._lengths[::-1]:
            while length in self._waiting:
                seed_piece = self._take(length)
                fill_lengths = self._fullest(self.capacity - length)
                if length + sum(fill_lengths) < self.capacity:
                    self.add(seed_piece)
                    break
                yield [seed_piece, *map(self._take, fill_lengths)]
        while self.tokens > leaving:
            lengths = self._fullest(self.capacity)
            window = list(map(self._take, lengths))
            slack = self.capacity - sum(lengths)
            if slack > self.max_slack and self.tokens:
                head, tail = self._take(self._lengths[-1]).cut(slack)
                window.append(head)
                self.add(tail)
            yield window


def fill_windows(
    pieces: Iterable[Piece], capacity: int, max_slack: int, pool_windows: int
) -> Iterator[list[Piece]]:
    """Pack a stream of pieces into windows. No piece may be longer than ``capacity``."""
    pool = PiecePool(capacity, max_slack)
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.add(piece)
        if pool.tokens >= pool_windows * capacity:
            yield from pool.drain(leaving=capacity - 1)
    yield from pool.drain(leaving=0)


def _pieces(
    batches: Iterable[pa.RecordBatch], codec: Codec, capacity: int, eos_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for block in blocks(batch["text"]):
            doc_ids = batch["id"][block].to_pylist()
            encoded = codec.encode(batch["text"][block])
            for doc_id, tokens in zip(doc_ids, encoded):
                ids = np.append(tokens, eos_id).astype(_ID_TYPE)
                for start in range(0, len(ids), capacity):
                    yield Piece(
                        doc_id, len(ids), start, ids[start : start + capacity].tobytes()
                    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_slack: int = 16,
    pool_windows: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into windows, returning one row per piece.

    The output columns are ``(doc_id, start, length, token_ids, doc_tokens, sequence_id, offset)``.

    Each document is encoded as its token ids followed by ``eos_id`` and split every ``capacity``
    tokens. It is split further only to fill a window whose best fit leaves more than ``max_slack``
    tokens unused, so only the last window of a partition can exceed that slack. ``token_ids`` are
    little-endian uint32 values. ``start`` is the piece's position in the document and ``offset``
    its position in the window.

    Windows depend on the partitioning but not on row order within a partition, so task retries
    are deterministic. Window ids are unique but not consecutive. A null or empty text encodes to
    just ``eos_id``. Every row is packed, including those with null or duplicate ids. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative"
        )
    codec = share(docs.sparkSession, Codec(load_vocabulary(tokenizer_path)))
    rows = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        f"doc_id {rows.dtypes[0][1]}, start bigint, length bigint, token_ids binary,"
        " doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_packed_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pieces = _pieces(batches, codec.value, capacity, eos_id)
        windows = fill_windows(pieces, capacity, max_slack, pool_windows)
        for sequence_id, window in enumerate(
            windows, TaskContext.get().partitionId() << _WINDOW_BITS
        ):
            offset = 0
            for piece in window:
                doc_id, doc_tokens, start, token_ids = piece
                yield doc_id, start, piece.length, token_ids, doc_tokens, sequence_id, offset
                offset += piece.length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(iter_packed_records(batches), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*records)), arrow_schema)

    return rows.sortWithinPartitions("id", "text").mapInArrow(pack_partition, schema)


def assemble_windows(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training row per window: ``(sequence_id, token_ids, n_tokens, doc_ids, offsets)``.

    ``token_ids`` concatenates the pieces assigned by ``pack_documents``, padded to ``capacity``
    with ``pad_id``; longer windows are not truncated. ``offsets`` gives the start of each piece, so
    attention can be masked across pieces. Each aggregation group is at most one window in size,
    and the single shuffle also mixes consecutively packed windows. Empty input returns an empty
    DataFrame.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    windows = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    num_bytes = (F.greatest("n_tokens", F.lit(capacity)) * _ID_TYPE.itemsize).cast(
        "int"
    )
    return windows.select(
        "sequence_id",
        F.rpad(token_ids, num_bytes, F.lit(np.array(pad_id, _ID_TYPE).tobytes())).alias(
            "token_ids"
        ),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
