"""Ragged arrays: variable-length rows stored in one flat array for vectorised NumPy operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Ragged":
        """Wrap list elements or string bytes without copying. The array must not contain nulls."""
        if pa.types.is_nested(array.type):
            offsets = array.offsets.to_numpy().astype(np.int64)
            return cls(array.flatten().to_numpy(), offsets - offsets[0])
        _, offsets, data = (binary := array.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def code_points(cls, strings: Sequence[str]) -> "Ragged":
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def cut_from(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Build rows by copying slices of ``values``. The slices may overlap."""
        return cls(
            values.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.cut_from(
            self.values, self.offsets.take(indices), self.lengths.take(indices)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask, np.int64)))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive ``group_offsets`` into one row per group."""
        return Ragged(self.values, self.offsets[group_offsets])

    def sums(self, data: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Return the per-row sums of ``data``, which has one entry per value."""
        return self.reduce(np.add, data, dtype)

    def reduce(
        self, ufunc: np.ufunc, data: np.ndarray, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce ``data`` per row with a binary ``ufunc``. Empty rows reduce to 0."""
        result = np.zeros(len(self), dtype or data.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            data, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
