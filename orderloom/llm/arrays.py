"""Ragged arrays: short numeric lists stored in one flat NumPy array for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists: list `i` is `values[bounds[i]:bounds[i + 1]]`; `bounds[0]` is 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> RaggedArray:
        """Reinterpret the bytes of a binary or string column without nulls as lists of `dtype`."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_arrow(cls, column: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each list."""
        return np.bincount(self.owners, self.values, len(self))

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first `sizes[i]` values of each list `i`."""
        return RaggedArray(
            self.values[ranges(self.bounds[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at the given indices."""
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[ranges(self.bounds[indices], sizes)], sizes_to_offsets(sizes)
        )

    def found_in(self, other: RaggedArray) -> np.ndarray:
        """Return a boolean mask of the values present in the corresponding list of `other`."""
        return np.concatenate(
            [np.isin(*pair) for pair in zip(self, other, strict=True)]
        )

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_run_start[self.bounds] = True
        unique_indices = np.flatnonzero(is_run_start[:-1])
        return RaggedArray(
            sorted_lists.values[unique_indices],
            np.searchsorted(unique_indices, self.bounds),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each list."""
        offsets_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )
