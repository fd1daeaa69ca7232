"""Variable-length rows stored in a single flat NumPy array."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array whose row i is ``values[offsets[i]:offsets[i + 1]]``.

    The offsets span all values. In a DataFrame the rows are stored as a binary column, which Spark
    can transfer without per-element overhead.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Self:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_binary(cls, array: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> Self:
        """Reinterpret the bytes of each string as a row of `dtype` values."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return an Arrow binary view with one element per row."""
        buffers = (self.offsets * self.values.itemsize, self.values.view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        """Return a copy of the rows at `indices`, in that order."""
        return self.from_binary(self.to_binary().take(indices), self.values.dtype)

    def joined(self, boundaries: np.ndarray) -> Self:
        """Concatenate rows ``boundaries[i]:boundaries[i + 1]`` into row i of the result."""
        return type(self)(self.values, self.offsets[boundaries])

    def reduce(self, ufunc: np.ufunc, dtype: DTypeLike = None) -> np.ndarray:
        """Reduce each row with `ufunc`. Empty rows reduce to 0."""
        result = np.zeros(len(self), dtype or self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's sorted distinct 32-bit values and their counts within that row."""
        pairs, counts = np.unique(self.owners << 32 | self.values, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(self) + 1) << 32)
        return type(self)(pairs.astype(np.uint32), offsets), counts
