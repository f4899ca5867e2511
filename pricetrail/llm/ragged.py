"""Variable-length rows stored as flat value and offset arrays, for vectorized batch processing."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching elements in ``values`` and in ``sorted_values``."""
    indices = np.searchsorted(sorted_values, values)
    in_bounds = np.flatnonzero(indices < len(sorted_values))
    matches = in_bounds[sorted_values[indices[in_bounds]] == values[in_bounds]]
    return matches, indices[matches]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls.of(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.of(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first[:-1])
