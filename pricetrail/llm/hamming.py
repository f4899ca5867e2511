"""Exact Hamming radius search over 64-bit codes using multi-index hashing.

Codes are split into four 16-bit blocks, each with its own hash table. The radius is divided among
the blocks so that, by the pigeonhole principle, two codes within the radius are within the
per-block radius in at least one block. Probing all such bit flips gives no false negatives.
"""

from __future__ import annotations

import numpy as np

from pricetrail.llm.ragged import concat_ranges

CODE_BITS = 64
N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of 64 booleans into one code."""
    return np.packbits(bits.reshape(-1)).view(np.int64)


def block_flip_masks(radius: int) -> list[np.ndarray]:
    """Return, for each block, all XOR masks within that block's share of the radius."""
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    n_flipped = np.bitwise_count(masks).astype(np.int8)
    return [
        masks[n_flipped <= (radius - block) // N_BLOCKS] for block in range(N_BLOCKS)
    ]


def _split_blocks(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint16).reshape(-1, N_BLOCKS).T


class _BlockHashTable:
    """Hash table from block value to code indices. ``values[i]`` holds the keys of code ``i``."""

    def __init__(self, values: np.ndarray):
        self._sizes = np.bincount(values.ravel(), minlength=_BLOCK_VALUES).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._is_used = self._sizes > 0
        order = np.argsort(values.ravel(), kind="stable")
        self._codes = (order // values.shape[1]).astype(np.int32)

    def probe(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value index and code index of every match."""
        hits = np.flatnonzero(self._is_used.take(values))
        buckets = values[hits].astype(np.intp)
        sizes = self._sizes[buckets]
        return (
            np.repeat(hits, sizes),
            self._codes[concat_ranges(self._starts[buckets], sizes)],
        )


class MultiProbeIndex:
    """Index for many codes and few queries. Bit flips are enumerated at query time."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = [
            _BlockHashTable(block[:, None]) for block in _split_blocks(codes)
        ]
        self._changes: dict[int, list[np.ndarray]] = {}

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within the radius."""
        if radius not in self._changes:
            self._changes[radius] = block_flip_masks(radius)
        query = np.array([code], np.int64)
        is_candidate = np.zeros(len(self._codes), bool)
        for table, block, masks in zip(
            self._tables, _split_blocks(query), self._changes[radius]
        ):
            is_candidate[table.probe(block ^ masks)[1]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[hamming_distance(self._codes[candidates], query) <= radius]


class ExpandedIndex:
    """Index for few codes and many queries. Bit flips are enumerated at build time."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        blocks = zip(_split_blocks(codes), block_flip_masks(radius))
        self._tables = [
            _BlockHashTable(block[:, None] ^ masks)
            for block, masks in blocks
            if len(masks)
        ]

    def pairs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and code indices of all pairs within the radius. May contain duplicates."""
        matches = []
        for table, block in zip(self._tables, _split_blocks(queries)):
            query_idx, code_idx = table.probe(block)
            is_match = (
                hamming_distance(queries[query_idx], self._codes[code_idx])
                <= self._radius
            )
            matches.append([query_idx[is_match], code_idx[is_match]])
        return tuple(np.concatenate(matches, axis=1))
