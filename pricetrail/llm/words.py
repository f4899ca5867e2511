"""Vectorized 64-bit hashing of words and word shingles, for use inside a Spark task."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetrail.llm.ragged import RaggedArray, concat_ranges

# Tasks process about this much text at a time, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# Non-ASCII punctuation (Latin-1, general, CJK), then kana and ideographs, which lack word spacing.
_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_CJK_CHARS = re.compile("[\u3040-\u30ff\u3400-\u9fff]")


def _build_translation_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase
    return bytes.maketrans(source.encode(), target.ljust(len(source)).encode())


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.view(np.uint64) + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose size, excluding the last row, is within ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_chunk_slices(batch["text"], limit)
        )


def _folded(text: bytes) -> bytes:
    if text.isascii():
        return text
    folded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _CJK_CHARS.sub(r" \g<0> ", _UNICODE_PUNCTUATION.sub(" ", folded)).encode()


class Words:
    """A batch of texts split into words."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._offsets = np.searchsorted(self._starts, text_starts)

    @classmethod
    def at_spaces(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace and lowercase ASCII letters."""
        return cls(as_bytes(texts), _WHITESPACE_TRANSLATION)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Case-fold and split on whitespace and punctuation; each ideograph or kana is a word."""
        return cls(
            [_folded(text) for text in as_bytes(texts)], _PUNCTUATION_TRANSLATION
        )

    @property
    def n_bytes(self) -> np.ndarray:
        """The byte length of each word, flattened across texts."""
        return self._lengths

    def hashes(self, stem_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or its first ``stem_bytes`` bytes, returning one row per text."""
        starts = self._starts
        lengths = (
            self._lengths
            if stem_bytes is None
            else np.minimum(self._lengths, stem_bytes)
        )
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def read_block(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
            return uint64_view[starts[word_indices] + offset] & mask

        hashes = mix64(
            read_block(slice(None), 0) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining] = mix64(
                hashes[remaining].view(np.uint64) ^ read_block(remaining, offset)
            )
            remaining = remaining[lengths[remaining] > offset + 8]
        for index, start, length in zip(
            remaining, starts[remaining], lengths[remaining]
        ):
            hashes[index] = (
                xxhash.xxh3_64_intdigest(self._data[start : start + length]) - 2**63
            )
        return RaggedArray(hashes, self._offsets)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive word hashes."""
    n_ngrams = max(0, len(word_hashes) - width + 1)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += word_hashes[offset : offset + n_ngrams].view(np.uint64)
    return mix64(combined)


def shingle_sets(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes.

    A text with fewer than ``width`` words is padded to one shingle; a text with no words has none.
    """
    lengths = word_hashes.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded_values = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    padded = RaggedArray.of(padded_values, lengths + pad_lengths)
    counts = np.maximum(padded.lengths - width + 1, 0)
    shingles = ngram_hashes(padded_values, width)[
        concat_ranges(padded.offsets[:-1], counts)
    ]
    return RaggedArray.of(shingles, counts).distinct()
