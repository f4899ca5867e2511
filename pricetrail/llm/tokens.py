"""Turning texts into token ids inside a task, with a vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricetrail.llm.ragged import RaggedArray
from pricetrail.llm.words import as_bytes, text_chunk_slices

# A call looks up each of its distinct words once, so it should bring about this much text.
BYTES_PER_CALL = 4 << 20

_MAX_REMEMBERED_WORDS = 500_000
_BYTES_PER_BATCH = 1 << 16
_WORDS_PER_BATCH = 256
_SEPARATOR = b"\x01"

_PROBE_TEXT = (
    "It's  twelve\t1 2 , . e \N{COMBINING ACUTE ACCENT} ΟΔΟΣ Σ\n\x0b\x0c\r'll 漢 字 "
)


def smallest_id_dtype(tokenizer: Tokenizer, end_id: int) -> str:
    """The narrowest little-endian type that holds all ids."""
    return "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"


class Encoder:
    """Gives the ids of whole texts, however long, each closed by ``end_id``."""

    def __init__(
        self, tokenizer: Tokenizer, id_type: str, end_id: int, special_as_text: bool
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._end_id = end_id
        self._divider_ids = self._ids(pa.array([_SEPARATOR])).values
        self._known: dict[bytes, bytes] = {}

    def works_by_word(self) -> bool:
        """Whether white space only parts words and leaves no trace in the ids."""
        splitter = self._tokenizer.pre_tokenizer
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not splitter or any(token.split() != [token] for token in added):
            return False
        spans = [span for _, span in splitter.pre_tokenize_str("a b 1 2 , .")]
        whole, apart = (
            self._ids(pa.array(texts)).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return np.array_equal(whole, apart) and spans == [
            (at, at + 1) for at in range(0, 11, 2)
        ]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Each text's ids. A null text is empty."""
        return self._closed(self._ids(texts))

    def encode_by_word(self, texts: pa.Array) -> RaggedArray:
        """Equal to ``encode`` where ``works_by_word``, but each distinct word is encoded once."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        numbered = split.values.dictionary_encode()
        known = self._known
        words = as_bytes(numbered.dictionary)
        new = list(filterfalse(known.__contains__, words))
        for first in range(0, len(new), _WORDS_PER_BATCH):
            some = new[first : first + _WORDS_PER_BATCH]
            known.update(zip(some, self._packed_ids(some)))
        packed = pa.array([known[word] for word in words], pa.binary()).take(
            numbered.indices
        )
        # Frequent words turn up early, so the latest arrivals are the ones to forget.
        while len(known) > _MAX_REMEMBERED_WORDS:
            known.popitem()
        per_text = as_bytes(
            pc.binary_join(pa.ListArray.from_arrays(split.offsets, packed), b"")
        )
        ids = np.frombuffer(b"".join(per_text), self._id_type)
        return self._closed(
            RaggedArray.of(ids, [len(text) // ids.itemsize for text in per_text])
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        """Words go to the tokenizer as one text, which is faster, if a divider can part its ids."""
        text = b" ".join(chain.from_iterable((word, _SEPARATOR) for word in words))
        ids = np.array(self._tokenize([text])[0], self._id_type)
        ends = np.flatnonzero(np.isin(ids, self._divider_ids)).tolist()
        if len(self._divider_ids) == 1 and len(ends) == len(words):
            return [
                ids[last + 1 : end].tobytes() for last, end in pairwise([-1, *ends])
            ]
        return [np.array(own, self._id_type).tobytes() for own in self._tokenize(words)]

    def _closed(self, ids: RaggedArray) -> RaggedArray:
        return RaggedArray.of(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.lengths + 1
        )

    def _ids(self, texts: pa.Array) -> RaggedArray:
        values, lengths = [np.zeros(0, self._id_type)], []
        for rows in text_chunk_slices(texts, _BYTES_PER_BATCH):
            ids = self._tokenize(as_bytes(texts[rows]))
            values.append(np.fromiter(chain.from_iterable(ids), self._id_type))
            lengths += map(len, ids)
        return RaggedArray.of(np.concatenate(values), np.array(lengths, np.int64))

    def _tokenize(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
