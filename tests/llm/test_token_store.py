"""Tests that token IDs read back from the token store match the tokenizer's own output."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetrail.llm import queries, tokens
from pricetrail.llm.token_store import (
    TokenizerConfig,
    TokenReader,
    TokenStore,
    write_token_store,
)
from pricetrail.llm.tokens import Encoder, smallest_id_dtype
from tests.llm.corpora import collect_by_id, documents, generate_text

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aÉ'sΣİ1.漢 \t\n\x01\x0b\x1c\x85\xa0",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(get_tokenizer_path(BY_WORD)), "<u2", 1, False)


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
@settings(deadline=None, database=None)
def test_encode_by_word_matches_encode(encoder, texts):
    texts = pa.array(texts, pa.string())
    assert encoder.encode_by_word(texts).to_arrow() == encoder.encode(texts).to_arrow()


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 10)
    texts = pa.array([generate_text(200, n, vocabulary=100) for n in range(3)])
    assert encoder.works_by_word()
    for i, ids in enumerate(encoder.encode(texts).to_arrow().to_pylist()):
        assert encoder.encode_by_word(texts[i : i + 1]).values.tolist() == ids


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_edge_case_rows_round_trip_and_are_stored_in_key_order(spark, tmp_path, name):
    texts = {n * 7 - 50: generate_text(n, n) for n in range(60)}
    texts |= {
        1: None,
        2: "",
        3: " Two  spaces <|endoftext|>\n",
        2**63 - 1: generate_text(40_000, 0),
    }
    rows = [*texts.items(), (None, "no id"), (3, texts[3]), (3, "a later text")]
    path = str(tmp_path / "a store")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    config = TokenizerConfig(get_tokenizer_path(name), 1)
    write_token_store(documents(spark, rows), path, config, keys_per_part=16)
    expected = {
        doc_id: encode_reference_ids(tokenizer, texts[doc_id])
        for doc_id in sorted(texts)
    }

    # Simulate an orphaned file left by a task whose executor was lost.
    (tmp_path / "a store/payload/0000000-lost.bin").write_bytes(b"\xff" * 9)
    store = TokenStore.open(path)
    stored_ids = np.concatenate(
        [np.fromfile(f"{path}/payload/{file}", "<u2") for file in store.files]
    )
    assert len(store.files) > 1 and stored_ids.tolist() == sum(expected.values(), [])

    lookup_df = documents(
        spark, [(3, ""), (2**63 - 1, ""), (13, ""), (1, ""), (4, ""), (None, "")]
    )
    fetched = collect_by_id(store.fetch(lookup_df))
    assert sorted(fetched) == [1, 3, 13, 2**63 - 1]
    assert all(row.ids == expected[doc_id] for doc_id, row in fetched.items())
    assert all(
        stored_ids[r.start : r.start + r.n_tokens].tolist() == r.ids
        for r in fetched.values()
    )

    reader = TokenReader(store)
    assert {doc_id: reader[doc_id].tolist() for doc_id in texts} == expected
    for missing_id in range(1_000, 1_200):
        with pytest.raises(KeyError):
            reader[missing_id]
    with pytest.raises(FileExistsError):
        write_token_store(lookup_df, path, config)


def test_ids_over_16_bits_use_wider_dtype():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BY_BYTE))
    encoder = Encoder(tokenizer, smallest_id_dtype(tokenizer, 70_000), 70_000, True)
    ids = encoder.encode(pa.array(["<|endoftext|>"]))[0]
    assert not encoder.works_by_word() and len(ids) > 2 and ids[-1] == 70_000


def test_token_files_query_matches_tokenizer(spark, small_folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BY_WORD))
    expected = []
    start = 0
    for row in (
        pq.read_table(f"{small_folder}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(encode_reference_ids(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_files(spark, small_folder).collect()) == expected
