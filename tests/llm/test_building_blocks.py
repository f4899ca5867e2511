"""Test word hashes, Hamming indexes, perfect hashes and prefix sums against Python references."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricetrail.llm.frames import with_prefix_sums
from pricetrail.llm.hamming import ExpandedIndex, MultiProbeIndex, hamming_distance
from pricetrail.llm.perfect_hash import HashPartition, PerfectHash, PerfectHashTable
from pricetrail.llm.words import Words, split_by_size, shingle_sets
from pricetrail.plans.constants import create_small_df

TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    "É",
    "é",
    "\0",
    "abcdefgh",
    "x" * 31,
    " ",
    " ",
    "\n",
    "\x0b",
    "\xa0",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXT_LISTS = st.lists(st.none() | TEXT_STRATEGY, min_size=1)


def plain_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.at_spaces(pa.array(texts, pa.string())).hashes()
    words = [plain_words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(TEXT_LISTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_set_sizes_and_overlap_match_reference(texts, width):
    actual = shingle_sets(Words.at_spaces(pa.array(texts, pa.string())).hashes(), width)
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(plain_words, texts)
    ]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert len(np.intersect1d(actual[0], actual[len(texts) - 1])) == len(
        expected[0] & expected[-1]
    )


def test_normalised_words_ignore_case_punctuation_and_width():
    texts = pa.array(["«Ça VA» — l’été, ＡＢ! 漢字", "ça va l été ab 漢 字"])
    hashes = Words.normalised(texts).hashes()
    assert hashes[0].tolist() == hashes[1].tolist() and len(hashes[0]) == 7


def test_split_by_size_covers_all_rows():
    assert split_by_size(np.array([4, 4, 30, 0, 1]), 8) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert split_by_size(np.zeros(0, int)) == []


@pytest.mark.parametrize("radius", [0, 1, 3, 7, 10])
def test_hamming_indexes_match_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(-(2**63), 2**63, 20)
    noise = np.packbits(rng.random((2000, 64)) < rng.random((2000, 1)) / 4).view(
        np.int64
    )
    codes = np.tile(centres, 100) ^ noise
    within_radius = hamming_distance(centres[:, None], codes) <= radius
    assert set(zip(*ExpandedIndex(codes, radius).pairs(centres))) == set(
        zip(*np.nonzero(within_radius))
    )
    multi_probe_index = MultiProbeIndex(codes)
    for centre, expected in zip(centres, within_radius):
        assert (
            multi_probe_index.within(centre, radius).tolist()
            == np.flatnonzero(expected).tolist()
        )
    assert len(multi_probe_index.within(0, 64)) == len(codes)


@pytest.mark.parametrize("n", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(n):
    keys = np.arange(n) // 3
    fingerprints = np.arange(n)
    perfect_hash = PerfectHash.build(keys, fingerprints)
    assert sorted(perfect_hash.places(keys, fingerprints)) == list(range(n))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * n + 320


def test_perfect_hash_rejects_unknown_and_duplicate_keys():
    ids = np.arange(1000)
    partition = HashPartition(
        HashPartition.store(
            ids[::2], {"fingerprint": ids[::2], "square": ids[::2] ** 2}
        )
    )
    matches, values = partition.probe(ids, ids)
    assert (
        matches.tolist() == ids[::2].tolist() and (values["square"] == matches**2).all()
    )
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1]), np.array([2, 2]))


def test_probe_handles_hot_partition_replication(spark):
    entries = spark.range(50).selectExpr(
        "id AS key", "-id AS fingerprint", "id * id AS square"
    )
    probes = spark.range(300).selectExpr(
        "id", "if(id < 100, id, 7) AS key", "-key AS fingerprint"
    )
    actual = PerfectHashTable.build(entries, 50, entries_per_part=8).probe(
        probes, probes_per_task=20
    )
    expected = [(n, n * n) for n in range(50)] + [(n, 49) for n in range(100, 300)]
    assert sorted(actual.collect()) == expected


def test_prefix_sums_carry_across_range_partitions(spark):
    rows = [
        (key, position, position % 7)
        for key, n in enumerate([3, 200, 1, 40])
        for position in range(n)
    ]
    df = create_small_df(spark, rows, "key int, place int, amount int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_prefix_sums(
            df, ["place"], ["key"], before=col("amount")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected_sums = list(
        accumulate((position % 7 for position in range(200)), initial=0)
    )
    assert len(actual) == len(rows) and all(
        row.before == expected_sums[row.place] for row in actual
    )
