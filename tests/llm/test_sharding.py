"""Tests for minimax cuts against dynamic programming, and for shard and slot assignment."""

import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries, sharding
from pricetrail.llm.sharding import assign_shards, minimax_cuts, write_shards
from pricetrail.plans.constants import create_small_df
from tests.llm.corpora import collect_by_id, documents, get_query_plan, generate_text


def compute_min_max_shard_size(sizes, n_shards):
    boundaries = np.cumsum([0, *sizes])
    best = boundaries
    for _ in range(n_shards - 1):
        best = np.array(
            [np.maximum(best, end - boundaries).min() for end in boundaries]
        )
    return best[-1]


def compute_shard_sizes(cuts, boundaries):
    assert set(cuts) <= set(boundaries)
    return [end - start for start, end in pairwise([0, *cuts, boundaries[-1]])]


@pytest.fixture
def revealed(monkeypatch):
    """Run the boundary search on an array instead of Spark and record each pass's bucket count."""
    bucket_counts = []

    def fake_collect_buckets(starts, lows, highs):
        buckets = []
        for low, high in zip(lows, highs):
            in_range = starts[slice(*np.searchsorted(starts, [low, high]))]
            bucket_ids = (in_range - low) // (
                (high - low) // sharding.BUCKETS_PER_RANGE + 1
            )
            for bucket in np.split(in_range, np.flatnonzero(np.diff(bucket_ids)) + 1):
                buckets.append((int(bucket[0]), int(bucket[-1]), len(bucket)))
        bucket_counts.append(len(buckets))
        return buckets

    monkeypatch.setattr(sharding, "_pieces", fake_collect_buckets)
    return bucket_counts


@pytest.mark.parametrize("seed", range(40))
def test_cuts_minimize_largest_shard(revealed, seed):
    rng = random.Random(seed)
    sizes = [
        int(rng.paretovariate(0.9) * 16) for _ in range(rng.choice([1, 5, 60, 700]))
    ]
    n_shards = rng.choice([1, 2, 7, 40])
    boundaries = list(accumulate(sizes, initial=0))
    shard_sizes = compute_shard_sizes(
        minimax_cuts(np.array(boundaries[:-1]), boundaries[-1], n_shards), boundaries
    )
    assert max(shard_sizes) == compute_min_max_shard_size(sizes, n_shards)
    assert sum(size > 0 for size in shard_sizes) == min(n_shards, len(sizes))


def test_collects_few_boundaries_and_balances_shards_around_skewed_group(revealed):
    sizes = np.random.default_rng(0).lognormal(7, 1, 3_000_000).astype(int) + 16
    sizes[1_000_000] = sizes.sum() // 2
    boundaries = np.cumsum([0, *sizes])
    shard_sizes = sorted(
        np.diff(
            [0, *minimax_cuts(boundaries[:-1], int(boundaries[-1]), 40), boundaries[-1]]
        )
    )
    assert shard_sizes[-1] == sizes.max() and shard_sizes[-2] < 1.05 * shard_sizes[0]
    assert len(revealed) < 12 and sum(revealed) < 30_000


def test_cuts_are_optimal_on_spark_dataframe(spark):
    sizes = [random.Random(n).randint(1, 999) for n in range(2_000)]
    boundaries = list(accumulate(sizes, initial=0))
    starts_df = create_small_df(
        spark, [(start,) for start in boundaries[:-1]], "start bigint"
    )
    assert max(
        compute_shard_sizes(minimax_cuts(starts_df, boundaries[-1], 9), boundaries)
    ) == compute_min_max_shard_size(sizes, 9)


def assert_valid_shard_assignment(rows, get_text):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[get_text(row) or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(slots_by_shard)


def test_shards_and_writes_edge_case_rows(spark, no_broadcasts, tmp_path):
    rows = [
        (n, "the same" if n % 3 == 0 else generate_text(n % 20, n)) for n in range(150)
    ]
    rows += [(200, None), (201, ""), (None, "no id"), (None, "no id")]
    rows += [rows[1], (7, generate_text(50_000, 0))]
    docs = documents(spark, rows).selectExpr("*", "'old' AS shard")
    sharded_df = assign_shards(docs, 6)
    assert sharded_df.columns == [*docs.columns, "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row[:2] for row in actual), key=repr) == sorted(rows, key=repr)
    assert assert_valid_shard_assignment(actual, lambda row: row.text) == list(range(6))
    slots = pq.read_table(tmp_path / "shards/shard=3")["slot"].to_pylist()
    assert slots == sorted(slots)


def test_heavily_duplicated_rows_are_numbered_across_multiple_tasks(spark, request):
    rows = [(n, generate_text(n % 20 + 1, n)) for n in range(100)] + [
        (None, None),
        (7, "again"),
    ] * 100
    docs = documents(spark, rows).repartition(5)
    expected = assign_shards(docs, 4).collect()
    request.getfixturevalue("tiny_slices")
    sharded_df = assign_shards(docs, 4)
    actual = sharded_df.collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert assert_valid_shard_assignment(actual, lambda row: row.text) == list(range(4))
    assert re.search(
        r"windowspecdefinition\(entry#\d+, _range#", get_query_plan(sharded_df)
    )


def test_balanced_shards_query_is_valid_and_optimal(spark, medium_folder):
    rows = pq.read_table(f"{medium_folder}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    actual = collect_by_id(queries.balanced_shards(spark, medium_folder))
    assert assert_valid_shard_assignment(
        actual.values(), lambda row: texts[row.doc_id]
    ) == list(range(40))
    assert {n: (row.size, row.text_crc32) for n, row in actual.items()} == {
        n: (len(text) + 16, zlib.crc32(text)) for n, text in texts.items()
    }
    group_sizes = defaultdict(int)
    shard_sizes = defaultdict(int)
    for doc_id, row in sorted(actual.items()):
        group_sizes[texts[doc_id]] += row.size
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes.values()) == compute_min_max_shard_size(
        group_sizes.values(), 40
    )
