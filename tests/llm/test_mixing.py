"""Tests for source mixing: word targets, Sainte-Laguë shard quotas and sampled words."""

import heapq
import math
import random
from collections import Counter

import pytest

from pricetrail.llm import queries
from pricetrail.llm.mixing import (
    MixConfig,
    plan_mix,
    allocate_shard_quotas,
    assign_cyclic_weights,
)
from pricetrail.plans.constants import create_small_df
from tests.llm.corpora import documents, get_query_plan, generate_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes, budget=1.5, cap=2):
    """Split the budget by cyclic weights 3, 1, 2, redistributing any excess over a source's cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > cap * sizes[source]
        ]
        if not capped_sources:
            return {**targets, **shares}
        for source in capped_sources:
            targets[source] = cap * sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_mix_matches_targets(rows, tolerance):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        assert sampled_words[row.source] == pytest.approx(
            row.target, rel=tolerance, abs=1
        )


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    rng = random.Random(0)
    votes = [400.3, *(rng.uniform(0.1, 30) for _ in range(20)), 7.5, 7.5]
    quotient_heap = [(-vote, source_key, 0) for source_key, vote in enumerate(votes)]
    heapq.heapify(quotient_heap)
    expected = Counter()
    for seat in range(round(sum(votes))):
        _, source_key, n_seats = heapq.heappop(quotient_heap)
        expected[source_key, seat // 50] += 1
        if n_seats + 1 < math.ceil(votes[source_key]):
            heapq.heappush(
                quotient_heap,
                (-votes[source_key] / (2 * n_seats + 3), source_key, n_seats + 1),
            )
    votes_df = create_small_df(spark, enumerate(votes), "source_key int, votes double")
    quotas = allocate_shard_quotas(votes_df, 50).collect()
    assert {(row.source_key, row.shard): row.quota for row in quotas} == expected


def test_edge_case_rows_meet_targets_and_sample_matches_summary(spark):
    sources = ["hot"] * 5 + ["B", "a", "é", "\U0001f600", "￮", "", None]
    rows = [(n, generate_text(5 + n % 40, n), sources[n % 12]) for n in range(120)]
    rows += [
        (200, None, "blank"),
        (201, " \n", "a"),
        (202, generate_text(30_000, 0), "long"),
    ]
    rows += [(None, "no id here", "B"), (203, "one", "tiny")]
    docs = documents(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    mix = plan_mix(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        MixConfig(1.5, 2, blocks_per_shard=9_000),
    )
    summary = mix.summary().collect()
    assert len(summary) == len(rows)
    assert_mix_matches_targets(summary, 0.001)

    sampled_df = mix.draw(docs)
    assert sampled_df.columns == docs.columns and "Python" not in get_query_plan(
        sampled_df
    )
    word_counts = Counter()
    original_words = {doc_id: set((text or "").split()) for doc_id, text, _ in rows}
    for row in sampled_df.collect():
        word_counts[row.doc_id] += len(row.text.split())
        assert set(row.text.split()) <= original_words[row.doc_id]
    assert word_counts == {row.doc_id: row.taken for row in summary if row.taken}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark,
        [(n, generate_text(50, n), "abc"[n % 3]) for n in range(300)],
        DOCUMENTS_SCHEMA,
    )
    weights = create_small_df(
        spark, [("a", 3), ("b", 1), ("x", 5)], "source string, weight int"
    )

    def collect_spans(df, seed):
        mix = plan_mix(df, weights, MixConfig(0.2, blocks_per_shard=500, seed=seed))
        return sorted(
            mix.spans.selectExpr("document.doc_id", "shard", "n_words").collect()
        )

    baseline = collect_spans(docs, 0)
    assert baseline == collect_spans(docs.repartition(7), 0) != collect_spans(docs, 1)
    word_counts = Counter()
    for doc_id, shard, n_words in baseline:
        word_counts[shard, "abc"[doc_id % 3]] += n_words
    assert word_counts == {
        (shard, s): n for shard in range(3) for s, n in (("a", 750), ("b", 250))
    }


def test_source_mix_query_meets_targets(spark, small_folder):
    assert_mix_matches_targets(queries.source_mix(spark, small_folder).collect(), 0.01)


def test_source_smaller_than_block_meets_target(spark, monkeypatch):
    monkeypatch.setattr("pricetrail.llm.mixing._MANY_BLOCKS", 200)
    rows = [
        (0, "just three words", "a"),
        *((n, generate_text(200, n), "bc"[n % 2]) for n in range(1, 60)),
    ]
    mix = queries.plan_training_mix(documents(spark, rows, DOCUMENTS_SCHEMA))
    assert mix.block_words > 50
    assert_mix_matches_targets(mix.summary().collect(), 0.02)
