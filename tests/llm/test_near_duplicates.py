"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from pricetrail.llm import queries
from pricetrail.llm.metric_join import MetricJoin
from pricetrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from pricetrail.plans.constants import create_small_df
from tests.llm.corpora import (
    assert_matches_sql,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def brute_force_components(sets, percent):
    """Return each set's size, the lowest index in its connected component, and its link count."""
    component_ids, n_links = list(range(len(sets))), [0] * len(sets)
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low < high
                else component_ids
            )
    return list(zip(map(len, sets), component_ids, n_links))


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def make_near_duplicate_corpus():
    rng = random.Random(0)
    passage = generate_text(60, "passage")
    variants = [generate_text(120, "family")]
    for n in range(70):
        variants.append(
            replace_random_words(rng.choice(variants), rng.randint(0, 2), n)
        )
    chain_words = generate_text(400, "chain").split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts_with_passage = [f"{generate_text(n, n)} {passage}" for n in range(0, 90, 2)]
    short_texts = [generate_text(rng.randint(0, 7), n, vocabulary=2) for n in range(50)]
    texts = [
        *variants,
        *chain,
        *texts_with_passage,
        *short_texts,
        *(generate_text(80, n + 0.5) for n in range(30)),
    ]
    texts += [passage.upper()] * 100
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts, config, join):
    actual = collect_by_id(
        cluster_near_duplicates(documents(spark, texts), config, join)
    )
    sets = [shingles(text, config.shingle_words) for text in texts]
    assert [actual[n][1:4] for n in range(len(texts))] == brute_force_components(
        sets, config.percent
    )


def test_clusters_and_link_counts_match_brute_force(spark):
    assert_matches_brute_force(
        spark,
        make_near_duplicate_corpus(),
        SimilarityConfig(4, 85),
        MetricJoin(leaf_sets=4, n_pivots=5),
    )


def test_matches_brute_force_when_regions_exceed_task_load(spark, no_broadcasts):
    assert_matches_brute_force(
        spark,
        make_near_duplicate_corpus(),
        SimilarityConfig(5, 80),
        MetricJoin(task_load=9_000, n_pivots=8),
    )


def test_shared_boilerplate_does_not_merge_texts_into_one_region(spark, monkeypatch):
    rng = random.Random(0)
    original_join = MetricJoin.__call__
    max_region_sizes = []

    def join_spy(self, sets, percent):
        max_region_sizes.append(
            max(n for _, n in sets.groupBy("region").count().collect())
        )
        return original_join(self, sets, percent)

    boilerplate = [generate_text(40, n) for n in range(900)]
    texts = [" ".join(rng.sample(boilerplate, 12)) for _ in range(400)]
    texts += [replace_random_words(texts[n % 30], n % 9, n) for n in range(90)]
    monkeypatch.setattr(MetricJoin, "__call__", join_spy)
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(2, 80), MetricJoin(task_load=20_000)
    )
    assert max_region_sizes[0] < 20


@pytest.fixture
def join_as_one_region(spark, monkeypatch):
    """Provide a function that checks an oversized region's link counts and counts tiled rows."""
    original_tile = MetricJoin._tile
    tiled_row_counts = []

    def tile_spy(join, dense_cells):
        tiles, core_links = original_tile(join, dense_cells)
        tiled_row_counts.append(tiles.count())
        return tiles, core_links

    def run_join(sets):
        rows = [(0, n, 1, sorted(elements), []) for n, elements in enumerate(sets)]
        schema = "region long, id long, weight long, elements array<long>, met_in array<long>"
        sets_df = create_small_df(spark, rows, schema)
        links = MetricJoin(task_load=9_000, leaf_sets=4)(sets_df, 85)
        link_counts = dict(links.groupBy("id").sum("n_links").collect())
        expected = [n_links for *_, n_links in brute_force_components(sets, 85)]
        assert [link_counts.get(n, 0) for n in range(len(sets))] == expected
        return sum(tiled_row_counts)

    monkeypatch.setattr(MetricJoin, "_tile", tile_spy)
    return run_join


def test_pivots_partition_long_chain_into_cells(join_as_one_region):
    chain = [set(range(start, start + 40)) for start in range(0, 450, 3)]
    # Without pivot partitioning, tiling the chain's five blocks would produce ten rows per set.
    assert join_as_one_region(chain) < 3 * len(chain)


def test_template_variants_are_linked_without_pairwise_comparison(join_as_one_region):
    assert (
        join_as_one_region([{*range(40), -n - 1} - {n % 40} for n in range(200)]) == 0
    )


def test_boundary_sets_are_compared_with_dense_cluster_in_tiles(join_as_one_region):
    dense_cluster = [{*range(100), -n - 1} for n in range(100)]
    assert (
        join_as_one_region(
            [*dense_cluster, *({*range(n, 100 + n)} for n in range(4, 16))]
        )
        > 0
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(60_000, 1)
    words = generate_text(24, 2).split()
    rows = [
        (-5, long_text),
        (2**62, replace_random_words(long_text, 100, 0)),
        (1, None),
        (2, ""),
        (3, " \n"),
        # Sharing 16 of 20 shingles exactly meets the similarity threshold; 15 falls below it.
        (4, " ".join(words)),
        (5, " ".join(words[:20])),
        (6, " ".join(words[5:])),
        (7, "Twice over"),
        (7, "Twice over"),
        (7, None),
        (8, "TWICE\tover"),
        (None, "twice over"),
        (None, "twice over"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[n] for n in (0, 2, 3, 4, 5, 7, 8, 12, 13)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_jaccard_classes_query_matches_sql(spark, medium_folder):
    actual_df = queries.jaccard_classes(spark, medium_folder)
    assert_matches_sql(actual_df, medium_folder, queries.JACCARD_CLASSES_SQL)
