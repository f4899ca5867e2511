"""Tests for benchmark contamination detection. The items and their questions are synthetic."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries
from pricetrail.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_max_similarities(texts, items):
    """Return the maximum similarity for each (text, item) pair that shares a shingle.

    The item is compared with every window of the same length in the text.
    """
    tokenized = [
        re.findall(r"[^\W_]+", (text or "").casefold()) for text in [*texts, *items]
    ]
    texts, items = tokenized[: len(texts)], tokenized[len(texts) :]
    counts = Counter(shingle for item in items for shingle in shingles(item))
    idf_weights = {
        s: math.ceil(1000 * math.log1p(len(items) / n)) for s, n in counts.items()
    }
    similarities = {}
    for doc_id, words in enumerate(texts):
        doc_shingles = shingles(words)
        for item_id, item in enumerate(items):
            if (item_shingles := shingles(item)) & doc_shingles:
                windows = (
                    shingles(words[i : i + len(item)]) for i in range(len(words))
                )
                max_overlap = max(
                    sum(map(idf_weights.get, item_shingles & window))
                    for window in windows
                )
                similarities[doc_id, item_id] = max_overlap / sum(
                    map(idf_weights.get, item_shingles)
                )
    return similarities


def test_finds_all_verbatim_copies_across_multiple_scans(spark):
    items = [generate_text(n, seed=n) for n in [*range(5, 70), 400]]
    texts = [
        f"{generate_text(n % 4 * 30, -n)} {item} {generate_text(n % 3, -n)}"
        for n, item in enumerate(items)
    ]
    config = LeakSearchConfig(words_per_scan=1_500)
    leaks = find_leaks(
        documents(spark, texts), documents(spark, items, BENCHMARK_SCHEMA), config
    )
    expected = [
        (n, n, n % 4 * 30, len(item.split()), 1.0) for n, item in enumerate(items)
    ]
    assert sorted(leaks.collect()) == expected


def test_edited_copy_similarity_matches_brute_force(spark):
    template = "which of the following statements is true about"
    items = [f"{template} {generate_text(30 + n, seed=n)}" for n in range(40)]
    texts = [
        f"{generate_text(50, -n - 1)} {replace_random_words(items[n % 40], n // 40, n)} end"
        for n in range(200)
    ]
    expected = {
        pair: similarity
        for pair, similarity in brute_force_max_similarities(texts, items).items()
        if similarity >= 0.8
    }
    leaks = find_leaks(
        documents(spark, texts), documents(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert all(
        row.similarity == pytest.approx(expected[row.doc_id, row.item_id])
        for row in leaks
    )
    assert len(expected) > 100 and len(leaks) == len(expected)


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_finds_all_copies_just_above_similarity_threshold(spark, least):
    # The rewordings and truncations are synthetic.
    template = "which of the following statements is true about "
    items = [template * (n % 2) + generate_text(n, seed=n) for n in range(20, 60)]
    items += [generate_text(50, seed=n, vocabulary=3) for n in range(3)]
    texts = []
    for n, words in enumerate(map(str.split, items)):
        n_dropped = int((1 - least) * (len(words) - 4))
        clause = generate_text(max(1, n_dropped - 4), f"clause {n}").split()
        reworded = [*words[:9], *clause, *words[9 + len(clause) :]]
        for variant in (
            reworded,
            words[n_dropped:],
            words[:-n_dropped],
            words[12:] + words[:12],
        ):
            texts.append(
                " ".join(
                    [
                        generate_text(n % 3 * 20, -n),
                        *variant,
                        generate_text(n % 5 * 5, f"end {n}"),
                    ]
                )
            )
    expected = {
        pair: s
        for pair, s in brute_force_max_similarities(texts, items).items()
        if s >= least
    }
    config = LeakSearchConfig(min_similarity=least)
    leaks = find_leaks(
        documents(spark, texts), documents(spark, items, BENCHMARK_SCHEMA), config
    ).collect()
    assert sum(similarity < least + 0.05 for similarity in expected.values()) > 60
    assert len(leaks) == len(expected)
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == expected


def test_handles_edge_case_rows(spark):
    item = generate_text(30, 1)
    other_item = generate_text(20, 2)
    uppercase_item = ", ".join(item.upper().split()) + "!"
    items = [
        (1, item),
        (1, item),
        (0, item),
        (None, other_item),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    rows = [
        (1, uppercase_item),
        (2, f"{generate_text(150_000, 3)}\n{item}"),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, " ".join(item.split()[:15])),
        (7, " ".join(item.split()[15:])),
        (8, " ".join(reversed(item.split()))),
        (9, f"{item} " * 300),
        (9, f"{item} " * 300),
        (None, other_item),
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, BENCHMARK_SCHEMA)
    flags = flag_contaminated(docs, benchmark).collect()
    assert Counter(tuple(row) for row in flags if row.contaminated) == {
        (1, True, 2, 0, 1.0): 1,
        (2, True, 2, 0, 1.0): 1,
        (9, True, 2, 0, 1.0): 2,
        (None, True, 1, None, 1.0): 1,
    }
    clean_docs = drop_contaminated(docs, benchmark)
    assert len(flags) == len(rows) and clean_docs.columns == docs.columns
    assert sorted(collect_by_id(clean_docs)) == [3, 4, 5, 6, 7, 8]


def test_empty_benchmark_flags_nothing(spark):
    flags = flag_contaminated(
        documents(spark, [generate_text(40, 0)]), documents(spark, [], BENCHMARK_SCHEMA)
    )
    assert flags.collect() == [(0, False, 0, None, 0.0)]


def test_contamination_query_matches_brute_force(spark, small_folder):
    texts, items = (
        pq.read_table(f"{small_folder}/{name}.parquet").sort_by(key)["text"].to_pylist()
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected_ids = {
        doc_id
        for (doc_id, _), s in brute_force_max_similarities(texts, items).items()
        if s >= 0.8
    }
    flags = collect_by_id(queries.benchmark_contamination(spark, small_folder))
    assert (
        expected_ids
        and {doc_id for doc_id, row in flags.items() if row.contaminated}
        == expected_ids
    )
