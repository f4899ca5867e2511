"""Detect benchmark contamination in a corpus.

An item has leaked if a document window of the item's length contains enough of its shingle weight,
ignoring case, punctuation and spacing. Each document shingle is looked up in an inverted index of
item shingles, which gives an upper bound on the similarity of any window. Candidates whose bound
reaches the threshold are verified exactly, so there are no false negatives, however the copy was
edited. The corpus is scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pricetrail.llm.frames import (
    SideTable,
    select_id_and_text,
    with_prefix_sums,
    exclude_doc_ids,
)
from pricetrail.llm.ragged import RaggedArray, find
from pricetrail.llm.words import Words, split_batches, ngram_hashes, shingle_sets
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import repartition_if_small

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for leak detection.

    A benchmark larger than ``words_per_scan`` words is split across several corpus scans. This
    limits the broadcast size and does not change the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    words_per_scan: int = 500_000


def _aggregate_spans(
    groups: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct groups with their minimum first and maximum last positions."""
    order = np.argsort(groups)
    unique_groups, starts = np.unique(groups[order], return_index=True)
    min_firsts = np.minimum.reduceat(firsts[order], starts)
    return unique_groups, min_firsts, np.maximum.reduceat(lasts[order], starts)


class _BenchmarkIndex:
    """Benchmark items with an inverted index of their highest-weight shingles.

    Each item's lowest-weight shingles, up to half the weight required for a leak, are not indexed
    and are assumed to occur in every document. This causes no false negatives and stops a common
    phrase from generating a candidate pair for every item that contains it.
    """

    def __init__(self, items: pa.Table, search: LeakSearchConfig):
        self._search = search
        self._ids = items["item_id"].combine_chunks()
        self._words, self._shingles, self._weights = (
            RaggedArray.from_arrow(items[name])
            for name in ("words", "shingles", "weights")
        )
        item_rows = self._weights.rows
        weights = self._weights.values
        self._totals = np.bincount(item_rows, weights)
        order = np.lexsort((weights, item_rows))
        cum_weights = (
            np.cumsum(weights[order])
            - (np.cumsum(self._totals) - self._totals)[item_rows]
        )
        is_low_weight = (
            cum_weights / self._totals[item_rows] < search.min_similarity / 2
        )
        self._assumed = np.bincount(item_rows, weights[order] * is_low_weight)
        indexed = order[~is_low_weight]
        indexed = indexed[np.argsort(self._shingles.values[indexed])]
        self._keys, sizes = np.unique(
            self._shingles.values[indexed], return_counts=True
        )
        self._postings = RaggedArray.of(indexed, sizes)

    def leaks_in(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.normalised(docs["text"]).hashes()
        leaks = []
        for row, item, first, last in self._candidates(words):
            n_words = len(self._words[item])
            start = max(0, first - n_words)
            end = last + n_words
            offset, similarity = self._best_window(item, words[row][start:end])
            if similarity >= self._search.min_similarity:
                leaks.append(
                    (
                        row,
                        item,
                        start + offset,
                        min(n_words, len(words[row])),
                        similarity,
                    )
                )
        if leaks:
            rows, items, *match_cols = map(pa.array, zip(*leaks))
            names = [column.split()[0] for column in _LEAK_SCHEMA.split(",")]
            yield pa.record_batch(
                [docs["doc_id"].take(rows), self._ids.take(items), *match_cols], names
            )

    def _hits(self, words: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return each (document, indexed shingle) match with its first and last position."""
        width = self._search.shingle_words
        positions, keys = find(self._keys, ngram_hashes(words.values, width))
        rows = words.row_at(positions)
        is_within_doc = positions + width <= words.offsets[rows + 1]
        positions = (positions - words.offsets[rows])[is_within_doc]
        pairs = (rows * len(self._keys) + keys)[is_within_doc]
        pairs, firsts, lasts = _aggregate_spans(pairs, positions, positions)
        return *np.divmod(pairs, len(self._keys)), firsts, lasts

    def _candidates(self, words: RaggedArray) -> list[list[int]]:
        """Return (document, item, first hit, last hit) for pairs that may reach the threshold."""
        rows, keys, firsts, lasts = self._hits(words)
        postings = self._postings.take(keys)
        hits = postings.rows
        pair_keys = rows[hits] * len(self._ids) + self._shingles.row_at(postings.values)
        pairs, firsts, lasts = _aggregate_spans(pair_keys, firsts[hits], lasts[hits])
        overlap = np.bincount(
            np.searchsorted(pairs, pair_keys), self._weights.values[postings.values]
        )
        rows, items = np.divmod(pairs, len(self._ids))
        upper_bound = (overlap + self._assumed[items]) / self._totals[items]
        candidates = np.column_stack([rows, items, firsts, lasts])
        return candidates[upper_bound >= self._search.min_similarity].tolist()

    def _best_window(self, item: int, words: np.ndarray) -> tuple[int, float]:
        """Return the offset and similarity of the best-matching window of the item's length."""
        width = self._search.shingle_words
        weights = self._weights[item]
        n_words = len(self._words[item])
        positions, shingles = find(self._shingles[item], ngram_hashes(words, width))
        order = np.argsort(shingles, kind="stable")
        positions = positions[order]
        shingles = shingles[order]
        # Count a shingle once per window: skip windows that also contain its previous occurrence.
        previous = np.where(
            np.diff(shingles, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        deltas = np.zeros(len(words) + 1, np.int64)
        np.add.at(
            deltas,
            np.maximum(positions + width - n_words, previous + 1),
            weights[shingles],
        )
        np.subtract.at(deltas, positions + 1, weights[shingles])
        window_weights = np.cumsum(deltas)[: max(1, len(words) - n_words + 1)]
        return int(window_weights.argmax()), float(window_weights.max() / weights.sum())


def _build_weighted_items(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Return deduplicated benchmark items with their words, shingles and IDF shingle weights."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.normalised(batch["text"]).hashes()
            shingles = shingle_sets(words, search.shingle_words)
            columns = [batch["item_id"], words.to_arrow(), shingles.to_arrow()]
            yield pa.record_batch(columns, ["item_id", "words", "shingles"])

    items, metrics = materialize_measured(
        benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
        .mapInArrow(
            tokenise, "item_id bigint, words array<bigint>, shingles array<bigint>"
        )
        .where(size("words") >= search.shingle_words)
        .withColumn("item", xxhash64("item_id", "words"))
        .dropDuplicates(["item"])
    )
    postings = items.select("item", explode("shingles").alias("shingle"))
    shingle_counts = SideTable(postings.groupBy("shingle").count().where("count > 1"))
    # Integer weights avoid floating-point error, so a full copy has a similarity of exactly 1.
    weight = ceil(1000 * log1p(metrics["n_rows"] / coalesce("count", lit(1))))
    weighted = (
        shingle_counts.attach(postings, "shingle", "item", "left")
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("shingle", weight.alias("weight")))).alias(
                "all"
            )
        )
    )
    return items.join(
        weighted.select("item", col("all.weight").alias("weights")), "item"
    )


def _scan_for_leaks(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(broadcast_items.value, search)
        for batch in split_batches(batches):
            yield from index.leaks_in(batch)

    leaks = materialize(texts.mapInArrow(scan_partition, _LEAK_SCHEMA))
    broadcast_items.unpersist()
    return leaks


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked item, with the best window and its ``similarity``.

    ``first_word`` (zero-based) and ``n_words`` are measured in normalised words. Null and empty
    texts never match, nor do items shorter than one shingle, which could match by chance. Duplicate
    items count once; duplicate documents are each reported. Ids may be null.
    """
    items = with_prefix_sums(
        _build_weighted_items(benchmark, search), ["item"], before=size("words")
    )
    items, metrics = materialize_measured(
        items.withColumn("scan", expr(f"before div {search.words_per_scan}")),
        scans=collect_set("scan"),
    )
    texts = repartition_if_small(select_id_and_text(docs))
    chunks = [items.where(col("scan") == scan_id) for scan_id in metrics["scans"]] or [
        items
    ]
    return reduce(
        DataFrame.union, (_scan_for_leaks(texts, chunk, search) for chunk in chunks)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best-matching item and similarity for each row.

    Rows with the same id, including null, are treated as one document. Ties are broken by the
    lowest ``item_id``.
    """
    best_item_id = F.min(struct((-col("similarity")).alias("order"), "item_id"))[
        "item_id"
    ]
    leaks_per_doc = (
        find_leaks(docs, benchmark, search)
        .groupBy(col("doc_id").alias("leaked_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    ids = select_id_and_text(docs).select("doc_id")
    joined = ids.join(leaks_per_doc, col("doc_id").eqNullSafe(col("leaked_id")), "left")
    contaminated = col("n_items").isNotNull().alias("contaminated")
    flagged = joined.select("doc_id", contaminated, "n_items", "item_id", "similarity")
    return flagged.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return exclude_doc_ids(docs, find_leaks(docs, benchmark, search))
