"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

All matches come from the pivot-based join in ``metric_join``. On its own, that join would be
quadratic on a corpus: unrelated texts are at distance 1 from every pivot, so they are replicated
to every cell. Two lossless steps therefore build its initial regions. First, documents with too
many shingles that appear in no other document cannot match anything and are pruned. Second, prefix
filtering groups the rest by their rarest shingles, at least one of which any matching pair shares.
Identical shingle sets are deduplicated throughout and weighted by their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    length,
    max_by,
    struct,
    when,
    xxhash64,
)

from pricetrail.llm.frames import SideTable, select_id_and_text, exclude_doc_ids
from pricetrail.llm.metric_join import MetricJoin
from pricetrail.llm.words import Words, split_batches, shingle_sets
from pricetrail.plans.components import connected_components
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import repartition_if_small, skew_join

# Pruning only needs a sample of each document's shingles: this multiple of the fraction that a
# match may be missing. Sampling is by hash and affects performance only, never the result.
_COUNTED_MARGIN = 1.6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingles' Jaccard similarity is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a percentage from 1 to 100"
            )


def _build_shingle_profiles(
    texts: DataFrame, shingle_words: int, sample_fraction: float
) -> DataFrame:
    """Return the ``size`` and ``digest`` of each text's shingle set, and a sample of its ``elements``."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(Words.at_spaces(batch["text"]).hashes(), shingle_words)
            digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            elements = sets.where(
                sets.values.astype(np.uint8) < 256 * sample_fraction
            ).to_arrow()
            columns = [batch["doc_id"], sets.lengths, digests, elements]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "elements"])

    schema = "doc_id bigint, size bigint, digest binary, elements array<bigint>"
    return texts.mapInArrow(profile_batches, schema)


def _filter_candidate_profiles(
    profiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the profiles of the documents that could have a match."""
    max_missing_percent = 100 - config.percent
    sampled = _build_shingle_profiles(
        texts, config.shingle_words, _COUNTED_MARGIN * max_missing_percent / 100
    )
    singleton_counts = (
        sampled.select("doc_id", explode("elements").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.min("doc_id").alias("doc_id"))
        .where("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_alone"))
    )
    is_prunable = expr(
        f"n_rows = 1 AND 100 * coalesce(n_alone, 0) > {max_missing_percent} * size"
    )
    valid_profiles = profiles.where("doc_id IS NOT NULL AND size > 0")
    return valid_profiles.join(singleton_counts, "doc_id", "left").where(~is_prunable)


def _prefix_filter_buckets(
    sets: DataFrame, percent: int, n_elements: int | None
) -> DataFrame:
    """Return each ``id``'s prefix-filter buckets (``circle``). Matching sets share at least one.

    Shingles are ordered globally, rarest first. For two matching sets, at least ``percent`` percent
    of each lies at or after their first common shingle. Shingles with identical posting lists form
    one bucket, and shingles that occur in only one set sort first and need no rows.
    """
    postings = sets.select("id", "size", explode("elements").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("id")).alias("holders")
    )
    shared_shingles = materialize(shingle_stats.where("n_holders > 1"))
    frequency_window = Window.partitionBy("id").orderBy(
        desc("n_holders"), desc("holders")
    )
    return materialize(
        skew_join(postings, shared_shingles, ["shingle"], ["id"], n_rows=n_elements)
        .groupBy("id", "size", "n_holders", "holders")
        .count()
        .withColumn("n_from_here", F.sum("count").over(frequency_window))
        .where(f"100 * n_from_here >= {percent} * size")
        .selectExpr("id", "holders AS circle")
    )


def _assign_regions(sets: DataFrame, buckets: DataFrame, copy_cost: float) -> DataFrame:
    """Assign a ``region`` to each set that could have a match, listing its earlier ones in ``met_in``.

    Buckets that share members are merged into one region to avoid replicating sets. The exception
    is a large, sparsely connected component, where it is cheaper to keep one region per bucket.
    """
    bucket_sizes = buckets.groupBy("circle").agg(
        F.min("id").alias("leader"), count("*").alias("n")
    )
    members = SideTable(bucket_sizes.where("n > 1")).attach(buckets, "circle", "id")
    edges = (
        members.where("id != leader").selectExpr("id AS a", "leader AS b").distinct()
    )
    column_mapping = {"node": "id", "least": "region", "size": "n_sets"}
    components = SideTable(
        connected_components(edges).withColumnsRenamed(column_mapping)
    )
    is_sparse = expr(
        f"sum(n + {copy_cost}) < n_sets * (n_sets + {copy_cost}) AS is_loose"
    )
    costs = (
        members.join(components.for_join, "id")
        .groupBy("region", "n_sets")
        .agg(is_sparse)
    )
    sparse_regions = SideTable(costs.where("is_loose").drop("n_sets"))

    assigned = sparse_regions.attach(
        sets.join(components.for_join, "id"), "region", "id", "left"
    )
    merged = assigned.where("is_loose IS NULL").withColumn(
        "met_in", array().cast("array<bigint>")
    )
    if not sparse_regions.n_rows:
        return merged
    buckets_by_id = members.groupBy("id").agg(collect_list("circle").alias("met_in"))
    replicated = (
        assigned.where("is_loose")
        .join(buckets_by_id, "id")
        .withColumn("region", explode("met_in"))
    )
    earlier_buckets = F.filter("met_in", lambda bucket: bucket < col("region"))
    return merged.unionByName(replicated.withColumn("met_in", earlier_buckets))


def _cluster_distinct_sets(
    distinct_sets: SideTable,
    texts: DataFrame,
    config: SimilarityConfig,
    metric_join: MetricJoin,
) -> DataFrame:
    """Return each distinct set's ``component_id`` and its per-document match count, ``n_links``."""
    representative_texts = texts.join(
        distinct_sets.for_join, col("doc_id") == col("id"), "semi"
    )
    sets, metrics = materialize_measured(
        _build_shingle_profiles(representative_texts, config.shingle_words, 1)
        .dropDuplicates(["digest"])
        .join(distinct_sets.for_join, "digest")
        .select("id", "weight", "size", "elements"),
        n_elements=F.sum("size"),
    )
    buckets = _prefix_filter_buckets(sets, config.percent, metrics["n_elements"])
    links = metric_join(
        _assign_regions(sets, buckets, metric_join.copy_cost), config.percent
    )
    edges = links.where("id != anchor").selectExpr("id AS a", "anchor AS b")
    components = connected_components(edges).selectExpr("node AS id", "least")
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        distinct_sets.rows.join(components, "id", "left")
        .join(link_counts, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(least, id) AS component_id",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    metric_join: MetricJoin = MetricJoin(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the cluster's lowest id) and ``n_links`` per ``doc_id``.

    Text is split on ASCII whitespace, with only A to Z lowercased. A text shorter than a shingle
    counts as one shingle; a null or blank text has none and matches nothing. Rows that share an id
    are counted in ``n_rows`` and produce one result, for the text with the most shingles. Rows with
    a null id also produce one result, with no matches. Shingles are compared by 64-bit hashes.
    """
    texts = repartition_if_small(select_id_and_text(docs))
    profiles = materialize(
        _build_shingle_profiles(texts, config.shingle_words, 0)
        .groupBy("doc_id")
        .agg(F.max(struct("size", "digest")).alias("set"), count("*").alias("n_rows"))
        .select("doc_id", "set.*", "n_rows")
    )
    distinct_sets = SideTable(
        _filter_candidate_profiles(profiles, texts, config)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), count("*").alias("weight"))
    )
    matched_sets = SideTable(
        _cluster_distinct_sets(distinct_sets, texts, config, metric_join).where(
            "n_links > 0"
        )
    )
    keyed_profiles = profiles.withColumn(
        "digest", when(col("doc_id").isNotNull(), col("digest"))
    )
    return matched_sets.attach(keyed_profiles, "digest", "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, unchanged, and all rows with a null id.

    If several rows share a retained id, the one with the longest text is kept.
    """
    clusters = cluster_near_duplicates(docs, config).where("doc_id IS NOT NULL")
    retained_docs = exclude_doc_ids(
        docs, clusters.where("component_id != doc_id OR n_rows > 1")
    )
    duplicate_ids = SideTable(
        clusters.where("component_id = doc_id AND n_rows > 1").select("doc_id")
    )
    if not duplicate_ids.n_rows:
        return retained_docs
    text = col("text").cast("string")
    longest_row = max_by(struct("*"), struct(length(text), text)).alias("row")
    deduplicated = (
        docs.join(duplicate_ids.for_join, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return retained_docs.unionByName(deduplicated.select("row.*"))
