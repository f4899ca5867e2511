"""Mix data sources to target weights using only DataFrame functions.

Each source's documents are shuffled with a seed, concatenated into a word stream, and split into
fixed-size blocks. Blocks are apportioned among the sources by the Sainte-Lague (highest quotient)
method and fill the shards in allocation order. Every prefix of that order is nearly proportional,
so each source has an integer quota in each shard and every shard is close to the target mix.
A source fills its quotas with consecutive blocks from a seeded offset, one epoch at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pricetrail.llm.frames import SideTable, digest, explode_range, with_prefix_sums
from pricetrail.plans.scratch import materialize, materialize_measured

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = _WORD + r"[\x20\x09-\x0D]*"

# The block size shrinks until the smallest target spans _BLOCKS_PER_TARGET blocks, or until the
# total reaches about _MANY_BLOCKS.
_BLOCKS_PER_TARGET = 256
_MANY_BLOCKS = 250_000
_BIDS_PER_BATCH = 4_096


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus's words, each used up to ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 1
    max_block_words: int = 1_024
    blocks_per_shard: int = 16_384
    seed: int = 0


def _source_key() -> Column:
    """Return a fixed-width, non-null join key, so that a null source is treated as its own source."""
    return coalesce(digest(col("source").cast("string")), lit(b""))


def _document_key() -> Column:
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, _source_key().alias("of"), text_hash)


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode; given the small input size, Spark would use a single task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], place=lit(1))
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source", weights[col("place") % len(weight_cycle)].alias("weight")
    )


def with_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: each source's share by ``weight``, redistributing any excess over its cap.

    This is water-filling: all uncapped sources get the same rate of words per unit of weight.
    Capping too few or too many sources gives a lower rate, so the correct rate is the maximum over
    all cutoffs.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    sources, totals = materialize_measured(sources, words=F.sum("source_size"))
    active_sources = sources.where(weight > 0).withColumn("full_at", cap / weight)
    last_capped_first = [desc("full_at"), "source_key"]
    ranked = with_prefix_sums(
        active_sources, last_capped_first, open_cap=cap, open_weight=weight
    )
    total_cap = active_sources.agg(F.sum(cap)).first()[0] or 0
    excess_budget = budget * (totals["words"] or 0) - total_cap
    rate = (excess_budget + col("open_cap") + cap) / (col("open_weight") + weight)
    words_per_weight = ranked.agg(F.max(rate)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * words_per_weight))


def allocate_shard_quotas(sources: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Allocate a ``quota`` of blocks per ``source_key`` and ``shard`` by the Sainte-Lague method.

    ``votes`` is a source's exact, fractional share in blocks. It is divided by 1, 3, 5 and so on to
    give ``ceil(votes)`` quotients, and the highest quotients each receive a block (``seat``).
    ``first_seat`` is the index at which a quota starts among the blocks allocated to its source.
    """
    share, batch_index = col("votes"), col("run")
    # Sum as decimals so that the total block count does not depend on row order.
    total_blocks = zeroifnull(F.round(F.sum(share.cast("decimal(28,9)")))).cast(
        "bigint"
    )
    sources, totals = materialize_measured(
        sources.where(share > 0), n_seats=total_blocks
    )
    # Generate quotients in batches so that a large source is not exploded in a single task.
    batches = sources.withColumn("run", explode_range(ceil(share / _BIDS_PER_BATCH)))
    quotients = (
        _repartition_for_explode(batches, "source_key", "run")
        .withColumn("end", least((batch_index + 1) * _BIDS_PER_BATCH, ceil(share)))
        .withColumn("seat", explode_range(col("end"), batch_index * _BIDS_PER_BATCH))
        .select("source_key", "seat", (share / (2 * col("seat") + 1)).alias("quotient"))
    )
    ranked = with_prefix_sums(quotients, [desc("quotient"), "source_key"], rank=lit(1))
    return (
        ranked.where(col("rank") < totals["n_seats"])
        .groupBy("source_key", expr(f"rank div {blocks_per_shard}").alias("shard"))
        .agg(F.min("seat").alias("first_seat"), count("*").alias("quota"))
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sources`` holds each source's ``target``, and ``quotas`` its number of blocks per shard, each
    of ``block_words`` words. ``spans`` holds the range of a ``document`` that a ``shard`` samples in
    an ``epoch``: ``n_words`` starting at ``first_word``, with ``wrapped`` set once the epoch has
    wrapped around the end of the source's word stream.
    ``documents`` lists every document, sampled or not, with its ``size``.
    """

    documents: DataFrame
    sources: SideTable
    quotas: DataFrame
    spans: DataFrame
    block_words: int

    def summary(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its total words ``taken``."""
        sampled_counts = self.spans.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        doc_stats = self.sources.attach(self.documents, "source_key", "document")
        doc_stats = doc_stats.join(sampled_counts, "document", "left").fillna(
            0, ["taken"]
        )
        return doc_stats.select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of the planned ``docs``, once for each epoch that samples them.

        Texts are returned in full, except for the few at either end of a source's block range,
        which are trimmed to the sampled words.
        """
        word_ranges = sort_array(collect_list(struct("first_word", "n_words")))
        epochs = (
            _merge_adjacent_spans(self.spans.drop("shard"))
            .groupBy("document", "epoch", "size")
            .agg(when(F.sum("n_words") < col("size"), word_ranges).alias("cut_to"))
        )
        samples = epochs.groupBy("document").agg(
            collect_list(struct("cut_to")).alias("draws")
        )
        keyed_docs = docs.select(
            struct("*").alias("row"), _document_key().alias("document")
        )
        sampled_docs = keyed_docs.join(samples, "document").dropDuplicates(["document"])
        is_partial = col("cut_to").isNotNull()
        text = col("row.text").cast("string")
        words = when(is_partial, regexp_extract_all(text, lit(_WORD_AND_SPACE), 0))
        sampled_docs = sampled_docs.select("row", inline("draws")).withColumn(
            "words", words
        )
        word_slices = transform(
            "cut_to", lambda span: F.slice("words", span.first_word + 1, span.n_words)
        )
        text = when(is_partial, array_join(flatten(word_slices), "")).otherwise(text)
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")


def _choose_block_size(
    min_target: float, total_target: float, config: MixConfig
) -> int:
    preferred_size = max(min_target / _BLOCKS_PER_TARGET, total_target / _MANY_BLOCKS)
    return max(1, min(config.max_block_words, int(preferred_size)))


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that differ only in their word range. Such ranges are assumed to be contiguous."""
    return spans.groupBy(spans.drop("first_word", "n_words").columns).agg(
        F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
    )


def _blocks_to_spans(
    documents: DataFrame, blocks: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Map the selected blocks of each source's word stream to word spans within its documents."""
    shuffled = documents.where("size > 0").withColumn(
        "lot", xxhash64(lit(seed), "document")
    )
    doc_offsets = with_prefix_sums(
        shuffled, ["lot", "document"], ["source_key"], start=col("size")
    )
    block_range = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = col("block") * block_words - col("start")
    first_word = greatest(block_start, lit(0))
    n_words = least(block_start + block_words, "size") - first_word
    doc_blocks = doc_offsets.withColumn("block", explode(block_range)).join(
        blocks, ["source_key", "block"]
    )
    span_columns = [first_word.alias("first_word"), n_words.alias("n_words")]
    return _merge_adjacent_spans(
        doc_blocks.select(
            "document", "size", "shard", "epoch", "wrapped", *span_columns
        )
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents according to the ``weight`` of their ``source``.

    A document's size is its word count, splitting on ASCII whitespace; null and blank texts have
    size 0 and are never sampled. A null source is treated as its own source, and sources without a
    positive weight contribute nothing. Rows are deduplicated on id, source and text, and ids may be
    null. The plan is deterministic for a given seed, regardless of row order or partitioning.
    """
    word_count = coalesce(regexp_count(col("text").cast("string"), lit(_WORD)), lit(0))
    doc_sizes = docs.select(
        _document_key().alias("document"),
        _source_key().alias("source_key"),
        col("source").cast("string"),
        word_count.cast("bigint").alias("size"),
    )
    documents = materialize(doc_sizes.distinct())
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    weighted_sources = (
        documents.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key().alias("source_key")).agg(weight),
            "source_key",
            "left",
        )
        .fillna(0.0, ["weight"])
    )
    sources = SideTable(
        with_capped_targets(weighted_sources, config.budget, config.max_epochs),
        least=zeroifnull(F.min(nullifzero("target"))),
        total=zeroifnull(F.sum("target")),
    )
    block_words = _choose_block_size(
        sources.measured["least"], sources.measured["total"], config
    )

    # A source's last block is usually partial, so compute its share as epochs times block count.
    n_blocks = expr(f"(source_size + {block_words - 1}) div {block_words}")
    share = (try_divide("target", "source_size") * n_blocks).alias("votes")
    quotas = allocate_shard_quotas(
        sources.rows.select("source_key", share), config.blocks_per_shard
    )
    quotas = materialize(_repartition_for_explode(quotas, "source_key", "shard"))
    quota_start = col("first_seat")
    position = col("seat")
    first_block = pmod(xxhash64(lit(config.seed), "source_key"), n_blocks)
    blocks = (
        sources.attach(quotas, "source_key", "shard")
        .withColumn("seat", explode_range(quota_start + col("quota"), quota_start))
        .withColumns(
            {
                "epoch": floor(position / n_blocks),
                "block": (first_block + position) % n_blocks,
            }
        )
        .withColumn("wrapped", col("block") < first_block)
        .select("source_key", "block", "shard", "epoch", "wrapped")
    )
    spans = _blocks_to_spans(documents.drop("source"), blocks, block_words, config.seed)
    return MixPlan(documents, sources, quotas, spans, block_words)
