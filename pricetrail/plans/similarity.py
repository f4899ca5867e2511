"""Exact best-match similarity join on word sets, without comparing all pairs that share a word.

The metric is Jaccard similarity: intersection size over union size. Two similar sets become equal
when each omits a word or two, so they are joined on hashes of these subsets. Only the smallest
target matters for each subset, so a probe subset joins to at most one row however many sets are
similar. This resolves all short sets, and long sets that have a close match.

The remaining probes use one of two blocking strategies, neither of which misses a match:

- Prefix filtering: a better match must contain one of the probe's rarest words.
- Partition signatures: if words are hashed into enough parts, a better match differs from the probe
  by at most two words in some part. The resulting multi-word signatures stay selective even when
  every individual word is common.

Each probe counts the candidates from both strategies and uses the one that yields fewer.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import HotKeys, KeyFilter, skew_join

# Sets up to this size omit up to two words (about 100 subsets); longer sets omit at most one.
_MAX_SHORT_SET_SIZE = 14
_DIFFERENCES_PER_PART = 2


def find_best_matches(
    probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``probe`` with its best ``target`` and their ``similarity``.

    Probes with no match at or above ``threshold`` are dropped. Both inputs must have a unique id
    and an array of distinct ``words``.
    """
    min_similarity = Fraction(str(threshold))
    probes = materialize(probes.where(F.size("words") > 0))
    targets = materialize(targets).where(F.size("words") > 0)

    is_unresolved = col("n_rare") > 0
    subset_matches, metrics = materialize_measured(
        _match_by_subsets(probes, targets, min_similarity).withColumn(
            "n_rare", _prefix_filter_length(threshold)
        ),
        shortest_open=F.min(when(is_unresolved, F.size("words"))),
    )
    matches = subset_matches.select("probe", "similarity", "target")
    if metrics["shortest_open"] is not None:
        length_filter = F.size("words") >= math.ceil(
            metrics["shortest_open"] * min_similarity
        )
        pairs = generate_candidate_pairs(
            subset_matches.where(is_unresolved),
            targets.where(length_filter),
            min_similarity,
        )
        matches = matches.unionByName(_score_pairs(materialize(pairs), probes, targets))
    valid_matches = matches.where(col("similarity") >= threshold)
    return get_latest_per_key(valid_matches, ["probe"], ["similarity", "target"])


def _match_by_subsets(
    probes: DataFrame, targets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return every probe with the most similar ``target`` that shares a subset with it, if any."""
    join_keys = ["subset", "shared"]
    size = col("size")
    max_omitted = least(
        _max_omitted_words(size), _floor_fraction(size, 1 - min_similarity)
    )
    probe_subsets = _generate_subset_hashes(
        probes.select("probe", "words"), max_omitted
    )
    smallest_targets = (
        _generate_subset_hashes(targets.select("target", "words"), max_omitted)
        .transform(KeyFilter(probe_subsets, join_keys))
        .groupBy(join_keys)
        .agg(F.min(struct("size", "target")).alias("other"))
    )
    lower_bound = col("shared") / (col("size") + col("other.size") - col("shared"))
    best_targets = materialize(
        skew_join(probe_subsets, smallest_targets, join_keys, ["probe"])
        .groupBy("probe")
        .agg(F.max(struct(lower_bound, "other.target"))["target"].alias("target"))
    )
    target_words = targets.withColumnRenamed("words", "other_words")
    pairs = probes.join(
        skew_join(best_targets, target_words, ["target"], ["probe"]), "probe", "left"
    )
    return pairs.select("probe", "words", "target", _jaccard().alias("similarity"))


def _jaccard() -> Column:
    n_shared = array_size(array_intersect("words", "other_words"))
    return n_shared / (F.size("words") + F.size("other_words") - n_shared)


def _max_omitted_words(size: Column) -> Column:
    """Return the maximum number of words a subset may omit from a set of this size."""
    return when(size <= _MAX_SHORT_SET_SIZE, 2).otherwise(1)


def _floor_fraction(size: Column, fraction: Fraction) -> Column:
    return floor(size * fraction.numerator / fraction.denominator)


def _generate_subset_hashes(word_sets: DataFrame, max_omitted: Column) -> DataFrame:
    """Return the hash and size (``shared``) of each subset omitting up to ``max_omitted`` words.

    A subset's hash is the XOR of its word hashes. ``first`` and ``second`` are the 1-based
    positions of the omitted words, with 0 meaning none.
    """
    size = col("size")
    first = col("first")
    second = col("second")
    id_cols = word_sets.drop("words").columns

    def hash_at(position: Column) -> Column:
        return zeroifnull(get("hashes", position - 1))

    def explode_positions(max_position: Column, n_omitted: int) -> Column:
        return explode(
            sequence(lit(0), when(max_omitted >= n_omitted, max_position).otherwise(0))
        )

    hashes = transform("words", lambda word: xxhash64(word))
    set_hash = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return (
        word_sets.select(
            *id_cols, F.size("words").alias("size"), hashes.alias("hashes")
        )
        .withColumn("whole", set_hash)
        .withColumn("first", explode_positions(size, 1))
        .withColumn("second", explode_positions(greatest(first - 1, lit(0)), 2))
        .select(
            *id_cols,
            size,
            col("whole")
            .bitwiseXOR(hash_at(first))
            .bitwiseXOR(hash_at(second))
            .alias("subset"),
            (size - (first > 0).cast("int") - (second > 0).cast("int")).alias("shared"),
        )
    )


def _prefix_filter_length(threshold: float) -> Column:
    """Return how many of a probe's rarest words the prefix filter needs.

    This is one more than the maximum number of probe words that a better target missed by the
    subset join could lack, or 0 if no such target is possible.
    """
    size = F.size("words")

    def can_improve_match(n_missing: Column) -> Column:
        min_extra_words = when(n_missing > _max_omitted_words(size), 0).otherwise(
            _max_omitted_words(size - n_missing + 2) + 1
        )
        upper_bound = (size - n_missing) / (size + min_extra_words)
        return (upper_bound >= threshold) & (upper_bound > zeroifnull("similarity"))

    return zeroifnull(
        array_max(F.filter(sequence(lit(0), size), can_improve_match)) + 1
    )


def _n_parts(target_size: Column, min_similarity: Fraction) -> Column:
    """Return the part count needed for any similar probe, rounded up to 1, 2, 3, 4, 6, 8, ..."""
    max_differences = _floor_fraction(
        target_size, (1 - min_similarity) / min_similarity
    )
    min_parts = floor(max_differences / (_DIFFERENCES_PER_PART + 1)) + 1
    step = F.pow(2, greatest(length(F.bin(min_parts)) - 2, lit(0)))
    return (ceil(min_parts / step) * step).cast("int")


def _generate_part_subsets(word_sets: DataFrame, part_counts: Column) -> DataFrame:
    """Hash-partition each set once per entry of ``part_counts`` and return each part's subsets."""
    part_words = F.filter(
        "words", lambda word: pmod(xxhash64(word), "n_parts") == col("part")
    )
    parts = (
        word_sets.withColumn("n_parts", explode(part_counts))
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumn("words", part_words)
    )
    subsets = _generate_subset_hashes(parts, least("size", lit(_DIFFERENCES_PER_PART)))
    return subsets.withColumn("omitted", col("size") - col("shared"))


def generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return candidate id pairs, including every match lacking fewer than ``n_rare`` probe words."""
    word_token = explode(transform("words", lambda word: xxhash64(word))).alias("token")
    signature = xxhash64("n_parts", "part", "subset", "omitted").alias("token")
    probe_length = col("length")
    target_length = col("other_length")

    probes = probes.select("probe", F.size("words").alias("length"), "n_rare", "words")
    length_range = sequence(
        _floor_fraction(probe_length, min_similarity),
        _floor_fraction(probe_length, 1 / min_similarity),
    )
    part_counts = array_distinct(
        transform(length_range, lambda size: _n_parts(size, min_similarity))
    )
    target_omissions = sequence(lit(0), _DIFFERENCES_PER_PART - col("omitted"))
    probe_parts = _generate_part_subsets(probes, part_counts).withColumn(
        "omitted", explode(target_omissions)
    )
    probe_words = probes.select("probe", probe_length, "n_rare", word_token)
    probe_tokens = materialize(
        probe_words.union(
            probe_parts.select("probe", probe_length, lit(None), signature)
        )
    )

    targets = targets.select("target", F.size("words").alias("other_length"), "words")
    target_parts = _generate_part_subsets(
        targets, array(_n_parts(target_length, min_similarity))
    )
    target_tokens = targets.select("target", target_length, word_token)
    target_tokens = target_tokens.union(
        target_parts.select("target", target_length, signature)
    )
    target_tokens = materialize(
        target_tokens.transform(KeyFilter(probe_tokens, ["token"]))
    )

    candidates = skew_join(
        target_tokens,
        _choose_blocking_keys(probe_tokens, target_tokens),
        ["token"],
        ["target"],
    )
    length_filter = _floor_fraction(
        least(probe_length, target_length), 1 / min_similarity
    ) >= greatest(probe_length, target_length)
    return candidates.where(length_filter).select("probe", "target").distinct()


def _choose_blocking_keys(
    probe_tokens: DataFrame, target_tokens: DataFrame
) -> DataFrame:
    """Select each probe's rarest words or all its signatures, whichever yields fewer candidates."""
    token_counts = skew_join(
        probe_tokens,
        target_tokens.groupBy("token").count(),
        ["token"],
        ["probe"],
        "left",
    )
    sorted_tokens = sort_array(
        collect_list(struct(zeroifnull("count").alias("n"), "token"))
    )
    required_tokens = F.slice(
        sorted_tokens, 1, coalesce("n_rare", count("*").cast("int"))
    )
    cost = aggregate("needed.n", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        token_counts.groupBy("probe", "length", "n_rare")
        .agg(required_tokens.alias("needed"))
        .groupBy("probe", "length")
        .agg(F.min(struct(cost, "needed"))["needed"]["token"].alias("tokens"))
        .select("probe", "length", explode("tokens").alias("token"))
    )


def _score_pairs(pairs: DataFrame, probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each pair to its probe and target words and compute their Jaccard similarity."""
    target_words = targets.withColumnRenamed("words", "other_words")
    joined = skew_join(pairs, probes, ["probe"], ["target"])
    joined = HotKeys.find(pairs, ["target"]).join(joined, target_words, ["probe"])
    return joined.select("probe", _jaccard().alias("similarity"), "target")
