"""Partition ordered rows into contiguous shards, minimising the size of the largest shard.

Rows in the same group must share a shard. Binary search finds the minimum capacity at which a
greedy pass fits into the given number of shards. A group larger than that capacity gets its own
shard; the maximum shard size is then still minimal, and the other shards stay balanced.

The full set of group boundaries is never collected. The driver searches a subset and assumes that
unexplored ranges can be cut anywhere. It then fetches more boundaries around the proposed cuts,
until every cut is a real boundary. The data collected therefore scales with the number of shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    row_number,
    struct,
    when,
)

from pricetrail.llm.frames import SideTable, digest, with_prefix_sums
from pricetrail.plans.constants import nested_literal
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import skew_join, get_slice_rows

# Per-record overhead on top of the text: an id and a length.
RECORD_HEADER_BYTES = 16

BUCKETS_PER_RANGE = 64
_BOUNDARIES_PER_TASK = 100_000


def record_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_HEADER_BYTES


def text_group_key() -> Column:
    return digest(coalesce(col("text").cast("string"), lit("")))


class _CutCandidates:
    """The valid cut points known to the driver, a subset of the byte offsets in ``starts``."""

    def __init__(self, starts: DataFrame, total: int):
        self._starts, self.total = starts, total
        self.known = sorted({0, total})
        self._unseen_after = {0}

    def greedy_reaches(self, capacity: int, n_shards: int) -> list[int] | None:
        """Return the capacity limit of each shard, as an offset, in an optimistic greedy pass.

        Returns None if the pass needs more than ``n_shards`` shards.
        """
        offset, limits = 0, []
        while offset < self.total:
            if len(limits) == n_shards:
                return None
            limits.append(offset + capacity)
            prev_boundary = self.known[bisect_right(self.known, offset + capacity) - 1]
            cut = (
                offset + capacity
                if prev_boundary in self._unseen_after
                else prev_boundary
            )
            offset = max(cut, self.known[bisect_right(self.known, offset)])
        return limits

    def reveal_around(self, offsets: list[int]) -> bool:
        """Fetch more boundaries from the unexplored ranges at or adjacent to these offsets.

        Returns False without fetching if no offset falls in an unexplored range.
        """
        indices = {bisect_right(self.known, offset) - 1 for offset in offsets}
        if self._unseen_after.isdisjoint(self.known[i] for i in indices):
            return False
        nearby = {
            boundary for i in indices for boundary in self.known[max(0, i - 1) : i + 2]
        }
        lows = sorted(nearby & self._unseen_after)
        highs = [self.known[bisect_right(self.known, low)] for low in lows]
        buckets = _pieces(self._starts, lows, highs)
        self._unseen_after.difference_update(lows)
        self._unseen_after.update(
            first for first, _, n_boundaries in buckets if n_boundaries > 2
        )
        self.known = sorted(
            {*self.known, *(boundary for bucket in buckets for boundary in bucket[:2])}
        )
        return True

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return cuts for a feasible capacity, spreading the slack so the last shard isn't short."""
        boundaries, last = self.known, len(self.known) - 1
        earliest = [last]
        for _ in range(n_shards - 1):
            end = earliest[-1]
            earliest.append(
                max(
                    0, min(bisect_left(boundaries, boundaries[end] - capacity), end - 1)
                )
            )
        i, cuts = 0, []
        for n_remaining in range(n_shards - 1, 0, -1):
            if i == last:
                break
            latest = min(
                bisect_right(boundaries, boundaries[i] + capacity) - 1,
                last - n_remaining,
            )
            target = bisect_left(
                boundaries,
                boundaries[i] + (self.total - boundaries[i]) // (n_remaining + 1),
            )
            i = max(min(target, latest), earliest[n_remaining], i + 1)
            cuts.append(boundaries[i])
        return cuts


def _bisect_right(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are <= ``value``, using binary search."""
    sorted_array = nested_literal(sorted_values, "array<bigint>")
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(nested_literal(steps, "array<int>"), lit(0), advance)


def _pieces(
    starts: DataFrame, lows: list[int], highs: list[int]
) -> list[tuple[int, int, int]]:
    """Split each range into equal-width buckets; return each one's min, max and boundary count."""
    ranges = nested_literal(list(zip(lows, highs)), "array<array<bigint>>")
    with_range_df = starts.withColumn(
        "ends", get(ranges, _bisect_right(lows, col("start")) - 1)
    )
    bucket = expr(
        f"(start - ends[0]) div ((ends[1] - ends[0]) div {BUCKETS_PER_RANGE} + 1)"
    )
    buckets = with_range_df.where("start < ends[1]").groupBy("ends", bucket)
    return [
        row[2:]
        for row in buckets.agg(F.min("start"), F.max("start"), F.count("*")).collect()
    ]


def minimax_cuts(starts: DataFrame, total: int, n_shards: int) -> list[int]:
    """Return the start offset of every shard but the first, given the groups' ``start`` offsets."""
    candidates = _CutCandidates(starts, total)
    capacity = 0

    def is_feasible(trial_capacity: int) -> bool:
        return candidates.greedy_reaches(trial_capacity, n_shards) is not None

    while True:
        capacity = bisect_left(range(total), True, lo=capacity, key=is_feasible)
        if not candidates.reveal_around(candidates.greedy_reaches(capacity, n_shards)):
            return candidates.even_cuts(capacity, n_shards)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group_key: Column | None = None,
    order_by: Column | None = None,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns; slots are consecutive within a shard.

    By default rows are sized by ``record_bytes``, grouped by identical text and ordered by
    ``doc_id``; a group sorts at the position of its first row. ``group_key`` must be fixed-width
    and ``order_by`` an integer. Null text is treated as empty, null sort keys come first, and sizes
    are clamped to at least 1. Duplicate rows each get their own slot. With fewer groups than
    shards, the trailing shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    entry = struct(
        struct(
            (text_group_key() if group_key is None else group_key).alias("key")
        ).alias("group"),
        (col("doc_id") if order_by is None else order_by).cast("bigint").alias("order"),
        greatest(record_bytes() if size is None else size, lit(1))
        .cast("bigint")
        .alias("size"),
    )
    rows = docs.select(struct("*").alias("row"), entry.alias("entry"))
    is_hot = col("count") > get_slice_rows(docs.sparkSession)
    entries, metrics = materialize_measured(
        rows.groupBy("entry").count(), n_hot=count_if(is_hot)
    )
    assignments = _place(entries, n_shards)
    if metrics["n_hot"]:
        hot_keys = SideTable(entries.where(is_hot).select("entry")).for_join
        sharded_df = _with_duplicate_index(
            rows.join(hot_keys, "entry", "anti"), assignments
        )
        sharded_df = sharded_df.unionByName(
            _with_skewed_duplicate_index(
                rows.join(hot_keys, "entry", "semi"), assignments
            )
        )
    else:
        sharded_df = _with_duplicate_index(rows, assignments)
    slot = col("first_slot") + col("repeat")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return sharded_df.select(row.alias("row")).select("row.*")


def _with_duplicate_index(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join the shard assignments and add ``repeat``, a zero-based row index per ``entry``."""
    duplicate_index = (
        row_number().over(Window.partitionBy("entry").orderBy("entry")) - 1
    )
    return rows.join(assignments, "entry").withColumn("repeat", duplicate_index)


def _with_skewed_duplicate_index(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Like ``_with_duplicate_index``, for hot keys that have too many rows for one task.

    These rows have no unique key, so they get surrogate ids, materialized to be stable on retry.
    """
    with_ids_df = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    indexed_df = with_prefix_sums(with_ids_df, ["serial"], ["entry"], repeat=lit(1))
    return skew_join(indexed_df, assignments, ["entry"], ["serial"]).drop("serial")


def _place(entries: DataFrame, n_shards: int) -> DataFrame:
    """Compute the ``shard`` and ``first_slot`` of each distinct ``entry``."""
    entries = entries.select("*", "entry.*")
    groups = entries.groupBy("group").agg(
        F.min(struct("order"))["order"].alias("first"), F.count("*").alias("n_entries")
    )
    entries = SideTable(groups.where("n_entries > 1")).attach(
        entries, "group", "order", "left"
    )
    entries = entries.withColumn("first", nvl2("n_entries", "first", "order"))
    n_bytes = col("size") * col("count")
    offsets_df, metrics = materialize_measured(
        with_prefix_sums(
            entries, ["first", "entry"], start=n_bytes, row_no=col("count")
        ),
        total=F.sum(n_bytes),
    )
    starts = materialize(
        offsets_df.groupBy("group").agg(F.min("start").alias("start")).drop("group")
    )
    starts = starts.coalesce(metrics["n_rows"] // _BOUNDARIES_PER_TASK + 1)
    cuts = minimax_cuts(starts, metrics["total"] or 0, n_shards)
    sharded_df = offsets_df.select(
        "entry", "row_no", _bisect_right(cuts, col("start")).alias("shard")
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("row_no").alias("first_row"))
    first_slot = (col("row_no") - col("first_row")).alias("first_slot")
    return sharded_df.join(broadcast(shard_starts), "shard").select(
        "entry", "shard", first_slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, one file per shard, sorted by slot."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)
