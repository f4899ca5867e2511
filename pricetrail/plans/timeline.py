"""Skew-tolerant ordered window functions for keys that may be too large for one task.

Each hot key is range-partitioned into slices at sampled boundaries, so the slices stay balanced
even when rows cluster in time. The window is evaluated within each slice. Cross-slice state, such
as the preceding row or the running sum so far, comes from a summary table with one row per slice.
Without hot keys, this reduces to a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from pricetrail.plans.constants import nested_literal
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import MAX_SLICES, HotKeys, get_sample_fraction, sample_rows

_SAMPLES_PER_BOUNDARY = 8
_SEED = 29


@dataclass(frozen=True)
class OffsetValue:
    """The value from the previous row (lag), or from the next row (lead) if ``ahead`` is set."""

    value: Column | str
    ahead: bool = False

    def over(self, window: WindowSpec) -> Column:
        return (lead if self.ahead else lag)(self.value).over(window)

    def inside(self, window: WindowSpec) -> Column:
        """Evaluate within a slice, using a struct to distinguish a null from the slice boundary."""
        return OffsetValue(named_struct(lit("value"), self.value), self.ahead).over(
            window
        )

    def summary(self, position: Column, descending: bool) -> Column:
        return (max_by if self.ahead == descending else min_by)(self.value, position)

    def outside(self, summary_col: str, cross_slice_window: WindowSpec) -> Column:
        return OffsetValue(summary_col, self.ahead).over(cross_slice_window)

    def merge(self, carry_value: Column, local_value: Column) -> Column:
        return when(local_value.isNull(), carry_value).otherwise(local_value["value"])


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate from a key's first row to ``end``: the previous, current or last row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    end: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.end)
        return self.aggregate(self.value).over(frame)

    inside = over

    def summary(self, position: Column, descending: bool) -> Column:
        return self.aggregate(self.value)

    def outside(self, summary_col: str, cross_slice_window: WindowSpec) -> Column:
        end = -1 if self.end == Window.currentRow else self.end
        return self.aggregate(summary_col).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, end)
        )


def lag_value(value: Column | str) -> OffsetValue:
    """Return a measure for the value in the key's previous row."""
    return OffsetValue(value)


def lead_value(value: Column | str) -> OffsetValue:
    """Return a measure for the value in the key's next row."""
    return OffsetValue(value, ahead=True)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a measure for the cumulative sum, including the current row."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_min(value: Column | str) -> RunningAggregate:
    """Return a measure for the cumulative minimum, including the current row."""
    return RunningAggregate(value, F.min, least)


def min_before(value: Column | str) -> RunningAggregate:
    """Return a measure for the cumulative minimum, excluding the current row."""
    return RunningAggregate(value, F.min, least, end=-1)


def running_max(value: Column | str) -> RunningAggregate:
    """Return a measure for the cumulative maximum, including the current row."""
    return RunningAggregate(value, F.max, greatest)


def total(value: Column | str) -> RunningAggregate:
    """Return a measure for the sum over all rows of the key."""
    return RunningAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


class Timeline:
    """A per-key row ordering, with the slice boundaries needed to split its hot keys.

    Keys must be non-null, and ``order_by`` must name non-null integer or timestamp columns. Results
    are correct for any boundaries, so ``sample_df`` may be a cheaper DataFrame with a distribution
    similar to the one being scanned, such as a feed before deduplication.
    """

    def __init__(
        self,
        sample_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self.slice_column = "_".join(["_slice", *keys, *order_by])
        timestamp_cols = {
            field.name
            for field in sample_df.schema
            if field.dataType == TimestampType()
        }
        numeric_order = [
            unix_micros(name) if name in timestamp_cols else col(name)
            for name in order_by
        ]
        # Cache the sample so that one scan yields both the hot keys and their slice boundaries.
        cached_sample = sample_rows(sample_df.select(*keys, *order_by)).persist()
        try:
            self.hot = HotKeys.in_sample(cached_sample, keys, n_rows)
            self._position = array(self.hot.key_hash, *numeric_order)
            self._cuts = self._draw_cuts(cached_sample) if self.hot else []
        finally:
            cached_sample.unpersist()

    @property
    def one_slice(self) -> list[str]:
        """The partition columns that identify a slice in the output of ``sliced``."""
        return [*self.keys, self.slice_column] if self.hot else self.keys

    def _draw_cuts(self, sample_df: DataFrame) -> list[list[int]]:
        """Return sorted slice boundaries, oversampling first to even out the slice sizes."""
        stride = min(_SAMPLES_PER_BOUNDARY, self.hot.rows_per_slice)
        fraction = (
            stride
            / self.hot.rows_per_slice
            / get_sample_fraction(sample_df.sparkSession)
        )
        sampled_positions = (
            sample_df.where(self.hot.is_hot)
            .sample(fraction, _SEED)
            .select(self._position)
            .distinct()
            .take(2 * stride * MAX_SLICES)
        )
        return sorted(row[0] for row in sampled_positions)[stride - 1 :: stride]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column, unless there are no hot keys or an earlier scan already added it.

        A row's slice id is the number of boundaries at or before it. A binary search computes it
        bit by bit, unrolled into one projection per step to stay within whole-stage codegen.
        """
        if not self.hot or self.slice_column in df.columns:
            return df
        slice_id = col(self.slice_column)
        initial_cols = {
            self.slice_column: lit(0),
            "_place": when(self.hot.is_hot, self._position),
        }
        df = df.withColumns(initial_cols)
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = nested_literal(
                self._cuts[(1 << bit) - 1 :: 2 << bit], "array<array<bigint>>"
            )
            in_upper_half = coalesce(
                get(midpoints, slice_id) <= col("_place"), lit(False)
            )
            df = df.withColumn(
                self.slice_column, 2 * slice_id + in_upper_half.cast("int")
            )
        return df.drop("_place")

    def scan(
        self,
        df: DataFrame,
        /,
        descending: bool = False,
        **measures: OffsetValue | RunningAggregate,
    ) -> DataFrame:
        """Add one window column per measure. Scanning the result again needs no further shuffle."""
        direction = desc if descending else asc
        sort_cols = [direction(name) for name in self.order]
        if not self.hot:
            window = Window.partitionBy(*self.keys).orderBy(*sort_cols)
            return df.withColumns(
                {name: m.over(window) for name, m in measures.items()}
            )

        df = self.sliced(df)
        partition_cols = self.one_slice
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(
            direction(self.slice_column)
        )
        position = struct(*self.order)
        carry_measures = {f"_outside_{name}": m for name, m in measures.items()}
        carry_df = materialize(
            df.where(self.hot.is_hot)
            .groupBy(*partition_cols)
            .agg(
                *(
                    m.summary(position, descending).alias(name)
                    for name, m in carry_measures.items()
                )
            )
            .withColumns(
                {
                    name: m.outside(name, cross_slice_window)
                    for name, m in carry_measures.items()
                }
            )
        )
        merged_cols = {
            n: m.merge(col(f"_outside_{n}"), col(n)) for n, m in measures.items()
        }
        return (
            df.withColumns({name: m.inside(window) for name, m in measures.items()})
            .join(broadcast(carry_df), partition_cols, "left")
            .withColumns(merged_cols)
            .drop(*carry_measures)
        )
