"""Point-in-interval range joins implemented as equi-joins.

Time is measured in ticks and bucketed into cells of 1, 16, 256, ... ticks, up to nearly a day. A
timestamp falls in one cell per level, and an interval decomposes into a few disjoint cells. A
timestamp is therefore in an interval if and only if they share a cell, and either side can be
pre-aggregated per cell before the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    call_function,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
)

from pricetrail.functions.clock import DAY, to_micros

_LEVEL_BITS = 4
_MICROS_PER_SECOND = to_micros(timedelta(seconds=1))


def _ceiling_shift(value: Column, bits: int) -> Column:
    return shiftright(value + ((1 << bits) - 1), bits)


@dataclass(frozen=True)
class TimeGrid:
    """A grid of ``n_ticks`` ticks of ``tick`` microseconds that covers the data from ``origin``."""

    origin: int
    tick: int
    n_ticks: int

    @classmethod
    def fitting(cls, df: DataFrame, time_col: str) -> TimeGrid:
        """Build a grid with a tick at every timestamp, using second resolution if possible."""
        micros = unix_micros(time_col)
        min_micros, max_micros, all_whole_seconds = df.agg(
            F.min(micros), F.max(micros), bool_and(micros % _MICROS_PER_SECOND == 0)
        ).first()
        if min_micros is None:
            return cls(0, _MICROS_PER_SECOND, 0)
        tick = _MICROS_PER_SECOND if all_whole_seconds else 1
        return cls(min_micros, tick, (max_micros - min_micros) // tick + 1)

    @property
    def top_level(self) -> int:
        return ((to_micros(DAY) // self.tick).bit_length() - 1) // _LEVEL_BITS

    def ticks_in(self, duration: timedelta) -> int:
        ticks, remainder = divmod(to_micros(duration), self.tick)
        if remainder:
            raise ValueError(f"{duration} is not a whole number of seconds")
        return ticks

    def _floor(self, micros: Column) -> Column:
        offset = micros - self.origin
        return call_function("div", offset - pmod(offset, self.tick), lit(self.tick))

    def at_or_before(self, time_col: Column | str) -> Column:
        return self._floor(unix_micros(time_col))

    def at_or_after(self, time_col: Column | str) -> Column:
        return self._floor(unix_micros(time_col) + (self.tick - 1))

    def clamped_at_or_after(self, time_col: Column | str) -> Column:
        """Like ``at_or_after``, but clamp the result to ``[0, n_ticks]``."""
        tick = self.at_or_after(time_col)
        return when(tick < 0, 0).when(tick > self.n_ticks, self.n_ticks).otherwise(tick)

    @staticmethod
    def _cell(level: Column | int, index: Column) -> Column:
        return shiftleft(index, _LEVEL_BITS) + level

    def cells_around(self, tick: Column) -> Column:
        """Return an array of the cells that contain ``tick``, one per level."""
        levels = range(self.top_level + 1)
        return array(
            *(
                self._cell(level, shiftright(tick, level * _LEVEL_BITS))
                for level in levels
            )
        )

    def split_at_top_cells(self, intervals: DataFrame) -> DataFrame:
        """Split each ``[start, stop)`` interval into one segment per overlapping ``top_cell``.

        ``fills_it`` is true if the segment covers the entire cell.
        """
        bits = self.top_level * _LEVEL_BITS
        start, stop = col("start"), col("stop")
        cell_indices = sequence(shiftright(start, bits), shiftright(stop - 1, bits))
        cell_start = shiftleft("_index", bits)
        cell_stop = shiftleft(col("_index") + 1, bits)
        segment_cols = {
            "top_cell": self._cell(self.top_level, col("_index")),
            "fills_it": (start <= cell_start) & (stop >= cell_stop),
            "start": greatest(start, cell_start),
            "stop": least(stop, cell_stop),
        }
        exploded = intervals.where(start < stop).withColumn(
            "_index", explode(cell_indices)
        )
        return exploded.withColumns(segment_cols).drop("_index")

    def cover(self, intervals: DataFrame) -> DataFrame:
        """Replace ``start`` and ``stop`` with one row per ``cell`` of the minimal exact cover."""
        cell_ranges = []
        for level in range(self.top_level + 1):
            first = _ceiling_shift(col("start"), level * _LEVEL_BITS)
            end = shiftright("stop", level * _LEVEL_BITS)
            if level == self.top_level:
                cell_ranges.append((level, first, end))
                continue
            # Cells in [inner_first, inner_end) are covered by whole cells of the next level.
            inner_first = shiftleft(_ceiling_shift(first, _LEVEL_BITS), _LEVEL_BITS)
            inner_end = shiftleft(shiftright(end, _LEVEL_BITS), _LEVEL_BITS)
            cell_ranges.append((level, first, least(inner_first, end)))
            cell_ranges.append((level, greatest(inner_first, inner_end), end))
        range_structs = [
            struct(lit(level).alias("_level"), first.alias("_first"), end.alias("_end"))
            for level, first, end in cell_ranges
        ]
        other_cols = [
            name for name in intervals.columns if name not in ("start", "stop")
        ]
        return (
            intervals.select(*other_cols, inline(array(*range_structs)))
            .where(col("_first") < col("_end"))
            .withColumn("_index", explode(sequence("_first", col("_end") - 1)))
            .select(*other_cols, self._cell(col("_level"), col("_index")).alias("cell"))
        )
