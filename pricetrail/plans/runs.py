"""Detect runs of consecutive rows with the same value within a key (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pricetrail.plans.timeline import Timeline, lead_value, lag_value, running_sum


def _differs_from_neighbor(neighbor_col: str, value_col: str) -> Column:
    return col(neighbor_col).isNull() | ~col(neighbor_col)[value_col].eqNullSafe(
        col(value_col)
    )


def get_run_boundaries(df: DataFrame, timeline: Timeline, value_col: str) -> DataFrame:
    """Return the first and last row of each run, using null-safe comparison."""
    value_struct = struct(value_col)
    with_neighbors = timeline.scan(
        df, before=lag_value(value_struct), after=lead_value(value_struct)
    )
    return with_neighbors.where(
        _differs_from_neighbor("before", value_col)
        | _differs_from_neighbor("after", value_col)
    ).select(df.columns)


def summarize_runs(
    df: DataFrame, timeline: Timeline, value_col: str, wanted: Column | None = None
) -> DataFrame:
    """Return the first row and a summary of each run whose value passes the ``wanted`` filter.

    ``run_no`` numbers a key's matching runs from 1, and ``n_rows`` is the run length. The structs
    ``before``, ``last`` and ``after`` hold the row preceding the run, its last row and the row
    following it.
    """
    row = struct(*(name for name in df.columns if name not in timeline.keys))
    with_neighbors = timeline.scan(
        df, before=lag_value(row), after=lead_value(row), _position=running_sum(lit(1))
    )
    is_start = _differs_from_neighbor("before", value_col)
    is_end = _differs_from_neighbor("after", value_col)
    boundaries = with_neighbors.where(
        (is_start | is_end) & (lit(True) if wanted is None else wanted)
    )

    current = struct(row.alias("row"), "after", "_position")
    paired = timeline.scan(
        boundaries, _next=lead_value(current), run_no=running_sum(is_start.cast("int"))
    )
    run_end = when(is_end, current).otherwise(col("_next"))
    return paired.where(is_start).select(
        *df.columns,
        col("run_no").cast("int"),
        (run_end["_position"] - col("_position") + 1).alias("n_rows"),
        "before",
        run_end["row"].alias("last"),
        run_end["after"].alias("after"),
    )
