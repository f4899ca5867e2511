"""Exact medians and quantiles for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This
module stores them as rows of a cumulative histogram instead, and computes quantiles from it with
regular aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pricetrail.plans.scratch import materialize
from pricetrail.plans.timeline import Timeline, running_sum, total


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Build a cumulative histogram with one row per key and distinct value.

    ``value_col`` must hold non-null integers. ``n_equal`` counts the key's rows with that value,
    ``n_upto`` those at or below it, and ``n_all`` all of them. For pre-aggregated input, pass the
    count column as ``weight``.
    """
    counts = df.groupBy(*keys, value_col).agg(F.sum(weight or lit(1)).alias("n_equal"))
    counts = materialize(counts)
    timeline = Timeline(counts, keys, [value_col])
    cumulative = timeline.scan(
        counts, n_upto=running_sum("n_equal"), n_all=total("n_equal")
    )
    return cumulative.select(*keys, value_col, "n_equal", "n_upto", "n_all")


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate cumulative counts to the value at a 1-based ``position``, which is rounded up."""
    return F.min(when(col("n_upto") >= position, col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate cumulative counts to the nearest-rank percentile, without interpolation."""
    return F.min(when(col("n_upto") * 100 >= col("n_all") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate cumulative counts to the median, averaging the middle values for an even count."""
    n_all = col("n_all")
    return value_at(value_col, n_all / 2) / 2 + value_at(value_col, (n_all + 1) / 2) / 2
