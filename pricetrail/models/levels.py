"""Typical price levels, computed iteratively on a price histogram instead of individual offers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    concat_ws,
    count,
    lit,
    log,
    transform,
)

from pricetrail.plans.constants import nested_literal, create_small_df
from pricetrail.plans.quantiles import compute_cumulative_counts, value_at
from pricetrail.plans.scratch import materialize

# Prevents floating-point error from excluding a price that lies exactly on a bound.
_TOLERANCE = 1e-10


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("n_equal")) / F.sum("n_equal")


def _count_and_range_aggs() -> list[Column]:
    return [
        F.sum("n_equal").alias("n_offers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def sigma_clipped_prices(training: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each chip's typical price, removing outliers by iterative sigma clipping.

    An outlier is more than ``n_sigma`` standard deviations from the mean log price. The retained
    prices always form an interval, so an iteration needs only two bounds for each of the few chips.
    """
    histogram = materialize(
        training.where(col("price") > 0)
        .groupBy("series", "is_ti", "price")
        .agg(count("*").alias("n_equal"))
        .withColumn("chip", concat_ws("/", "series", "is_ti"))
    )
    raw_stats = (
        histogram.groupBy("chip", "series", "is_ti")
        .agg(*_count_and_range_aggs())
        .collect()
    )
    active_bounds = {
        row.chip: {
            "centre": math.log(row.min_price),
            "low": -1.0,
            "high": math.log(2**64),
        }
        for row in raw_stats
    }
    stats_by_chip: dict[str, list[Row]] = {chip: [] for chip in active_bounds}
    while active_bounds:
        for stats in _moments_within(histogram, active_bounds):
            iterations = stats_by_chip[stats.chip]
            if iterations and iterations[-1].n_offers == stats.n_offers:
                del active_bounds[stats.chip]
                continue
            iterations.append(stats)
            margin = n_sigma * math.sqrt(max(stats.variance, 0)) + _TOLERANCE
            bounds = active_bounds[stats.chip]
            active_bounds[stats.chip] = {
                "centre": stats.mean,
                "low": max(bounds["low"], stats.mean - margin),
                "high": min(bounds["high"], stats.mean + margin),
            }

    def build_report_row(initial: Row) -> tuple:
        *clipping_rounds, final = stats_by_chip[initial.chip]
        counts = (initial.n_offers, final.n_offers, len(clipping_rounds))
        prices = (final.min_price, final.max_price, math.exp(final.mean))
        return initial.series, initial.is_ti, *counts, *prices

    return create_small_df(
        training.sparkSession,
        map(build_report_row, raw_stats),
        "series string, is_ti int, n_offers bigint, n_kept bigint, n_rounds int, "
        "min_price bigint, max_price bigint, typical_price double",
    )


def _moments_within(
    histogram: DataFrame, bounds: dict[str, dict[str, float]]
) -> list[Row]:
    by_chip = nested_literal(
        bounds, "map<string, struct<centre: double, low: double, high: double>>"
    )
    chip_bounds = by_chip[col("chip")]
    # Centre the values near the mean to avoid catastrophic cancellation in the variance.
    offset = log("price") - chip_bounds["centre"]
    mean_offset = _weighted_mean(offset)
    return (
        histogram.where(log("price").between(chip_bounds["low"], chip_bounds["high"]))
        .groupBy("chip")
        .agg(
            *_count_and_range_aggs(),
            (chip_bounds["centre"] + mean_offset).alias("mean"),
            (_weighted_mean(offset * offset) - mean_offset * mean_offset).alias(
                "variance"
            ),
        )
        .collect()
    )


def price_tiers(offers: DataFrame, n_tiers: int = 5) -> DataFrame:
    """Cluster offers into tiers by k-means on log prices, seeded with evenly spaced quantiles."""
    positive = offers.where(col("price") > 0).withColumn("market", lit(0))
    histogram = materialize(compute_cumulative_counts(positive, ["market"], "price"))
    positions = [
        col("n_all") * (2 * tier + 1) / (2 * n_tiers) for tier in range(n_tiers)
    ]
    centroids = list(
        histogram.agg(*(log(value_at("price", pos)) for pos in positions)).first()
    )

    extents = None
    while True:
        tiers = _kmeans_step(histogram, centroids)
        # Tiers are intervals, so unchanged counts and ranges mean the assignments have converged.
        prev_extents = extents
        extents = [tier[:-1] for tier in tiers]
        if extents == prev_extents:
            break
        for tier in tiers:
            centroids[tier.tier - 1] = tier.centre
    return create_small_df(
        offers.sparkSession,
        [(*tier[:-1], math.exp(tier.centre)) for tier in tiers],
        "tier int, n_offers bigint, min_price bigint, max_price bigint, centre_price double",
    )


def _kmeans_step(histogram: DataFrame, centroids: list[float]) -> list[Row]:
    """Return the offer count, price range and updated ``centre`` of each non-empty cluster."""
    distances = transform(
        nested_literal(centroids, "array<double>"),
        lambda centre: F.abs(log("price") - centre),
    )
    nearest = array_position(distances, array_min(distances)).alias("tier")
    mean = _weighted_mean(log("price")).alias("centre")
    return sorted(
        histogram.groupBy(nearest).agg(*_count_and_range_aggs(), mean).collect()
    )
