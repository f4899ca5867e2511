"""Price alerts: find the observations that satisfy a request after it was made.

Both operators avoid a pairwise join of requests and observations, which would be quadratic.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from pricetrail.functions.clock import DAY
from pricetrail.operators.facets import FacetMatcher, per_facet, with_facet
from pricetrail.operators.offers import OBSERVATION_ORDER, priced
from pricetrail.plans.asof import aggregate_as_of
from pricetrail.plans.crossing import repartition_by_block, find_next_at_or_below
from pricetrail.plans.intervals import TimeGrid
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import (
    HotKeys,
    KeyFilter,
    repartition_if_small,
    skew_join,
    estimate_num_tasks,
)
from pricetrail.plans.timeline import running_min, running_sum

WATCH_DURATION = DAY

# Spark sizes tasks by input bytes, but these tasks explode each row once per matching facet.
OBSERVATIONS_PER_TASK = 250_000
# Each listing is exploded per facet and time grid level before it is aggregated.
LISTINGS_PER_TASK = 50_000


def find_first_hits(
    requests: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Treat each request as a standing alert and find its first later eligible observation, if any.

    The minimum price per facet and tick identifies the tick in which a request triggers. Only the
    observations in those ticks are then examined individually.
    """
    grid = TimeGrid.fitting(requests, "requested_at")
    product_facets = materialize(
        FacetMatcher(requests).match(products).select("product_id", "facets")
    )
    # Observations after the last request are later than every request, so they share one tick.
    tick = grid.clamped_at_or_after("parsed_at")
    later_prices = priced(history).withColumn("tick", tick).where(col("tick") > 0)
    hot_products = HotKeys.find(history, ["product_id"])
    observations = hot_products.join(
        repartition_if_small(later_prices), product_facets, ["obs_id"]
    )

    watches = with_facet(requests).select(
        "request_id",
        "facet",
        grid.at_or_before("requested_at").alias("tick"),
        col("max_price").alias("bound"),
    )
    n_tasks = estimate_num_tasks(
        history.sparkSession, history.count(), OBSERVATIONS_PER_TASK
    )
    repartitioned = repartition_by_block(
        observations, later_prices, ["obs_id"], n_tasks
    )
    facet_prices = per_facet(repartitioned).select(
        "facet", "_block", "tick", col("price").alias("value")
    )
    triggered = materialize(
        find_next_at_or_below(watches, facet_prices, ["facet"], grid.n_ticks)
    )

    tick_keys = ["facet", "tick"]
    candidates = (
        per_facet(observations)
        .transform(KeyFilter(triggered, tick_keys))
        .groupBy(*tick_keys, col("price").alias("bound"))
        .agg(
            F.min(struct(*OBSERVATION_ORDER, "product_id", "price")).alias("candidate")
        )
    )
    hits = aggregate_as_of(
        triggered, candidates, tick_keys, "bound", hit=running_min("candidate")
    )
    return requests.join(hits, "request_id", "left").select(
        "request_id", "hit.obs_id", "hit.product_id", "hit.price", "hit.parsed_at"
    )


def find_hits_in_window(
    requests: DataFrame, listings: DataFrame, duration: timedelta = WATCH_DURATION
) -> DataFrame:
    """Count the eligible listings within ``duration`` after each request and return the cheapest.

    Requests with no hits are omitted. ``listings`` must be distinct and priced, and are matched on
    their own titles. They are pre-aggregated by price in each time grid cell, and each request
    sums the cells that cover its window.
    """
    grid = TimeGrid.fitting(requests, "requested_at")
    start_tick = grid.at_or_before("requested_at")
    listing_tick = grid.at_or_before("parsed_at")
    min_tick, max_tick, n_rows = listings.agg(
        F.min(listing_tick), F.max(listing_tick), count("*")
    ).first()
    intervals = with_facet(requests).select(
        "request_id",
        "requested_at",
        "facet",
        col("max_price").alias("price"),
        start_tick.alias("start"),
        (start_tick + grid.ticks_in(duration)).alias("stop"),
    )
    overlaps_listings = (col("stop") > lit(min_tick)) & (col("start") <= lit(max_tick))
    probes = grid.cover(intervals.where(overlaps_listings))

    cell_keys = ["facet", "cell"]
    # Rows close in time share cells, so range partitioning makes map-side aggregation effective.
    n_tasks = estimate_num_tasks(listings.sparkSession, n_rows, LISTINGS_PER_TASK)
    repartitioned = listings.repartitionByRange(n_tasks, *OBSERVATION_ORDER)
    price_counts = (
        per_facet(FacetMatcher(requests).match(repartitioned))
        .withColumn("cell", explode(grid.cells_around(listing_tick)))
        .transform(KeyFilter(probes, cell_keys))
        .groupBy(*cell_keys, "price")
        .agg(
            count("*").alias("n"),
            F.min(struct("price", *OBSERVATION_ORDER)).alias("first"),
        )
    )
    cell_hits = aggregate_as_of(
        probes,
        price_counts,
        cell_keys,
        "price",
        n_hits=running_sum("n"),
        best=running_min("first"),
    )
    hits = materialize(
        cell_hits.where(col("n_hits") > 0)
        .groupBy("request_id", "requested_at")
        .agg(F.sum("n_hits").alias("n_hits"), F.min("best")["obs_id"].alias("obs_id"))
    )
    return skew_join(hits, listings, ["obs_id"], ["request_id"]).select(
        "request_id", "requested_at", "n_hits", "obs_id", "link", "price", "parsed_at"
    )
