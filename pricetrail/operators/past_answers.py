"""Point-in-time search: answer each request from the prices known at request time.

Joining requests to products would be quadratic. Instead, each price's validity interval is
decomposed into time grid cells. The cheapest offers are kept per facet and cell, and a request
reads only the few cells that contain its timestamp. Two lossless pruning steps run first, so only
prices that could appear in a result are expanded into cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricetrail.functions.clock import add_duration, utc_day
from pricetrail.operators.facets import FacetMatcher, per_facet, profile, with_facet
from pricetrail.operators.history import build_product_timeline
from pricetrail.operators.offers import (
    FRESHNESS_WINDOW,
    latest_observation_time,
    priced,
)
from pricetrail.operators.search import OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
from pricetrail.plans.asof import aggregate_as_of
from pricetrail.plans.intervals import TimeGrid
from pricetrail.plans.ranking import get_top_k_per_key
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import KeyFilter, skew_join
from pricetrail.plans.timeline import (
    Timeline,
    lead_value,
    lag_value,
    running_max,
    running_min,
)


def answer_as_of(
    requests: DataFrame,
    products: DataFrame,
    history: DataFrame,
    limit: int = TOP_OFFERS_LIMIT,
) -> DataFrame:
    """Return each request's cheapest eligible offers as of ``requested_at``, with ``parsed_at``."""
    return _with_last_observed_at(
        get_offers_as_of(requests, products, history, limit), history
    ).drop("at")


def count_stale_answers(
    requests: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Count requests, offers shown and offers shown with a stale price, per day."""
    shown_offers = _with_last_observed_at(
        get_offers_as_of(requests, products, history), history
    )
    is_stale = col("parsed_at") < add_duration("at", -FRESHNESS_WINDOW)
    daily_counts = shown_offers.groupBy(utc_day("at").alias("request_date")).agg(
        count("*").alias("n_shown"), count_if(is_stale).alias("n_stale")
    )
    return (
        requests.groupBy(utc_day("requested_at").alias("request_date"))
        .agg(count("*").alias("n_requests"))
        .join(daily_counts, "request_date", "left")
        .fillna(0, ["n_shown", "n_stale"])
        .withColumn("stale_share", try_divide("n_stale", "n_shown"))
    )


def get_offers_as_of(
    requests: DataFrame,
    products: DataFrame,
    history: DataFrame,
    limit: int = TOP_OFFERS_LIMIT,
) -> DataFrame:
    """Return each request's offers (``rank``, ``product_id``, ``price``) as of its time, ``at``."""
    # Requests made after the history ends all see the same prices, so they share one final tick.
    requests = materialize(
        requests.withColumn(
            "in_history", col("requested_at") < latest_observation_time(history)
        )
    )
    grid = TimeGrid.fitting(requests.where("in_history"), "requested_at")
    tick = when(col("in_history"), grid.at_or_before("requested_at")).otherwise(
        grid.n_ticks
    )
    requests = requests.withColumn("tick", tick)

    candidates = _find_candidate_products(
        FacetMatcher(requests).match(products), history, limit
    )
    prices = priced(history).transform(KeyFilter(candidates, ["product_id"]))
    timeline = build_product_timeline(history)

    intervals = _build_price_intervals(prices, timeline, grid)
    intervals = timeline.hot.join(
        intervals, candidates.select("product_id", "profile"), ["start"]
    )
    intervals = _prune_price_intervals(materialize(intervals), grid, limit)
    intervals = timeline.hot.join(
        intervals, candidates.select("product_id", "facets"), ["start"]
    )
    return materialize(_select_top_offers(requests, intervals, grid, limit))


def _find_candidate_products(
    matched_products: DataFrame, history: DataFrame, limit: int
) -> DataFrame:
    """Return the ``profile`` and ``facets`` of products that could ever rank in the top ``limit``.

    A product is pruned if ``limit`` others with the same facets were priced before it and always
    cost less than its minimum price. Taking one competitor from each of ``limit`` hash buckets
    guarantees that they are distinct.
    """
    profiles = matched_products.select(
        "product_id", "facets", profile().alias("profile")
    )
    price_ranges = materialize(
        priced(history)
        .groupBy("product_id")
        .agg(
            F.min("parsed_at").alias("first_at"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .join(profiles, "product_id")
    ).where(size("facets") > 0)
    bucket = pmod(xxhash64("product_id"), lit(limit))
    bucket_bounds = {
        f"rival_{n}": running_min(when(bucket == n, col("high"))) for n in range(limit)
    }
    with_bounds = Timeline(price_ranges, ["profile"], ["first_at", "product_id"]).scan(
        price_ranges, **bucket_bounds
    )
    is_candidate = exists(
        array(*bucket_bounds), lambda high: high.isNull() | (high >= col("low"))
    )
    return materialize(with_bounds.where(is_candidate).select(profiles.columns))


def _build_price_intervals(
    prices: DataFrame, timeline: Timeline, grid: TimeGrid
) -> DataFrame:
    """Return the tick interval ``[start, stop)`` in which each price was its product's latest."""
    with_old_price = timeline.scan(prices, old_price=lag_value("price"))
    price_changes = with_old_price.where(~col("price").eqNullSafe(col("old_price")))
    return timeline.scan(price_changes, until=lead_value("parsed_at")).select(
        "product_id",
        "price",
        grid.clamped_at_or_after("parsed_at").alias("start"),
        coalesce(grid.clamped_at_or_after("until"), lit(grid.n_ticks + 1)).alias(
            "stop"
        ),
    )


def _prune_price_intervals(
    intervals: DataFrame, grid: TimeGrid, limit: int
) -> DataFrame:
    """Split intervals at top-level cells and keep the segments that can rank in the top ``limit``.

    Within a top-level cell, a price is pruned if ``limit`` cheaper prices of the same profile are
    valid for the whole cell. That leaves only a few prices per cell for the finer levels.
    """
    segments = grid.split_at_top_cells(intervals)
    group_keys = ["profile", "top_cell"]
    full_segments = materialize(
        get_top_k_per_key(
            segments.where("fills_it"), group_keys, OFFER_SORT_ORDER, limit
        )
    )
    sort_key = struct(*OFFER_SORT_ORDER)
    thresholds = full_segments.where(col("rank") == limit).select(
        *group_keys, sort_key.alias("bar")
    )
    partial_segments = skew_join(
        segments.where("NOT fills_it"),
        thresholds,
        group_keys,
        ["product_id", "start"],
        "left",
    )
    partial_segments = partial_segments.where(
        col("bar").isNull() | (sort_key < col("bar"))
    )
    columns = ["product_id", "price", "start", "stop"]
    return full_segments.select(columns).unionByName(partial_segments.select(columns))


def _select_top_offers(
    requests: DataFrame, intervals: DataFrame, grid: TimeGrid, limit: int
) -> DataFrame:
    """Merge the top offers of the cells containing each request's tick and apply its budget."""
    enclosing_cells = grid.cells_around(col("tick"))
    probes = with_facet(requests).select(
        "request_id",
        "requested_at",
        "max_price",
        "facet",
        explode(enclosing_cells).alias("cell"),
    )
    cell_keys = ["facet", "cell"]
    offers = per_facet(grid.cover(intervals).transform(KeyFilter(probes, ["cell"])))
    top_offers = get_top_k_per_key(offers, cell_keys, OFFER_SORT_ORDER, limit).drop(
        "rank"
    )
    within_budget = skew_join(probes, top_offers, cell_keys, ["request_id"]).where(
        "price <= max_price"
    )
    return get_top_k_per_key(
        within_budget, ["request_id"], OFFER_SORT_ORDER, limit
    ).select(
        "request_id", "rank", "product_id", "price", col("requested_at").alias("at")
    )


def _with_last_observed_at(offers: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``parsed_at`` of the product's latest priced observation at or before ``at``."""
    observations = (
        priced(history)
        .transform(KeyFilter(offers, ["product_id"]))
        .select("product_id", "parsed_at", col("parsed_at").alias("at"))
    )
    last_observed_at = running_max("parsed_at")
    return aggregate_as_of(
        offers, observations, ["product_id"], "at", parsed_at=last_observed_at
    )
