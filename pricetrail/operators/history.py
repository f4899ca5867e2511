"""Per-product price history transformations used by downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
)

from pricetrail.functions.clock import seconds_between, add_duration, utc_day
from pricetrail.operators.offers import (
    FRESHNESS_WINDOW,
    OBSERVATION_ORDER,
    latest_observation_time,
    priced,
)
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.runs import get_run_boundaries, summarize_runs
from pricetrail.plans.timeline import Timeline, lead_value


def build_product_timeline(history: DataFrame) -> Timeline:
    """Build a timeline that orders each product's observations."""
    return Timeline(history, ["product_id"], OBSERVATION_ORDER)


def product_day_window() -> WindowSpec:
    """Return a per-product window ordered by date. One row per day bounds even hot partitions."""
    return Window.partitionBy("product_id").orderBy("price_date")


def price_periods(history: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Return one row per product and constant-price period; the latest has a null ``valid_to``."""
    return summarize_runs(
        priced(history), timeline or build_product_timeline(history), "price"
    ).select(
        "product_id",
        col("run_no").alias("period_no"),
        "price",
        col("parsed_at").alias("valid_from"),
        col("last.parsed_at").alias("last_seen_at"),
        col("after.parsed_at").alias("valid_to"),
        col("n_rows").alias("n_obs"),
    )


def drop_repeated_prices(history: DataFrame) -> DataFrame:
    """Keep the first and last observation of each price run; drops and searches need no others."""
    return get_run_boundaries(history, build_product_timeline(history), "price")


def compute_daily_closes(history: DataFrame) -> DataFrame:
    """Return the last non-null price per product and day."""
    dated_prices = priced(history).withColumn("price_date", utc_day("parsed_at"))
    closes = get_latest_per_key(
        dated_prices, ["product_id", "price_date"], OBSERVATION_ORDER
    )
    return closes.select("product_id", "price_date", "price")


def compute_daily_bars(history: DataFrame) -> DataFrame:
    """Compute daily OHLC (open, high, low, close) bars per product, with the previous close."""
    observation = struct(*OBSERVATION_ORDER, "price")
    bars = (
        priced(history)
        .groupBy("product_id", utc_day("parsed_at").alias("price_date"))
        .agg(
            F.min(observation)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(observation)["price"].alias("close_price"),
            count("*").alias("n_obs"),
        )
    )
    return bars.withColumn(
        "previous_close", lag("close_price").over(product_day_window())
    )


def forward_fill_daily_prices(history: DataFrame) -> DataFrame:
    """Forward-fill each product's daily close to the end of the history, with its age in days."""
    day_before_next = date_sub(lead("price_date").over(product_day_window()), 1)
    intervals = compute_daily_closes(history).withColumn("held_until", day_before_next)
    intervals = intervals.withColumn(
        "held_until", coalesce("held_until", utc_day(latest_observation_time(history)))
    )
    day_offsets = sequence(lit(0), datediff("held_until", "price_date"))
    return intervals.withColumn("age_days", explode(day_offsets)).select(
        "product_id",
        date_add("price_date", "age_days").alias("price_date"),
        "price",
        "age_days",
    )


def _with_price_end_time(history: DataFrame) -> DataFrame:
    """Add ``until``: the time of the product's next price, or the end of the history."""
    intervals = build_product_timeline(history).scan(
        priced(history), until=lead_value("parsed_at")
    )
    return intervals.withColumn(
        "until", coalesce("until", latest_observation_time(history))
    )


def compute_time_weighted_prices(history: DataFrame) -> DataFrame:
    """Compute each product's unweighted and time-weighted mean price up to the end of the history."""
    total_seconds = seconds_between(F.min("parsed_at"), F.max("until"))
    weighted_sum = F.sum(col("price") * seconds_between("parsed_at", "until"))
    return (
        _with_price_end_time(history)
        .groupBy("product_id")
        .agg(
            count("*").alias("n_prices"),
            avg("price").alias("plain_mean"),
            total_seconds.alias("held_seconds"),
            try_divide(weighted_sum, total_seconds).alias("weighted_mean"),
        )
    )


def stale_offers(history: DataFrame) -> DataFrame:
    """Return prices that expired before being refreshed, with their ``stale_at`` timestamp."""
    intervals = _with_price_end_time(history).withColumn(
        "stale_at", add_duration("parsed_at", FRESHNESS_WINDOW)
    )
    return intervals.where(col("until") > col("stale_at")).select(
        *history.columns, "stale_at"
    )
