"""Current market state: each product at its latest known price."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricetrail.functions.clock import DAY, add_duration
from pricetrail.functions.prices import exact_sum, divide_and_round
from pricetrail.plans.ranking import get_latest_per_key

# Observations are ordered by timestamp, with the id as a tiebreaker.
OBSERVATION_ORDER = ("parsed_at", "obs_id")
# How long an offer counts as fresh after it was observed.
FRESHNESS_WINDOW = DAY


def priced(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null price. Zero prices are kept."""
    return df.where(col("price").isNotNull())


def latest_observation_time(history: DataFrame) -> Column:
    """Return the latest observation timestamp, priced or not, for use as the current time."""
    return history.agg(F.max("parsed_at")).scalar()


def latest_prices(history: DataFrame) -> DataFrame:
    """Return each product's latest priced observation, ignoring newer rows with a null price."""
    return get_latest_per_key(priced(history), ["product_id"], OBSERVATION_ORDER)


def get_latest_offers(products: DataFrame, history: DataFrame) -> DataFrame:
    """Join catalog products to their latest price, of any age, dropping never-priced products."""
    offers = products.join(latest_prices(history), "product_id")
    return offers.select(*products.columns, "obs_id", "price", "parsed_at")


def build_market_snapshot(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest offers, with ``is_fresh`` flagging those from the history's last day."""
    is_fresh = col("parsed_at") >= add_duration(
        latest_observation_time(history), -FRESHNESS_WINDOW
    )
    return get_latest_offers(products, history).withColumn("is_fresh", is_fresh)


def get_fresh_offers(
    products: DataFrame,
    history: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Return the latest offers observed between ``as_of - lookback`` and ``as_of``, inclusive.

    The time filter is pushed down to the scan, so only files in the window are read and shuffled.
    """
    if as_of is None:
        window_start = history.agg(add_duration(F.max("parsed_at"), -lookback)).scalar()
        is_recent = col("parsed_at") >= window_start
    else:
        is_recent = col("parsed_at").between(
            add_duration(lit(as_of), -lookback), lit(as_of)
        )
    return get_latest_offers(products, history.where(is_recent))


def compute_market_stats(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the product count and the rounded mean of all observed prices."""
    price_stats = history.agg(
        divide_and_round(exact_sum(), count("price")).alias("avg_price")
    )
    return price_stats.select(
        products.agg(count("*")).scalar().alias("total_products"), "avg_price"
    )
