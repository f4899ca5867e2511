"""Shopper-facing queries against a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.functions.titles import with_title_features
from pricetrail.models.forest import score
from pricetrail.models.registry import SavedModel, load_model
from pricetrail.operators import deals, discounts, offers, search
from pricetrail.operators.listings import saved
from pricetrail.plans.scratch import materialize
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTINGS


def market_stats(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the number of tracked products and the mean of all observed prices."""
    return offers.compute_market_stats(*Store.open(spark, store_path).tables())


def find_offers(
    spark: SparkSession,
    store_path: str,
    budget: int | str,
    brand: str = "",
    memory: str = "",
    limit: int = search.TOP_OFFERS_LIMIT,
) -> DataFrame:
    """Return the cheapest offers within a budget. An empty brand or memory disables that filter.

    Raises ``BudgetError`` unless the budget is all digits.
    """
    return search.search(
        *Store.open(spark, store_path).tables(), budget, brand, memory, limit
    )


def top_discounts(
    spark: SparkSession, store_path: str, limit: int = discounts.TOP_DISCOUNTS_LIMIT
) -> DataFrame:
    """Return the largest price drops in the history."""
    return discounts.get_top_discounts(*Store.open(spark, store_path).tables(), limit)


def score_fresh_offers(
    spark: SparkSession, store_path: str, model_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Return offers from the 24 hours up to ``as_of`` with their predicted price and savings.

    Without ``as_of``, uses the last day of the history. May raise ``ModelNotFoundError``.
    """
    model = load_model(spark, model_path)
    return score_store_offers(Store.open(spark, store_path), model, as_of)


def score_store_offers(
    store: Store, model: SavedModel, as_of: datetime | None = None
) -> DataFrame:
    """Score offers like ``score_fresh_offers``, using the given store and model versions."""
    history_df = (
        store.history() if as_of else store.history_of_last(offers.FRESHNESS_WINDOW)
    )
    fresh_df = offers.get_fresh_offers(store.products(), history_df, as_of)
    scored_df = score(
        materialize(with_title_features(fresh_df, rules=model.rules)), model.pipeline
    )
    return deals.with_savings(
        scored_df.select(
            "product_id", "product_name", "link", "price", "predicted_price"
        )
    )


def top_deals(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    as_of: datetime | None = None,
    limit: int = deals.DEALS_SHOWN,
) -> DataFrame:
    """Return the fresh offers priced furthest below their predicted price, ranked."""
    return deals.best_deals(
        score_fresh_offers(spark, store_path, model_path, as_of), limit
    )


def deal_outcomes(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    feed_path: str,
    cap: float = deals.MAX_BENEFIT_SHARE,
) -> DataFrame:
    """Evaluate fresh deals, and offers with savings above the cap, against a later feed."""
    is_later = col("parsed_at") > offers.latest_observation_time(
        Store.open(spark, store_path).history()
    )
    later_listings_df = saved(LISTINGS.read(spark, feed_path)).where(is_later)
    return deals.deal_outcomes(
        score_fresh_offers(spark, store_path, model_path), later_listings_df, cap
    )
