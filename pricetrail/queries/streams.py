"""Queries that run a streaming job until it has processed all files in a data folder.

No more input arrives after that, so any results that are still provisional are then finalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.jobs.modelling import refit_price_model
from pricetrail.operators.replies import summarize_replies
from pricetrail.plans.scratch import new_scratch_path
from pricetrail.queries import dialect as sql
from pricetrail.queries.chat import (
    DIALOG_ANSWERS_SQL,
    EVENT_HANDLERS_SQL,
    EVENTS_SQL,
    SEARCH_COMMAND_ANSWERS_SQL,
)
from pricetrail.queries.collection import PRICED_LISTINGS_SQL, SCREENED_LISTINGS_SQL
from pricetrail.queries.history import TOP_DISCOUNTS_SQL
from pricetrail.queries.market import MARKET_STATS_SQL
from pricetrail.queries.requests import VALID_REQUESTS_SQL
from pricetrail.sources.store import Store
from pricetrail.sources.tables import (
    INTERACTIONS,
    LISTING_PAGES,
    LISTINGS,
    PRICE_HISTORY,
    RAW_REQUESTS,
)
from pricetrail.streaming import alerts, chat, loading, scoring, summaries
from pricetrail.streaming.results import settle


def collect_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build a store from streamed result pages and return each link with its prices, if any."""
    source_path = LISTING_PAGES.path_in(folder)
    store_path = new_scratch_path(spark, "store")
    loading.start_page_collection(spark, source_path, store_path).awaitTermination()
    store = Store.open(spark, store_path)
    products, history = store.tables()
    product_prices_df = store.with_products(history).unionByName(
        products.join(history.select("product_id").distinct(), "product_id", "anti"),
        allowMissingColumns=True,
    )
    return product_prices_df.select("link", "product_name", "price", "parsed_at")


def ingest_listings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streamed listings into the store and return the newly appended prices."""
    store_path = new_scratch_path(spark, "store")
    initial_store = Store.open_or_create(spark, store_path, start_from=folder)
    loading.start_listing_ingest(
        spark, LISTINGS.path_in(folder), store_path
    ).awaitTermination()
    store = Store.open(spark, store_path)
    appended_df = store.with_products(store.prices_added_since(initial_store))
    return appended_df.select(
        "obs_id", "product_id", "link", "product_name", "price", "parsed_at"
    )


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest price per product from a stream of observations."""
    output = new_scratch_path(spark, "latest-prices")
    summaries.start_latest_prices(
        spark, PRICE_HISTORY.path_in(folder), output
    ).awaitTermination()
    return summaries.read_latest_prices(spark, output)


LATEST_PRICES_SQL = f"""
SELECT product_id, obs_id, price, parsed_at, count(*) OVER (PARTITION BY product_id) AS n_prices
FROM {sql.PRICED_OBSERVATIONS} QUALIFY row_number() OVER {sql.PRODUCT_WINDOW} = n_prices
"""


def stream_ingest_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings found, saved and priced per search target in hourly tumbling windows."""
    output = new_scratch_path(spark, "hourly-listings")
    summaries.start_hourly_listings(
        spark, LISTINGS.path_in(folder), output
    ).awaitTermination()
    settle(spark, output)
    return summaries.read_hourly_listings(spark, output)


HOURLY_LISTINGS_SQL = f"""
SELECT target, time_bucket(INTERVAL 1 HOUR, parsed_at) AS window_start, count(*) AS n_listings,
       count(*) FILTER (verdict IN ('priced', 'unpriced')) AS n_saved,
       count(*) FILTER (verdict = 'priced') AS n_priced
FROM ({SCREENED_LISTINGS_SQL}) GROUP BY ALL
"""


def stream_market_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price statistics per chip series over 24-hour windows sliding every six hours."""
    source_path = PRICE_HISTORY.path_in(folder)
    output = new_scratch_path(spark, "market-windows")
    summaries.start_market_windows(
        spark, source_path, folder, output
    ).awaitTermination()
    return summaries.read_market_windows(spark, output)


MARKET_WINDOWS_SQL = f"""
SELECT series, time_bucket(INTERVAL 6 HOURS, parsed_at) - to_hours(back) AS window_start,
       count(*) AS n_prices, min(price) AS min_price, avg(price) AS mean_price,
       max(price) AS max_price
FROM unnest([0, 6, 12, 18]) slides(back), {sql.PRICED_OBSERVATIONS}
JOIN (SELECT product_id, {sql.title_features("product_name")} FROM products) USING (product_id)
GROUP BY ALL
"""


def stream_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for every price drop in the listing stream."""
    output = new_scratch_path(spark, "price-drops")
    alerts.start_price_drops(spark, LISTINGS.path_in(folder), output).awaitTermination()
    settle(spark, output)
    return alerts.read_price_drops(spark, output)


LISTING_PRICE_DROPS_SQL = f"""
SELECT obs_id, link, parsed_at,
       lag(price) OVER (PARTITION BY link ORDER BY parsed_at, obs_id) AS old_price,
       price AS current_price, old_price - price AS discount
FROM ({PRICED_LISTINGS_SQL}) QUALIFY price < old_price
"""


def stream_stale_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a product has no new price for 24 hours, which excludes it from deals."""
    output = new_scratch_path(spark, "stale-offers")
    alerts.start_stale_offers(
        spark, PRICE_HISTORY.path_in(folder), output
    ).awaitTermination()
    settle(spark, output)
    return alerts.read_stale_offers(spark, output)


STALE_OFFERS_SQL = f"""
SELECT obs_id, product_id, price, parsed_at + INTERVAL 24 HOURS AS stale_at
FROM {sql.PRICED_OBSERVATIONS} QUALIFY coalesce(lead(parsed_at) OVER {sql.PRODUCT_WINDOW}, {sql.LATEST_OBSERVATION_TIME}) > stale_at
"""


def stream_request_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Join the request and listing streams to find the lowest price in each request's next 24h."""
    source_paths = RAW_REQUESTS.path_in(folder), LISTINGS.path_in(folder)
    output = new_scratch_path(spark, "request-hits")
    alerts.start_request_hits(spark, *source_paths, output).awaitTermination()
    settle(spark, output)
    return alerts.read_request_hits(spark, output)


REQUEST_HITS_SQL = f"""
SELECT request_id, count(*) OVER (PARTITION BY request_id) AS n_hits, obs_id, link, price
FROM ({VALID_REQUESTS_SQL}) r JOIN ({PRICED_LISTINGS_SQL})
  ON parsed_at >= requested_at AND parsed_at < requested_at + INTERVAL 24 HOURS
 AND price <= max_price AND {sql.matches_request("product_name", "r")}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY price, parsed_at, obs_id) = 1
"""


def stream_completed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a search request whenever a user completes the guided search."""
    output = new_scratch_path(spark, "completed-requests")
    chat.start_completed_requests(
        spark, INTERACTIONS.path_in(folder), output
    ).awaitTermination()
    settle(spark, output)
    return chat.read_completed_requests(spark, output)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize streamed chat events and count events, callbacks and questions per session."""
    output = new_scratch_path(spark, "sessions")
    chat.start_sessions(spark, INTERACTIONS.path_in(folder), output).awaitTermination()
    settle(spark, output)
    return chat.read_sessions(spark, output)


USER_SESSIONS_SQL = f"""
SELECT user_id, min(ts) AS started_at, max(ts) AS last_at, count(*) AS n_events,
       count(*) FILTER (kind = 'callback') AS n_callbacks,
       count(*) FILTER (command IN ('/stats', '/search', '/find', '/discounts', '/ai'))
           AS n_questions
FROM (
    SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES
                  AS after_gap
        FROM ({EVENTS_SQL})))
GROUP BY user_id, session_no
"""


def answer_chat_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Reply to all five chat question types from the store, with no saved model available."""
    empty_model_path = new_scratch_path(spark, "model")
    output = new_scratch_path(spark, "replies")
    events_path = INTERACTIONS.path_in(folder)
    chat.start_replies(
        spark, events_path, folder, empty_model_path, output
    ).awaitTermination()
    settle(spark, output)
    return summarize_replies(chat.read_replies(spark, output))


CHAT_REPLIES_SQL = f"""
WITH handled AS (SELECT event_id, user_id, handler FROM ({EVENT_HANDLERS_SQL}))
SELECT event_id, user_id, 'search' AS handler, status, rank, product_id, price AS amount
FROM ({SEARCH_COMMAND_ANSWERS_SQL})
UNION ALL
SELECT request_id, user_id, 'vram', if(rank > 0, 'ok', 'empty'), rank, product_id, price
FROM ({DIALOG_ANSWERS_SQL})
UNION ALL
SELECT handled.*, if(rank > 0, 'ok', 'empty'), coalesce(rank, 0), product_id, discount
FROM handled LEFT JOIN ({TOP_DISCOUNTS_SQL}) ON true WHERE handler = 'discounts'
UNION ALL
SELECT handled.*, 'ok', 0, NULL, avg_price
FROM handled, ({MARKET_STATS_SQL}) WHERE handler = 'stats'
UNION ALL
SELECT *, 'no_model', 0, NULL, NULL FROM handled WHERE handler = 'ai'
"""


def stream_deal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each streamed price with its predicted fair price and flag plausible deals."""
    model_path = new_scratch_path(spark, "model")
    output = new_scratch_path(spark, "deal-alerts")
    refit_price_model(spark, folder, model_path)
    scoring.start_deal_alerts(
        spark, LISTINGS.path_in(folder), model_path, output
    ).awaitTermination()
    return scoring.read_scored_prices(spark, output).drop("parsed_at", "model_version")
