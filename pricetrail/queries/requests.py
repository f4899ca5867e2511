"""Queries that match logged search requests against current and historical prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import demand, past_answers, requests, watches
from pricetrail.operators.offers import get_latest_offers
from pricetrail.queries import dialect as sql
from pricetrail.queries.market import LATEST_OFFERS_SQL
from pricetrail.sources.store import Store
from pricetrail.sources.tables import RAW_REQUESTS


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid requests, with button choices converted to title substring filters."""
    return requests.normalize(RAW_REQUESTS.read_in(spark, folder))


VALID_REQUESTS_SQL = f"""
SELECT request_id, user_id, requested_at, {sql.parse_whole_number("budget_text")} AS max_price,
       coalesce(nullif(string_split(brand_choice, '_')[2], 'any'), '') AS brand,
       coalesce(nullif(string_split(vram_choice, '_')[2], 'any') || ' ГБ', '') AS vram
FROM raw_requests WHERE max_price IS NOT NULL
"""


def _load_requests_and_offers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return normalize_requests(spark, folder), get_latest_offers(
        *Store.open(spark, folder).tables()
    )


# Left join requests to matching offers; unmatched requests have null offer columns.
_MATCHES_SQL = f"""
SELECT r.*, product_id, product_name, price, link, coalesce(price <= max_price, false) AS fits
FROM ({VALID_REQUESTS_SQL}) r LEFT JOIN ({LATEST_OFFERS_SQL}) ON {sql.matches_request("product_name", "r")}
"""


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest matching offers within budget for each valid request."""
    answers = requests.answer(*_load_requests_and_offers(spark, folder))
    return answers.select(
        "request_id", "rank", "product_id", "product_name", "price", "link"
    )


REQUEST_ANSWERS_SQL = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY price, product_id)::INT AS rank,
       product_id, product_name, price, link
FROM ({_MATCHES_SQL}) WHERE fits QUALIFY rank <= 3
"""


def request_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count matching offers per request and find the highest-priced one within budget."""
    return requests.count_matches(*_load_requests_and_offers(spark, folder))


REQUEST_MATCH_COUNTS_SQL = f"""
SELECT request_id, count(price) AS n_matching, count(*) FILTER (fits) AS n_fitting,
       first(product_id ORDER BY price DESC, product_id) FILTER (fits) AS best_product_id,
       max(price) FILTER (fits) AS best_price
FROM ({_MATCHES_SQL}) GROUP BY request_id
"""


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmet request counts and the median budget shortfall by brand and VRAM."""
    return demand.unmet_demand(*_load_requests_and_offers(spark, folder))


UNMET_DEMAND_SQL = f"""
SELECT brand, vram, cheapest_price, count(*) AS n_requests, count(*) FILTER (unmet) AS n_unmet,
       count(DISTINCT user_id) FILTER (unmet) AS n_unmet_users,
       median(cheapest_price::DOUBLE - max_price) FILTER (unmet) AS median_shortfall
FROM (
    SELECT request_id, user_id, brand, vram, max_price, min(price) AS cheapest_price,
           NOT bool_or(fits) AS unmet
    FROM ({_MATCHES_SQL}) GROUP BY ALL)
GROUP BY ALL
"""


def product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests and users each offer would satisfy, and how often it is shown."""
    return demand.product_demand(*_load_requests_and_offers(spark, folder))


PRODUCT_DEMAND_SQL = f"""
SELECT o.product_id, o.price, count(request_id) AS n_requests, count(DISTINCT user_id) AS n_users,
       count(rank) AS n_shown
FROM ({LATEST_OFFERS_SQL}) o
LEFT JOIN (FROM ({_MATCHES_SQL}) WHERE fits) USING (product_id)
LEFT JOIN ({REQUEST_ANSWERS_SQL}) USING (product_id, request_id)
GROUP BY ALL
"""


def answer_requests_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the answer to each request from the prices known as of the request time."""
    tables = Store.open(spark, folder).tables()
    return past_answers.answer_as_of(normalize_requests(spark, folder), *tables)


REQUEST_ANSWERS_AS_OF_SQL = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY price, m.product_id)::INT AS rank,
       m.product_id, price, parsed_at
FROM (FROM ({VALID_REQUESTS_SQL}) r JOIN products ON {sql.matches_request("product_name", "r")}) m
ASOF JOIN (
    SELECT product_id, parsed_at, arg_max(price, obs_id) AS price FROM {sql.PRICED_OBSERVATIONS} GROUP BY ALL
) h ON m.product_id = h.product_id AND requested_at >= parsed_at
WHERE price <= max_price QUALIFY rank <= 3
"""


def stale_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily share of offers shown to users with a price more than 24 hours old."""
    tables = Store.open(spark, folder).tables()
    return past_answers.count_stale_answers(normalize_requests(spark, folder), *tables)


STALE_ANSWERS_SQL = f"""
SELECT {sql.day("requested_at")} AS request_date, count(DISTINCT request_id) AS n_requests,
       count(rank) AS n_shown,
       count(*) FILTER (parsed_at < requested_at - INTERVAL 24 HOURS) AS n_stale,
       n_stale / nullif(n_shown, 0) AS stale_share
FROM ({VALID_REQUESTS_SQL}) LEFT JOIN ({REQUEST_ANSWERS_AS_OF_SQL}) USING (request_id)
GROUP BY request_date
"""


def price_watch_first_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Treat each request as a price alert and return the first observation that triggers it."""
    tables = Store.open(spark, folder).tables()
    return watches.find_first_hits(normalize_requests(spark, folder), *tables)


PRICE_WATCH_FIRST_HIT_SQL = f"""
WITH r AS ({VALID_REQUESTS_SQL}), hits AS (
    SELECT request_id, arg_min(obs_id, (parsed_at, obs_id)) AS obs_id
    FROM r JOIN products p ON {sql.matches_request("product_name", "r")}
    JOIN price_history h
      ON h.product_id = p.product_id AND parsed_at > requested_at AND price <= max_price
    GROUP BY request_id
)
SELECT request_id, obs_id, product_id, price, parsed_at
FROM r LEFT JOIN hits USING (request_id) LEFT JOIN price_history USING (obs_id)
"""
