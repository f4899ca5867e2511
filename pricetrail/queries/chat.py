"""Chat log queries: event routing, search replies and engagement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.jobs.chat import replay_replies
from pricetrail.operators import dialogs, engagement, replies, requests
from pricetrail.operators.offers import get_latest_offers
from pricetrail.plans.scratch import materialize, new_scratch_path
from pricetrail.queries import dialect as sql
from pricetrail.queries.history import PRICE_DROPS_SQL
from pricetrail.queries.market import LATEST_OFFERS_SQL
from pricetrail.sources.store import Store
from pricetrail.sources.tables import INTERACTIONS


def _load_routed_events(
    spark: SparkSession, folder: str, steps_only: bool = False
) -> DataFrame:
    return dialogs.route(INTERACTIONS.read_in(spark, folder), steps_only)


def route_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's handler and the user's dialog state before the event."""
    state_before = col("dialog.state").alias("state_before")
    return _load_routed_events(spark, folder).select(
        "event_id", "user_id", state_before, "handler"
    )


EVENTS_SQL = f"""
SELECT *, {sql.words("payload")} AS words, CASE WHEN kind = 'message' THEN words[1] END AS command
FROM (SELECT DISTINCT * FROM interactions)
"""
# Derive dialog state by encoding each answer since the last "/find" as a letter and
# pattern matching on the sequence.
_ROUTED_SQL = f"""
WITH lettered AS (
    SELECT *, coalesce(sum((command = '/find')::INT) OVER earlier, 0) AS n_finds,
           CASE WHEN kind = 'message' AND {sql.parse_whole_number("payload")} IS NOT NULL THEN 'n'
                WHEN kind = 'callback' AND starts_with(payload, 'brand_') THEN 'b'
                WHEN kind = 'callback' AND starts_with(payload, 'vram_') THEN 'v' END AS letter
    FROM ({EVENTS_SQL})
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stated AS (
    SELECT *, string_agg(letter, '') OVER answers AS given,
           CASE WHEN n_finds = 0 OR given LIKE '%n%b%v%' THEN 'idle'
                WHEN given LIKE '%n%b%' THEN 'vram'
                WHEN given LIKE '%n%' THEN 'brand' ELSE 'budget' END AS state_before
    FROM lettered
    WINDOW answers AS (
        PARTITION BY user_id, n_finds ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN command IN ('/start', '/ai', '/stats', '/search', '/find') THEN command[2:]
            WHEN kind = 'message' AND state_before = 'budget'
                THEN if(letter = 'n', 'budget', 'bad_budget')
            WHEN command = '/discounts' THEN 'discounts'
            WHEN state_before = 'brand' AND letter = 'b' THEN 'brand'
            WHEN state_before = 'vram' AND letter = 'v' THEN 'vram' ELSE 'none' END AS handler,
       n_finds + (handler = 'find')::INT AS dialog_no
FROM stated
"""
EVENT_HANDLERS_SQL = (
    f"SELECT event_id, user_id, state_before, handler FROM ({_ROUTED_SQL})"
)


def completed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return one search request per dialog completed through the VRAM selection step."""
    return dialogs.completed_requests(
        _load_routed_events(spark, folder, steps_only=True)
    )


COMPLETED_REQUESTS_SQL = f"""
SELECT max(event_id) FILTER (handler = 'vram') AS request_id, user_id,
       max(ts) FILTER (handler = 'vram') AS completed_at,
       (max(payload) FILTER (handler = 'budget'))::BIGINT AS max_price,
       coalesce(max(chosen) FILTER (handler = 'brand'), '') AS brand,
       coalesce(max(chosen) FILTER (handler = 'vram') || ' ГБ', '') AS vram
FROM (SELECT *, nullif(string_split(payload, '_')[2], 'any') AS chosen FROM ({_ROUTED_SQL}))
GROUP BY user_id, dialog_no HAVING request_id IS NOT NULL
"""


def answer_dialogs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest matching offers for each completed dialog."""
    requests_df = materialize(completed_requests(spark, folder).drop("completed_at"))
    offers_df = get_latest_offers(*Store.open(spark, folder).tables())
    return requests.answer(requests_df, offers_df, keep_unanswered=True).drop(
        "product_name"
    )


DIALOG_ANSWERS_SQL = f"""
SELECT request_id, user_id, max_price, brand, vram,
       count(price) OVER (PARTITION BY request_id ORDER BY price, product_id)::INT AS rank,
       product_id, price, link
FROM ({COMPLETED_REQUESTS_SQL}) r
LEFT JOIN ({LATEST_OFFERS_SQL}) ON price <= max_price AND {sql.matches_request("product_name", "r")}
QUALIFY rank <= 3
"""


def answer_search_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each /search command and return the three cheapest offers within its budget."""
    offers_df = get_latest_offers(*Store.open(spark, folder).tables())
    return replies.answer_search_commands(
        INTERACTIONS.read_in(spark, folder), offers_df
    )


SEARCH_COMMAND_ANSWERS_SQL = f"""
SELECT event_id, user_id, max_price,
       CASE WHEN max_price IS NULL THEN 'bad_budget' WHEN price IS NULL THEN 'empty' ELSE 'ok' END
           AS status,
       count(price) OVER (PARTITION BY event_id ORDER BY price, product_id)::INT AS rank,
       product_id, price
FROM (
    SELECT *, CASE WHEN len(words) = 2 THEN {sql.parse_whole_number("words[2]")} END AS max_price
    FROM ({EVENTS_SQL}) WHERE command = '/search')
LEFT JOIN ({LATEST_OFFERS_SQL}) ON price <= max_price
QUALIFY rank <= 3
"""


def replay_chat_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every search, discount and statistics reply using prices as of the event time."""
    return replay_replies(
        spark, INTERACTIONS.path_in(folder), folder, new_scratch_path(spark, "replies")
    )


PAST_REPLIES_SQL = f"""
WITH asked AS (
    SELECT event_id, e.user_id, handler, ts, coalesce(brand, '') AS brand,
           coalesce(vram, '') AS vram,
           coalesce(max_price, CASE WHEN handler = 'search' AND len(words) = 2
                                    THEN {sql.parse_whole_number("words[2]")} END) AS budget
    FROM ({_ROUTED_SQL}) e LEFT JOIN ({COMPLETED_REQUESTS_SQL}) ON request_id = event_id
    WHERE handler IN ('search', 'vram', 'discounts', 'stats')
), lines AS (
    SELECT event_id,
           row_number() OVER (PARTITION BY event_id ORDER BY price, m.product_id) AS rank,
           m.product_id, product_name, link, price, NULL AS old_price, NULL AS discount
    FROM (FROM asked r JOIN products ON {sql.matches_request("product_name", "r")}) m
    ASOF JOIN (
        SELECT product_id, parsed_at, arg_max(price, obs_id) AS price FROM {sql.PRICED_OBSERVATIONS} GROUP BY ALL
    ) h ON m.product_id = h.product_id AND ts >= parsed_at
    WHERE price <= budget QUALIFY rank <= 3
    UNION ALL
    SELECT event_id,
           row_number() OVER (PARTITION BY event_id ORDER BY -discount, product_id, obs_id) AS rank,
           product_id, product_name, link, current_price, old_price, discount
    FROM ({PRICE_DROPS_SQL}) JOIN products USING (product_id) JOIN asked ON ts >= parsed_at
    WHERE handler = 'discounts' QUALIFY rank <= 5
), means AS (
    SELECT event_id, (SELECT count(*) FROM products) AS total_products,
           ((2 * sum(price) + count(price)) // (2 * count(price)))::BIGINT AS avg_price
    FROM asked LEFT JOIN price_history ON ts >= parsed_at WHERE handler = 'stats' GROUP BY event_id
)
SELECT event_id, user_id, handler,
       CASE WHEN rank > 0 OR handler = 'stats' THEN 'ok'
            WHEN handler = 'search' AND budget IS NULL THEN 'bad_budget' ELSE 'empty' END AS status,
       coalesce(rank, 0)::INT AS rank, product_id, product_name, link, price, old_price, discount,
       total_products, avg_price
FROM asked LEFT JOIN lines USING (event_id) LEFT JOIN means USING (event_id)
"""


def dialog_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily guided search funnel, showing where users drop off."""
    return engagement.compute_dialog_funnel(_load_routed_events(spark, folder))


DIALOG_FUNNEL_SQL = f"""
SELECT {sql.day("opened_at")} AS start_date, count(*) AS n_started,
       count(*) FILTER ('budget' IN handlers) AS n_budget,
       count(*) FILTER ('brand' IN handlers) AS n_brand, count(completed_at) AS n_completed,
       count(*) FILTER (completed_at IS NULL AND is_followed) AS n_restarted,
       sum(n_bad)::BIGINT AS n_bad_budgets,
       median((epoch_us(completed_at) - epoch_us(opened_at)) / 1e6) AS median_seconds
FROM (
    SELECT min(ts) AS opened_at, max(ts) FILTER (handler = 'vram') AS completed_at,
           list(handler) AS handlers, count(*) FILTER (handler = 'bad_budget') AS n_bad,
           dialog_no < max(dialog_no) OVER (PARTITION BY user_id) AS is_followed
    FROM ({_ROUTED_SQL}) WHERE dialog_no > 0 GROUP BY user_id, dialog_no)
GROUP BY start_date
"""


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    return engagement.compute_weekly_retention(INTERACTIONS.read_in(spark, folder))


USER_RETENTION_SQL = f"""
WITH users AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, {sql.week("min(ts)")} AS cohort_week FROM interactions GROUP BY user_id)
)
SELECT cohort_week, (({sql.week("ts")} - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_id) AS n_users, cohort_size, n_users / cohort_size AS retained
FROM interactions JOIN users USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_size
"""
