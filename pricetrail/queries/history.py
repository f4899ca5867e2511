"""Price history queries: discounts, validity periods, daily views, trends and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.jobs import questions, upkeep
from pricetrail.operators import discounts, history, trends
from pricetrail.plans.scratch import new_scratch_path
from pricetrail.queries import dialect as sql
from pricetrail.queries.market import TITLE_FEATURES_SQL
from pricetrail.sources.store import QUARANTINE, Store
from pricetrail.sources.tables import PRICE_HISTORY


def price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return every price drop between consecutive observations of a product."""
    return discounts.price_drops(PRICE_HISTORY.read_in(spark, folder))


PRICE_DROPS_SQL = f"""
SELECT obs_id, product_id, parsed_at, lag(price) OVER {sql.PRODUCT_WINDOW} AS old_price,
       price AS current_price, old_price - price AS discount
FROM price_history
QUALIFY price < old_price
"""


def top_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest all-time price drops across catalog products."""
    return questions.top_discounts(spark, folder)


TOP_DISCOUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY discount DESC, product_id, obs_id)::INT AS rank,
       product_id, obs_id, product_name, old_price, current_price, discount, link
FROM ({PRICE_DROPS_SQL}) JOIN products USING (product_id)
QUALIFY rank <= 5
"""


def discounts_against_recent_low(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each price drop is below the prior 30-day low or only reverses an increase."""
    return discounts.drops_against_recent_low(PRICE_HISTORY.read_in(spark, folder))


DISCOUNTS_AGAINST_RECENT_LOW_SQL = f"""
SELECT d.obs_id, d.product_id, old_price, current_price, min(h.price) AS recent_low,
       coalesce(current_price < min(h.price), true) AS is_real
FROM ({PRICE_DROPS_SQL}) d
LEFT JOIN price_history h
  ON h.product_id = d.product_id AND (h.parsed_at, h.obs_id) < (d.parsed_at, d.obs_id)
 AND h.parsed_at >= d.parsed_at - INTERVAL 720 HOURS
GROUP BY d.obs_id, d.product_id, old_price, current_price
"""


def price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity period of each price (SCD Type 2) for point-in-time lookups."""
    return history.price_periods(PRICE_HISTORY.read_in(spark, folder))


PRICE_PERIODS_SQL = f"""
SELECT product_id, run_no AS period_no, price, min(parsed_at) AS valid_from,
       max(parsed_at) AS last_seen_at,
       lead(min(parsed_at)) OVER (PARTITION BY product_id ORDER BY run_no) AS valid_to,
       count(*) AS n_obs
FROM ({sql.numbered_runs(sql.PRICED_OBSERVATIONS, "product_id", "price")})
GROUP BY product_id, run_no, price
"""


def current_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return active discounts: products whose latest price change was a drop."""
    return discounts.get_current_discounts(*Store.open(spark, folder).tables())


CURRENT_DISCOUNTS_SQL = f"""
SELECT product_id, product_name, lag(price) OVER periods AS old_price, price,
       old_price - price AS discount, valid_from AS since, last_seen_at,
       price = min(price) OVER periods AS is_lowest_ever
FROM ({PRICE_PERIODS_SQL}) JOIN products USING (product_id)
WINDOW periods AS (PARTITION BY product_id ORDER BY period_no)
QUALIFY valid_to IS NULL AND price < old_price
"""


def daily_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices for each product."""
    return history.compute_daily_bars(PRICE_HISTORY.read_in(spark, folder))


DAILY_PRICE_BARS_SQL = f"""
SELECT *, lag(close_price) OVER (PARTITION BY product_id ORDER BY price_date) AS previous_close
FROM (
    SELECT product_id, {sql.day("parsed_at")} AS price_date,
           first(price ORDER BY parsed_at, obs_id) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY parsed_at, obs_id) AS close_price,
           count(*) AS n_obs
    FROM {sql.PRICED_OBSERVATIONS} GROUP BY ALL)
"""


def daily_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's daily closing price, forward-filling days with no observed price."""
    return history.forward_fill_daily_prices(PRICE_HISTORY.read_in(spark, folder))


DAILY_PRICE_GRID_SQL = f"""
WITH bars AS ({DAILY_PRICE_BARS_SQL}), days AS (
    SELECT product_id,
           unnest(generate_series(first_day, {sql.day(sql.LATEST_OBSERVATION_TIME)}, INTERVAL 1 DAY))::DATE
               AS price_date
    FROM (SELECT product_id, min(price_date) AS first_day FROM bars GROUP BY product_id)
)
SELECT days.*, close_price AS price, (days.price_date - bars.price_date)::INT AS age_days
FROM days ASOF JOIN bars ON days.product_id = bars.product_id AND days.price_date >= bars.price_date
"""


def time_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's time-weighted mean price to avoid bias from sampling frequency."""
    return history.compute_time_weighted_prices(PRICE_HISTORY.read_in(spark, folder))


TIME_WEIGHTED_PRICES_SQL = f"""
SELECT product_id, count(*) AS n_prices, avg(price) AS plain_mean, sum(held) / 1e6 AS held_seconds,
       sum(price::HUGEINT * held) / nullif(sum(held), 0) AS weighted_mean
FROM (
    SELECT *, epoch_us(coalesce(lead(parsed_at) OVER {sql.PRODUCT_WINDOW}, {sql.LATEST_OBSERVATION_TIME}))
              - epoch_us(parsed_at) AS held
    FROM {sql.PRICED_OBSERVATIONS})
GROUP BY product_id
"""


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily chained price index per chip series from products matched day over day."""
    return trends.compute_chained_index(*Store.open(spark, folder).tables())


CHAINED_PRICE_INDEX_SQL = f"""
WITH closes AS (
    SELECT *, dense_rank() OVER (PARTITION BY series ORDER BY price_date) AS day_no
    FROM (
        SELECT series, product_id, {sql.day("parsed_at")} AS price_date,
               last(price ORDER BY parsed_at, obs_id) AS price
        FROM price_history JOIN ({TITLE_FEATURES_SQL}) USING (product_id)
        WHERE price BETWEEN 1 AND 9999999 GROUP BY ALL)
), days AS (
    SELECT c.series, c.price_date, count(*) AS n_products, count(b.price) AS n_matched,
           coalesce(geomean(c.price / b.price), 1) AS day_ratio
    FROM closes c LEFT JOIN closes b ON b.product_id = c.product_id AND b.day_no = c.day_no - 1
    GROUP BY c.series, c.price_date
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY series ORDER BY price_date) AS price_index
FROM days
"""


def assortment_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new, returning and churned products per week and chip series."""
    return trends.compute_assortment_churn(*Store.open(spark, folder).tables())


ASSORTMENT_CHURN_SQL = f"""
WITH weeks AS (
    SELECT unnest(generate_series({sql.week("min(parsed_at)")}, {sql.week("max(parsed_at)")},
                                  INTERVAL 7 DAYS))::DATE AS week_start
    FROM price_history
), presence AS (
    SELECT series, week_start, week_start IN active AS now, week_start - 7 IN active AS just_before,
           list_min(active) < week_start AS ever_before
    FROM weeks, (
        SELECT series, list(DISTINCT {sql.week("parsed_at")}) AS active
        FROM {sql.PRICED_OBSERVATIONS} JOIN ({TITLE_FEATURES_SQL}) USING (product_id)
        GROUP BY series, product_id)
)
SELECT series, week_start, count(*) FILTER (now) AS n_active,
       count(*) FILTER (now AND NOT ever_before) AS n_new,
       count(*) FILTER (now AND ever_before AND NOT just_before) AS n_returned,
       count(*) FILTER (just_before AND NOT now) AS n_gone
FROM presence GROUP BY ALL
"""


def repricing_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly repricing frequency per series to help tune the collection interval."""
    return trends.compute_repricing_frequency(*Store.open(spark, folder).tables())


REPRICING_PACE_SQL = f"""
SELECT series, {sql.week("parsed_at")} AS week_start, count(*) AS n_revisits,
       count(*) FILTER (move > 0) AS n_rises, count(*) FILTER (move < 0) AS n_falls,
       avg((move <> 0)::INT) AS changed_share
FROM (
    SELECT *, price - lag(price) OVER {sql.PRODUCT_WINDOW} AS move
    FROM price_history WHERE price BETWEEN 1 AND 9999999
) JOIN ({TITLE_FEATURES_SQL}) USING (product_id)
WHERE move IS NOT NULL GROUP BY ALL
"""


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of observed prices per series and week."""
    return trends.compute_weekly_price_quantiles(*Store.open(spark, folder).tables())


def approx_active_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct priced products over the trailing day, week and month for each date."""
    daily_summaries_df = upkeep.summarize_days(
        spark, folder, new_scratch_path(spark, "summaries")
    )
    return trends.estimate_active_products(daily_summaries_df)


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history, keeping the first and last row of each constant-price run."""
    return upkeep.compact_history(
        spark, new_scratch_path(spark, "store"), start_from=folder
    ).history()


COMPACT_HISTORY_SQL = f"""
SELECT obs_id, product_id, price, parsed_at
FROM ({sql.numbered_runs("price_history", "product_id", "price")})
WINDOW run AS (PARTITION BY product_id, run_no)
QUALIFY row_number() OVER (run ORDER BY parsed_at, obs_id) IN (1, count(*) OVER run)
"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine price outliers, write the cleaned history and return the quarantined rows."""
    store = upkeep.quarantine_outliers(
        spark, new_scratch_path(spark, "store"), start_from=folder
    )
    return store.read(QUARANTINE).drop("parsed_at")


PRICE_OUTLIERS_SQL = f"""
SELECT obs_id, product_id, price, median_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price > 9999999 OR price > 3 * median_price THEN 'too_high'
            WHEN 3 * price < median_price AND median_price <= 9999999 THEN 'too_low' END AS reason
FROM (
    SELECT *, median(price::DOUBLE) OVER (PARTITION BY product_id) AS median_price
    FROM {sql.PRICED_OBSERVATIONS})
WHERE reason IS NOT NULL
"""
