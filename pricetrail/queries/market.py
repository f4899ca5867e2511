"""Current market queries: statistics, search, segments and catalog data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.functions.titles import FEATURES, with_title_features
from pricetrail.jobs import questions, upkeep
from pricetrail.operators import catalog, identity, offers, quality, segments
from pricetrail.plans.scratch import new_scratch_path
from pricetrail.queries import dialect as sql
from pricetrail.sources.store import ALIASES, Store
from pricetrail.sources.tables import PRODUCTS


def market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of tracked products and the rounded mean of all observed prices."""
    return questions.market_stats(spark, folder)


MARKET_STATS_SQL = """
SELECT (SELECT count(*) FROM products) AS total_products,
       (sign(sum(price)) * ((2 * abs(sum(price)) + count(price)) // (2 * count(price))))::BIGINT
           AS avg_price
FROM price_history
"""


def title_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the brand, Ti flag, VRAM size and chip series from each product title."""
    return with_title_features(PRODUCTS.read_in(spark, folder)).select(
        "product_id", *FEATURES
    )


TITLE_FEATURES_SQL = (
    f"SELECT product_id, {sql.title_features('product_name')} FROM products"
)


def latest_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each priced product's latest offer.

    An offer is flagged as fresh if it was seen within 24 hours of the latest observation overall.
    """
    return offers.build_market_snapshot(*Store.open(spark, folder).tables())


LATEST_OFFERS_SQL = f"""
SELECT product_id, product_name, link, obs_id, price, parsed_at,
       parsed_at >= {sql.LATEST_OBSERVATION_TIME} - INTERVAL 24 HOURS AS is_fresh
FROM products JOIN {sql.PRICED_OBSERVATIONS} USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY parsed_at DESC, obs_id DESC) = 1
"""
DESCRIBED_OFFERS_SQL = (
    f"SELECT *, {sql.title_features('product_name')} FROM ({LATEST_OFFERS_SQL})"
)


def budget_search(
    spark: SparkSession, folder: str, budget: int | str = 40_000
) -> DataFrame:
    """Return the three cheapest products whose latest price is within the budget."""
    return questions.find_offers(spark, folder, budget)


_CHEAPEST_SQL = f"""
SELECT row_number() OVER (ORDER BY price, product_id)::INT AS rank,
       product_id, product_name, price, link
FROM ({LATEST_OFFERS_SQL})
"""
BUDGET_SEARCH_SQL = f"{_CHEAPEST_SQL} WHERE price <= 40000 QUALIFY rank <= 3"


def facet_search(
    spark: SparkSession,
    folder: str,
    budget: int | str = 45_000,
    brand: str = "msi",
    memory: str = "8 ГБ",
) -> DataFrame:
    """Return the three cheapest products within budget whose title matches the brand and memory."""
    return questions.find_offers(spark, folder, budget, brand, memory)


FACET_SEARCH_SQL = f"""
{_CHEAPEST_SQL}
WHERE price <= 45000 AND product_name ILIKE '%msi%' AND product_name ILIKE '%8 ГБ%'
QUALIFY rank <= 3
"""


def segment_price_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate latest prices by series, brand and VRAM size, including all subtotals."""
    return segments.build_price_cube(
        offers.get_latest_offers(*Store.open(spark, folder).tables())
    )


SEGMENT_PRICE_CUBE_SQL = f"""
SELECT coalesce(o.series, 'ALL') AS series, coalesce(o.brand, 'ALL') AS brand,
       coalesce(o.vram_gb, -1) AS vram_gb, count(*) AS n_offers, min(price) AS min_price,
       median(price::DOUBLE) AS median_price, avg(price) AS mean_price, max(price) AS max_price
FROM ({DESCRIBED_OFFERS_SQL}) o
GROUP BY CUBE (o.series, o.brand, o.vram_gb)
HAVING count(*) > 0
"""


def cheapest_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest fresh offers for each chip and VRAM size."""
    return segments.get_cheapest_per_segment(
        offers.get_fresh_offers(*Store.open(spark, folder).tables())
    )


CHEAPEST_PER_SEGMENT_SQL = f"""
SELECT series, is_ti, vram_gb, row_number() OVER (segment ORDER BY price, product_id)::INT AS rank,
       product_id, brand, price, price - min(price) OVER segment AS above_cheapest,
       count(*) OVER segment AS n_offers
FROM ({DESCRIBED_OFFERS_SQL})
WHERE is_fresh
WINDOW segment AS (PARTITION BY series, is_ti, vram_gb)
QUALIFY rank <= 3
"""


def peer_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Find fresh offers priced below the mean of other products with the same features.

    This does not require a trained model.
    """
    return segments.find_peer_deals(latest_offers(spark, folder))


PEER_DEALS_SQL = f"""
SELECT product_id, price, n_peers, others / n_peers AS fair_price,
       fair_price - price AS benefit, benefit / fair_price AS benefit_pct
FROM (
    SELECT *, count(*) OVER kind - 1 AS n_peers, sum(price) OVER kind - price AS others
    FROM ({DESCRIBED_OFFERS_SQL})
    WINDOW kind AS (PARTITION BY brand, series, is_ti, vram_gb))
WHERE is_fresh AND others > 0
  AND price::HUGEINT * n_peers < others AND 5 * price::HUGEINT * n_peers > 3 * others
"""


def facet_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count disagreements between search text matching and model features for each facet."""
    return quality.audit_facet_matches(PRODUCTS.read_in(spark, folder))


FACET_MATCH_AUDIT_SQL = f"""
SELECT facet, count(*) FILTER (by_text AND by_feature) AS n_both,
       count(*) FILTER (by_text AND NOT by_feature) AS n_text_only,
       count(*) FILTER (by_feature AND NOT by_text) AS n_feature_only
FROM (
    SELECT facet, contains(lower(coalesce(product_name, '')), lower(facet)) AS by_text,
           facet IN (lower(brand), vram_gb || ' ГБ') AS by_feature
    FROM unnest(['msi', 'palit', 'gigabyte', 'asus', '8 ГБ', '12 ГБ', '16 ГБ']) buttons(facet)
    LEFT JOIN (SELECT *, {sql.title_features("product_name")} FROM products) ON true)
GROUP BY facet
"""


def duplicate_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate catalog products connected by a shared normalized link or title."""
    return identity.find_duplicate_groups(PRODUCTS.read_in(spark, folder))


DUPLICATE_PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE marks AS (
    SELECT product_id, 'link' AS kind, rtrim(regexp_extract(link, '^[^?#]*'), '/') AS mark
    FROM products
    UNION ALL
    SELECT product_id, 'title', array_to_string({sql.words("lower(product_name)")}, ' ')
    FROM products
), edges AS (
    SELECT a.product_id AS a, b.product_id AS b
    FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''
), reached AS (
    SELECT product_id, product_id AS other FROM products
    UNION
    SELECT product_id, b FROM reached JOIN edges ON other = a
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(other) AS group_id FROM reached GROUP BY product_id)
"""


def merge_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate products and return the canonical product for each link."""
    store = upkeep.merge_duplicates(
        spark, new_scratch_path(spark, "store"), start_from=folder
    )
    return catalog.alias_summary(*store.tables(), store.read(ALIASES))


MERGED_LINKS_SQL = f"""
WITH grouped AS ({DUPLICATE_PRODUCT_GROUPS_SQL}), observed AS (
    SELECT group_id, count(*) AS n_obs,
           last(price ORDER BY parsed_at, obs_id) FILTER (price IS NOT NULL) AS latest_price,
           max(parsed_at) FILTER (price IS NOT NULL) AS latest_at
    FROM price_history JOIN grouped USING (product_id) GROUP BY group_id
)
SELECT own.link, own.product_id != group_id AS is_alias, survivor.product_id,
       survivor.product_name, coalesce(n_obs, 0) AS n_obs, latest_price, latest_at
FROM products own JOIN grouped USING (product_id) LEFT JOIN observed USING (group_id)
JOIN products survivor ON survivor.product_id = group_id
"""


def cheaper_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return offers that have a duplicate with a lower latest price, along with the saving."""
    products_df, history_df = Store.open(spark, folder).tables()
    groups_df = identity.find_duplicate_groups(products_df)
    return identity.find_cheaper_duplicates(
        groups_df, offers.get_latest_offers(products_df, history_df)
    )


CHEAPER_DUPLICATES_SQL = f"""
SELECT product_id, price, first(product_id) OVER goods AS cheaper_product_id,
       first(link) OVER goods AS cheaper_link, price - first(price) OVER goods AS saving
FROM ({LATEST_OFFERS_SQL}) JOIN ({DUPLICATE_PRODUCT_GROUPS_SQL}) USING (product_id)
WINDOW goods AS (PARTITION BY group_id ORDER BY price, product_id)
QUALIFY saving > 0
"""


def validate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per data quality rule that could skew searches, discounts or the model."""
    return upkeep.validate_store(spark, folder)


STORE_FINDINGS_SQL = f"""
WITH catalog AS (
    SELECT 'products' AS table_name, count(*) AS n_rows,
           count(*) FILTER (len({sql.words("product_name")}) = 0) AS blank_title,
           count(*) FILTER (product_id NOT IN (SELECT product_id FROM {sql.PRICED_OBSERVATIONS})) AS never_priced
    FROM products
), history AS (
    SELECT 'price_history' AS table_name, count(*) AS n_rows,
           count(*) FILTER (price IS NULL) AS null_price,
           count(*) FILTER (price NOT BETWEEN 1 AND 9999999) AS implausible_price,
           count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS orphan,
           count(*) FILTER (n_at_instant > 1) AS same_instant,
           count(*) FILTER (newest_so_far > parsed_at) AS late
    FROM (
        SELECT *, count(*) OVER (PARTITION BY product_id, parsed_at) AS n_at_instant,
               max(parsed_at) OVER (PARTITION BY product_id ORDER BY obs_id) AS newest_so_far
        FROM price_history)
)
SELECT table_name, rule, n_rows, n_flagged
FROM (FROM catalog UNION ALL BY NAME FROM history) UNPIVOT (n_flagged FOR rule IN (
    blank_title, never_priced, null_price, implausible_price, orphan, same_instant, late))
"""
