"""Collector feed queries: extraction, validation, ingestion and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.jobs import backlog, loading
from pricetrail.operators import catalog, collection, identity, listings
from pricetrail.plans.scratch import new_scratch_path
from pricetrail.queries import dialect as sql
from pricetrail.sources import pages
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTING_PAGES, LISTINGS, PRODUCTS, SEARCH_TARGETS


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one raw listing per product card from the stored result pages."""
    return pages.extract_listings(LISTING_PAGES.read_in(spark, folder))


def screen_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's parsed price and validation result, including any rejection reason."""
    validated_df = listings.validate_listings(LISTINGS.read_in(spark, folder))
    return validated_df.select("obs_id", "price", "verdict").distinct()


_CLEANED_PRICE_SQL = f"""regexp_replace(
    replace(replace(price_text, '₽', ''), ' ', ''), '^{sql.WHITESPACE_PATTERN}+|{sql.WHITESPACE_PATTERN}+$', '', 'g')"""
SCREENED_LISTINGS_SQL = f"""
SELECT *, {sql.parse_whole_number(_CLEANED_PRICE_SQL)} AS price,
       CASE WHEN contains(product_name, {sql.words("target")}[2]) IS NOT TRUE THEN 'irrelevant'
            WHEN link IS NULL OR link = '' THEN 'no_link'
            WHEN price IS NULL THEN 'unpriced' ELSE 'priced' END AS verdict
FROM (SELECT DISTINCT * FROM listings)
"""
LISTING_VERDICTS_SQL = f"SELECT obs_id, price, verdict FROM ({SCREENED_LISTINGS_SQL})"
SAVED_LISTINGS_SQL = (
    f"FROM ({SCREENED_LISTINGS_SQL}) WHERE verdict IN ('priced', 'unpriced')"
)
PRICED_LISTINGS_SQL = f"FROM ({SCREENED_LISTINGS_SQL}) WHERE verdict = 'priced'"


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, relevant, saved and priced listings per search target."""
    return collection.ingest_report(LISTINGS.read_in(spark, folder))


INGEST_REPORT_SQL = f"""
SELECT target, count(*) AS n_listings, count(*) FILTER (verdict <> 'irrelevant') AS n_relevant,
       count(*) FILTER (verdict IN ('priced', 'unpriced')) AS n_saved,
       count(*) FILTER (verdict = 'priced') AS n_priced,
       count(DISTINCT link) FILTER (verdict IN ('priced', 'unpriced')) AS n_links
FROM ({SCREENED_LISTINGS_SQL}) GROUP BY target
"""


def unreadable_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Count saved listings with no usable price by cause, to detect shop markup changes early."""
    return collection.unparsed_price_report(LISTINGS.read_in(spark, folder))


UNREADABLE_PRICES_SQL = rf"""
SELECT target,
       CASE WHEN price IS NOT NULL THEN 'implausible'
            WHEN len({sql.words("price_text")}) = 0 THEN 'missing'
            WHEN NOT regexp_matches(price_text, '\p{{Nd}}') THEN 'notice'
            WHEN regexp_matches(price_text, '\pL') THEN 'worded'
            WHEN regexp_matches(price_text, '[-+.,]') THEN 'signed_or_decimal'
            WHEN regexp_matches(price_text, '(?s)₽.*[0-9]') THEN 'two_prices'
            ELSE 'odd_digits_or_spaces' END AS cause,
       count(*) AS n_listings, min(price_text) AS example
FROM ({SAVED_LISTINGS_SQL}) WHERE price IS NULL OR price NOT BETWEEN 1 AND 9999999 GROUP BY ALL
"""


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the listing feed into the catalog and return the merge outcome for each link."""
    listings_df = LISTINGS.read_in(spark, folder)
    store = Store.open_or_create(
        spark, new_scratch_path(spark, "store"), start_from=folder
    )
    initial_products_df = store.products()
    loading.load_catalog(store, listings_df)
    return catalog.merge_outcomes(
        initial_products_df, store.products(), listings.saved(listings_df)
    )


# New links may be assigned any unused ID, so this query and the next omit ``product_id``.
MERGED_CATALOG_SQL = f"""
SELECT link, p.product_name AS old_name, coalesce(title, p.product_name) AS product_name,
       CASE WHEN product_id IS NULL THEN 'inserted' WHEN title IS NULL THEN 'unseen'
            WHEN title = p.product_name THEN 'confirmed' ELSE 'renamed' END AS outcome
FROM products p FULL JOIN (
    SELECT link, last(product_name ORDER BY parsed_at, obs_id) AS title
    FROM ({SAVED_LISTINGS_SQL}) GROUP BY link) USING (link)
"""


def _loaded(store: Store) -> DataFrame:
    initial_store = Store.open(store.spark, str(store.root), version=1)
    return catalog.link_summary(initial_store.products(), *store.tables())


def ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listing feed into the store and return a per-link summary."""
    source_path = LISTINGS.path_in(folder)
    store_path = new_scratch_path(spark, "store")
    return _loaded(
        loading.ingest_listings(spark, source_path, store_path, start_from=folder)
    )


NEW_PRICES_SQL = f"FROM ({PRICED_LISTINGS_SQL}) ANTI JOIN price_history USING (obs_id)"
LOADED_LINKS_SQL = f"""
SELECT link, product_name, outcome = 'inserted' AS is_new, count(price) AS n_prices,
       last(price ORDER BY parsed_at, obs_id) AS latest_price, max(parsed_at) AS latest_at
FROM ({MERGED_CATALOG_SQL}) LEFT JOIN (
    SELECT link, obs_id, price, parsed_at FROM {sql.PRICED_OBSERVATIONS} JOIN products USING (product_id)
    UNION ALL
    SELECT link, obs_id, price, parsed_at FROM ({NEW_PRICES_SQL})) USING (link)
GROUP BY ALL
"""


def collect_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load listings from the stored pages into the store and return a per-link summary."""
    source_path = LISTING_PAGES.path_in(folder)
    store_path = new_scratch_path(spark, "store")
    return _loaded(
        loading.collect_pages(spark, source_path, store_path, start_from=folder)
    )


def ingest_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listing feed in daily batches and report the changes made by each run."""
    source_path = LISTINGS.path_in(folder)
    store_path = new_scratch_path(spark, "store")
    return backlog.ingest_daily_runs(spark, source_path, store_path, start_from=folder)


DAILY_RUNS_SQL = f"""
WITH dated AS (
    SELECT *, {sql.day("parsed_at")} AS run_date, verdict IN ('priced', 'unpriced') AS is_saved
    FROM ({SCREENED_LISTINGS_SQL})
), titles AS (
    SELECT run_date, title, lag(title, 1, product_name) OVER days AS title_before,
           product_id IS NOT NULL OR row_number() OVER days > 1 AS known
    FROM (
        SELECT link, run_date, last(product_name ORDER BY parsed_at, obs_id) AS title
        FROM dated WHERE is_saved GROUP BY ALL) LEFT JOIN products USING (link)
    WINDOW days AS (PARTITION BY link ORDER BY run_date)
), runs AS (
    SELECT run_date, count(*) AS n_listings, count(*) FILTER (is_saved) AS n_saved,
           (SELECT count(*) FROM titles t WHERE t.run_date = d.run_date AND NOT known)
               AS n_inserted,
           (SELECT count(*) FROM titles t WHERE t.run_date = d.run_date AND known
                AND title IS DISTINCT FROM title_before) AS n_renamed,
           count(*) FILTER (verdict = 'priced' AND obs_id NOT IN (SELECT obs_id FROM price_history))
               AS n_appended
    FROM dated d GROUP BY run_date
)
SELECT *, ((SELECT count(*) FROM products) + sum(n_inserted) OVER days)::BIGINT AS catalog_rows,
       ((SELECT count(*) FROM price_history) + sum(n_appended) OVER days)::BIGINT AS history_rows
FROM runs WINDOW days AS (ORDER BY run_date)
"""


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each link's title history (SCD Type 2), flagging renames that change model features."""
    return listings.build_title_history(LISTINGS.read_in(spark, folder))


TITLE_HISTORY_SQL = f"""
SELECT link, run_no AS version_no, product_name, valid_from,
       lead(valid_from) OVER versions AS valid_to, n_listings,
       run_no > 1 AND (brand, is_ti, vram_gb, series)
           <> lag((brand, is_ti, vram_gb, series)) OVER versions AS features_changed
FROM (
    SELECT link, run_no, product_name, min(parsed_at) AS valid_from, count(*) AS n_listings,
           {sql.title_features("product_name")}
    FROM ({sql.numbered_runs(f"({SAVED_LISTINGS_SQL})", "link", "product_name")})
    GROUP BY link, run_no, product_name)
WINDOW versions AS (PARTITION BY link ORDER BY run_no)
"""


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when a link was listed without a price, with the prices before and after."""
    return listings.find_stockout_periods(LISTINGS.read_in(spark, folder))


STOCKOUT_SPELLS_SQL = f"""
SELECT link, row_number() OVER (PARTITION BY link ORDER BY run_no)::INT AS spell_no,
       started_at, n_listings, price_before, ended_at, price_after
FROM (
    SELECT link, run_no, price, min(parsed_at) AS started_at, count(*) AS n_listings,
           lag(price) OVER runs AS price_before, lead(min(parsed_at)) OVER runs AS ended_at,
           lead(price) OVER runs AS price_after
    FROM ({sql.numbered_runs(f"({SAVED_LISTINGS_SQL})", "link", "price")})
    GROUP BY link, run_no, price
    WINDOW runs AS (PARTITION BY link ORDER BY run_no))
WHERE price IS NULL
"""


def collection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether pages, product cards and prices were collected per search target and day."""
    targets_df = SEARCH_TARGETS.read_in(spark, folder)
    return collection.coverage_report(targets_df, LISTING_PAGES.read_in(spark, folder))


def approx_frequent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find promoted links that account for at least 2% of a search target's results."""
    return collection.frequent_links(LISTINGS.read_in(spark, folder))


def match_new_links(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each new link to a catalog product with a near-identical title, if any."""
    listings_df = LISTINGS.read_in(spark, folder)
    return identity.match_new_links(listings_df, PRODUCTS.read_in(spark, folder))


# Similarity ties may resolve to any of the tied products, so this query omits ``product_id``.
BEST_TITLE_SIMILARITY_SQL = f"""
WITH titled AS (
    SELECT *, list_distinct({sql.words("lower(product_name)")}) AS new_words,
           list_distinct({sql.words("lower(old_name)")}) AS old_words
    FROM ({MERGED_CATALOG_SQL})
), compared AS (
    SELECT n.link, n.product_name, len(list_intersect(n.new_words, o.old_words)) AS shared,
           shared / (len(n.new_words) + len(o.old_words) - shared) AS score
    FROM titled n, titled o WHERE n.outcome = 'inserted'
)
SELECT link, product_name, max(score) FILTER (score >= 0.8) AS similarity FROM compared GROUP BY ALL
"""
