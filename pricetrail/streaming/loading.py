"""Streaming ingestion of listings and search result pages into a store.

Each micro-batch is loaded as an independent feed. Loads are idempotent and keep the latest title,
so batch boundaries, late files and replayed batches do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetrail.jobs.loading import load_listings, load_pages
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTING_PAGES, LISTINGS
from pricetrail.streaming.running import Pace, get_checkpoint_path


def start_listing_ingest(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    pace: Pace = Pace(),
    start_from: str | None = None,
) -> StreamingQuery:
    """Ingest incoming listing files into the catalog and the price history."""
    Store.open_or_create(spark, store_path, start_from)

    def process_batch(batch: DataFrame, _: int) -> None:
        load_listings(Store.open(batch.sparkSession, store_path), batch)

    listings = pace.read(spark, LISTINGS, feed_path)
    return pace.for_each_batch(
        listings, process_batch, get_checkpoint_path(store_path, LISTINGS.name)
    )


def start_page_collection(
    spark: SparkSession,
    pages_path: str,
    store_path: str,
    pace: Pace = Pace(),
    start_from: str | None = None,
) -> StreamingQuery:
    """Ingest product cards from incoming page files into the catalog and the price history."""
    Store.open_or_create(spark, store_path, start_from)

    def process_batch(batch: DataFrame, _: int) -> None:
        load_pages(Store.open(batch.sparkSession, store_path), batch)

    pages = pace.read(spark, LISTING_PAGES, pages_path)
    return pace.for_each_batch(
        pages, process_batch, get_checkpoint_path(store_path, LISTING_PAGES.name)
    )
