"""Store maintenance jobs: validation, cleanup, compaction and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators.history import drop_repeated_prices
from pricetrail.operators.identity import find_duplicate_groups
from pricetrail.operators.quality import find_price_outliers, run_quality_checks
from pricetrail.operators.trends import daily_sketches, merge_sketches
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import skew_join
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import (
    ALIASES,
    CATALOG,
    COMPACTED_IDS,
    QUARANTINE,
    Store,
    repartition_by_time,
    remap_values,
)
from pricetrail.sources.tables import PRICE_HISTORY, Table

DAILY_SKETCHES = Table(
    "daily_sketches", "price_date date, n_prices bigint, sketch binary"
)


def validate_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Count the rows failing each data quality check. Raises ``SchemaError`` on schema mismatch."""
    return run_quality_checks(*Store.open(spark, store_path).tables())


def compact_history(
    spark: SparkSession, store_path: str, start_from: str | None = None
) -> Store:
    """Commit a new version of the history without repeated observations of unchanged prices.

    Price drops and latest prices are preserved, but observation-weighted means are not. The ids of
    the removed rows are recorded so that later loads do not re-ingest them.
    """
    store = Store.open_or_create(spark, store_path, start_from)
    compacted_part = store.write(
        PRICE_HISTORY, repartition_by_time(drop_repeated_prices(store.history()))
    )
    dropped_df = store.history().join(
        store.read_parts(PRICE_HISTORY, [compacted_part]), "obs_id", "anti"
    )
    store.commit(replace=[compacted_part], add=[store.write(COMPACTED_IDS, dropped_df)])
    return store


def merge_duplicates(
    spark: SparkSession, store_path: str, start_from: str | None = None
) -> Store:
    """Merge each group of relisted products, including their prices, into the lowest product id.

    The duplicates' links become aliases, so later listings resolve to the canonical product.
    """
    store = Store.open_or_create(spark, store_path, start_from)
    catalog_df = store.read(CATALOG)
    groups_df = find_duplicate_groups(catalog_df).select("product_id", "group_id")
    id_mapping_df = materialize(groups_df.where("product_id != group_id"))
    if id_mapping_df.isEmpty():
        return store
    duplicates_df = catalog_df.join(id_mapping_df, "product_id", "semi")
    aliases_df = store.read(ALIASES).drop("product_link")
    aliases_df = aliases_df.union(
        duplicates_df.select("link", "product_id", "product_id")
    )
    aliases_df = materialize(remap_values(aliases_df, "product_id", id_mapping_df))
    product_links_df = catalog_df.selectExpr("product_id", "link AS product_link")
    parts = [
        store.write(CATALOG, catalog_df.join(id_mapping_df, "product_id", "anti")),
        store.write(
            PRICE_HISTORY,
            repartition_by_time(
                remap_values(store.history(), "product_id", id_mapping_df)
            ),
        ),
        store.write(
            ALIASES, skew_join(aliases_df, product_links_df, ["product_id"], ["link"])
        ),
    ]
    store.commit(replace=parts)
    return store


def quarantine_outliers(
    spark: SparkSession, store_path: str, start_from: str | None = None
) -> Store:
    """Move price outliers (likely parsing errors) from the history to the quarantine table.

    Outliers are rare, so the anti join on id usually rewrites the history without a shuffle.
    """
    store = Store.open_or_create(spark, store_path, start_from)
    history_df = store.history()
    quarantine_part = store.write(QUARANTINE, find_price_outliers(history_df))
    if quarantine_part.n_rows:
        cleaned_df = history_df.join(
            store.read_parts(QUARANTINE, [quarantine_part]), "obs_id", "anti"
        )
        store.commit(
            add=[quarantine_part], replace=[store.write(PRICE_HISTORY, cleaned_df)]
        )
    return store


def summarize_days(
    spark: SparkSession, store_path: str, summaries_path: str
) -> DataFrame:
    """Publish a compact daily sketch of the distinct products priced and return the written table.

    If prices have only been appended since the last run, the sketches are updated incrementally.
    """
    store = Store.open(spark, store_path, partial=True)
    ledger = Ledger(spark, summaries_path)
    sketches_df = daily_sketches(store.history())
    if summarized_version := ledger.notes.get("store_version"):
        added_df, removed_df = store.history_changes(
            Store.open(spark, store_path, summarized_version)
        )
        if removed_df.isEmpty():
            sketches_df = merge_sketches(
                ledger.read(DAILY_SKETCHES), daily_sketches(added_df)
            )
    part = ledger.write(DAILY_SKETCHES, sketches_df)
    ledger.commit(replace=[part], notes={"store_version": store.version})
    return ledger.read(DAILY_SKETCHES)
