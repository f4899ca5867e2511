"""Versioned store for the product catalog and price history, which are updated atomically."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from pricetrail.functions.clock import to_micros, utc_day
from pricetrail.plans.skew import skew_join
from pricetrail.sources.files import Location
from pricetrail.sources.ledger import Ledger, TablePart
from pricetrail.sources.tables import PRICE_HISTORY, PRODUCTS, Table

# ``stamp`` identifies the observation that set the title, so late data cannot overwrite it.
CATALOG = Table(
    PRODUCTS.name,
    f"{PRODUCTS.columns}, stamp struct<seen_at: timestamp, source_id: bigint, card_no: int>",
    key=("link",),
    newest="stamp",
)
LOADED_PAGES = Table(
    "loaded_pages", "page_id bigint, fetched_at timestamp", time="fetched_at"
)
RUN_LISTINGS = Table(
    "run_listings", "obs_id bigint, parsed_at timestamp", time="parsed_at"
)
DAILY_RUNS = Table(
    "daily_runs",
    "run_date date, n_listings bigint, n_saved bigint, n_inserted bigint, n_renamed bigint, "
    "n_appended bigint, catalog_rows bigint, history_rows bigint",
)
QUARANTINE = Table(
    "quarantine", f"{PRICE_HISTORY.columns}, median_price double, reason string"
)
COMPACTED_IDS = Table("compacted_ids", "obs_id bigint")
# Maps each merged product to its canonical product.
ALIASES = Table(
    "aliases", "link string, merged_id bigint, product_id bigint, product_link string"
)
# Observations synced from a collector, with their values at sync time.
SYNCED = Table("synced", f"{PRICE_HISTORY.columns}, sync_no int", time="parsed_at")

STORE_TABLES = (
    CATALOG,
    PRICE_HISTORY,
    LOADED_PAGES,
    RUN_LISTINGS,
    DAILY_RUNS,
    QUARANTINE,
    COMPACTED_IDS,
    ALIASES,
    SYNCED,
)
# Metadata key under which loads track the IDs in use. Any writer that adds other IDs must reset it.
ID_WATERMARKS_NOTE = "id_marks"


class StoreNotFoundError(FileNotFoundError):
    """Raised when a path contains neither a store nor the two plain Parquet tables."""


class Store(Ledger):
    """A ledger containing the catalog, the price history and the load tracking tables."""

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        version: int | None = None,
        partial: bool = False,
    ) -> Store:
        """Open a store, or a plain data directory with ``products`` and ``price_history``.

        With ``partial``, one of the two tables may be missing and is treated as empty.
        """
        store = cls(spark, path, version)
        if store.version:
            return store
        for table in (PRODUCTS, PRICE_HISTORY):
            location = Location(spark, table.path_in(path))
            if location.exists():
                table.check(spark, str(location))
                store._parts.append(TablePart(table.name, location.qualified()))
            elif not partial:
                raise StoreNotFoundError(
                    f"{path} is not a store: it has no {table.name}"
                )
        if not store._parts:
            raise StoreNotFoundError(f"{path} is not a store: it has no tables")
        return store

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, start_from: str | None = None
    ) -> Store:
        """Open a store, or create one that is empty or a shallow clone of ``start_from``.

        The clone references the files of ``start_from`` instead of copying them, and never
        modifies them.
        """
        store = cls(spark, path)
        if store.version:
            return store
        if Location(spark, PRODUCTS.path_in(path)).exists():
            return cls.open(spark, path, partial=True)
        parts, metadata = [], {}
        if start_from is not None:
            source = cls.open(spark, start_from, partial=True)
            metadata = source.notes
            parts = [
                replace(part, path=Location(spark, source.locate(part)).qualified())
                for table in STORE_TABLES
                for part in source.parts(table.name)
            ]
        store.commit(add=parts, notes={**metadata, "started_from": start_from})
        return store

    def products(self) -> DataFrame:
        return self.read(CATALOG).drop("stamp")

    def history(self) -> DataFrame:
        return self.read(PRICE_HISTORY)

    def history_of_last(self, lookback: timedelta) -> DataFrame:
        """Read at least the last ``lookback`` of history, skipping parts known to be older."""
        end_times = [
            part.last_time for part in self.parts(PRICE_HISTORY.name) if part.last_time
        ]
        return self.read(
            PRICE_HISTORY, max(end_times) - to_micros(lookback) if end_times else None
        )

    def ids_ever_stored(self) -> DataFrame:
        """Return every ``obs_id`` in the history, plus those quarantined or compacted."""
        tables = (PRICE_HISTORY, QUARANTINE, COMPACTED_IDS)
        return reduce(
            DataFrame.union, (self.read(table).select("obs_id") for table in tables)
        )

    def under_product_links(self, observations: DataFrame) -> DataFrame:
        """Replace each alias link with the link of its canonical product."""
        if not self.parts(ALIASES.name):
            return observations
        return remap_values(
            observations, "link", self.read(ALIASES).select("link", "product_link")
        )

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the catalog and the history, in the order most operators expect."""
        return self.products(), self.history()

    def only_adds_prices_to(self, previous: Store) -> bool:
        """Return whether the history has been append-only since the ``previous`` version."""
        return set(previous.parts(PRICE_HISTORY.name)) <= set(
            self.parts(PRICE_HISTORY.name)
        )

    def history_changes(self, previous: Store) -> tuple[DataFrame, DataFrame]:
        """Return the history rows in parts added and in parts removed since ``previous``."""
        old, new = (set(store.parts(PRICE_HISTORY.name)) for store in (previous, self))
        return self.read_parts(PRICE_HISTORY, new - old), self.read_parts(
            PRICE_HISTORY, old - new
        )

    def prices_added_since(self, previous: Store) -> DataFrame:
        """Return the history rows added since ``previous``, reading only the changed parts."""
        added, removed = self.history_changes(previous)
        return added.join(removed, "obs_id", "anti")

    def with_products(self, prices: DataFrame) -> DataFrame:
        """Join history rows to the catalog to add title and link, dropping unmatched rows."""
        return skew_join(prices, self.products(), ["product_id"], ["obs_id"])


def remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using ``mapping``, a lookup table of (old, new) pairs."""
    joined = skew_join(df, mapping.toDF(column, "_new"), [column], df.columns, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)


def repartition_by_time(prices: DataFrame) -> DataFrame:
    """Rebalance prices by day into evenly sized files, so recent reads can skip older files."""
    by_day = prices.withColumn("_day", utc_day("parsed_at")).hint("rebalance", "_day")
    return by_day.drop("_day").sortWithinPartitions("parsed_at")
