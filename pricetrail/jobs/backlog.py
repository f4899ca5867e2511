"""Backfill a backlog of listings, recording one run per day.

Loading each day separately would scan the catalog and history once per day. Instead, a single pass
computes each day's changes relative to the preceding days. Days are then committed oldest first,
each with its catalog rows, prices and run record. A restart resumes at the first uncommitted day.

Each run also records the listings it processed. Late arrivals get an additional run for their day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, unix_micros

from pricetrail.functions.clock import utc_day
from pricetrail.jobs.loading import Load
from pricetrail.operators.catalog import is_news, stamp
from pricetrail.operators.listings import is_priced, is_saved, validate_listings
from pricetrail.plans.constants import create_small_df
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import KeyFilter, skew_join
from pricetrail.sources.ledger import TablePart
from pricetrail.sources.store import CATALOG, DAILY_RUNS, RUN_LISTINGS, Store
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY, Table

_DAY_COLUMN = "day"
_ROW_COUNT_COLUMNS = ("catalog_rows", "history_rows")


def ingest_daily_runs(
    spark: SparkSession, feed_path: str, store_path: str, start_from: str | None = None
) -> DataFrame:
    """Ingest unprocessed listings by UTC day and return one summary row per day.

    For a day with several runs, counts are summed and table sizes are those after the last run.
    """
    store = Store.open_or_create(spark, store_path, start_from)
    pending_df = _filter_unprocessed(store, LISTINGS.read(spark, feed_path))
    _backfill_days(
        store,
        store.under_product_links(pending_df).withColumn(
            _DAY_COLUMN, utc_day("parsed_at")
        ),
    )
    date_col, *metric_cols = DAILY_RUNS.schema.names
    agg_exprs = (
        (F.max if name in _ROW_COUNT_COLUMNS else F.sum)(name).alias(name)
        for name in metric_cols
    )
    return store.read(DAILY_RUNS).groupBy(date_col).agg(*agg_exprs)


def _filter_unprocessed(store: Store, listings_df: DataFrame) -> DataFrame:
    """Drop already processed listings, joining on ids first to avoid shuffling their titles."""
    if not store.parts(RUN_LISTINGS.name):
        return listings_df
    earliest_micros = listings_df.agg(F.min(unix_micros("parsed_at"))).first()[0]
    processed_df = store.read(RUN_LISTINGS, since=earliest_micros)
    new_ids_df = materialize(
        listings_df.select("obs_id").join(processed_df, "obs_id", "anti")
    )
    return listings_df.transform(KeyFilter(new_ids_df, ["obs_id"])).join(
        new_ids_df, "obs_id", "semi"
    )


def _backfill_days(store: Store, listings_df: DataFrame) -> None:
    validated_df, metrics = materialize_measured(
        validate_listings(listings_df).drop("target", "price_text").distinct(),
        first=F.min("obs_id"),
        last=F.max("obs_id"),
    )
    if not metrics["n_rows"]:
        return
    load = Load(store)
    observations_df = validated_df.where(is_saved()).withColumn(
        "stamp", stamp("parsed_at", "obs_id")
    )
    links_df, _ = load.match(observations_df)
    changes_df = materialize(_daily_catalog_changes(observations_df, links_df))
    prices_df = load.not_yet_stored(
        validated_df.where(is_priced()), metrics["first"], metrics["last"]
    )
    product_ids_df = links_df.select("link", "product_id")
    prices_df = skew_join(
        prices_df, product_ids_df, ["link"], ["obs_id"], n_rows=metrics["n_rows"]
    )
    prices_df = materialize(prices_df.select(_DAY_COLUMN, *PRICE_HISTORY.schema.names))

    _write_and_commit_days(
        load,
        _build_run_records(store, validated_df, changes_df, prices_df),
        validated_df,
        changes_df,
        prices_df,
    )


def _write_and_commit_days(
    load: Load,
    runs: list[dict],
    listings_df: DataFrame,
    changes_df: DataFrame,
    prices_df: DataFrame,
) -> None:
    """Write each table once, partitioned by day, then commit the partitions one day at a time."""
    fields = DAILY_RUNS.schema.names
    runs_df = create_small_df(
        load.store.spark,
        [[run[name] for name in fields] for run in runs],
        DAILY_RUNS.columns,
    )

    def write_by_day(table: Table, df: DataFrame) -> TablePart:
        return load.store.write(
            table, df.hint("rebalance", _DAY_COLUMN), split_by=_DAY_COLUMN
        )

    # Pair each part with the key of its daily row count; days without rows have no partition.
    written_parts = [
        (write_by_day(CATALOG, changes_df), "n_titled"),
        (write_by_day(PRICE_HISTORY, prices_df), "n_appended"),
        (write_by_day(RUN_LISTINGS, listings_df), "n_listings"),
        (
            write_by_day(DAILY_RUNS, runs_df.withColumn(_DAY_COLUMN, col("run_date"))),
            "n_records",
        ),
    ]
    for run in runs:
        load.parts += [
            part.split(_DAY_COLUMN, run["run_date"], run[count_key])
            for part, count_key in written_parts
        ]
        load.commit()


def _daily_catalog_changes(
    observations_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return the catalog row to upsert per link and day, with insert and rename flags."""
    latest_df = get_latest_per_key(
        observations_df.select("link", _DAY_COLUMN, "stamp", "product_name"),
        ["link", _DAY_COLUMN],
        ["stamp"],
    )
    previous_name = lag("product_name").over(
        Window.partitionBy("link").orderBy(_DAY_COLUMN)
    )
    is_insert = col("is_new") & previous_name.isNull()
    is_rename = ~is_insert & ~coalesce(previous_name, "old_name").eqNullSafe(
        col("product_name")
    )
    updates_df = latest_df.join(links_df.drop("stamp", "product_name"), "link").where(
        is_news()
    )
    return updates_df.select(
        _DAY_COLUMN,
        *CATALOG.schema.names,
        is_insert.alias("inserts"),
        is_rename.alias("renames"),
    )


def _build_run_records(
    store: Store, validated_df: DataFrame, changes_df: DataFrame, prices_df: DataFrame
) -> list[dict]:
    """Return each daily run's change counts and resulting table sizes, oldest first."""
    all_rows = lit(True)

    def count_by_day(df: DataFrame, **conditions: Column | str) -> DataFrame:
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return df.groupBy(col(_DAY_COLUMN).alias("run_date")).agg(*counts)

    catalog_counts_df = count_by_day(
        changes_df, n_titled=all_rows, n_inserted="inserts", n_renamed="renames"
    )
    daily_counts_df = (
        count_by_day(validated_df, n_listings=all_rows, n_saved=is_saved())
        .join(catalog_counts_df, "run_date", "left")
        .join(count_by_day(prices_df, n_appended=all_rows), "run_date", "left")
        .fillna(0)
        .withColumn("n_records", lit(1))
    )
    catalog_rows, history_rows = (table.count() for table in store.tables())
    runs = []
    for row in sorted(daily_counts_df.collect()):
        catalog_rows += row.n_inserted
        history_rows += row.n_appended
        runs.append(
            {**row.asDict(), "catalog_rows": catalog_rows, "history_rows": history_rows}
        )
    return runs
