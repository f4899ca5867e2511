"""Incrementally maintained aggregate tables. Each micro-batch writes only the rows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.clock import HOUR, to_micros
from pricetrail.functions.prices import exact_sum
from pricetrail.operators.collection import hourly_report
from pricetrail.operators.listings import validate_listings
from pricetrail.operators.offers import OBSERVATION_ORDER, priced
from pricetrail.operators.trends import extract_product_series
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY, Table
from pricetrail.streaming.results import (
    ResultTable,
    consolidate_changes,
    with_change_sign,
)
from pricetrail.streaming.running import Pace, get_checkpoint_path

LATEST_PRICES = Table(
    "latest_prices",
    "product_id bigint, obs_id bigint, price bigint, parsed_at timestamp, n_prices bigint",
    key=("product_id",),
    newest="n_prices",
)
HOURLY_LISTINGS = ResultTable(
    "hourly_listings",
    "target string, window_start timestamp, n_listings bigint, n_saved bigint, n_priced bigint",
    time="window_start",
    reach=to_micros(HOUR),
)
MARKET_WINDOWS = Table(
    "market_windows",
    "series string, window_start timestamp, n_prices bigint, min_price bigint, "
    "mean_price double, max_price bigint, total decimal(38,0)",
    key=("series", "window_start"),
    newest="n_prices",
)

MARKET_WINDOW_DURATION = "24 hours"
MARKET_SLIDE_DURATION = "6 hours"


def start_latest_prices(
    spark: SparkSession, history_path: str, output_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each product's latest price and count. Late rows count but never replace newer prices."""
    prices = priced(pace.read(spark, PRICE_HISTORY, history_path))
    latest = get_latest_per_key(
        prices, ["product_id"], OBSERVATION_ORDER, count("*").alias("n_prices")
    )

    def process_batch(updates: DataFrame, _: int) -> None:
        # The rows are cumulative totals from Spark's state store, so the write is idempotent.
        Ledger(updates.sparkSession, output_path).add(LATEST_PRICES, updates)

    checkpoint = get_checkpoint_path(output_path, LATEST_PRICES.name)
    return pace.for_each_batch(latest, process_batch, checkpoint, mode="update")


def read_latest_prices(spark: SparkSession, output_path: str) -> DataFrame:
    return Ledger(spark, output_path).read(LATEST_PRICES)


def start_hourly_listings(
    spark: SparkSession, feed_path: str, output_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Count the listings found, saved and priced per search target and UTC hour.

    The state has no watermark, so each listing counts once however late it or a duplicate arrives.
    """
    validated = validate_listings(pace.read(spark, LISTINGS, feed_path))
    deduplicated = validated.select(
        "obs_id", "target", "verdict", "parsed_at"
    ).dropDuplicates()
    totals = hourly_report(deduplicated, F.max("parsed_at").alias("last_at"))

    def process_batch(updates: DataFrame, _: int) -> None:
        min_window_start = unix_micros(F.min("window_start"))
        max_event_time = unix_micros(F.max("last_at"))
        updates, metrics = materialize_measured(
            updates, since=min_window_start, newest=max_event_time
        )
        if not metrics["n_rows"]:
            return
        ledger = Ledger(updates.sparkSession, output_path)
        new = updates.drop("last_at")
        old = HOURLY_LISTINGS.standing(ledger, metrics["since"])
        join_condition = [
            old[name].eqNullSafe(new[name]) for name in ("target", "window_start")
        ]
        # A replayed batch is a no-op: its totals cancel against the ones it already published.
        changes = consolidate_changes(
            with_change_sign(new, 1).unionByName(
                with_change_sign(old.join(new, join_condition, "semi"), -1)
            )
        )
        ledger.commit(add=HOURLY_LISTINGS.write(ledger, changes))
        HOURLY_LISTINGS.settle(ledger, pace.mark(metrics["newest"]))

    checkpoint = get_checkpoint_path(output_path, HOURLY_LISTINGS.name)
    return pace.for_each_batch(totals, process_batch, checkpoint, mode="update")


def read_hourly_listings(spark: SparkSession, output_path: str) -> DataFrame:
    return HOURLY_LISTINGS.read(spark, output_path)


def start_market_windows(
    spark: SparkSession,
    history_path: str,
    store_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain price statistics per chip series over a 24-hour window that slides by six hours.

    Each batch is pre-aggregated by product and slide interval before the catalog join, so a hot
    product contributes only a few rows. The result is merged into the stored aggregates, and the
    committed batch ID prevents double counting on replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch_df.sparkSession, output_path)
        if batch_id <= ledger.notes.get("batch_no", -1):
            return
        products = Store.open(batch_df.sparkSession, store_path).products()
        batch_aggs = materialize(_aggregate_by_window(batch_df, products))
        stored_aggs = ledger.read(MARKET_WINDOWS).join(
            batch_aggs, list(MARKET_WINDOWS.key), "semi"
        )
        ledger.add(
            MARKET_WINDOWS,
            _merge_window_aggregates(batch_aggs.unionByName(stored_aggs)),
            {"batch_no": batch_id},
        )

    prices = priced(pace.read(spark, PRICE_HISTORY, history_path)).drop("obs_id")
    return pace.for_each_batch(
        prices, process_batch, get_checkpoint_path(output_path, MARKET_WINDOWS.name)
    )


def _aggregate_by_window(prices: DataFrame, products: DataFrame) -> DataFrame:
    slide_start = window("parsed_at", MARKET_SLIDE_DURATION)["start"].alias("slide")
    per_product = prices.groupBy("product_id", slide_start).agg(
        count("*").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_sum().alias("total"),
    )
    with_series = per_product.join(extract_product_series(products), "product_id")
    window_start = window("slide", MARKET_WINDOW_DURATION, MARKET_SLIDE_DURATION)[
        "start"
    ]
    return _merge_window_aggregates(
        with_series.withColumn("window_start", window_start)
    )


def _merge_window_aggregates(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy(*MARKET_WINDOWS.key).agg(
        F.sum("n_prices").alias("n_prices"),
        F.min("min_price").alias("min_price"),
        (F.sum("total").cast("double") / F.sum("n_prices")).alias("mean_price"),
        F.max("max_price").alias("max_price"),
        F.sum("total").alias("total"),
    )


def read_market_windows(spark: SparkSession, output_path: str) -> DataFrame:
    return Ledger(spark, output_path).read(MARKET_WINDOWS).drop("total")
