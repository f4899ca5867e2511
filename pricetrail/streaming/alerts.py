"""Streaming alerts for price drops, stale offers and listings that match open requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.clock import HOUR, to_micros
from pricetrail.operators.discounts import price_drops
from pricetrail.operators.history import stale_offers
from pricetrail.operators.listings import build_link_timeline, saved
from pricetrail.operators.offers import (
    FRESHNESS_WINDOW,
    OBSERVATION_ORDER,
    latest_prices,
    priced,
)
from pricetrail.operators.requests import normalize
from pricetrail.operators.watches import WATCH_DURATION, find_hits_in_window
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import KeyFilter
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY, RAW_REQUESTS, Table
from pricetrail.streaming.results import ResultTable
from pricetrail.streaming.revising import AggregateView, ReplayView
from pricetrail.streaming.running import Pace

PRICE_DROPS = ReplayView(
    events=Table(
        "prices",
        "obs_id bigint, link string, price bigint, parsed_at timestamp",
        time="parsed_at",
    ),
    results=ResultTable(
        "price_drops",
        "obs_id bigint, link string, parsed_at timestamp, old_price bigint, current_price bigint, "
        "discount bigint",
        time="parsed_at",
    ),
    compute=lambda prices: price_drops(prices, build_link_timeline(prices)),
    key="link",
    digest=lambda prices: get_latest_per_key(prices, ["link"], OBSERVATION_ORDER),
)


def start_price_drops(
    spark: SparkSession, feed_path: str, output_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Emit an alert for every listing priced below the previous price for the same link."""
    prices = priced(saved(pace.read(spark, LISTINGS, feed_path)))
    return PRICE_DROPS.start(prices, output_path, pace)


def read_price_drops(spark: SparkSession, output_path: str) -> DataFrame:
    return PRICE_DROPS.results.read(spark, output_path)


STALE_OFFERS = ReplayView(
    events=PRICE_HISTORY,
    results=ResultTable(
        "stale_offers",
        f"{PRICE_HISTORY.columns}, stale_at timestamp",
        time="parsed_at",
        reach=to_micros(FRESHNESS_WINDOW),
    ),
    compute=stale_offers,
    key="product_id",
    digest=latest_prices,
    fall_due=True,
)


def start_stale_offers(
    spark: SparkSession, history_path: str, output_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Emit an alert for every price not updated within a day, once event time passes that day."""
    return STALE_OFFERS.start(
        pace.read(spark, PRICE_HISTORY, history_path), output_path, pace
    )


def read_stale_offers(spark: SparkSession, output_path: str) -> DataFrame:
    return STALE_OFFERS.results.read(spark, output_path).drop("parsed_at")


def _select_requests(events: DataFrame) -> DataFrame:
    return events.where("request IS NOT NULL").selectExpr(
        "request.*", "at AS requested_at"
    )


def _select_listings(events: DataFrame) -> DataFrame:
    return events.where("listing IS NOT NULL").selectExpr(
        "listing.*", "at AS parsed_at"
    )


def _filter_to_watch_window(
    logged: DataFrame, anchors: DataFrame, direction: int
) -> DataFrame:
    """Keep logged events in hour buckets up to a watch duration before (-1) or after (1) an anchor."""
    hour = floor(unix_micros("at") / to_micros(HOUR))
    window_hour = explode(
        sequence("hour", col("hour") + direction * (WATCH_DURATION // HOUR))
    )
    hours = (
        anchors.select(hour.alias("hour")).distinct().select(window_hour.alias("hour"))
    )
    return (
        logged.withColumn("hour", hour)
        .transform(KeyFilter(hours, ["hour"]))
        .drop("hour")
    )


def _find_new_hits(new: DataFrame, logged: DataFrame) -> DataFrame:
    """Match new listings against all open requests, and logged listings against new requests."""
    candidates = new.union(
        _filter_to_watch_window(logged, new.where("listing IS NOT NULL"), -1)
    )
    hits = find_hits_in_window(
        materialize(_select_requests(candidates)), _select_listings(new)
    )
    logged_listings = materialize(
        _select_listings(
            _filter_to_watch_window(logged, new.where("request IS NOT NULL"), 1)
        )
    )
    return (
        hits
        if logged_listings.isEmpty()
        else hits.union(find_hits_in_window(_select_requests(new), logged_listings))
    )


def _hit_merge_aggregates() -> list[Column]:
    fields = ["price", *OBSERVATION_ORDER, "link"]
    cheapest = F.min(struct(*fields))
    return [
        F.sum("n_hits").alias("n_hits"),
        *(cheapest[name].alias(name) for name in fields),
    ]


REQUEST_HITS = AggregateView(
    events=Table(
        "requests_and_listings",
        "at timestamp, "
        "request struct<request_id: bigint, max_price: bigint, brand: string, vram: string>, "
        "listing struct<obs_id: bigint, product_name: string, link: string, price: bigint>",
        time="at",
    ),
    results=ResultTable(
        "request_hits",
        "request_id bigint, requested_at timestamp, n_hits bigint, obs_id bigint, link string, "
        "price bigint, parsed_at timestamp",
        time="requested_at",
        reach=to_micros(WATCH_DURATION),
    ),
    compute=lambda events: find_hits_in_window(
        _select_requests(events), _select_listings(events)
    ),
    gain=_find_new_hits,
    key=("request_id", "requested_at"),
    merge=_hit_merge_aggregates,
)


def start_request_hits(
    spark: SparkSession,
    requests_path: str,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain, per request, the number of matching listings within a day and the cheapest one."""
    requests = normalize(pace.read(spark, RAW_REQUESTS, requests_path)).select(
        col("requested_at").alias("at"),
        struct("request_id", "max_price", "brand", "vram").alias("request"),
    )
    listings = priced(saved(pace.read(spark, LISTINGS, feed_path))).select(
        col("parsed_at").alias("at"),
        struct("obs_id", "product_name", "link", "price").alias("listing"),
    )
    events = requests.unionByName(listings, allowMissingColumns=True)
    return REQUEST_HITS.start(events, output_path, pace)


def read_request_hits(spark: SparkSession, output_path: str) -> DataFrame:
    return REQUEST_HITS.results.read(spark, output_path).drop(
        "requested_at", "parsed_at"
    )
