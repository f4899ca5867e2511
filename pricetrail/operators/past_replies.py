"""Rebuild chat replies from the prices known at the time each question was asked.

Questions are never joined pairwise to observations. Searches use time grid cells, while statistics
and discounts are running aggregates that are looked up in a single sorted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, posexplode_outer, struct, when

from pricetrail.functions.prices import exact_sum, divide_and_round
from pricetrail.operators.discounts import get_running_top_discounts
from pricetrail.operators.offers import OBSERVATION_ORDER, priced
from pricetrail.operators.past_answers import get_offers_as_of
from pricetrail.operators.replies import EMPTY, OK, SEARCH_HANDLERS, search_status
from pricetrail.operators.requests import OFFER_COLUMNS
from pricetrail.plans.asof import aggregate_as_of
from pricetrail.plans.intervals import TimeGrid
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import skew_join
from pricetrail.plans.timeline import RunningAggregate, running_max, running_sum

_REPLY_HEADER_COLUMNS = ("event_id", "user_id", "handler")


def build_replies_as_of(
    questions: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Build point-in-time reply rows, skipping deal questions because their model is unknown."""
    questions = materialize(questions)
    handler = col("handler")
    search_replies = _build_search_replies(
        questions.where(handler.isin(*SEARCH_HANDLERS)), products, history
    )
    discount_replies = _build_discount_replies(
        questions.where(handler == "discounts"), products, history
    )
    stats_replies = _build_stats_replies(
        questions.where(handler == "stats"), products, history
    )
    ranked_replies = search_replies.unionByName(
        discount_replies, allowMissingColumns=True
    )
    return ranked_replies.unionByName(stats_replies, allowMissingColumns=True).fillna(
        0, ["rank"]
    )


def _build_search_replies(
    questions: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    requests = questions.withColumns(
        {"request_id": col("event_id"), "requested_at": col("ts")}
    )
    offers = get_offers_as_of(
        requests.where("max_price IS NOT NULL"), products, history
    )
    enriched_offers = skew_join(offers, products, ["product_id"], ["request_id"])
    replies = requests.join(enriched_offers, "request_id", "left")
    return replies.select(
        *_REPLY_HEADER_COLUMNS, search_status().alias("status"), "rank", *OFFER_COLUMNS
    )


def _aggregate_market_as_of(
    questions: DataFrame, facts: DataFrame, on: str, **aggregates: RunningAggregate
) -> DataFrame:
    keyed_inputs = (
        df.withColumn("all", lit(0))
        for df in (questions.select(*_REPLY_HEADER_COLUMNS, on), facts)
    )
    return aggregate_as_of(*keyed_inputs, ["all"], on, **aggregates)


def _build_discount_replies(
    questions: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    rankings = get_running_top_discounts(products, history).select(
        col("parsed_at").alias("ts"),
        struct(*OBSERVATION_ORDER, "largest").alias("ranking"),
    )
    with_ranking = _aggregate_market_as_of(
        questions, rankings, "ts", latest=running_max("ranking")
    )
    exploded = with_ranking.select(
        *_REPLY_HEADER_COLUMNS,
        posexplode_outer("latest.largest").alias("place", "drop"),
    )
    status = when(col("place").isNull(), EMPTY).otherwise(OK).alias("status")
    replies = exploded.select(
        *_REPLY_HEADER_COLUMNS, status, (col("place") + 1).alias("rank"), "drop.*"
    )
    return replies.drop("obs_id").withColumnRenamed("current_price", "price")


def _build_stats_replies(
    questions: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    grid = TimeGrid.fitting(questions, "ts")
    tick_totals = (
        priced(history)
        .groupBy(grid.clamped_at_or_after("parsed_at").alias("tick"))
        .agg(exact_sum().alias("amount"), count("*").alias("n"))
    )
    questions = questions.withColumn("tick", grid.at_or_before("ts"))
    with_totals = _aggregate_market_as_of(
        questions,
        tick_totals,
        "tick",
        total=running_sum("amount"),
        n_prices=running_sum("n"),
    )
    return with_totals.select(
        *_REPLY_HEADER_COLUMNS,
        lit(OK).alias("status"),
        products.agg(count("*")).scalar().alias("total_products"),
        divide_and_round(col("total"), col("n_prices")).alias("avg_price"),
    )
