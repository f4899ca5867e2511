"""Validate raw collector listings, parse their prices and derive title and stockout history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from pricetrail.functions.prices import parse_price
from pricetrail.functions.text import words
from pricetrail.functions.titles import FEATURES, with_title_features
from pricetrail.operators.offers import OBSERVATION_ORDER
from pricetrail.plans.runs import summarize_runs
from pricetrail.plans.timeline import Timeline

IRRELEVANT = "irrelevant"
NO_LINK = "no_link"
UNPRICED = "unpriced"
PRICED = "priced"


def _target_series() -> Column:
    return get(words("target"), 1)


def get_searched_series(targets: DataFrame) -> tuple[str, ...]:
    """Collect the sorted, distinct chip series from the collector's small table of search targets."""
    series = targets.select(_target_series()).dropna().distinct()
    return tuple(sorted(row[0] for row in series.collect()))


def _is_relevant() -> Column:
    """Check that the title contains the search's second word, as results include unrelated items."""
    return coalesce(col("product_name").contains(_target_series()), lit(False))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add each listing's parsed ``price`` and its validation status, ``verdict``.

    Relevant listings with a link are saved whether or not they have a price.
    """
    status = (
        when(~_is_relevant(), IRRELEVANT)
        .when(coalesce("link", lit("")) == "", NO_LINK)
        .when(col("price").isNull(), UNPRICED)
        .otherwise(PRICED)
    )
    return listings.withColumn("price", parse_price("price_text")).withColumn(
        "verdict", status
    )


def is_saved() -> Column:
    return col("verdict").isin(PRICED, UNPRICED)


def is_priced() -> Column:
    return col("verdict") == PRICED


def saved(listings: DataFrame) -> DataFrame:
    """Return the listings to be stored, with parsed prices. Duplicates are not removed."""
    valid_listings = listings.where((col("link") != "") & _is_relevant())
    return valid_listings.withColumn("price", parse_price("price_text")).drop(
        "target", "price_text"
    )


def build_link_timeline(listings: DataFrame) -> Timeline:
    """Build a timeline that orders each link's listings."""
    return Timeline(listings.where(col("link") != ""), ["link"], OBSERVATION_ORDER)


def build_title_history(listings: DataFrame) -> DataFrame:
    """Return each link's title versions, flagging those that change the price model's features."""
    observations = (
        saved(listings).select("link", "product_name", *OBSERVATION_ORDER).distinct()
    )
    versions = summarize_runs(
        observations, build_link_timeline(listings), "product_name"
    )
    features = struct(*FEATURES)
    versions = with_title_features(versions, "before.product_name").withColumn(
        "old", features
    )
    return with_title_features(versions).select(
        "link",
        col("run_no").alias("version_no"),
        "product_name",
        col("parsed_at").alias("valid_from"),
        col("after.parsed_at").alias("valid_to"),
        col("n_rows").alias("n_listings"),
        (col("before").isNotNull() & (col("old") != features)).alias(
            "features_changed"
        ),
    )


def find_stockout_periods(listings: DataFrame) -> DataFrame:
    """Return each period in which a link had no listed price, with the prices before and after."""
    observations = (
        saved(listings).select("link", "price", *OBSERVATION_ORDER).distinct()
    )
    stockouts = summarize_runs(
        observations,
        build_link_timeline(listings),
        "price",
        wanted=col("price").isNull(),
    )
    return stockouts.select(
        "link",
        col("run_no").alias("spell_no"),
        col("parsed_at").alias("started_at"),
        col("n_rows").alias("n_listings"),
        col("before.price").alias("price_before"),
        col("after.parsed_at").alias("ended_at"),
        col("after.price").alias("price_after"),
    )
