"""Data quality and coverage reports for the collector, per search target."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode_outer,
    sequence,
    when,
    window,
)

from pricetrail.functions.clock import utc_day
from pricetrail.functions.prices import CURRENCY_SIGN, is_plausible
from pricetrail.functions.text import first_word
from pricetrail.operators.listings import (
    IRRELEVANT,
    is_priced,
    is_saved,
    validate_listings,
)
from pricetrail.sources.pages import with_cards


def ingest_report(listings: DataFrame) -> DataFrame:
    """Count total, relevant, saved and priced listings, and distinct saved links, per target."""
    deduped = (
        validate_listings(listings)
        .select("obs_id", "target", "verdict", "link")
        .distinct()
    )
    return deduped.groupBy("target").agg(
        F.count("*").alias("n_listings"),
        count_if(col("verdict") != IRRELEVANT).alias("n_relevant"),
        count_if(is_saved()).alias("n_saved"),
        count_if(is_priced()).alias("n_priced"),
        count_distinct(when(is_saved(), col("link"))).alias("n_links"),
    )


def hourly_report(validated: DataFrame, *aggregates: Column) -> DataFrame:
    """Count total, saved and priced listings per target and UTC hour, given deduplicated input."""
    hour = window("parsed_at", "1 hour")["start"].alias("window_start")
    return validated.groupBy("target", hour).agg(
        F.count("*").alias("n_listings"),
        count_if(is_saved()).alias("n_saved"),
        count_if(is_priced()).alias("n_priced"),
        *aggregates,
    )


def unparsed_price_report(listings: DataFrame) -> DataFrame:
    """Count saved listings without a usable price per target and cause, with a sample price text.

    The ``missing`` and ``notice`` causes are expected. An increase in any other cause means the
    shop has changed its price format and the collector is failing to parse it.
    """
    text = col("price_text")
    cause = (
        when(col("price").isNotNull(), "implausible")
        .when(coalesce(first_word(text), lit("")) == "", "missing")
        .when(~text.rlike(r"\p{Nd}"), "notice")
        .when(text.rlike(r"\p{L}"), "worded")
        .when(text.rlike(r"[-+.,]"), "signed_or_decimal")
        .when(text.rlike(rf"(?s){CURRENCY_SIGN}.*[0-9]"), "two_prices")
        .otherwise("odd_digits_or_spaces")
    )
    unusable = validate_listings(listings).where(
        is_saved() & ~coalesce(is_plausible(), lit(False))
    )
    return (
        unusable.select("obs_id", "target", cause.alias("cause"), text)
        .distinct()
        .groupBy("target", "cause")
        .agg(F.count("*").alias("n_listings"), F.min(text).alias("example"))
    )


def coverage_report(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Report page and listing counts per planned target and day, flagging the first empty stage."""
    day = utc_day("fetched_at")
    cards = with_cards(pages).select(
        "target",
        day.alias("fetch_date"),
        posexplode_outer("cards").alias("place", "card"),
    )
    position = col("place")
    counts = {
        "n_pages": count_if(position.isNull() | (position == 0)),
        "n_empty_pages": count_if(position.isNull()),
        "n_listings": F.count(position),
        "n_priced": count_if(is_priced()),
    }
    actual = (
        validate_listings(cards.select("target", "fetch_date", "place", "card.*"))
        .groupBy("target", "fetch_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    days = pages.agg(sequence(F.min(day), F.max(day))).scalar()
    expected = targets.withColumn("days", days).select(
        "target", explode("days").alias("fetch_date")
    )
    status = (
        when(col("n_pages") == 0, "no_pages")
        .when(col("n_listings") == 0, "no_listings")
        .when(col("n_priced") == 0, "no_prices")
        .otherwise("ok")
    )
    report = expected.join(actual, ["target", "fetch_date"], "left").fillna(
        0, list(counts)
    )
    return report.withColumn("status", status)


def frequent_links(listings: DataFrame, share: float = 0.02) -> DataFrame:
    """Find links making up at least ``share`` of a target's results, and none below ``share / 2``.

    Uses one fixed-size frequent-items sketch per target to avoid shuffling all links. The sketch
    is sized to keep the frequency error below ``share / 10``.
    """
    top_k = lit(math.ceil(2 / share))
    max_tracked = lit(math.ceil(40 / share))
    sketches = (
        listings.where(col("link") != "")
        .groupBy("target")
        .agg(
            F.count("*").alias("n_target"),
            call_function("approx_top_k", col("link"), top_k, max_tracked).alias(
                "leaders"
            ),
        )
    )
    top_links = sketches.select(
        "target", "n_target", inline("leaders").alias("link", "n_estimate")
    )
    frequent = top_links.where(col("n_estimate") >= col("n_target") * (0.75 * share))
    return frequent.select("target", "link", "n_target", "n_estimate")
