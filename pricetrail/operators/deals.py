"""Deal detection: offers below their fair price, excluding implausibly large discounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from pricetrail.plans.ranking import top
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import KeyFilter, skew_join

DEALS_SHOWN = 5
# A larger discount usually indicates a cable or a misparsed price rather than a cheap GPU.
MAX_BENEFIT_SHARE = 0.40


def with_savings(scored: DataFrame, fair_price: str = "predicted_price") -> DataFrame:
    """Add ``benefit`` (fair price minus price) and ``benefit_pct`` (its fraction of fair price)."""
    benefit = col(fair_price) - col("price")
    benefit_pct = try_divide(benefit, fair_price)
    return scored.withColumns({"benefit": benefit, "benefit_pct": benefit_pct})


def is_deal(max_share: float = MAX_BENEFIT_SHARE) -> Column:
    """Check whether the saving is strictly between zero and ``max_share`` of the fair price."""
    return coalesce((col("benefit") > 0) & (col("benefit_pct") < max_share), lit(False))


def best_deals(
    scored: DataFrame, limit: int = DEALS_SHOWN, tie_break: str = "product_id"
) -> DataFrame:
    """Return the top ``limit`` deals, ranked by absolute saving."""
    return top(scored.where(is_deal()), [-col("benefit"), tie_break], limit)


def with_deal_rank(scored: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``rank`` to the scored offers; it is null for offers that are not in ``deals``."""
    ranks = broadcast(deals.select("product_id", "rank"))
    return scored.join(ranks, "product_id", "left")


def deal_outcomes(
    scored: DataFrame, later_listings: DataFrame, max_share: float = MAX_BENEFIT_SHARE
) -> DataFrame:
    """Return each scored offer's ``verdict`` and when it first rose in price and first sold out.

    ``later_listings`` are the listings saved since scoring; a null price counts as sold out. The
    share columns give, per verdict, the fraction of re-observed offers that rose or sold out.
    """
    discount_verdict = when(is_deal(max_share), "deal").otherwise("capped")
    verdict = when(col("benefit") > 0, discount_verdict).otherwise("no_benefit")
    offer_cols = ["product_id", "price", "predicted_price", "benefit_pct"]
    offers = materialize(scored.select("link", *offer_cols, verdict.alias("verdict")))
    observations = later_listings.select(
        "link", col("price").alias("later_price"), "parsed_at", "obs_id"
    )
    price_stats = materialize(
        observations.transform(KeyFilter(offers, ["link"]))
        .groupBy("link", "later_price")
        .agg(count_distinct("obs_id").alias("n"), F.min("parsed_at").alias("first_at"))
    )
    later_price = col("later_price")
    first_at = col("first_at")
    link_outcomes = (
        skew_join(
            price_stats, offers.select("link", "price"), ["link"], ["later_price"]
        )
        .groupBy("link")
        .agg(
            F.sum("n").alias("n_later"),
            F.min(when(later_price > col("price"), first_at)).alias("rose_at"),
            F.min(when(later_price.isNull(), first_at)).alias("sold_out_at"),
        )
    )
    offer_outcomes = materialize(
        offers.join(link_outcomes, "link", "left").drop("link")
    )
    verdict_rates = offer_outcomes.groupBy("verdict").agg(
        try_divide(count("rose_at"), count("n_later")).alias("rose_share"),
        try_divide(count("sold_out_at"), count("n_later")).alias("sold_out_share"),
    )
    report = offer_outcomes.join(broadcast(verdict_rates), "verdict").fillna(
        0, ["n_later"]
    )
    return report.select(*offer_outcomes.columns, "rose_share", "sold_out_share")
