"""Current price statistics by graphics card segment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, try_divide

from pricetrail.functions.prices import exact_sum
from pricetrail.functions.titles import FEATURES, with_title_features
from pricetrail.operators.deals import MAX_BENEFIT_SHARE, with_savings
from pricetrail.operators.search import OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
from pricetrail.plans.quantiles import compute_cumulative_counts, median
from pricetrail.plans.ranking import get_top_k_per_key
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import skew_join

# Placeholder values for the dimensions that a subtotal row rolls up.
_SUBTOTAL_PLACEHOLDERS = {"series": "ALL", "brand": "ALL", "vram_gb": -1}


def build_price_cube(offers: DataFrame) -> DataFrame:
    """Aggregate prices by series, brand and memory, with all subtotals and an exact median."""
    dimensions = list(_SUBTOTAL_PLACEHOLDERS)
    counts = with_title_features(offers).groupBy(*dimensions, "price").count()
    for dimension, placeholder in _SUBTOTAL_PLACEHOLDERS.items():
        counts = counts.withColumn(
            dimension, explode(array(dimension, lit(placeholder)))
        )
    n_offers = F.sum("n_equal")
    price_sum = F.sum(col("price").cast("double") * col("n_equal"))
    return (
        compute_cumulative_counts(counts, dimensions, "price", weight="count")
        .groupBy(*dimensions)
        .agg(
            n_offers.alias("n_offers"),
            F.min("price").alias("min_price"),
            median("price").alias("median_price"),
            (price_sum / n_offers).alias("mean_price"),
            F.max("price").alias("max_price"),
        )
    )


def get_cheapest_per_segment(
    offers: DataFrame, limit: int = TOP_OFFERS_LIMIT
) -> DataFrame:
    """Return the cheapest offers per chip and memory size, with the segment's offer count."""
    segment_keys = ["series", "is_ti", "vram_gb"]
    with_features = materialize(
        with_title_features(offers).select("product_id", "price", *FEATURES)
    )
    segment_stats = with_features.groupBy(*segment_keys).agg(
        count("*").alias("n_offers"), F.min("price").alias("cheapest")
    )
    return (
        get_top_k_per_key(with_features, segment_keys, OFFER_SORT_ORDER, limit)
        .join(segment_stats, segment_keys)
        .withColumn("above_cheapest", col("price") - col("cheapest"))
        .select(
            *segment_keys,
            "rank",
            "product_id",
            "brand",
            "price",
            "above_cheapest",
            "n_offers",
        )
    )


def find_peer_deals(
    snapshot: DataFrame, max_share: float = MAX_BENEFIT_SHARE
) -> DataFrame:
    """Find fresh offers priced below the mean of all other offers with the same features.

    Savings of ``max_share`` of that mean or more are excluded as implausible.
    """
    with_features = with_title_features(snapshot).select(
        "product_id", "price", "is_fresh", *FEATURES
    )
    with_features = materialize(with_features)
    group_totals = with_features.groupBy(*FEATURES).agg(
        (count("*") - 1).alias("n_peers"), exact_sum().alias("total")
    )
    fresh_offers = skew_join(
        with_features.where("is_fresh"), group_totals, FEATURES, ["product_id"]
    )
    # Integer arithmetic avoids rounding errors for offers that lie exactly on a threshold.
    peer_price_sum = col("total") - col("price")
    scaled_saving = peer_price_sum - col("price").cast("decimal(20,0)") * col("n_peers")
    max_ratio = Fraction(str(max_share))
    is_deal = (scaled_saving > 0) & (
        scaled_saving * max_ratio.denominator < peer_price_sum * max_ratio.numerator
    )
    deals = fresh_offers.where(is_deal).select(
        "product_id",
        "price",
        "n_peers",
        try_divide(peer_price_sum.cast("double"), "n_peers").alias("fair_price"),
    )
    return with_savings(deals, "fair_price")
