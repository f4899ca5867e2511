"""Demand metrics that compare search requests with the available offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_subtract,
    when,
    xxhash64,
)

from pricetrail.operators.facets import FacetMatcher, per_facet, profile, with_facet
from pricetrail.operators.search import OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
from pricetrail.plans.asof import aggregate_as_of
from pricetrail.plans.quantiles import compute_cumulative_counts, median
from pricetrail.plans.ranking import get_top_k_per_key
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import HotKeys, skew_join
from pricetrail.plans.timeline import running_sum


def unmet_demand(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return unmet request counts and the median budget shortfall per brand and VRAM."""
    matcher = FacetMatcher(requests)
    min_prices = (
        per_facet(matcher.match(offers))
        .groupBy("facet")
        .agg(F.min("price").alias("cheapest_price"))
    )
    group_keys = ["brand", "vram"]
    shortfall = try_subtract("cheapest_price", "max_price")
    is_unmet = coalesce(col("cheapest_price") > col("max_price"), lit(True))
    flagged_requests = materialize(
        matcher.attach(with_facet(requests), min_prices, ["request_id"], "left").select(
            *group_keys,
            "user_id",
            "cheapest_price",
            shortfall.alias("gap"),
            is_unmet.alias("is_unmet"),
        )
    )
    counts = flagged_requests.groupBy(*group_keys, "cheapest_price").agg(
        count("*").alias("n_requests"),
        count_if("is_unmet").alias("n_unmet"),
        count_distinct(when(col("is_unmet"), col("user_id"))).alias("n_unmet_users"),
    )
    medians = (
        compute_cumulative_counts(
            flagged_requests.where(col("gap") > 0), group_keys, "gap"
        )
        .groupBy(*group_keys)
        .agg(median("gap").alias("median_shortfall"))
    )
    return counts.join(medians, group_keys, "left")


def product_demand(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the matching requests, distinct users and impressions for each offer.

    Offers that match the same facets share a profile and differ only in price. Budgets are
    therefore aggregated once per profile, and each offer looks up the cumulative counts at its price.
    """
    matched = (
        FacetMatcher(requests).match(offers).select("product_id", "price", "facets")
    )
    matched = materialize(matched.withColumn("profile", profile()))
    profiles = per_facet(matched.select("profile", "facets").distinct())
    faceted_requests = with_facet(requests)

    request_counts = faceted_requests.groupBy("facet", "max_price").agg(
        count("*").alias("requests")
    )
    hot_facets = HotKeys.find(faceted_requests, ["facet"])
    profile_counts = (
        hot_facets.join(request_counts, profiles, ["max_price"])
        .unionByName(
            _signed_user_counts(faceted_requests, profiles, hot_facets),
            allowMissingColumns=True,
        )
        .groupBy("profile", _descending_sort_key("max_price"))
        .agg(F.sum("requests").alias("requests"), F.sum("users").alias("users"))
    )
    reach = aggregate_as_of(
        matched.select("product_id", "price", "profile", _descending_sort_key("price")),
        profile_counts,
        ["profile"],
        "level",
        n_requests=running_sum("requests"),
        n_users=running_sum("users"),
    )
    top_offers = get_top_k_per_key(
        per_facet(matched), ["facet"], OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
    )
    impressions = (
        hot_facets.join(request_counts, top_offers, ["max_price"])
        .where("price <= max_price")
        .groupBy("product_id")
        .agg(F.sum("requests").alias("n_shown"))
    )
    count_columns = ["n_requests", "n_users", "n_shown"]
    demand = reach.join(impressions, "product_id", "left").fillna(0, count_columns)
    return demand.select("product_id", "price", *count_columns)


def _descending_sort_key(column: str) -> Column:
    return bitwise_not(column).alias("level")


def _signed_user_counts(
    requests: DataFrame, profiles: DataFrame, hot_facets: HotKeys
) -> DataFrame:
    """Return ``users`` deltas that count each user once per profile, at their highest budget.

    Requests with no brand or VRAM filter match every profile, so they are aggregated across users
    before the fan-out join. A filtered request with a higher budget then moves its user's count up
    to that budget. Users with identical requests are moved as one group.
    """
    is_unfiltered = (col("brand") == "") & (col("vram") == "")
    budgets = requests.groupBy("user_id", "facet", is_unfiltered.alias("is_open")).agg(
        F.max("max_price").alias("max_price")
    )
    budgets = materialize(budgets)
    unfiltered_budgets = budgets.where("is_open")
    baseline = unfiltered_budgets.groupBy("facet", "max_price").agg(
        count("*").alias("users")
    )

    budget_floors = unfiltered_budgets.select(
        "user_id", col("max_price").alias("floor")
    )
    filtered_budgets = skew_join(
        budgets.where("NOT is_open"), budget_floors, ["user_id"], ["facet"], "left"
    )
    above_floor = filtered_budgets.where(
        col("floor").isNull() | (col("max_price") > col("floor"))
    )
    deltas = (
        hot_facets.join(
            _collapse_equivalent_users(materialize(above_floor)), profiles, ["user_id"]
        )
        .groupBy("profile", "user_id", "floor", "n_alike")
        .agg(F.max("max_price").alias("top"))
        .unpivot(["profile", "n_alike"], ["top", "floor"], "end", "max_price")
        .where(col("max_price").isNotNull())
        .withColumn(
            "users", when(col("end") == "top", 1).otherwise(-1) * col("n_alike")
        )
    )
    columns = ["profile", "max_price", "users"]
    profile_baseline = hot_facets.join(baseline, profiles, ["max_price"])
    return profile_baseline.select(columns).unionByName(deltas.select(columns))


def _collapse_equivalent_users(budgets: DataFrame) -> DataFrame:
    """Keep one user's rows per group of ``n_alike`` users with equal facets, budgets and floor."""
    request_hashes = [
        bit_xor(xxhash64(lit(seed), "facet", "max_price")) for seed in range(2)
    ]
    representatives = (
        budgets.groupBy("user_id", "floor")
        .agg(array(*request_hashes).alias("wishes"))
        .groupBy("floor", "wishes")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("n_alike"))
    )
    return skew_join(
        budgets, representatives.select("user_id", "n_alike"), ["user_id"], ["facet"]
    )
