"""Answer batches of search requests from the current offers.

A request has a ``request_id``, a ``max_price``, and the ``brand`` and ``vram`` substrings that a
title must contain. An offer matches a request if its title contains both substrings, and is
eligible if it is also within the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    inline_outer,
    struct,
    zeroifnull,
)

from pricetrail.functions.choices import brand_filter_text, memory_filter_text
from pricetrail.functions.text import parse_digits
from pricetrail.operators.facets import FacetMatcher, per_facet, with_facet
from pricetrail.operators.search import OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
from pricetrail.plans.asof import aggregate_as_of
from pricetrail.plans.ranking import get_top_k_per_key
from pricetrail.plans.timeline import running_max, running_sum, total

OFFER_COLUMNS = ("product_id", "product_name", "price", "link")


def normalize(raw_requests: DataFrame) -> DataFrame:
    """Convert choices to title filters and drop requests whose budget is not digits only."""
    requests = raw_requests.select(
        "request_id",
        "user_id",
        "requested_at",
        parse_digits("budget_text").alias("max_price"),
        brand_filter_text("brand_choice").alias("brand"),
        memory_filter_text("vram_choice").alias("vram"),
    )
    return requests.where(col("max_price").isNotNull())


def get_top_offers_per_facet(
    matcher: FacetMatcher, offers: DataFrame, limit: int = TOP_OFFERS_LIMIT
) -> DataFrame:
    """Return the cheapest matching offers for each ``facet``, with their rank."""
    matches = per_facet(matcher.match(offers.select(*OFFER_COLUMNS)))
    return get_top_k_per_key(matches, ["facet"], OFFER_SORT_ORDER, limit)


def answer(
    requests: DataFrame,
    offers: DataFrame,
    limit: int = TOP_OFFERS_LIMIT,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Return each request's cheapest eligible offers, one row per offer with its ``rank``.

    A budget only removes the most expensive offers, so every result is a prefix of its facet's
    top-k list and requests are never joined to the remaining offers. With ``keep_unanswered``, a
    request with no eligible offer yields a single rank-0 row.
    """
    matcher = FacetMatcher(requests)
    top_offers = (
        get_top_offers_per_facet(matcher, offers, limit)
        .groupBy("facet")
        .agg(collect_list(struct("rank", *OFFER_COLUMNS)).alias("shortlist"))
    )
    with_offers = matcher.attach(
        with_facet(requests), top_offers, ["request_id"], "left"
    )
    within_budget = F.filter("shortlist", lambda offer: offer.price <= col("max_price"))
    inline_fn = inline_outer if keep_unanswered else inline
    return with_offers.select(*requests.columns, inline_fn(within_budget)).fillna(
        0, ["rank"]
    )


def count_matches(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Count matching and eligible offers per request, and find the most expensive eligible one."""
    matches = per_facet(FacetMatcher(requests).match(offers))
    price_levels = matches.groupBy("facet", "price").agg(
        count("*").alias("n_offers"),
        struct("price", F.min("product_id").alias("product_id")).alias("offer"),
    )
    budgets = with_facet(requests).select(
        "request_id", "facet", col("max_price").alias("price")
    )
    match_counts = aggregate_as_of(
        budgets,
        price_levels,
        ["facet"],
        "price",
        n_matching=total("n_offers"),
        n_fitting=running_sum("n_offers"),
        best=running_max("offer"),
    )
    return match_counts.select(
        "request_id",
        zeroifnull("n_matching").alias("n_matching"),
        zeroifnull("n_fitting").alias("n_fitting"),
        col("best.product_id").alias("best_product_id"),
        col("best.price").alias("best_price"),
    )
