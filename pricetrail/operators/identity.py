"""Entity resolution: match the same product across links so its price histories can be joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_extract,
    rtrim,
    sha1,
    sort_array,
    struct,
    unhex,
)

from pricetrail.functions.text import lower_or_empty, words
from pricetrail.operators.listings import saved
from pricetrail.operators.offers import OBSERVATION_ORDER
from pricetrail.operators.search import OFFER_SORT_ORDER
from pricetrail.plans.components import connected_components
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize
from pricetrail.plans.similarity import find_best_matches
from pricetrail.plans.skew import skew_join

MIN_TITLE_SIMILARITY = 0.8


def find_duplicate_groups(products: DataFrame) -> DataFrame:
    """Group products that are transitively connected by equal normalized links or titles.

    Links are stripped of their query, fragment and trailing slashes; titles are lowercased and have
    their whitespace collapsed. The ``group_id`` is the smallest ``product_id`` in the group.
    """
    normalized_link = rtrim(regexp_extract("link", r"\A[^?#]*", 0), lit("/"))
    normalized_title = array_join(words(lower_or_empty("product_name")), " ")
    match_keys = products.select(
        "product_id",
        posexplode(array(normalized_link, normalized_title)).alias("kind", "mark"),
    )
    match_keys = materialize(match_keys.where(col("mark") != ""))
    # Connect products that share a key to their smallest ID: n - 1 edges instead of all pairs.
    representatives = (
        match_keys.groupBy("kind", "mark")
        .agg(F.min("product_id").alias("a"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    members = skew_join(match_keys, representatives, ["kind", "mark"], ["product_id"])
    edges = members.select("a", col("product_id").alias("b")).where(
        col("a") != col("b")
    )
    groups = connected_components(edges).withColumnRenamed("node", "product_id")
    return products.join(groups, "product_id", "left").select(
        "product_id",
        coalesce("least", "product_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def find_cheaper_duplicates(groups: DataFrame, offers: DataFrame) -> DataFrame:
    """Return offers that have a cheaper duplicate, along with the cheapest offer in their group."""
    duplicate_offers = materialize(
        offers.join(groups.where(col("group_size") > 1), "product_id").select(
            "group_id", "product_id", "price", "link"
        )
    )
    offer = struct(*OFFER_SORT_ORDER, "link")
    cheapest_offers = duplicate_offers.groupBy("group_id").agg(
        F.min(offer).alias("best")
    )
    saving = col("price") - col("best.price")
    joined = skew_join(duplicate_offers, cheapest_offers, ["group_id"], ["product_id"])
    return joined.where(saving > 0).select(
        "product_id",
        "price",
        col("best.product_id").alias("cheaper_product_id"),
        col("best.link").alias("cheaper_link"),
        saving.alias("saving"),
    )


def _title_words() -> Column:
    return sort_array(array_distinct(words(lower_or_empty("product_name"))))


def match_new_links(
    listings: DataFrame, products: DataFrame, threshold: float = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Match each saved link not in the catalog to the product with the most similar title, if any."""
    observations = saved(listings).select("link", "product_name", *OBSERVATION_ORDER)
    new_links = (
        get_latest_per_key(observations, ["link"], OBSERVATION_ORDER)
        .join(products, "link", "anti")
        .select("link", "product_name", _title_words().alias("words"))
        .withColumn("probe", unhex(sha1(array_join("words", " "))))
    )
    new_links = materialize(new_links)
    products_by_words = products.groupBy(_title_words().alias("words"))
    catalog_titles = products_by_words.agg(F.min("product_id").alias("target"))
    matches = find_best_matches(
        new_links.select("probe", "words").distinct(), catalog_titles, threshold
    )
    joined = skew_join(new_links, matches, ["probe"], ["link"], "left")
    return joined.select(
        "link", "product_name", col("target").alias("product_id"), "similarity"
    )
