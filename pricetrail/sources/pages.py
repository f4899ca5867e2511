"""Extract listings from stored search result pages."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer, udf
from pyspark.sql.types import ArrayType, StructType

from pricetrail.plans.skew import repartition_if_small
from pricetrail.sources import cards
from pricetrail.sources.cards import CardParser

# Pickle the parser module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cards)

_CARD_SCHEMA = "card_no int, product_name string, link string, price_text string"


def with_cards(pages: DataFrame) -> DataFrame:
    """Replace the ``url`` and ``html`` columns with a parsed ``cards`` array, which may be empty.

    Arrow is disabled because it would send a worker 10,000 full pages per batch; a plain UDF
    receives 100.
    """
    parser = CardParser()

    @udf(returnType=ArrayType(StructType.fromDDL(_CARD_SCHEMA)), useArrow=False)
    def parse_cards(url: str, html: str | None) -> list[tuple]:
        return list(parser.read(url, html or ""))

    return (
        repartition_if_small(pages)
        .withColumn("cards", parse_cards("url", "html"))
        .drop("url", "html")
    )


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return one raw listing per named product card; ``card_no`` also counts unnamed cards."""
    # With a plain inline, Spark would add a filter that parses every page again in a second worker.
    listings = with_cards(pages).select(
        "page_id", "target", "fetched_at", inline_outer("cards")
    )
    return listings.where(col("card_no").isNotNull()).select(
        "page_id",
        "card_no",
        "target",
        "product_name",
        "link",
        "price_text",
        "fetched_at",
    )
