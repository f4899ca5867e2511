"""Build the reply data for the chat's five question types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    inline_outer,
    struct,
    when,
)

from pricetrail.operators.dialogs import signals
from pricetrail.operators.facets import FacetMatcher
from pricetrail.operators.requests import (
    OFFER_COLUMNS,
    answer,
    get_top_offers_per_facet,
)
from pricetrail.operators.search import OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
from pricetrail.plans.constants import nested_literal, create_small_df
from pricetrail.plans.ranking import top
from pricetrail.plans.scratch import materialize

OK = "ok"
EMPTY = "empty"
BAD_BUDGET = "bad_budget"
NO_MODEL = "no_model"

QUESTION_COLUMNS = (
    "event_id bigint, user_id bigint, ts timestamp, handler string, "
    "max_price bigint, brand string, vram string"
)
# Schema shared by all reply types; each type populates only the columns it needs.
_LINE_COLUMNS = (
    "status string, rank int, product_id bigint, product_name string, link string, price bigint, "
    "old_price bigint, discount bigint, total_products bigint, avg_price bigint"
)
_DEAL_COLUMNS = "predicted_price double, benefit double"
PAST_REPLY_COLUMNS = f"event_id bigint, user_id bigint, handler string, {_LINE_COLUMNS}"
REPLY_COLUMNS = f"{PAST_REPLY_COLUMNS}, {_DEAL_COLUMNS}, ts timestamp"

SEARCH_HANDLERS = ("search", "vram")

ReplyLine = Mapping[str, Any]


def search_status() -> Column:
    return when(col("max_price").isNull(), BAD_BUDGET).otherwise(
        when(col("rank") > 0, OK).otherwise(EMPTY)
    )


def answer_search_commands(interactions: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the offers for each ``/search`` command, or a single rank-0 row if there are none."""
    commands = (
        signals(interactions)
        .where(col("signal") == "search")
        .select("event_id", "user_id", col("amount").alias("max_price"))
        .distinct()
    )
    top_offers = top(
        offers.select("product_id", "price"), OFFER_SORT_ORDER, TOP_OFFERS_LIMIT
    )
    top_offers_array = top_offers.agg(collect_list(struct("*"))).scalar()
    within_budget = F.filter("shortlist", lambda offer: offer.price <= col("max_price"))
    replies = commands.withColumn("shortlist", top_offers_array).select(
        "*", inline_outer(within_budget)
    )
    return replies.fillna(0, ["rank"]).select(
        *commands.columns, search_status().alias("status"), *top_offers.columns
    )


def questions(routed_events: DataFrame) -> DataFrame:
    """Select the events that query the store, with the budget and facet for searches."""
    handler = col("handler")
    is_guided = handler == "vram"
    return routed_events.where(
        handler.isin(*SEARCH_HANDLERS, "discounts", "stats", "ai")
    ).select(
        "event_id",
        "user_id",
        "ts",
        "handler",
        when(is_guided, col("dialog.max_price"))
        .otherwise(col("amount"))
        .alias("max_price"),
        when(is_guided, col("dialog.brand")).otherwise("").alias("brand"),
        when(is_guided, col("choice")).otherwise("").alias("vram"),
    )


def notice(status: str, **fields: Any) -> list[ReplyLine]:
    """Build a single rank-0 reply row from a status and optional extra fields."""
    return [{"status": status, "rank": 0, **fields}]


def build_ranking_lines(ranked_df: DataFrame) -> list[ReplyLine]:
    """Collect a top-k report into reply lines, or an ``EMPTY`` notice if it has no rows."""
    return [{"status": OK, **row.asDict()} for row in ranked_df.collect()] or notice(
        EMPTY
    )


def summarize_replies(replies: DataFrame) -> DataFrame:
    """Reduce each reply row to its identifying columns, product and a single ``amount``."""
    amount = coalesce(
        F.round("benefit").cast("bigint"), "discount", "price", "avg_price"
    )
    summary_columns = ["event_id", "user_id", "handler", "status", "rank", "product_id"]
    return replies.select(*summary_columns, amount.alias("amount"))


class ReplyBuilder:
    """Build replies to successive batches of questions from one version of the store.

    ``static_replies`` maps handlers to replies that are the same for every user. Searches are
    served from a small cache of the top offers for each facet requested so far; the full set of
    offers is rescanned only when a new facet appears.
    """

    def __init__(
        self, offers: DataFrame, static_replies: Mapping[str, Sequence[ReplyLine]]
    ):
        self._offers = offers
        self._fixed = dict(static_replies)
        self._facets = create_small_df(
            offers.sparkSession, [], "brand string, vram string"
        )
        self._shortlisted = offers.select(*OFFER_COLUMNS).limit(0)

    def reply_to(self, questions_df: DataFrame) -> DataFrame:
        """Return the reply rows for each question."""
        header_columns = ["event_id", "user_id", "ts", "handler"]
        is_search = col("handler").isin(*SEARCH_HANDLERS)
        searches = questions_df.where(is_search).withColumn(
            "request_id", col("event_id")
        )
        self._extend_shortlists(searches)
        search_replies = answer(searches, self._shortlisted, keep_unanswered=True)
        search_replies = search_replies.select(
            *header_columns, search_status().alias("status"), "rank", *OFFER_COLUMNS
        )
        line_type = f"struct<{_LINE_COLUMNS}, {_DEAL_COLUMNS}>"
        lines_by_handler = nested_literal(
            self._fixed, f"map<string, array<{line_type}>>"
        )
        static_replies = questions_df.where(~is_search).select(
            *header_columns, inline(lines_by_handler[col("handler")])
        )
        return static_replies.unionByName(search_replies, allowMissingColumns=True)

    def _extend_shortlists(self, searches: DataFrame) -> None:
        new_facets = materialize(
            searches.select(self._facets.columns).distinct().subtract(self._facets)
        )
        if not new_facets.isEmpty():
            top_offers = get_top_offers_per_facet(
                FacetMatcher(new_facets), self._offers
            ).select(*OFFER_COLUMNS)
            self._shortlisted = materialize(
                self._shortlisted.unionByName(top_offers).distinct()
            )
            self._facets = materialize(self._facets.unionByName(new_facets))
