"""Batch jobs over a stored chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators.dialogs import route
from pricetrail.operators.past_replies import build_replies_as_of
from pricetrail.operators.replies import PAST_REPLY_COLUMNS, questions
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import Store
from pricetrail.sources.tables import INTERACTIONS, Table

PAST_REPLIES = Table("past_replies", PAST_REPLY_COLUMNS)


def replay_replies(
    spark: SparkSession, log_path: str, store_path: str, replies_path: str
) -> DataFrame:
    """Publish point-in-time replies to the logged search, discount and statistics requests.

    Replies include titles, links and prices, so they can be displayed without the store.
    A rerun overwrites them.
    """
    questions_df = questions(route(INTERACTIONS.read(spark, log_path)))
    replies_df = build_replies_as_of(
        questions_df, *Store.open(spark, store_path).tables()
    )
    ledger = Ledger(spark, replies_path)
    ledger.commit(replace=[ledger.write(PAST_REPLIES, replies_df)])
    return ledger.read(PAST_REPLIES)
