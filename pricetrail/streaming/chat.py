"""Streaming jobs over chat events: completed dialogs, replies and sessions."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.clock import to_micros
from pricetrail.jobs.questions import score_store_offers
from pricetrail.models.registry import LatestModelLoader
from pricetrail.operators import dialogs, engagement, replies
from pricetrail.operators.deals import best_deals
from pricetrail.operators.discounts import get_top_discounts
from pricetrail.operators.offers import get_latest_offers, compute_market_stats
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.sources.ledger import Ledger, TablePart
from pricetrail.sources.store import Store
from pricetrail.sources.tables import INTERACTIONS, Table
from pricetrail.streaming.following import IncrementalPriceReader
from pricetrail.streaming.loading import start_listing_ingest
from pricetrail.streaming.results import ResultTable, with_change_sign
from pricetrail.streaming.revising import ReplayView
from pricetrail.streaming.running import Pace, get_checkpoint_path

log = logging.getLogger(__name__)

COMPLETED_REQUESTS = ReplayView(
    events=Table("signals", dialogs.SIGNAL_COLUMNS, time="ts"),
    results=ResultTable(
        "completed_requests",
        "request_id bigint, user_id bigint, completed_at timestamp, max_price bigint, "
        "brand string, vram string",
        time="completed_at",
    ),
    compute=lambda signals: dialogs.completed_requests(
        dialogs.with_dialog_state(signals)
    ),
    key="user_id",
    digest=dialogs.last_steps,
)


def start_completed_requests(
    spark: SparkSession, events_path: str, output_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Track each user's dialog state and emit a search request whenever a dialog completes."""
    signals = dialogs.signals(pace.read(spark, INTERACTIONS, events_path))
    return COMPLETED_REQUESTS.start(signals, output_path, pace)


def read_completed_requests(spark: SparkSession, output_path: str) -> DataFrame:
    return COMPLETED_REQUESTS.results.read(spark, output_path)


QUESTIONS = replace(
    COMPLETED_REQUESTS,
    results=ResultTable("questions", replies.QUESTION_COLUMNS, time="ts"),
    compute=lambda signals: replies.questions(dialogs.with_dialog_state(signals)),
)
REPLIES = ResultTable(
    "replies", f"{replies.REPLY_COLUMNS}, store_version int", time="ts"
)


class _ReplyService:
    """Answers questions from the store and the model, reloading only when either has changed."""

    def __init__(self, store_path: str, model_path: str, replies_path: str, pace: Pace):
        self._store_path = store_path
        self._replies_path = replies_path
        self._pace = pace
        self._model = LatestModelLoader(model_path)
        self._latest = IncrementalPriceReader()
        self._versions: tuple[int, int | None] | None = None
        self._answers: replies.ReplyBuilder | None = None

    def serve(self, batch: DataFrame, _: int) -> None:
        ledger = Ledger(batch.sparkSession, self._replies_path)
        QUESTIONS.apply(ledger, batch, self._write_replies)
        if ledger.parts(QUESTIONS.events.name):
            REPLIES.settle(ledger, self._pace.mark(QUESTIONS.clock(ledger)))

    def _write_replies(self, ledger: Ledger, changes: DataFrame) -> list[TablePart]:
        """Answer new questions and retract replies to questions invalidated by late events."""
        questions_part = ledger.write(QUESTIONS.results.provisional, changes)
        if not questions_part.n_rows:
            return []
        questions = ledger.read_parts(QUESTIONS.results.provisional, [questions_part])
        store = Store.open(ledger.spark, self._store_path)
        reply_changes = self._answers_from(store).reply_to(
            questions.where("change > 0")
        )
        reply_changes = with_change_sign(
            reply_changes.withColumn("store_version", lit(store.version)), 1
        )
        retractions = questions.where("change < 0").select("event_id", "change")
        if not retractions.isEmpty():
            active_replies = REPLIES.standing(ledger, questions_part.first_time)
            reply_changes = reply_changes.unionByName(
                active_replies.join(retractions, "event_id")
            )
        return [questions_part, *REPLIES.write(ledger, reply_changes)]

    def _answers_from(self, store: Store) -> replies.ReplyBuilder:
        model = self._model.get(store.spark)
        versions = (store.version, model and model.version)
        if versions == self._versions:
            return self._answers
        if model:
            deal_lines = replies.build_ranking_lines(
                best_deals(score_store_offers(store, model))
            )
        else:
            log.warning(
                "no model at %s: the deals question stays unanswered", self._model.path
            )
            deal_lines = replies.notice(replies.NO_MODEL)
        tables = store.tables()
        discounts = get_top_discounts(*tables).withColumnRenamed(
            "current_price", "price"
        )
        static_replies = {
            "stats": replies.notice(
                replies.OK, **compute_market_stats(*tables).first().asDict()
            ),
            "discounts": replies.build_ranking_lines(discounts),
            "ai": deal_lines,
        }
        offers = get_latest_offers(store.products(), self._latest.get(store))
        self._answers, self._versions = (
            replies.ReplyBuilder(offers, static_replies),
            versions,
        )
        return self._answers


def start_replies(
    spark: SparkSession,
    events_path: str,
    store_path: str,
    model_path: str,
    replies_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Reply once to every search, guided search and request for discounts, statistics or deals.

    If the model is missing, only deal replies are disabled, and they resume once one is saved.
    """
    signals = dialogs.signals(pace.read(spark, INTERACTIONS, events_path))
    service = _ReplyService(store_path, model_path, replies_path, pace)
    return pace.for_each_batch(
        signals, service.serve, get_checkpoint_path(replies_path, REPLIES.name)
    )


def start_live_market(
    spark: SparkSession,
    feed_path: str,
    events_path: str,
    store_path: str,
    model_path: str,
    replies_path: str,
    pace: Pace = Pace(),
    start_from: str | None = None,
) -> list[StreamingQuery]:
    """Ingest incoming listings while answering chat questions from the latest store version.

    Loads never block replies. Each reply batch reads a consistent snapshot and records its version.
    """
    return pace.start_all(
        lambda: start_listing_ingest(spark, feed_path, store_path, pace, start_from),
        lambda: start_replies(
            spark, events_path, store_path, model_path, replies_path, pace
        ),
    )


def read_replies(spark: SparkSession, replies_path: str) -> DataFrame:
    """Read the replies with all user-facing fields: titles, links, prices and counts."""
    return REPLIES.read(spark, replies_path)


SESSIONS = ReplayView(
    events=Table("activity", engagement.ACTIVITY_COLUMNS, time="ts"),
    results=ResultTable(
        "sessions",
        engagement.ACTIVITY_COLUMNS,
        "last_at",
        reach=to_micros(engagement.SESSION_GAP),
    ),
    compute=engagement.sessions,
    key="user_id",
    digest=lambda activity: get_latest_per_key(
        engagement.sessions(activity), ["user_id"], ["ts"]
    ),
)


def start_sessions(
    spark: SparkSession, events_path: str, output_path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Sessionize events. A session is re-emitted when it is extended or merged with another."""
    activity = engagement.activity(pace.read(spark, INTERACTIONS, events_path))
    return SESSIONS.start(activity, output_path, pace)


def read_sessions(spark: SparkSession, output_path: str) -> DataFrame:
    sessions = SESSIONS.results.read(spark, output_path)
    return sessions.drop("event_id").withColumnRenamed("ts", "started_at")
