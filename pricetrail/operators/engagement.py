"""Chat engagement metrics: dialog funnel, sessionization and cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from pricetrail.functions.clock import add_duration, utc_day, utc_week
from pricetrail.operators.dialogs import IDLE, STEPS, command, user_timeline
from pricetrail.plans.quantiles import compute_cumulative_counts, median
from pricetrail.plans.scratch import materialize
from pricetrail.plans.timeline import lag_value, running_max

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

ACTIVITY_COLUMNS = (
    "user_id bigint, ts timestamp, event_id bigint, last_at timestamp, "
    "n_events bigint, n_callbacks bigint, n_questions bigint"
)
_ACTIVITY_COUNTS = ("n_events", "n_callbacks", "n_questions")

_FUNNEL_COUNTS = {
    "n_started": "find",
    "n_budget": "budget",
    "n_brand": "brand",
    "n_completed": "vram",
    "n_restarted": "restart",
    "n_bad_budgets": "bad_budget",
}


def compute_dialog_funnel(routed_events: DataFrame) -> DataFrame:
    """Compute funnel step counts and the median completion time per dialog start date."""
    handler = col("handler")
    opened_at = col("dialog.opened_at")
    is_find = handler == "find"
    # A "/find" starts a new dialog and also counts as a restart of any dialog that was still open.
    step_event = struct(
        when(is_find, col("ts")).otherwise(opened_at).alias("opened_at"), handler
    )
    restart_event = struct(
        opened_at.alias("opened_at"), lit("restart").alias("handler")
    )
    funnel_events = array(
        step_event, when(is_find & (col("dialog.state") != IDLE), restart_event)
    )
    duration_micros = when(
        handler == "vram", unix_micros("ts") - unix_micros(opened_at)
    )
    event_counts = materialize(
        routed_events.where(handler.isin(*STEPS, "bad_budget"))
        .select(duration_micros.alias("took"), inline(funnel_events))
        .where(handler.isNotNull())
        .groupBy(utc_day("opened_at").alias("start_date"), "handler", "took")
        .count()
    )
    daily_counts = event_counts.groupBy("start_date").agg(
        *(
            F.sum(when(handler == step, col("count")).otherwise(0)).alias(name)
            for name, step in _FUNNEL_COUNTS.items()
        )
    )
    medians = (
        compute_cumulative_counts(
            event_counts.where(handler == "vram"),
            ["start_date"],
            "took",
            weight="count",
        )
        .groupBy("start_date")
        .agg((median("took") / 1e6).alias("median_seconds"))
    )
    return daily_counts.join(medians, "start_date", "left")


def compute_weekly_retention(interactions: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by their first active week."""
    active_weeks = interactions.select(
        "user_id", utc_week("ts").alias("week")
    ).distinct()
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("n_users"))
        .withColumn(
            "cohort_size", F.max("n_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retained", col("n_users") / col("cohort_size"))
    )


def activity(interactions: DataFrame) -> DataFrame:
    """Convert each interaction to a single-event activity interval from ``ts`` to ``last_at``."""
    is_question = coalesce(command() != "start", lit(False))
    return interactions.select(
        "user_id",
        "ts",
        "event_id",
        col("ts").alias("last_at"),
        lit(1).cast("bigint").alias("n_events"),
        (col("kind") == "callback").cast("bigint").alias("n_callbacks"),
        is_question.cast("bigint").alias("n_questions"),
    )


def sessions(stretches: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's deduplicated activity intervals that are at most ``gap`` apart.

    The output has the same columns as the input, so a session can replace its events in a later merge.
    """
    timeline = user_timeline(stretches)
    lagged = timeline.scan(stretches, quiet_since=lag_value("last_at"))
    is_same_session = col("ts") <= add_duration("quiet_since", gap)
    session_start = when(is_same_session, None).otherwise(col("ts"))
    return (
        timeline.scan(lagged, started_at=running_max(session_start))
        .groupBy("user_id", col("started_at").alias("ts"))
        .agg(
            F.min("event_id").alias("event_id"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in _ACTIVITY_COUNTS),
        )
    )
