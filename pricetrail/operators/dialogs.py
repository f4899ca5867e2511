"""Route chat events to handlers and extract completed guided searches.

A guided search consists of ``/find``, a budget, a brand button and a VRAM button, in that order.
Out-of-sequence events leave the state unchanged, a new ``/find`` restarts the dialog, and dialogs
never time out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    last,
    lit,
    min_by,
    regexp_extract,
    struct,
    substr,
    when,
)

from pricetrail.functions.choices import brand_filter_text, memory_filter_text
from pricetrail.functions.text import first_word, parse_digits
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize
from pricetrail.plans.timeline import Timeline

EVENT_ORDER = ("ts", "event_id")

# These commands work in every state. "discounts" counts as invalid input when a budget is expected.
ALWAYS_HANDLED = ("start", "ai", "stats", "search", "find")
COMMANDS = (*ALWAYS_HANDLED, "discounts")
# Handlers that advance a dialog. All but the first also name the state that expects that step.
STEPS = ("find", "budget", "brand", "vram")
IDLE = "idle"
# (current state, expected signal, next state)
_TRANSITIONS = (
    ("budget", "number", "brand"),
    ("brand", "brand", "vram"),
    ("vram", "vram", IDLE),
)

SIGNAL_COLUMNS = "event_id bigint, user_id bigint, ts timestamp, signal string, amount bigint, choice string"


def command() -> Column:
    """Extract the known command at the start of a message, without its leading slash."""
    first_token = first_word("payload")
    is_command = (col("kind") == "message") & first_token.isin(
        [f"/{name}" for name in COMMANDS]
    )
    return when(is_command, substr(first_token, lit(2)))


def signals(interactions: DataFrame) -> DataFrame:
    """Parse each interaction into a compact signal to avoid shuffling free text.

    ``signal`` is a command, "number", "text", "brand", "vram" or "other". ``amount`` is the parsed
    number or search budget, and ``choice`` is the title filter text for the selected button.
    """
    payload = col("payload")
    signal = col("signal")
    is_message = col("kind") == "message"
    is_callback = col("kind") == "callback"
    non_command_signal = (
        when(is_message & parse_digits(payload).isNotNull(), "number")
        .when(is_message, "text")
        .when(is_callback & payload.startswith("brand_"), "brand")
        .when(is_callback & payload.startswith("vram_"), "vram")
        .otherwise("other")
    )
    single_argument = regexp_extract(payload, r"(?U)\A\s*+\S++\s++(\S++)\s*+\z", 1)
    amount_text = when(signal == "number", payload).when(
        signal == "search", single_argument
    )
    choice = when(signal == "brand", brand_filter_text(payload)).when(
        signal == "vram", memory_filter_text(payload)
    )
    return interactions.withColumn(
        "signal", coalesce(command(), non_command_signal)
    ).select(
        "event_id",
        "user_id",
        "ts",
        "signal",
        parse_digits(amount_text).alias("amount"),
        choice.alias("choice"),
    )


def user_timeline(events: DataFrame) -> Timeline:
    """Build a timeline that orders each user's events."""
    return Timeline(events, ["user_id"], EVENT_ORDER)


def route(interactions: DataFrame, steps_only: bool = False) -> DataFrame:
    """Parse and deduplicate a raw interaction log, then apply ``with_dialog_state``.

    Deduplication and event ordering share a single shuffle. With ``steps_only``, events that cannot
    advance a dialog are filtered out before the shuffle.
    """
    timeline = user_timeline(interactions)
    events = signals(interactions)
    if steps_only:
        events = events.where(
            col("signal").isin("find", *(signal for _, signal, _ in _TRANSITIONS))
        )
    return with_dialog_state(
        timeline.sliced(events).repartition(*timeline.one_slice).distinct(), timeline
    )


def with_dialog_state(events: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Add the ``handler`` and the preceding ``dialog`` state to deduplicated signals.

    ``dialog`` holds the ``state`` and the ``opened_at``, ``max_price`` and ``brand`` collected so far.
    """
    timeline = timeline or user_timeline(events)
    if not timeline.hot:
        return _apply_state_machine(
            events.withColumn("entry", _empty_dialog(IDLE)), ["user_id"]
        )
    events = timeline.sliced(events)
    slice_keys = timeline.one_slice
    entry_states = materialize(
        _compute_slice_entry_states(events.where(timeline.hot.is_hot), slice_keys)
    )
    joined = events.join(broadcast(entry_states), slice_keys, "left")
    return _apply_state_machine(
        joined.withColumn("entry", coalesce("entry", _empty_dialog(IDLE))), slice_keys
    )


def _empty_dialog(state: str) -> Column:
    schema = (
        "struct<state: string, opened_at: timestamp, max_price: bigint, brand: string>"
    )
    return struct(lit(state), lit(None), lit(None), lit(None)).cast(schema)


def _apply_state_machine(events: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Run the dialog state machine over each partition, starting from the state in ``entry``."""
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    signal = col("signal")
    state = col("_state")
    n_finds = col("_n_finds")
    result = events.withColumn(
        "_n_finds", count_if(signal == "find").over(preceding_window)
    )
    initial_state = when(n_finds > 0, "budget").otherwise(col("entry.state"))
    result = result.withColumn("_state", initial_state)
    # One pass per transition: a row advances if an earlier event in its dialog had the expected signal.
    for from_state, expected_signal, to_state in _TRANSITIONS:
        is_trigger = (state == from_state) & (signal == expected_signal)
        has_transitioned = (
            F.max(when(is_trigger, n_finds)).over(preceding_window) == n_finds
        )
        result = result.withColumn(
            "_state", when(has_transitioned, to_state).otherwise(state)
        )

    handler = (
        when(signal.isin(*ALWAYS_HANDLED), signal)
        .when((state == "budget") & (signal == "number"), "budget")
        .when((state == "budget") & signal.isin("text", "discounts"), "bad_budget")
        .when((signal == "discounts") | (signal == state), signal)
        .otherwise("none")
    )

    def forward_fill(step: str, column: str, field: str) -> Column:
        value = when(col("handler") == step, col(column))
        return coalesce(
            last(value, True).over(preceding_window), f"entry.{field}"
        ).alias(field)

    dialog = struct(
        state.alias("state"),
        forward_fill("find", "ts", "opened_at"),
        forward_fill("budget", "amount", "max_price"),
        forward_fill("brand", "choice", "brand"),
    )
    result = result.withColumn("handler", handler).withColumn("dialog", dialog)
    return result.drop("_n_finds", "_state", "entry")


def _compute_slice_entry_states(events: DataFrame, slice_keys: list[str]) -> DataFrame:
    """Compute the dialog state at the start of each slice of a hot user's events.

    Each slice is evaluated once per possible entry state. Only its first event and the last event
    for each handler can matter to other slices. That leaves a few rows per slice, which is small
    enough to replay in one partition per user.
    """
    event = struct(*EVENT_ORDER, "signal", "amount", "choice")
    trials = events.withColumn("entry", explode(array(*map(_empty_dialog, STEPS[1:]))))
    boundary_events = (
        _apply_state_machine(
            trials.withColumn("trial", col("entry.state")), [*slice_keys, "trial"]
        )
        .groupBy(*slice_keys, "trial", "handler")
        .agg(array(F.min(event), F.max(event)).alias("ends"))
        .select(*slice_keys, inline("ends"))
        .distinct()
    )
    replayed = _apply_state_machine(
        boundary_events.withColumn("entry", _empty_dialog(IDLE)), ["user_id"]
    )
    return replayed.groupBy(*slice_keys).agg(
        min_by("dialog", struct(*EVENT_ORDER)).alias("entry")
    )


def last_steps(events: DataFrame) -> DataFrame:
    """Compact each user's signals to at most four that reproduce the same final dialog state."""
    steps = (
        with_dialog_state(events)
        .where(col("handler").isin(*STEPS))
        .select("handler", *events.columns)
    )
    return get_latest_per_key(steps, ["user_id", "handler"], EVENT_ORDER).select(
        events.columns
    )


def completed_requests(routed_events: DataFrame) -> DataFrame:
    """Return one search request per completed dialog, keyed by the ID of the completing event."""
    return routed_events.where(col("handler") == "vram").select(
        col("event_id").alias("request_id"),
        "user_id",
        col("ts").alias("completed_at"),
        "dialog.max_price",
        "dialog.brand",
        col("choice").alias("vram"),
    )
