"""Incremental views that stay exact under arbitrarily late data, at a cost that scales with the batch.

Spark's built-in watermarks would drop late rows, and per-key state would send a hot key to a single
task. Instead, each micro-batch is appended to an event log, and regular batch operators determine
which results it changes. Sums and minimums are updated from the new rows alone. Order-dependent
results are recomputed, but only for the keys affected by the batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.clock import to_micros
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import KeyFilter
from pricetrail.sources.ledger import Ledger, TablePart
from pricetrail.sources.tables import Table
from pricetrail.streaming.results import (
    ResultTable,
    consolidate_changes,
    with_change_sign,
)
from pricetrail.streaming.running import Pace, get_checkpoint_path

# The compaction cutoff lags the median event time of incoming rows by one to two of these intervals.
COMPACT_AFTER = timedelta(days=4)

_COMPACTED_UNTIL_NOTE = "digest_until"
_NEVER_COMPACTED = -(2**62)

Transform = Callable[[DataFrame], DataFrame]
Publish = Callable[[Ledger, DataFrame], Sequence[TablePart]]


@dataclass(frozen=True)
class IncrementalView(ABC):
    """Incrementally maintains ``results`` as ``compute`` applied to all distinct ``events``."""

    events: Table
    results: ResultTable
    compute: Transform

    def start(self, stream: DataFrame, output_path: str, pace: Pace) -> StreamingQuery:
        def process_batch(batch: DataFrame, _: int) -> None:
            ledger = Ledger(batch.sparkSession, output_path)
            self.apply(ledger, batch, self.results.write)
            if ledger.parts(self.events.name):
                self.results.settle(ledger, pace.mark(self.clock(ledger)))

        events = stream.select(self.events.schema.names)
        return pace.for_each_batch(
            events, process_batch, get_checkpoint_path(output_path, self.results.name)
        )

    def clock(self, ledger: Ledger) -> int:
        """Return the maximum event time in the log."""
        return max(part.last_time for part in ledger.parts(self.events.name))

    def apply(self, ledger: Ledger, batch: DataFrame, publish: Publish) -> None:
        """Commit a batch with the parts ``publish`` writes for its changes. Retries are no-ops."""
        new_part = ledger.write(self.events, self._unseen(ledger, batch))
        if not new_part.n_rows:
            return
        new_events = ledger.read_parts(self.events, [new_part])
        is_first_batch = not ledger.parts(self.events.name)
        changes = (
            with_change_sign(self.compute(new_events), 1)
            if is_first_batch
            else self._changes(ledger, new_events, new_part)
        )
        ledger.commit(add=[new_part, *publish(ledger, changes)])
        ledger.tidy(self.events, self.results.provisional)
        if not is_first_batch:
            self._prepare_for_more(ledger, new_events)

    @property
    def _time(self) -> Column:
        return unix_micros(self.events.time)

    def _unseen(self, ledger: Ledger, batch: DataFrame) -> DataFrame:
        """Deduplicate against the log. Duplicates share a timestamp, so older events are skipped."""
        batch = batch.distinct()
        if not ledger.parts(self.events.name):
            return batch
        batch, metrics = materialize_measured(batch, first=F.min(self._time))
        if not metrics["n_rows"] or metrics["first"] > self.clock(ledger):
            return batch
        logged = ledger.read(self.events, metrics["first"])
        return batch.subtract(logged.transform(KeyFilter(batch, batch.columns)))

    @abstractmethod
    def _changes(
        self, ledger: Ledger, new_events: DataFrame, new_part: TablePart
    ) -> DataFrame:
        """Return the inserts and retractions caused by events that are not yet in the log."""

    def _prepare_for_more(self, ledger: Ledger, new_events: DataFrame) -> None:
        """Run maintenance after the new events have been committed."""


@dataclass(frozen=True)
class AggregateView(IncrementalView):
    """A view of mergeable aggregates. ``gain`` computes the delta from the new and logged events.

    ``merge`` combines the partial aggregates that have the same ``key``.
    """

    gain: Callable[[DataFrame, DataFrame], DataFrame]
    key: tuple[str, ...]
    merge: Callable[[], list[Column]]

    def _changes(
        self, ledger: Ledger, new_events: DataFrame, new_part: TablePart
    ) -> DataFrame:
        since = new_part.first_time - self.results.reach
        delta = materialize(self.gain(new_events, ledger.read(self.events, since)))
        published = ledger.read(self.results.provisional, since)
        old = consolidate_changes(published.transform(KeyFilter(delta, self.key))).drop(
            "change"
        )
        new = old.unionByName(delta).groupBy(*self.key).agg(*self.merge())
        return consolidate_changes(
            with_change_sign(new, 1).unionByName(with_change_sign(old, -1))
        )


@dataclass(frozen=True)
class ReplayView(IncrementalView):
    """A view whose results depend on the order of events within each ``key``.

    ``digest`` compacts past events into a small snapshot with the same effect on later results. A
    key is replayed from its snapshot, or from the start of the log if it receives a row older than
    the compaction cutoff. Set ``fall_due`` if results are also triggered by timeouts; ``compute``
    then receives a heartbeat row containing only the current event time.
    """

    key: str
    digest: Transform
    fall_due: bool = False

    @property
    def _digested(self) -> Table:
        return Table("digest", self.events.columns)

    def _changes(
        self, ledger: Ledger, new_events: DataFrame, new_part: TablePart
    ) -> DataFrame:
        reach = self.results.reach
        cutoff = ledger.notes.get(_COMPACTED_UNTIL_NOTE, _NEVER_COMPACTED)
        triggers = new_events.select(self.key, self._time.alias("at"))
        events = new_events
        if self.fall_due:
            previous_time = self.clock(ledger)
            now = max(self.clock(ledger), new_part.last_time)
            expired = ledger.read(self.events, previous_time - reach).where(
                self._time < now - reach
            )
            triggers = triggers.union(expired.select(self.key, self._time + reach))
            heartbeat = ledger.spark.range(now, now + 1).select(timestamp_micros("id"))
            events = new_events.unionByName(
                heartbeat.toDF(self.events.time), allowMissingColumns=True
            )
        min_recent_time = (
            triggers.where(col("at") >= cutoff).agg(F.min("at")).first()[0]
        )
        since = (cutoff if min_recent_time is None else min_recent_time) - reach

        affected_key_filter = KeyFilter(triggers, [self.key])
        snapshot = ledger.read(self._digested)
        late_key_filter = None
        if new_part.first_time < cutoff:
            late_key_filter = KeyFilter(
                new_events.where(self._time < cutoff), [self.key]
            )
            late_key_history = materialize(
                late_key_filter(ledger.read(self.events).where(self._time < cutoff))
            )
            # If the batch fails after this point, the retry rebuilds the same keys.
            rebuilt = self.digest(
                late_key_history.unionByName(new_events.where(self._time < cutoff))
            )
            snapshot = late_key_filter.dropped(snapshot)
            ledger.commit(
                replace=[ledger.write(self._digested, snapshot.unionByName(rebuilt))]
            )
            snapshot = snapshot.unionByName(late_key_history)
        past_events = affected_key_filter(
            ledger.read(self.events, cutoff).unionByName(snapshot)
        )
        recomputed = with_change_sign(
            self.compute(materialize(events.unionByName(past_events))), 1
        )

        earliest = min(since, new_part.first_time - reach)
        published = affected_key_filter(ledger.read(self.results.provisional, earliest))
        diff = recomputed.unionByName(published.withColumn("change", -col("change")))
        result_time = unix_micros(self.results.time)
        changes = diff.where(result_time >= since)
        if late_key_filter:
            changes = changes.union(
                late_key_filter(diff.where(result_time.between(earliest, since - 1)))
            )
        return consolidate_changes(changes)

    def _prepare_for_more(self, ledger: Ledger, new_events: DataFrame) -> None:
        """Compact old events. The cutoff uses the batch's median time, which is robust to outliers."""
        cutoff = ledger.notes.get(_COMPACTED_UNTIL_NOTE, _NEVER_COMPACTED)
        new_cutoff = new_events.agg(percentile_approx(self._time, 0.5)).first()[
            0
        ] - to_micros(COMPACT_AFTER)
        log_start = min(part.first_time for part in ledger.parts(self.events.name))
        if new_cutoff - max(log_start, cutoff) >= to_micros(COMPACT_AFTER):
            old_events = ledger.read(self.events, cutoff).where(self._time < new_cutoff)
            snapshot = self.digest(old_events.unionByName(ledger.read(self._digested)))
            ledger.commit(
                replace=[ledger.write(self._digested, snapshot)],
                notes={_COMPACTED_UNTIL_NOTE: new_cutoff},
            )
