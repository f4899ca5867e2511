"""Helpers for running streaming queries. Checkpoints are stored with the output to stay in sync."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.clock import to_micros
from pricetrail.session import using_settings
from pricetrail.sources.tables import Table

# Keep state on disk in RocksDB rather than on the executor heap, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and lateness settings for a streaming query.

    With an ``interval`` such as "1 minute", the query polls continuously. Without one, it processes
    the available files and stops; a restart resumes from the checkpoint.

    The watermark lags the maximum event time by ``lateness_hours``. Results behind it are final,
    and rows that arrive behind it produce corrections.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    lateness_hours: float = 96

    def mark(self, max_event_time: int) -> int:
        """Return the watermark in microseconds for the given maximum event time."""
        return max_event_time - to_micros(timedelta(hours=self.lateness_hours))

    def read(self, spark: SparkSession, table: Table, path: str) -> DataFrame:
        return table.stream(spark, path, self.files_per_batch)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_path: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. After a failure, ``process_batch`` may receive the last batch again."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with using_settings(stream.sparkSession, _STATE_SETTINGS):
            return writer.option("checkpointLocation", checkpoint_path).start()

    def start_all(
        self, *start_fns: Callable[[], StreamingQuery]
    ) -> list[StreamingQuery]:
        """Start related queries: concurrently if ``interval`` is set, otherwise sequentially."""
        queries = []
        for start_fn in start_fns:
            if queries and not self.interval:
                queries[-1].awaitTermination()
            queries.append(start_fn())
        return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one of them fails."""
    running = list(queries)
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def get_checkpoint_path(output_path: str, name: str) -> str:
    return f"{output_path}/_checkpoints/{name}"
