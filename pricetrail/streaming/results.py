"""Output tables for streaming results that late data may still invalidate.

A result starts as *provisional*: it is written to a changelog with ``change`` 1, and again with -1
if it is retracted. A *watermark* gives the event time up to which input is considered complete.
Once the watermark passes a result, it is appended to the append-only *final* table exactly once.
Rows that arrive behind the watermark are not dropped; their changes are written to *corrections*.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from pricetrail.functions.clock import to_micros
from pricetrail.sources.ledger import Ledger, TablePart
from pricetrail.sources.tables import Table

END_OF_INPUT = 2**62

_RESULTS_NOTE = "results"
_WATERMARK_NOTE = "settled_before"


def with_change_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("change", lit(sign).cast("bigint"))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum inserts and retractions for each distinct row, dropping rows that net to zero."""
    net_changes = changes.groupBy(changes.drop("change").columns).agg(
        F.sum("change").alias("change")
    )
    return net_changes.where(col("change") != 0)


@dataclass(frozen=True)
class ResultTable:
    """A streaming output whose rows depend only on events up to ``time`` + ``reach`` microseconds."""

    name: str
    columns: str
    time: str
    reach: int = 0

    @property
    def provisional(self) -> Table:
        return Table(
            f"provisional_{self.name}", f"{self.columns}, change bigint", time=self.time
        )

    @property
    def final(self) -> Table:
        return Table(self.name, self.columns, time=self.time)

    @property
    def corrections(self) -> Table:
        return Table(
            f"corrections_to_{self.name}", self.provisional.columns, time=self.time
        )

    def write(self, ledger: Ledger, changes: DataFrame) -> list[TablePart]:
        """Write changes to the changelog, and late ones to corrections too. Return the parts."""
        changelog_part = ledger.write(self.provisional, changes)
        watermark = ledger.notes.get(_WATERMARK_NOTE)
        if (
            watermark is None
            or not changelog_part.n_rows
            or changelog_part.first_time >= watermark
        ):
            return [changelog_part]
        changes = ledger.read_parts(self.provisional, [changelog_part])
        late_changes = changes.where(unix_micros(self.time) < watermark)
        return [changelog_part, ledger.write(self.corrections, late_changes)]

    def standing(self, ledger: Ledger, since: int | None = None) -> DataFrame:
        """Return the results in the changelog that have not been retracted."""
        changes = ledger.read(self.provisional, since)
        is_single_part = len(ledger.parts(self.provisional.name)) == 1
        return (changes if is_single_part else consolidate_changes(changes)).drop(
            "change"
        )

    def settle(self, ledger: Ledger, complete_before: int) -> None:
        """Advance the watermark and append the results it passes to the final table atomically."""
        watermark = ledger.notes.get(_WATERMARK_NOTE)
        new_watermark = complete_before - self.reach
        if watermark is None or new_watermark > watermark:
            finalized = self.standing(ledger, watermark).where(
                unix_micros(self.time) < new_watermark
            )
            ledger.add(
                self.final,
                finalized,
                {_WATERMARK_NOTE: new_watermark, _RESULTS_NOTE: asdict(self)},
            )
        ledger.tidy(self.provisional, self.corrections)

    def read(self, spark: SparkSession, output_path: str) -> DataFrame:
        """Read the final results with corrections applied, plus the later provisional results."""
        ledger = Ledger(spark, output_path)
        final = ledger.read(self.final)
        if ledger.parts(self.corrections.name):
            final = consolidate_changes(
                with_change_sign(final, 1).union(ledger.read(self.corrections))
            ).drop("change")
        return final.union(self.standing(ledger, ledger.notes.get(_WATERMARK_NOTE)))


def settle(
    spark: SparkSession, output_path: str, complete_before: datetime | None = None
) -> None:
    """Finalize a stopped stream's results by marking its input complete, fully or up to a time."""
    ledger = Ledger(spark, output_path)
    watermark = END_OF_INPUT
    if complete_before:
        watermark = to_micros(complete_before - datetime.fromtimestamp(0, UTC))
    if table_spec := ledger.notes.get(_RESULTS_NOTE):
        ResultTable(**table_spec).settle(ledger, watermark)
