"""A transaction log for atomic commits across multiple Parquet tables.

Data is always written to new directories and becomes visible once a numbered manifest under
``_commits`` lists it. Readers see all of a change or none of it, and a failed job leaves the last
version intact. Nothing is overwritten or deleted. A ledger supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from pricetrail.plans.constants import create_small_df
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.session import using_settings
from pricetrail.sources.files import Location
from pricetrail.sources.tables import Table

# A table is compacted once it has more than this many parts.
MAX_PARTS = 32

# Spark's default timestamp encoding has no min/max statistics, which time filters rely on.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class ConcurrentWriteError(RuntimeError):
    """Another job has committed since this one opened the ledger."""


@dataclass(frozen=True)
class TablePart:
    """A data directory. ``path`` is relative to the ledger root, or a full URI for external data.

    Includes the row count and the min/max timestamps in microseconds, when known.
    """

    table: str
    path: str
    n_rows: int | None = None
    first_time: int | None = None
    last_time: int | None = None

    def split(self, column: str, value: object, n_rows: int | None = None) -> TablePart:
        """Return the part for the ``column=value`` partition subdirectory."""
        path = f"{self.path}/{column}={value}"
        return TablePart(self.table, path, n_rows, self.first_time, self.last_time)


class Ledger:
    """A snapshot of the tables in a directory, at the latest version unless one is specified.

    ``notes`` holds small metadata values that are committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        self.version = self._newest_version() if version is None else version
        self.notes: dict[str, Any] = {}
        self._parts: list[TablePart] = []
        if self.version:
            manifest = json.loads(self._commit_file(self.version).read_text())
            self.notes = manifest["notes"]
            self._parts = [TablePart(**part) for part in manifest["parts"]]

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        latest, step = 0, 1
        while step:
            if self._commit_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def stream_of_commits(self) -> DataFrame:
        """Return a streaming DataFrame with one row per committed version."""
        return self.spark.readStream.text(f"{self.root}/_commits/*.json")

    def parts(self, table: str) -> list[TablePart]:
        return [part for part in self._parts if part.table == table]

    def locate(self, part: TablePart) -> str:
        return part.path if ":" in part.path else f"{self.root}/{part.path}"

    def read(self, table: Table, since: int | None = None) -> DataFrame:
        """Read a table, optionally only the rows at or after ``since`` (epoch microseconds)."""
        parts = self.parts(table.name)
        if table.key and len(parts) > 1:
            upserts_df = self.read_parts(table, parts[1:])
            unchanged_df = self.read_parts(table, parts[:1]).join(
                upserts_df, list(table.key), "anti"
            )
            merged_df = unchanged_df.unionByName(
                get_latest_per_key(upserts_df, table.key, [table.newest])
            )
            return merged_df.select(upserts_df.columns)
        if since is None:
            return self.read_parts(table, parts)
        recent_parts = [
            part for part in parts if part.last_time is None or part.last_time >= since
        ]
        since_ts = timestamp_micros(lit(since))
        return self.read_parts(table, recent_parts).where(col(table.time) >= since_ts)

    def read_parts(self, table: Table, parts: Collection[TablePart]) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        if not parts:
            return create_small_df(self.spark, [], table.columns)
        return self.spark.read.schema(table.columns).parquet(*map(self.locate, parts))

    def new_part(self, table: str) -> TablePart:
        """Return a new part with a unique output path."""
        return TablePart(table, f"{table}/{self.version + 1:010d}-{uuid.uuid4().hex}")

    def write(
        self,
        table: Table,
        df: DataFrame,
        split_by: str | None = None,
        stats: Sequence[int | None] | None = None,
    ) -> TablePart:
        """Stage ``df`` as an uncommitted part, optionally partitioned by ``split_by``.

        Unless ``stats`` is given, the part is read back to compute its row count and time range.
        """
        part = self.new_part(table.name)
        partition_cols = [split_by] if split_by else []
        with using_settings(df.sparkSession, _PARQUET_SETTINGS):
            writer = df.select(*table.schema.names, *partition_cols).write.partitionBy(
                *partition_cols
            )
            writer.parquet(self.locate(part))
        time_bounds = [
            unix_micros(agg_fn(table.time)) for agg_fn in (F.min, F.max) if table.time
        ]
        stats = (
            stats
            or self.read_parts(table, [part]).agg(count("*"), *time_bounds).first()
        )
        return TablePart(part.table, part.path, *stats)

    def commit(
        self,
        add: Sequence[TablePart] = (),
        replace: Sequence[TablePart] = (),
        truncate: Sequence[Table] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit one new version: ``add`` parts append to their tables, ``replace`` parts overwrite.

        Tables in ``truncate`` are emptied first. No version is created if nothing would change.
        """
        replaced_tables = {part.table for part in replace} | {
            table.name for table in truncate
        }
        parts = [part for part in self._parts if part.table not in replaced_tables]
        parts += [*replace, *(part for part in add if part.n_rows != 0)]
        notes = {**self.notes, **(notes or {})}
        if parts == self._parts and notes == self.notes:
            return
        manifest = json.dumps(
            {"parts": [asdict(part) for part in parts], "notes": notes}
        )
        try:
            self._commit_file(self.version + 1).create(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} is past version {self.version}"
            ) from error
        self.version, self._parts, self.notes = self.version + 1, parts, notes

    def add(
        self, table: Table, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``df``, or upsert it if the table has a key, and commit."""
        self.commit(add=[self.write(table, df)], notes=notes)
        self.tidy(table)

    def tidy(self, *tables: Table) -> None:
        """Compact tables with more than ``MAX_PARTS`` parts to keep reads and commits cheap.

        A keyed table is compacted into one part. Otherwise, the smallest run of adjacent parts is
        merged, so large parts are rarely rewritten and each part still covers a short time range.
        """
        for table in tables:
            parts = self.parts(table.name)
            if len(parts) <= MAX_PARTS:
                continue
            if table.key:
                self.commit(replace=[self.write(table, self.read(table))])
                continue
            sizes = [part.n_rows or math.inf for part in parts]
            width = max(2, MAX_PARTS // 4)
            start = min(
                range(len(parts) - width + 1), key=lambda i: sum(sizes[i : i + width])
            )
            merge_range = slice(start, start + width)
            parts[merge_range] = [
                self.write(table, self.read_parts(table, parts[merge_range]))
            ]
            self.commit(replace=parts)
