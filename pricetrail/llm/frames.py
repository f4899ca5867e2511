"""DataFrame helpers shared by the corpus operators. None of them starts a Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import skew_join

BROADCAST_ROWS_SETTING = "spark.pricetrail.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    Python workers retain the memory of their largest batch. The setting is not restored, because
    results are evaluated lazily.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, "4m")
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return limit_arrow_batch_size(texts)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def explode_range(end: Column | int, start: Column | int = 0) -> Column:
    """Generate one row per integer in ``[start, end)``, or no rows if the range is empty."""
    start, end = lit(start), lit(end)
    return explode(when(start < end, sequence(start, end - 1)))


def get_broadcast_row_limit(df: DataFrame) -> int:
    """Return the maximum number of fixed-width rows that may be broadcast."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


class SideTable:
    """A materialized table of narrow, fixed-width rows whose row count sets the join strategy."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        self.rows, self.measured = materialize_measured(df, **aggregates)
        self.n_rows = self.measured["n_rows"]
        self._is_small = self.n_rows <= get_broadcast_row_limit(df)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast row limit."""
        return broadcast(self.rows) if self._is_small else self.rows

    def attach(
        self, df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join this table to ``df``, broadcasting it if small and salting hot keys otherwise."""
        if self._is_small:
            return df.join(self.for_join, join_key, how)
        return skew_join(df, self.rows, [join_key], [salt_by], how)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``. A null id excludes all rows with a null id."""
    excluded = SideTable(
        ids.select(col("doc_id").alias("listed_id")).distinct()
    ).for_join
    return docs.join(excluded, docs["doc_id"].eqNullSafe(excluded["listed_id"]), "anti")


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each value per group. ``group_by`` keys must not be null.

    Rows are range-partitioned on the full sort key, so a hot key is spread over many partitions. At
    most one group continues into each partition, and only its carried-over totals are broadcast.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    segment_keys = [*group_by, "_range"]
    preceding = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*segment_keys).orderBy(*order_by).rowsBetween(*preceding)
    )
    segment_window = (
        Window.partitionBy(*group_by).orderBy("_range").rowsBetween(*preceding)
    )
    offset_cols = {f"_carried_{name}": name for name in values}
    offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(
            *(
                F.sum(values[name]).alias(offset_col)
                for offset_col, name in offset_cols.items()
            )
        )
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(segment_window)
                for offset_col in offset_cols
            }
        )
        .dropna("all", subset=list(offset_cols))
    )
    totals = {
        name: coalesce(name, lit(0)) + coalesce(offset_col, lit(0))
        for offset_col, name in offset_cols.items()
    }
    return (
        partitioned.withColumns(
            {name: F.sum(v).over(row_window) for name, v in values.items()}
        )
        .join(broadcast(offsets), segment_keys, "left")
        .withColumns(totals)
        .drop("_range", *offset_cols)
    )
