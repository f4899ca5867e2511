"""Top-k and latest-record selection, globally or per key, with rows pruned before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus any ``aggregates`` over all its rows."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_last"), *aggregates
    )
    return grouped.select(*keys, "_last.*", *grouped.columns[len(keys) + 1 :])


def get_top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with their ``rank``.

    Spark applies the rank filter to each input partition before the shuffle, so a hot key sends
    only ``limit`` rows per partition to its reducer.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def top(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, with a leading ``rank`` column."""
    entries = df.select(struct(*order_by).alias("place"), struct("*").alias("row"))
    top_k = entries.orderBy("place").limit(limit)
    collected = top_k.agg(
        sort_array(collect_list(struct("place", "row"))).alias("entries")
    )
    indexed = collected.select(posexplode("entries.row").alias("index", "row"))
    return indexed.select((col("index") + 1).alias("rank"), "row.*")
