"""Batch search for the next tick at which a time series is at or below a threshold.

The series is rolled up into blocks of 256, 256^2, ... ticks, each storing its children's minimums.
Probes traverse this tree top-down with one equi-join per level. At each level, a probe follows its
own position and the first later child whose minimum is within its bound, so it reads only a few
blocks regardless of the distance to the match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import HotKeys, skew_join

_BLOCK_BITS = 8


def repartition_by_block(
    df: DataFrame, sample_df: DataFrame, salt_cols: Sequence[str], n_partitions: int
) -> DataFrame:
    """Add ``_block`` and repartition by it, salting the blocks that are hot in ``sample_df``.

    A series derived from the result that keeps ``_block`` can reuse this partitioning for the rollup.
    """
    block = shiftright("tick", _BLOCK_BITS)
    hot_keys = HotKeys.find(sample_df.withColumn("_block", block), ["_block"])
    salt = [pmod(xxhash64(*salt_cols), hot_keys.n_slices)] if hot_keys else []
    return df.withColumn("_block", block).repartition(n_partitions, "_block", *salt)


def find_next_at_or_below(
    probes: DataFrame, series: DataFrame, keys: Sequence[str], last_tick: int
) -> DataFrame:
    """Advance each probe's ``tick`` to the first later tick where ``value <= bound``.

    Ticks range from 0 to ``last_tick`` in both DataFrames. Probes must be distinct; those without a
    match are dropped.
    """
    levels = []
    if "_block" not in series.columns:
        series = series.withColumn("_block", shiftright("tick", _BLOCK_BITS))
    min_values = series.groupBy(*keys, "_block", "tick").agg(
        F.min("value").alias("value")
    )
    for _ in range(max(1, math.ceil(last_tick.bit_length() / _BLOCK_BITS))):
        blocks = min_values.groupBy(*keys, "_block").agg(
            collect_list(struct("tick", "value")).alias("_parts"),
            F.min("value").alias("value"),
        )
        blocks = materialize(blocks)
        levels.append(blocks.drop("value"))
        min_values = blocks.select(*keys, col("_block").alias("tick"), "value")
        min_values = min_values.withColumn("_block", shiftright("tick", _BLOCK_BITS))

    candidates = probes.withColumn("_block", lit(0).cast("bigint"))
    for level, blocks in reversed(list(enumerate(levels))):
        probe_block = shiftright("tick", level * _BLOCK_BITS)
        candidates = (
            skew_join(candidates, blocks, [*keys, "_block"], probes.columns)
            .select(*probes.columns, inline("_parts").alias("_part", "_low"))
            .where((col("_part") > probe_block) & (col("_low") <= col("bound")))
            .groupBy(probes.columns)
            .agg(F.min("_part").alias("_block"))
        )
        if level:
            candidates = materialize(
                candidates.unionByName(probes.withColumn("_block", probe_block))
            )
    return candidates.drop("tick").withColumnRenamed("_block", "tick")
