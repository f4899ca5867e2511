"""Hot key detection and salted joins for skewed data.

A promoted product or a bot can account for a third of a table, which is too much for one task. Such
keys are detected from a small sample. The sample only affects how work is distributed, never the
results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pricetrail.plans.constants import nested_literal
from pricetrail.plans.scratch import materialize_measured

SLICE_ROWS_SETTING = "spark.pricetrail.sliceRows"
DEFAULT_SLICE_ROWS = 32_768

# Limits on how much data is collected and broadcast. A key cut off by MAX_HOT_KEYS holds less
# than 1/4096 of the rows. Once MAX_SLICES is reached, the slice size grows instead.
MAX_HOT_KEYS = 4_096
MAX_SLICES = 16_384
MAX_FILTER_KEYS = 4_000_000

_SAMPLES_PER_SLICE = 64
_MAX_TASKS = 100_000
_SEED = 17


def get_slice_rows(spark: SparkSession) -> int:
    """Return the slice size: the minimum row count of one key that justifies a separate task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / get_slice_rows(spark))


def estimate_num_tasks(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Estimate the task count needed to stay within ``rows_per_task`` and keep all cores busy."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, n_rows // get_slice_rows(spark) + 1
    )
    return min(max(min_tasks, math.ceil(n_rows / rows_per_task)), _MAX_TASKS)


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample about ``_SAMPLES_PER_SLICE`` rows per slice of ``df``."""
    return df.sample(get_sample_fraction(df.sparkSession), _SEED)


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of the hot keys, by key hash, and the slice size used to split them."""

    keys: tuple[str, ...]
    sizes: dict[int, int]
    rows_per_slice: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], n_rows: int | None = None
    ) -> HotKeys:
        """Find the keys with more than two slices of rows.

        ``n_rows`` is an upper bound on the row count, used to skip sampling for small inputs.
        """
        return cls.in_sample(sample_rows(df.select(*keys)), keys, n_rows)

    @classmethod
    def in_sample(
        cls, sample_df: DataFrame, keys: Sequence[str], n_rows: int | None
    ) -> HotKeys:
        """Like ``find``, but use an existing sample from ``sample_rows``."""
        slice_rows = get_slice_rows(sample_df.sparkSession)
        no_hot_keys = cls(tuple(keys), {}, slice_rows)
        if n_rows is not None and n_rows <= 2 * slice_rows:
            return no_hot_keys
        fraction = get_sample_fraction(sample_df.sparkSession)
        top_keys = (
            sample_df.groupBy(no_hot_keys.key_hash.alias("key_hash"))
            .count()
            .where(col("count") > 2 * slice_rows * fraction)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        sizes = {key_hash: round(count / fraction) for key_hash, count in top_keys}
        return cls(
            tuple(keys), sizes, max(slice_rows, sum(sizes.values()) // MAX_SLICES)
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def key_hash(self) -> Column:
        return xxhash64(*self.keys)

    @property
    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.sizes)
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return expr(f"xxhash64({columns}) IN ({hashes})")

    @property
    def n_slices(self) -> Column:
        """The number of slices for each row's key, or 1 if the key is not hot."""
        slice_counts = [
            math.ceil(size / self.rows_per_slice) for size in self.sizes.values()
        ]
        slices_by_hash = map_from_arrays(
            nested_literal(list(self.sizes), "array<bigint>"),
            nested_literal(slice_counts, "array<bigint>"),
        )
        return when(self.is_hot, slices_by_hash[self.key_hash]).otherwise(1)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to a ``lookup_df`` that has few rows per key, salting the hot keys.

        Only the hot keys' rows in ``lookup_df`` are replicated. ``salt_cols`` should vary within a
        key; hashing them keeps the salt deterministic across task retries. ``how`` must drop
        unmatched rows of ``lookup_df``, and the join key types must match on both sides.
        """
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        salted = df.withColumn("_salt", pmod(xxhash64(*salt_cols), self.n_slices))
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self.n_slices - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Detect the hot keys of ``df`` and run a salted join. Detection costs an extra scan of ``df``."""
    return HotKeys.find(df, keys, n_rows).join(df, lookup_df, salt_cols, how)


class KeyFilter:
    """A broadcast semi-join prefilter that drops rows whose key is not in ``wanted``.

    It reduces downstream work without a shuffle. False positives are possible: it compares key
    hashes, and is a no-op if there are too many to broadcast. Whether a row passes depends only on
    its key.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]):
        self._key_hash = xxhash64(*keys)
        hashes = wanted.select(self._key_hash.alias("_wanted")).distinct()
        hashes, metrics = materialize_measured(hashes)
        self._hashes = hashes if metrics["n_rows"] <= MAX_FILTER_KEYS else None

    def __call__(self, df: DataFrame) -> DataFrame:
        return df if self._hashes is None else self._join(df, "semi")

    def dropped(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that the filter rejects."""
        return df.limit(0) if self._hashes is None else self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self._hashes), self._key_hash == col("_wanted"), how)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions so that expensive per-row work uses all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
