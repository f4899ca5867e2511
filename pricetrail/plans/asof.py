"""As-of aggregation: an inequality join and aggregate in one sorted pass, with no pairwise join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetrail.plans.scratch import materialize
from pricetrail.plans.timeline import RunningAggregate, Timeline


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    on: str,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same keys where ``fact[on] <= probe[on]``.

    Aggregates must read columns that exist only in ``facts``, and are null if no fact qualifies.
    """

    def tag_rows(df: DataFrame, is_probe: int) -> DataFrame:
        # The hash is a tiebreaker, so many rows with the same value can be split across slices.
        return df.withColumns({"_is_probe": lit(is_probe), "_tie": F.hash(*df.columns)})

    combined = tag_rows(facts, 0).unionByName(
        tag_rows(probes, 1), allowMissingColumns=True
    )
    combined = materialize(combined)
    aggregated = Timeline(combined, keys, [on, "_is_probe", "_tie"]).scan(
        combined, **aggregates
    )
    return aggregated.where(col("_is_probe") == 1).select(*probes.columns, *aggregates)
