"""Price prediction intervals per feature combination, to separate deals from normal variation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    posexplode,
    when,
)

from pricetrail.functions.titles import FEATURES
from pricetrail.models.training import NoTrainingDataError, with_holdout
from pricetrail.plans.quantiles import compute_cumulative_counts, value_at
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize_measured
from pricetrail.plans.skew import skew_join

# Peer group keys from least to most specific; the empty key is the whole market.
_PEER_GROUP_LEVELS = ((), ("series",), ("series", "is_ti", "vram_gb"), FEATURES)
MIN_PEERS = 19


def _explode_peer_groups() -> Column:
    group_keys = (concat_ws("/", *group_cols) for group_cols in _PEER_GROUP_LEVELS)
    return posexplode(array(*group_keys)).alias("closeness", "circle")


def fair_ranges(training: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Compute each product's price interval at the target ``coverage`` and classify its price.

    The bounds are order statistics of the most specific peer group with enough training rows.
    Given n prices, a fraction 2k / (n + 1) of new prices falls outside the k-th lowest and k-th
    highest, for any distribution. Holdout rows are excluded from the fit to validate the coverage.
    """
    split, metrics = materialize_measured(
        with_holdout(training), n_test=count_if("is_test")
    )
    n_rows = metrics["n_rows"]
    if 0 < n_rows == metrics["n_test"]:
        raise NoTrainingDataError("all priced products are held out")
    train_prices = split.where("NOT is_test").select("price", _explode_peer_groups())
    n_peers = col("n_all")
    tail_rank = greatest(F.round((n_peers + 1) * (1 - coverage) / 2), lit(1))
    ranges = (
        compute_cumulative_counts(train_prices, ["circle"], "price")
        .where((n_peers >= MIN_PEERS) | (col("circle") == ""))
        .groupBy("circle")
        .agg(
            value_at("price", tail_rank).cast("double").alias("low_price"),
            value_at("price", n_peers + 1 - tail_rank)
            .cast("double")
            .alias("high_price"),
        )
    )
    peer_groups = split.select(*FEATURES).distinct().select("*", _explode_peer_groups())
    candidate_ranges = skew_join(
        peer_groups, ranges, ["circle"], FEATURES, n_rows=n_rows
    )
    most_specific = get_latest_per_key(candidate_ranges, FEATURES, ["closeness"])
    verdict = (
        when(col("price") < col("low_price"), "below")
        .when(col("price") > col("high_price"), "above")
        .otherwise("within")
    )
    return skew_join(
        split, most_specific, FEATURES, ["product_id"], n_rows=n_rows
    ).select(
        "product_id",
        "price",
        "is_test",
        "low_price",
        "high_price",
        verdict.alias("verdict"),
    )
