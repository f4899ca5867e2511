"""Least-squares regression models of prices.

Spark aggregates the rows into sufficient statistics whose size is bounded by the title rules or
the number of weeks. Only the resulting small linear system is solved on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    log,
    log2,
    struct,
    unix_date,
)

from pricetrail.functions.clock import utc_week
from pricetrail.functions.prices import is_plausible
from pricetrail.models.training import CATEGORICAL_FEATURES
from pricetrail.operators.offers import OBSERVATION_ORDER
from pricetrail.plans.constants import create_small_df
from pricetrail.plans.ranking import get_latest_per_key


def price_premiums(training: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate the price multiplier for each brand, series, the Ti flag and a doubling of VRAM.

    Fits a ridge regression on log prices. The L2 ``penalty`` is not applied to the intercept.
    """
    log_vram = log2("vram_gb")
    log_price = log("price")
    groups = (
        training.where(is_plausible() & (col("vram_gb") > 0))
        .groupBy(*CATEGORICAL_FEATURES, "is_ti")
        .agg(
            count("*").alias("n"),
            count_if(log_vram != 0).alias("n_with_memory"),
            F.sum(log_vram).alias("m"),
            F.sum(log_vram * log_vram).alias("mm"),
            F.sum(log_price).alias("y"),
            F.sum(log_vram * log_price).alias("my"),
        )
        .collect()
    )
    indicators = sorted(
        {f"{name}={row[name]}" for row in groups for name in CATEGORICAL_FEATURES}
    )
    terms = ["intercept", "is_ti", "log2_vram", *indicators]
    vram_mask = np.isin(terms, "log2_vram").astype(int)
    gram = np.diag([0.0] + [penalty] * (len(terms) - 1))
    moments = np.zeros(len(terms))
    counts = np.zeros(len(terms), dtype=int)
    for row in groups:
        active_terms = [
            "intercept",
            *(f"{name}={row[name]}" for name in CATEGORICAL_FEATURES),
        ]
        active_mask = np.isin(terms, active_terms + ["is_ti"] * row.is_ti).astype(int)
        design = np.stack([active_mask, vram_mask], axis=1)
        gram += design @ np.array([[row.n, row.m], [row.m, row.mm]]) @ design.T
        moments += design @ np.array([row.y, row.my])
        counts += design @ np.array([row.n, row.n_with_memory])
    rows = zip(terms, np.exp(np.linalg.solve(gram, moments)), counts) if groups else []
    return create_small_df(
        training.sparkSession, rows, "term string, factor double, n_products bigint"
    )


def fixed_effects_index(history: DataFrame) -> DataFrame:
    """Compute a weekly price index (base 100) from product and week fixed effects on log prices.

    Demeaning by product eliminates the product effects exactly, leaving one equation per week.
    The index is null for weeks not connected to the first through a chain of shared products.
    """
    with_week = history.where(is_plausible()).withColumn(
        "week", unix_date(utc_week("parsed_at"))
    )
    weekly_prices = get_latest_per_key(
        with_week, ["product_id", "week"], OBSERVATION_ORDER
    )
    per_product = weekly_prices.groupBy("product_id").agg(
        collect_list(struct("week", log("price").alias("log_price"))).alias("cells")
    )
    entries = (
        _normal_equations(per_product.select("cells"))
        .groupBy("week", "other")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("overlap", "n_products", "deviation")
            )
        )
        .collect()
    )
    weeks = sorted({entry.week for entry in entries})
    week_to_idx = {week: index for index, week in enumerate(weeks)}
    overlap = np.zeros((len(weeks), len(weeks)))
    counts = np.zeros(len(weeks), dtype=int)
    deviations = np.zeros(len(weeks))
    for entry in entries:
        overlap[week_to_idx[entry.week], week_to_idx[entry.other]] = entry.overlap
        counts[week_to_idx[entry.week]] += entry.n_products
        deviations[week_to_idx[entry.week]] += entry.deviation

    effects = (
        _solve_week_effects(np.diag(counts) - overlap, deviations) if weeks else {}
    )
    levels = {index: 100 * math.exp(effect) for index, effect in effects.items()}
    rows = [
        (week, counts[index], levels.get(index)) for week, index in week_to_idx.items()
    ]
    report = create_small_df(
        history.sparkSession,
        rows,
        "week_start int, n_products bigint, price_index double",
    )
    return report.withColumn("week_start", date_from_unix_date("week_start"))


def _normal_equations(per_product: DataFrame) -> DataFrame:
    """Compute per-batch partial sums of the week-by-week matrix, with totals on the diagonal."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cells"].flatten()
            lengths = batch["cells"].value_lengths().to_numpy()
            product_idx = np.repeat(np.arange(len(lengths)), lengths)
            weeks, week_idx = np.unique(
                cells.field("week").to_numpy(), return_inverse=True
            )
            log_price = cells.field("log_price").to_numpy()
            deviation = (
                log_price - (np.bincount(product_idx, log_price) / lengths)[product_idx]
            )
            incidence = np.zeros((len(lengths), len(weeks)))
            incidence[product_idx, week_idx] = 1
            overlap = incidence.T @ (incidence / lengths[:, None])
            row, column = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "week": weeks[row],
                    "other": weeks[column],
                    "overlap": overlap[row, column],
                    "n_products": np.bincount(week_idx)[row] * (row == column),
                    "deviation": np.bincount(week_idx, deviation)[row]
                    * (row == column),
                }
            )

    return per_product.mapInArrow(
        aggregate_batches,
        "week int, other int, overlap double, n_products bigint, deviation double",
    )


def _solve_week_effects(matrix: np.ndarray, deviations: np.ndarray) -> dict[int, float]:
    """Solve for the effects of the weeks connected to week 0, whose effect is fixed at zero."""
    connected = np.arange(len(matrix)) == 0
    for _ in matrix:
        connected |= (matrix[connected] != 0).any(axis=0)
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.linalg.solve(matrix[np.ix_(free_idx, free_idx)], deviations[free_idx])
    return {0: 0.0, **dict(zip(free_idx.tolist(), effects))}
