"""Fair-price model: a random forest regressor trained on the four title features."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, when

from pricetrail.functions.titles import FEATURES
from pricetrail.models.tallied_trees import fit_tallied
from pricetrail.models.training import (
    SEED,
    NoTrainingDataError,
    encoding_stages,
    with_holdout,
)
from pricetrail.plans.scratch import materialize_measured
from pricetrail.plans.skew import skew_join

# MLlib passes every row through every tree at each depth, so it only suits small catalogs.
MAX_UNTALLIED_ROWS = 20_000
_MIN_ROWS_PER_TASK = 500
_MAX_ROWS_PER_TASK = 200_000
# Enough bins to separate every VRAM size in use.
_MAX_BINS = 128
_CONCURRENT_FITS = 8
# VRAM sizes are parsed from free text, so the number of feature combinations is unbounded.
MAX_BROADCAST_KINDS = 500_000

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. MLlib supports a maximum depth of 30."""

    n_trees: int = 100
    max_depth: int = 30
    seed: int = SEED

    def fit(self, training: DataFrame) -> PipelineModel:
        """Fit the feature encoding and the forest, using one bootstrap sample per tree.

        On very small datasets a bootstrap sample can be empty, and that tree predicts zero. The
        final pipeline stage therefore clamps predictions to the range of the training prices.
        """
        rows, metrics = materialize_measured(
            training.select("product_id", *FEATURES, "price"),
            low=F.min("price"),
            high=F.max("price"),
        )
        if not metrics["n_rows"]:
            raise NoTrainingDataError("no priced products to fit the price model on")
        encoding = Pipeline(stages=encoding_stages()).fit(rows)
        regressor = RandomForestRegressor(
            labelCol="price",
            predictionCol="mean_of_trees",
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=_MAX_BINS,
            seed=self.seed,
            featureSubsetStrategy="all",
        )
        fit_fn = (
            fit_tallied if metrics["n_rows"] > MAX_UNTALLIED_ROWS else _fit_with_mllib
        )
        forest_model = fit_fn(regressor, rows, encoding, _n_tasks(metrics["n_rows"]))
        clamp_expr = (
            f"least(greatest(mean_of_trees, {metrics['low']}), {metrics['high']})"
        )
        clamp = SQLTransformer(
            statement=f"SELECT *, {clamp_expr} AS predicted_price FROM __THIS__"
        )
        return PipelineModel([*encoding.stages, forest_model, clamp])


def _fit_with_mllib(
    trees: RandomForestRegressor, rows: DataFrame, encoding: Transformer, n_tasks: int
) -> RandomForestRegressionModel:
    # Bootstrap sampling depends on partitioning and row order, so pin both for reproducibility.
    rows = rows.repartition(n_tasks, "product_id").sortWithinPartitions("product_id")
    # Treat one-hot features as continuous: the splits are the same, with no minimum row count.
    return trees.fit(encoding.transform(rows).withMetadata("features", {}))


def _n_tasks(n_rows: int) -> int:
    """Return the task count. Each task sends stats for all trees, so task size scales up too."""
    return math.ceil(
        max(math.sqrt(n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )


def get_forest_stage(model: PipelineModel) -> RandomForestRegressionModel:
    """Return the random forest stage of a fitted price pipeline."""
    return model.stages[-2]


def score(rows: DataFrame, model: Transformer) -> DataFrame:
    """Add ``predicted_price`` to rows that have the title features. The input is scanned twice.

    Inference costs far more than a join, so each distinct feature combination is scored only once.
    """
    lookup = model.transform(rows.select(*FEATURES).distinct()).select(
        *FEATURES, "predicted_price"
    )
    lookup, metrics = materialize_measured(lookup)
    if metrics["n_rows"] <= MAX_BROADCAST_KINDS:
        scored = rows.join(broadcast(lookup), list(FEATURES))
    else:
        scored = skew_join(rows, lookup, FEATURES, rows.columns)
    return scored.select(*rows.columns, "predicted_price")


def mean_absolute_error(prediction: Column | str = "predicted_price") -> Column:
    """Return an aggregate expression for the MAE against ``price``, ignoring null predictions."""
    prediction = col(prediction) if isinstance(prediction, str) else prediction
    return avg(F.abs(prediction - col("price")))


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a thread pool, since a single fit underutilizes the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class TrainedModel:
    """The final model fitted on all rows, with the results of its holdout evaluation.

    ``trial`` is the training set with ``is_test`` and, for test rows, ``holdout_prediction``.
    ``holdout_mae`` is None if there were too few rows for a train/test split.
    """

    model: PipelineModel
    trial: DataFrame
    holdout_mae: float | None
    n_rows: int


def train(training: DataFrame, forest: Forest = Forest()) -> TrainedModel:
    """Evaluate on a holdout set and fit the final model on all products."""
    split, metrics = materialize_measured(
        with_holdout(training, seed=forest.seed), n_test=count_if("is_test")
    )
    n_rows = metrics["n_rows"]
    if metrics["n_test"] in (0, n_rows):
        unscored = split.withColumn("holdout_prediction", lit(None).cast("double"))
        return TrainedModel(forest.fit(split), unscored, None, n_rows)
    eval_model, final_model = run_concurrently(
        split.sparkSession, forest.fit, [split.where("NOT is_test"), split]
    )
    test_pred = when(col("is_test"), col("predicted_price"))
    eval_df = score(split, eval_model).select(
        *split.columns, test_pred.alias("holdout_prediction")
    )
    eval_df, metrics = materialize_measured(
        eval_df, mae=mean_absolute_error("holdout_prediction")
    )
    return TrainedModel(final_model, eval_df, metrics["mae"], n_rows)
