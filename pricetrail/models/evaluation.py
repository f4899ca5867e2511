"""Evaluate the fair-price model: error analysis, feature importance, backtesting and drift."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pricetrail.functions.clock import WEEK, to_micros
from pricetrail.functions.prices import is_plausible
from pricetrail.functions.titles import FEATURES, with_title_features
from pricetrail.models.forest import (
    Forest,
    mean_absolute_error,
    score,
    run_concurrently,
    get_forest_stage,
)
from pricetrail.models.training import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    NoTrainingDataError,
    with_fold,
    with_holdout,
)
from pricetrail.operators.listings import saved
from pricetrail.operators.offers import OBSERVATION_ORDER, priced
from pricetrail.plans.constants import create_small_df
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize_measured

CANDIDATE_DEPTHS = (3, 6, 12)


def error_by_segment(training: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Report holdout MAE and bias by series and brand and overall, with a mean-price baseline."""
    is_test = col("is_test")
    split_df, metrics = materialize_measured(
        with_holdout(training, seed=forest.seed), mean=avg(when(~is_test, col("price")))
    )
    scored_df = score(split_df, forest.fit(split_df.where(~is_test)))
    prediction = when(is_test, col("predicted_price"))
    segment_cols = ["series", "brand"]
    errors_df = scored_df.groupingSets([segment_cols, []], *segment_cols).agg(
        count("*").alias("n_products"),
        avg("price").alias("mean_price"),
        count_if(is_test).alias("n_test"),
        mean_absolute_error(prediction).alias("mae"),
        avg(prediction - col("price")).alias("bias"),
        mean_absolute_error(when(is_test, metrics["mean"])).alias("baseline_mae"),
    )
    return errors_df.fillna("ALL", segment_cols)


def cross_validate_depth(
    training: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    n_folds: int = 3,
    forest: Forest = Forest(),
) -> tuple[DataFrame, PipelineModel]:
    """Return the MAE for each depth and fold, and the best depth's model refitted on all rows."""
    folds_df, metrics = materialize_measured(
        with_fold(training, n_folds, forest.seed), folds=collect_set("fold")
    )
    if len(metrics["folds"]) < n_folds:
        raise NoTrainingDataError(f"too few priced products for {n_folds} folds")

    def evaluate_trial(trial: tuple[int, int]) -> tuple[int, float]:
        depth, fold = trial
        model = replace(forest, max_depth=depth).fit(
            folds_df.where(col("fold") != fold)
        )
        scored_df = score(folds_df.where(col("fold") == fold), model)
        return scored_df.agg(count("*"), mean_absolute_error()).first()

    folds = range(1, n_folds + 1)
    trials = list(product(sorted(depths, reverse=True), folds))
    results = dict(
        zip(trials, run_concurrently(folds_df.sparkSession, evaluate_trial, trials))
    )
    mean_mae = {
        depth: fmean(results[depth, fold][1] for fold in folds) for depth in depths
    }
    best_depth = min(depths, key=lambda depth: (mean_mae[depth], depth))
    report = create_small_df(
        folds_df.sparkSession,
        [
            (
                depth,
                fold,
                metrics["n_rows"],
                *results[depth, fold],
                mean_mae[depth],
                depth == best_depth,
            )
            for depth, fold in sorted(trials)
        ],
        "max_depth int, fold int, n_rows bigint, n_test bigint, mae double, mean_mae double, "
        "is_best boolean",
    )
    return report, replace(forest, max_depth=best_depth).fit(folds_df)


def backtest(
    products: DataFrame, history: DataFrame, n_weeks: int = 3, forest: Forest = Forest()
) -> DataFrame:
    """Run a walk-forward backtest with cutoffs 1 to ``n_weeks`` weeks before the history ends.

    Each model is trained on the prices as of its cutoff and tested on the following week.
    """
    spark = history.sparkSession
    latest_ts = history.agg(F.max(unix_micros("parsed_at"))).first()[0] or 0
    weekly_df = (
        _weekly_closing_prices(history.where(is_plausible()), latest_ts, n_weeks)
        .join(
            with_title_features(products).select("product_id", *FEATURES), "product_id"
        )
        .select("product_id", inline("closes"), *FEATURES)
    )
    weekly_df, metrics = materialize_measured(weekly_df, weeks=collect_set("weeks_ago"))

    def evaluate_cutoff(weeks_back: int) -> tuple:
        train_df = weekly_df.where(col("weeks_ago") >= weeks_back)
        train_df, train_metrics = materialize_measured(
            get_latest_per_key(train_df, ["product_id"], OBSERVATION_ORDER),
            mean=avg("price"),
        )
        scored_df = score(
            weekly_df.where(col("weeks_ago") == weeks_back - 1), forest.fit(train_df)
        )
        errors = [
            mean_absolute_error(lit(train_metrics["mean"])),
            mean_absolute_error(),
        ]
        return (
            latest_ts - weeks_back * to_micros(WEEK),
            train_metrics["n_rows"],
            *scored_df.agg(count("*"), *errors).first(),
        )

    cutoff_weeks = [week + 1 for week in sorted(metrics["weeks"])[:-1]]
    report = create_small_df(
        spark,
        run_concurrently(spark, evaluate_cutoff, cutoff_weeks),
        "cutoff bigint, n_train bigint, n_test bigint, baseline_mae double, mae double",
    )
    return report.withColumn("cutoff", timestamp_micros("cutoff"))


def _weekly_closing_prices(
    prices: DataFrame, latest_ts: int, n_weeks: int
) -> DataFrame:
    """Return each product's ``closes``: its last price in each recent week and before those weeks.

    A single pass covers all cutoffs. Grouping only by product sorts on one numeric key, which is
    much faster than sorting by product and week, and shuffles one row per product per task.
    """
    weeks_ago = least(
        floor((latest_ts - unix_micros("parsed_at")) / to_micros(WEEK)), lit(n_weeks)
    )
    observation = struct(*OBSERVATION_ORDER, "weeks_ago", "price")
    closes = [
        F.max(when(col("weeks_ago") == week, observation))
        for week in range(n_weeks + 1)
    ]
    by_product = prices.withColumn("weeks_ago", weeks_ago).groupBy("product_id")
    return by_product.agg(array_compact(array(*closes)).alias("closes"))


def feature_importance(training: DataFrame, model: PipelineModel) -> DataFrame:
    """Rank features by their share of the squared error reduction across the forest's splits."""
    indexer = model.stages[0]
    forest_model = get_forest_stage(model)
    one_hot_features = [
        name
        for name, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray)
        for _ in labels
    ]
    importances = Counter()
    for name, importance in zip(
        [*one_hot_features, *NUMERIC_FEATURES],
        forest_model.featureImportances.toArray(),
        strict=True,
    ):
        importances[name] += float(importance)
    cardinalities = training.agg(
        *(count_distinct(name).alias(name) for name in FEATURES)
    ).first()
    ranked = sorted(FEATURES, key=lambda name: (-importances[name], name))
    return create_small_df(
        training.sparkSession,
        [
            (name, cardinalities[name], importances[name], rank)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, n_values bigint, importance double, rank int",
    )


def feature_drift(training: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each feature's distribution in the training data and in a new feed's priced links.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    observations = priced(saved(listings)).select(
        "link", "product_name", *OBSERVATION_ORDER
    )
    feed_df = with_title_features(
        get_latest_per_key(observations, ["link"], OBSERVATION_ORDER)
    )

    def count_by_features(df: DataFrame, count_col: str) -> DataFrame:
        feature_cols = [col(name).cast("string") for name in FEATURES]
        return (
            df.select(feature_cols).groupBy(*FEATURES).agg(count("*").alias(count_col))
        )

    counts_df = count_by_features(training, "n_old").unionByName(
        count_by_features(feed_df, "n_new"), allowMissingColumns=True
    )
    counts_df, totals = materialize_measured(
        counts_df.fillna(0), old=F.sum("n_old"), new=F.sum("n_new")
    )
    shares_df = (
        counts_df.unpivot(
            ["n_old", "n_new"], list(FEATURES), "feature", "feature_value"
        )
        .groupBy("feature", "feature_value")
        .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
        .withColumn("share_old", col("n_old") / (totals["old"] or 1))
        .withColumn("share_new", col("n_new") / (totals["new"] or 1))
        .withColumn("is_unseen", col("n_old") == 0)
    )
    distance = F.sum(F.abs(col("share_old") - col("share_new"))) / 2
    drift_df = shares_df.groupBy("feature").agg(distance.alias("drift"))
    return shares_df.join(broadcast(drift_df), "feature")
