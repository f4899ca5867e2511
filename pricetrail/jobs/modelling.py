"""Price model training jobs and the end-to-end pipeline from new listings to published deals."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from pricetrail.functions.prices import is_plausible
from pricetrail.functions.titles import FEATURES, TitleRules, with_title_features
from pricetrail.jobs.loading import ingest_listings
from pricetrail.jobs.questions import score_fresh_offers
from pricetrail.models.evaluation import cross_validate_depth
from pricetrail.models.forest import Forest, TrainedModel, score, train
from pricetrail.models.registry import load_model, save_model
from pricetrail.models.title_words import fit_title_words
from pricetrail.models.training import build_training_set, with_holdout
from pricetrail.operators.deals import best_deals
from pricetrail.operators.offers import get_latest_offers, latest_prices
from pricetrail.plans.scratch import materialize
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import Store
from pricetrail.sources.tables import Table

log = logging.getLogger(__name__)

DEALS = Table(
    "deals",
    "rank int, product_id bigint, product_name string, link string, price bigint, "
    "predicted_price double, benefit double, benefit_pct double",
)


def train_price_model(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    forest: Forest = Forest(),
    max_price: int | None = None,
    rules: TitleRules = TitleRules(),
    latest: DataFrame | None = None,
) -> TrainedModel:
    """Measure the holdout error, refit on all products and save that model, whatever the error.

    Every latest price counts, unless ``max_price`` leaves out those that must be misreadings. The
    title rules are saved with the model, and whatever scores with it reads titles by them.
    Given the store's ``latest`` prices, it does not read the history for them.
    """
    products_df, history_df = Store.open(spark, store_path).tables()
    training_df = build_training_set(
        products_df, history_df if latest is None else latest, rules
    )
    if max_price is not None:
        training_df = training_df.where(col("price") <= max_price)
    trained = train(training_df, forest)
    version = save_model(
        spark, trained.model, model_path, rules, holdout_mae=trained.holdout_mae
    )
    log.info(
        "saved model %d, fitted on %d products; holdout error %s",
        version,
        trained.n_rows,
        trained.holdout_mae,
    )
    return trained


def refit_price_model(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    forest: Forest = Forest(),
    rules: TitleRules = TitleRules(),
    latest: DataFrame | None = None,
) -> int:
    """Save the same model as ``train_price_model``, skipping evaluation; return its version."""
    products_df, history_df = Store.open(spark, store_path).tables()
    model = forest.fit(
        build_training_set(products_df, history_df if latest is None else latest, rules)
    )
    return save_model(spark, model, model_path, rules, holdout_mae=None)


def tune_price_model(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    forest: Forest = Forest(),
    rules: TitleRules = TitleRules(),
) -> DataFrame:
    """Tune tree depth by cross-validation, save the best model and return each depth's error."""
    training_df = build_training_set(*Store.open(spark, store_path).tables(), rules)
    cv_errors_df, model = cross_validate_depth(training_df, forest=forest)
    save_model(spark, model, model_path, rules, holdout_mae=None)
    return cv_errors_df


def score_catalog(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Return each product's features, latest price (if any) and the saved model's predicted price.

    A product is ``reclassified`` if the model's title rules and the defaults disagree on its brand
    or series. Pass the store's precomputed ``latest`` prices to avoid scanning the history.
    """
    model = load_model(spark, model_path)
    products_df, history_df = Store.open(spark, store_path).tables()
    features_df = materialize(
        _with_features_and_rule_mismatch(products_df, model.rules)
    )
    prices_df = latest_prices(history_df) if latest is None else latest
    scored_df = score(features_df, model.pipeline).join(prices_df, "product_id", "left")
    return scored_df.select(*features_df.columns, "price", "predicted_price")


def _with_features_and_rule_mismatch(
    products_df: DataFrame, rules: TitleRules
) -> DataFrame:
    """Extract title features with ``rules``; flag brand or series mismatches with the defaults."""
    brand_series = struct("brand", "series")
    features_df = with_title_features(products_df).withColumn("usual", brand_series)
    if rules != TitleRules():
        features_df = with_title_features(features_df, rules=rules)
    return features_df.select(
        "product_id", *FEATURES, (brand_series != col("usual")).alias("reclassified")
    )


def refit_and_score(
    spark: SparkSession, store_path: str, model_path: str, forest: Forest = Forest()
) -> DataFrame:
    """Save a new model and score the catalog with it, scanning the history only once."""
    latest_df = materialize(latest_prices(Store.open(spark, store_path).history()))
    refit_price_model(spark, store_path, model_path, forest, latest=latest_df)
    return score_catalog(spark, store_path, model_path, latest_df)


def retarget(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    rules: TitleRules,
    forest: Forest = Forest(),
) -> DataFrame:
    """Retrain with a different set of tracked brands and GPU series, then rescore the catalog."""
    latest_df = materialize(latest_prices(Store.open(spark, store_path).history()))
    train_price_model(
        spark, store_path, model_path, forest, rules=rules, latest=latest_df
    )
    return score_catalog(spark, store_path, model_path, latest_df)


def train_title_word_model(
    spark: SparkSession, store_path: str, model_path: str
) -> DataFrame:
    """Fit the title-word model on the training split, save it and score all plausible offers."""
    offers_df = get_latest_offers(*Store.open(spark, store_path).tables()).where(
        is_plausible()
    )
    features_df = with_title_features(offers_df).select(
        "product_id", "product_name", *FEATURES, "price"
    )
    split_df = materialize(with_holdout(features_df))
    model = fit_title_words(split_df.where("NOT is_test"))
    save_model(spark, model, model_path)
    return model.transform(split_df).select(
        "product_id", "price", "is_test", "predicted_price"
    )


@dataclass(frozen=True)
class Refreshed:
    """The output of a refresh: the trained model, all scored fresh offers and published deals."""

    trained: TrainedModel
    appraised: DataFrame
    deals: DataFrame


def refresh(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    model_path: str,
    deals_path: str,
    start_from: str | None = None,
    forest: Forest = Forest(),
    max_price: int | None = None,
    rules: TitleRules = TitleRules(),
) -> Refreshed:
    """Ingest a feed, retrain on the updated store and publish the best deals.

    Each stage commits independently and is safe to repeat, so a failed run can simply be retried.
    """
    ingest_listings(spark, feed_path, store_path, start_from)
    trained = train_price_model(spark, store_path, model_path, forest, max_price, rules)
    scored_df = score_fresh_offers(spark, store_path, model_path)
    ledger = Ledger(spark, deals_path)
    ledger.commit(
        replace=[ledger.write(DEALS, best_deals(scored_df, tie_break="link"))]
    )
    return Refreshed(trained, scored_df, ledger.read(DEALS))
