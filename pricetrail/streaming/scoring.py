"""Streaming jobs that score listings with the fair-price model and retrain it concurrently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.titles import with_title_features
from pricetrail.jobs.loading import load_saved
from pricetrail.models.forest import Forest, score
from pricetrail.models.registry import (
    LatestModelLoader,
    SavedModel,
    load_model,
    save_model,
    load_title_rules,
)
from pricetrail.models.training import NoTrainingDataError, build_training_set
from pricetrail.operators.deals import is_deal, with_savings
from pricetrail.operators.listings import saved
from pricetrail.operators.offers import priced
from pricetrail.plans.scratch import materialize
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY, Table
from pricetrail.streaming.following import IncrementalPriceReader
from pricetrail.streaming.running import Pace, get_checkpoint_path

log = logging.getLogger(__name__)

SCORED_PRICES = Table(
    "appraisals",
    "obs_id bigint, link string, parsed_at timestamp, price bigint, predicted_price double, "
    "benefit double, is_deal boolean, model_version int",
    time="parsed_at",
)


def _score_batch(
    saved_listings: DataFrame, model: SavedModel | None, ledger: Ledger
) -> None:
    """Score a batch of saved listings and append the prices that are not in the output yet.

    Without a model, rows get model version 0 and a null predicted price. Duplicates share a
    timestamp, so deduplication can skip output rows older than the batch.
    """
    prices = priced(saved_listings)
    if model:
        prices = with_title_features(prices, rules=model.rules)
    prices = prices.drop("product_name").distinct()
    if ledger.parts(SCORED_PRICES.name):
        min_parsed_at = saved_listings.agg(F.min(unix_micros("parsed_at"))).first()[0]
        prices = prices.join(
            ledger.read(SCORED_PRICES, min_parsed_at), "obs_id", "anti"
        )
    if model:
        scored = score(materialize(prices), model.pipeline)
    else:
        scored = prices.withColumn("predicted_price", lit(None).cast("double"))
    result_columns = {
        "is_deal": is_deal(),
        "model_version": lit(model.version if model else 0),
    }
    ledger.add(SCORED_PRICES, with_savings(scored).withColumns(result_columns))


def start_deal_alerts(
    spark: SparkSession,
    feed_path: str,
    model_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score each priced listing once from its own title, using the model loaded at startup."""
    model = load_model(spark, model_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _score_batch(saved(batch_df), model, Ledger(batch_df.sparkSession, output_path))

    listings = pace.read(spark, LISTINGS, feed_path)
    return pace.for_each_batch(
        listings, process_batch, get_checkpoint_path(output_path, SCORED_PRICES.name)
    )


def read_scored_prices(spark: SparkSession, output_path: str) -> DataFrame:
    return Ledger(spark, output_path).read(SCORED_PRICES)


def start_scoring(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    model_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Score each micro-batch with the latest model, then load it into the store.

    Models train on the store, so this order prevents data leakage: no price is scored by a model
    that was trained on it.
    """
    Store.open_or_create(spark, store_path)
    model_loader = LatestModelLoader(model_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        session = batch_df.sparkSession
        saved_listings = materialize(saved(batch_df))
        _score_batch(
            saved_listings, model_loader.get(session), Ledger(session, output_path)
        )
        load_saved(Store.open(session, store_path), saved_listings)

    listings = pace.read(spark, LISTINGS, feed_path)
    return pace.for_each_batch(
        listings, process_batch, get_checkpoint_path(output_path, "scoring")
    )


def start_retraining(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    pace: Pace = Pace(),
    retrain_after: int = 100_000,
    forest: Forest = Forest(),
) -> StreamingQuery:
    """Stream the store's commits and retrain when the price count changes by ``retrain_after``."""
    price_reader = IncrementalPriceReader()

    def process_batch(commits: DataFrame, _: int) -> None:
        session = commits.sparkSession
        store = Store.open(session, store_path)
        model_ledger = Ledger(session, model_path)
        n_prices = sum(part.n_rows or 0 for part in store.parts(PRICE_HISTORY.name))
        if (
            model_ledger.version
            and abs(n_prices - model_ledger.notes.get("n_prices", 0)) < retrain_after
        ):
            return
        rules = load_title_rules(model_ledger)
        try:
            model = forest.fit(
                build_training_set(store.products(), price_reader.get(store), rules)
            )
        except NoTrainingDataError:
            log.info("%s has no priced product yet; training waits for one", store_path)
            return
        metadata = {
            "n_prices": n_prices,
            "store_version": store.version,
            "holdout_mae": None,
        }
        save_model(session, model, model_path, rules, **metadata)

    commits = Store.open_or_create(spark, store_path).stream_of_commits()
    return pace.for_each_batch(
        commits, process_batch, get_checkpoint_path(model_path, "retraining")
    )


def start_model_refresh(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    model_path: str,
    output_path: str,
    pace: Pace = Pace(),
    retrain_after: int = 100_000,
    forest: Forest = Forest(),
) -> list[StreamingQuery]:
    """Start two streams: one scores and loads incoming listings, the other retrains the model.

    Scoring never blocks on training. It picks up new model versions between micro-batches, and
    each row records the version that scored it.
    """
    return pace.start_all(
        lambda: start_scoring(
            spark, feed_path, store_path, model_path, output_path, pace
        ),
        lambda: start_retraining(
            spark, store_path, model_path, pace, retrain_after, forest
        ),
    )
