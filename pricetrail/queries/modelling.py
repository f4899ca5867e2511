"""Price model queries: training, evaluation, deal detection and model explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricetrail.functions.titles import BRANDS, TitleRules
from pricetrail.jobs import modelling, questions
from pricetrail.models import evaluation, forecast, levels, ranges, regression, training
from pricetrail.models.forest import Forest, score
from pricetrail.operators.deals import best_deals, with_deal_rank
from pricetrail.operators.listings import get_searched_series
from pricetrail.operators.offers import get_latest_offers
from pricetrail.plans.scratch import materialize, new_scratch_path
from pricetrail.queries import dialect as sql
from pricetrail.queries.collection import PRICED_LISTINGS_SQL
from pricetrail.queries.market import DESCRIBED_OFFERS_SQL, TITLE_FEATURES_SQL
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY, SEARCH_TARGETS

# GPU brands that the retargeted monitor tracks in addition to the default BRANDS.
EXTRA_BRANDS = ("Norvexa", "Quillon", "Зарнитек")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title features and latest price of every product with at least one price."""
    return training.build_training_set(*Store.open(spark, folder).tables())


TRAINING_SET_SQL = f"""
SELECT product_id, brand, is_ti, vram_gb, series, price FROM ({DESCRIBED_OFFERS_SQL})
"""


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every product as a feature vector, using the encoding fitted on the training set."""
    products, history = Store.open(spark, folder).tables()
    return training.encode_catalog(
        products, training.build_training_set(products, history)
    )


FEATURE_VECTORS_SQL = f"""
SELECT product_id, list_concat(
           [(known = brand)::INT for known in brands], [(known = series)::INT for known in chips],
           [is_ti, vram_gb])::DOUBLE[] AS features
FROM ({TITLE_FEATURES_SQL}), (
    SELECT list_sort(list(DISTINCT brand)) AS brands, list_sort(list(DISTINCT series)) AS chips
    FROM ({TRAINING_SET_SQL}))
"""


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the training set."""
    split_df = training.with_holdout(training_set(spark, folder))
    return split_df.select("product_id", "price", "is_test")


def train_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the fair-price model; return each product's holdout and final predictions."""
    training_result = modelling.train_price_model(
        spark, folder, new_scratch_path(spark, "model")
    )
    return score(training_result.trial, training_result.model).select(
        "product_id",
        "price",
        "is_test",
        "holdout_prediction",
        lit(training_result.holdout_mae).cast("double").alias("holdout_mae"),
        "predicted_price",
    )


def _train_and_save_model(spark: SparkSession, folder: str) -> str:
    """Fit the fair-price model on the store in ``folder`` and return the saved model's path."""
    model_path = new_scratch_path(spark, "model")
    modelling.refit_price_model(spark, folder, model_path)
    return model_path


def score_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a fair price for every product, priced or not, with the saved and reloaded model."""
    return modelling.refit_and_score(
        spark, folder, new_scratch_path(spark, "model")
    ).drop("reclassified")


def retarget_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Reclassify and rescore the catalog for all searched chip series and the extra brands."""
    series = get_searched_series(SEARCH_TARGETS.read_in(spark, folder))
    rules = TitleRules((*BRANDS, *EXTRA_BRANDS), series)
    return modelling.retarget(spark, folder, new_scratch_path(spark, "model"), rules)


def top_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the last day's offers with their fair prices and rank the top five deals."""
    scored_df = questions.score_fresh_offers(
        spark, folder, _train_and_save_model(spark, folder)
    )
    return with_deal_rank(scored_df, best_deals(scored_df))


def deal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether deals later rose in price or sold out, versus offers rejected by the cap."""
    model_path = _train_and_save_model(spark, folder)
    return questions.deal_outcomes(spark, folder, model_path, LISTINGS.path_in(folder))


def refresh_store_model_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest listings, retrain and publish deals; return all fresh offers with their deal rank."""
    output_paths = [
        new_scratch_path(spark, name) for name in ("store", "model", "deals")
    ]
    result = modelling.refresh(
        spark, LISTINGS.path_in(folder), *output_paths, start_from=folder
    )
    n_train = lit(result.trained.n_rows).cast("bigint").alias("n_train")
    return with_deal_rank(result.appraised, result.deals).select(
        "link", "product_name", "price", n_train, "predicted_price", "benefit", "rank"
    )


def model_error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fair-price model's error and bias by series and brand."""
    return evaluation.error_by_segment(training_set(spark, folder))


def tune_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validation error of three tree depths; refit and save the best model."""
    return modelling.tune_price_model(spark, folder, new_scratch_path(spark, "model"))


def backtest_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest models trained as of one, two and three weeks ago, each on the following week."""
    return evaluation.backtest(*Store.open(spark, folder).tables())


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the importance of each title feature in the fair-price model."""
    training_df = materialize(training_set(spark, folder))
    return evaluation.feature_importance(training_df, Forest().fit(training_df))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the training set and the feed, to signal when to retrain."""
    return evaluation.feature_drift(
        training_set(spark, folder), LISTINGS.read_in(spark, folder)
    )


FEATURE_DRIFT_SQL = f"""
WITH members AS (
    SELECT true AS is_old, brand, is_ti, vram_gb, series FROM ({TRAINING_SET_SQL})
    UNION ALL
    SELECT false, {sql.title_features("title")}
    FROM (
        SELECT last(product_name ORDER BY parsed_at, obs_id) AS title
        FROM ({PRICED_LISTINGS_SQL}) GROUP BY link)
), shares AS (
    SELECT feature, feature_value, count(*) FILTER (is_old) AS n_old,
           count(*) FILTER (NOT is_old) AS n_new,
           n_old / greatest(sum(n_old) OVER (PARTITION BY feature), 1) AS share_old,
           n_new / greatest(sum(n_new) OVER (PARTITION BY feature), 1) AS share_new
    FROM (SELECT is_old, COLUMNS(* EXCLUDE is_old)::VARCHAR FROM members)
         UNPIVOT (feature_value FOR feature IN (brand, is_ti, vram_gb, series))
    GROUP BY feature, feature_value
)
SELECT *, n_old = 0 AS is_unseen,
       sum(abs(share_old - share_new)) OVER (PARTITION BY feature) / 2 AS drift
FROM shares
"""


def fair_price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's fair price range and whether its price is below, within or above it."""
    return ranges.fair_ranges(training_set(spark, folder))


def title_word_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fair prices from all title tokens, for both training and holdout products."""
    return modelling.train_title_word_model(
        spark, folder, new_scratch_path(spark, "model")
    )


def price_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price multiplier for each brand, series, Ti variant and doubling of VRAM."""
    return regression.price_premiums(training_set(spark, folder))


def fixed_effects_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a weekly market price index that controls for changes in the product mix."""
    return regression.fixed_effects_index(PRICE_HISTORY.read_in(spark, folder))


def clipped_segment_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chip's typical price, sigma-clipping outliers such as cables and computers."""
    return levels.sigma_clipped_prices(training_set(spark, folder))


def price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster current offers into five price tiers to suggest as budgets."""
    return levels.price_tiers(get_latest_offers(*Store.open(spark, folder).tables()))


def price_fall_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price drop probability as of a week ago, with the actual outcome."""
    return forecast.forecast_price_drops(PRICE_HISTORY.read_in(spark, folder))
