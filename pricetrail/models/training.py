"""Training set construction, feature encoding and deterministic splits for the price models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, floor, lit, pmod, xxhash64

from pricetrail.functions.titles import FEATURES, TitleRules, with_title_features
from pricetrail.operators.offers import get_latest_offers
from pricetrail.plans.scratch import materialize

SEED = 42
TEST_FRACTION = 0.2

CATEGORICAL_FEATURES = ("brand", "series")
NUMERIC_FEATURES = ("is_ti", "vram_gb")


class NoTrainingDataError(ValueError):
    """Raised when there are no priced products to train on."""


def build_training_set(
    products: DataFrame, history: DataFrame, rules: TitleRules = TitleRules()
) -> DataFrame:
    """Return the title features and latest price of every catalog product with a price history."""
    featurized = with_title_features(get_latest_offers(products, history), rules=rules)
    return featurized.select("product_id", *FEATURES, "price")


def _hash_fraction(seed: int) -> Column:
    """Hash the product ID and seed to a deterministic value in [0, 1)."""
    return pmod(xxhash64(lit(seed), "product_id"), lit(2**40)) / 2**40


def with_holdout(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a hash-based ``is_test`` flag that stays stable as the table grows or is repartitioned."""
    return df.withColumn("is_test", _hash_fraction(seed) < test_share)


def with_fold(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column, using the same deterministic hash as the holdout split."""
    return df.withColumn(
        "fold", (floor(_hash_fraction(seed) * n_folds) + 1).cast("int")
    )


def encoding_stages(numeric_cols: tuple[str, ...] = NUMERIC_FEATURES) -> list:
    """Return stages that assemble one-hot brand and series plus ``numeric_cols`` into ``features``.

    The indexer gives unseen values the last index, which the encoder drops, so they are all zeros.
    """
    index_cols = [f"{name}_index" for name in CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_slots" for name in CATEGORICAL_FEATURES]
    return [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"),
    ]


def encode_catalog(products: DataFrame, training: DataFrame) -> DataFrame:
    """Return each product's feature vector, using an encoding fitted on ``training``."""
    train_features = materialize(training.select(*FEATURES).distinct())
    featurized = with_title_features(products)
    if train_features.isEmpty():
        numeric_features = array(*NUMERIC_FEATURES).cast("array<double>")
        return featurized.select("product_id", numeric_features.alias("features"))
    encoded = (
        Pipeline(stages=encoding_stages()).fit(train_features).transform(featurized)
    )
    return encoded.select("product_id", vector_to_array("features").alias("features"))
