"""Bag-of-words price model that uses the full title to tell cables and computers from GPUs."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pricetrail.functions.prices import MAX_PLAUSIBLE_PRICE
from pricetrail.models.training import NoTrainingDataError, encoding_stages
from pricetrail.plans.scratch import materialize

# Minimum document frequency. Rarer tokens, such as SKUs, would only cause overfitting.
MIN_TITLES_PER_WORD = 3
# Feature hashing bounds the model size without truncating the vocabulary.
WORD_HASH_BUCKETS = 1 << 22
# Each task sends one value per word on every iteration, so use a few large tasks.
_TITLES_PER_TASK = 250_000

# Add a chip/VRAM interaction token, since their effects are not additive.
_PREPARE_SQL = """
SELECT *,
       concat_ws(' ', product_name, concat_ws('/', '', series, is_ti, vram_gb)) AS text,
       log2(1.0 + vram_gb) AS log_vram
FROM __THIS__
"""
_HASH_WORDS_SQL = """
SELECT *, transform(words, word -> string(pmod(xxhash64(word), {}))) AS codes FROM __THIS__
"""
_TO_PRICE_SQL = f"""
SELECT *, least(greatest(exp(log_prediction), 1), {MAX_PLAUSIBLE_PRICE}) AS predicted_price
FROM __THIS__
"""


def fit_title_words(
    offers: DataFrame, reg_param: float = 0.01, n_codes: int = WORD_HASH_BUCKETS
) -> PipelineModel:
    """Fit a ridge regression of log price on the title features and title words.

    ``offers`` must have ``product_name``, the features and a positive price. The pipeline stores
    the hashed vocabulary, ignores unseen hashes and outputs ``predicted_price`` in roubles.
    """
    n_titles = offers.count()
    if not n_titles:
        raise NoTrainingDataError("no priced products to fit the title model on")
    min_freq = min(n_titles, MIN_TITLES_PER_WORD)
    stages = [
        SQLTransformer(statement=_PREPARE_SQL),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\s+"),
        SQLTransformer(statement=_HASH_WORDS_SQL.format(n_codes)),
        CountVectorizer(
            inputCol="codes",
            outputCol="word_slots",
            minDF=min_freq,
            vocabSize=n_codes,
            binary=True,
        ),
        *encoding_stages(("is_ti", "log_vram", "word_slots")),
    ]
    encoding = Pipeline(stages=stages).fit(offers)
    encoded = encoding.transform(offers).selectExpr(
        "features", "ln(price) AS log_price"
    )
    # Drop the metadata and lineage: both hold the vocabulary, which would ship with every task.
    train_df = encoded.withMetadata("features", {})
    train_df = materialize(train_df.repartition(math.ceil(n_titles / _TITLES_PER_TASK)))
    ridge = LinearRegression(
        labelCol="log_price", predictionCol="log_prediction", regParam=reg_param
    )
    return PipelineModel(
        [*encoding.stages, ridge.fit(train_df), SQLTransformer(statement=_TO_PRICE_SQL)]
    )
