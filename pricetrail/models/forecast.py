"""Forecast the probability that a product's price will be lower a week later."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    unix_micros,
    when,
    zeroifnull,
)

from pricetrail.functions.clock import WEEK, to_micros
from pricetrail.functions.prices import is_plausible
from pricetrail.operators.offers import OBSERVATION_ORDER
from pricetrail.plans.ranking import get_latest_per_key
from pricetrail.plans.scratch import materialize_measured

# Price changes are clipped to this log ratio so that a misparsed price cannot dominate the fit.
_MAX_PRICE_CHANGE = 0.15


def forecast_price_drops(history: DataFrame, weeks_back: int = 1) -> DataFrame:
    """Return each product's price at a cutoff, its drop probability, and whether it then ``fell``.

    The cutoff is ``weeks_back`` weeks before the end of the history; 0 gives a live forecast whose
    outcome is not yet known. A logistic regression is trained on all earlier weeks whose outcome
    was known by the cutoff, so later prices cannot leak into the predictions.
    """
    latest_ts = history.agg(F.max(unix_micros("parsed_at"))).first()[0] or 0
    age_weeks = (latest_ts - unix_micros("parsed_at")) / to_micros(WEEK)
    weekly_df = get_latest_per_key(
        history.where(is_plausible()).withColumn("weeks_ago", floor(age_weeks)),
        ["product_id", "weeks_ago"],
        OBSERVATION_ORDER,
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    product_window = Window.partitionBy("product_id").orderBy(desc("weeks_ago"))
    price = col("price")
    weeks_ago = col("weeks_ago")
    next_weeks_ago = lead(weeks_ago, default=-1).over(product_window)
    price_dropped = when(
        next_weeks_ago >= weeks_back - 1, lead(price).over(product_window) < price
    )

    def clipped_log_ratio(reference_price: Column) -> Column:
        log_ratio = zeroifnull(log(price / reference_price))
        return greatest(
            least(log_ratio, lit(_MAX_PRICE_CHANGE)), lit(-_MAX_PRICE_CHANGE)
        )

    features = {
        "level": log(price),
        "since_last_week": clipped_log_ratio(lag(price).over(product_window)),
        "since_first_week": clipped_log_ratio(first(price).over(product_window)),
        "above_mean": clipped_log_ratio(avg(price).over(product_window)),
        "above_weekly_low": clipped_log_ratio(col("low")),
        "above_weekly_high": clipped_log_ratio(col("high")),
        "moved_this_week": (col("low") < col("high")).cast("double"),
        "unseen_for": age_weeks - weeks_ago,
    }
    features_df = weekly_df.select(
        "product_id",
        "price",
        price_dropped.alias("fell"),
        (next_weeks_ago >= weeks_back).alias("is_lesson"),
        ((weeks_ago >= weeks_back) & (next_weeks_ago < weeks_back)).alias("is_current"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    label = when(col("is_lesson"), col("fell").cast("double"))
    features_df, metrics = materialize_measured(
        features_df, n=count(label), falls=F.sum(label)
    )
    current_df = features_df.where("is_current")
    n_drops = metrics["falls"] or 0
    if n_drops in (0, metrics["n"]):
        probability = lit((n_drops + 1) / (metrics["n"] + 2))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(regParam=0.001, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(
            features_df.where("is_lesson").withColumn("label", label)
        )
        current_df = model.transform(current_df)
        probability = vector_to_array("probability")[1]
    return current_df.select(
        "product_id", "price", "fell", probability.alias("fall_probability")
    )
