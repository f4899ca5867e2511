"""Daily and weekly price and assortment trends per chip series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from pricetrail.functions import titles
from pricetrail.functions.clock import utc_day, utc_week
from pricetrail.functions.prices import is_plausible
from pricetrail.operators.history import (
    compute_daily_closes,
    product_day_window,
    build_product_timeline,
)
from pricetrail.operators.offers import priced
from pricetrail.plans.skew import skew_join
from pricetrail.plans.timeline import lag_value

# 2^14 HyperLogLog registers: about 8 KB a day and a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# Size parameter of the quantile sketch, for a rank error near 0.15%.
_QUANTILE_SKETCH_SIZE = 2_000


def extract_product_series(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", titles.series(col("product_name")).alias("series")
    )


def compute_chained_index(products: DataFrame, history: DataFrame) -> DataFrame:
    """Compute a daily chained price index per series, with base 100.

    Each daily step is the geometric mean of the price ratios of products priced on both days, so
    products entering or leaving the assortment do not shift the index.
    """
    daily_closes = compute_daily_closes(history.where(is_plausible())).withColumns(
        {
            "seen_before": lag("price_date").over(product_day_window()),
            "log_ratio": log(col("price") / lag("price").over(product_day_window())),
        }
    )
    ratio_stats = (
        daily_closes.join(extract_product_series(products), "product_id")
        .groupBy("series", "price_date", "seen_before")
        .agg(count("*").alias("n"), avg("log_ratio").alias("log_ratio"))
    )
    # Only the group with the latest ``seen_before`` can match the series' previous day.
    daily_stats = ratio_stats.groupBy("series", "price_date").agg(
        F.sum("n").alias("n_products"),
        F.max(struct("seen_before", "n", "log_ratio")).alias("recent"),
    )
    series_window = Window.partitionBy("series").orderBy("price_date")
    matches_previous_day = col("recent.seen_before") == lag("price_date").over(
        series_window
    )
    log_ratio = coalesce("matched.log_ratio", lit(0.0))
    return daily_stats.withColumn(
        "matched", when(matches_previous_day, col("recent"))
    ).select(
        "series",
        "price_date",
        "n_products",
        zeroifnull("matched.n").alias("n_matched"),
        exp(log_ratio).alias("day_ratio"),
        (100 * exp(F.sum(log_ratio).over(series_window))).alias("price_index"),
    )


def compute_assortment_churn(products: DataFrame, history: DataFrame) -> DataFrame:
    """Count active, new, returning and churned products per series for every week of the history."""
    week = utc_week("parsed_at")
    active_weeks = (
        priced(history).select("product_id", week.alias("week_start")).distinct()
    )
    previous_active_week = lag("week_start").over(
        Window.partitionBy("product_id").orderBy("week_start")
    )
    weekly_counts = (
        active_weeks.withColumn(
            "days_since", datediff("week_start", previous_active_week)
        )
        .join(extract_product_series(products), "product_id")
        .groupBy("series", "week_start")
        .agg(
            struct(
                count("*").alias("n_active"),
                count_if(col("days_since").isNull()).alias("n_new"),
                count_if(col("days_since") > 7).alias("n_returned"),
            ).alias("counts")
        )
    )
    counts_by_series = weekly_counts.groupBy("series").agg(
        map_from_entries(collect_list(struct("week_start", "counts"))).alias("by_week")
    )
    all_weeks = history.agg(
        sequence(F.min(week), F.max(week), F.expr("INTERVAL 7 DAYS"))
    )
    dense_counts = (
        counts_by_series.withColumn("weeks", all_weeks.scalar())
        .withColumn("week_start", explode("weeks"))
        .withColumn("counts", try_element_at("by_week", "week_start"))
        .select("series", "week_start", "counts.*")
        .fillna(0)
    )
    n_previous = lag("n_active", 1, 0).over(
        Window.partitionBy("series").orderBy("week_start")
    )
    n_retained = col("n_active") - col("n_new") - col("n_returned")
    return dense_counts.withColumn("n_gone", n_previous - n_retained)


def compute_repricing_frequency(products: DataFrame, history: DataFrame) -> DataFrame:
    """Count price rises and falls between a product's consecutive observations, per series and week.

    A low ``changed_share`` suggests that the series could be collected less often.
    """
    with_old_price = build_product_timeline(history).scan(
        history.where(is_plausible()), old_price=lag_value("price")
    )
    price_change = col("price") - col("old_price")
    count_exprs = {
        "n_revisits": count(price_change),
        "n_rises": count_if(price_change > 0),
        "n_falls": count_if(price_change < 0),
    }
    return (
        with_old_price.where(price_change.isNotNull())
        .groupBy("product_id", utc_week("parsed_at").alias("week_start"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(extract_product_series(products), "product_id")
        .groupBy("series", "week_start")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn(
            "changed_share", (col("n_rises") + col("n_falls")) / col("n_revisits")
        )
    )


def compute_weekly_price_quantiles(
    products: DataFrame, history: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate price quantiles per series and week. Each is an observed price."""
    prices = skew_join(
        priced(history), extract_product_series(products), ["product_id"], ["parsed_at"]
    )
    sketches = prices.groupBy("series", utc_week("parsed_at").alias("week_start")).agg(
        count("*").alias("n_prices"),
        kll_sketch_agg_bigint("price", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        f"p{percentile}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return sketches.withColumns(quantiles).drop("sketch")


def daily_sketches(history: DataFrame) -> DataFrame:
    """Return each day's price count and a mergeable HyperLogLog sketch of its priced products."""
    by_day = priced(history).groupBy(utc_day("parsed_at").alias("price_date"))
    return by_day.agg(
        count("*").alias("n_prices"),
        hll_sketch_agg("product_id", _HLL_PRECISION_BITS).alias("sketch"),
    )


def merge_sketches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of daily sketches by date."""
    by_day = left.unionByName(right).groupBy("price_date")
    return by_day.agg(
        F.sum("n_prices").alias("n_prices"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_products(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct priced products in each trailing window, for every day with prices."""
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < n_days, col("sketch")))).alias(
            f"products_{n_days}d"
        )
        for n_days in window_days
    ]
    daily_estimates = exploded.groupBy(
        date_add("price_date", age).alias("price_date")
    ).agg(F.sum(when(age == 0, col("n_prices"))).alias("n_prices"), *estimates)
    return daily_estimates.where(col("n_prices").isNotNull())
