"""Data quality checks for rows and matching rules that would distort search, discounts or the model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from pricetrail.functions.choices import OFFERED_BRANDS, OFFERED_MEMORY_GB
from pricetrail.functions.prices import MAX_PLAUSIBLE_PRICE, is_plausible
from pricetrail.functions.text import first_word, lower_or_empty
from pricetrail.functions.titles import MEMORY_UNIT, with_title_features
from pricetrail.operators.history import build_product_timeline
from pricetrail.operators.offers import priced
from pricetrail.plans.quantiles import compute_cumulative_counts, median
from pricetrail.plans.scratch import materialize
from pricetrail.plans.skew import KeyFilter, skew_join
from pricetrail.plans.timeline import lead_value, lag_value, running_min

# A price more than this factor above or below its product's median is treated as a parsing error.
OUTLIER_FACTOR = 3


def run_quality_checks(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per rule with its table's row count and the number of violations."""
    parsed_at = col("parsed_at")
    with_neighbors = build_product_timeline(history).scan(
        history,
        descending=True,
        newer_at=lag_value(parsed_at),
        older_at=lead_value(parsed_at),
        least_id_since=running_min("obs_id"),
    )
    row_rules = {
        "null_price": col("price").isNull(),
        "implausible_price": ~is_plausible(),
        "same_instant": (parsed_at == col("newer_at")) | (parsed_at == col("older_at")),
        "late": col("least_id_since") < col("obs_id"),
    }
    product_counts = with_neighbors.groupBy("product_id").agg(
        count("*").alias("n_obs"),
        count("price").alias("n_prices"),
        *(
            count_if(is_violation).alias(rule)
            for rule, is_violation in row_rules.items()
        ),
    )
    is_blank = coalesce(first_word("product_name"), lit("")) == ""
    catalog = products.select("product_id", is_blank.alias("is_blank"))
    is_in_catalog = col("is_blank").isNotNull()
    is_unpriced = zeroifnull("n_prices") == 0

    def build_check_result(table: str, rule: str, n_flagged: Column) -> Column:
        n_rows = count_if(is_in_catalog) if table == "products" else F.sum("n_obs")
        return struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule"),
            zeroifnull(n_rows).alias("n_rows"),
            zeroifnull(n_flagged).alias("n_flagged"),
        )

    check_results = array(
        build_check_result("products", "blank_title", count_if("is_blank")),
        build_check_result(
            "products", "never_priced", count_if(is_in_catalog & is_unpriced)
        ),
        build_check_result(
            "price_history", "orphan", F.sum(when(~is_in_catalog, col("n_obs")))
        ),
        *(build_check_result("price_history", rule, F.sum(rule)) for rule in row_rules),
    )
    summary = catalog.join(product_counts, "product_id", "full").agg(
        check_results.alias("findings")
    )
    return summary.select(inline("findings"))


def find_price_outliers(history: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return outlier observations with their product's ``median_price`` and a ``reason``.

    Each distinct price of a product is checked once, and only the few outliers are joined back to
    the history.
    """
    price_counts = materialize(
        compute_cumulative_counts(priced(history), ["product_id"], "price")
    )
    medians = price_counts.groupBy("product_id").agg(
        median("price").alias("median_price")
    )
    price = col("price").cast("double")
    median_price = col("median_price")
    reason = (
        when(price <= 0, "not_positive")
        .when(
            (price > MAX_PLAUSIBLE_PRICE) | (price > median_price * factor), "too_high"
        )
        .when(
            (price * factor < median_price) & (median_price <= MAX_PLAUSIBLE_PRICE),
            "too_low",
        )
    )
    join_keys = ["product_id", "price"]
    outliers = materialize(
        skew_join(price_counts, medians, ["product_id"], ["price"])
        .select(*join_keys, "median_price", reason.alias("reason"))
        .where(col("reason").isNotNull())
    )
    return skew_join(
        history.transform(KeyFilter(outliers, join_keys)),
        outliers,
        join_keys,
        ["obs_id"],
    )


def audit_facet_matches(products: DataFrame) -> DataFrame:
    """Count the products each guided search option matches by title text, by feature, or by both."""
    feature_conditions = {brand: lower("brand") == brand for brand in OFFERED_BRANDS}
    feature_conditions |= {
        f"{gb} {MEMORY_UNIT}": col("vram_gb") == gb for gb in OFFERED_MEMORY_GB
    }

    def count_facet_matches(facet: str) -> Column:
        matches_text = col("title").contains(facet.lower())
        matches_feature = feature_conditions[facet]
        return struct(
            lit(facet).alias("facet"),
            count_if(matches_text & matches_feature).alias("n_both"),
            count_if(matches_text & ~matches_feature).alias("n_text_only"),
            count_if(~matches_text & matches_feature).alias("n_feature_only"),
        )

    with_features = with_title_features(products).withColumn(
        "title", lower_or_empty("product_name")
    )
    match_counts = with_features.agg(
        array(*map(count_facet_matches, feature_conditions)).alias("tallies")
    )
    return match_counts.select(inline("tallies"))
