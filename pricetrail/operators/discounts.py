"""Detect price drops, rank them, find active discounts and validate them against recent lows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    exists,
    inline,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from pricetrail.functions.clock import to_micros, add_duration
from pricetrail.operators.history import build_product_timeline
from pricetrail.operators.offers import OBSERVATION_ORDER, priced
from pricetrail.plans.ranking import top
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import KeyFilter
from pricetrail.plans.timeline import Timeline, min_before, lag_value, running_min

TOP_DISCOUNTS_LIMIT = 5
RECENT_LOOKBACK = timedelta(days=30)
# Number of products in the first pass of the top discounts search. Affects performance only.
FIRST_SEARCHED = 1_000

_DISCOUNT_COLUMNS = (
    "product_id",
    "obs_id",
    "product_name",
    "old_price",
    "current_price",
    "discount",
    "link",
)


def price_drops(observations: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Return observations priced below the previous observation, per product by default.

    Null prices are not skipped, so the sequence 100, null, 80 contains no drop.
    """
    timeline = timeline or build_product_timeline(observations)
    lagged = timeline.scan(observations, old_price=lag_value("price"))
    return lagged.where(col("price") < col("old_price")).select(
        "obs_id",
        *timeline.keys,
        "parsed_at",
        "old_price",
        col("price").alias("current_price"),
        (col("old_price") - col("price")).alias("discount"),
    )


def _get_catalog_price_drops(products: DataFrame, history: DataFrame) -> DataFrame:
    timeline = build_product_timeline(history)
    return timeline.hot.join(price_drops(history, timeline), products, ["obs_id"])


def _discount_sort_order() -> list[Column | str]:
    return [-col("discount"), "product_id", "obs_id"]


def get_top_discounts(
    products: DataFrame, history: DataFrame, limit: int = TOP_DISCOUNTS_LIMIT
) -> DataFrame:
    """Return the largest all-time price drops of catalog products; a product may appear repeatedly.

    A product's price range is an upper bound on its drops and can be computed without sorting.
    A first pass over the products with the widest ranges sets a pruning threshold, and only
    products whose range reaches that threshold have their history sorted.
    """

    def get_top_drops(catalog: DataFrame, observations: DataFrame) -> DataFrame:
        drops = _get_catalog_price_drops(catalog, observations)
        return top(drops.select(*_DISCOUNT_COLUMNS), _discount_sort_order(), limit)

    price_range = F.max("price").cast("decimal(20,0)") - F.min("price")
    price_ranges = (
        history.groupBy("product_id").agg(price_range.alias("span")).where("span > 0")
    )
    price_ranges = materialize(price_ranges.join(products, "product_id", "semi"))
    widest_ranges = price_ranges.orderBy(desc("span"), "product_id").limit(
        FIRST_SEARCHED
    )
    first_pass_filter = KeyFilter(widest_ranges, ["product_id"])
    first_pass_drops, metrics = materialize_measured(
        get_top_drops(
            first_pass_filter(products), materialize(first_pass_filter(history))
        ),
        least=F.min("discount"),
    )
    threshold = metrics["least"] if metrics["n_rows"] == limit else 0
    candidates = price_ranges.where(col("span") >= threshold)
    if candidates.count() <= FIRST_SEARCHED:
        return first_pass_drops
    candidate_filter = KeyFilter(candidates, ["product_id"])
    return get_top_drops(candidate_filter(products), candidate_filter(history))


def get_running_top_discounts(
    products: DataFrame, history: DataFrame, limit: int = TOP_DISCOUNTS_LIMIT
) -> DataFrame:
    """Return the running top drops, as ``largest``, at each observation that may change them.

    Drops are hashed into ``limit`` buckets, and a drop is pruned if every bucket has an earlier one
    that outranks it. The few remaining candidates go through one scan per rank: each rank keeps the
    best entry so far and passes the other on to the next rank.
    """
    entry = struct(
        struct(*_discount_sort_order()).alias("order"),
        struct(*_DISCOUNT_COLUMNS).alias("drop"),
    )
    drops = _get_catalog_price_drops(products, history).withColumns(
        {"all": lit(0), "entry": entry}
    )
    drops = materialize(drops.select("all", *OBSERVATION_ORDER, "entry"))
    entry = col("entry")
    sort_key = col("entry.order")
    bucket = pmod(xxhash64("obs_id"), limit)
    bucket_mins = {
        f"rival_{i}": running_min(when(bucket == i, sort_key)) for i in range(limit)
    }
    is_candidate = exists(
        array(*bucket_mins), lambda min_key: min_key.isNull() | (min_key >= sort_key)
    )
    scanned = Timeline(drops, ["all"], OBSERVATION_ORDER).scan(drops, **bucket_mins)
    drops, metrics = materialize_measured(
        scanned.where(is_candidate).select(drops.columns)
    )

    timeline = Timeline(drops, ["all"], OBSERVATION_ORDER, metrics["n_rows"])
    previous_best = col("holder")
    rank_columns = [f"place_{i}" for i in range(limit)]
    demoted_entry = when(previous_best < entry, entry).when(
        entry < previous_best, previous_best
    )
    for rank_column in rank_columns:
        drops = timeline.scan(drops, holder=min_before(entry))
        drops = drops.withColumns(
            {rank_column: least(previous_best, entry), "entry": demoted_entry}
        ).drop("holder")
    top_drops = array_compact(array(*rank_columns))["drop"]
    return drops.select(*OBSERVATION_ORDER, top_drops.alias("largest"))


def get_current_discounts(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return catalog products whose latest price change was a drop, regardless of its age."""
    lagged = build_product_timeline(history).scan(
        priced(history), old_price=lag_value("price")
    )
    change = when(
        col("price") != col("old_price"),
        struct(*OBSERVATION_ORDER, "old_price", "price"),
    )
    last_changes = lagged.groupBy("product_id").agg(
        F.max(change).alias("change"),
        F.max("parsed_at").alias("last_seen_at"),
        F.min("price").alias("lowest"),
    )
    old_price = col("change.old_price")
    price = col("change.price")
    return products.join(last_changes.where(price < old_price), "product_id").select(
        "product_id",
        "product_name",
        old_price,
        price,
        (old_price - price).alias("discount"),
        col("change.parsed_at").alias("since"),
        "last_seen_at",
        (price == col("lowest")).alias("is_lowest_ever"),
    )


def drops_against_recent_low(
    history: DataFrame, span: timedelta = RECENT_LOOKBACK
) -> DataFrame:
    """Compare each price drop with the product's lowest price in the preceding ``span``.

    ``is_real`` is true if the new price is below that low, or if there is no price in that period.

    For a sliding minimum, Spark rescans the window frame for every row. To avoid this, time is
    split into buckets of length ``span``, so each lookback covers a prefix of one bucket and a
    suffix of the previous one. A forward running minimum handles the prefix, and a backward one
    over prices shifted one bucket later handles the suffix.
    """
    timeline = build_product_timeline(history)
    lagged = timeline.scan(
        history, old_price=lag_value("price"), old_at=lag_value("parsed_at")
    )
    # Only the last observation in a run of equal prices matters, and the next row has it via lag.
    changes = lagged.where(
        col("old_price").isNotNull() & ~col("price").eqNullSafe(col("old_price"))
    )
    is_drop = coalesce(col("price") < col("old_price"), lit(False))

    def bucket_start(time_column: str) -> Column:
        return unix_micros(time_column) - pmod(
            unix_micros(time_column), to_micros(span)
        )

    def bucketed_price(bucket_sort_key: Column) -> Column:
        return struct(bucket_sort_key.alias("era"), "old_price")

    changes = timeline.scan(
        changes, behind=running_min(bucketed_price(-bucket_start("old_at")))
    )
    # The lookback is inclusive, so a shifted price sorts after all drops with the same timestamp.
    shifted_row = struct(
        add_duration("old_at", span).alias("parsed_at"),
        lit(2**63 - 1).alias("obs_id"),
        lit(True),
    )
    drop_row = when(is_drop, struct(*OBSERVATION_ORDER, lit(False)))
    exploded = changes.select(
        "product_id",
        "price",
        "old_price",
        "behind",
        inline(array(drop_row, shifted_row)).alias(*OBSERVATION_ORDER, "is_moved"),
    ).where(col("is_moved").isNotNull())
    suffix_min = running_min(
        when(col("is_moved"), bucketed_price(bucket_start("parsed_at")))
    )
    recent_low = least(
        when(col("behind.era") == -bucket_start("parsed_at"), col("behind.old_price")),
        when(col("ahead.era") == bucket_start("parsed_at"), col("ahead.old_price")),
    )
    drops = timeline.scan(exploded, descending=True, ahead=suffix_min).where(
        "NOT is_moved"
    )
    return drops.select(
        "obs_id",
        "product_id",
        "old_price",
        col("price").alias("current_price"),
        recent_low.alias("recent_low"),
        coalesce(col("price") < recent_low, lit(True)).alias("is_real"),
    )
