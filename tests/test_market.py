"""Tests for the five market queries on a synthetic dataset small enough to verify by hand."""

import pytest

from pricetrail.jobs import questions
from pricetrail.operators import deals, dialogs, offers
from pricetrail.plans.constants import create_small_df
from pricetrail.sources.store import Store
from pricetrail.sources.tables import INTERACTIONS, PRICE_HISTORY, PRODUCTS
from tests.compare import assert_rows_equal, get_query_plan, collect_tuples
from tests.samples import at, write_data_folder

ABSENT = "absent"
PRICES_BY_PRODUCT = {
    (1, "MSI RTX 4060 8 ГБ"): [40000, 35000, 31000, 45000],
    (2, "Palit RTX 4060 8ГБ"): [32000, 32000, ABSENT, None],
    (3, "ASUS RTX 5070 12 ГБ"): [60000, None, 40000, ABSENT],
    (4, "MSI RTX 5090 48 гб"): [ABSENT, ABSENT, 300000, 290005],
    (5, "ZOTAC RTX 5080 16 ГБ"): [],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("market"),
        products=[
            (product_id, title, f"/p/{product_id}")
            for product_id, title in PRICES_BY_PRODUCT
        ],
        price_history=[
            (10 * product_id + day, product_id, price, at(days=day))
            for (product_id, _), prices in PRICES_BY_PRODUCT.items()
            for day, price in enumerate(prices)
            if price != ABSENT
        ],
    )


def collect_by_rank(df, *columns):
    return collect_tuples(df.orderBy("rank").select(*columns))


def test_stats_count_unpriced_products_and_round_half_up(spark, market):
    assert collect_tuples(questions.market_stats(spark, market)) == [(5, 90501)]


@pytest.mark.parametrize(
    "prices, mean",
    [([2**63 - 1] * 3 + [2**63 - 2], 2**63 - 1), ([-1, -2], -2), ([None], None)],
)
def test_mean_price_is_exact(spark, prices, mean):
    history_df = create_small_df(
        spark, [(1, 1, price, at()) for price in prices], PRICE_HISTORY.columns
    )
    stats_df = offers.compute_market_stats(
        create_small_df(spark, [], PRODUCTS.columns), history_df
    )
    assert collect_tuples(stats_df) == [(0, mean)]


@pytest.mark.parametrize(
    "wish, found",
    [
        ([40000], [2, 3]),
        (["300000"], [2, 3, 1]),
        ([31000], []),
        ([300000, "", "8 ГБ"], [1, 4]),
        ([300000, "PALIT"], [2]),
        ([300000, "m%i"], []),
    ],
)
def test_search_returns_cheapest_offers_by_latest_price(spark, market, wish, found):
    offers_df = questions.find_offers(spark, market, *wish)
    assert collect_by_rank(offers_df, "rank", "product_id") == list(enumerate(found, 1))


def test_discounts_exclude_drops_across_nulls_and_allow_multiple_per_product(
    spark, market
):
    discounts_df = questions.top_discounts(spark, market)
    assert collect_by_rank(discounts_df, "product_id", "discount") == [
        (4, 9995),
        (1, 5000),
        (1, 4000),
    ]


@pytest.mark.parametrize(
    "as_of, expected",
    [
        (None, [(1, 45000), (3, 40000), (4, 290005)]),
        (at(days=1), [(1, 35000), (2, 32000), (3, 60000)]),
    ],
)
def test_freshness_window_bounds_are_inclusive(spark, market, as_of, expected):
    fresh_df = offers.get_fresh_offers(*Store.open(spark, market).tables(), as_of)
    assert_rows_equal(fresh_df.select("product_id", "price"), expected)


def test_filters_are_pushed_down_and_top_n_avoids_full_sort(spark, market):
    fresh_df = offers.get_fresh_offers(*Store.open(spark, market).tables(), at(days=1))
    assert "GreaterThanOrEqual(parsed_at" in get_query_plan(fresh_df)
    assert "ReadSchema: struct<price:bigint>" in get_query_plan(
        questions.market_stats(spark, market)
    )
    search_plan = get_query_plan(questions.find_offers(spark, market, 40000))
    assert (
        "partial_max" in search_plan
        and "TakeOrderedAndProject" in search_plan
        and "Window" not in search_plan
    )


def test_deals_use_exclusive_bounds_and_rank_by_savings(spark):
    price_pairs = [(price, 100000.0) for price in (99999, 60001, 100000, 100001, 60000)]
    price_pairs += [(0, 0.0), (-5, -1.0), (270000, 300000.0), (30000, 40000.0)]
    schema = "product_id bigint, price bigint, predicted_price double"
    scored_df = create_small_df(
        spark, [(n, *pair) for n, pair in enumerate(price_pairs)], schema
    )
    deals_df = deals.best_deals(deals.with_savings(scored_df))
    assert collect_by_rank(deals_df, "price") == [
        (60001,),
        (270000,),
        (30000,),
        (-5,),
        (99999,),
    ]


def test_events_are_routed_by_dialog_state(spark):
    # Synthetic chats, one per user.
    chats = [
        "/find|45000|brand_msi|vram_8",
        "/find|45 000|/discounts|50000|brand_any|/stats|vram_any",
        "/find|45000|/find|70000|brand_asus|vram_12",
        "/find|45000|99|vram_8|brand_msi|brand_asus|vram_16|vram_12",
        "45000|brand_msi|vram_8",
        "/find|45000|brand_msi",
    ]
    events = [
        (
            100 * user_id + turn,
            user_id,
            at(),
            "callback" if "_" in text else "message",
            text,
        )
        for user_id, chat in enumerate(chats)
        for turn, text in enumerate(chat.split("|"))
    ]
    routed_df = dialogs.route(create_small_df(spark, events, INTERACTIONS.columns))
    assert_rows_equal(
        dialogs.completed_requests(routed_df).select(
            "user_id", "max_price", "brand", "vram"
        ),
        [
            (0, 45000, "msi", "8 ГБ"),
            (1, 50000, "", ""),
            (2, 70000, "asus", "12 ГБ"),
            (3, 45000, "msi", "16 ГБ"),
        ],
    )
    handlers = [
        row.handler
        for row in routed_df.where("user_id = 1").orderBy("event_id").collect()
    ]
    assert handlers == [
        "find",
        "bad_budget",
        "bad_budget",
        "budget",
        "brand",
        "stats",
        "vram",
    ]
