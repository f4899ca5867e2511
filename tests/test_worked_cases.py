"""Query tests on small synthetic tables with hand-computed expected rows."""

import pytest

from pricetrail.operators import deals
from pricetrail.plans.constants import create_small_df
from pricetrail.queries import chat, collection, history, market, requests
from tests.compare import assert_rows_equal
from tests.samples import at, write_data_folder

PRODUCT_ROWS = [
    (1, "MSI RTX 4060 8 ГБ", "/p/1"),
    (2, "Palit RTX 4060 8 ГБ", "/p/2"),
    (3, "MSI RTX 5070 12 ГБ", "/p/3"),
    (4, "ASUS RTX 5070 12 ГБ", "/p/4"),
]
# (product_id, hour offset, price)
PRICE_EVENTS = [(1, 0, 100), (2, 0, 100), (3, 10, 90), (4, 10, 300)]
PRICE_EVENTS += [(1, 20, 120), (2, 30, None), (3, 40, 50)]
# (user_id, hour offset, budget, brand choice)
REQUEST_EVENTS = [
    (1, -1, "500", None),
    (1, 10, "500", None),
    (2, 24, "110", "brand_any"),
    (2, 35, "120", "brand_msi"),
    (3, 35, "95", "brand_asus"),
    (3, 35, "cheap", None),
]


def make_observation_rows(prices, unit="hours"):
    observations = (
        (product_id, price, at(**{unit: offset}))
        for product_id, offset, price in prices
    )
    return [(obs_id, *rest) for obs_id, rest in enumerate(observations)]


def make_chat_event_rows(*events):
    event_types = {False: "message", True: "callback"}
    return [
        (
            n,
            user_id,
            at(seconds=offset),
            event_types[payload.startswith(("brand_", "vram_"))],
            payload,
        )
        for n, (user_id, offset, payload) in enumerate(events)
    ]


@pytest.fixture
def run(spark, tmp_path):
    request_rows = [
        (n, user_id, at(hours=h), *filters, None)
        for n, (user_id, h, *filters) in enumerate(REQUEST_EVENTS)
    ]
    default_tables = {
        "products": PRODUCT_ROWS,
        "price_history": make_observation_rows(PRICE_EVENTS),
        "raw_requests": request_rows,
    }
    return lambda query, **overrides: query(
        spark, write_data_folder(tmp_path, **{**default_tables, **overrides})
    )


def test_answers_use_prices_as_of_request_time(run):
    assert_rows_equal(
        run(requests.answer_requests_as_of),
        [
            (1, 1, 3, 90, at(hours=10)),
            (1, 2, 1, 100, at()),
            (1, 3, 2, 100, at()),
            (2, 1, 3, 90, at(hours=10)),
            (2, 2, 2, 100, at()),
            (3, 1, 3, 90, at(hours=10)),
            (3, 2, 1, 120, at(hours=20)),
        ],
    )


def test_answer_is_stale_when_price_is_over_one_day_old(run):
    days = [at(days=day).date() for day in (-1, 0, 1)]
    expected = [
        (days[0], 1, 0, 0, None),
        (days[1], 1, 3, 0, 0.0),
        (days[2], 3, 4, 1, 0.25),
    ]
    assert_rows_equal(run(requests.stale_answers), expected)


def test_watch_triggers_on_first_matching_price_strictly_after_request(run):
    hits_df = run(requests.price_watch_first_hit).select(
        "request_id", "product_id", "price"
    )
    assert_rows_equal(
        hits_df, [(0, 1, 100), (1, 1, 120), (2, 3, 50), (3, 3, 50), (4, None, None)]
    )


def test_demand_counts_requests_users_and_impressions(run):
    expected = [
        (1, 120, 3, 2, 3),
        (2, 100, 3, 2, 3),
        (3, 50, 4, 2, 4),
        (4, 300, 2, 1, 0),
    ]
    assert_rows_equal(run(requests.product_demand), expected)


def test_discount_is_genuine_only_below_30_day_low(run):
    prices = [(1, 0, 80), (1, 29, 120), (1, 30, 90), (1, 31, 85)]
    prices += [(1, 70, 84), (1, 71, None), (1, 72, 9)]
    price_drops_df = run(
        history.discounts_against_recent_low,
        price_history=make_observation_rows(prices, "days"),
    )
    expected = [
        (2, 1, 120, 90, 80, False),
        (3, 1, 90, 85, 90, True),
        (4, 1, 85, 84, None, True),
    ]
    assert_rows_equal(price_drops_df, expected)


def test_replay_reconstructs_replies_as_of_event_time(run):
    seconds_per_hour = 3_600
    events = [
        (1, -1, "/stats"),
        (1, 10 * seconds_per_hour, "/stats"),
        (1, 39 * seconds_per_hour, "/discounts"),
    ]
    events += [
        (1, 40 * seconds_per_hour, "/discounts"),
        (2, 12 * seconds_per_hour, "/search 95"),
        (2, 0, "/search all"),
    ]
    replies_df = run(
        chat.replay_chat_replies, interactions=make_chat_event_rows(*events)
    ).drop("user_id")
    null_fields = [None] * 6
    assert_rows_equal(
        replies_df,
        [
            (0, "stats", "ok", 0, *null_fields, 4, None),
            (1, "stats", "ok", 0, *null_fields, 4, 148),
            (2, "discounts", "empty", 0, *null_fields, None, None),
            (3, "discounts", "ok", 1, *PRODUCT_ROWS[2], 50, 90, 40, None, None),
            (4, "search", "ok", 1, *PRODUCT_ROWS[2], 90, None, None, None, None),
            (5, "search", "bad_budget", 0, *null_fields, None, None),
        ],
    )


def test_deal_outcomes(spark):
    offers = [
        (n, f"/p/{n}", price, 100.0) for n, price in enumerate([80, 61, 70, 60, 100])
    ]
    offer_schema = "link string, price long"
    scored_df = create_small_df(
        spark, offers, f"product_id int, {offer_schema}, predicted_price double"
    )
    observed_prices = [
        (0, 80),
        (0, 81),
        (0, None),
        (0, 95),
        (1, 50),
        (3, None),
        (9, 10),
    ]
    rows = [
        (hour, f"/p/{n}", price, at(hours=hour))
        for hour, (n, price) in enumerate(observed_prices)
    ]
    later_listings_df = create_small_df(
        spark, rows * 2, f"obs_id long, {offer_schema}, parsed_at timestamp"
    )
    outcomes_df = deals.deal_outcomes(deals.with_savings(scored_df), later_listings_df)
    assert_rows_equal(
        outcomes_df.drop("price", "predicted_price"),
        [
            (0, 0.2, "deal", 4, at(hours=1), at(hours=2), 0.5, 0.5),
            (1, 0.39, "deal", 1, None, None, 0.5, 0.5),
            (2, 0.3, "deal", 0, None, None, 0.5, 0.5),
            (3, 0.4, "capped", 1, None, at(hours=5), 0.0, 1.0),
            (4, 0.0, "no_benefit", 0, None, None, None, None),
        ],
    )


def test_relisted_product_maps_to_cheapest_duplicate(run):
    products = [
        (1, "a", "/p/1"),
        (2, "B  b", "/p/1?from=ad"),
        (3, "b b", "/p/3"),
        PRODUCT_ROWS[3],
    ]
    expected = [(1, 120, 3, "/p/3", 70), (2, 100, 3, "/p/3", 50)]
    assert_rows_equal(run(market.cheaper_duplicates, products=products), expected)


def test_price_index_chains_matched_products_across_missing_day(run):
    prices = [
        (1, 0, 999),
        (1, 0.5, 100),
        (2, 0, 200),
        (1, 2, 200),
        (2, 2, 1_600),
        (2, 3, 800),
    ]
    prices += [(1, 3, 0), (1, 4, 7), (3, 2, 5)]
    index_df = run(
        history.chained_price_index, price_history=make_observation_rows(prices, "days")
    )
    expected = [
        ("4060", 0, 2, 0, 1.0, 100.0),
        ("4060", 2, 2, 2, 4.0, 400.0),
        ("4060", 3, 1, 1, 0.5, 200.0),
        ("4060", 4, 1, 0, 1.0, 200.0),
        ("5070", 2, 1, 0, 1.0, 100.0),
    ]
    assert_rows_equal(
        index_df,
        [(series, at(days=day).date(), *rest) for series, day, *rest in expected],
    )


def test_funnel_tracks_dialog_across_day_boundary(run):
    complete_dialog = ["/find", "5000", "brand_msi", "vram_8"]
    events = [
        (1, 10 * n, text)
        for n, text in enumerate(["/find", "a lot", "vram_8", *complete_dialog])
    ]
    events += [
        (2, 30_000 * n, text)
        for n, text in enumerate([*complete_dialog, "/find", "/discounts", "1"])
    ]
    funnel_df = run(chat.dialog_funnel, interactions=make_chat_event_rows(*events) * 2)
    first_day = at().date()
    second_day = at(days=1).date()
    assert_rows_equal(
        funnel_df,
        [(first_day, 3, 2, 2, 2, 1, 1, 45_015.0), (second_day, 1, 1, 0, 0, 0, 1, None)],
    )


def test_repricing_frequency_counts_repeat_observations_with_non_null_price(run):
    prices = make_observation_rows([*PRICE_EVENTS, (2, 50, 100)])
    monday = at(days=-3).date()
    expected = [("4060", monday, 2, 1, 0, 0.5), ("5070", monday, 1, 0, 1, 1.0)]
    assert_rows_equal(run(history.repricing_pace, price_history=prices), expected)


def test_unparsed_prices_are_classified_by_cause(run):
    cause_by_text = {
        "0": "implausible",
        " ": "missing",
        "Sold out": "notice",
        "from 5 ₽": "worded",
        "5,50 ₽": "signed_or_decimal",
        "5 ₽\n6 ₽": "two_prices",
        "５": "odd_digits_or_spaces",
    }
    indexed_texts = enumerate([*cause_by_text, "5 ₽"])
    listings = [
        (n, "RTX 4060", "RTX 4060", "/p/1", text, at()) for n, text in indexed_texts
    ]
    report_df = run(collection.unreadable_prices, listings=listings * 2)
    assert_rows_equal(
        report_df,
        [("RTX 4060", cause, 1, text) for text, cause in cause_by_text.items()],
    )
