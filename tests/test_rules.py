"""Test the row-level price, title, relevance and request rules on synthetic edge cases."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from pricetrail.functions.clock import utc_day, utc_week
from pricetrail.functions.prices import parse_price
from pricetrail.functions.titles import with_title_features
from pricetrail.operators.listings import validate_listings
from pricetrail.operators.requests import normalize
from pricetrail.operators.search import BudgetError, parse_budget
from pricetrail.plans.constants import create_small_df
from pricetrail.sources.tables import RAW_REQUESTS
from tests.compare import assert_rows_equal
from tests.samples import START_TIME


def test_parses_price_strings(spark):
    cases = {
        "45 999 ₽": 45999,
        "\n7 500 ₽\t": 7500,
        " 300 ₽": 300,
        "0 ₽": 0,
        "45 999 ₽49 999": 4599949999,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "7": 7,
    }
    unparseable = [
        "45 999 ₽\n49 999",
        "45 999 ₽",
        "от 45 999 ₽",
        "459.99",
        "-5",
        "+5",
        "１２",
    ]
    cases |= dict.fromkeys([*unparseable, "9223372036854775808", "₽", "", None])
    texts_df = create_small_df(spark, [[text] for text in cases], "text string")
    assert_rows_equal(texts_df.select("text", parse_price("text")), cases.items())


def test_extracts_title_features(spark):
    cases = [
        ("MSI RTX 5070 Ti Gaming 16 ГБ", "MSI", 1, 16, "5070"),
        ("GIGABYTE RTX 4060 12ГБ", "Gigabyte", 0, 12, "4060"),
        ("Palit RTX 4060Ti 16 GB", "Palit", 0, 8, "4060"),
        ("ASUS RTX 5090 vs MSI 4060 32 ГБ", "MSI", 0, 32, "5090"),
        ("ПК 64 ГБ ZOTAC RTX 5080 16 ГБ", "ZOTAC", 0, 64, "5080"),
        ("KFA2 RTX 5070 Ti, 16 гб", "KFA2", 0, 8, "5070"),
        ("Acme 140600 TI", "Other", 1, 8, "4060"),
        ("Colorful RTX 3050 6 ГБ", "Colorful", 0, 6, "Unknown"),
        ("Pegasus 99999999999 ГБ 12 ГБ", "ASUS", 0, 8, "Unknown"),
        ("", "Other", 0, 8, "Unknown"),
        (None, "Other", 0, 8, "Unknown"),
    ]
    titles_df = create_small_df(
        spark, [case[:1] for case in cases], "product_name string"
    )
    assert_rows_equal(with_title_features(titles_df), cases)


def test_assigns_listing_validation_status(spark):
    cases = [
        ("RTX 4060", "Cable for RTX 4060", "/p/1", "500 ₽", 500, "priced"),
        (" RTX  4060 Ti", "RTX4060", "/p/1", "Нет в наличии", None, "unpriced"),
        ("RTX 4060", "RTX 4060", "", "500", 500, "no_link"),
        ("RTX 4060", "RTX 4060", None, None, None, "no_link"),
        ("RTX 5070", "RTX 4060", None, "500", 500, "irrelevant"),
        ("RTX", "RTX 4060", "/p/1", "500", 500, "irrelevant"),
        ("GeForce RTX", "rtx 4060", "/p/1", "500", 500, "irrelevant"),
        ("RTX 4060", None, "/p/1", "500", 500, "irrelevant"),
    ]
    schema = "target string, product_name string, link string, price_text string"
    assert_rows_equal(
        validate_listings(create_small_df(spark, [case[:4] for case in cases], schema)),
        cases,
    )


def test_validates_requests_and_normalizes_facets(spark):
    raw_rows = [
        ("045000", "brand_msi", "vram_8"),
        ("0", "brand_any", "vram_any"),
        ("1", None, "8"),
        ("2", "brand_ANY", "vram_16_old"),
        ("3", "brand_", "vram_"),
        *[
            (budget, None, None)
            for budget in (None, "", " 5", "5\n", "+5", "５", "9" * 20)
        ],
    ]
    requests_df = create_small_df(
        spark, [(1, 1, START_TIME, *row) for row in raw_rows], RAW_REQUESTS.columns
    )
    assert_rows_equal(
        normalize(requests_df).select("max_price", "brand", "vram"),
        [
            (45000, "msi", "8 ГБ"),
            (0, "", ""),
            (1, "", ""),
            (2, "ANY", "16 ГБ"),
            (3, "", " ГБ"),
        ],
    )


@pytest.mark.parametrize(
    "budget", ["", "40 000", "-1", -1, "4e4", 4.5, "５", "7\n", "9" * 19, None]
)
def test_rejects_invalid_budget(budget):
    with pytest.raises(BudgetError):
        parse_budget(budget)


def test_day_and_week_boundaries_use_utc(spark):
    cases = [
        (datetime(2026, 1, 5, tzinfo=UTC), date(2026, 1, 5), date(2026, 1, 5)),
        (
            datetime(2026, 1, 4, 23, 59, 59, 999999, UTC),
            date(2026, 1, 4),
            date(2025, 12, 29),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    ]
    timestamps_df = create_small_df(spark, [case[:1] for case in cases], "at timestamp")
    assert_rows_equal(
        timestamps_df.select("at", utc_day("at"), utc_week(col("at"))), cases
    )
