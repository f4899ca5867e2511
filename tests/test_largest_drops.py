"""Tests for finding the largest price drops without a full sort. All prices are synthetic."""

import pytest

from pricetrail.operators import discounts
from pricetrail.queries.history import TOP_DISCOUNTS_SQL
from pricetrail.sources.store import Store
from tests.compare import assert_matches_sql
from tests.samples import at, write_data_folder


def assert_largest_drops(spark, tmp_path, price_series):
    """Assert that the top discounts match the reference SQL.

    Each series holds one product's daily prices. The first product is omitted from the catalog.
    """
    products = [(n, "RTX 4060", f"/p/{n}") for n in range(1, len(price_series))]
    history = [
        (100 * n + day, n, price, at(days=day))
        for n, daily_prices in enumerate(price_series)
        for day, price in enumerate(daily_prices)
    ]
    folder = write_data_folder(tmp_path, products=products, price_history=history)
    discounts_df = discounts.get_top_discounts(*Store.open(spark, folder).tables())
    assert_matches_sql(discounts_df, folder, TOP_DISCOUNTS_SQL)


def test_products_with_narrow_price_ranges_are_pruned_before_sorting(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []
    original_price_drops = discounts.price_drops

    def spy_price_drops(observations, timeline):
        sorted_row_counts.append(observations.count())
        return original_price_drops(observations, timeline)

    monkeypatch.setattr(discounts, "price_drops", spy_price_drops)
    assert_largest_drops(spark, tmp_path, [[9_000, 9_000 - n] for n in range(5_000)])
    assert sum(sorted_row_counts) <= 2_000


@pytest.mark.parametrize(
    "widest",
    [[1, 5_000], [900, None, 1], [1, 5_000, 4_950, 4_900, 4_850, 4_800, 4_750]],
)
def test_finds_drops_outside_widest_price_ranges_including_ties(
    spark, tmp_path, monkeypatch, widest
):
    monkeypatch.setattr(discounts, "FIRST_SEARCHED", 2)
    narrow_series = [[100, 50], [100, 49], [100, 51], [7]]
    assert_largest_drops(
        spark, tmp_path, [[9_000, 1], *narrow_series, widest, [-(2**62), 2**62]]
    )
