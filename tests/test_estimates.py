"""Compare approximate aggregations and iterative fits with exact single-node results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pricetrail.models import levels, regression
from pricetrail.operators.collection import frequent_links
from pricetrail.plans.constants import create_small_df
from pricetrail.queries import collection, history, modelling
from pricetrail.queries import dialect as sql
from pricetrail.queries.market import TITLE_FEATURES_SQL
from pricetrail.sources.tables import PRICE_HISTORY
from tests.compare import assert_rows_equal, fetch_sql_rows, collect_tuples
from tests.samples import at


@pytest.fixture(params=["medium_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_training_rows(folder, condition):
    columns = "brand, series, is_ti, vram_gb, price"
    statement = (
        f"SELECT {columns} FROM ({modelling.TRAINING_SET_SQL}) WHERE {condition}"
    )
    return fetch_sql_rows(folder, statement)


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, folder
):
    exact_sql = f"""
        SELECT series, {sql.week("parsed_at")}, list(price)
        FROM {sql.PRICED_OBSERVATIONS} JOIN ({TITLE_FEATURES_SQL}) USING (product_id) GROUP BY ALL
    """
    groups = {
        (series, week): np.array(prices)
        for series, week, prices in fetch_sql_rows(folder, exact_sql)
    }
    for series, week, n_prices, *quantiles in collect_tuples(
        history.approx_price_quantiles(spark, folder)
    ):
        prices = groups.pop((series, week))
        assert n_prices == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in prices
            assert (
                np.mean(prices < price) - 0.01
                <= probability
                <= np.mean(prices <= price) + 0.01
            )
    assert not groups


def test_approx_active_product_counts_are_within_five_percent(spark, folder):
    exact_sql = f"SELECT parsed_at::DATE, list(product_id) FROM {sql.PRICED_OBSERVATIONS} GROUP BY ALL"
    ids_by_day = dict(fetch_sql_rows(folder, exact_sql))
    approx_rows = collect_tuples(history.approx_active_products(spark, folder))
    assert_rows_equal(
        [row[:2] for row in approx_rows],
        [(day, len(ids)) for day, ids in ids_by_day.items()],
    )
    for day, _, *estimates in approx_rows:
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact_count = len(
                {
                    p
                    for d, ids in ids_by_day.items()
                    if 0 <= (day - d).days < window_days
                    for p in ids
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_frequent_links_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    link_expr = "if(id % 3 = 0, 'hot', if(id % 30 = 1, 'warm', string(id % 50021)))"
    listings_df = spark.range(300_000).selectExpr(
        "'RTX 4060' AS target", f"{link_expr} AS link"
    )
    rows_by_link = {row.link: row for row in frequent_links(listings_df).collect()}
    assert rows_by_link.keys() == {"hot", "warm"}
    assert rows_by_link["warm"].n_target == 300_000
    assert abs(rows_by_link["warm"].n_estimate - 10_000) <= 3_000


def test_approx_frequent_links_are_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT target, link, sum(count(*)) OVER (PARTITION BY target)::BIGINT, count(*)
        FROM listings WHERE link <> '' GROUP BY target, link
    """
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(collection.approx_frequent_links(spark, folder))
    }
    for *key, n_target, n in fetch_sql_rows(folder, exact_sql):
        if reported := estimates.pop(tuple(key), None):
            assert (
                reported[0] == n_target and abs(reported[1] - n) <= 0.01 * n_target <= n
            )
        else:
            assert n < 0.02 * n_target
    assert not estimates


def test_sigma_clipping_matches_numpy_reference(spark, folder):
    prices_by_segment = defaultdict(list)
    expected = []
    for _, series, is_ti, _, price in query_training_rows(folder, "price > 0"):
        prices_by_segment[series, is_ti].append(price)
    for segment, prices in prices_by_segment.items():
        inliers, n_passes = np.array(prices), 0
        while (
            is_outlier := abs((log_prices := np.log(inliers)) - log_prices.mean())
            > 3 * log_prices.std() + 1e-12
        ).any():
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        counts = len(prices), len(inliers), n_passes
        expected.append(
            (
                *segment,
                *counts,
                inliers.min(),
                inliers.max(),
                math.exp(log_prices.mean()),
            )
        )
    assert_rows_equal(modelling.clipped_segment_prices(spark, folder), expected)


def test_sigma_clipping_keeps_constant_prices_and_boundary_values(spark):
    prices = {
        "equal": [33333] * 7,
        "on": [1000] * 9 + [7000],
        "beyond": [1000] * 10 + [7000],
    }
    rows = [(series, 0, price) for series in prices for price in prices[series]]
    offers_df = create_small_df(spark, rows, "series string, is_ti int, price bigint")
    clipped_df = levels.sigma_clipped_prices(offers_df)
    assert_rows_equal(
        clipped_df.select("series", "n_kept"),
        [("equal", 7), ("on", 10), ("beyond", 10)],
    )


def test_price_tiers_match_reference_kmeans(spark, folder, tiny_slices):
    prices = np.sort([row[-1] for row in query_training_rows(folder, "price > 0")])
    expected = []
    if len(prices):
        log_prices, previous_labels = np.log(prices), None
        centroids = log_prices[
            [math.ceil(len(prices) * decile / 10) - 1 for decile in (1, 3, 5, 7, 9)]
        ]
        while not np.array_equal(
            labels := abs(log_prices[:, None] - centroids).argmin(axis=1),
            previous_labels,
        ):
            previous_labels = labels
            for n in set(labels):
                centroids[n] = log_prices[labels == n].mean()
        for n in set(labels):
            tier_prices = prices[labels == n]
            expected.append(
                (
                    n + 1,
                    len(tier_prices),
                    tier_prices[0],
                    tier_prices[-1],
                    math.exp(centroids[n]),
                )
            )
    assert_rows_equal(modelling.price_tiers(spark, folder), expected)


def test_price_premiums_match_closed_form_ridge_regression(spark, folder):
    rows = query_training_rows(folder, "price BETWEEN 1 AND 9999999 AND vram_gb > 0")
    feature_rows = [
        {
            "intercept": 1,
            "is_ti": ti,
            "log2_vram": math.log2(gb),
            f"brand={b}": 1,
            f"series={s}": 1,
        }
        for b, s, ti, gb, _ in rows
    ]
    expected = []
    if terms := sorted({term for row in feature_rows for term in row}):
        design = np.array(
            [[row.get(term, 0) for term in terms] for row in feature_rows]
        )
        penalty = np.diag([term != "intercept" for term in terms])
        log_prices = np.log([row[-1] for row in rows])
        weights = np.linalg.solve(design.T @ design + penalty, design.T @ log_prices)
        expected = zip(terms, np.exp(weights), np.count_nonzero(design, axis=0))
    assert_rows_equal(modelling.price_premiums(spark, folder), expected)


def test_fixed_effects_match_dummy_variable_regression(spark, small_folder):
    panel_sql = f"""
        SELECT product_id, {sql.week("parsed_at")}, ln(last(price ORDER BY parsed_at, obs_id))
        FROM price_history WHERE price BETWEEN 1 AND 9999999 GROUP BY ALL
    """
    product, week, log_prices = map(
        np.array, zip(*fetch_sql_rows(small_folder, panel_sql))
    )
    weeks, product_counts = np.unique(week, return_counts=True)
    design = np.hstack(
        [week[:, None] == weeks[1:], product[:, None] == np.unique(product)]
    )
    effects = [
        0,
        *np.linalg.lstsq(design.astype(float), log_prices)[0][: len(weeks) - 1],
    ]
    index_df = modelling.fixed_effects_price_index(spark, small_folder)
    assert_rows_equal(index_df, zip(weeks, product_counts, 100 * np.exp(effects)))


def test_price_index_is_null_for_weeks_disconnected_from_base_week(spark, empty_folder):
    prices = [(1, 100, 0), (1, 110, 1), (2, 50, 1), (2, 100, 4), (3, 70, 2), (3, 80, 3)]
    rows = [
        (n, product, price, at(weeks=week))
        for n, (product, price, week) in enumerate(prices)
    ]
    index_df = regression.fixed_effects_index(
        create_small_df(spark, rows, PRICE_HISTORY.columns)
    )
    weekly_index = [row.price_index for row in index_df.orderBy("week_start").collect()]
    assert weekly_index == pytest.approx([100, 110, None, None, 220])
    assert modelling.fixed_effects_price_index(spark, empty_folder).isEmpty()
