"""Test the skew-resistant plan primitives against naive reference implementations."""

import random
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, explode, lag, lead, lit

from pricetrail.operators import demand, dialogs, discounts, history
from pricetrail.operators.facets import FacetMatcher, per_facet, with_facet
from pricetrail.plans import scratch, timeline
from pricetrail.plans.components import connected_components
from pricetrail.plans.constants import create_small_df
from pricetrail.plans.crossing import find_next_at_or_below
from pricetrail.plans.intervals import TimeGrid
from pricetrail.plans.quantiles import compute_cumulative_counts, median
from pricetrail.plans.similarity import find_best_matches, generate_candidate_pairs
from pricetrail.plans.skew import SLICE_ROWS_SETTING, HotKeys, skew_join
from pricetrail.sources.tables import INTERACTIONS, PRICE_HISTORY
from tests.compare import assert_rows_equal, get_query_plan, collect_tuples
from tests.samples import at

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def skewed(spark, rng):
    values = [None, *range(9)]
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(40)]),
            rng.randrange(5),
            n,
            rng.choice(values),
        )
        for n in range(500)
    ]
    return create_small_df(
        spark, rows, "key bigint, time bigint, id bigint, value bigint"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_scan_matches_window_functions(skewed, descending):
    key_timeline = timeline.Timeline(skewed, ["key"], ["time", "id"])
    assert len(key_timeline.hot.sizes) == 2
    scanned_df = key_timeline.scan(
        skewed,
        descending=descending,
        a=timeline.lag_value("value"),
        b=timeline.lead_value("value"),
        c=timeline.running_sum("value"),
        d=timeline.running_min("value"),
        e=timeline.running_max("value"),
        f=timeline.total("value"),
    )
    direction = desc if descending else asc
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    window_cols = [
        func("value").over(window) for func in (lag, lead, F.sum, F.min, F.max)
    ]
    expected_df = skewed.select(
        "id", *window_cols, F.sum("value").over(Window.partitionBy("key"))
    )
    assert_rows_equal(scanned_df.select("id", *"abcdef"), collect_tuples(expected_df))


def test_hot_key_is_split_evenly_when_timestamps_tie(spark):
    spark.conf.set(SLICE_ROWS_SETTING, "2000")
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 9973) AS key", "7 AS time"
    )
    key_timeline = timeline.Timeline(df, ["key"], ["time", "id"])
    max_size_df = (
        key_timeline.sliced(df)
        .groupBy("key", key_timeline.slice_column)
        .count()
        .agg(F.max("count"))
    )
    assert max_size_df.first()[0] < 6000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (99, "d")], "key bigint, name string"
    )
    assert HotKeys.find(skewed, ["key"])
    assert_rows_equal(
        skew_join(skewed, lookup_df, ["key"], ["id"], how),
        collect_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_materialize_checkpoints_to_scratch_dir(spark):
    assert scratch.materialize(spark.range(3)).count() == 3
    scratch_dir = scratch.get_scratch_dir(spark).removeprefix("file:")
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_scratch_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
        scratch.get_scratch_dir(mock_spark)


def test_medians_are_exact(skewed):
    df = skewed.where("value IS NOT NULL").selectExpr("key", "value * id AS v")
    groups = defaultdict(list)
    for key, value in collect_tuples(df):
        groups[key].append(value)
    medians_df = (
        compute_cumulative_counts(df, ["key"], "v").groupBy("key").agg(median("v"))
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize(
    "unit", [timedelta(seconds=1), timedelta(microseconds=999_983)]
)
def test_grid_join_matches_timestamp_once_per_containing_interval(spark, rng, unit):
    def random_timestamp():
        return at() + unit * rng.randrange(-3, 2 ** rng.randrange(1, 19))

    timestamps = sorted({random_timestamp() for _ in range(60)})
    intervals = [
        (n, random_timestamp() + unit / 2 * (n % 2), random_timestamp())
        for n in range(80)
    ]
    points_df = create_small_df(spark, [[ts] for ts in timestamps], "at timestamp")
    grid = TimeGrid.fitting(points_df, "at")
    tick_ranges_df = create_small_df(
        spark, intervals, "n int, a timestamp, b timestamp"
    ).select(
        "n", grid.at_or_after("a").alias("start"), grid.at_or_after("b").alias("stop")
    )
    cells_df = points_df.withColumn(
        "cell", explode(grid.cells_around(grid.at_or_before("at")))
    )
    expected = [
        (n, ts) for n, start, end in intervals for ts in timestamps if start <= ts < end
    ]
    for ranges_df in (tick_ranges_df, grid.split_at_top_cells(tick_ranges_df)):
        assert_rows_equal(
            grid.cover(ranges_df).join(cells_df, "cell").select("n", "at"), expected
        )


def test_finds_next_value_at_or_below_bound_at_any_distance(spark, rng):
    def random_rows(n):
        ticks = [rng.randrange(2 ** rng.randrange(1, 20)) for _ in range(n)]
        return [(rng.randrange(2), tick, rng.randrange(60)) for tick in ticks]

    series = random_rows(200)
    probes = [(n, *row) for n, row in enumerate(random_rows(200))]
    result_df = find_next_at_or_below(
        create_small_df(spark, probes, "n int, key int, tick bigint, bound bigint"),
        create_small_df(spark, series, "key int, tick bigint, value bigint"),
        ["key"],
        last_tick=2**19,
    )
    matching_ticks = {
        n: [t for k, t, value in series if k == key and t > tick and value <= bound]
        for n, key, tick, bound in probes
    }
    assert_rows_equal(
        result_df.select("n", "tick"),
        [(n, min(ticks)) for n, ticks in matching_ticks.items() if ticks],
    )


def test_connected_components_of_chain_star_and_pair(spark, rng):
    chain = rng.sample(range(1000, 2000), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (-1, -2),
    ]
    groups = [chain, [500, *range(100, 160)], [-1, -2]]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_best_matches_are_exact_for_short_and_long_sets(spark, rng, threshold):
    vocabulary = [f"w{n}" for n in range(90)]
    base_sets = [
        rng.sample(vocabulary, size)
        for size in (1, 4, 5, 9, 12, 13, 14, 15, 17, 25, 60)
    ]

    def generate_variants(n):
        for _ in range(n):
            base_words = rng.choice(base_sets)
            sampled_words = rng.sample(
                base_words, max(0, len(base_words) - rng.randrange(4))
            )
            yield sorted({*sampled_words, *rng.sample(vocabulary, rng.randrange(4))})

    probes = list(generate_variants(150))
    targets = list(generate_variants(80))
    matches = find_best_matches(
        create_small_df(spark, enumerate(probes), "probe int, words array<string>"),
        create_small_df(spark, enumerate(targets), "target int, words array<string>"),
        threshold,
    ).collect()

    def jaccard(a, b):
        return len({*a} & {*b}) / max(len({*a, *b}), 1)

    best_scores = {
        n: max(jaccard(words, target) for target in targets)
        for n, words in enumerate(probes)
    }
    assert {row.probe: row.similarity for row in matches} == {
        n: similarity
        for n, similarity in best_scores.items()
        if similarity >= threshold
    }
    assert all(
        row.similarity == jaccard(probes[row.probe], targets[row.target])
        for row in matches
    )


@pytest.mark.parametrize("max_inline", [0, 9, 1000])
def test_inline_and_join_facet_matching_agree(spark, max_inline):
    long_name = "a very long and entirely made-up brand name"
    titles = [
        None,
        "",
        "MSI 8 ГБ",
        "msi 48 гб",
        "a:🔥 16 ГБ",
        long_name,
        long_name[:-1],
        "MSI 8 ГБ",
    ]
    brands = ["", "msi", "MSI", "%", ":🔥", "a", long_name]
    facet_filters = [
        (brand, vram) for brand in brands for vram in ("", "8 ГБ", " ГБ", "msi")
    ]
    requests_df = create_small_df(spark, facet_filters, "brand string, vram string")
    matcher = FacetMatcher(requests_df, max_inline)
    matched_df = matcher.match(
        create_small_df(spark, enumerate(titles), "n int, product_name string")
    )
    pairs_df = matcher.attach(with_facet(requests_df), per_facet(matched_df), ["brand"])
    expected = [
        (*facet_filter, n)
        for facet_filter in facet_filters
        for n, title in enumerate(titles)
        if all(text.lower() in (title or "").lower() for text in facet_filter)
    ]
    assert_rows_equal(pairs_df.select("brand", "vram", "n"), expected)


def test_long_facet_value_does_not_trigger_join(spark):
    requests_df = create_small_df(
        spark, [("msi", ""), ("x" * 1_000, "")], "brand string, vram string"
    )
    matched_df = FacetMatcher(requests_df).match(
        create_small_df(spark, [("MSI",)], "product_name string")
    )
    assert "Join" not in get_query_plan(matched_df)


def test_candidate_pairs_scale_linearly_for_titles_with_common_words(spark, rng):
    vocabulary = [f"w{n}" for n in range(120)]

    def count_candidates(n):
        targets = [rng.sample(vocabulary, 16) for _ in range(n)]
        probes = [
            targets[k][3:] if k % 2 else rng.sample(vocabulary, 16) for k in range(n)
        ]
        probes_df = create_small_df(
            spark, enumerate(probes), "probe int, words array<string>"
        )
        targets_df = create_small_df(
            spark, enumerate(targets), "target int, words array<string>"
        )
        probes_df = probes_df.withColumn("n_rare", lit(4))
        pairs = collect_tuples(
            generate_candidate_pairs(probes_df, targets_df, Fraction(4, 5))
        )
        assert {(k, k) for k in range(1, n, 2)} <= set(pairs)
        return len(pairs)

    spark.conf.set(SLICE_ROWS_SETTING, "1000")
    small_count = count_candidates(500)
    large_count = count_candidates(1_000)
    assert large_count < 2.4 * small_count and large_count < 1_000


def test_product_demand_profile_join_scales_linearly(spark, monkeypatch):
    original_join, row_counts = HotKeys.join, []

    def counting_join(hot_keys, rows, table, *args):
        result_df = original_join(hot_keys, rows, table, *args)
        row_counts.append(result_df.count() if "profile" in table.columns else 0)
        return result_df

    def count_joined_rows(n):
        row_counts.clear()
        requests_df = spark.range(20 * n).selectExpr(
            "id AS user_id",
            "100 * (id % 5) AS max_price",
            f"if(id < {n}, concat('<', id, '>'), 'msi') AS brand",
            "'' AS vram",
        )
        offers_df = spark.range(n).selectExpr(
            "id AS product_id",
            "concat('msi <', id, '>') AS product_name",
            "150L AS price",
        )
        demand.product_demand(requests_df, offers_df)
        return sum(row_counts)

    monkeypatch.setattr(HotKeys, "join", counting_join)
    assert 0 < count_joined_rows(60) <= 2.1 * count_joined_rows(30)


def count_plan_nodes(df, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", get_query_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "operator, table, n_orders",
    [
        (discounts.price_drops, PRICE_HISTORY, 1),
        (discounts.drops_against_recent_low, PRICE_HISTORY, 2),
        (history.price_periods, PRICE_HISTORY, 1),
        (dialogs.route, INTERACTIONS, 1),
    ],
)
def test_hot_key_plan_has_one_scan_and_one_shuffle_per_sort_order(
    spark, awkward_folder, operator, table, n_orders
):
    result_df = operator(table.read_in(spark, awkward_folder))
    assert "_slice" in get_query_plan(result_df)
    assert (
        count_plan_nodes(result_df, "Scan parquet"),
        count_plan_nodes(result_df, "Exchange"),
    ) == (1, n_orders)
