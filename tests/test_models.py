"""Tests for ML models: holdout accuracy, data leakage and save/load round trips."""

import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from pricetrail.functions.clock import WEEK, add_duration
from pricetrail.functions.titles import FEATURES, TitleRules, with_title_features
from pricetrail.jobs import modelling, questions
from pricetrail.models import evaluation, forecast, ranges
from pricetrail.models.forest import Forest, score, train, get_forest_stage
from pricetrail.models.registry import ModelNotFoundError, load_model
from pricetrail.models.title_words import fit_title_words
from pricetrail.models.training import NoTrainingDataError, with_fold, with_holdout
from pricetrail.operators.offers import latest_observation_time
from pricetrail.plans.constants import create_small_df
from pricetrail.plans.scratch import materialize
from pricetrail.queries import modelling as queries
from pricetrail.queries.collection import LOADED_LINKS_SQL, PRICED_LISTINGS_SQL
from pricetrail.queries.market import LATEST_OFFERS_SQL
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import Store
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY
from pricetrail.streaming import chat, scoring
from pricetrail.streaming.running import Pace, await_all
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    collect_tuples,
)
from tests.samples import at, make_edge_case_tables, write_data_folder, write_table

# For tests of the surrounding pipeline, where the forest's accuracy is not the focus.
SMALL_FOREST = Forest(n_trees=5, max_depth=6)
TRAINING_SCHEMA = "product_id bigint, brand string, is_ti int, vram_gb int, series string, price bigint"
LISTING_PRICES_SQL = f"SELECT obs_id, link, price FROM ({PRICED_LISTINGS_SQL})"


@pytest.fixture(scope="module")
def training(spark, medium_folder):
    return materialize(queries.training_set(spark, medium_folder))


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(spark, medium_folder, model_path):
    return modelling.train_price_model(spark, medium_folder, model_path)


def perturb_holdout_prices(training_df):
    perturbed_price = when(col("is_test"), col("price") * 7).otherwise(col("price"))
    return (
        with_holdout(training_df).withColumn("price", perturbed_price).drop("is_test")
    )


def test_holdout_is_uniform_20_percent_and_independent_of_partitioning(training):
    split_pdf = with_holdout(training).toPandas()
    half = len(split_pdf) // 2
    for subset in (
        split_pdf,
        split_pdf.nsmallest(half, "price"),
        split_pdf.nsmallest(half, "product_id"),
    ):
        assert abs(subset.is_test.sum() - 0.2 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )
    assert_rows_equal(
        with_holdout(training.repartition(5)), collect_tuples(with_holdout(training))
    )


def test_forest_outperforms_mean_baseline_on_holdout(trained):
    scored_pdf = score(trained.trial, trained.model).toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    train_mean = scored_pdf.price[~scored_pdf.is_test].mean()
    assert get_forest_stage(trained.model).getNumTrees == 100
    assert all(
        10 < tree.depth < 30 for tree in get_forest_stage(trained.model).trees[:10]
    )
    assert (scored_pdf.holdout_prediction.notna() == scored_pdf.is_test).all()
    assert trained.holdout_mae == pytest.approx(
        (test_pdf.price - test_pdf.holdout_prediction).abs().mean()
    )
    assert trained.holdout_mae < 0.4 * (test_pdf.price - train_mean).abs().mean()
    assert scored_pdf.predicted_price.between(
        scored_pdf.price.min(), scored_pdf.price.max()
    ).all()
    assert scored_pdf.groupby(list(FEATURES)).predicted_price.nunique().max() == 1


def test_holdout_prices_affect_only_final_fit(training):
    original = train(training, SMALL_FOREST)
    perturbed = train(perturb_holdout_prices(training), SMALL_FOREST)
    assert_rows_equal(
        perturbed.trial.drop("price"), collect_tuples(original.trial.drop("price"))
    )

    def get_mean_prediction(result):
        return score(training, result.model).agg(avg("predicted_price")).first()[0]

    assert get_mean_prediction(perturbed) > 1.5 * get_mean_prediction(original)


def test_training_accepts_single_product_and_raises_on_empty_input(spark):
    single_product_df = create_small_df(
        spark, [(1, "MSI", 0, 8, "4060", 30000)], TRAINING_SCHEMA
    )
    unseen_df = create_small_df(spark, [(2, "ASUS", 1, 16, "5090", 1)], TRAINING_SCHEMA)
    result = train(single_product_df, SMALL_FOREST)
    assert result.holdout_mae is None
    assert score(unseen_df, result.model).first().predicted_price == 30000
    with pytest.raises(NoTrainingDataError):
        train(single_product_df.limit(0), SMALL_FOREST)


def test_bootstrap_sampling_varies_trees_on_small_dataset(spark):
    rows = [(n, "MSI", n % 2, 8 + n, "4060", 30_000 + 1_000 * n) for n in range(10)]
    products_df = create_small_df(spark, rows, TRAINING_SCHEMA)
    model = Forest(n_trees=20).fit(products_df)
    distinct_trees = {
        tree.toDebugString.split("\n", 1)[1] for tree in get_forest_stage(model).trees
    }
    assert len(distinct_trees) > 15
    assert (
        score(products_df, model)
        .toPandas()
        .predicted_price.between(30_000, 39_000)
        .all()
    )


def test_scoring_uses_title_rules_from_training(spark, tmp_path):
    titles = ["ЗАРНИТЕК RX 9070XT", "MSI 9070 4060", "MSI RTX 4060", "A.B", "AxB", None]
    folder = write_data_folder(
        tmp_path,
        products=[(n, title, f"/p/{n}") for n, title in enumerate(titles)],
        price_history=[(n, n, 1_000 * (n + 1), at()) for n in range(4)],
    )
    rules = TitleRules(("MSI", "Зарнитек"), ("9070", "9070XT", "4060", "A.B"))
    scored_df = modelling.retarget(
        spark, folder, f"{folder}/model", rules, SMALL_FOREST
    )
    scored_df = scored_df.orderBy("product_id")
    assert collect_tuples(
        scored_df.select("brand", "series", "reclassified", "price")
    ) == [
        ("Зарнитек", "9070XT", True, 1_000),
        ("MSI", "9070", True, 2_000),
        ("MSI", "4060", False, 3_000),
        ("Other", "A.B", True, 4_000),
        ("Other", "Unknown", False, None),
        ("Other", "Unknown", False, None),
    ]
    prediction_cols = ["product_id", "predicted_price"]
    scored_offers_df = questions.score_fresh_offers(spark, folder, f"{folder}/model")
    assert_rows_equal(
        scored_offers_df.select(prediction_cols),
        collect_tuples(scored_df.select(prediction_cols))[:4],
    )
    unmatched_df = with_title_features(
        Store.open(spark, folder).products(), rules=TitleRules((), ())
    )
    assert collect_tuples(unmatched_df.select("brand", "series").distinct()) == [
        ("Other", "Unknown")
    ]


def test_reloaded_model_gives_identical_catalog_predictions(
    spark, medium_folder, model_path, trained
):
    scored_df = materialize(modelling.score_catalog(spark, medium_folder, model_path))
    assert_matches_sql(scored_df, medium_folder, "SELECT product_id FROM products")
    expected_df = trained.model.transform(scored_df.drop("predicted_price")).select(
        scored_df.columns
    )
    assert sorted(collect_tuples(scored_df)) == sorted(collect_tuples(expected_df))


def test_scores_are_unchanged_above_broadcast_threshold(
    training, trained, monkeypatch, tiny_slices
):
    expected = collect_tuples(score(training, trained.model))
    monkeypatch.setattr("pricetrail.models.forest.MAX_BROADCAST_KINDS", 0)
    assert_rows_equal(score(training, trained.model), expected)


def test_training_excludes_products_above_max_price(spark, awkward_folder, tmp_path):
    result = modelling.train_price_model(
        spark, awkward_folder, str(tmp_path), SMALL_FOREST, 40_000
    )
    expected_sql = f"FROM ({queries.TRAINING_SET_SQL}) WHERE price <= 40000"
    assert_matches_sql(result.trial, awkward_folder, expected_sql)


def test_missing_model_raises(spark, small_folder, tmp_path):
    for job in (questions.top_deals, modelling.score_catalog):
        with pytest.raises(ModelNotFoundError, match="train one first"):
            job(spark, small_folder, str(tmp_path))


def test_batch_and_chat_deals_return_best_fresh_offers(
    spark, medium_folder, model_path, trained, tmp_path
):
    scored_df = materialize(
        questions.score_fresh_offers(spark, medium_folder, model_path)
    )
    offers_sql = (
        f"SELECT * EXCLUDE (obs_id, parsed_at, is_fresh) FROM ({LATEST_OFFERS_SQL})"
    )
    assert_matches_sql(scored_df, medium_folder, f"{offers_sql} WHERE is_fresh")
    candidates = [
        (row.price - row.predicted_price, row.product_id)
        for row in scored_df.collect()
        if 0.6 * row.predicted_price < row.price < row.predicted_price
    ]
    expected = [
        (rank, product_id)
        for rank, (_, product_id) in enumerate(sorted(candidates)[:5], 1)
    ]
    assert len(expected) == 5
    deals_df = questions.top_deals(spark, medium_folder, model_path)
    assert_rows_equal(deals_df.select("rank", "product_id"), expected)

    # Synthetic chat message.
    messages = [(1, 1, at(), "message", "/ai")]
    events_path = write_table(tmp_path / "events.parquet", "interactions", messages)
    replies_path = str(tmp_path / "replies")
    chat.start_replies(
        spark, events_path, medium_folder, model_path, replies_path
    ).awaitTermination()
    assert_rows_equal(
        chat.read_replies(spark, replies_path).select("rank", "product_id"), expected
    )


def test_refresh_can_be_rerun_and_replaces_model(spark, small_folder, tmp_path):
    store_dir, model_dir, deals_dir = (
        str(tmp_path / name) for name in ("store", "model", "deals")
    )
    args = (
        spark,
        LISTINGS.path_in(small_folder),
        store_dir,
        model_dir,
        deals_dir,
        small_folder,
    )
    modelling.refresh(*args, forest=SMALL_FOREST)
    result = modelling.refresh(*args, forest=replace(SMALL_FOREST, n_trees=6))

    assert Store.open(spark, store_dir).version == 2
    assert get_forest_stage(load_model(spark, model_dir).pipeline).getNumTrees == 6
    assert Ledger(spark, model_dir).notes["holdout_mae"] == result.trained.holdout_mae
    assert [row.rank for row in result.deals.orderBy("rank").collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]
    priced_sql = f"FROM ({LOADED_LINKS_SQL}) WHERE n_prices > 0"
    assert result.trained.n_rows == len(fetch_sql_rows(small_folder, priced_sql))
    fresh_sql = f"""
        SELECT link, product_name, latest_price AS price {priced_sql}
        QUALIFY latest_at >= max(latest_at) OVER () - INTERVAL 24 HOURS
    """
    assert_matches_sql(result.appraised, small_folder, fresh_sql)


def test_overall_error_is_weighted_mean_of_segment_errors(training):
    errors_pdf = evaluation.error_by_segment(training, SMALL_FOREST).toPandas()
    total = errors_pdf[errors_pdf.series == "ALL"].squeeze()
    segments = errors_pdf[errors_pdf.series != "ALL"]
    assert total.n_products == segments.n_products.sum() == training.count()
    for metric in ("mae", "bias", "baseline_mae"):
        assert (segments[metric].isna() == (segments.n_test == 0)).all()
        weighted_mean = (segments[metric] * segments.n_test).sum() / total.n_test
        assert total[metric] == pytest.approx(weighted_mean)
    assert total.mae < 0.4 * total.baseline_mae


def test_tuning_saves_model_with_lowest_mae_depth(spark, medium_folder, tmp_path):
    errors_pdf = modelling.tune_price_model(
        spark, medium_folder, str(tmp_path), SMALL_FOREST
    ).toPandas()
    by_depth = errors_pdf.groupby("max_depth")
    assert (
        len(errors_pdf) == 9 and (by_depth.n_test.sum() == errors_pdf.n_rows[0]).all()
    )
    assert list(by_depth.mean_mae.first()) == pytest.approx(list(by_depth.mae.mean()))
    best_depth = by_depth.mae.mean().idxmin()
    assert list(errors_pdf.is_best) == list(errors_pdf.max_depth == best_depth)
    assert (
        get_forest_stage(load_model(spark, str(tmp_path)).pipeline).getMaxDepth()
        == best_depth
    )


def test_cross_validation_excludes_validation_fold_from_training(training, monkeypatch):
    original_fit = Forest.fit
    train_ids_by_model = {}
    fold_sizes = []

    def collect_ids(df):
        return {row.product_id for row in df.collect()}

    def spy_fit(config, df):
        model = original_fit(config, df)
        train_ids_by_model[model] = collect_ids(df)
        return model

    def spy_score(df, model):
        assert collect_ids(df) == collect_ids(training) - train_ids_by_model[model]
        fold_sizes.append(len(collect_ids(df)))
        return score(df, model)

    monkeypatch.setattr(Forest, "fit", spy_fit)
    monkeypatch.setattr(evaluation, "score", spy_score)
    _, final_model = evaluation.cross_validate_depth(
        training, depths=[2], forest=SMALL_FOREST
    )
    assert sorted(fold_sizes) == sorted(
        with_fold(training, 3).toPandas().fold.value_counts()
    )
    assert train_ids_by_model[final_model] == collect_ids(training)


def test_backtest_trains_up_to_cutoff_and_tests_on_next_week(spark, medium_folder):
    expected_sql = """
        WITH last_prices AS (
            SELECT cutoff, parsed_at > cutoff AS is_test,
                   last(price ORDER BY parsed_at, obs_id) AS price
            FROM price_history JOIN products USING (product_id),
                 (SELECT max(parsed_at) - to_days(unnest([7, 14, 21])) AS cutoff FROM price_history)
            WHERE price BETWEEN 1 AND 9999999 AND parsed_at <= cutoff + INTERVAL 7 DAYS
            GROUP BY cutoff, is_test, product_id)
        SELECT cutoff, count(*) FILTER (NOT is_test) AS n_train,
               count(*) FILTER (is_test) AS n_test,
               avg(abs(price - mean)) FILTER (is_test) AS baseline_mae
        FROM (SELECT *, avg(price) FILTER (NOT is_test) OVER (PARTITION BY cutoff) AS mean
              FROM last_prices)
        GROUP BY cutoff
    """
    report_df = evaluation.backtest(
        *Store.open(spark, medium_folder).tables(), forest=SMALL_FOREST
    )
    assert_matches_sql(report_df, medium_folder, expected_sql)
    assert report_df.where("mae < 0.4 * baseline_mae").count() == 3


def test_series_and_vram_dominate_feature_importance(training, trained):
    report_pdf = (
        evaluation.feature_importance(training, trained.model)
        .orderBy("rank")
        .toPandas()
    )
    importances = dict(zip(report_pdf.feature, report_pdf.importance))
    assert (
        importances.keys() == set(FEATURES)
        and report_pdf.importance.is_monotonic_decreasing
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["series"] + importances["vram_gb"] > 0.5


def test_prediction_intervals_cover_80_percent_of_holdout_without_leakage(training):
    ranges_df = ranges.fair_ranges(training)
    ranges_pdf = ranges_df.toPandas()
    is_covered = ranges_pdf[ranges_pdf.is_test].verdict == "within"
    assert (
        len(ranges_pdf) == training.count()
        and (ranges_pdf.low_price <= ranges_pdf.high_price).all()
    )
    assert abs(is_covered.mean() - 0.8) < 0.03 + 1 / math.sqrt(len(is_covered))
    assert (ranges_pdf.high_price - ranges_pdf.low_price).median() < np.ptp(
        ranges_pdf.price.quantile([0.1, 0.9])
    ) / 2
    perturbed_df = ranges.fair_ranges(perturb_holdout_prices(training))
    assert_rows_equal(
        perturbed_df.drop("price", "verdict"),
        collect_tuples(ranges_df.drop("price", "verdict")),
    )


def test_title_word_model_outperforms_four_feature_forest(
    spark, medium_folder, trained, tmp_path
):
    scored_pdf = modelling.train_title_word_model(
        spark, medium_folder, str(tmp_path)
    ).toPandas()
    assert (scored_pdf.price - scored_pdf.predicted_price)[
        scored_pdf.is_test
    ].abs().mean() < trained.holdout_mae
    unseen_rows = [
        (1, "Acme", 0, 2**31 - 1, "1", 0, None),
        (2, "MSI", 0, 0, "4060", 0, "x y"),
    ]
    unseen_df = create_small_df(
        spark, unseen_rows, f"{TRAINING_SCHEMA}, product_name string"
    )
    for row in load_model(spark, str(tmp_path)).pipeline.transform(unseen_df).collect():
        assert 0 < row.predicted_price < math.inf


def test_holdout_prices_do_not_leak_into_title_word_model(spark, tmp_path):
    products = [(n, f"MSI RTX 4060 word{n % 7}", f"/p/{n}") for n in range(80)]

    def train_and_predict(name, perturbed_ids):
        prices = [
            (n, n, (100 + n % 7) * (9 if n in perturbed_ids else 1), at())
            for n in range(80)
        ]
        folder = write_data_folder(
            tmp_path / name, products=products, price_history=prices
        )
        return modelling.train_title_word_model(spark, folder, f"{folder}/model").drop(
            "price"
        )

    expected = collect_tuples(train_and_predict("honest", ()))
    holdout_ids = {product_id for product_id, is_test, _ in expected if is_test}
    assert holdout_ids
    assert_rows_equal(train_and_predict("tampered", holdout_ids), expected)


def test_all_words_are_encoded_when_vocabulary_exceeds_code_count(spark):
    rows = [
        (n, "MSI", 0, 8, "4060", 100 + n, f"a{n // 3} b{n // 3}") for n in range(150)
    ]
    offers_df = create_small_df(spark, rows, f"{TRAINING_SCHEMA}, product_name string")
    for row in fit_title_words(offers_df, n_codes=16).transform(offers_df).collect():
        assert len(row.codes) == len(row.words)
        assert row.word_slots.numNonzeros() == len(set(row.codes))


def test_forecast_ranks_price_drops_higher_without_leakage(spark, medium_folder):
    history_df = PRICE_HISTORY.read_in(spark, medium_folder)
    forecast_df = forecast.forecast_price_drops(history_df)
    outcomes_sql = """
        SELECT product_id, last(p ORDER BY parsed_at, obs_id) FILTER (NOT later) AS price,
               last(p ORDER BY parsed_at, obs_id) FILTER (later) < price AS fell
        FROM (SELECT * RENAME (price AS p),
                     parsed_at > max(parsed_at) OVER () - INTERVAL 7 DAYS AS later
              FROM price_history)
        WHERE p BETWEEN 1 AND 9999999 GROUP BY product_id HAVING price IS NOT NULL
    """
    assert_matches_sql(forecast_df, medium_folder, outcomes_sql)
    positive_scores, negative_scores = (
        np.array(collect_tuples(forecast_df.where(outcome).select("fall_probability")))
        for outcome in ("fell", "NOT fell")
    )
    assert np.mean(positive_scores > negative_scores.T) > 0.6

    is_after_cutoff = col("parsed_at") > add_duration(
        latest_observation_time(history_df), -WEEK
    )
    perturbed_price = when(is_after_cutoff, col("obs_id") % 3).otherwise(col("price"))
    perturbed_df = history_df.withColumn("price", perturbed_price)
    assert_rows_equal(
        forecast.forecast_price_drops(perturbed_df).drop("fell"),
        collect_tuples(forecast_df.drop("fell")),
    )


def test_all_models_handle_null_titles_and_extreme_prices(
    spark, awkward_folder, tmp_path
):
    training_df = materialize(queries.training_set(spark, awkward_folder))
    prices = training_df.toPandas().price
    scored_pdf = score(training_df, SMALL_FOREST.fit(training_df)).toPandas()
    assert scored_pdf.predicted_price.between(prices.min(), prices.max()).sum() == len(
        prices
    )
    assert ranges.fair_ranges(training_df).where(
        "low_price <= high_price"
    ).count() == len(prices)
    word_predictions_df = modelling.train_title_word_model(
        spark, awkward_folder, str(tmp_path)
    )
    assert (
        word_predictions_df.where("predicted_price > 0").count()
        == prices.between(1, 9_999_999).sum()
    )
    probabilities = (
        queries.price_fall_forecast(spark, awkward_folder).toPandas().fall_probability
    )
    assert len(probabilities) and probabilities.between(0, 1).all()


def test_forecast_defaults_to_50_percent_without_training_examples(spark):
    history_df = create_small_df(
        spark, [(1, 1, 90, at()), (2, 1, 80, at(days=8))], PRICE_HISTORY.columns
    )
    assert collect_tuples(forecast.forecast_price_drops(history_df)) == [
        (1, 90, True, 0.5)
    ]
    assert collect_tuples(forecast.forecast_price_drops(history_df, weeks_back=0)) == [
        (1, 80, None, 2 / 3)
    ]


def test_deal_alerts_score_each_price_exactly_once(
    spark, awkward_folder, model_path, trained, tmp_path
):
    listings = make_edge_case_tables()["listings"]
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")
    for batch_id, rows in enumerate([listings[:400], listings[200:]]):
        write_table(f"{feed_dir}/{batch_id}.parquet", "listings", rows)
        scoring.start_deal_alerts(
            spark, feed_dir, model_path, output_dir
        ).awaitTermination()
    scored_df = scoring.read_scored_prices(spark, output_dir)
    assert_matches_sql(scored_df, awkward_folder, LISTING_PRICES_SQL)
    for row in scored_df.collect():
        assert row.benefit == row.predicted_price - row.price
        assert row.is_deal == (0 < row.benefit < 0.4 * row.predicted_price)


def make_listing_row(obs_id, price):
    return obs_id, "RTX 4060", "MSI RTX 4060", "/p/1", str(price), at(days=obs_id)


def test_scoring_continues_during_retraining_without_leakage(
    spark, tmp_path, monkeypatch
):
    feed_dir, store_dir, model_dir, output_dir = (
        tmp_path / name for name in ("feed", "store", "model", "output")
    )
    original_fit = Forest.fit
    fit_blocked = threading.Event()
    release_fit = threading.Event()

    def blocking_fit(config, df):
        model = original_fit(config, df)
        fit_blocked.set()
        assert release_fit.wait(120)
        return model

    def ingest_listing(obs_id, price):
        write_table(
            tmp_path / "next.parquet", "listings", [make_listing_row(obs_id, price)]
        )
        (tmp_path / "next.parquet").rename(feed_dir / f"{obs_id}.parquet")
        while Ledger(spark, str(store_dir)).version <= obs_id:
            scoring_query.processAllAvailable()

    monkeypatch.setattr(Forest, "fit", blocking_fit)
    feed_dir.mkdir()
    scoring_query, training_query = scoring.start_model_refresh(
        spark,
        *map(str, (feed_dir, store_dir, model_dir, output_dir)),
        Pace("100 milliseconds"),
        5,
        SMALL_FOREST,
    )
    try:
        ingest_listing(1, 100)
        assert fit_blocked.wait(120)
        ingest_listing(2, 200)
        release_fit.set()
        training_query.processAllAvailable()
        ingest_listing(3, 90)
    finally:
        release_fit.set()
        scoring_query.stop()
        training_query.stop()
    scored_df = scoring.read_scored_prices(spark, str(output_dir))
    assert_rows_equal(
        scored_df.select("obs_id", "model_version", "predicted_price", "is_deal"),
        [(1, 0, None, False), (2, 0, None, False), (3, 1, 100.0, True)],
    )


def test_live_market_returns_complete_replies_from_current_store_version(
    spark, tmp_path
):
    seed_folder = write_data_folder(
        tmp_path / "start",
        products=[(1, "MSI RTX 4060", "/p/1")],
        price_history=[(0, 1, 100, at())],
    )
    dir_names = ("feed", "events", "store", "model", "replies")
    feed_dir, events_dir, store_dir, model_dir, replies_dir = (
        str(tmp_path / name) for name in dir_names
    )
    modelling.refit_price_model(spark, seed_folder, model_dir, SMALL_FOREST)
    # Listing price and synthetic chat messages for each day.
    inputs_by_day = {
        1: (120, ["/search 110"]),
        2: (90, ["/search 110", "/discounts", "/stats", "/ai"]),
    }
    for day, (price, messages) in inputs_by_day.items():
        write_table(
            f"{feed_dir}/{day}.parquet", "listings", [make_listing_row(day, price)]
        )
        rows = [
            (10 * day + n, 1, at(days=day), "message", text)
            for n, text in enumerate(messages)
        ]
        write_table(f"{events_dir}/{day}.parquet", "interactions", rows)
        await_all(
            chat.start_live_market(
                spark,
                feed_dir,
                events_dir,
                store_dir,
                model_dir,
                replies_dir,
                Pace(),
                seed_folder,
            )
        )

    actual = {
        row.event_id: {
            name: value for name, value in row.asDict().items() if value is not None
        }
        for row in chat.read_replies(spark, replies_dir).collect()
    }
    offer = {
        "product_name": "MSI RTX 4060",
        "link": "/p/1",
        "price": 90,
        "store_version": 3,
    }
    expected = {
        10: {"status": "empty", "store_version": 2},
        20: offer,
        21: {**offer, "old_price": 120, "discount": 30},
        22: {"total_products": 1, "avg_price": 103},
        23: {**offer, "predicted_price": 100, "benefit": 10},
    }
    assert actual.keys() == expected.keys()
    assert all(
        fields.items() <= actual[event_id].items()
        for event_id, fields in expected.items()
    )
