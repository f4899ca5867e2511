"""Test every batch query against its reference SQL."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pricetrail.queries import chat, collection, history, market, modelling, requests
from tests.compare import assert_matches_sql, get_query_plan, run_sql
from tests.samples import make_edge_case_tables, write_data_folder

REFERENCE_SQL_BY_QUERY = {
    collection.screen_listings: collection.LISTING_VERDICTS_SQL,
    collection.ingest_report: collection.INGEST_REPORT_SQL,
    collection.unreadable_prices: collection.UNREADABLE_PRICES_SQL,
    collection.upsert_products: collection.MERGED_CATALOG_SQL,
    collection.ingest_listings: collection.LOADED_LINKS_SQL,
    collection.ingest_daily_runs: collection.DAILY_RUNS_SQL,
    collection.title_history: collection.TITLE_HISTORY_SQL,
    collection.stockout_spells: collection.STOCKOUT_SPELLS_SQL,
    collection.match_new_links: collection.BEST_TITLE_SIMILARITY_SQL,
    market.market_stats: market.MARKET_STATS_SQL,
    market.title_features: market.TITLE_FEATURES_SQL,
    market.latest_offers: market.LATEST_OFFERS_SQL,
    market.budget_search: market.BUDGET_SEARCH_SQL,
    market.facet_search: market.FACET_SEARCH_SQL,
    market.segment_price_cube: market.SEGMENT_PRICE_CUBE_SQL,
    market.cheapest_per_segment: market.CHEAPEST_PER_SEGMENT_SQL,
    market.peer_deals: market.PEER_DEALS_SQL,
    market.facet_match_audit: market.FACET_MATCH_AUDIT_SQL,
    market.duplicate_product_groups: market.DUPLICATE_PRODUCT_GROUPS_SQL,
    market.merge_duplicate_products: market.MERGED_LINKS_SQL,
    market.cheaper_duplicates: market.CHEAPER_DUPLICATES_SQL,
    market.validate_store: market.STORE_FINDINGS_SQL,
    history.price_drops: history.PRICE_DROPS_SQL,
    history.top_discounts: history.TOP_DISCOUNTS_SQL,
    history.discounts_against_recent_low: history.DISCOUNTS_AGAINST_RECENT_LOW_SQL,
    history.price_periods: history.PRICE_PERIODS_SQL,
    history.current_discounts: history.CURRENT_DISCOUNTS_SQL,
    history.daily_price_bars: history.DAILY_PRICE_BARS_SQL,
    history.daily_price_grid: history.DAILY_PRICE_GRID_SQL,
    history.time_weighted_prices: history.TIME_WEIGHTED_PRICES_SQL,
    history.chained_price_index: history.CHAINED_PRICE_INDEX_SQL,
    history.assortment_churn: history.ASSORTMENT_CHURN_SQL,
    history.repricing_pace: history.REPRICING_PACE_SQL,
    history.compact_history: history.COMPACT_HISTORY_SQL,
    history.price_outliers: history.PRICE_OUTLIERS_SQL,
    requests.normalize_requests: requests.VALID_REQUESTS_SQL,
    requests.answer_requests: requests.REQUEST_ANSWERS_SQL,
    requests.request_match_counts: requests.REQUEST_MATCH_COUNTS_SQL,
    requests.unmet_demand: requests.UNMET_DEMAND_SQL,
    requests.product_demand: requests.PRODUCT_DEMAND_SQL,
    requests.answer_requests_as_of: requests.REQUEST_ANSWERS_AS_OF_SQL,
    requests.stale_answers: requests.STALE_ANSWERS_SQL,
    requests.price_watch_first_hit: requests.PRICE_WATCH_FIRST_HIT_SQL,
    chat.route_interactions: chat.EVENT_HANDLERS_SQL,
    chat.completed_requests: chat.COMPLETED_REQUESTS_SQL,
    chat.answer_dialogs: chat.DIALOG_ANSWERS_SQL,
    chat.answer_search_commands: chat.SEARCH_COMMAND_ANSWERS_SQL,
    chat.replay_chat_replies: chat.PAST_REPLIES_SQL,
    chat.dialog_funnel: chat.DIALOG_FUNNEL_SQL,
    chat.user_retention: chat.USER_RETENTION_SQL,
    modelling.training_set: modelling.TRAINING_SET_SQL,
    modelling.encode_features: modelling.FEATURE_VECTORS_SQL,
    modelling.feature_drift: modelling.FEATURE_DRIFT_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_folder, query):
    assert_matches_sql(
        query(spark, small_folder), small_folder, REFERENCE_SQL_BY_QUERY[query]
    )


@parametrize_queries
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_folder, tiny_slices, monkeypatch, query
):
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    result_df = query(spark, awkward_folder)

    assert run_sql(awkward_folder, REFERENCE_SQL_BY_QUERY[query]).num_rows
    assert_matches_sql(result_df, awkward_folder, REFERENCE_SQL_BY_QUERY[query])
    for step_df in (*checkpointed_dfs, result_df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(step_df)
        )


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_matches_sql(
        query(spark, empty_folder), empty_folder, REFERENCE_SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize(
    "query", [requests.answer_requests_as_of, requests.price_watch_first_hit]
)
def test_handles_subsecond_and_far_future_request_timestamps(spark, tmp_path, query):
    tables = make_edge_case_tables()
    offsets = [timedelta(microseconds=n) for n in (0, 1, -1)] + [
        timedelta(days=100_000)
    ]
    tables["raw_requests"] = [
        (request_id, user_id, timestamp + offsets[request_id % 4], *criteria)
        for request_id, user_id, timestamp, *criteria in tables["raw_requests"]
    ]
    data_dir = write_data_folder(tmp_path, **tables)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])
