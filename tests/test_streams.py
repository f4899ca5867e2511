"""Test that streams match batch results regardless of batching, ordering, replays or restarts."""

import random
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from pricetrail.operators.replies import summarize_replies
from pricetrail.plans.constants import create_small_df
from pricetrail.queries import streams as defined
from pricetrail.queries.chat import COMPLETED_REQUESTS_SQL
from pricetrail.queries.collection import MERGED_CATALOG_SQL, NEW_PRICES_SQL
from pricetrail.sources.ledger import Ledger
from pricetrail.sources.store import Store
from pricetrail.streaming import alerts, chat, loading, summaries
from pricetrail.streaming.results import settle
from pricetrail.streaming.running import Pace
from tests.compare import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.samples import TABLES_BY_NAME, at, make_edge_case_tables, write_table

SAMPLE_TABLES = make_edge_case_tables()
APPENDED_PRICES_SQL = f"""
SELECT obs_id, link, c.product_name, price, parsed_at
FROM ({NEW_PRICES_SQL}) JOIN ({MERGED_CATALOG_SQL}) c USING (link)
"""
_file_counter = count()


def write_input_batch(base_dir, name, rows):
    write_table(base_dir / name / f"{next(_file_counter)}.parquet", name, rows)


def deliveries(name):
    """Split a table into three roughly time-ordered batches and a fourth of random late rows."""
    rng = random.Random(name)
    time_index = [
        "timestamp" in column for column in TABLES_BY_NAME[name].columns.split(",")
    ].index(True)
    rows = sorted(SAMPLE_TABLES[name], key=lambda row: row[time_index])
    batches = [[], [], [], []]
    for row_index, row in enumerate(rows):
        batch_index = min(2, 3 * (row_index + rng.randrange(15)) // len(rows))
        batches[3 if rng.random() < 0.1 else batch_index].append(row)
    return batches


def run_stream_with_restarts(spark, base_dir, table_names, start_stream, *paths):
    """Write the input one batch at a time, restarting the stream for each batch."""
    for batches in zip(*map(deliveries, table_names)):
        for name, rows in zip(table_names, batches):
            write_input_batch(base_dir, name, rows)
        start_stream(
            spark, *(str(base_dir / name) for name in table_names), *paths
        ).awaitTermination()


# Job name -> (input tables, start function, read function, reference SQL).
STREAMING_JOBS = {
    "latest_prices": (
        ["price_history"],
        summaries.start_latest_prices,
        summaries.read_latest_prices,
        defined.LATEST_PRICES_SQL,
    ),
    "hourly_listings": (
        ["listings"],
        summaries.start_hourly_listings,
        summaries.read_hourly_listings,
        defined.HOURLY_LISTINGS_SQL,
    ),
    "price_drops": (
        ["listings"],
        alerts.start_price_drops,
        alerts.read_price_drops,
        defined.LISTING_PRICE_DROPS_SQL,
    ),
    "stale_offers": (
        ["price_history"],
        alerts.start_stale_offers,
        alerts.read_stale_offers,
        defined.STALE_OFFERS_SQL,
    ),
    "request_hits": (
        ["raw_requests", "listings"],
        alerts.start_request_hits,
        alerts.read_request_hits,
        defined.REQUEST_HITS_SQL,
    ),
    "completed_requests": (
        ["interactions"],
        chat.start_completed_requests,
        chat.read_completed_requests,
        COMPLETED_REQUESTS_SQL,
    ),
    "sessions": (
        ["interactions"],
        chat.start_sessions,
        chat.read_sessions,
        defined.USER_SESSIONS_SQL,
    ),
}


def assert_no_duplicate_keys(spark, output, *key_cols):
    """Assert that the raw final table, with no corrections applied, is non-empty with unique keys."""
    ledger = Ledger(spark, output)
    final_df = spark.read.parquet(
        *map(ledger.locate, ledger.parts(ledger.notes["results"]["name"]))
    )
    assert final_df.count() == final_df.select(*key_cols).distinct().count() > 0


FINAL_TABLE_KEYS = {
    "hourly_listings": ["target", "window_start"],
    "price_drops": ["obs_id"],
    "stale_offers": ["obs_id"],
    "request_hits": ["request_id"],
    "completed_requests": ["request_id"],
    "sessions": ["user_id", "last_at"],
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_matches_sql_with_late_data_and_restarts(
    spark, awkward_folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("pricetrail.sources.ledger.MAX_PARTS", 2)
    table_names, start_stream, read_output, reference_sql = STREAMING_JOBS[job]
    output = str(tmp_path / "output")
    run_stream_with_restarts(spark, tmp_path, table_names, start_stream, output)
    assert_matches_sql(read_output(spark, output), awkward_folder, reference_sql)
    if job in FINAL_TABLE_KEYS:
        settle(spark, output)
        assert_no_duplicate_keys(spark, output, *FINAL_TABLE_KEYS[job])
        assert_matches_sql(read_output(spark, output), awkward_folder, reference_sql)


@pytest.mark.parametrize(
    "query, definition",
    [
        (defined.stream_latest_prices, defined.LATEST_PRICES_SQL),
        (defined.stream_ingest_windows, defined.HOURLY_LISTINGS_SQL),
        (defined.stream_market_last_day, defined.MARKET_WINDOWS_SQL),
        (defined.stream_price_drops, defined.LISTING_PRICE_DROPS_SQL),
        (defined.stream_stale_offers, defined.STALE_OFFERS_SQL),
        (defined.stream_request_hits, defined.REQUEST_HITS_SQL),
        (defined.stream_completed_requests, COMPLETED_REQUESTS_SQL),
        (defined.stream_user_sessions, defined.USER_SESSIONS_SQL),
        (defined.answer_chat_stream, defined.CHAT_REPLIES_SQL),
        (defined.ingest_listings_stream, APPENDED_PRICES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_single_batch_matches_sql_with_hot_keys(
    spark, awkward_folder, tiny_slices, query, definition
):
    assert_matches_sql(query(spark, awkward_folder), awkward_folder, definition)


def test_replies_match_sql_with_late_events_and_restarts(
    spark, awkward_folder, tmp_path
):
    paths = awkward_folder, str(tmp_path / "no-model"), str(tmp_path / "replies")
    source = str(tmp_path / "interactions")
    single_file_trigger = Pace(files_per_batch=1)
    for batch_number, rows in enumerate(deliveries("interactions"), 1):
        write_input_batch(tmp_path, "interactions", rows)
        if batch_number % 2 == 0:
            chat.start_replies(
                spark, source, *paths, single_file_trigger
            ).awaitTermination()
    settle(spark, paths[-1])
    assert_no_duplicate_keys(spark, paths[-1], "event_id", "rank")
    replies_df = summarize_replies(chat.read_replies(spark, paths[-1]))
    assert_matches_sql(replies_df, awkward_folder, defined.CHAT_REPLIES_SQL)


def test_listing_ingest_keeps_latest_titles_and_stable_ids(
    spark, awkward_folder, tmp_path
):
    path = str(tmp_path / "store")
    initial_store = Store.open_or_create(spark, path, start_from=awkward_folder)
    run_stream_with_restarts(
        spark, tmp_path, ["listings"], loading.start_listing_ingest, path
    )

    store = Store.open(spark, path)
    appended_df = store.with_products(store.prices_added_since(initial_store))
    assert_matches_sql(appended_df, awkward_folder, APPENDED_PRICES_SQL)
    ids_by_link = dict(collect_tuples(store.products().select("link", "product_id")))
    assert (
        len(set(ids_by_link.values())) == len(ids_by_link) == store.products().count()
    )
    snapshot_df = (
        Store.open(spark, path, version=2).products().select("link", "product_id")
    )
    assert dict(collect_tuples(snapshot_df)).items() <= ids_by_link.items()


def test_page_collection_is_independent_of_batching(spark, awkward_folder, tmp_path):
    path = str(tmp_path / "store")
    for rows in reversed(deliveries("listing_pages")):
        write_input_batch(tmp_path, "listing_pages", rows)
    source = str(tmp_path / "listing_pages")
    loading.start_page_collection(
        spark, source, path, Pace(files_per_batch=2)
    ).awaitTermination()

    products_df, history_df = Store.open(spark, path).tables()
    actual_df = products_df.join(history_df, "product_id", "left").drop(
        "product_id", "obs_id"
    )
    single_batch_df = defined.collect_pages_stream(spark, awkward_folder)
    assert_rows_equal(
        actual_df.select(single_batch_df.columns), collect_tuples(single_batch_df)
    )


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that fails a stream between the sink and checkpoint commits, then restarts it."""
    original_commit = Ledger.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made-up crash")

    def run(start_stream, *args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Ledger, "commit", commit_and_crash)
            start_stream(*args).awaitTermination()
        start_stream(*args).awaitTermination()

    return run


def test_replayed_batch_is_not_double_counted(
    spark, awkward_folder, tmp_path, crash_after_commit
):
    source = str(tmp_path / "price_history")
    output = str(tmp_path / "output")
    for rows in (
        SAMPLE_TABLES["price_history"][::2],
        SAMPLE_TABLES["price_history"][1::2],
    ):
        write_input_batch(tmp_path, "price_history", rows)
        crash_after_commit(
            summaries.start_market_windows, spark, source, awkward_folder, output
        )
    windows_df = summaries.read_market_windows(spark, output)
    assert_matches_sql(windows_df, awkward_folder, defined.MARKET_WINDOWS_SQL)


@pytest.mark.parametrize("job", ["latest_prices", "hourly_listings", "price_drops"])
def test_batch_replay_is_idempotent(
    spark, awkward_folder, tmp_path, crash_after_commit, job
):
    (name,), start_stream, read_output, reference_sql = STREAMING_JOBS[job]
    output = str(tmp_path / "output")
    write_input_batch(tmp_path, name, SAMPLE_TABLES[name])
    crash_after_commit(start_stream, spark, str(tmp_path / name), output)
    assert_matches_sql(read_output(spark, output), awkward_folder, reference_sql)


def test_hourly_counts_use_state_store_and_count_late_rows_once(spark, tmp_path):
    source = str(tmp_path / "listings")
    output = str(tmp_path / "output")
    # The listings are synthetic. The second batch contains a duplicate and a very late row.
    for observations in ([(1, 0), (2, 40)], [(1, 0), (3, 0)]):
        rows = [
            (obs_id, None, "RTX 4060", "/p/1", "90", at(days=day))
            for obs_id, day in observations
        ]
        write_input_batch(tmp_path, "listings", rows)
        query = summaries.start_hourly_listings(spark, source, output)
        query.awaitTermination()

    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts == {"dedupe": 3, "stateStoreSave": 2}
    ledger = Ledger(spark, output)
    results = summaries.HOURLY_LISTINGS
    assert_rows_equal(ledger.read(results.final).select("n_listings"), [(1,)])
    assert_rows_equal(
        ledger.read(results.corrections).select("n_listings", "change"),
        [(1, -1), (2, 1)],
    )
    assert_rows_equal(
        summaries.read_hourly_listings(spark, output).select("n_listings"), [(1,), (2,)]
    )


def test_alert_is_finalized_by_watermark_and_corrected_by_late_row(spark, tmp_path):
    source = str(tmp_path / "listings")
    output = str(tmp_path / "output")
    results = alerts.PRICE_DROPS.results

    def process_batch(*prices):
        rows = [
            (day, "RTX 4060", "RTX 4060", "/p/1", text, at(days=day))
            for day, text in prices
        ]
        write_input_batch(tmp_path, "listings", rows)
        alerts.start_price_drops(
            spark, source, output, Pace(lateness_hours=72)
        ).awaitTermination()

    def read_rows(table, *extra_cols):
        return sorted(
            collect_tuples(
                Ledger(spark, output)
                .read(table)
                .select("obs_id", "discount", *extra_cols)
            )
        )

    process_batch((0, "100"), (4, "90"))
    assert (
        read_rows(results.provisional) == [(4, 10)] and read_rows(results.final) == []
    )
    # A late row within the watermark updates the alert before it is finalized.
    process_batch((2, "95"), (4, "90"), (40, "80"))
    assert (
        read_rows(results.final) == [(2, 5), (4, 5)]
        and read_rows(results.corrections) == []
    )
    process_batch((3, "85"), (41, "70"))
    assert read_rows(results.corrections, "change") == [(3, 10, 1), (4, 5, -1)]
    settle(spark, output, complete_before=at(days=41))
    assert read_rows(results.final) == [(2, 5), (4, 5), (40, 10)]
    current_alerts_df = alerts.read_price_drops(spark, output).select(
        "obs_id", "discount"
    )
    assert_rows_equal(current_alerts_df, [(2, 5), (3, 10), (40, 10), (41, 10)])


def test_very_late_row_recomputes_only_affected_key(spark, tmp_path):
    recomputed_rows = []

    def recording_compute(events_df):
        recomputed_rows[:] = collect_tuples(
            events_df.where("obs_id IS NOT NULL").select("product_id", "parsed_at")
        )
        return alerts.STALE_OFFERS.compute(events_df)

    job = replace(alerts.STALE_OFFERS, compute=recording_compute)
    ledger = Ledger(spark, str(tmp_path))

    def process_batch(*observations):
        rows = [
            (1000 * day + product, product, 500, at(days=day))
            for product, day in observations
        ]
        job.apply(
            ledger, create_small_df(spark, rows, job.events.columns), job.results.write
        )

    for days in (range(0, 30, 2), [30]):
        process_batch(*((product, day) for product in range(20) for day in days))
    process_batch((7, 3), (8, 31))
    # Product 7 is fully recomputed, product 8 resumes from its compacted state, and the other 18 are skipped.
    expected = [(7, day) for day in (3, *range(0, 31, 2))]
    expected += [(8, day) for day in (24, 26, 28, 30, 31)]
    assert_rows_equal(
        recomputed_rows, [(product, at(days=day)) for product, day in expected]
    )
    changelog = job.results.provisional
    changes_df = ledger.read_parts(changelog, ledger.parts(changelog.name)[2:])
    assert collect_tuples(changes_df.select("obs_id", "change")) == [(2007, -1)]


def test_stale_alert_fires_when_other_products_advance_event_time(spark, tmp_path):
    source = str(tmp_path / "price_history")
    output = str(tmp_path / "output")

    def get_stale_offers_after(*row):
        write_input_batch(tmp_path, "price_history", [row])
        alerts.start_stale_offers(spark, source, output).awaitTermination()
        return collect_tuples(alerts.read_stale_offers(spark, output))

    assert get_stale_offers_after(1, 1, 500, at(hours=0)) == []
    assert get_stale_offers_after(2, 2, 700, at(hours=24)) == []
    assert get_stale_offers_after(3, 2, None, at(hours=25)) == [
        (1, 1, 500, at(hours=24))
    ]
