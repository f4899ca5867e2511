"""Test that store ingestion and maintenance are idempotent, atomic and safe to interrupt."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from pricetrail.jobs import backlog, upkeep
from pricetrail.operators.discounts import price_drops
from pricetrail.operators.listings import saved
from pricetrail.operators.offers import latest_prices
from pricetrail.operators.trends import estimate_active_products
from pricetrail.plans.constants import create_small_df
from pricetrail.queries import collection
from pricetrail.sources import ledger
from pricetrail.sources.ledger import ConcurrentWriteError, Ledger
from pricetrail.sources.store import QUARANTINE, Store, StoreNotFoundError
from pricetrail.sources.tables import LISTINGS, PRICE_HISTORY, SchemaError, Table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    collect_tuples,
)
from tests.samples import at, write_data_folder, write_table

COUNTS_TABLE = Table("counts", "name string, n bigint", key=("name",), newest="n")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


def fingerprint(directory):
    files = sorted(file for file in Path(directory).rglob("*") if file.is_file())
    return [(file, hashlib.sha1(file.read_bytes()).digest()) for file in files]


def inject_failure(patch, target, method_name, should_fail):
    original = getattr(target, method_name)

    def failing_method(*args, **kwargs):
        if should_fail(*args):
            raise OSError("made-up crash")
        return original(*args, **kwargs)

    patch.setattr(target, method_name, failing_method)


def test_upserts_replace_by_key_compact_parts_and_preserve_old_versions(
    spark, path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_PARTS", 3)
    for rows in (
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("a", 3), ("c", 1)],
        [("c", 2)],
        [("b", 5)],
    ):
        Ledger(spark, path).add(
            COUNTS_TABLE, create_small_df(spark, rows, COUNTS_TABLE.columns)
        )
    assert len(Ledger(spark, path).parts("counts")) == 2
    assert_rows_equal(
        Ledger(spark, path).read(COUNTS_TABLE), [("a", 3), ("b", 5), ("c", 2)]
    )
    assert_rows_equal(
        Ledger(spark, path, version=3).read(COUNTS_TABLE),
        [("a", 3), ("b", 1), ("c", 1)],
    )


def test_compacts_small_appends_without_rewriting_large_parts(spark, path, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_PARTS", 3)
    rows = [(n, 1, 10, at(days=n)) for n in range(15)]
    store = Store.open_or_create(spark, path)
    for batch in (rows[:10], *([row] for row in rows[10:])):
        store.add(PRICE_HISTORY, create_small_df(spark, batch, PRICE_HISTORY.columns))
    snapshot = Store.open(spark, path, version=3)
    parts = store.parts(PRICE_HISTORY.name)
    assert len(parts) == 3 and parts[0] == snapshot.parts(PRICE_HISTORY.name)[0]
    assert_rows_equal(store.history(), rows)
    assert_rows_equal(store.prices_added_since(snapshot), rows[11:])


def test_daily_summaries_reflect_appends_and_compaction(spark, path, tmp_path):
    store = Store.open_or_create(spark, path)

    def refresh_summaries():
        sketches_df = upkeep.summarize_days(spark, path, str(tmp_path / "summaries"))
        return collect_tuples(
            estimate_active_products(sketches_df).select("n_prices", "products_1d")
        )

    for obs_ids, expected in (([1, 2, 3], [(3, 1)]), ([4, 15], [(5, 2)])):
        rows = [(obs_id, obs_id // 10, 500, at()) for obs_id in obs_ids]
        store.add(PRICE_HISTORY, create_small_df(spark, rows, PRICE_HISTORY.columns))
        assert refresh_summaries() == expected
    upkeep.compact_history(spark, path)
    assert refresh_summaries() == [(3, 2)]


def test_rejects_concurrent_commit(spark, path):
    first_writer = Ledger(spark, path)
    second_writer = Ledger(spark, path)
    first_writer.commit(notes={"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(notes={"by": "second"})
    assert Ledger(spark, path).notes == {"by": "first"}


def test_raises_on_missing_store_and_schema_mismatch(spark, tmp_path):
    with pytest.raises(StoreNotFoundError, match="no products"):
        upkeep.validate_store(spark, str(tmp_path))
    write_table(tmp_path / "products.parquet", "products", [])
    assert Store.open(spark, str(tmp_path), partial=True).history().isEmpty()
    invalid_df = create_small_df(
        spark, [], "obs_id bigint, product_id bigint, price string"
    )
    invalid_df.write.parquet(PRICE_HISTORY.path_in(tmp_path))
    error_pattern = "price should be bigint but is string; parsed_at .* missing"
    with pytest.raises(SchemaError, match=error_pattern):
        upkeep.validate_store(spark, str(tmp_path))
    with pytest.raises(SchemaError, match=error_pattern):
        PRICE_HISTORY.stream(spark, PRICE_HISTORY.path_in(tmp_path))


def test_reads_narrow_integers_and_timestamp_ntz_as_declared_types(spark, path):
    select_list = "1 AS obs_id, 2 AS product_id, 3 AS price, timestamp_ntz '2026-01-01' AS parsed_at"
    spark.sql(f"SELECT {select_list}").write.parquet(path)
    assert collect_tuples(PRICE_HISTORY.read(spark, path)) == [(1, 2, 3, at())]


def test_collect_pages_applies_listings_in_fetch_and_card_order(
    spark, awkward_folder, tiny_slices
):
    titles = dict(
        fetch_sql_rows(awkward_folder, "SELECT link, product_name FROM products")
    )
    existing_links = set(titles)
    prices = defaultdict(list)
    history_sql = """
        SELECT link, product_name, price, parsed_at
        FROM price_history JOIN products USING (product_id)
        ORDER BY parsed_at, obs_id
    """
    listings_df = saved(collection.extract_listings(spark, awkward_folder))
    listings_df = listings_df.orderBy("fetched_at", "page_id", "card_no")
    observations = collect_tuples(
        listings_df.select("link", "product_name", "price", "fetched_at")
    )
    for link, title, price, timestamp in (
        fetch_sql_rows(awkward_folder, history_sql) + observations
    ):
        titles[link] = title
        if price is not None:
            prices[link].append((price, timestamp))

    def get_latest_price(link):
        return max(reversed(prices[link]), key=lambda obs: obs[1], default=(None, None))

    assert_rows_equal(
        collection.collect_pages(spark, awkward_folder).drop("product_id"),
        [
            (k, title, k not in existing_links, len(prices[k]), *get_latest_price(k))
            for k, title in titles.items()
        ],
    )


def test_daily_runs_resume_after_failure(spark, awkward_folder, path, monkeypatch):
    args = spark, LISTINGS.path_in(awkward_folder), path, awkward_folder
    failure_conditions = {
        "write": lambda _, table, df: table is PRICE_HISTORY,
        "commit": lambda store: store.version == 9,
    }
    for method_name, should_fail in failure_conditions.items():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
            inject_failure(patch, Ledger, method_name, should_fail)
            backlog.ingest_daily_runs(*args)
        store = Store.open(spark, path)
        appended_df = store.prices_added_since(Store.open(spark, path, version=1))
        assert appended_df.join(store.products(), "product_id", "anti").isEmpty()

    runs_df = backlog.ingest_daily_runs(*args)
    assert_matches_sql(runs_df, awkward_folder, collection.DAILY_RUNS_SQL)
    backlog.ingest_daily_runs(*args)
    store, last_run = Store.open(spark, path), runs_df.orderBy("run_date").collect()[-1]
    assert store.version == 1 + runs_df.count()
    assert [df.count() for df in store.tables()] == [
        last_run.catalog_rows,
        last_run.history_rows,
    ]
    titles_sql = f"SELECT link, product_name FROM ({collection.MERGED_CATALOG_SQL})"
    assert_matches_sql(store.products(), awkward_folder, titles_sql)


def test_compaction_preserves_price_drops_and_latest_prices(
    spark, awkward_folder, path
):
    compacted_df = upkeep.compact_history(spark, path, awkward_folder).history()
    original_df = Store.open(spark, path, version=1).history()
    assert compacted_df.count() < original_df.count()
    for transform in (price_drops, latest_prices):
        assert_rows_equal(
            transform(compacted_df), collect_tuples(transform(original_df))
        )
    assert_rows_equal(
        upkeep.compact_history(spark, path).history(), collect_tuples(compacted_df)
    )


def test_quarantine_and_cleaned_history_account_for_all_rows(
    spark, awkward_folder, path
):
    store = upkeep.quarantine_outliers(spark, path, awkward_folder)
    combined_df = store.history().unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    assert_matches_sql(combined_df, awkward_folder, "FROM price_history")


def listing(obs_id, price_text, timestamp, link="/p/1"):
    return obs_id, "RTX 4060", "RTX 4060", link, price_text, timestamp


def test_late_listings_are_ingested_in_additional_run(spark, tmp_path, path):
    source = str(tmp_path / "feed")
    listings = [
        listing(n, "100", at(hours=hour)) for n, hour in enumerate([1, 2, 24], 1)
    ]
    for batch_number, rows in enumerate([listings[:1], listings, []]):
        write_table(f"{source}/{batch_number}.parquet", "listings", rows)
        runs_df = backlog.ingest_daily_runs(spark, source, path)
    store = Store.open(spark, path)
    assert_rows_equal(store.history().select("obs_id"), [(1,), (2,), (3,)])
    first_day = at().date()
    second_day = at(days=1).date()
    assert_rows_equal(
        runs_df, [(first_day, 2, 2, 1, 0, 2, 1, 2), (second_day, 1, 1, 0, 0, 1, 1, 3)]
    )
    assert store.version == 4
