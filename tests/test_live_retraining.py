"""Tests for incremental reads in streaming scoring and retraining. All data is synthetic."""

from pricetrail.models.forest import Forest
from pricetrail.models.training import NoTrainingDataError
from pricetrail.operators.listings import saved
from pricetrail.sources.store import Store
from pricetrail.sources.tables import PRICE_HISTORY
from pricetrail.streaming import scoring
from pricetrail.streaming.following import IncrementalPriceReader
from pricetrail.streaming.running import Pace
from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import at, write_data_folder

PRODUCT_ROWS = [(n, "MSI RTX 4060", f"/p/{n}") for n in (1, 2, 3)]
PRICE_HISTORY_ROWS = [(1, 1, 100, at(days=1)), (2, 2, 200, at(days=1))]


def create_store(spark, tmp_path):
    seed_folder = write_data_folder(
        tmp_path / "origin", products=PRODUCT_ROWS, price_history=PRICE_HISTORY_ROWS
    )
    return Store.open_or_create(spark, str(tmp_path / "store"), start_from=seed_folder)


def write_price_history(store, rows):
    return store.write(
        PRICE_HISTORY, store.spark.createDataFrame(rows, PRICE_HISTORY.columns)
    )


def test_retraining_reads_full_history_only_once(spark, tmp_path, monkeypatch):
    store = create_store(spark, tmp_path)
    original_history = Store.history
    training_prices = []
    versions_read = []

    def fake_fit(_, training):
        training_prices.append(
            dict(collect_tuples(training.select("product_id", "price")))
        )
        raise NoTrainingDataError

    monkeypatch.setattr(Forest, "fit", fake_fit)
    monkeypatch.setattr(
        Store,
        "history",
        lambda self: versions_read.append(self.version) or original_history(self),
    )
    monkeypatch.setattr(
        Pace, "for_each_batch", lambda self, stream, handle, checkpoint: handle
    )
    retrain = scoring.start_retraining(spark, str(store.root), str(tmp_path / "model"))
    retrain(spark.range(1), 0)
    newer_row = (3, 1, 90, at(days=2))
    late_row = (4, 2, 250, at())
    null_price_row = (5, 2, None, at(days=3))
    store.commit(
        add=[
            write_price_history(
                store, [newer_row, late_row, null_price_row, (6, 3, 300, at())]
            )
        ]
    )
    retrain(spark.range(1), 1)
    assert training_prices == [{1: 100, 2: 200}, {1: 90, 2: 200, 3: 300}]
    assert versions_read == [1]


def test_latest_prices_exclude_rows_removed_by_overwrite(spark, tmp_path):
    store = create_store(spark, tmp_path)
    reader = IncrementalPriceReader()
    reader.get(store)
    store.commit(replace=[write_price_history(store, [(0, 1, 120, at())])])
    assert_rows_equal(reader.get(store).select("product_id", "price"), [(1, 120)])
