"""Tests that catalog scoring avoids repeated scans. All titles and prices are synthetic."""

from pyspark.sql.functions import udf

from pricetrail.jobs import modelling
from pricetrail.models.forest import Forest
from pricetrail.queries.modelling import score_catalog
from pricetrail.sources.store import Store
from tests.compare import assert_rows_equal
from tests.samples import at, write_data_folder


def test_scoring_scans_products_once(spark, tmp_path, monkeypatch):
    folder = write_data_folder(
        tmp_path,
        products=[(1, "MSI 4060 Ti 16 ГБ", "a"), (2, None, "b")],
        price_history=[(1, 1, 900, at())],
    )
    modelling.refit_price_model(spark, folder, f"{folder}/model", Forest(n_trees=2))
    rows_read = spark.sparkContext.accumulator(0)
    original_products = Store.products

    @udf("boolean", useArrow=False)
    def count_row(_):
        rows_read.add(1)
        return True

    counting_filter = count_row.asNondeterministic()("product_id")
    monkeypatch.setattr(
        Store, "products", lambda store: original_products(store).where(counting_filter)
    )
    assert_rows_equal(
        modelling.score_catalog(spark, folder, f"{folder}/model"),
        [
            (1, "MSI", 1, 16, "4060", False, 900, 900.0),
            (2, "Other", 0, 8, "Unknown", False, None, 900.0),
        ],
    )
    assert rows_read.value == 2


def test_training_and_scoring_share_one_history_scan(spark, tmp_path, monkeypatch):
    folder = write_data_folder(
        tmp_path,
        products=[(1, "MSI 4060 Ti 16 ГБ", "a"), (2, None, "b")],
        price_history=[(1, 1, 800, at()), (2, 1, 900, at()), (3, 1, None, at(days=1))],
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_history = Store.history

    @udf("boolean", useArrow=False)
    def count_row(_):
        rows_read.add(1)
        return True

    counting_filter = count_row.asNondeterministic()("obs_id")
    monkeypatch.setattr(
        Store, "history", lambda store: original_history(store).where(counting_filter)
    )
    assert_rows_equal(
        score_catalog(spark, folder),
        [
            (1, "MSI", 1, 16, "4060", 900, 900.0),
            (2, "Other", 0, 8, "Unknown", None, 900.0),
        ],
    )
    assert rows_read.value == 3
