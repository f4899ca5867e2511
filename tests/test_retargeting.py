"""Test how the retargeting job reads the store. All titles and prices are synthetic."""

from pyspark.sql.functions import udf

from pricetrail.functions.titles import TitleRules
from pricetrail.jobs import modelling
from pricetrail.models.forest import Forest
from pricetrail.sources.store import Store
from tests.compare import assert_rows_equal
from tests.samples import at, write_data_folder


def test_training_and_scoring_share_one_history_scan(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path,
        products=[(1, "Quillon 9070", "a"), (2, "MSI 4060", "b"), (3, "MSI 9070", "c")],
        price_history=[(1, 1, 900, at()), (2, 1, 800, at(days=1)), (3, 2, 500, at())],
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
    rules = TitleRules(("MSI", "Quillon"), ("4060", "9070"))
    scored_df = modelling.retarget(
        spark, data_dir, f"{data_dir}/model", rules, Forest(n_trees=2)
    )
    assert_rows_equal(
        scored_df.select("product_id", "series", "reclassified", "price"),
        [(1, "9070", True, 800), (2, "4060", False, 500), (3, "9070", True, None)],
    )
    assert rows_read.value == 3
