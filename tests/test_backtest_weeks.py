"""Tests for how a backtest computes weekly prices. All titles and prices are synthetic."""

import re

from pricetrail.models import evaluation
from pricetrail.models.forest import Forest
from pricetrail.plans.scratch import materialize_measured
from pricetrail.sources.store import Store
from tests.compare import assert_rows_equal, get_query_plan
from tests.samples import at, write_data_folder


def test_weekly_prices_shuffle_only_on_product_id(spark, tmp_path, monkeypatch):
    observations = [
        (1, 50, 0),
        (1, 100, 7),
        (1, 150, 14),
        (1, 200, 14),
        (1, 0, 14),
        (1, 400, 28),
    ]
    observations += [(2, 600, 20), (2, None, 28), (9, 700, 28)]
    folder = write_data_folder(
        tmp_path,
        products=[(1, "MSI 4060", "a"), (2, "ASUS 5090", "b")],
        price_history=[
            (n, *row, at(days=day)) for n, (*row, day) in enumerate(observations)
        ],
    )
    plans = []

    def materialize_spy(df, **aggregates):
        plans.append(get_query_plan(df))
        return materialize_measured(df, **aggregates)

    monkeypatch.setattr(evaluation, "materialize_measured", materialize_spy)
    report = evaluation.backtest(
        *Store.open(spark, folder).tables(), forest=Forest(n_trees=2)
    )
    assert_rows_equal(
        report.drop("mae"),
        [
            (at(days=7), 1, 1, 100.0),
            (at(days=14), 1, 1, 400.0),
            (at(days=21), 2, 1, 0.0),
        ],
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plans[0])
    )
    assert set(shuffle_keys) == {"product_id"}
