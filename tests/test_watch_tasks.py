"""Tests that partition size stays bounded when matching open requests against many prices."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pricetrail.operators import watches
from pricetrail.plans.constants import create_small_df
from pricetrail.sources.tables import PRICE_HISTORY, PRODUCTS
from tests.compare import assert_rows_equal
from tests.samples import at

pytestmark = pytest.mark.usefixtures("tiny_slices")

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, max_price bigint, brand string, vram string"


@pytest.fixture
def largest_task(monkeypatch):
    """Return a function that counts rows in the largest partition of the first `per_facet` input."""
    per_facet_spy = Mock(wraps=watches.per_facet)
    monkeypatch.setattr(watches, "per_facet", per_facet_spy)

    def get_max_partition_size():
        input_df = per_facet_spy.call_args_list[0].args[0]
        return (
            input_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    return get_max_partition_size


@pytest.mark.parametrize("apart", [1, 0])
def test_listing_aggregation_bounds_partition_size(
    spark, monkeypatch, largest_task, apart
):
    monkeypatch.setattr(watches, "LISTINGS_PER_TASK", 50, raising=False)
    rows = [
        (n, "MSI 8", f"/p/{n}", 1_000 - n, at(minutes=n * apart)) for n in range(1_000)
    ]
    schema = "obs_id bigint, product_name string, link string, price bigint, parsed_at timestamp"
    requests_df = create_small_df(
        spark, [(1, at(), 300, "msi", ""), (2, at(), 300, "asus", "")], REQUEST_SCHEMA
    )
    hits_df = watches.find_hits_in_window(
        requests_df, create_small_df(spark, rows, schema)
    )
    assert_rows_equal(
        hits_df.select("request_id", "n_hits", "obs_id", "price"), [(1, 300, 999, 1)]
    )
    assert largest_task() <= 100


@pytest.mark.parametrize("last_request", [at(days=9), at()])
def test_first_hit_search_bounds_partition_size(
    spark, monkeypatch, largest_task, last_request
):
    monkeypatch.setattr(watches, "OBSERVATIONS_PER_TASK", 50, raising=False)
    rows = [(n, 1, 1_000 - n, at(minutes=5 * n + 5)) for n in range(1_000)]
    hits_df = watches.find_first_hits(
        create_small_df(
            spark,
            [(1, at(), 300, "msi", ""), (2, last_request, 0, "", "")],
            REQUEST_SCHEMA,
        ),
        create_small_df(spark, [(1, "MSI 8", "/p/1")], PRODUCTS.columns),
        create_small_df(spark, rows, PRICE_HISTORY.columns),
    )
    assert_rows_equal(
        hits_df.select("request_id", "obs_id", "price"),
        [(1, 700, 300), (2, None, None)],
    )
    assert largest_task() <= 150
