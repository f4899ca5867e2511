"""Tests for Python UDF evaluation in the page parsing query plan. All HTML is synthetic."""

import re

import pytest

from pricetrail.operators.listings import saved
from pricetrail.queries import collection
from tests.compare import get_query_plan
from tests.samples import at, write_data_folder

CARD_HTML = '<div class="catalog-product"><a class="catalog-product__name" href="/p/1">RTX 4060</a>'


@pytest.fixture
def folder(tmp_path):
    html_pages = enumerate([CARD_HTML, None])
    pages = [
        (n, "https://shop.test/", html, "RTX 4060", at()) for n, html in html_pages
    ]
    return write_data_folder(
        tmp_path, listing_pages=pages, search_targets=[("RTX 4060", 1)]
    )


def find_python_eval_nodes(df):
    return re.findall(r"^\(\d+\) (\w+EvalPython)", get_query_plan(df), re.MULTILINE)


def test_saved_cards_are_parsed_by_single_batch_eval_python_node(spark, folder):
    cards_df = saved(collection.extract_listings(spark, folder))
    assert find_python_eval_nodes(cards_df) == ["BatchEvalPython"]
    assert [row.link for row in cards_df.collect()] == ["https://shop.test/p/1"]
