"""Tests that parsing text with no valid price raises no cast errors. Inputs are synthetic."""

from pricetrail.functions.prices import parse_price
from pricetrail.plans.constants import create_small_df
from tests.compare import assert_rows_equal


def test_unparseable_price_returns_null_without_raising(spark, strict_casts):
    cases = {"45 999 ₽": 45_999, "0": 0} | dict.fromkeys(
        ["Нет в наличии", "-5", "₽", "", None]
    )
    texts_df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert_rows_equal(texts_df.select("text", parse_price("text")), cases.items())
