"""Tests for extracting memory sizes from product titles. All titles are synthetic."""

from pyspark.sql.functions import col

from pricetrail.functions.titles import extract_memory_gb
from pricetrail.plans.constants import create_small_df
from tests.compare import assert_rows_equal


def assert_memory_sizes(spark, cases):
    titles_df = create_small_df(spark, [(title,) for title in cases], "title string")
    assert_rows_equal(
        titles_df.select("title", extract_memory_gb(col("title"))), cases.items()
    )


def test_missing_size_uses_default_without_cast_error(spark, strict_casts):
    assert_memory_sizes(
        spark, {"MSI 4060": 8, "16 GB": 8, "ГБ": 8, "１６ ГБ": 8, "": 8, None: 8}
    )


def test_extracts_all_digits_of_first_number_followed_by_unit(spark):
    cases = {
        "4ГБ": 4,
        "4060 12\u00a0 ГБ 16 ГБ": 12,
        "x0016ГБ": 16,
        "99999999999 ГБ 12 ГБ": 8,
    }
    assert_memory_sizes(spark, cases)
