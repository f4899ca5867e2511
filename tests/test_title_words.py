"""The title-word regression runs many iterations, so its tasks must stay lightweight."""

import pytest
from pyspark.ml.regression import LinearRegression

from pricetrail.models.title_words import fit_title_words
from tests.compare import get_query_plan


def test_regression_trains_on_all_titles_without_vocabulary_metadata(
    spark, monkeypatch
):
    original_fit, fit_calls = LinearRegression.fit, []

    def recording_fit(regression, train_df):
        fit_calls.append((regression, train_df))
        return original_fit(regression, train_df)

    monkeypatch.setattr(LinearRegression, "fit", recording_fit)
    offers_df = spark.range(90, numPartitions=9).selectExpr(
        "'MSI' AS brand",
        "0 AS is_ti",
        "8 AS vram_gb",
        "'4060' AS series",
        "concat('word', id % 7) AS product_name",
        "100 + 10 * (id % 7) + id % 4 AS price",
    )
    model = fit_title_words(offers_df)
    [(regression, train_df)] = fit_calls
    assert (train_df.count(), train_df.rdd.getNumPartitions()) == (90, 1)
    assert not train_df.schema["features"].metadata and "UDF" not in get_query_plan(
        train_df
    )

    scored_df = model.transform(offers_df)
    reference_model = original_fit(
        regression, scored_df.selectExpr("features", "ln(price) AS log_price")
    )
    for row in scored_df.limit(7).collect():
        assert row.log_prediction == pytest.approx(
            reference_model.predict(row.features)
        )
