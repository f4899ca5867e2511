"""Test that large-catalog forests, trained on aggregates per feature combination, match MLlib."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import col

from pricetrail.functions.titles import FEATURES
from pricetrail.models import forest, tallied_trees
from pricetrail.models.forest import Forest, score, get_forest_stage
from pricetrail.models.registry import load_model, save_model
from tests.compare import assert_rows_equal, collect_tuples


def make_catalog_df(spark, n_products, n_sizes=5):
    return spark.range(n_products).selectExpr(
        "id AS product_id",
        "array('MSI', 'ASUS', 'Palit')[id % 3] AS brand",
        "int(id % 2) AS is_ti",
        f"int(4 * (1 + id % {n_sizes})) AS vram_gb",
        "if(id % 7 < 3, '4060', '5090') AS series",
        "997 * vram_gb + 3001 * is_ti + bigint(series) * 9 + pmod(hash(id), 5000) AS price",
    )


@pytest.fixture
def always_tallied(monkeypatch):
    monkeypatch.setattr(forest, "MAX_UNTALLIED_ROWS", 0)


def test_large_catalog_is_trained_on_aggregates(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    products_df = make_catalog_df(spark, 30_000)
    model = Forest().fit(products_df)
    assert (
        get_forest_stage(model).getNumTrees,
        get_forest_stage(model).getMaxDepth(),
    ) == (100, 30)
    group_means = score(products_df, model).toPandas().groupby(list(FEATURES)).mean()
    assert np.allclose(group_means.predicted_price, group_means.price, rtol=0.001)

    save_model(spark, Forest().fit(products_df.repartition(7)), str(tmp_path))
    reloaded_model = load_model(spark, str(tmp_path)).pipeline
    sample_df = make_catalog_df(spark, 210)
    assert sorted(collect_tuples(score(sample_df, reloaded_model))) == sorted(
        collect_tuples(score(sample_df, model))
    )


@pytest.mark.parametrize("depth", [3, 30])
def test_tree_matches_mllib_on_same_bootstrap_sample(spark, always_tallied, depth):
    products_df = make_catalog_df(spark, 500)
    model = Forest(n_trees=2, max_depth=depth, seed=7).fit(products_df)
    products_pdf = products_df.orderBy(*FEATURES, "product_id").toPandas()
    weights = np.random.default_rng([7, 0]).poisson(1, (500, 2))
    bootstrap_df = spark.createDataFrame(
        products_pdf.loc[products_pdf.index.repeat(weights[:, 1])]
    )
    encoded_df = (
        PipelineModel(model.stages[:-2])
        .transform(bootstrap_df)
        .withMetadata("features", {})
    )
    expected = DecisionTreeRegressor(labelCol="price", maxDepth=depth).fit(encoded_df)

    tree = get_forest_stage(model).trees[1]
    vectors = {row.features for row in encoded_df.collect()}
    assert (tree.depth, tree.numNodes) == (expected.depth, expected.numNodes)
    assert list(map(tree.predict, vectors)) == pytest.approx(
        list(map(expected.predict, vectors))
    )
    numeric_importances = [
        fitted.featureImportances.toArray()[-2:] for fitted in (tree, expected)
    ]
    assert numeric_importances[0] == pytest.approx(numeric_importances[1], abs=1e-4)


def test_each_tree_gets_independent_bootstrap_sample(spark):
    stats_df = tallied_trees.bootstrap_stats(
        make_catalog_df(spark, 2_500).orderBy(*FEATURES), 100, 42
    )
    sample_sizes = stats_df.toPandas().groupby("tree").n.sum()
    assert len(sample_sizes) == 100
    assert abs(sample_sizes.mean() - 2_500) < 20 and 35 < sample_sizes.std() < 65


def test_high_cardinality_vram_is_binned_by_quantiles(spark, always_tallied):
    products_df = make_catalog_df(spark, 3_000, n_sizes=601).withColumn(
        "price", col("vram_gb")
    )
    scored_pdf = score(products_df, Forest(n_trees=3).fit(products_df)).toPandas()
    assert len(scored_pdf) == 3_000
    assert (scored_pdf.predicted_price - scored_pdf.price).abs().max() < 4 * 601 / 128
