"""Single-pass random forest training for large catalogs, using sufficient statistics.

For rows with identical features, a regression tree needs only their count, sum of prices and sum
of squared prices. Each tree draws its own bootstrap sample, Spark aggregates these statistics per
tree and feature combination, and each tree is then built from them in a single task. The result
matches a tree trained on the sampled rows, and the title rules bound the size of its input.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail.functions.titles import FEATURES
from pricetrail.plans.scratch import new_scratch_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STAT_COLUMNS = ("n", "total", "squares")
# Schema of the node data in a saved MLlib forest.
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def fit_tallied(
    trees: RandomForestRegressor, rows: DataFrame, encoding: Transformer, n_tasks: int
) -> RandomForestRegressionModel:
    """Fit a forest on the encoded rows with the tree count, depth, bins and seed of ``trees``."""
    n_trees = trees.getNumTrees()
    max_depth = trees.getMaxDepth()
    n_features = (
        encoding.transform(rows).schema["features"].metadata["ml_attr"]["num_attrs"]
    )
    edges = _memory_bin_edges(rows, trees.getMaxBins())
    # VRAM is the last feature; all the others are binary.
    splits = [(i, 0.5) for i in range(n_features - 1)] + [
        (n_features - 1, edge) for edge in edges
    ]
    # Bootstrap sampling depends on partitioning and row order, so pin both for reproducibility.
    products = _bin_memory_sizes(rows, edges).repartition(n_tasks, "product_id")
    products = products.sortWithinPartitions(*FEATURES, "product_id", "price")
    stats_df = encoding.transform(bootstrap_stats(products, n_trees, trees.getSeed()))
    node_schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))

    def fit_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in FEATURES])
        features = np.array(table["slots"].to_pylist())
        tree_id = table["tree"][0].as_py()
        stats = np.column_stack([table[name].to_numpy() for name in _STAT_COLUMNS])
        nodes = _grow_tree(features, stats, splits, max_depth)
        return pa.table([[tree_id] * len(nodes), nodes], schema=node_schema)

    nodes = (
        stats_df.select(
            "tree",
            *FEATURES,
            *_STAT_COLUMNS,
            vector_to_array("features").alias("slots"),
        )
        .repartition(
            min(n_trees, rows.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        .groupBy("tree")
        .applyInArrow(fit_tree, _NODE_SCHEMA)
    )
    return _to_mllib_model(nodes, trees, n_features)


def _memory_bin_edges(rows: DataFrame, n_bins: int) -> list[float]:
    """Return midpoints between adjacent VRAM sizes, or quantiles if sizes outnumber the bins."""
    sizes = sorted(
        size for (size,) in rows.select("vram_gb").distinct().take(n_bins + 1)
    )
    if len(sizes) <= n_bins:
        return [(low + high) / 2 for low, high in zip(sizes, sizes[1:])]
    quantiles = [step / n_bins for step in range(1, n_bins)]
    counts = rows.groupBy("vram_gb").count()
    return sorted(
        set(counts.agg(percentile("vram_gb", quantiles, col("count"))).first()[0])
    )


def _bin_memory_sizes(rows: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Replace each VRAM size with the upper edge of its bin, which does not affect any split."""
    upper_edges = [when(col("vram_gb") <= edge, edge) for edge in edges]
    return rows.withColumn(
        "vram_gb", coalesce(*upper_edges, lit(max(edges, default=0) + 1.0))
    )


def bootstrap_stats(products: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Aggregate bootstrap samples into price statistics per ``tree`` and feature combination.

    ``n`` is the sample count, ``total`` the sum of prices and ``squares`` the sum of their squares.
    As in MLlib, each tree weights each product by a Poisson(1) draw.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed % 2**64, TaskContext.get().partitionId()])
        for batch in batches:
            features = batch.select(list(FEATURES))
            features_pdf = features.to_pandas()
            starts = np.flatnonzero((features_pdf != features_pdf.shift()).any(axis=1))
            weights = rng.poisson(1, (len(batch), n_trees))
            price = batch["price"].to_numpy()[:, None]
            sums = [
                np.add.reduceat(weights * price**power, starts).ravel()
                for power in range(3)
            ]
            tree_ids = np.tile(np.arange(n_trees, dtype=np.int32), len(starts))
            columns = [
                *features.take(np.repeat(starts, n_trees)).columns,
                tree_ids,
                *sums,
            ]
            yield pa.record_batch(columns, [*FEATURES, "tree", *_STAT_COLUMNS])

    priced = products.select(*FEATURES, col("price").cast("double"))
    stats_schema = StructType.fromDDL(
        "tree int, n double, total double, squares double"
    )
    return (
        priced.mapInArrow(
            aggregate_batches, StructType([*priced.drop("price").schema, *stats_schema])
        )
        .where("n > 0")
        .groupBy("tree", *FEATURES)
        .agg(*(F.sum(name).alias(name) for name in _STAT_COLUMNS))
    )


def _grow_tree(
    features: np.ndarray,
    stats: np.ndarray,
    splits: Sequence[tuple[int, float]],
    max_depth: int,
) -> list[dict]:
    """Build a tree by greedily minimizing squared error, and return its nodes in preorder."""
    goes_left = np.column_stack(
        [features[:, i] <= threshold for i, threshold in splits]
    )
    nodes = []

    def add_node(row_idx: np.ndarray, depth: int) -> int:
        node_stats = stats[row_idx]
        left_mask = goes_left[row_idx]
        n, total, squares = node_stats.sum(axis=0).tolist()
        n_left, total_left = np.einsum("ks,kc->sc", node_stats[:, :2], left_mask)
        n_right = n - n_left
        total_right = total - total_left
        mean_diff = total_left / np.maximum(n_left, 1) - total_right / np.maximum(
            n_right, 1
        )
        gains = n_left * n_right * (mean_diff / n) ** 2
        best = gains.argmax()
        split = {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        }
        node = {
            "id": len(nodes),
            "prediction": total / n,
            "impurity": max(squares / n - (total / n) ** 2, 0.0),
            "impurityStats": [n, total, squares],
            "rawCount": int(n),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": split,
        }
        nodes.append(node)
        if depth < max_depth and gains[best] > 0:
            feature_idx, threshold = splits[best]
            split.update(
                featureIndex=feature_idx, leftCategoriesOrThreshold=[threshold]
            )
            node["gain"] = float(gains[best])
            node["leftChild"] = add_node(row_idx[left_mask[:, best]], depth + 1)
            node["rightChild"] = add_node(row_idx[~left_mask[:, best]], depth + 1)
        return node["id"]

    add_node(np.arange(len(stats)), 0)
    return nodes


def _to_mllib_model(
    nodes: DataFrame, trees: RandomForestRegressor, n_features: int
) -> RandomForestRegressionModel:
    """Write the nodes in MLlib's persistence format and load them back as a standard model."""
    spark = nodes.sparkSession
    n_trees = trees.getNumTrees()
    path = new_scratch_path(spark, "forest")
    forest_params = {
        param.name: value for param, value in trees.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": trees.uid,
        }
        return json.dumps(
            identity | provenance | extra | {"paramMap": params, "defaultParamMap": {}}
        )

    forest_meta = build_metadata(
        "RandomForestRegressionModel",
        forest_params,
        numFeatures=n_features,
        numTrees=n_trees,
    )
    tree_meta = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": trees.getMaxDepth()}
    )
    nodes.write.parquet(f"{path}/data")
    spark.range(1, numPartitions=1).select(lit(forest_meta)).write.text(
        f"{path}/metadata"
    )
    spark.range(n_trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(tree_meta).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{path}/treesMetadata")
    return RandomForestRegressionModel.load(path)
