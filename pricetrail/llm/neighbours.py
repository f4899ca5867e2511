"""Approximate nearest neighbour search by Euclidean distance, using multi-index hashing.

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) encodes each vector as a
64-bit code. Pigeonhole probing of the code's substrings retrieves every row within a Hamming radius
of a query (Norouzi et al., 2012), and those candidates are re-ranked by exact distance. The radius
is calibrated to cover nearly all true neighbours in a sample, so it is larger on unstructured data.

The index is sharded by id rather than by hash bucket, so duplicate vectors do not cause skew.
Each query block is cogrouped with every shard, and a task emits only the shard's top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    try_divide,
    xxhash64,
)

from pricetrail.llm.frames import explode_range
from pricetrail.llm.hamming import (
    CODE_BITS,
    N_BLOCKS,
    MultiProbeIndex,
    hamming_distance,
    pack_bits,
)
from pricetrail.llm.ragged import RaggedArray
from pricetrail.plans.ranking import get_top_k_per_key
from pricetrail.plans.scratch import materialize_measured

_ROTATION_ITERATIONS = 30
_CALIBRATION_QUERIES = 256
# Limit on vector components (rows x dimensions) in the sample, a shard or a query block.
_MAX_COMPONENTS = 1 << 22

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"

CandidateGenerator = Callable[[pa.Table, pa.Table], Iterable[np.ndarray]]


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a ``HashIndex``.

    The encoder is trained on at most ``sample_rows`` rows, sampled by a hash of their id. The
    radius is calibrated to reach ``recall`` on the ``n_neighbours`` nearest in that sample.
    """

    sample_rows: int = 8_192
    recall: float = 0.98
    n_neighbours: int = 10
    rows_per_shard: int = 32_768
    seed: int = 0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        RaggedArray.from_arrow(vectors)
        .values.astype(np.float64)
        .reshape(-1, dimensions)
    )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as the sign bits of ``(vector - centre) @ projection``."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int) -> BinaryEncoder:
        """Fit PCA, then rotate the leading components to minimise quantisation error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        centred /= np.abs(centred).max() or 1
        components = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        projected = centred @ components
        target = np.random.default_rng(seed).normal(
            size=(components.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = projected.T @ np.sign(projected @ rotation)
        return cls(centre, components @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return pack_bits((vectors - self.centre) @ self.projection > 0)

    def radius_for(self, sample: np.ndarray, n_neighbours: int, recall: float) -> int:
        """Return the Hamming radius that reaches ``recall`` on the sample's nearest neighbours."""
        if len(sample) <= n_neighbours + 1:
            return CODE_BITS
        codes, hamming_distances = self.encode(sample), []
        for row, vector in enumerate(sample[:_CALIBRATION_QUERIES]):
            nearest = np.argsort(_euclidean_distances(sample, vector))[
                1 : n_neighbours + 1
            ]
            hamming_distances.append(hamming_distance(codes[nearest], codes[row]))
        return int(np.quantile(hamming_distances, recall, method="higher"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        is_finite & exists("embedding", lambda x: x != 0) & col("vec_id").isNotNull()
    )
    return vectors.select(col("vec_id").cast("bigint"), "embedding").where(is_valid)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).where(size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _encode_vectors(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    @arrow_udf("bigint")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(encoder.encode(_to_matrix(embeddings, len(encoder.centre))))

    return _deduplicate_vectors(vectors, len(encoder.centre)).withColumn(
        "code", encode("embedding")
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class HashIndex:
    """A reusable, materialized index of the valid vectors, each with its binary ``code``.

    Rows with a null id are dropped from both the index and the queries, as are vectors that are
    null, zero, contain a null or non-finite component, or differ from the most common length.
    Duplicate ids keep the lexicographically smallest vector.
    """

    rows: DataFrame
    n_rows: int
    coder: BinaryEncoder
    radius: int
    rows_per_shard: int

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig()
    ) -> HashIndex:
        """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns."""
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimensions = most_common.length if most_common else 1
        max_rows = max(1, _MAX_COMPONENTS // dimensions)
        sampled = _filter_valid_vectors(vectors).where(size("embedding") == dimensions)
        sampled = sampled.orderBy(xxhash64(lit(config.seed), "vec_id"), "embedding")
        sampled = sampled.limit(min(config.sample_rows, max_rows)).toArrow()
        sample = (
            _to_matrix(sampled["embedding"], dimensions)
            if most_common
            else np.zeros((1, 1))
        )
        encoder = BinaryEncoder.learn(sample, config.seed)
        radius = encoder.radius_for(sample, config.n_neighbours, config.recall)
        encoded_df, metrics = materialize_measured(_encode_vectors(vectors, encoder))
        return cls(
            encoded_df,
            metrics["n_rows"],
            encoder,
            radius,
            min(config.rows_per_shard, max_rows),
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate top ``k``, with ``rank`` and exact distance as ``score``.

        The row with the query's own id is excluded, and ties are broken by the smaller id. The
        radius expands until there are enough candidates, so fewer than ``k`` results are returned
        only when the index is too small.
        """
        min_radius = self.radius

        def probe_candidates(shard: pa.Table, block: pa.Table) -> Iterator[np.ndarray]:
            index = MultiProbeIndex(shard["code"].to_numpy())
            for code in block["query_code"].to_pylist():
                for radius in range(min_radius, CODE_BITS + N_BLOCKS, N_BLOCKS):
                    candidates = index.within(code, radius)
                    if len(candidates) >= min(k + 1, len(shard)):
                        break
                yield candidates

        return self._rank(queries, k, probe_candidates)

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Like ``search``, but exact, using a brute-force scan of every row."""
        return self._rank(queries, k, lambda shard, _: repeat(np.arange(len(shard))))

    def recall(self, queries: DataFrame, k: int = 10) -> float | None:
        """Return recall@k of ``search`` against exact search, or None if there are no neighbours."""
        approx_df = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        exact_df = self.search_exactly(queries, k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(try_divide(count("found"), count("*"))).first()[0]

    def _rank(
        self, queries: DataFrame, k: int, get_candidates: CandidateGenerator
    ) -> DataFrame:
        dimensions = len(self.coder.centre)

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            ids = shard["vec_id"].to_numpy()
            vectors = _to_matrix(shard["embedding"], dimensions)
            query_rows = zip(
                block["query_id"].to_pylist(), _to_matrix(block["query"], dimensions)
            )
            query_ids, vec_ids, scores = [], [], []
            for (query_id, query), candidates in zip(
                query_rows, get_candidates(shard, block)
            ):
                candidates = candidates[ids[candidates] != query_id]
                distances = _euclidean_distances(vectors[candidates], query)
                top_k = np.lexsort((ids[candidates], distances))[:k]
                query_ids += [query_id] * len(top_k)
                vec_ids += ids[candidates[top_k]].tolist()
                scores += distances[top_k].tolist()
            types = {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
            return pa.table([query_ids, vec_ids, scores], pa.schema(types))

        queries, metrics = materialize_measured(_encode_vectors(queries, self.coder))
        n_shards = max(1, math.ceil(self.n_rows / self.rows_per_shard))
        n_blocks = max(1, math.ceil(metrics["n_rows"] / self.rows_per_shard))
        shards = self.rows.withColumns(
            {"shard": _hash_bucket(n_shards), "block": explode_range(n_blocks)}
        )
        blocks = queries.select(
            col("vec_id").alias("query_id"),
            col("embedding").alias("query"),
            col("code").alias("query_code"),
            explode_range(n_shards).alias("shard"),
            _hash_bucket(n_blocks).alias("block"),
        )
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        shard_results = cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)
        ranked_df = get_top_k_per_key(
            shard_results, ["query_id"], ["score", "vec_id"], k
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")
