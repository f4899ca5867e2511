"""Exact set similarity self-join using the Jaccard distance, which is a metric.

Pivots partition a region into Voronoi cells, and each set's home cell is that of its nearest
pivot. By the triangle inequality, any set within ``radius`` of it is at most twice the radius
further from that pivot than from its own nearest pivot, so replicating such boundary sets into the
cell preserves every match. Cells are partitioned recursively: by Spark while they are too large
for one task, then locally within the task. This follows Quickjoin (Jacox and Samet, 2008) and its
distributed form (Silva and Reed, 2012).

Pivots cannot split a dense region of very similar sets. Its centre is the set of elements found in
a majority of the pivots. Sets within half the radius of the centre (the core) match each other
without being compared; the remaining pairs are compared in tiles of bounded size. Tasks never emit
the pairs themselves, only each set's match count and one set it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricetrail.llm.frames import SideTable, explode_range
from pricetrail.llm.ragged import RaggedArray, find
from pricetrail.llm.words import mix64
from pricetrail.plans.ranking import get_top_k_per_key
from pricetrail.plans.scratch import materialize

# Fixed load added for each set on top of its element count, which bounds the sets per task.
_LOAD_PER_SET = 256
_ROW_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 1_024
# Tolerance for floating-point error in distances: widens boundary windows and narrows cores.
_EPSILON = 1e-9

_CELL_ASSIGNMENT_SCHEMA = "home bigint, cells array<bigint>, in_core boolean"
_LINK_SCHEMA = "id bigint, anchor bigint, n_links bigint"


def _iter_incidence_blocks(
    sets: RaggedArray, elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-element incidence matrix in column blocks. ``elements`` must be sorted."""
    positions, columns = find(elements, sets.values)
    order = np.argsort(columns)
    rows = sets.row_at(positions)[order]
    columns = columns[order]
    for start in range(0, len(elements), _COLUMN_BATCH_SIZE):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        block = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(elements) - start)), np.float32
        )
        block[rows[entries], columns[entries] - start] = 1
        yield block


def intersection_and_union_sizes(
    left: RaggedArray, right: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes. ``left`` should hold only a few sets."""
    elements = np.unique(left.values)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for lhs, rhs in zip(
        _iter_incidence_blocks(left, elements), _iter_incidence_blocks(right, elements)
    ):
        intersection += (lhs @ rhs.T).astype(np.int64)
    return intersection, left.lengths[:, None] + right.lengths - intersection


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(rows), _ROW_BATCH_SIZE)
    ]


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its component. ``adjacency`` must be symmetric."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


@dataclass(frozen=True)
class _RegionJoiner:
    """Task-local partitioning and join logic for the sets of one region."""

    percent: int
    n_pivots: int
    leaf_sets: int

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100

    def cells(
        self, sets: RaggedArray, pivots: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set-to-pivot distances and a mask of the sets in each cell or its boundary window."""
        distances = 1 - np.divide(*intersection_and_union_sizes(pivots, sets)).T
        min_distances = distances.min(axis=1, keepdims=True)
        return distances, distances <= min_distances + 2 * self.radius + _EPSILON

    def link(
        self,
        sets: RaggedArray,
        queries: np.ndarray,
        candidates: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Mark in ``out`` every (query, candidate) pair that meets the similarity threshold."""
        if len(queries) > self.leaf_sets:
            pivots = sets.take(
                queries[np.argsort(mix64(queries + len(queries)))[: self.n_pivots]]
            )
            home_cells = self.cells(sets.take(queries), pivots)[0].argmin(axis=1)
            in_window = self.cells(sets.take(candidates), pivots)[1]
            cells = [
                (queries[home_cells == cell], candidates[in_window[:, cell]])
                for cell in np.unique(home_cells)
            ]
            if 2 * sum(len(q) * len(c) for q, c in cells) < len(queries) * len(
                candidates
            ):
                for cell in cells:
                    self.link(sets, *cell, out)
                return
        candidate_sets = sets.take(candidates)
        for batch in _split_into_batches(queries):
            intersection, union = intersection_and_union_sizes(
                sets.take(batch), candidate_sets
            )
            out[np.ix_(batch, candidates)] = 100 * intersection >= self.percent * union

    def join(self, members: pa.Table) -> pa.Table:
        ids, weights, is_query, is_candidate = (
            members[name].to_numpy() for name in ("id", "weight", "asks", "offers")
        )
        adjacency = np.zeros((len(ids), len(ids)), bool)
        sets = RaggedArray.from_arrow(members["elements"])
        self.link(
            sets, np.flatnonzero(is_query), np.flatnonzero(is_candidate), adjacency
        )
        adjacency &= ids[:, None] != ids
        other_regions = RaggedArray.from_arrow(members["met_in"])
        for batch in _split_into_batches(
            np.flatnonzero(is_query & (other_regions.lengths > 0))
        ):
            adjacency[batch] &= (
                intersection_and_union_sizes(other_regions.take(batch), other_regions)[
                    0
                ]
                == 0
            )
        n_links = np.array([weights[row].sum() for row in adjacency])
        anchors = ids[_connected_components(adjacency | adjacency.T)]
        should_emit = (n_links > 0) | (anchors != ids)
        return pa.table(
            {
                "id": ids[should_emit],
                "anchor": anchors[should_emit],
                "n_links": n_links[should_emit],
            }
        )

    def place(self, members: pa.Table, pivots: pa.Table) -> pa.Table:
        """Add each member's ``home`` cell, the ``cells`` it is replicated to, and an ``in_core`` flag."""
        sets = RaggedArray.from_arrow(members["elements"])
        pivots = RaggedArray.from_arrow(pivots.sort_by("rank")["pivot"])
        distances, in_window = self.cells(sets, pivots)
        elements, counts = np.unique(pivots.values, return_counts=True)
        centre = elements[2 * counts > len(pivots)]
        centre_distances = self.cells(sets, RaggedArray.of(centre, [len(centre)]))[0][
            :, 0
        ]
        has_no_other_regions = RaggedArray.from_arrow(members["met_in"]).lengths == 0
        in_core = has_no_other_regions & (
            centre_distances <= self.radius / 2 - _EPSILON
        )
        cells = RaggedArray.of(np.nonzero(in_window)[1], in_window.sum(axis=1))
        return (
            members.append_column("home", pa.array(distances.argmin(axis=1)))
            .append_column("cells", cells.to_arrow())
            .append_column("in_core", pa.array(in_core))
        )


def _select_region_members(
    df: DataFrame, region: Column, is_query: Column, is_candidate: Column
) -> DataFrame:
    """Assign each set a region and its join roles.

    Within a region, every query set (``asks``) is compared with every candidate set (``offers``).
    """
    role_columns = [
        region.alias("region"),
        is_query.alias("asks"),
        is_candidate.alias("offers"),
    ]
    return df.select("id", "weight", "elements", "met_in", *role_columns)


def _cells_to_regions(assignments: DataFrame) -> DataFrame:
    """Turn each cell into its own region. A query set remains a query only in its home cell."""
    replicas = assignments.withColumn("cell", explode("cells"))
    is_query = col("asks") & (col("cell") == col("home"))
    return _select_region_members(
        replicas, xxhash64("region", "cell"), is_query, col("offers")
    )


def _find_dense_regions(assignments: DataFrame) -> SideTable:
    """Return the regions where partitioning would not halve the comparisons, flagged ``is_crowd``."""
    cell_stats = (
        assignments.withColumn("cell", explode("cells"))
        .groupBy("region", "cell")
        .agg(
            count("*").alias("n_members"),
            expr("count_if(cell = home)").alias("n_home"),
            expr("count_if(cell = home AND asks)").cast("double").alias("n_asking"),
        )
    )
    is_dense = expr(
        "2 * sum(n_asking * n_members) >= sum(n_asking) * sum(n_home) AS is_crowd"
    )
    return SideTable(cell_stats.groupBy("region").agg(is_dense).where("is_crowd"))


@dataclass(frozen=True)
class MetricJoin:
    """Distributed Jaccard self-join. Its settings affect performance only, never the result.

    Each task gets about ``task_load`` elements. Cells of up to ``leaf_sets`` sets are not
    partitioned further.
    """

    task_load: int = 1 << 19
    n_pivots: int = 16
    leaf_sets: int = 32

    @property
    def copy_cost(self) -> float:
        """Estimated cost of replicating a set: roughly its number of comparisons in one tile."""
        return self.task_load / _LOAD_PER_SET / 4

    def __call__(self, sets: DataFrame, percent: int) -> DataFrame:
        """Match the sets in each ``region`` whose Jaccard similarity is at least ``percent`` / 100.

        Each set has an ``id``, a ``weight`` and a non-empty array of distinct ``elements``. Regions
        may overlap: two sets that list the same other region in ``met_in`` are skipped here and
        matched in that region instead.

        The result may have several rows per ``id``. Their ``n_links`` sum to the total weight of
        its matching sets, and the edges from ``id`` to ``anchor`` form the same connected
        components as the matches.
        """
        joiner = _RegionJoiner(percent, self.n_pivots, self.leaf_sets)
        members = _select_region_members(sets, col("region"), lit(True), lit(True))
        task_dfs, core_link_dfs = [], []
        while True:
            region_sizes = members.groupBy("region").agg(
                self._n_tasks(lit(True)).alias("n_tasks")
            )
            large_regions = SideTable(region_sizes.where("n_tasks > 1"))
            members = large_regions.attach(members, "region", "id", "left")
            task_dfs.append(members.where("n_tasks IS NULL").drop("n_tasks"))
            if not large_regions.n_rows:
                break
            assignments = self._place(members.where("n_tasks > 1"), joiner)
            dense_regions = _find_dense_regions(assignments)
            assignments = dense_regions.attach(assignments, "region", "id", "left")
            if dense_regions.n_rows:
                tiles, core_links = self._tile(assignments.where("is_crowd"))
                task_dfs.append(tiles)
                core_link_dfs.append(core_links)
            members = _cells_to_regions(assignments.where("is_crowd IS NULL"))
        regions = reduce(DataFrame.unionByName, task_dfs).groupBy("region")
        joined = regions.applyInArrow(
            lambda members: joiner.join(members), _LINK_SCHEMA
        )
        return materialize(reduce(DataFrame.unionByName, core_link_dfs, joined))

    def _n_tasks(self, condition: Column) -> Column:
        """Return an aggregate for the number of tasks needed by members matching ``condition``."""
        load = F.sum(when(condition, size("elements") + _LOAD_PER_SET).otherwise(0))
        return least(ceil(load / self.task_load), count_if(condition))

    def _place(self, members: DataFrame, joiner: _RegionJoiner) -> DataFrame:
        """Sample each region's pivots and assign its members to cells in task-sized groups."""
        order = [desc("asks"), xxhash64("id", "region"), "id"]
        pivots = get_top_k_per_key(members, ["region"], order, self.n_pivots).select(
            col("region").alias("of_region"),
            explode_range(col("n_tasks")).alias("for_task"),
            col("elements").alias("pivot"),
            "rank",
        )
        salted = members.withColumn("task", pmod(xxhash64("id"), "n_tasks"))
        cogrouped = salted.groupBy("region", "task").cogroup(
            pivots.groupBy("of_region", "for_task")
        )
        schema = StructType(
            [*salted.schema, *StructType.fromDDL(_CELL_ASSIGNMENT_SCHEMA)]
        )
        return materialize(
            cogrouped.applyInArrow(
                lambda left, right: joiner.place(left, right), schema
            )
        )

    def _tile(self, dense_members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the tiles still to be compared in dense regions, and the matches within their cores.

        Members are hashed into buckets (``lot``), with non-core buckets numbered before core ones.
        A tile pairs the queries of one bucket with the members of another. Tiles between two core
        buckets are skipped, since core members always match.
        """
        in_core = col("in_core")
        region_stats = dense_members.groupBy("region").agg(
            self._n_tasks(~in_core).alias("rim_lots"),
            self._n_tasks(in_core).alias("core_lots"),
            F.sum(when(in_core, col("weight"))).alias("core_weight"),
            F.min(when(in_core, col("id"))).alias("anchor"),
        )
        dense_members = SideTable(region_stats).attach(dense_members, "region", "id")
        n_core_links = (col("core_weight") - col("weight")).alias("n_links")
        core_links = dense_members.where(in_core & col("asks")).select(
            "id", "anchor", n_core_links
        )

        member_hash = xxhash64("region", "id")
        n_non_core_buckets = col("rim_lots")
        core_bucket = n_non_core_buckets + pmod(member_hash, "core_lots")
        bucket = when(in_core, core_bucket).otherwise(
            pmod(member_hash, n_non_core_buckets)
        )
        n_partners = n_non_core_buckets + when(in_core, 0).otherwise(col("core_lots"))
        paired = dense_members.withColumn("lot", bucket).withColumn(
            "partner", explode_range(n_partners)
        )
        query_tile = xxhash64("region", "lot", "partner")
        candidate_tile = xxhash64("region", "partner", "lot")
        queries = _select_region_members(
            paired.where("asks"), query_tile, lit(True), lit(False)
        )
        return (
            queries.union(
                _select_region_members(paired, candidate_tile, lit(False), lit(True))
            ),
            core_links,
        )
