"""Deduplicate lines across documents to remove boilerplate such as menus, signatures and notices.

Line hashes are counted in one pass, with partial aggregation before the shuffle. Repeated hashes
are stored in a partitioned minimal perfect hash table with a fingerprint, count and owner each,
about 21 bytes per line. Documents then probe the table; line text is never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    least,
    lit,
    struct,
    xxhash64,
)

from pricetrail.llm.frames import get_broadcast_row_limit, select_id_and_text
from pricetrail.llm.perfect_hash import (
    ENTRIES_PER_PARTITION,
    HashPartition,
    PerfectHashTable,
)
from pricetrail.llm.ragged import RaggedArray
from pricetrail.llm.words import as_bytes, text_chunk_slices, split_batches
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import repartition_if_small

MIN_KEY_CHARS = 10

_LINE_HASH_SCHEMA = (
    "doc_id bigint, text_hash bigint, line int, key bigint, fingerprint bigint"
)
_CLEANED_TEXT_SCHEMA = "struct<text: binary, n_lines: bigint, n_dropped: bigint>"


class _LineHashes(NamedTuple):
    """Positions of lines that meet the minimum length, with both halves of their 128-bit hash."""

    row: np.ndarray
    line: np.ndarray
    key: np.ndarray
    fingerprint: np.ndarray


def _hash_lines(texts: list[bytes], min_chars: int) -> _LineHashes:
    positions, hashes = [], bytearray()
    for row, text in enumerate(texts):
        for line_no, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions.append((row, line_no))
                hashes += xxhash.xxh3_128_digest(key)
    hash_halves = np.frombuffer(hashes, np.int64).reshape(-1, 2)
    return _LineHashes(*np.array(positions, np.int32).reshape(-1, 2).T, *hash_halves.T)


def _explode_line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            line_cols = _hash_lines(as_bytes(batch["text"]), min_chars)._asdict()
            rows = line_cols.pop("row")
            doc_cols = {
                name: batch[name].take(rows) for name in ("doc_id", "text_hash")
            }
            yield pa.record_batch({**doc_cols, **line_cols})

    docs_with_id = texts.where("doc_id IS NOT NULL").select("doc_id", "text")
    return docs_with_id.withColumn("text_hash", xxhash64("text")).mapInArrow(
        hash_batches, _LINE_HASH_SCHEMA
    )


@dataclass(frozen=True)
class LineIndex:
    """Index of the ``n_lines`` keys found in multiple documents, with ``n_docs`` and ``owner``."""

    table: PerfectHashTable
    n_lines: int
    min_chars: int


def index_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    lines_per_part: int = ENTRIES_PER_PARTITION,
) -> LineIndex:
    """Count the documents per line key and index the keys that occur in more than one.

    A line's key is the line stripped of leading and trailing ASCII whitespace, with ASCII letters
    lowercased. Keys shorter than ``min_chars`` code points are ignored. A key's owner is the lowest
    ``doc_id`` that contains it.
    """
    n_docs = least(count_distinct("doc_id"), lit(2**31 - 1)).cast("int")
    repeated, metrics = materialize_measured(
        _explode_line_hashes(repartition_if_small(select_id_and_text(docs)), min_chars)
        .groupBy("key", "fingerprint")
        .agg(n_docs.alias("n_docs"), F.min("doc_id").alias("owner"))
        .where("n_docs > 1")
    )
    table = PerfectHashTable.build(repeated, metrics["n_rows"], lines_per_part)
    materialized = PerfectHashTable(
        materialize(table.parts), table.n_parts, table.values
    )
    return LineIndex(materialized, metrics["n_rows"], min_chars)


def _remove_lines(texts: list[bytes], lines_to_drop: RaggedArray) -> pa.StructArray:
    cleaned, n_lines = [], []
    for row, text in enumerate(texts):
        lines, to_drop = text.split(b"\n"), set(lines_to_drop[row].tolist())
        cleaned.append(
            b"\n".join(line for i, line in enumerate(lines) if i not in to_drop)
        )
        n_lines.append(len(lines))
    columns = [
        pa.array(cleaned, pa.binary()),
        pa.array(n_lines),
        pa.array(lines_to_drop.lengths),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])


def _probe_broadcast_index(
    rows: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Remove repeated lines by broadcasting a small index and probing it locally."""
    broadcast_parts = rows.sparkSession.sparkContext.broadcast(
        dict(index.table.parts.collect())
    )
    n_parts = index.table.n_parts
    min_chars = index.min_chars

    def find_lines_to_drop(
        parts: dict[int, HashPartition], ids: pa.Array, texts: list[bytes]
    ) -> RaggedArray:
        lines = _hash_lines(texts, min_chars)
        doc_ids = ids.fill_null(0).to_numpy()[lines.row]
        part_ids = lines.key % n_parts
        drop_mask = np.zeros(len(doc_ids), bool)
        for part_id, part in parts.items():
            probe_idx = np.flatnonzero(part_ids == part_id)
            found, values = part.probe(
                lines.key[probe_idx], lines.fingerprint[probe_idx]
            )
            hits = probe_idx[found]
            drop_mask[hits] = (values["n_docs"] >= min_docs) & (
                values["owner"] != doc_ids[hits]
            )
        drop_mask &= ids.is_valid().to_numpy(zero_copy_only=False)[lines.row]
        return RaggedArray.of(
            lines.line[drop_mask],
            np.bincount(lines.row[drop_mask], minlength=len(texts)),
        )

    @arrow_udf(_CLEANED_TEXT_SCHEMA)
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parts = {
            part_id: HashPartition(data)
            for part_id, data in broadcast_parts.value.items()
        }
        for ids, column in batches:
            for chunk in text_chunk_slices(column):
                texts = as_bytes(column[chunk])
                yield _remove_lines(texts, find_lines_to_drop(parts, ids[chunk], texts))

    return rows.withColumn("cleaned", clean("doc_id", "text"))


def _probe_partitioned_index(
    rows: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Shuffle line hashes to a large index's partitions and join back the line numbers to drop."""
    lines_to_drop = (
        index.table.probe(_explode_line_hashes(rows, index.min_chars))
        .where((col("n_docs") >= min_docs) & (col("owner") != col("doc_id")))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line").alias("dropped"))
    )

    @arrow_udf(_CLEANED_TEXT_SCHEMA)
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, line_numbers in batches:
            for chunk in text_chunk_slices(column):
                yield _remove_lines(
                    as_bytes(column[chunk]), RaggedArray.from_arrow(line_numbers[chunk])
                )

    hashed = rows.withColumn("text_hash", xxhash64("text"))
    joined = hashed.join(lines_to_drop, ["doc_id", "text_hash"], "left")
    return joined.withColumn("cleaned", clean("text", coalesce("dropped", array())))


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex | None = None, min_docs: int = 2
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but the owner's ``text``.

    All rows are returned, with ``n_lines`` and ``n_dropped`` added or overwritten. A null text
    counts as one empty line and is returned as an empty string. Rows with the same id are one
    document, so duplicate rows do not remove each other's lines. Rows with a null id are not
    counted and keep all their lines.
    """
    index = index or index_repeated_lines(docs)
    rows = repartition_if_small(docs).select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
    )
    probe = (
        _probe_broadcast_index
        if index.n_lines <= get_broadcast_row_limit(docs)
        else _probe_partitioned_index
    )
    row = col("row").withField("text", col("cleaned.text").cast("string"))
    for name in ("n_lines", "n_dropped"):
        row = row.withField(name, col("cleaned")[name])
    return probe(rows, index, min_docs).select(row.alias("row")).select("row.*")
