"""Static lookup tables of any size, stored as bounded partitions with minimal perfect hashes.

An entry is identified by two 64-bit hashes, ``key`` and ``fingerprint``. The key selects the
partition. Within it, a minimal perfect hash of both gives the entry's array index, using under four
bits per entry. Only the fingerprint is stored; it rejects absent keys that map to an entry's index.
"""

from __future__ import annotations

import io
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pricetrail.llm.frames import SideTable, explode_range
from pricetrail.llm.words import mix64
from pricetrail.plans.scratch import materialize

ENTRIES_PER_PARTITION = 131_072
PROBES_PER_TASK = 262_144

_BITS_PER_ENTRY = 2
_KEY_COLUMNS = ("key", "fingerprint")


def _bit_position(
    keys: np.ndarray, fingerprints: np.ndarray, level: int, n_bits: int
) -> np.ndarray:
    return mix64(mix64(keys + level) ^ fingerprints) % n_bits


class PerfectHash:
    """Maps n distinct entries to indices 0 to n - 1, following BBHash (Limasset et al., 2017).

    Entries are hashed into a bit array, and collisions are rehashed into successively smaller ones.
    An entry's index is the rank of its first collision-free bit: the number of set bits before it.
    """

    def __init__(self, bits: np.ndarray, level_sizes: np.ndarray):
        self.bits, self.level_sizes = bits, level_sizes
        popcounts = np.bitwise_count(bits)
        self._set_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("the entries of a perfect hash must be distinct")
            n_bits = 64 * math.ceil(_BITS_PER_ENTRY * len(keys) / 64)
            bit = _bit_position(keys, fingerprints, len(levels), n_bits)
            levels.append(np.bincount(bit, minlength=n_bits) == 1)
            collided = ~levels[-1][bit]
            keys = keys[collided]
            fingerprints = fingerprints[collided]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            bits.view("<u8"), np.array([len(level) for level in levels], np.int64)
        )

    def places(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each entry's index. An absent key maps to -1 or to an arbitrary entry's index."""
        indices = np.full(len(keys), -1)
        pending, offset = np.arange(len(keys)), 0
        for level, n_bits in enumerate(self.level_sizes.tolist()):
            bit = offset + _bit_position(
                keys[pending], fingerprints[pending], level, n_bits
            )
            word = self.bits[bit >> 6]
            mask = np.uint64(1) << (bit & 63).astype(np.uint64)
            is_set = word & mask != 0
            rank = self._set_before[bit >> 6] + np.bitwise_count(
                word & (mask - np.uint64(1))
            )
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            offset = offset + n_bits
        return indices


class HashPartition:
    """A perfect hash and the arrays it indexes: fingerprints and any integer value columns."""

    def __init__(self, stored: bytes):
        self._arrays = dict(np.load(io.BytesIO(stored)))
        self._hash = PerfectHash(
            self._arrays.pop("_bits"), self._arrays.pop("_level_sizes")
        )
        self._fingerprints = self._arrays.pop("fingerprint")

    @staticmethod
    def store(keys: np.ndarray, arrays: Mapping[str, np.ndarray]) -> bytes:
        """Build a partition from the entries and serialize it as a NumPy archive."""
        perfect_hash = PerfectHash.build(keys, arrays["fingerprint"])
        hash_order = np.argsort(perfect_hash.places(keys, arrays["fingerprint"]))
        reordered = {name: values[hash_order] for name, values in arrays.items()}
        archive = io.BytesIO()
        np.savez(
            archive,
            _bits=perfect_hash.bits,
            _level_sizes=perfect_hash.level_sizes,
            **reordered,
        )
        return archive.getvalue()

    def probe(
        self, keys: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the positions of the probes that match an entry, and the matched values."""
        indices = self._hash.places(keys, fingerprints)
        matches = np.flatnonzero(
            (indices >= 0) & (self._fingerprints[indices] == fingerprints)
        )
        return matches, {
            name: values[indices[matches]] for name, values in self._arrays.items()
        }


def _part(n_partitions: int) -> Column:
    return pmod("key", lit(n_partitions)).cast("int")


@dataclass(frozen=True)
class PerfectHashTable:
    """A distributed lookup table of serialized hash partitions.

    ``parts`` holds the ``stored`` bytes of each non-empty ``part``. ``values`` is the DDL schema
    of the value columns.
    """

    parts: DataFrame
    n_parts: int
    values: str

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        n_entries: int,
        entries_per_part: int = ENTRIES_PER_PARTITION,
    ) -> PerfectHashTable:
        """Build each partition in a task. Entries must be distinct and hold non-null integers."""
        n_partitions = max(1, math.ceil(n_entries / entries_per_part))
        value_schema = entries.drop(*_KEY_COLUMNS).schema
        stored_columns = ["fingerprint", *value_schema.names]

        def build_partition(rows: pa.Table) -> pa.Table:
            arrays = {name: rows[name].to_numpy() for name in stored_columns}
            stored = HashPartition.store(rows["key"].to_numpy(), arrays)
            return pa.table({"part": rows["part"][:1], "stored": [stored]})

        grouped = entries.withColumn("part", _part(n_partitions)).groupBy("part")
        value_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in value_schema
        )
        return cls(
            grouped.applyInArrow(build_partition, "part int, stored binary"),
            n_partitions,
            value_ddl,
        )

    def probe(
        self, probes: DataFrame, probes_per_task: int = PROBES_PER_TASK
    ) -> DataFrame:
        """Return the matching probes, with the value columns replacing ``key`` and ``fingerprint``.

        Probes are shuffled to their partition. To handle skew, hot partitions are replicated and
        probes are salted across the replicas by a hash of all their columns.
        """
        payload_schema = probes.drop(*_KEY_COLUMNS).schema
        payload_columns = payload_schema.names

        def probe_partition(batch: pa.Table, partition: pa.Table) -> pa.Table:
            key_arrays = (batch[name].to_numpy() for name in _KEY_COLUMNS)
            matches, values = HashPartition(partition["stored"][0].as_py()).probe(
                *key_arrays
            )
            return pa.table(
                {
                    **{name: batch[name].take(matches) for name in payload_columns},
                    **values,
                }
            )

        routed_df = materialize(probes.withColumn("part", _part(self.n_parts)))
        replica_counts = routed_df.groupBy("part").agg(
            ceil(count("*") / probes_per_task).alias("copies")
        )
        replica_counts = SideTable(
            replica_counts.join(self.parts.select("part"), "part")
        )
        routed_df = routed_df.withColumn("lot", xxhash64(*probes.columns))
        salted_df = replica_counts.attach(routed_df, "part", "lot").withColumn(
            "copy", pmod("lot", "copies")
        )
        replicas_df = self.parts.join(replica_counts.for_join, "part").select(
            col("part").alias("held"),
            explode_range(col("copies")).alias("copy"),
            "stored",
        )
        output_schema = StructType([*payload_schema, *StructType.fromDDL(self.values)])
        cogrouped = salted_df.groupBy("part", "copy").cogroup(
            replicas_df.groupBy("held", "copy")
        )
        return cogrouped.applyInArrow(probe_partition, output_schema)
