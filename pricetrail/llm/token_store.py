"""Store a tokenized corpus as raw token id files, with constant-time lookup by document id.

A store is a directory that contains:

- ``payload/*.bin``: shards of raw little-endian token ids, in ascending ``doc_id`` order;
- ``index/part=*``: a minimal perfect hash from each ``doc_id`` to its shard, offset and length,
  with a fingerprint to reject ids that are not in the store;
- ``keys``: the stored document ids, since a perfect hash cannot enumerate its keys;
- ``manifest.json``: the token id dtype and the shard files. It is written last as a commit marker,
  so readers never see a partially written store.

Each task attempt writes its own file, and the manifest lists only those that Spark accepted.
Payload I/O uses PyArrow, so the directory must be on a file system that PyArrow can also access.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from pricetrail.llm.frames import select_id_and_text
from pricetrail.llm.perfect_hash import (
    ENTRIES_PER_PARTITION,
    HashPartition,
    PerfectHashTable,
)
from pricetrail.llm.ragged import RaggedArray
from pricetrail.llm.tokens import BYTES_PER_CALL, Encoder, smallest_id_dtype
from pricetrail.llm.words import split_by_size, split_batches, mix64
from pricetrail.plans.constants import create_small_df
from pricetrail.plans.scratch import materialize_measured
from pricetrail.sources.files import Location

_MANIFEST = "manifest.json"
_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens bigint"
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
# Reads of a shard are distributed across tasks in chunks of this many token ids.
_IDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a ``tokenizers`` file on the driver, and the end-of-document token id.

    If ``special_as_text`` is set, special tokens that appear in a text are encoded as plain text.
    """

    tokenizer_file: str
    end_id: int
    special_as_text: bool = False


def _hash_doc_ids(doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return hash keys and fingerprints. Both are bijective, so lookups have no false positives."""
    keys = mix64(doc_ids)
    return keys, mix64(keys)


def _with_key_and_fingerprint(df: DataFrame) -> DataFrame:
    @arrow_udf("struct<key: bigint, fingerprint: bigint>")
    def hash_udf(doc_ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _hash_doc_ids(doc_ids.to_numpy()), ["key", "fingerprint"]
        )

    return df.withColumn("identity", hash_udf("doc_id")).select(
        *df.columns, "identity.*"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class TokenStore:
    """An existing store. Shard ``i`` is ``files[i]``, at global token offset ``starts[i]``."""

    uri: str
    id_type: str
    n_index_parts: int
    files: list[str]
    starts: list[int]

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open the store at a URI or local path from its manifest, without a Spark session."""
        uri = path if ":/" in path else f"file:{os.path.abspath(path)}"
        fs, root = _resolve_filesystem(uri)
        with fs.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("doc_id bigint").parquet(f"{self.uri}/keys")

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` for each row whose ``doc_id`` is in the store.

        ``ids`` is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
        """
        spark = keys.sparkSession
        index_df = spark.read.schema("stored binary, part int").parquet(
            f"{self.uri}/index"
        )
        lookup_df = _with_key_and_fingerprint(
            keys.select(col("doc_id").cast("bigint")).dropna()
        )
        locations = PerfectHashTable(
            index_df, self.n_index_parts, _LOCATION_SCHEMA
        ).probe(lookup_df)
        # Set the partition count explicitly: these rows are tiny compared to the reads they cause.
        chunk_id = expr(f"offset div {_IDS_PER_CHUNK}")
        locations = locations.repartition(2 * len(self.files) + 1, "shard", chunk_id)
        reader_args = (self.uri, self.id_type, self.files, self.starts)
        ids_type = "binary" if packed else "array<int>"
        return locations.sortWithinPartitions("shard", "offset").mapInArrow(
            lambda batches: _ShardReader(*reader_args).read_all(batches, packed),
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )


class _ShardReader:
    """Reads token ids from shard files, in a Spark task or a training process."""

    def __init__(self, uri: str, id_type: str, filenames: list[str], starts: list[int]):
        self._files, self._folder = _resolve_filesystem(f"{uri}/payload")
        self._id_type = np.dtype(id_type)
        self._names = filenames
        self._starts = np.array(starts)

    def read(self, shard: int, offset: int, n_ids: int) -> np.ndarray:
        itemsize = self._id_type.itemsize
        with self._files.open_input_file(
            f"{self._folder}/{self._names[shard]}"
        ) as file:
            data = file.read_at(n_ids * itemsize, offset * itemsize)
        if len(data) != n_ids * itemsize:
            raise OSError(f"{self._names[shard]} is shorter than its index says")
        return np.frombuffer(data, self._id_type)

    def read_all(
        self, locations: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in locations:
            for row_slice in split_by_size(batch["n_tokens"].to_numpy()):
                yield self._documents(batch[row_slice], packed)

    def _documents(self, locations: pa.RecordBatch, packed: bool) -> pa.RecordBatch:
        """Read the documents at ``locations``, coalescing contiguous ranges into a single read."""
        shard, offset, length = (
            locations[name].to_numpy() for name in _LOCATION_COLUMNS
        )
        has_gap = (np.diff(shard) != 0) | (np.diff(offset) != length[:-1])
        runs = pairwise([0, *np.flatnonzero(has_gap) + 1, len(locations)])
        chunks = [
            self.read(shard[start], offset[start], length[start:end].sum())
            for start, end in runs
        ]
        ids = RaggedArray.of(np.concatenate(chunks).astype("<i4"), length)
        ids_column = (
            [ids[row].tobytes() for row in range(len(ids))]
            if packed
            else ids.to_arrow()
        )
        columns = [
            locations["doc_id"],
            self._starts[shard] + offset,
            length,
            ids_column,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


class TokenReader:
    """Random-access reader that does not need Spark.

    ``reader[doc_id]`` returns a document's token ids using one index probe and one range read.
    """

    def __init__(self, store: TokenStore):
        self._payload = _ShardReader(
            store.uri, store.id_type, store.files, store.starts
        )
        self._files, self._folder = _resolve_filesystem(store.uri)
        self._n_parts = store.n_index_parts
        self._parts: dict[int, HashPartition] = {}

    def __getitem__(self, doc_id: int) -> np.ndarray:
        key, fingerprint = _hash_doc_ids(np.array([doc_id], np.int64))
        part_id = int(key[0] % self._n_parts)
        if part_id not in self._parts:
            try:
                table = pq.read_table(
                    f"{self._folder}/index/part={part_id}", filesystem=self._files
                )
            except FileNotFoundError:
                raise KeyError(doc_id) from None
            self._parts[part_id] = HashPartition(table["stored"][0].as_py())
        matches, location = self._parts[part_id].probe(key, fingerprint)
        if not len(matches):
            raise KeyError(doc_id)
        read_args = (int(location[name][0]) for name in _LOCATION_COLUMNS)
        return self._payload.read(*read_args)


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        yield batch.filter(
            [prev != current for prev, current in pairwise([last_id, *doc_ids])]
        )
        last_id = doc_ids[-1]


def _write_token_shards(
    sorted_df: DataFrame, uri: str, encoder_args: tuple
) -> DataFrame:
    """Tokenize each sorted partition into a shard file and return each document's location.

    ``encoder_args`` are passed to ``Encoder``. They are broadcast, so each worker loads them once.
    """
    by_word = Encoder(*encoder_args).works_by_word()
    broadcast_args = sorted_df.sparkSession.sparkContext.broadcast(encoder_args)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _deduplicate_sorted_batches(split_batches(batches, BYTES_PER_CALL))
        if (first_chunk := next(chunks, None)) is None:
            return
        # Disable tokenizer threads, since Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, (fs, root) = Encoder(*broadcast_args.value), _resolve_filesystem(uri)
        encode = encoder.encode_by_word if by_word else encoder.encode
        filename = f"{first_chunk['range'][0].as_py():07d}-{uuid.uuid4().hex}.bin"
        n_written = 0
        fs.create_dir(f"{root}/payload")
        with fs.open_output_stream(f"{root}/payload/{filename}") as file:
            for batch in chain([first_chunk], chunks):
                ids = encode(batch["text"])
                file.write(ids.values)
                location = {
                    "file": pa.repeat(filename, len(ids)),
                    "offset": n_written + ids.offsets[:-1],
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **location, "n_tokens": ids.lengths}
                )
                n_written += len(ids.values)

    partitioned_df = sorted_df.withColumn("range", spark_partition_id())
    return partitioned_df.mapInArrow(
        write_shard, "doc_id bigint, file string, offset bigint, n_tokens bigint"
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig,
    text_bytes_per_shard: int = 96 << 20,
    keys_per_part: int = ENTRIES_PER_PARTITION,
) -> TokenStore:
    """Tokenize all documents, without truncation, into a new store at ``path``.

    A null or empty text is stored as just the end-of-document token. Rows are deduplicated by
    ``doc_id``, keeping the text that sorts first. Rows with a null ``doc_id`` are dropped, since
    they could not be looked up.
    """
    spark = docs.sparkSession
    uri = Location(spark, path).qualified()
    manifest = Location(spark, uri) / _MANIFEST
    if manifest.exists():
        raise FileExistsError(f"there is a token store at {path} already")
    tokenizer = Tokenizer.from_file(tokenizer_config.tokenizer_file)
    id_type = smallest_id_dtype(tokenizer, tokenizer_config.end_id)
    encoder_args = (
        tokenizer,
        id_type,
        tokenizer_config.end_id,
        tokenizer_config.special_as_text,
    )

    texts = select_id_and_text(docs).dropna(subset="doc_id")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / text_bytes_per_shard), spark.sparkContext.defaultParallelism
    )
    sorted_df = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    written_df, metrics = materialize_measured(
        _write_token_shards(sorted_df, uri, encoder_args)
    )

    shard_sizes = dict(sorted(written_df.groupBy("file").sum("n_tokens").collect()))
    shard_ids = create_small_df(spark, enumerate(shard_sizes), "shard int, file string")
    locations = _with_key_and_fingerprint(written_df.join(broadcast(shard_ids), "file"))
    locations = locations.select("key", "fingerprint", *_LOCATION_COLUMNS)
    index = PerfectHashTable.build(locations, metrics["n_rows"], keys_per_part)
    index.parts.write.partitionBy("part").parquet(f"{uri}/index")
    written_df.select("doc_id").write.parquet(f"{uri}/keys")
    starts = list(accumulate(shard_sizes.values(), initial=0))[:-1]
    store = TokenStore(uri, id_type, index.n_parts, list(shard_sizes), starts)
    manifest.create(
        json.dumps({name: v for name, v in asdict(store).items() if name != "uri"})
    )
    return store
