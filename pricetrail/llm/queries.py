"""Entry points that run each corpus operator on a data directory with its production settings.

Some queries have a matching ``*_SQL`` constant, a DuckDB reference implementation used in tests.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from pricetrail.llm.decontamination import flag_contaminated
from pricetrail.llm.licences import scan_licences
from pricetrail.llm.lines import drop_repeated_lines
from pricetrail.llm.main_text import extract_main_text
from pricetrail.llm.mixing import MixPlan, MixConfig, plan_mix, assign_cyclic_weights
from pricetrail.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from pricetrail.llm.neighbours import HashIndex
from pricetrail.llm.sharding import assign_shards, text_group_key, record_bytes
from pricetrail.llm.token_store import TokenizerConfig, TokenStore, write_token_store
from pricetrail.llm.toxicity import SeverityModel, fit_severity, grade_severity
from pricetrail.plans.scratch import materialize, new_scratch_path

N_SHARDS = 40
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_ID = 1

_LOWER_A_TO_Z = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def train_severity_model(spark: SparkSession, sf_dir: str) -> SeverityModel:
    """Train the toxicity model, treating each value of the ``toxic`` label as a severity grade."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return fit_severity(docs, labels, "toxic")


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and at most 2 epochs."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and identify the item."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, sf_dir, "documents")).summary()


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and remaining text's checksum."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    checksum = sha2("text", 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", checksum)


KEPT_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS goes
    FROM (
        SELECT *, regexp_replace(translate(line, {_LOWER_A_TO_Z}),
                                 '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
        FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))


def token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back their offsets, lengths and checksums."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    config = TokenizerConfig(os.path.join(resolved_dir, TOKENIZER_FILE), EOS_ID)
    docs = read_table(spark, sf_dir, "documents")
    store = TokenStore.open(
        write_token_store(docs, new_scratch_path(spark, "tokens"), config).uri
    )
    tokens_df = store.fetch(store.keys(spark), packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(coalesce(col("text").cast("binary"), lit(b""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_group_key().alias("group"),
    )
    sharded_df = assign_shards(
        materialize(records), N_SHARDS, col("size"), col("group")
    )
    return sharded_df.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    return grade_severity(
        read_table(spark, sf_dir, "documents"), train_severity_model(spark, sf_dir)
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 85% on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, percent=85)
    ).drop("n_rows")


JACCARD_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_A_TO_Z}), '[^ \x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ') for i in range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(origin) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return HashIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)
