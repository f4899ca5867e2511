"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input schema. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pricetrail.llm.decontamination import drop_contaminated
from pricetrail.llm.near_duplicates import drop_near_duplicates
from pricetrail.llm.queries import (
    N_SHARDS,
    read_table,
    train_severity_model,
    plan_training_mix,
)
from pricetrail.llm.sharding import assign_shards
from pricetrail.llm.toxicity import drop_toxic
from pricetrail.plans.scratch import new_scratch_path
from pricetrail.sources.files import Location


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labelled data; null text counts as empty."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with blank text or a null id are retained."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each document id that contains a benchmark item; blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time the training mix samples a document; blank texts are excluded.

    The few partially sampled texts are truncated, so ``n_chars`` is recomputed.
    """
    sampled_df = plan_training_mix(docs).draw(docs)
    return sampled_df.withColumn("n_chars", length("text").cast("bigint"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to all rows, even duplicate or blank; equal texts share a shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Pass the ``work_folder`` of an interrupted run to resume after its last completed stage.
    """
    work_dir = Location(spark, work_folder or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (work_dir / name).exists():
            staging_dir = Location(
                spark, f"{work_dir / name}-{uuid.uuid4().hex}.unfinished"
            )
            stage(spark, docs, sf_dir).write.parquet(str(staging_dir))
            staging_dir.move_to(work_dir / name)
        docs = spark.read.parquet(str(work_dir / name))
    return docs
