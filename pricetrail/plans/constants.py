"""Build Spark literals and small DataFrames from Python values without starting Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows, e.g. for a report."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
