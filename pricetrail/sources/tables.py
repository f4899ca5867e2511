"""Input table definitions and their declared schemas."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail.sources.files import Location

# Lossless conversions from stored type to declared type. Naive timestamps are treated as UTC.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaError(ValueError):
    """Raised when a declared column is missing from the files or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table name and its schema.

    A table with a ``key`` is deduplicated on that key, keeping the row with the greatest
    ``newest`` value. ``time`` names the timestamp column that readers use to skip old files.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    newest: str | None = None
    time: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path_in(self, folder: str) -> str:
        """Return the table's path under ``folder``, which may be a file or a directory."""
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"

    def check(self, spark: SparkSession, path: str) -> None:
        """Raise ``SchemaError`` for files that Spark would read as nulls or fail on mid-job."""
        actual_types = dict(spark.read.parquet(path).dtypes)
        errors = []
        for field in self.schema:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if expected not in (actual, _COMPATIBLE_TYPES.get(actual)):
                errors.append(f"{field.name} should be {expected} but is {actual}")
        if errors:
            raise SchemaError(f"{self.name} at {path}: {'; '.join(errors)}")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Validate Parquet files against the declared schema, then read them with it."""
        self.check(spark, path)
        return spark.read.schema(self.columns).parquet(path)

    def read_in(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.read(spark, self.path_in(folder))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read existing and newly arriving Parquet files at ``path`` as a stream."""
        with suppress(AnalysisException):
            # There may be no files to validate yet.
            self.check(spark, path)
        reader = spark.readStream.schema(self.columns)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(spark, path).is_file():
            # The file source only accepts directories and globs, so wrap a single file in a glob.
            folder, separator, filename = path.rpartition("/")
            path = f"{folder}{separator}{{{filename}}}"
        return reader.parquet(path)


PRODUCTS = Table("products", "product_id bigint, product_name string, link string")
PRICE_HISTORY = Table(
    "price_history",
    "obs_id bigint, product_id bigint, price bigint, parsed_at timestamp",
    time="parsed_at",
)
LISTINGS = Table(
    "listings",
    "obs_id bigint, target string, product_name string, link string, price_text string, "
    "parsed_at timestamp",
)
LISTING_PAGES = Table(
    "listing_pages",
    "page_id bigint, url string, html string, target string, fetched_at timestamp",
)
SEARCH_TARGETS = Table("search_targets", "target string, run_order int")
RAW_REQUESTS = Table(
    "raw_requests",
    "request_id bigint, user_id bigint, requested_at timestamp, budget_text string, "
    "brand_choice string, vram_choice string",
)
INTERACTIONS = Table(
    "interactions",
    "event_id bigint, user_id bigint, ts timestamp, kind string, payload string",
)
