"""Extract words and numbers from text. Whitespace is Unicode-aware and includes no-break spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
)


def lower_or_empty(text: Column | str) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    """Split the text on whitespace into an ordered array of words."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def first_word(text: Column | str) -> Column:
    """Return the first word, or an empty string if there is none."""
    return regexp_extract(text, r"(?U)\S+", 0)


def parse_digits(text: Column | str) -> Column:
    """Parse a string of ASCII digits as a bigint; return null for other input or on overflow."""
    return regexp_extract(text, r"\A[0-9]++\z", 0).try_cast("bigint")
