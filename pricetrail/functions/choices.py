"""Convert button choices such as ``brand_msi`` and ``vram_16`` to title filter text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, nullif, split

from pricetrail.functions.titles import MEMORY_UNIT

# Button options in the guided search.
OFFERED_BRANDS = ("msi", "palit", "gigabyte", "asus")
OFFERED_MEMORY_GB = (8, 12, 16)
NO_PREFERENCE = "any"


def _parse_choice(choice: Column | str) -> Column:
    return nullif(get(split(choice, "_", 3), 1), lit(NO_PREFERENCE))


def brand_filter_text(choice: Column | str) -> Column:
    """Return the brand a title must contain, or an empty string for no preference."""
    return coalesce(_parse_choice(choice), lit(""))


def memory_filter_text(choice: Column | str) -> Column:
    """Return the memory size and unit a title must contain, or an empty string for any size."""
    return coalesce(concat(_parse_choice(choice), lit(f" {MEMORY_UNIT}")), lit(""))
