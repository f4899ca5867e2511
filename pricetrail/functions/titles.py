"""Extract graphics card features from product titles. Training and scoring share these rules."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_substr, when

from pricetrail.functions.text import lower_or_empty

# Card manufacturers, in order of precedence for titles that mention several.
BRANDS = ("MSI", "Palit", "Gigabyte", "ASUS", "INNO3D", "KFA2", "ZOTAC", "Colorful")
# Tracked GPU series.
SERIES = ("4060", "5070", "5080", "5090")
# The Cyrillic abbreviation for gigabytes used by the retailer.
MEMORY_UNIT = "ГБ"
# Defaults for features missing from the title.
OTHER_BRAND = "Other"
UNKNOWN_SERIES = "Unknown"
DEFAULT_MEMORY_GB = 8

FEATURES = ("brand", "is_ti", "vram_gb", "series")


@dataclass(frozen=True)
class TitleRules:
    """The brands (in order of precedence) and GPU series to extract from titles."""

    brands: tuple[str, ...] = BRANDS
    series: tuple[str, ...] = SERIES


def brand(lowercase_title: Column, brands: Sequence[str] = BRANDS) -> Column:
    """Return the first entry of ``brands`` that occurs anywhere in a lowercase title."""
    matches = [when(lowercase_title.contains(name.lower()), name) for name in brands]
    return coalesce(*matches, lit(OTHER_BRAND))


def series(title: Column, tracked_series: Sequence[str] = SERIES) -> Column:
    """Return the leftmost tracked series in the title, breaking ties by longest match."""
    pattern = "|".join(map(re.escape, sorted(tracked_series, key=len, reverse=True)))
    return coalesce(regexp_substr(title, lit(pattern)), lit(UNKNOWN_SERIES))


def extract_memory_gb(title: Column) -> Column:
    """Extract the first number that is followed by the memory unit."""
    # Non-matches must be null: try_cast throws and catches an exception for every empty string.
    number_pattern = r"[0-9](?<![0-9]{2})[0-9]*+"
    digits = regexp_substr(title, lit(rf"(?U){number_pattern}(?=\s*+{MEMORY_UNIT})"))
    return coalesce(digits.try_cast("int"), lit(DEFAULT_MEMORY_GB))


def ti_flag(title: Column) -> Column:
    """Return 1 if the title contains "Ti" as a standalone word (case-insensitive), else 0."""
    return when(title.rlike(r"(?U)(?<!\S)[Tt][Ii](?!\S)"), 1).otherwise(0)


def with_title_features(
    df: DataFrame, title_col: str = "product_name", rules: TitleRules = TitleRules()
) -> DataFrame:
    """Add the non-null feature columns ``brand``, ``is_ti``, ``vram_gb`` and ``series``."""
    raw_title = col(title_col)
    features = {
        "brand": brand(col("_folded"), rules.brands),
        "is_ti": ti_flag(raw_title),
        "vram_gb": extract_memory_gb(raw_title),
        "series": series(raw_title, rules.series),
    }
    return (
        df.withColumn("_folded", lower_or_empty(raw_title))
        .withColumns(features)
        .drop("_folded")
    )
