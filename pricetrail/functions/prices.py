"""Parse, validate and aggregate prices, which are stored as whole roubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullif,
    nullifzero,
    regexp_extract,
    replace,
    when,
)

CURRENCY_SIGN = "₽"

# Higher values are parsing errors, typically the current and previous prices concatenated.
MAX_PLAUSIBLE_PRICE = 9_999_999


def parse_price(text: Column | str) -> Column:
    """Parse a display price such as ``45 999 ₽``, returning null if it is malformed.

    The currency sign and plain spaces may appear anywhere; other whitespace only at either end.
    """
    stripped = replace(replace(text, lit(CURRENCY_SIGN)), lit(" "))
    digits = regexp_extract(stripped, r"(?U)\A\s*+([0-9]++)\s*+\z", 1)
    # Map non-matches to null: try_cast throws and catches an exception for every empty string.
    return nullif(digits, lit("")).try_cast("bigint")


def is_plausible(price_col: str = "price") -> Column:
    """Return whether the price is within the plausible range."""
    return col(price_col).between(1, MAX_PLAUSIBLE_PRICE)


def exact_sum(price_col: str = "price") -> Column:
    """Sum 64-bit prices as decimals to keep the result exact and avoid overflow."""
    return F.sum(col(price_col).cast("decimal(28,0)"))


def divide_and_round(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, half away from zero, without floating point."""
    magnitude = call_function("div", F.abs(total) * 2 + count, nullifzero(count * 2))
    return when(total < 0, -magnitude).otherwise(magnitude)
