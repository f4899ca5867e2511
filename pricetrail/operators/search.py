"""Single-request search for the cheapest current offers within a budget."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from pricetrail.functions.text import lower_or_empty
from pricetrail.operators.offers import get_latest_offers
from pricetrail.plans.ranking import top

TOP_OFFERS_LIMIT = 3
OFFER_SORT_ORDER = ("price", "product_id")


class BudgetError(ValueError):
    """Raised when a budget is not a valid non-negative integer."""


def parse_budget(budget: int | str) -> int:
    """Parse a budget as an integer. Only ASCII digits are allowed: no sign, spaces or decimals."""
    match = re.fullmatch(r"0*([0-9]{1,19})", str(budget))
    if not match or int(match[1]) >= 2**63:
        raise BudgetError(
            f"the budget must be digits only, such as 40000, not {budget!r}"
        )
    return int(match[1])


def title_contains(text: Column) -> Column:
    """Check whether the raw title contains ``text`` literally, ignoring case but not whitespace."""
    return lower_or_empty("product_name").contains(lower(text))


def search(
    products: DataFrame,
    history: DataFrame,
    budget: int | str,
    brand: str = "",
    memory: str = "",
    limit: int = TOP_OFFERS_LIMIT,
) -> DataFrame:
    """Return the cheapest products within budget whose title contains ``brand`` and ``memory``.

    The budget applies only to the latest price; earlier, lower prices are ignored.
    """
    max_price = parse_budget(budget)
    for text in filter(None, (brand, memory)):
        products = products.where(title_contains(lit(text)))
    within_budget = get_latest_offers(products, history).where(
        col("price") <= max_price
    )
    return top(
        within_budget.select("product_id", "product_name", "price", "link"),
        OFFER_SORT_ORDER,
        limit,
    )
