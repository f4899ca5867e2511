"""Incremental reads of the latest prices across store versions, for long-running jobs."""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetrail.operators.offers import latest_prices
from pricetrail.plans.scratch import materialize
from pricetrail.sources.store import Store


@dataclass
class IncrementalPriceReader:
    """Reads a store's full history once, then only the rows appended since the last read."""

    _store: Store | None = None
    _prices: DataFrame | None = None

    def get(self, store: Store) -> DataFrame:
        """Return the latest priced observation per product. A rewritten history is fully reread."""
        if self._store and store.only_adds_prices_to(self._store):
            added, _ = store.history_changes(self._store)
            observations = added.unionByName(self._prices)
        else:
            observations = store.history()
        self._store, self._prices = copy(store), materialize(
            latest_prices(observations)
        )
        return self._prices
