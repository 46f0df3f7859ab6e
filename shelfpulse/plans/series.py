"""Maintain a copy of the price history clustered by sku for product page lookups.

The history is partitioned by date, which suits loads and trailing windows but spreads each sku across every file.
`price_series` holds the same rows bucketed and sorted by sku across dates, in a few directories. A sku filter opens one
bucket per directory and skips most of it. Rows stored since the last sync, including late-arriving ones, are read from
the history, so results are never stale.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from shelfpulse.schemas import PRICE_SERIES, PRICES
from shelfpulse.sources.store import Store, replace

_SERIES_VERSION_KEY = "price_series_version"


def cluster_history(store: Store) -> Store:
    """Create `price_series`, or sync new history rows into it. Once it exists, every compaction also syncs it."""
    staged = stage_series(store)
    return store if staged is store else staged.commit()


def stage_series(store: Store) -> Store:
    """Stage `cluster_history` for the store's next commit."""
    unsynced_view = _get_unsynced_view(store)
    if unsynced_view is None:
        return mark_series_synced(
            store.stage(replace(PRICE_SERIES, store.read(PRICES)))
        )
    if not unsynced_view.parts[PRICES.name]:
        return store
    return mark_series_synced(
        store.stage(store.merging(PRICE_SERIES, unsynced_view.read(PRICES)))
    )


def mark_series_synced(store: Store) -> Store:
    """Record that `price_series` has exactly the same rows as the history as of the store's next commit."""
    return store.mark(_SERIES_VERSION_KEY, store.version + 1)


def read_prices_by_sku(
    store: Store, days: Callable[[date], bool] | None = None
) -> DataFrame:
    """Read the history in the best layout for a `sku` filter. As in `Store.read`, `days` prunes partitions, not rows."""
    unsynced_view = _get_unsynced_view(store)
    if unsynced_view is None:
        return store.read(PRICES, days)
    return store.read(PRICE_SERIES).unionByName(unsynced_view.read(PRICES, days))


def _get_unsynced_view(store: Store) -> Store | None:
    """Return a view of the rows added since the last sync, or None if never synced or the history was since rewritten."""
    return (
        store.gained_since(store.marks[_SERIES_VERSION_KEY], PRICES)
        if _SERIES_VERSION_KEY in store.marks
        else None
    )
