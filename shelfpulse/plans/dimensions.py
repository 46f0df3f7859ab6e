"""Incrementally update a store's item and category dimensions and their bridge table from snapshots.

Both large tables are bucketed by key, so only the snapshot side of a join is shuffled. An item's attributes
are written once, when it is first seen; the dates that change afterwards are stored separately in `seen_dates`.
Links are append-only, so a load only inserts new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from shelfpulse.operators import catalog
from shelfpulse.operators.categories import (
    LINK_KEY,
    extract_distinct_paths,
    build_item_links,
    upsert_categories,
    upsert_links,
    with_link_reject_reason,
)
from shelfpulse.schemas import (
    CATEGORIES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REJECTED_LINKS,
    SEEN_DATES,
)
from shelfpulse.session import materialize
from shelfpulse.sources.store import Store, TableWrite, append, replace

_LINKS_VALIDATED_KEY = "links_vetted"


def upsert_items(store: Store, documents: DataFrame) -> Store:
    """Insert new items from snapshots and update `last_seen` for existing ones. A replay commits nothing."""
    staged = store.stage(
        *plan_item_writes(
            store, catalog.deduplicate_items(catalog.explode_items(documents))
        )
    )
    return staged.commit() if staged.differs_from(store, PRODUCTS) else store


def link_items(store: Store, documents: DataFrame) -> Store:
    """Register the snapshots' category paths and link their items to them, without loading prices."""
    return store.stage(*plan_category_writes(store, documents)).commit()


def plan_item_writes(
    store: Store, deduplicated_items: DataFrame, late: bool = False
) -> list[TableWrite]:
    """Plan the item dimension writes for the output of `deduplicate_items`, reading only stored keys and dates."""
    incoming_items = store.aligned(
        PRODUCTS, catalog.aggregate_first_last_seen(deduplicated_items)
    )
    changes = materialize(
        catalog.compute_item_changes(store.read(PRODUCTS), incoming_items, late)
    )
    new_items = changes.where("is_new").drop("is_new")
    date_updates = changes.where("NOT is_new").select(SEEN_DATES.columns)
    return [append(PRODUCTS, new_items), store.merging(SEEN_DATES, date_updates)]


def plan_category_writes(store: Store, documents: DataFrame) -> list[TableWrite]:
    """Plan the writes that register new category paths and add missing item links to the bridge table.

    An adopted or migrated bridge table may contain duplicate and invalid links. The first load quarantines those and
    rewrites the rest, once. Raises ValueError if the store has links but no categories, as all would look invalid.
    """
    existing_categories = store.read(CATEGORIES)
    bridge = store.read(PRODUCT_CATEGORIES)
    if not store.has(CATEGORIES) and not bridge.isEmpty():
        raise ValueError(
            f"{store.root} has category links but no categories; adopt or migrate those first"
        )
    categories = upsert_categories(
        existing_categories, extract_distinct_paths(documents)
    )
    items = catalog.filter_valid_items(catalog.explode_items(documents, "categories"))
    if store.marks.get(_LINKS_VALIDATED_KEY):
        incoming_links = store.aligned(
            PRODUCT_CATEGORIES, build_item_links(items, categories).distinct()
        )
        # Use a left join and filter: Spark would push an anti join below the bucket alignment and shuffle the bridge.
        new_links = incoming_links.join(
            bridge.withColumn("stored", lit(True)), LINK_KEY, "left"
        ).where("stored IS NULL")
        return [
            replace(CATEGORIES, categories),
            append(PRODUCT_CATEGORIES, new_links.select(LINK_KEY)),
        ]

    # Validate against the existing categories so that an orphaned id cannot resolve to a newly added path.
    checked_links = with_link_reject_reason(bridge, existing_categories)
    valid_links = upsert_links(checked_links.where(isnull("reason")), items, categories)
    return [
        replace(CATEGORIES, categories),
        replace(PRODUCT_CATEGORIES, valid_links).marking(_LINKS_VALIDATED_KEY, True),
        append(REJECTED_LINKS, checked_links.where(isnotnull("reason"))),
    ]
