"""Query API for the tracker's website, served from a single version of a store.

    tracker = Tracker(Store.open(spark, "/data/store"))
    tracker.search("doce de leite").show()

Queries read tables precomputed by the load and refresh jobs. Only `history` reads the price history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit

from shelfpulse.functions.clock import EPOCH, instant, get_max_timestamp
from shelfpulse.functions.moments import STATISTIC_COLUMNS
from shelfpulse.operators import changes, offers, search, volatility
from shelfpulse.operators.ranking import get_top_rows
from shelfpulse.plans.history import latest_prices
from shelfpulse.plans.index import read_index_for_terms
from shelfpulse.plans.refresh import get_last_refresh_time
from shelfpulse.plans.series import read_prices_by_sku
from shelfpulse.schemas import ITEM_KEY, PRICE_CHANGES, PRODUCTS, VOLATILITY_METRICS
from shelfpulse.session import materialize
from shelfpulse.sources.store import Store


@dataclass(frozen=True)
class Tracker:
    store: Store

    def products(self, limit: int = 20) -> DataFrame:
        """Return the first `limit` items of the catalog."""
        return offers.list_products(self.store.read(PRODUCTS), limit)

    def search(
        self,
        query: str,
        limit: int = search.DEFAULT_ROWS,
        order: Literal["key", "rank"] = "key",
    ) -> DataFrame:
        """Return the top items matching all terms of `query`, by item key or relevance, with their latest offer."""
        sort_keys = {"key": ITEM_KEY, "rank": [desc("rank"), *ITEM_KEY]}[order]
        normalized_query = (
            self.store.spark.range(1).select(search.query_terms(lit(query))).first()[0]
        )
        terms = normalized_query.split(" ")
        matches_df = read_index_for_terms(self.store, terms).where(
            search.contains_all_terms(lit(terms))
        )
        page_df = materialize(
            get_top_rows(
                matches_df.withColumn("rank", search.relevance(lit(normalized_query))),
                sort_keys,
                limit,
            )
        )
        # Push down the page's SKUs as a filter to skip most of the sorted item files and keep the joins small.
        sku_filter = col("sku").isin(
            [row.sku for row in page_df.select("sku").collect()]
        )
        return (
            page_df.join(self.store.read(PRODUCTS).where(sku_filter), ITEM_KEY)
            .join(latest_prices(self.store).where(sku_filter), ITEM_KEY, "left")
            .select(
                "place",
                *ITEM_KEY,
                *offers.DETAIL_COLUMNS,
                "price",
                "list_price",
                "available",
                "rank",
            )
            .orderBy("place")
        )

    def search_page(
        self, query: str, sort_by: str = "relevance", page_no: int = 0
    ) -> DataFrame:
        """Return one page of the first 200 matches. Set `sort_by` to 'price_asc' or 'price_desc' to sort by price."""
        matches_df = self.search(query, search.MAX_RESULTS_PER_SEARCH)
        pages_df = search.paginate(matches_df, Window.partitionBy(), lit(sort_by))
        return (
            pages_df.where(col("page_no") == page_no).drop("page_no").orderBy("place")
        )

    def offer(self, sku: str, ean: str) -> DataFrame:
        """Return an item's current offer, as shown on its product page."""
        return _filter_by_item(
            offers.get_current_offers(
                self.store.read(PRODUCTS), latest_prices(self.store)
            ),
            sku,
            ean,
        )

    def history(
        self,
        sku: str,
        ean: str | None = None,
        range_days: int = 0,
        now: datetime | None = None,
    ) -> DataFrame:
        """Return a SKU's observations, oldest first. If `range_days` is set, start that many days before `now`."""
        if range_days:
            since = (now or datetime.now(UTC)).astimezone(UTC) - timedelta(
                days=range_days
            )
            prices_df = read_prices_by_sku(self.store, lambda day: day >= since.date())
            prices_df = prices_df.where(col("observed_at") >= instant(since))
        else:
            prices_df = read_prices_by_sku(self.store)
        history_df = _filter_by_item(prices_df, sku, ean).orderBy(
            "observed_at", "ean", "id"
        )
        return history_df.select(
            "ean", "price", "list_price", "available", "observed_at"
        )

    def price_changes(
        self, limit: int = 50, direction: Literal["all", "up", "down"] = "all"
    ) -> DataFrame:
        """Return the latest price changes. `direction` is applied after `limit`, so fewer rows may be returned.

        Reads the latest day partition of the change log, then doubles the number of days until the page is full.
        """
        days = self.store.days(PRICE_CHANGES) or []
        num_days = 1
        while True:
            is_full_scan = num_days >= len(days)
            change_log_df = (
                self.store.read(PRICE_CHANGES)
                if is_full_scan
                else self.store.read_days(PRICE_CHANGES, set(days[-num_days:]))
            )
            recent_df = changes.get_recent_changes(
                change_log_df, self.store.read(PRODUCTS), limit
            )
            if is_full_scan or recent_df.count() >= limit:
                return (
                    recent_df
                    if direction == "all"
                    else recent_df.where(changes.change_direction() == direction)
                )
            num_days *= 2

    def most_volatile(self, window_days: int = 30, limit: int = 50) -> DataFrame:
        """Return the items with the highest stored coefficient of variation, or no rows for a window never refreshed.

        An item that the last refresh could not recompute is ranked by its previous metrics and flagged as `stale`.
        """
        metrics_df = self.store.read(VOLATILITY_METRICS)
        products_df = self.store.read(PRODUCTS)
        refreshed_at = (
            get_last_refresh_time(self.store)
            or get_max_timestamp(metrics_df, "computed_at")
            or EPOCH
        )
        ranked_df = volatility.top_volatile(
            metrics_df, products_df, window_days, limit, also=["computed_at"]
        )
        return ranked_df.withColumn(
            "stale", col("computed_at") != instant(refreshed_at)
        )

    def item_volatility(self, sku: str, ean: str) -> DataFrame:
        """Return an item's stored volatility metrics, shortest window first."""
        metrics_df = _filter_by_item(self.store.read(VOLATILITY_METRICS), sku, ean)
        return metrics_df.select("window_days", *STATISTIC_COLUMNS).orderBy(
            "window_days"
        )


def _filter_by_item(df: DataFrame, sku: str, ean: str | None) -> DataFrame:
    df = df.where(col("sku") == sku)
    return df if ean is None else df.where(col("ean") == ean)
