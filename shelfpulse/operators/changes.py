"""Build the price change log and its reports.

A change is a difference between an item's prices in two consecutive observations. A null price masks
a change (10, null, 12 logs nothing), while a missing observation does not (10, missing, 12 logs one).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    unix_micros,
    when,
)

from shelfpulse.functions.clock import instant, get_time_range, utc_week
from shelfpulse.functions.display import (
    STORE_TIMEZONE,
    format_price_change,
    format_money,
    format_name_and_brand,
    format_time,
)
from shelfpulse.functions.offers import change_percent, price_changed
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.observations import (
    deduplicate_partitioned_by_item,
    deduplicate_observations,
    get_latest_observations,
    filter_to_items,
)
from shelfpulse.operators.ranking import compute_median_bounds, get_top_rows
from shelfpulse.operators.timeline import Timeline, nearest_non_null, adjacent_row
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

CHANGE_KEY = [*ITEM_KEY, "observed_at"]


def to_change_log_rows(observations: DataFrame) -> DataFrame:
    """Return change log rows for the observations whose `price` differs from their `old_price`."""
    return observations.where(price_changed("old_price", "price")).select(
        *CHANGE_KEY,
        "run_id",
        "old_price",
        col("price").alias("new_price"),
        change_percent("old_price", "price").alias("change_percent"),
    )


def with_previous_price(
    deduplicated_prices: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add a nullable `old_price` column to a history that has one row per item and timestamp."""
    with_previous = timeline.look_back(
        deduplicated_prices, previous=adjacent_row("price")
    )
    return with_previous.withColumn("old_price", col("previous.price")).drop("previous")


def detect_price_changes(
    deduplicated_prices: DataFrame, timeline: Timeline
) -> DataFrame:
    return to_change_log_rows(with_previous_price(deduplicated_prices, timeline))


def build_change_log(prices: DataFrame) -> DataFrame:
    """Build the full change log from the price history. The result matches an incremental, run-by-run load."""
    timeline = Timeline.of(prices)
    return detect_price_changes(
        (
            deduplicate_observations(prices)
            if timeline.sliced
            else deduplicate_partitioned_by_item(prices)
        ),
        timeline,
    )


def with_old_prices(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the item's previous price as `old_price` to incoming observations (one per item and run).

    The previous observation may come from `incoming` or from `existing`, which holds a few stored rows
    per item. If both have a row with the same timestamp, the incoming row takes precedence.
    """
    existing_prices = existing.select(
        *CHANGE_KEY, "price", lit(False).alias("_incoming")
    )
    combined = incoming.withColumn("_incoming", lit(True)).unionByName(
        existing_prices, allowMissingColumns=True
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy(unix_micros("observed_at"))
    preceding_window = item_window.rangeBetween(Window.unboundedPreceding, -1)
    previous = F.max(struct("observed_at", "_incoming", "price")).over(preceding_window)
    return (
        combined.withColumn("old_price", previous["price"])
        .where("_incoming")
        .drop("_incoming")
    )


def diff_change_logs(old_log: DataFrame, new_log: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates that turn `old_log` into `new_log`."""
    old_entries = old_log.select(
        *CHANGE_KEY, col("old_price").alias("previous_old_price")
    )
    action = (
        when(isnull("previous_old_price"), "insert")
        .when(isnull("old_price"), "delete")
        .when(col("old_price") != col("previous_old_price"), "update")
    )
    return (
        new_log.join(old_entries, CHANGE_KEY, "full")
        .select(
            *CHANGE_KEY,
            action.alias("action"),
            "old_price",
            "new_price",
            "previous_old_price",
        )
        .where(isnotnull("action"))
    )


def change_direction() -> Column:
    """Return 'up' or 'down' by comparing the prices directly, since a change from 0 has no percentage."""
    return when(col("new_price") > col("old_price"), "up").otherwise("down")


def get_recent_changes(
    changes: DataFrame, products: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the most recent price changes for catalog items, enriched with product details."""
    enriched = changes.join(products, ITEM_KEY).select(
        *ITEM_KEY,
        "name",
        "brand",
        "image",
        "url",
        "old_price",
        "new_price",
        "change_percent",
        "observed_at",
    )
    return get_top_rows(enriched, [desc("observed_at"), *ITEM_KEY], limit)


def get_recent_changes_from_history(
    prices: DataFrame, products: DataFrame, limit: int = 50
) -> DataFrame:
    """Compute `get_recent_changes` without a stored change log or a shuffle of the full history.

    Start with the last day and extend the lookback until it contains enough changes or covers the full history.
    Older rows are looked up only for items whose first row in the lookback period could still appear in the result.
    """
    min_time, max_time = get_time_range(prices, "observed_at")
    lookback = timedelta(days=1)
    while True:
        start_time = max_time - min(lookback, max_time - min_time)
        in_period = col("observed_at") >= instant(start_time)
        recent_prices = prices.where(in_period)
        candidates = Timeline.of(recent_prices).look_back(
            deduplicate_observations(recent_prices), previous=adjacent_row("price")
        )
        candidates = candidates.selectExpr(
            *CHANGE_KEY, "run_id", "price", "previous", "previous.price AS old_price"
        )
        candidates = materialize(
            candidates.where(isnull("previous") | price_changed("old_price", "price"))
        )
        recent_changes = get_recent_changes(
            to_change_log_rows(candidates), products, limit
        )
        if start_time == min_time:
            return recent_changes
        change_count, oldest_micros = recent_changes.agg(
            count("*"), unix_micros(F.min("observed_at"))
        ).first()
        if change_count >= limit:
            break
        lookback *= 16

    unresolved = candidates.where(
        isnull("previous") & (unix_micros("observed_at") >= oldest_micros)
    ).drop("old_price")
    (earlier_prices,) = filter_to_items(unresolved, prices.where(~in_period))
    resolved = unresolved.join(
        get_latest_observations(earlier_prices).select(
            *ITEM_KEY, col("price").alias("old_price")
        ),
        ITEM_KEY,
    )
    return get_recent_changes(
        to_change_log_rows(candidates.unionByName(resolved)), products, limit
    )


def rank_changes_by_direction(recent_changes: DataFrame) -> DataFrame:
    """Rank the output of `get_recent_changes` separately for the 'all', 'up' and 'down' tabs."""
    by_direction = recent_changes.withColumn(
        "direction", explode(array(lit("all"), change_direction()))
    )
    rank = row_number().over(Window.partitionBy("direction").orderBy("place"))
    return by_direction.withColumn("place", rank).select(
        "direction",
        "place",
        *ITEM_KEY,
        "name",
        "brand",
        "old_price",
        "new_price",
        "change_percent",
        "observed_at",
    )


def build_change_report(
    changes: DataFrame, products: DataFrame, timezone: str = STORE_TIMEZONE
) -> DataFrame:
    """Format all price changes of catalog items for display."""
    old_price = col("old_price")
    new_price = col("new_price")
    return changes.join(products, ITEM_KEY).select(
        *CHANGE_KEY,
        *format_name_and_brand(),
        change_direction().alias("direction"),
        format_money(old_price).alias("old_text"),
        format_money(new_price).alias("new_text"),
        format_price_change(old_price, new_price).alias("percent_text"),
        format_time("observed_at", timezone).alias("time_text"),
    )


def summarize_brand_repricing(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Count increases, decreases and repriced items per brand and UTC week, with the exact median absolute percent change."""
    keys = ["brand", "week"]
    brand_changes = materialize(
        changes.join(products, ITEM_KEY).select(
            *ITEM_KEY,
            "brand",
            utc_week("observed_at").alias("week"),
            (col("new_price") > col("old_price")).alias("rose"),
            F.abs("change_percent").alias("size"),
        )
    )
    counts = brand_changes.groupBy(*keys).agg(
        count_if("rose").alias("rises"),
        count_if(~col("rose")).alias("falls"),
        count_distinct(*ITEM_KEY).alias("changed_items"),
    )
    medians = compute_median_bounds(brand_changes, keys, "size").select(
        *keys,
        ((col("lower_middle") + col("upper_middle")) / 2).alias("median_abs_percent"),
    )
    return lookup_join(counts, medians, keys, "left")


def find_relisting_changes(prices: DataFrame, identity_groups: DataFrame) -> DataFrame:
    """Find price changes missing from the log because the product was relisted under another SKU or barcode.

    An item's first positive price is compared with the last positive price of its predecessor: the member of its
    identity group (see `assign_identity_groups`) whose last positive price most recently precedes it. The greatest
    key breaks ties. Start and end events are sorted into one timeline to avoid a self-join within each group.
    """
    observation = struct("observed_at", "id", "price")
    lifespans = (
        prices.where("price > 0")
        .groupBy(*ITEM_KEY)
        .agg(array(F.min(observation), F.max(observation)).alias("life"))
    )
    group_key = ["group_sku", "group_ean"]
    events = (
        lifespans.join(identity_groups.where("group_size > 1"), ITEM_KEY)
        .select(*group_key, *ITEM_KEY, posexplode("life").alias("is_end", "sighting"))
        .select(
            *group_key,
            *ITEM_KEY,
            col("is_end").cast("boolean"),
            "sighting.observed_at",
            "sighting.price",
        )
    )
    timeline = Timeline(
        sliced=True, keys=group_key, order=["observed_at", "is_end", *ITEM_KEY]
    )
    return (
        timeline.look_back(
            materialize(events),
            old=nearest_non_null(when(col("is_end"), struct(*ITEM_KEY, "price"))),
        )
        .where("NOT is_end AND old.price <> price")
        .select(
            *CHANGE_KEY,
            *(col("old")[name].alias(f"old_{name}") for name in (*ITEM_KEY, "price")),
            col("price").alias("new_price"),
            change_percent("old.price", "price").alias("change_percent"),
        )
    )
