"""Streaming jobs that update tables from price observations.

Every job pre-aggregates a batch before shuffling it, so frequently observed items do not cause skew, and none
uses Python UDFs. Per-item state is stored in keyed tables: a batch looks up its own items without shuffling
the rest of the table (a small batch also avoids scanning it) and writes only the rows that it updates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.clock import SECONDS_PER_DAY, utc_day
from shelfpulse.functions.moments import (
    LIMB_COLUMNS,
    MOMENTS_DDL,
    price_to_limbs,
    limbs_to_moments,
    moments_to_statistics,
    sum_limbs,
    sum_moments,
)
from shelfpulse.functions.offers import in_stock
from shelfpulse.operators.changes import to_change_log_rows, with_previous_price
from shelfpulse.operators.observations import MIN_SAMPLE_SIZE, deduplicate_observations
from shelfpulse.operators.timeline import Timeline, total
from shelfpulse.schemas import (
    ITEM_KEY,
    MONEY_TYPE,
    PRICE_CHANGES,
    PRICES,
    Table,
    item_state_table,
)
from shelfpulse.session import materialize
from shelfpulse.sources.store import Store, append, get_distinct_days, replace_days
from shelfpulse.streaming.runner import start

LAST_KNOWN_PRICES = item_state_table(
    "remembered_prices", f"observed_at timestamp, price {MONEY_TYPE}"
)

CURRENT_OFFERS = item_state_table(
    "current_offers",
    f"""id bigint, price {MONEY_TYPE}, list_price {MONEY_TYPE}, in_stock boolean, observed_at timestamp,
    first_observed_at timestamp""",
)

# Each bar stores the timestamp and id of its open and close so that late rows can be ordered against them.
_PRICE_POINT_DDL = f"struct<observed_at: timestamp, id: bigint, price: {MONEY_TYPE}>"
PRICE_BARS = Table(
    "price_bars",
    f"""sku string, ean string, day date, open {_PRICE_POINT_DDL}, high_price {MONEY_TYPE}, low_price {MONEY_TYPE},
    close {_PRICE_POINT_DDL}, observations bigint""",
    dated_by="day",
)

SLIDING_WINDOW_DAYS = 7
SLIDING_MOMENTS = Table(
    "sliding_moments",
    f"sku string, ean string, first_day date, {MOMENTS_DDL}",
    "first_day",
)


def start_price_changes(
    observations: DataFrame, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Append each price change to the change log exactly once, retaining every item's last price indefinitely.

    Observations must arrive in event-time order, with equal timestamps in the same batch. A row that is no
    newer than the item's stored state is treated as a redelivery and ignored.
    """
    return start(observations, store_root, "price_changes", _stage_changes, every=every)


def _stage_changes(store: Store, batch: DataFrame) -> Store:
    incoming_df = deduplicate_observations(batch).select(
        *LAST_KNOWN_PRICES.columns, "run_id", lit(False).alias("remembered")
    )
    state_df = store.read_keys(LAST_KNOWN_PRICES, batch).withColumn(
        "remembered", lit(True)
    )
    timeline = Timeline.of(batch).along("observed_at", "remembered")
    combined_df = timeline.look_ahead(
        incoming_df.unionByName(state_df, allowMissingColumns=True),
        later_rows=total(lit(1)),
        later_memories=total(col("remembered").cast("int")),
    )
    updates_df = with_previous_price(combined_df.where("later_memories = 0"), timeline)
    updates_df = materialize(
        updates_df.where("NOT remembered AND (later_rows = 0 OR price <> old_price)")
    )
    return store.stage(
        append(PRICE_CHANGES, to_change_log_rows(updates_df)),
        store.merging(
            LAST_KNOWN_PRICES,
            updates_df.where("later_rows = 0").select(LAST_KNOWN_PRICES.columns),
        ),
    )


def start_current_offers(
    observations: DataFrame, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each item's latest offer and first-seen time. Rows may be late, duplicated or out of order."""
    return start(observations, store_root, "current_offers", _stage_offers, every=every)


def _stage_offers(store: Store, batch: DataFrame) -> Store:
    incoming_df = batch.withColumns(
        {"in_stock": in_stock(), "first_observed_at": col("observed_at")}
    )
    offers_df = (
        store.read_keys(CURRENT_OFFERS, batch)
        .unionByName(incoming_df.select(CURRENT_OFFERS.columns))
        .groupBy(*ITEM_KEY)
        .agg(
            F.max(struct("observed_at", "id", "price", "list_price", "in_stock")).alias(
                "newest"
            ),
            F.min("first_observed_at").alias("first_observed_at"),
        )
    )
    updates_df = materialize(
        offers_df.select(*ITEM_KEY, "newest.*", "first_observed_at")
    )
    return store.stage(store.merging(CURRENT_OFFERS, updates_df))


def start_price_bars(
    observations: DataFrame, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each item's daily open, high, low and close (OHLC) prices.

    The output table serves as the state, so no watermark is needed: late rows are always included, and only
    the day partitions affected by a batch are read and rewritten.
    """
    return start(
        observations.where(isnotnull("price")),
        store_root,
        "price_bars",
        _stage_bars,
        every=every,
    )


def _stage_bars(store: Store, batch: DataFrame) -> Store:
    price_point = struct("observed_at", "id", "price")
    price = col("price")
    incoming_df = batch.select(
        *ITEM_KEY,
        utc_day("observed_at"),
        price_point,
        price,
        price,
        price_point,
        lit(1).cast("bigint"),
    )
    incoming_df = incoming_df.toDF(*PRICE_BARS.columns)
    affected_days = get_distinct_days(PRICES, batch)
    bars_df = (
        store.read_days(PRICE_BARS, affected_days)
        .unionByName(incoming_df)
        .groupBy(*ITEM_KEY, "day")
        .agg(
            F.min("open").alias("open"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max("close").alias("close"),
            F.sum("observations").alias("observations"),
        )
    )
    return store.stage(replace_days(PRICE_BARS, bars_df, affected_days))


def read_price_bars(store: Store) -> DataFrame:
    """Read the stored bars with the open and close structs flattened to prices."""
    price_exprs = [
        "open.price AS open_price",
        "high_price",
        "low_price",
        "close.price AS close_price",
    ]
    return store.read(PRICE_BARS).selectExpr(
        *ITEM_KEY, "day", *price_exprs, "observations"
    )


def start_sliding_volatility(
    observations: DataFrame, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each item's price moments over 7-day sliding windows that start at every UTC midnight.

    Moments are exactly additive, so as with the bars, the output table serves as the state and no late row is dropped.
    """
    return start(
        observations.where(isnotnull("price")),
        store_root,
        "sliding_moments",
        _stage_windows,
        every=every,
    )


def _stage_windows(store: Store, batch: DataFrame) -> Store:
    affected_days = {
        day - timedelta(days=offset)
        for day in get_distinct_days(PRICES, batch)
        for offset in range(SLIDING_WINDOW_DAYS)
    }
    existing_days = affected_days.intersection(store.days(SLIDING_MOMENTS))
    windows_df = aggregate_window_moments(batch)
    if existing_days:
        is_existing = col("first_day").isin(sorted(existing_days))
        combined_df = store.read_days(SLIDING_MOMENTS, existing_days).unionByName(
            windows_df.where(is_existing)
        )
        windows_df = windows_df.where(~is_existing).unionByName(
            combined_df.groupBy(*ITEM_KEY, "first_day").agg(*sum_moments())
        )
    return store.stage(replace_days(SLIDING_MOMENTS, windows_df, affected_days))


def aggregate_window_moments(prices_df: DataFrame) -> DataFrame:
    """Aggregate observations with non-null prices into moments per item and sliding window.

    Rows are pre-aggregated by day, and each day is exploded into its windows only after the shuffle.
    """
    limbs_df = prices_df.select(
        *ITEM_KEY, unix_date(utc_day("observed_at")).alias("day"), *price_to_limbs()
    )
    daily_df = (
        limbs_df.groupBy(*ITEM_KEY, "day").agg(*sum_limbs()).repartition(*ITEM_KEY)
    )
    exploded_df = daily_df.withColumn(
        "age", explode(lit(list(range(SLIDING_WINDOW_DAYS))))
    )
    windowed_df = exploded_df.select(
        *ITEM_KEY,
        date_from_unix_date(col("day") - col("age")).alias("first_day"),
        *LIMB_COLUMNS,
    )
    return (
        windowed_df.groupBy(*ITEM_KEY, "first_day")
        .agg(*sum_limbs())
        .select(*ITEM_KEY, "first_day", *limbs_to_moments())
    )


def read_sliding_volatility(
    store: Store, min_sample: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return the statistics of every window with at least `min_sample` prices, including windows still open."""
    window_start = timestamp_seconds(
        unix_date("first_day").cast("bigint") * SECONDS_PER_DAY
    )
    windows_df = store.read(SLIDING_MOMENTS).where(col("sample_size") >= min_sample)
    return windows_df.select(
        *ITEM_KEY, window_start.alias("window_start"), *moments_to_statistics()
    )
