"""Views of an item's price history: raw series, validity periods, daily grids and point-in-time offers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from shelfpulse.functions.clock import MICROS_PER_DAY, to_micros, utc_day
from shelfpulse.functions.display import STORE_TIMEZONE, format_day
from shelfpulse.functions.offers import in_stock, is_discounted, percent_of
from shelfpulse.operators.joins import lookup_join, sparse_lookup_join
from shelfpulse.operators.observations import (
    deduplicate_observations,
    item_period_window,
    filter_to_items,
    latest_first_order,
    compute_median_prices,
)
from shelfpulse.operators.ranking import get_first_row_per_group, number_rows
from shelfpulse.operators.timeline import (
    RunningAggregate,
    Timeline,
    lowest,
    nearest_non_null,
    adjacent_row,
)
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

OUTLIER_FACTOR = 5


def get_price_history(prices: DataFrame, skus: DataFrame) -> DataFrame:
    """Return all observations of the given SKUs, numbered oldest first in `place`. A SKU's EANs form one series."""
    sku_prices = lookup_join(
        prices.drop("run_id"), skus.select("sku").distinct(), ["sku"], "left_semi"
    )
    return number_rows(sku_prices, ["sku"], ["observed_at", "ean", "id"]).select(
        "sku", "place", "id", "ean", "price", "list_price", "available", "observed_at"
    )


def get_history_for_ranges(
    prices: DataFrame,
    ranges: DataFrame,
    as_of: datetime,
    timezone: str = STORE_TIMEZONE,
) -> DataFrame:
    """Return chart points for each `sku, range_days` in `ranges`, including null prices. Range 0 is the full history."""
    valid_ranges = (
        ranges.where("range_days >= 0").select("sku", "range_days").distinct()
    )
    age_micros = to_micros(as_of) - unix_micros("observed_at")
    in_range = (col("range_days") == 0) | (
        age_micros <= col("range_days").cast("double") * MICROS_PER_DAY
    )
    return (
        lookup_join(prices, valid_ranges, ["sku"])
        .where(in_range)
        .select("sku", "range_days", "id", "ean", "price", "observed_at")
        .withColumn("day_label", format_day("observed_at", timezone))
    )


def _group_consecutive_states(prices: DataFrame, state: Column) -> DataFrame:
    """Collapse each item's consecutive observations with the same `state` into one period (gaps and islands).

    `before` holds the last price of the previous period, and `after` the start time and first price of the next.
    """
    timeline = Timeline.of(prices)
    states = timeline.look_back(
        deduplicate_observations(prices).withColumn("state", state),
        previous=adjacent_row("state"),
    )
    with_transitions = states.withColumn(
        "turned_at", expr("if(state <=> previous.state, NULL, observed_at)")
    ).drop("previous")
    periods = (
        timeline.look_back(
            with_transitions, last_turn=nearest_non_null(col("turned_at"))
        )
        .groupBy(
            *ITEM_KEY, coalesce("turned_at", "last_turn").alias("first_at"), "state"
        )
        .agg(
            F.max("observed_at").alias("last_at"),
            min_by("price", "observed_at").alias("first_price"),
            max_by("price", "observed_at").alias("last_price"),
            count("*").alias("observations"),
        )
    )
    period_timeline = timeline.along("first_at")
    periods = period_timeline.look_back(periods, before=adjacent_row("last_price"))
    return period_timeline.look_ahead(
        periods, after=adjacent_row("first_at", "first_price")
    )


def compute_price_periods(prices: DataFrame) -> DataFrame:
    """Return the validity periods in which an item's price, list price and availability were unchanged."""
    return _group_consecutive_states(
        prices, struct("price", "list_price", "available")
    ).select(
        *ITEM_KEY,
        col("first_at").alias("valid_from"),
        col("after.first_at").alias("valid_to"),
        col("last_at").alias("last_observed_at"),
        "state.*",
        "observations",
    )


def find_stockout_episodes(prices: DataFrame) -> DataFrame:
    """Find the periods in which an item was out of stock, with its price immediately before and after."""
    episodes = _group_consecutive_states(prices, in_stock()).where(~col("state"))
    return episodes.select(
        *ITEM_KEY,
        col("first_at").alias("started_at"),
        col("after.first_at").alias("restocked_at"),
        "observations",
        col("before.last_price").alias("price_before"),
        col("after.first_price").alias("price_after"),
    )


def forward_fill_daily_prices(prices: DataFrame) -> DataFrame:
    """Return one row per UTC day from an item's first observation to its last, forward-filling prices."""
    dated_prices = prices.withColumn("seen_on", utc_day("observed_at"))
    closing_prices = get_first_row_per_group(
        dated_prices, [*ITEM_KEY, "seen_on"], [isnull("price"), *latest_first_order()]
    )
    day_window = item_period_window("seen_on")
    filled_prices = closing_prices.select(
        *ITEM_KEY,
        "seen_on",
        last("price", ignorenulls=True).over(day_window).alias("price"),
        F.max(when(isnotnull("price"), col("seen_on")))
        .over(day_window)
        .alias("priced_on"),
        coalesce(datediff(lead("seen_on").over(day_window), "seen_on"), lit(1)).alias(
            "span"
        ),
    )
    day = date_add("seen_on", "offset")
    return filled_prices.withColumn(
        "offset", explode(sequence(lit(0), col("span") - 1))
    ).select(
        *ITEM_KEY,
        day.alias("day"),
        (col("offset") == 0).alias("observed"),
        "price",
        datediff(day, "priced_on").alias("age_days"),
    )


def join_offers_as_of(visits: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each visit (`sku, ean, requested_at`) to the offer known at that time and the next different price.

    Visits and observations are sorted into one timeline to avoid joining each visit to its item's full
    history. Items with no visits are filtered out first.
    """
    (prices,) = filter_to_items(visits, prices)
    visit_events = visits.select(
        *ITEM_KEY, col("requested_at").alias("observed_at"), lit(True).alias("is_visit")
    )
    offers = deduplicate_observations(prices).select(
        *ITEM_KEY, "observed_at", "price", "available"
    )
    events = offers.withColumn("is_visit", lit(False)).unionByName(
        visit_events.distinct(), allowMissingColumns=True
    )
    max_visits_per_item = (
        visits.groupBy(*ITEM_KEY).count().agg(F.max("count")).first()[0] or 0
    )
    timeline = Timeline.of(prices, more_rows=max_visits_per_item).along(
        "observed_at", "is_visit"
    )

    offer = when(~col("is_visit"), struct("price", "available", "observed_at"))
    events = timeline.look_back(
        events, offer=nearest_non_null(offer), last_known=nearest_non_null(col("price"))
    )
    price_change = when(
        col("price") != col("last_known"), struct("price", "observed_at")
    )
    next_change = when(isnotnull("offer.price"), col("move"))
    visit_offers = (
        timeline.look_ahead(
            events.where(col("is_visit") | price_change.isNotNull()),
            move=nearest_non_null(price_change),
        )
        .where("is_visit")
        .select(
            *ITEM_KEY,
            col("observed_at").alias("requested_at"),
            "offer.*",
            next_change.price.alias("next_price"),
            next_change.observed_at.alias("next_at"),
        )
    )
    return lookup_join(visits, visit_offers, [*ITEM_KEY, "requested_at"])


def audit_discounts(prices: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find the start of each advertised discount and check whether its price is below the lookback period's minimum."""
    timeline = Timeline.of(prices)
    price = col("price")
    previous = adjacent_row("observed_at", "price", is_discounted().alias("discounted"))
    observations = timeline.look_back(
        deduplicate_observations(prices).where(price > 0), previous=previous
    )
    is_discount_start = is_discounted() & ~col("previous.discounted")

    # Split time into blocks as long as the lookback. A discount's lookback period then covers its own block
    # up to its start, plus the previous block from the same offset onward. This takes two running minima,
    # whereas a sliding window frame would rescan rows repeatedly. Each price is therefore emitted in both blocks.
    block_micros = lookback_days * MICROS_PER_DAY

    def make_block_entry(time_column: str, role: int, block_shift: int = 0) -> Column:
        offset = pmod(unix_micros(time_column), block_micros)
        block = unix_micros(time_column) - offset + block_shift * block_micros
        return struct(
            block.alias("block"), offset.alias("offset"), lit(role).alias("role")
        )

    def running_min_price(role: int) -> RunningAggregate:
        return lowest(when(col("role") == role, col("previous.price")))

    start_role, same_block_role, previous_block_role = range(3)
    price_entries = [
        make_block_entry("previous.observed_at", same_block_role),
        make_block_entry("previous.observed_at", previous_block_role, block_shift=1),
    ]
    entries = when(
        is_discount_start,
        array(make_block_entry("observed_at", start_role), *price_entries),
    ).otherwise(array(*price_entries))
    # When a price repeats, only its last observation can affect the minimum.
    exploded = observations.where(
        is_discount_start | (price != col("previous.price"))
    ).select("*", inline(entries))
    block_timeline = timeline.along("offset", "role", within=["block"])
    exploded = block_timeline.look_ahead(
        block_timeline.look_back(exploded, late=running_min_price(same_block_role)),
        early=running_min_price(previous_block_role),
    )
    return exploded.where(col("role") == start_role).select(
        *ITEM_KEY,
        col("observed_at").alias("started_at"),
        "price",
        "list_price",
        percent_of(col("list_price") - price, col("list_price")).alias(
            "claimed_percent"
        ),
        least("early", "late").alias("prior_low"),
        (price < least("early", "late")).alias("genuine"),
    )


def _split_outliers(prices: DataFrame, factor: int) -> tuple[DataFrame, DataFrame]:
    """Split positive prices into outliers (with `usual_price` and `side`) and inliers.

    Each distinct price of an item is classified once, so the history is never shuffled by item.
    """
    price = col("price")
    median_price = col("usual_price")
    side = when(price >= median_price * factor, "high").when(
        price * factor <= median_price, "low"
    )
    positive_prices = prices.where(price > 0)
    counts = materialize(positive_prices.groupBy(*ITEM_KEY, "price").count())
    classified = lookup_join(
        counts, compute_median_prices(counts, weight="count"), ITEM_KEY
    ).select(*ITEM_KEY, price, median_price, side.alias("side"))
    return sparse_lookup_join(
        positive_prices, classified.where(isnotnull("side")), [*ITEM_KEY, "price"]
    )


def find_price_outliers(prices: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find positive prices at least `factor` times above or below their item's median, which are likely feed errors."""
    outliers, _ = _split_outliers(prices, factor)
    ratio = col("price").cast("double") / col("usual_price").cast("double")
    return outliers.select(
        "id",
        *ITEM_KEY,
        "observed_at",
        "price",
        "usual_price",
        "side",
        ratio.alias("ratio"),
    )


def drop_price_outliers(prices: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return the observations with a positive price that `find_price_outliers` does not flag."""
    _, inliers = _split_outliers(prices, factor)
    return inliers
