"""Unit price comparisons and substitute recommendations for shoppers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from shelfpulse.functions.clock import EPOCH, instant, get_max_timestamp
from shelfpulse.functions.offers import change_percent, in_stock, is_purchasable
from shelfpulse.functions.quantities import (
    normalize_quantity,
    parse_packs_per_case,
    piece_quantity,
    parse_package_size,
)
from shelfpulse.operators.catalog import explode_items, get_latest_items
from shelfpulse.operators.categories import specificity_sort_key
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.observations import (
    get_latest_observations,
    compute_median_prices,
)
from shelfpulse.operators.offers import MEDIAN_PRICE_DAYS, filter_trailing_days
from shelfpulse.operators.ranking import (
    get_first_row_per_group,
    compute_median_bounds,
    number_rows,
    get_top_rows_per_group,
)
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize


def compute_unit_prices(documents: DataFrame) -> DataFrame:
    """Compute the price per kilogram, litre or piece for each item with a positive price in its latest snapshot.

    The package size is parsed from the product name, falling back to the sales unit weight and then to one
    piece; `size_source` records which was used. The size is multiplied by the packs per case. An item missing
    from the latest overall snapshot is marked `stale` and does not count as in stock.
    """
    most_specific_path = array_max(
        transform(array_compact("categories"), lambda path: specificity_sort_key(path))
    )["category_path"]
    items = explode_items(
        documents,
        most_specific_path.alias("category_path"),
        col("item.name").alias("item_name"),
        normalize_quantity(col("item.unit_multiplier"), col("item.dimensions")).alias(
            "weighed"
        ),
    )
    size = coalesce("stated", "weighed", piece_quantity(lit(1.0)))
    size_source = (
        when(isnotnull("stated"), "name")
        .when(isnotnull("weighed"), "sales_unit")
        .otherwise("assumed")
    )
    is_stale = col("run_ts") < instant(get_max_timestamp(documents, "run_ts") or EPOCH)
    return (
        get_latest_items(items)
        .where("price > 0")
        .withColumn("stated", parse_package_size(col("name")))
        .select(
            *ITEM_KEY,
            "run_ts",
            "name",
            "item_name",
            "brand",
            "category_path",
            "price",
            is_stale.alias("stale"),
            (in_stock() & ~is_stale).alias("in_stock"),
            size.unit.alias("unit"),
            (size.amount * parse_packs_per_case(col("item_name"), col("name"))).alias(
                "quantity"
            ),
            size_source.alias("size_source"),
        )
        .withColumn("unit_price", F.round(col("price") / col("quantity"), 4))
    )


def compare_unit_prices(unit_prices: DataFrame) -> DataFrame:
    """Compare each row of `compute_unit_prices` with its peers: in-stock items with the same category and unit.

    Adds the number of `peers`, their minimum and median unit price, and the item's percentage difference
    from both. An item without a category has no peers.
    """
    peer_keys = ["category_path", "unit"]
    unit_prices = materialize(unit_prices)
    peers = unit_prices.where(col("in_stock") & isnotnull("category_path"))
    benchmarks = (
        peers.groupBy(*peer_keys)
        .agg(F.min("unit_price").alias("best_unit_price"))
        .join(compute_median_bounds(peers, peer_keys, "unit_price"), peer_keys)
        .selectExpr(
            *peer_keys,
            "n AS peers",
            "best_unit_price",
            "lower_middle AS median_unit_price",
        )
    )
    return lookup_join(unit_prices, benchmarks, peer_keys, "left").withColumns(
        {
            "peers": coalesce("peers", lit(0)),
            "above_best_percent": F.round(
                change_percent("best_unit_price", "unit_price"), 2
            ),
            "above_median_percent": F.round(
                change_percent("median_unit_price", "unit_price"), 2
            ),
        }
    )


def find_substitutes(
    products: DataFrame,
    prices: DataFrame,
    item_paths: DataFrame,
    as_of: datetime,
    limit: int = 3,
    min_increase_percent: int = 10,
) -> DataFrame:
    """Return up to `limit` substitutes for each item that is 'out_of_stock' or overpriced ('dearer').

    An item is overpriced if it costs at least `min_increase_percent` percent more than its median price.
    A substitute was purchasable in the last day, is not itself overpriced, and shares the item's most specific
    category. Substitutes with the same package size rank first, then those closest to the item's median
    price. For an overpriced item, a substitute must cost less than the item's current price. An item with
    no match keeps one row with null substitute columns.
    """
    items = materialize(
        _classify_substitution_candidates(
            products, prices, item_paths, as_of, min_increase_percent
        )
    )
    targets = items.where(isnotnull("reason")).select(
        *ITEM_KEY, "name", "category_path", "reason", "price", "usual_price"
    )
    substitute_price = col("substitute.price")
    candidates = (
        _find_price_neighbours(items, limit)
        .join(targets.select(*ITEM_KEY, "reason", "price", "usual_price"), ITEM_KEY)
        .where((col("reason") != "dearer") | (substitute_price < col("price")))
    )
    deduplicated = get_first_row_per_group(
        candidates, [*ITEM_KEY, "substitute"], [desc("same_size")]
    )
    price_diff = F.abs(substitute_price - coalesce("usual_price", lit(0)))
    top_substitutes = get_top_rows_per_group(
        deduplicated, ITEM_KEY, [desc("same_size"), price_diff, "substitute"], limit
    )
    return targets.join(
        top_substitutes.select(*ITEM_KEY, "place", "substitute", "same_size"),
        ITEM_KEY,
        "left",
    ).select(
        *targets.columns,
        "place",
        *(
            col("substitute")[name].alias(f"substitute_{name}")
            for name in (*ITEM_KEY, "name", "price")
        ),
        "same_size",
    )


def _classify_substitution_candidates(
    products: DataFrame,
    prices: DataFrame,
    item_paths: DataFrame,
    as_of: datetime,
    min_increase_percent: int,
) -> DataFrame:
    """Return the items that need a substitute (non-null `reason`) and those eligible to be one (null `reason`)."""
    most_specific_paths = item_paths.groupBy(*ITEM_KEY).agg(
        F.max(specificity_sort_key(col("category_path")))["category_path"].alias(
            "category_path"
        )
    )
    price = col("price")
    is_overpriced = price * 100 >= col("usual_price") * (100 + min_increase_percent)
    return (
        products.join(get_latest_observations(prices), ITEM_KEY)
        .join(
            compute_median_prices(
                filter_trailing_days(prices, as_of, MEDIAN_PRICE_DAYS), min_sample=1
            ),
            ITEM_KEY,
            "left",
        )
        .join(most_specific_paths, ITEM_KEY, "left")
        .withColumn("usual_price", coalesce("usual_price", when(price > 0, price)))
        .withColumn(
            "reason", when(~in_stock(), "out_of_stock").when(is_overpriced, "dearer")
        )
        .where(
            isnotnull("reason")
            | (is_purchasable() & (col("observed_at") >= instant(as_of, 1)))
        )
        .select(*ITEM_KEY, "name", "category_path", "reason", "price", "usual_price")
        .withColumn("size", parse_package_size(col("name")))
    )


def _find_price_neighbours(items: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the `num_neighbours` nearest offers below and above the median price of each item needing a substitute.

    Neighbours are found both within the category and within the category and package size. Offers in each
    group are numbered by price and each target item's position among them is computed, so neighbours are
    found with an equi-join on row number instead of a quadratic self-join of a large category.
    """
    group_keys = ["category_path", "size"]
    is_offer = isnull("reason")
    group_members = items.dropna(subset="category_path").select(
        *ITEM_KEY,
        "name",
        "category_path",
        explode(array_distinct(array("size", lit(None)))).alias("size"),
        is_offer.alias("is_offer"),
        when(is_offer, col("price")).otherwise(col("usual_price")).alias("price"),
    )
    price_order = ["price", *ITEM_KEY]
    numbered = number_rows(
        number_rows(group_members, group_keys, price_order, "overall"),
        [*group_keys, "is_offer"],
        price_order,
        "own",
    )
    offers = numbered.where("is_offer").select(
        *group_keys,
        col("own").alias("slot"),
        struct(*ITEM_KEY, "name", "price").alias("substitute"),
    )
    cheaper_offer_count = col("overall") - col("own")
    neighbour_positions = explode(
        sequence(
            cheaper_offer_count - num_neighbours + 1,
            cheaper_offer_count + num_neighbours,
        )
    )
    targets = numbered.where("NOT is_offer").select(
        *ITEM_KEY, *group_keys, neighbour_positions.alias("slot")
    )
    return lookup_join(targets, offers, [*group_keys, "slot"]).select(
        *ITEM_KEY, "substitute", isnotnull("size").alias("same_size")
    )
