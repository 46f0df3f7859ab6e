"""Create a store and maintain its price history.

Alongside the history, a store maintains `LATEST_PRICES` (the latest observation per item) and the maximum price id.
Loads, searches and product pages can then read one row per item instead of scanning the full history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from shelfpulse.functions.clock import instant, get_time_range
from shelfpulse.operators.categories import with_levels
from shelfpulse.operators.changes import (
    CHANGE_KEY,
    build_change_log,
    detect_price_changes,
    diff_change_logs,
)
from shelfpulse.operators.observations import (
    deduplicate_around_period,
    deduplicate_observations,
    get_latest_before,
    get_latest_observations,
)
from shelfpulse.operators.ranking import assign_surrogate_ids
from shelfpulse.operators.timeline import Timeline
from shelfpulse.schemas import (
    CATEGORIES,
    CORE_TABLES,
    LATEST_PRICES,
    PRICE_CHANGES,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    RUNS,
    Table,
)
from shelfpulse.session import run_concurrently, materialize
from shelfpulse.sources.store import (
    Store,
    TableWrite,
    append,
    validate_schema,
    get_distinct_days,
    replace,
    replace_days,
)

_MAX_PRICE_ID_KEY = "greatest_price_id"


class LateMergePlan(NamedTuple):
    """A planned merge of late-arriving observations: the `added` rows and the merged `history` around them.

    `corrections` lists the resulting change log corrections, and `log_write` applies them.
    """

    added: DataFrame
    history: DataFrame
    timeline: Timeline
    corrections: DataFrame
    log_write: TableWrite


def register_external_tables(
    spark: SparkSession,
    root: str,
    data_dir: str,
    tables: tuple[Table, ...] = CORE_TABLES,
) -> Store:
    """Initialize a store by registering the tables in `data_dir` as external tables.

    The files are read in place. The store never modifies them, and nothing else may modify them after registration.
    """
    return Store.open(spark, root).adopt(data_dir, *tables).commit()


def create_store(
    spark: SparkSession,
    root: str,
    *,
    runs: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    links: DataFrame,
) -> Store:
    """Create a store with managed copies of the given tables and an empty price history."""
    store = Store.open(spark, root)
    if store.version:
        raise FileExistsError(f"{root} already holds a store")
    return store.stage(
        append(RUNS, runs),
        append(PRICES, store.read(PRICES)),
        append(PRODUCTS, products),
        append(CATEGORIES, with_levels(categories)),
        append(PRODUCT_CATEGORIES, links),
    ).commit()


def latest_prices(store: Store) -> DataFrame:
    """Return the latest observation per item, from `LATEST_PRICES` if it exists, otherwise from the history."""
    return (
        store.read(LATEST_PRICES)
        if store.has(LATEST_PRICES)
        else get_latest_observations(store.read(PRICES))
    )


def latest_prices_before(store: Store, run_times: Sequence[datetime]) -> DataFrame:
    """Return each item's latest observation strictly before each of `run_times`, with that time as `run_ts`.

    Uses `LATEST_PRICES` if it exists and all its rows predate the earliest run time; otherwise scans the history.
    """
    latest_df = store.read(LATEST_PRICES)
    if (
        store.has(LATEST_PRICES)
        and latest_df.where(col("observed_at") >= instant(min(run_times))).isEmpty()
    ):
        return latest_df.withColumn("run_ts", explode(array(*map(instant, run_times))))
    return get_latest_before(store.read(PRICES), run_times)


def get_max_price_id(store: Store) -> int:
    return (
        store.marks[_MAX_PRICE_ID_KEY]
        if _MAX_PRICE_ID_KEY in store.marks
        else _max_id(store.read(PRICES))
    )


def _max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def stage_latest_prices(store: Store) -> Store:
    """Stage `LATEST_PRICES` if it does not exist yet. `stage_observations` keeps it up to date afterwards."""
    if store.has(LATEST_PRICES):
        return store
    staged, max_id = run_concurrently(
        store.spark,
        lambda: store.stage(replace(LATEST_PRICES, latest_prices(store))),
        lambda: get_max_price_id(store),
    )
    return staged.mark(_MAX_PRICE_ID_KEY, max_id)


def stage_observations(
    store: Store,
    observations_df: DataFrame,
    *other_writes: TableWrite,
    run_by_run: bool = False,
) -> Store:
    """Stage an append to the price history, along with `other_writes`.

    If `LATEST_PRICES` exists, it is updated too. `observations_df` is then read three times and should be materialized.
    """
    prices_write = (
        append(PRICES, observations_df).instant_by_instant()
        if run_by_run
        else append(PRICES, observations_df)
    )
    if not store.has(LATEST_PRICES):
        return store.stage(prices_write, *other_writes)
    latest_df = get_latest_observations(
        store.read(LATEST_PRICES).unionByName(observations_df)
    )
    staged, max_id = run_concurrently(
        store.spark,
        lambda: store.stage(
            prices_write, replace(LATEST_PRICES, latest_df), *other_writes
        ),
        lambda: _max_id(observations_df),
    )
    return staged.mark(_MAX_PRICE_ID_KEY, max(max_id, get_max_price_id(store)))


def append_observations(
    store: Store, observations_df: DataFrame, run_by_run: bool = False
) -> Store:
    """Append observations that already have ids, skipping any that are already stored.

    Only the date partitions of the incoming rows are read, and no existing file is modified. With `run_by_run`, a
    single job produces the same file layout as appending each timestamp separately.
    """
    observations_df = validate_schema(PRICES, observations_df)
    new_df = observations_df.join(
        store.read_days(PRICES, get_distinct_days(PRICES, observations_df)),
        ["id", "observed_at"],
        "left_anti",
    )
    new_df = materialize(new_df) if store.has(LATEST_PRICES) else new_df
    staged = stage_observations(store, new_df, run_by_run=run_by_run)
    return staged.commit() if staged.without(store).parts[PRICES.name] else store


def rebuild_change_log(store: Store) -> Store:
    """Recompute the change log from the price history and overwrite the whole table."""
    return store.stage(
        replace(PRICE_CHANGES, build_change_log(store.read(PRICES)))
    ).commit()


def merge_late_observations(
    store: Store, late_df: DataFrame
) -> tuple[Store, DataFrame]:
    """Merge late-arriving observations into the history and correct the change log in one commit.

    A row is skipped if the history already has its item and timestamp, so the merge is idempotent. The remaining
    rows get new ids. Changes are recomputed only for the time range of the late rows; the rest of the history is
    reduced to two rows per item before any shuffle. Returns the store and the corrections.
    """
    merge_plan = plan_late_merge(store, late_df)
    if merge_plan.added.isEmpty() and store.has(PRICE_CHANGES):
        return store, merge_plan.corrections
    return (
        stage_observations(store, merge_plan.added, merge_plan.log_write).commit(),
        merge_plan.corrections,
    )


def plan_late_merge(store: Store, late_df: DataFrame) -> LateMergePlan:
    """Plan `merge_late_observations` without writing to the store. Only corrected change log partitions are replaced."""
    late_df = materialize(deduplicate_observations(validate_schema(PRICES, late_df)))
    existing_df, max_id = run_concurrently(
        store.spark,
        lambda: materialize(
            deduplicate_around_period(
                store.read(PRICES), *get_time_range(late_df, "observed_at")
            )
        ),
        lambda: get_max_price_id(store),
    )
    added_df = assign_surrogate_ids(
        late_df.join(existing_df, CHANGE_KEY, "left_anti").drop("id"), after=max_id
    )
    merged_df = existing_df.unionByName(added_df)
    timeline = Timeline.of(merged_df)
    recomputed_df = materialize(detect_price_changes(merged_df, timeline))
    corrections_df = materialize(
        diff_change_logs(detect_price_changes(existing_df, timeline), recomputed_df)
    )

    def apply_corrections(change_log_df: DataFrame) -> DataFrame:
        upserts_df = recomputed_df.join(corrections_df, CHANGE_KEY, "left_semi")
        return change_log_df.join(corrections_df, CHANGE_KEY, "left_anti").unionByName(
            upserts_df
        )

    if not store.has(PRICE_CHANGES):
        log_write = replace(
            PRICE_CHANGES, apply_corrections(build_change_log(store.read(PRICES)))
        )
    elif store.days(PRICE_CHANGES) is None:
        log_write = replace(PRICE_CHANGES, apply_corrections(store.read(PRICE_CHANGES)))
    else:
        days = get_distinct_days(PRICE_CHANGES, corrections_df)
        log_write = replace_days(
            PRICE_CHANGES, apply_corrections(store.read_days(PRICE_CHANGES, days)), days
        )
    return LateMergePlan(added_df, merged_df, timeline, corrections_df, log_write)
