"""Incrementally refresh the volatility metrics read by the serving queries.

A store's first refresh scans the full windows and persists each window's exact moments. Later refreshes add the
rows that entered the window and subtract those that left it. On a twice-daily schedule, that reads about two days
of history instead of ninety. Rows stored since the last refresh are fully accounted for, however late they arrive.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, unix_micros

from shelfpulse.functions.clock import from_micros, instant
from shelfpulse.functions.moments import MOMENTS_DDL, sum_moments
from shelfpulse.operators.observations import MIN_SAMPLE_SIZE
from shelfpulse.operators.volatility import (
    METRIC_KEY,
    WINDOWS,
    compute_volatility_metrics,
    get_required_periods,
    upsert_metrics,
    compute_window_moments,
)
from shelfpulse.schemas import PRICES, VOLATILITY_METRICS, Table
from shelfpulse.session import run_concurrently, materialize
from shelfpulse.sources.store import Store, replace

log = logging.getLogger(__name__)

WINDOW_MOMENTS = Table(
    "window_moments", f"sku string, ean string, window_days int, {MOMENTS_DDL}"
)

_MOMENTS_AS_OF_KEY = "window_moments_as_of"
_PENDING_REFRESHES_KEY = "runs_awaiting_refresh"


@dataclass(frozen=True)
class RefreshResult:
    """The store after a refresh, and the number of items upserted per refresh time and window."""

    store: Store
    upserted: dict[tuple[datetime, int], int]


def refresh_volatility(
    store: Store,
    *as_of: datetime,
    windows: Sequence[int] = WINDOWS,
    min_sample: int = MIN_SAMPLE_SIZE,
) -> RefreshResult:
    """Recompute all windows as of each given time and upsert them into the metrics table in one commit.

    Multiple times are processed in a single pass, with the same result as refreshing each in chronological order.
    """
    if not as_of:
        return RefreshResult(store, {})
    window_ends = sorted({ts.astimezone(UTC) for ts in as_of})
    moments_df = materialize(_resolve_moments(store, window_ends, windows))
    new_metrics_df = compute_volatility_metrics(moments_df, min_sample)
    writes = [
        replace(
            VOLATILITY_METRICS,
            upsert_metrics(store.read(VOLATILITY_METRICS), new_metrics_df),
        ),
        replace(
            WINDOW_MOMENTS,
            moments_df.where(col("computed_at") == instant(window_ends[-1])).drop(
                "computed_at"
            ),
        ),
    ]
    staged, counts = run_concurrently(
        store.spark,
        lambda: store.stage(*writes),
        lambda: new_metrics_df.groupBy(unix_micros("computed_at"), "window_days")
        .count()
        .collect(),
    )
    still_pending = [
        run_ts.isoformat()
        for run_ts in get_pending_refreshes(store)
        if run_ts not in window_ends
    ]
    refresh_state = {
        "end": window_ends[-1].isoformat(),
        "windows": list(windows),
        "version": store.version + 1,
    }
    store = (
        staged.mark(_PENDING_REFRESHES_KEY, still_pending)
        .mark(_MOMENTS_AS_OF_KEY, refresh_state)
        .commit()
    )

    upserted = {(end, days): 0 for end in window_ends for days in windows}
    upserted.update(
        {(from_micros(micros), days): item_count for micros, days, item_count in counts}
    )
    for (end, days), item_count in upserted.items():
        log.info(
            "volatility as of %s over %d days: %d items upserted", end, days, item_count
        )
    return RefreshResult(store, upserted)


def _resolve_moments(
    store: Store, window_ends: Sequence[datetime], windows: Sequence[int]
) -> DataFrame:
    """Compute the moments at `window_ends`, incrementally from the last refresh if possible, otherwise from scratch."""
    refresh_state = store.marks.get(_MOMENTS_AS_OF_KEY)
    previous_store = (
        Store.open(store.spark, store.root, refresh_state["version"])
        if refresh_state
        else None
    )
    if (
        previous_store
        and refresh_state["windows"] == list(windows)
        and not previous_store.without(store).parts.get(PRICES.name)
    ):
        partial_dfs = [
            store.read(WINDOW_MOMENTS).withColumn(
                "computed_at", explode(array(*map(instant, window_ends)))
            ),
            _compute_window_moments(
                previous_store,
                window_ends,
                windows,
                moved_from=datetime.fromisoformat(refresh_state["end"]),
            ),
            _compute_window_moments(
                store.without(previous_store), window_ends, windows
            ),
        ]
    else:
        partial_dfs = [_compute_window_moments(store, window_ends, windows)]
    moments_df = (
        reduce(DataFrame.unionByName, partial_dfs)
        .groupBy(*METRIC_KEY, "computed_at")
        .agg(*sum_moments())
    )
    return moments_df.where("sample_size > 0")


def _compute_window_moments(
    store: Store,
    window_ends: Sequence[datetime],
    windows: Sequence[int],
    moved_from: datetime | None = None,
) -> DataFrame:
    periods = get_required_periods(window_ends, windows, moved_from)
    prices_df = store.read(
        PRICES,
        lambda day: any(start.date() <= day <= end.date() for start, end in periods),
    )
    return compute_window_moments(prices_df, window_ends, windows, moved_from)


def get_last_refresh_time(store: Store) -> datetime | None:
    """Return the as-of time of the last volatility refresh, or None if there has been none."""
    return (
        datetime.fromisoformat(store.marks[_MOMENTS_AS_OF_KEY]["end"])
        if _MOMENTS_AS_OF_KEY in store.marks
        else None
    )


def add_pending_refreshes(store: Store, run_times: Sequence[datetime]) -> Store:
    """Record runs that still need a refresh, so it is not lost if the job stops after loading them."""
    return store.mark(
        _PENDING_REFRESHES_KEY,
        [run_ts.isoformat() for run_ts in (*get_pending_refreshes(store), *run_times)],
    )


def get_pending_refreshes(store: Store) -> list[datetime]:
    return [
        datetime.fromisoformat(iso_ts)
        for iso_ts in store.marks.get(_PENDING_REFRESHES_KEY, [])
    ]


def carry_over_refresh_state(staged: Store, before: Store) -> Store:
    """Keep the next refresh incremental when `staged` has rewritten the history of `before` into new directories.

    This only applies if no observations were stored since the last refresh, as is the case after the scheduled job.
    """
    refresh_state = before.marks.get(_MOMENTS_AS_OF_KEY)
    if not refresh_state or before.differs_from(
        Store.open(before.spark, before.root, refresh_state["version"]), PRICES
    ):
        return staged
    return staged.mark(
        _MOMENTS_AS_OF_KEY, {**refresh_state, "version": staged.version + 1}
    )
