"""Running aggregates over the preceding or following rows of each item's history, for histories of any length.

An item has at most one counted row per timestamp, and a history has one timestamp per run, so an item's rows
normally fit in one task. `Timeline.of` checks this. If there are too many timestamps, the rows are range-partitioned
into sorted slices instead, and each slice is joined to one small row that aggregates the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.operators.ranking import range_partition_rows
from shelfpulse.schemas import ITEM_KEY

# Enough for more than a century at two runs per day.
MOST_INSTANTS_PER_TASK = 100_000


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the preceding rows in scan order.

    `accumulate` is the window function, `summarise` computes the partial aggregate of a slice, and `merge` combines
    two partial results, taking the one nearer to the current row first.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda column: max_by(column, when(column.isNotNull(), col("_serial"))),
        coalesce,
    )


def adjacent_row(*columns: Column | str) -> RunningAggregate:
    """Return an aggregate for the adjacent row's `columns` as a struct, preserving nulls like lag/lead."""
    return nearest_non_null(struct(*columns))


def lowest(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.min, least)


def total(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 for an empty frame."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum,
        lambda near, far: coalesce(near, lit(0)) + coalesce(far, lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """Computes running aggregates over rows that are unique on `keys` and `order`."""

    sliced: bool
    keys: Sequence[str] = tuple(ITEM_KEY)
    order: Sequence[str] = ("observed_at",)

    @classmethod
    def of(cls, prices: DataFrame, more_rows: int = 0) -> Timeline:
        """Create a timeline sized for at most one row per item and timestamp in `prices`, plus `more_rows` per item."""
        timestamp_count = prices.agg(
            approx_count_distinct("observed_at", rsd=0.2)
        ).first()[0]
        return cls(sliced=timestamp_count + more_rows > MOST_INSTANTS_PER_TASK)

    def along(self, *order: str, within: Sequence[str] = ()) -> Timeline:
        """Return a copy ordered by `order`, with `within` as additional partition keys."""
        return Timeline(self.sliced, (*self.keys, *within), order)

    def look_back(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named aggregate, computed over the item's strictly earlier rows."""
        return self._scan(rows, [asc(name) for name in self.order], aggregates)

    def look_ahead(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named aggregate, computed over the item's strictly later rows."""
        return self._scan(rows, [desc(name) for name in self.order], aggregates)

    def _scan(
        self,
        rows: DataFrame,
        order: Sequence[Column],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        if self.sliced:
            slices = range_partition_rows(rows, self.keys, order)
            slice_keys = [*self.keys, "_slice"]
            source = lookup_join(
                slices,
                broadcast_if_small(self._carried(slices, aggregates)),
                slice_keys,
                "left",
            )
            window, get_carry_over = (
                _passed(slice_keys, ["_serial"]),
                lambda name: col("_carried")[name],
            )
        else:
            source, window, get_carry_over = (
                rows,
                _passed(self.keys, order),
                lambda name: lit(None),
            )
        aggregate_columns = (
            aggregate.merge(
                aggregate.accumulate(aggregate.value).over(window), get_carry_over(name)
            ).alias(name)
            for name, aggregate in aggregates.items()
        )
        return source.select(*rows.columns, *aggregate_columns)

    def _carried(
        self, slices: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return the aggregates over all preceding slices, for each of an item's slices except the first."""
        partials = (
            aggregate.summarise(aggregate.value).alias(name)
            for name, aggregate in aggregates.items()
        )
        window = _passed(self.keys, ["_slice"])
        carry_over = (
            aggregate.accumulate(col(name)).over(window).alias(name)
            for name, aggregate in aggregates.items()
        )
        return (
            slices.groupBy(*self.keys, "_slice")
            .agg(*partials)
            .select(
                *self.keys,
                "_slice",
                when(count("*").over(window) > 0, struct(*carry_over)).alias(
                    "_carried"
                ),
            )
            .dropna(subset="_carried")
        )


def _passed(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
