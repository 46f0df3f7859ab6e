"""Helpers for timestamps, UTC days and UTC weeks. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    make_dt_interval,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"


def to_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (moment - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime, days_before: int = 0) -> Column:
    """Return a timestamp literal, optionally shifted back by `days_before` 24-hour periods."""
    return timestamp_micros(lit(to_micros(moment) - days_before * MICROS_PER_DAY))


def is_in_timestamps(column: str, timestamps: Iterable[datetime]) -> Column:
    return col(column).isin([instant(timestamp) for timestamp in timestamps])


def is_after(column: str, moment: datetime | None) -> Column:
    """Check whether a timestamp column is later than `moment`. Always true if `moment` is None."""
    return lit(True) if moment is None else col(column) > instant(moment)


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else from_micros(micros)


def get_time_range(df: DataFrame, column: str) -> tuple[datetime, datetime]:
    """Return the min and max of a timestamp column. For an empty table any range works, so both are the epoch."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return from_micros(min_micros or 0), from_micros(max_micros or 0)


def get_collection_times(landed_df: DataFrame) -> list[datetime]:
    """Return the distinct `run_ts` values of a landed table, oldest first. There are only about two per day."""
    return sorted(
        from_micros(row[0])
        for row in landed_df.select(unix_micros("run_ts")).distinct().collect()
    )


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(moment: Column | str) -> Column:
    """Return the Monday that starts the UTC week of a timestamp."""
    return trunc(utc_day(moment), "week")


def start_of_day(moment: datetime) -> datetime:
    return moment.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)


def parse_iso_time(column: str) -> Column:
    """Parse `YYYY-MM-DD[T ]HH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`, assuming UTC when there is no offset.

    Returns null for any other format and for invalid dates or times.
    """

    def parse_as_utc(local_time: Column) -> Column:
        return concat(local_time, lit("Z")).try_cast("timestamp")

    # Apply the offset manually because a cast rejects offsets beyond 18 hours.
    text = col(column)
    sign = substring(column, -6, 1)
    hours, minutes = (
        concat(sign, substring(text, start, 2)).cast("int") for start in (-5, -2)
    )
    offset_adjusted = parse_as_utc(left(text, length(text) - 6)) - make_dt_interval(
        hours=hours, mins=minutes
    )
    parsed = when(sign.isin("+", "-"), offset_adjusted).otherwise(
        parse_as_utc(btrim(text, lit("Z")))
    )
    return when(text.rlike(_ISO_TIME_PATTERN), parsed)
