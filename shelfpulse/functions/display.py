"""Display formatting for Brazilian (pt-BR) reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    day,
    floor,
    format_number,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    nullif,
    pmod,
    translate,
    try_divide,
    unix_seconds,
    when,
)

from shelfpulse.functions.clock import SECONDS_PER_DAY, utc_day

STORE_TIMEZONE = "America/Sao_Paulo"

# Report labels. The currency symbol is followed by a no-break space.
CURRENCY_PREFIX = "R$\u00a0"
MISSING_NAME_PLACEHOLDER = "—"
AVAILABLE_LABEL = "disponível"
UNAVAILABLE_LABEL = "indisponível"


def format_money(amount: Column) -> Column:
    """Format an amount like 'R$ 1.234,50', rounding half up. Nulls are preserved."""
    rounded = F.round(F.abs(amount.cast("decimal(24,6)")), 2)
    formatted = translate(format_number(rounded, 2), ",.", ".,")
    return concat(when(amount < 0, "-").otherwise(""), lit(CURRENCY_PREFIX), formatted)


def format_percent(fraction: Column) -> Column:
    """Format a fraction with up to six decimal places like '10.50%'."""
    return concat(
        F.round(fraction.cast("decimal(34,6)") * 100, 2).cast("string"), lit("%")
    )


def format_price_change(old_price: Column, new_price: Column) -> Column:
    """Format the exact percent change between two prices like '+25.00%'. Returns null if the old price is 0."""
    abs_percent = F.round(
        F.abs(try_divide((new_price - old_price) * 100, old_price)), 2
    )
    return concat(
        when((new_price > old_price) == (old_price > 0), "+").otherwise("-"),
        abs_percent.cast("string"),
        lit("%"),
    )


def format_name_and_brand() -> list[Column]:
    return [
        coalesce(nullif("name", lit("")), lit(MISSING_NAME_PLACEHOLDER)).alias(
            "name_text"
        ),
        coalesce("brand", lit("")).alias("brand_text"),
    ]


def format_day(timestamp: Column | str, timezone: str = STORE_TIMEZONE) -> Column:
    """Format the day and month in `timezone` like '31/01', regardless of the session time zone."""
    local_date = utc_day(from_utc_timestamp(timestamp, timezone))
    return concat(
        _pad_two_digits(day(local_date)), lit("/"), _pad_two_digits(month(local_date))
    )


def format_time(timestamp: Column | str, timezone: str = STORE_TIMEZONE) -> Column:
    """Format the day, month and 24-hour time in `timezone` like '31/01, 23:05'."""
    seconds_of_day = pmod(
        unix_seconds(from_utc_timestamp(timestamp, timezone)), SECONDS_PER_DAY
    )
    hour = floor(seconds_of_day / 3600)
    minute = floor(seconds_of_day / 60) % 60
    return concat(
        format_day(timestamp, timezone),
        lit(", "),
        _pad_two_digits(hour),
        lit(":"),
        _pad_two_digits(minute),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
