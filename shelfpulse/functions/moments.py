"""Exact price moments and the volatility statistics derived from them.

Moments are integer sums over prices scaled by 10,000. They can be added and subtracted without rounding
error, so results never depend on how rows were split into partitions, days or batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    sqrt,
    try_add,
    try_divide,
    try_multiply,
    when,
)

MOMENT_COLUMNS = ["sample_size", "total", "squares", "square_trillions"]
MOMENTS_DDL = "sample_size bigint, total decimal(38,0), squares decimal(38,0), square_trillions decimal(38,0)"
STATISTIC_COLUMNS = ["stddev_price", "mean_price", "cv", "sample_size"]

# The sums in `MOMENT_COLUMNS` split into limbs (digits in base 10**9), least significant first.
LIMB_COLUMNS = [
    "sample_size",
    "total_0",
    "total_1",
    "squares_0",
    "squares_1",
    "squares_2",
    "squares_3",
]

_PRICE_SCALE_FACTOR = 10_000
_BILLION = 10**9
_TRILLION = 10**12


def price_to_moments(weight_col: str | None = None) -> list[Column]:
    """Return `MOMENT_COLUMNS` for a single `price`, optionally weighted by `weight_col`. Null prices contribute zero.

    The sum of squares is `square_trillions * 10**12 + squares`. Only extreme prices, such as a feed's
    all-nines placeholder, contribute to `square_trillions`; in a single sum they would overflow 38 digits.
    """
    scaled_price = (coalesce("price", lit(0)) * _PRICE_SCALE_FACTOR).cast(
        "decimal(18,0)"
    )
    square = scaled_price * scaled_price
    is_extreme = F.abs("price") >= _TRILLION // _PRICE_SCALE_FACTOR
    terms = [
        isnotnull("price").cast("int"),
        scaled_price,
        when(is_extreme, square % _TRILLION).otherwise(square),
        when(is_extreme, (square - square % _TRILLION) / _TRILLION)
        .otherwise(0)
        .cast("decimal(24,0)"),
    ]
    return [
        (term * col(weight_col) if weight_col else term).alias(name)
        for name, term in zip(MOMENT_COLUMNS, terms)
    ]


def sum_moments() -> list[Column]:
    """Return aggregate expressions that sum `MOMENT_COLUMNS`."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


def price_to_limbs() -> list[Column]:
    """Return `LIMB_COLUMNS` for a single non-null `price`.

    Limbs are plain integers, which sum much faster than 38-digit decimals. Up to three billion prices can be
    summed without overflow.
    """

    def split_limbs(number: Column) -> tuple[Column, Column]:
        return number % _BILLION, call_function("div", number, lit(_BILLION))

    low, high = split_limbs((col("price") * _PRICE_SCALE_FACTOR).cast("bigint"))
    low_squared = split_limbs(low * low)
    cross_term = split_limbs(2 * low * high)
    high_squared = split_limbs(high * high)
    terms = [
        lit(1),
        low,
        high,
        low_squared[0],
        low_squared[1] + cross_term[0],
        cross_term[1] + high_squared[0],
        high_squared[1],
    ]
    return [term.alias(name) for name, term in zip(LIMB_COLUMNS, terms)]


def sum_limbs() -> list[Column]:
    """Return aggregate expressions that sum `LIMB_COLUMNS`."""
    return [F.sum(name).alias(name) for name in LIMB_COLUMNS]


def limbs_to_moments() -> list[Column]:
    """Convert `LIMB_COLUMNS` to `MOMENT_COLUMNS`."""

    def combine_limbs(low_col: str, high_col: str) -> Column:
        combined = col(high_col).cast("decimal(19,0)") * _BILLION + col(low_col)
        return when(col(high_col) == 0, col(low_col)).otherwise(combined)

    trillions = combine_limbs("squares_2", "squares_3") * (_BILLION**2 // _TRILLION)
    sums = [
        combine_limbs("total_0", "total_1"),
        combine_limbs("squares_0", "squares_1"),
        trillions,
    ]
    return [
        col("sample_size"),
        *(
            value.cast("decimal(38,0)").alias(name)
            for name, value in zip(MOMENT_COLUMNS[1:], sums)
        ),
    ]


def moments_to_statistics() -> list[Column]:
    """Compute `STATISTIC_COLUMNS` from `MOMENT_COLUMNS`, rounded half up to six decimal places.

    `cv` is the unrounded sample standard deviation divided by the unrounded mean, or null if the mean is 0.
    """
    sample_size = col("sample_size")
    total = col("total")
    stddev = sqrt(
        try_divide(_scaled_variance(), sample_size.cast("double") * (sample_size - 1))
    )
    return [
        F.round(stddev / _PRICE_SCALE_FACTOR, 6).alias("stddev_price"),
        F.round(try_divide(total, sample_size * _PRICE_SCALE_FACTOR), 6)
        .cast("double")
        .alias("mean_price"),
        F.round(try_divide(stddev * sample_size, total.cast("double")), 6).alias("cv"),
        sample_size,
    ]


def _scaled_variance() -> Column:
    """Compute n * sum(x^2) - sum(x)^2, exactly if it fits in 38 digits.

    Otherwise fall back to floating point, clamping results within rounding error to zero.
    """
    sample_size, total, squares, trillions = (col(name) for name in MOMENT_COLUMNS)
    sum_of_squares = try_add(try_multiply(trillions, lit(_TRILLION)), squares)
    exact = try_multiply(sum_of_squares, sample_size) - try_multiply(total, total)
    scaled_squares = (
        trillions.cast("double") * _TRILLION + squares.cast("double")
    ) * sample_size
    approximate = scaled_squares - F.pow(total, 2)
    return coalesce(
        exact.cast("double"),
        when(approximate > scaled_squares * 1e-14, approximate).otherwise(0.0),
    )
