"""A daily price index for the whole shop: the least-squares fit of log price = item effect + day effect.

Unlike a chained index, it does not drift and is unaffected by item churn. The item effects are eliminated exactly,
per item, inside the tasks. The remaining normal equations for the day effects are solved by matrix-free conjugate
gradients: each pass over the series distributes and aggregates one value per day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    count,
    date_from_unix_date,
    expr,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    unix_date,
)

from shelfpulse.operators.identity import connected_components
from shelfpulse.operators.observations import get_daily_prices
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import run_concurrently, materialize
from shelfpulse.sources.tables import create_local_relation

# The fit has converged when no day's mean log-price residual exceeds this in absolute value.
TOLERANCE = 1e-13


def fit_price_index(prices: DataFrame) -> DataFrame:
    """Return `day, priced_items, index_value`, with the earliest day as the base (100).

    The value is null for days that are not connected to the base day through shared items.
    """
    point = struct(unix_date("day").alias("day"), log("price").alias("log"))
    series = materialize(
        get_daily_prices(prices)
        .groupBy(*ITEM_KEY)
        .agg(sort_array(collect_list(point)).alias("series"))
        .select(col("series.day").alias("days"), col("series.log").alias("logs"))
    )
    coefficients, component_by_day = run_concurrently(
        prices.sparkSession,
        lambda: _collect_daily_coefficients(series),
        lambda: dict(_find_day_components(series).collect()),
    )
    days = coefficients["day"]
    free_mask = np.array(
        [component_by_day.get(day) == days[0] for day in days], dtype=bool
    )
    levels = 100 * np.exp(_solve_day_effects(series, coefficients, free_mask))
    rows = [
        (int(day), int(item_count), float(level) if is_free or day == days[0] else None)
        for day, item_count, level, is_free in zip(
            days, coefficients["items"], levels, free_mask
        )
    ]
    index = create_local_relation(
        prices.sparkSession, rows, "day int, priced_items bigint, index_value double"
    )
    return index.withColumn("day", date_from_unix_date("day"))


def _collect_daily_coefficients(series: DataFrame) -> dict[str, np.ndarray]:
    """Collect per day the `items` count, right-hand side (`target`), `diagonal` and previous-day coupling (`tie`)."""
    weighted = series.select(
        "*",
        (1 / size("days")).alias("share"),
        aggregate("logs", lit(0.0), lambda acc, x: acc + x).alias("total"),
    )
    zipped = arrays_zip(
        "days", "logs", F.slice(array_prepend("days", lit(None)), 1, size("days"))
    )
    points = weighted.select(
        "share", "total", inline(zipped).alias("day", "log", "day_before")
    )
    sums = points.groupBy("day").agg(
        count("*").alias("items"),
        expr("sum(log - total * share) AS target"),
        expr("sum(1 - share) AS diagonal"),
        expr("sum(if(day_before = day - 1, share, 0)) AS tie"),
    )
    table = sums.toArrow().sort_by("day")
    return {name: table[name].to_numpy() for name in table.column_names}


def _find_day_components(series: DataFrame) -> DataFrame:
    return connected_components(
        series.selectExpr("explode(days) AS node", "days[0] AS lower").where(
            "node > lower"
        )
    )


def _solve_day_effects(
    series: DataFrame, coefficients: dict[str, np.ndarray], free_mask: np.ndarray
) -> np.ndarray:
    """Solve for the effects of the days in `free_mask`. The base day and days not connected to it are fixed at 0."""
    effects = np.zeros(len(free_mask))
    direction = np.zeros(len(free_mask))
    prev_rho = 1.0
    residual = coefficients["target"] * free_mask
    while (np.abs(residual) > TOLERANCE * coefficients["items"]).any():
        preconditioned = _apply_tridiagonal_preconditioner(
            coefficients, free_mask, residual
        )
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        matvec = (
            _apply_normal_matrix(series, coefficients["day"], direction) * free_mask
        )
        step = rho / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
    return effects


def _apply_tridiagonal_preconditioner(
    coefficients: dict[str, np.ndarray], free_mask: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Solve the system with only adjacent days coupled. This keeps the iteration count low even for long chains."""
    couplings = coefficients["tie"] * free_mask * np.roll(free_mask, 1)
    pivots = np.where(free_mask, coefficients["diagonal"], 1.0)
    solution = residual.copy()
    for day in range(1, len(free_mask)):
        pivots[day] -= couplings[day] ** 2 / pivots[day - 1]
        solution[day] += couplings[day] / pivots[day - 1] * solution[day - 1]
    solution /= pivots
    for day in range(len(free_mask) - 1, 0, -1):
        solution[day - 1] += couplings[day] / pivots[day - 1] * solution[day]
    return solution


def _apply_normal_matrix(
    series: DataFrame, days: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Multiply `effects` by the normal matrix: demean the day effects within each item, then sum them per day."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(days))
        for batch in batches:
            lengths = batch["days"].value_lengths().to_numpy()
            day_indices = np.searchsorted(days, batch["days"].flatten().to_numpy())
            means = (
                np.add.reduceat(effects[day_indices], lengths.cumsum() - lengths)
                / lengths
            )
            sums += np.bincount(
                day_indices, effects[day_indices] - np.repeat(means, lengths), len(days)
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = series.select("days").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    sums = partial_sums.groupBy("place").sum("value").toArrow()
    return np.bincount(sums.column(0).to_numpy(), sums.column(1).to_numpy(), len(days))
