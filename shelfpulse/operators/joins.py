"""Join strategies for skewed data.

Use `lookup_join` when there are few matches per key and `salted_join` for joins that fan out.
`split_by_bloom_filter` keeps unmatched rows out of a join's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfpulse.session import materialize

BROADCAST_BYTES = 32 * 1024 * 1024

ROWS_PER_SALT = 2_000
MAX_SALTS = 4_096
MAX_SALTED_KEYS = 100_000

# Maximum number of 64-bit cells in a bitmap, which caps it at 8 MB regardless of the input row count.
MAX_BLOOM_CELLS = 1 << 20
PAGE_BITS = 4
CELLS_PER_PAGE = 1 << PAGE_BITS

# This many keys per Bloom filter cell gives a false positive rate of about 1 in 60.
KEYS_PER_CELL = 4
MIN_BLOOM_CELLS = 1 << 15


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches and definite non-matches."""

    possible: DataFrame
    unmatched: DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is at most `BROADCAST_BYTES`. This scans `df`, so materialize it first."""
    row_bytes = octet_length(struct("*").cast("string")) + 16 * (len(df.columns) + 1)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` ahead of a join and add a broadcast hint if it is small enough.

    AQE would also switch to a broadcast join, but only after it has started shuffling the large side.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join possibly skewed `rows` with a `lookup_df` that has few rows per key.

    AQE splits a skewed join partition across tasks only if both sides come directly from a shuffle.
    A table that was just aggregated by the same keys does not, so a plain join would leave the hot key
    in one task. Null-safe keys are hashed differently, which forces a separate shuffle of the small side
    and enables the split. Spark still broadcasts the lookup table if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def build_bitmap_pages(rows: DataFrame, cell: Column, bits: Column) -> DataFrame:
    """Bitwise-OR `bits` for each `cell` (below `MAX_BLOOM_CELLS`), returning one `_cells` array per `_page` in use."""
    page_offset = col("cell") % CELLS_PER_PAGE
    cells = (
        bit_or(when(page_offset == n, col("bits")).otherwise(0))
        for n in range(CELLS_PER_PAGE)
    )
    pages = rows.select(cell.alias("cell"), bits.alias("bits")).groupBy(
        shiftright("cell", PAGE_BITS).alias("_page")
    )
    return pages.agg(array(*cells).alias("_cells"))


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split `rows` without shuffling them, using a Bloom filter on the `keys` of `lookup_df`. Null keys match each other.

    The filter is broadcast, so its size is capped at `MAX_BLOOM_CELLS`. Beyond that the false positive rate rises, but
    there are never false negatives. Keys must have the same types on both sides. This scans `lookup_df` twice, so
    materialize it first.
    """
    num_cells = min(
        max(lookup_df.count() // KEYS_PER_CELL, MIN_BLOOM_CELLS), MAX_BLOOM_CELLS
    )
    key_hash = col("_digest")
    one = lit(1).cast("long")
    cell = pmod(key_hash, lit(num_cells))
    bit_positions = (shiftright(key_hash, shift).bitwiseAND(63) for shift in (32, 40))
    first_bit, second_bit = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    pages = build_bitmap_pages(
        lookup_df.select(xxhash64(*keys).alias("_digest")), cell, bitmask
    )
    same_page = shiftright(cell, PAGE_BITS) == col("_page")
    joined = rows.withColumn("_digest", xxhash64(*keys)).join(
        broadcast(pages), same_page, "left"
    )
    might_match = col("_cells")[cell % CELLS_PER_PAGE].bitwiseAND(bitmask) == bitmask
    return BloomSplit(
        *(
            joined.where(condition).select(rows.columns)
            for condition in (might_match, isnull("_page") | ~might_match)
        )
    )


def sparse_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the inner `lookup_join` result and the unmatched rows. Suits low match rates, as few unmatched rows are shuffled."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return lookup_join(rows, broadcast(lookup_df), keys), lookup_join(
            rows, broadcast(lookup_df), keys, "left_anti"
        )
    candidates, unmatched = split_by_bloom_filter(rows, lookup_df, keys)
    # Use a left join because Spark would push an anti join below the Bloom filter and shuffle every row.
    flagged = lookup_join(
        candidates, lookup_df.select(*keys, lit(True).alias("_found")), keys, "left"
    )
    return lookup_join(candidates, lookup_df, keys), flagged.where(
        isnull("_found")
    ).drop("_found").unionByName(unmatched)


def repartition_without_coalescing(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` with an explicit shuffle partition count, so AQE does not coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join `rows` with `right_df`, salting hot keys to handle high fan-out.

    Spark detects skew from a join's input bytes, which are a poor predictor of its output row count. Here
    the rows of each hot key are salted by a hash of `spread_by`, and only that key's rows in `right_df`
    are replicated to each salt. The salting limits affect partitioning only, never the result.
    `rows` is scanned twice, so it should be cheap to compute.
    """
    # Equal numbers of different types hash differently, so cast both sides to the key types of `rows` before hashing.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    hot_keys = (
        rows.groupBy(key_hash.alias("_crowded_key"))
        .agg(least(ceil(count("*") / rows_per_salt), lit(MAX_SALTS)).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_crowded_key")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        # At most MAX_SALTED_KEYS pairs of integers are broadcast, regardless of input size.
        return df.join(broadcast(hot_keys), key_hash == col("_crowded_key"), "left")

    num_salts = coalesce("_salts", lit(1))
    salted_left = with_salt_count(rows).select(
        *rows.columns, pmod(xxhash64(*spread_by), num_salts).alias("_salt")
    )
    replicated_right = with_salt_count(right_df).select(
        *right_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    join_keys = [*keys, "_salt"]
    return (
        repartition_without_coalescing(salted_left, join_keys)
        .join(repartition_without_coalescing(replicated_right, join_keys), join_keys)
        .drop("_salt")
    )
