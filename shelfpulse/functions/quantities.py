"""Parse package sizes from Brazilian product names, such as '500g', '1,5L', '6 x 350ml' or 'Caixa com 12'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

PIECE_UNIT = "un"

# Maps each weight or volume unit to (base unit for comparison, units per base unit).
UNIT_CONVERSIONS = {
    "mg": ("kg", 1_000_000),
    "g": ("kg", 1000),
    "gr": ("kg", 1000),
    "kg": ("kg", 1),
    "ml": ("l", 1000),
    "l": ("l", 1),
    "lt": ("l", 1),
    "litro": ("l", 1),
    "litros": ("l", 1),
}

_START = r"(?<![\p{L}\p{N}.,])"
_END = r"(?![\p{L}\p{N}])"
# Capture groups: optional pack count, amount per pack, unit.
_SIZE_PATTERN = rf"(?i){_START}(?:(\d+)\h*x\h*)?(\d+(?:[.,]\d+)*)\h*({'|'.join(UNIT_CONVERSIONS)}){_END}"
_PIECE_COUNT_PATTERN = rf"(?i){_START}(\d+)\h*(?:unidades?|unid|un|rolos?){_END}"
_CASE_COUNT_PATTERN = rf"(?i){_START}(?:com|c/)\h*(\d+)(?![\p{{L}}\p{{N}}%]|[.,]\d|\h*(?:{'|'.join(UNIT_CONVERSIONS)}){_END})"
_THOUSANDS_SEPARATOR_PATTERN = r"(?<!^0)\.(?=\d{3}(?!\d))"


def normalize_quantity(amount: Column, unit: Column) -> Column:
    """Convert to a struct of `unit` ('kg' or 'l') and `amount`; null unless the unit is known and the amount positive."""

    def to_base_unit(quantity: Column) -> Column:
        is_valid = (
            quantity.unit.isNotNull()
            & (quantity.amount > 0)
            & (quantity.amount < float("inf"))
        )
        return when(
            is_valid,
            _quantity_struct(quantity.unit.base, quantity.amount / quantity.unit.parts),
        )

    map_entries = (
        f"'{name}', named_struct('base', '{base}', 'parts', {divisor})"
        for name, (base, divisor) in UNIT_CONVERSIONS.items()
    )
    conversion = try_element_at(expr(f"map({', '.join(map_entries)})"), lower(unit))
    # Wrap both in a single-element array so they are evaluated once, however often they are referenced.
    return transform(
        array(struct(amount.alias("amount"), conversion.alias("unit"))), to_base_unit
    )[0]


def parse_package_size(name: Column) -> Column:
    """Parse the package size from a name as a `normalize_quantity` struct or a piece count; null if there is none."""
    pack_count, amount, unit = (
        _regexp_extract_or_null(name, _SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    amount_per_pack = translate(
        regexp_replace(amount, _THOUSANDS_SEPARATOR_PATTERN, ""), ",", "."
    ).try_cast("double")
    piece_count = _regexp_extract_or_null(name, _PIECE_COUNT_PATTERN).try_cast("double")
    return coalesce(
        normalize_quantity(
            amount_per_pack * coalesce(pack_count.try_cast("double"), lit(1.0)), unit
        ),
        when(piece_count > 0, piece_quantity(piece_count)),
    )


def piece_quantity(piece_count: Column) -> Column:
    return _quantity_struct(lit(PIECE_UNIT), piece_count)


def parse_packs_per_case(
    item_name: Column, product_name: Column | None = None
) -> Column:
    """Parse the number of packs from an item name such as 'Caixa com 6', defaulting to 1.

    A count that `parse_package_size` already extracts from `product_name` describes the same pack and is ignored.
    """
    counts = transform(
        regexp_extract_all(item_name, lit(_CASE_COUNT_PATTERN)),
        lambda count: count.try_cast("int"),
    )
    if product_name is not None:
        count_in_product_name = when(
            product_name.rlike(_SIZE_PATTERN),
            _regexp_extract_or_null(product_name, _SIZE_PATTERN),
        ).otherwise(_regexp_extract_or_null(product_name, _PIECE_COUNT_PATTERN))
        counts = array_remove(
            counts, coalesce(count_in_product_name.try_cast("int"), lit(0))
        )
    return greatest(get(counts, 0), lit(1))


def _quantity_struct(unit: Column, amount: Column) -> Column:
    return struct(unit.alias("unit"), amount.alias("amount"))


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null. Casting an empty string instead would cost an exception per row."""
    return nullif(regexp_extract(text, pattern, group), lit(""))
