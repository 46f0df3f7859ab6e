"""Edge-case tests for column expressions."""

import statistics as exact
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from shelfpulse.functions import clock, display, quantities
from shelfpulse.functions.identifiers import (
    is_valid_barcode,
    category_level_columns,
    split_category_path,
)
from shelfpulse.functions.moments import (
    price_to_moments,
    moments_to_statistics,
    sum_moments,
)
from shelfpulse.functions.terms import extract_terms
from shelfpulse.schemas import MONEY_TYPE
from shelfpulse.sources.tables import create_local_relation
from tests.builders import at, to_decimal


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `x` maps each key of `cases` to its value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        input_df = create_local_relation(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        assert (
            dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))
            == cases
        )

    return assert_expression


def test_extract_terms_normalizes_case_plurals_gender_and_accents(check):
    cases = {
        "Feijões": ["feija"],
        "feijao": ["feija"],
        "PÃES de Mel": ["pao", "mel"],
        "cereais anéis lençóis bombons colheres nozes": [
            "cereal",
            "anel",
            "lencol",
            "bombom",
            "colher",
            "noz",
        ],
        "gás ovos casa casas preta pretos": [
            "gas",
            "ovo",
            "casa",
            "casa",
            "pret",
            "pret",
        ],
        "1,5L d'Ouro 🛒": ["1", "5l", "d", "ouro"],
        "mac\u0327a\u0303": ["mac"],
        "de com a": [],
        None: [],
    }
    check(extract_terms("x"), cases)
    check(extract_terms("x", stop_words=["mel"]), {"pão de mel": ["pao", "de"]})


def test_iso_timestamps_are_parsed_strictly(check):
    valid_cases = {
        "2024-12-31T23:00:00": datetime(2024, 12, 31, 23),
        "2024-12-31 23:00:00.000001Z": datetime(2024, 12, 31, 23, 0, 0, 1),
        "2024-12-31T23:00:00.5-03:00": datetime(2025, 1, 1, 2, 0, 0, 500000),
        "2024-02-29 00:00:00-00:30": datetime(2024, 2, 29, 0, 30),
        "2024-02-29 00:00:00+23:00": datetime(2024, 2, 28, 1),
    }
    invalid_inputs = [
        *(
            "2025-02-29 00:00:00",
            "2024-13-01 00:00:00",
            "2024-12-01 24:00:00",
            "2024-12-01 23:59:60",
        ),
        *(
            "0000-01-01 00:00:00",
            "2024-12-01 00:00:00+24:00",
            "2024-12-01 00:00:00+0300",
            "2024-12-01 00:00",
        ),
        *(
            " 2024-12-01 00:00:00",
            "2024-12-01 00:00:00\n",
            "2024-12-01 00:00:00.1234567",
            "31/12/2024",
            "",
            None,
        ),
    ]
    check(clock.parse_iso_time("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_day_and_week_boundaries_use_utc(check):
    end_of_week = at(2, microseconds=-1)
    check(
        clock.utc_day("x"),
        {end_of_week: date(2025, 3, 2), at(2): date(2025, 3, 3)},
        "timestamp",
    )
    check(
        clock.utc_week("x"),
        {end_of_week: date(2025, 2, 24), at(2): date(2025, 3, 3)},
        "timestamp",
    )


def test_format_time_uses_retailer_timezone(check):
    check(
        display.format_time("x"),
        {at(hours=2, minutes=5): "28/02, 23:05", at(hours=3): "01/03, 00:00"},
        "timestamp",
    )


def test_format_money_rounds_half_up_and_adds_thousands_separators(check):
    cases = {
        to_decimal("1234.5"): "R$\u00a01.234,50",
        to_decimal("0.125"): "R$\u00a00,13",
        to_decimal("0"): "R$\u00a00,00",
        to_decimal("-999.995"): "-R$\u00a01.000,00",
        to_decimal("99999999999999.9999"): "R$\u00a0100.000.000.000.000,00",
        None: None,
    }
    check(display.format_money(col("x")), cases, MONEY_TYPE)


def test_percentages_round_half_up(check):
    check(
        display.format_percent(col("x")),
        {0.105: "10.50%", 0.01005: "1.01%", 0.0: "0.00%", None: None},
        "double",
    )
    reference_price = lit(200).cast(MONEY_TYPE)
    cases = {
        to_decimal(250): "+25.00%",
        to_decimal(160): "-20.00%",
        to_decimal("202.01"): "+1.01%",
        to_decimal("199.9999"): "-0.00%",
    }
    check(display.format_price_change(reference_price, col("x")), cases, MONEY_TYPE)
    check(
        display.format_price_change(col("x"), reference_price),
        {to_decimal(0): None, to_decimal("0.1"): "+199900.00%"},
        MONEY_TYPE,
    )


def test_splits_category_path_into_levels(check):
    cases = {
        "/A/B/": ["A", "B", None],
        "/A/B/C/D/": ["A", "B", "C"],
        "/A//C/": ["A", "", "C"],
        "// A": [" A", None, None],
        "/": ["", None, None],
    }
    check(array(*category_level_columns(split_category_path("x"))), cases)


def test_validates_barcodes(check):
    invalid_barcodes = [
        "1234567",
        "1" * 15,
        "0" * 13,
        "SEM GTIN",
        "",
        "12345678\n",
        "١٢٣٤٥٦٧٨",
    ]
    check(
        is_valid_barcode("x"),
        {"00000001": True, "1" * 14: True} | dict.fromkeys(invalid_barcodes, False),
    )


def test_parses_package_size_and_packs_per_case(check):
    cases = {
        "Arroz Tipo 1 5kg": ("kg", 5),
        "Suco 1,5L Nova Embalagem": ("l", 1.5),
        "CAFÉ\u00a0500\u00a0G": ("kg", 0.5),
        "Cerveja 6 x 350ml": ("l", 2.1),
        "Farinha 1.000g": ("kg", 1),
        "Queijo 0.250kg": ("kg", 0.25),
        "Copo 8 Unidades": ("un", 8),
        "Ventilador 220V": None,
        "Leve 3 Latas": None,
        "Brinde 0g": None,
        None: None,
    }
    check(quantities.parse_package_size(col("x")), cases)
    pack_count_cases = {
        "Caixa com 12": 12,
        "Pacote com 500g": 1,
        "Pacote com 1,5 L": 1,
        "Caixa com 0": 1,
        "Unidade": 1,
        None: 1,
    }
    check(quantities.parse_packs_per_case(col("x")), pack_count_cases)


def compute_price_stats(prices_df):
    return (
        prices_df.select(*price_to_moments())
        .agg(*sum_moments())
        .select(*moments_to_statistics())
        .first()
    )


@pytest.mark.parametrize(
    "prices",
    [
        ["9"] * 5 + ["11"] * 5,
        ["0.1"] * 30,
        ["99999999.9999"] * 9 + ["100000000.0001"],
        ["99999999999999.9999"] * 300,
        ["99999999999999.9999"] * 200 + ["1"] * 100,
    ],
    ids=[
        "plain",
        "constant",
        "large-and-close",
        "constant-placeholder",
        "mixed-placeholder",
    ],
)
def test_statistics_match_exact_arithmetic(spark, prices):
    amounts = [to_decimal(price) for price in prices]
    prices_df = create_local_relation(
        spark, [(amount,) for amount in amounts], f"price {MONEY_TYPE}"
    ).repartition(3)
    stats = compute_price_stats(prices_df)
    stddev = exact.stdev(amounts)
    mean = exact.mean(amounts)
    expected = [float(round(value, 6)) for value in (stddev, mean, stddev / mean)]
    assert list(stats) == pytest.approx([*expected, len(prices)], rel=1e-12)


def test_mean_avoids_double_rounding(spark):
    """An exact tie (0.0001 / 8) rounds up, while a value just below a tie (0.0001 / 201) rounds down."""
    for total, sample_size, expected in (("0.0001", 8, 0.000013), ("0.0001", 201, 0.0)):
        prices_df = create_local_relation(
            spark,
            [(to_decimal(total),)] + [(to_decimal(0),)] * (sample_size - 1),
            f"price {MONEY_TYPE}",
        )
        assert compute_price_stats(prices_df).mean_price == expected
