"""Tests for column expressions using hand-picked input strings."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from rxlake.functions import headers, months, numbers, text
from rxlake.sources.tables import create_small_df

NBSP = "\N{NO-BREAK SPACE}"

CASES = {
    text.strip: {
        f"\t{NBSP}a b\N{IDEOGRAPHIC SPACE}\n": "a b",
        " ": "",
        None: None,
        "é ": "é",
    },
    text.is_blank: {
        None: True,
        "": True,
        f"{NBSP}\t": True,
        " a": False,
        "é": False,
        "~~": False,
        "n/a": False,
    },
    text.clean_code: {
        " 123.0 ": "123",
        "1.0.0": "1.0",
        "1 .0": "1 ",
        "10": "10",
        "nan": None,
        "None.0": None,
        ".0": None,
        " ": None,
        None: None,
        "NaN": "NaN",
        "nana": "nana",
        "a\nb\n": "a\nb",
        "1.00": "1.00",
    },
    text.pad_code: {
        "12": "000000000000012",
        "1234567890123456": "1234567890123456",
        None: None,
    },
    text.file_name: {"a/b/c.csv": "c.csv", "c.csv": "c.csv"},
    numbers.to_number: {
        " 12 ": 12,
        f"{NBSP}-1.5e2\t": -150,
        ".5": Decimal("0.5"),
        "5.": 5,
        "+0.0000005": Decimal("0.000001"),
        "9" * 22: int("9" * 22),
        "9" * 23: None,
        "1e-99999999": 0,
        "1e99999999": None,
        **dict.fromkeys(
            [
                "",
                "abc",
                "NaN",
                "inf",
                "12d",
                "1,204.50",
                "£3",
                "٣",
                "\x011",
                "1\x01",
                "1 2",
                ".",
                None,
            ]
        ),
    },
    months.month_start: {
        " 202402\t": date(2024, 2, 1),
        "209912": date(2099, 12, 1),
        **dict.fromkeys(
            [
                "202413",
                "202400",
                "199912",
                "2024-02",
                "2024021",
                "２０２４０２",
                "",
                None,
            ]
        ),
    },
    months.file_period: {
        "x_202301.csv": "202301",
        "x_9202313_202505": "202505",
        "12023011": "202301",
        "x": None,
    },
    months.release_date: {
        "map 20241107 (2).xlsx": "20241107",
        "120999999": "20999999",
        "map 202411": None,
    },
    headers.upper_snake: {
        "VMP / VMPP/ AMP / AMPP": "VMP_VMPP_AMP_AMPP",
        " icb-code ": "ICB_CODE",
        "é": "",
    },
    headers.lower_snake: {
        f"Cost{NBSP}(GBP): net-net": "cost_gbp_net-net",
        "_a\\b[1]_": "a_b_1",
    },
    headers.compact: {"BNF Chapter-Code": "bnfchaptercode", "Année": "anne"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(spark, function):
    input_df = create_small_df(
        spark, [(value,) for value in CASES[function]], "text string"
    )
    assert dict(input_df.select("text", function("text")).collect()) == CASES[function]
    assert (
        dict(input_df.select("text", function(col("text"))).collect())
        == CASES[function]
    )


def test_glob_matches_full_name_case_sensitively(spark):
    expected = {
        "EPD_1.csv": True,
        "EPD_.csv": True,
        "epd_1.csv": False,
        "EPD_1.csv.bak": False,
        "EPD_1xcsv": False,
    }
    df = create_small_df(spark, [(name,) for name in expected], "name string")
    assert (
        dict(df.select("name", text.matches_glob("name", "EPD_*.csv")).collect())
        == expected
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    df = create_small_df(
        spark, [(57, 200), (59, 200), (1, 3), (1, 0)], "part long, whole long"
    )
    results = [
        row[0] for row in df.select(numbers.rounded_ratio("part", "whole", 2)).collect()
    ]
    assert results == [Decimal("0.28"), Decimal("0.30"), Decimal("0.33"), None]


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 49, numPartitions=7).selectExpr(
        "0.1D AS constant", "id", "-3 * id AS falling"
    )
    result = df.agg(
        numbers.correlation("constant", "id"), numbers.correlation("falling", "id")
    ).first()
    assert tuple(result) == (None, pytest.approx(-1))


def test_finds_header_by_priority_or_leftmost_position(spark):
    df = create_small_df(
        spark, [(["b", "a", "a"],), (["c"],), (None,)], "header array<string>"
    )
    positions_df = df.select(
        headers.find_position_by_priority("header", ["a", "b"]),
        headers.find_leftmost_position("header", ["a", "b"]),
    )
    assert [tuple(row) for row in positions_df.collect()] == [
        (2, 1),
        (None, None),
        (None, None),
    ]


def test_month_range_crosses_year_boundary():
    assert months.month_range("202311", "202402") == [
        "202311",
        "202312",
        "202401",
        "202402",
    ]
