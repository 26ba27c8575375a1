"""Tests for row-level expressions on edge cases. All malformed strings are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from holdfast.functions import numeric, text
from holdfast.functions.encoding import one_hot_decode, one_hot_encode
from holdfast.functions.sql import to_select_exprs, literal
from holdfast.schema import (
    CATEGORY_CODES,
    FEATURES,
    INDICATORS,
    REDUCED_FEATURES,
    TENURE_EDGES,
    TENURE_LEVELS,
)
from holdfast.sources.storage import create_local_df

NO_BREAK = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
UNPARSEABLE_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "n/a",
        "2-3",
        "1.234,50",
        "-",
        ".",
        ",",
        "+-1",
        "1.2.3",
        "NaN",
        "Infinity",
    ]
)

CASES = {
    "trimmed": (
        text.trim_to_null("x"),
        {
            f"{NO_BREAK}a b\t\n": "a b",
            "\N{IDEOGRAPHIC SPACE} ": None,
            "": None,
            None: None,
        },
    ),
    "number": (
        text.number("x"),
        {
            "7,5 h": 7.5,
            "4/5": 45.0,
            "20.0%": 20.0,
            "1 234,5 €": 1234.5,
            "5.": 5.0,
            ",5": 0.5,
            "-.5": -0.5,
            "1e3": 13.0,
        }
        | UNPARSEABLE_CASES,
    ),
    "integer": (
        text.cast_text("x", "int"),
        {
            "2,5": 2,
            "3,5": 4,
            "-2.5": -2,
            "2147483647.4": 2147483647,
            "2147483647.5": None,
            "9" * 400: None,
        }
        | UNPARSEABLE_CASES,
    ),
    "decimal": (
        text.cast_text("x", "decimal(5,2)"),
        {
            "2.675": Decimal("2.68"),
            "-1,005": Decimal("-1.01"),
            "999.995": None,
            "9" * 50: None,
            "5.": 5,
        }
        | UNPARSEABLE_CASES,
    ),
    "whole part": (
        text.truncate_to_integer(text.extract_number_text("x")),
        {
            "3,9": 3,
            "-3.9": -3,
            "-.5": 0,
            "+7": 7,
            f"{2**63 - 1}.9": 2**63 - 1,
            str(2**63): None,
        }
        | UNPARSEABLE_CASES,
    ),
    "date": (
        text.date("x"),
        dict.fromkeys(
            ["2024-03-05", " 2024-3-5 ", "05/03/2024", "5/3/2024"], date(2024, 3, 5)
        )
        | dict.fromkeys(["5 mar 2024", "05 MAR 2024"], date(2024, 3, 5))
        | dict.fromkeys(["31/02/2024", "5 March 2024", "05/03/24", "2024-03-05 10:00"])
        | dict.fromkeys(["5 fév 2024", "0000-01-01", None]),
    ),
    "category": (
        text.category_code("x", CATEGORY_CODES["secteur"]),
        {
            f"{NO_BREAK}SANTÉ ": "SA",
            "Éducation": "EN",
            "Sante": None,
            f"Sante{ACUTE}": None,
            "TE": None,
            None: None,
        },
    ),
    "tenure level": (
        numeric.bucketize("int(x)", TENURE_EDGES, TENURE_LEVELS),
        {
            "0": None,
            "3": "RECENT",
            "4": "ETABLI",
            "12": "ETABLI",
            "13": "ANCIEN",
            None: None,
        },
    ),
    "finite": (
        numeric.finite_or_null("x"),
        {"1.5": 1.5, "NaN": None, "-Infinity": None, None: None},
    ),
    "hundredths": (
        numeric.round_to_hundredths("double(x)"),
        {"0.125": 0.12, "0.375": 0.38},
    ),
    "decimal arithmetic": (
        numeric.evaluate_as_decimal("{a} * 3", a="double(x)"),
        {"0.1": 0.3, "1e30": 1e30 * 3},
    ),
    "literal": ("x = " + literal("it's a \\ test"), {"it's a \\ test": True}),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, expected = CASES[name]
    input_df = create_local_df(
        spark, [(value,) for value in expected], "x string"
    ).repartition(1)
    assert dict(input_df.selectExpr("x", expression).collect()) == expected


def test_one_hot_indicators_decode_to_category_code(spark):
    codes = ("STR", "PRO", "BUS")
    plans_df = create_local_df(
        spark, [("PRO",), ("BUS",), ("pro",), (None,)], "plan string"
    )
    encoded_df = plans_df.selectExpr(
        *to_select_exprs(one_hot_encode({"plan": codes}))
    ).selectExpr("*", one_hot_decode("plan", codes))
    assert encoded_df.collect() == [
        (0, 1, 0, "PRO"),
        (0, 0, 1, "BUS"),
        (0, 0, 0, "STR"),
        (0, 0, 0, "STR"),
    ]


def test_feature_lists():
    assert (len(INDICATORS), len(FEATURES), len(REDUCED_FEATURES)) == (47, 64, 24)
    assert "code_datacenter_eu_w1" in FEATURES
