"""Tests comparing column functions with Python reference implementations."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct

from tallyhouse.functions.dates import shift_month
from tallyhouse.functions.money import (
    MONEY_TYPE,
    percent,
    rate,
    round_cents,
    to_decimal,
)
from tallyhouse.functions.text import (
    normalize_header,
    normalize_name,
    equals_normalized,
    strip_whitespace,
    title_case,
)
from tallyhouse.operators.frames import create_literal_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
texts = st.lists(
    st.text("aBzÉé'-_%(2$\\ \t\n 　", max_size=12), min_size=40, max_size=40
)
cents = (
    st.integers(-(10**24), 10**24)
    | st.integers(-(10**15), 10**15)
    | st.integers(-2_000, 2_000)
)


def evaluate(spark, column, rows, schema):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema).select(column).collect()
    ]


def exact_percent(numerator: int, denominator: int) -> Decimal | None:
    if denominator == 0:
        return None
    basis_points = Fraction(numerator * 10_000, denominator)
    return Decimal(
        f"{'-' if basis_points < 0 else ''}{math.floor(abs(basis_points) + Fraction(1, 2))}e-2"
    )


@hypothesis_settings
@given(texts)
def test_text_functions_match_python(spark, values):
    columns = struct(
        strip_whitespace("text"), title_case("text"), normalize_header("text")
    )
    actual = evaluate(spark, columns, [[value] for value in values], "text string")
    assert actual == [
        (value.strip(), value.title(), normalize_name(value)) for value in values
    ]


@pytest.mark.parametrize(
    "header, name",
    [
        (" Unit Price (NGN) ", "unit_price_ngn"),
        ("Discount %", "discount_"),
        ("ProductID", "productid"),
        ("É", ""),
    ],
)
def test_normalize_name_converts_headers_and_is_idempotent(header, name):
    assert normalize_name(header) == name == normalize_name(name)


def test_equals_normalized_ignores_case_and_surrounding_whitespace(spark):
    values = [
        "Returned",
        " RETURNED \n",
        "part returned",
        "Return",
        "returned\nx",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        equals_normalized("text", "returned"),
        [[value] for value in values],
        "text string",
    )
    assert actual == [True, True, False, False, False, False, False]


@hypothesis_settings
@given(
    st.lists(
        st.integers(-(10**9), 10**9).map(lambda n: n * 0.005), min_size=50, max_size=50
    )
)
@example([0.125, 1.015, 2.675])
def test_round_cents_matches_numpy(spark, amounts):
    actual = evaluate(
        spark,
        round_cents(col("amount")),
        [[amount] for amount in amounts],
        "amount double",
    )
    assert actual == list(np.round(amounts, 2))


@hypothesis_settings
@given(
    st.lists(st.tuples(cents.map(lambda n: n // 10), cents), min_size=40, max_size=40)
)
@example(
    [
        (23, 160),
        (-23, 160),
        (23, -160),
        (1, 0),
        (14_374_999_999, 100_000_000_000),
        (10**22, 1),
    ]
)
def test_percent_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    rows = [[Decimal(f"{amount}e-2") for amount in pair] for pair in pairs]
    actual = evaluate(
        spark, percent("part", "whole"), rows, "part decimal(28,2), whole decimal(28,2)"
    )
    assert actual == [exact_percent(*pair) for pair in pairs]


def test_rates_are_exact(spark):
    pairs = [
        (hits, total)
        for total in (0, 3, 160, 20_000)
        for hits in (0, 1, 23, total)
        if hits <= total
    ]
    actual = evaluate(spark, rate("hits", "total"), pairs, "hits bigint, total bigint")
    assert actual == [exact_percent(*pair) for pair in pairs]


def test_to_decimal_uses_shortest_representation_of_doubles(spark):
    actual = evaluate(
        spark,
        to_decimal("amount", MONEY_TYPE),
        [[2.675], [-1.005], [None]],
        "amount double",
    )
    assert actual == [Decimal("2.68"), Decimal("-1.01"), None]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("amount", [1e16, float("inf")])
def test_to_decimal_raises_on_overflow_only_when_strict(spark, configure, ansi, amount):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="amount does not fit"):
        evaluate(spark, to_decimal("amount", MONEY_TYPE), [[amount]], "amount double")
    assert evaluate(
        spark,
        to_decimal("amount", MONEY_TYPE, strict=False),
        [[amount]],
        "amount double",
    ) == [None]


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert shift_month(date(2024, 10, 1), 3) == date(2025, 1, 1)
