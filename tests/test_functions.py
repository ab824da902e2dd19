"""Tests for the column expression helpers."""

import sys
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hustings.functions.choices import argmax_key, top_two_margin, lookup
from hustings.functions.codes import department_of, full_code, geo_code
from hustings.functions.numbers import (
    parse_decimal,
    parse_head_count,
    per_thousand,
    percent,
    round_to_hundredths,
    total,
)
from hustings.functions.text import (
    WHITE_SPACE,
    contains_all,
    contains_any,
    equals_ignoring_case,
    fold_name,
    trim,
)
from hustings.runtime import create_small_dataframe


def evaluate_expression(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_maps_text(spark, column_func, expected):
    results = evaluate_expression(
        spark, column_func(F.col("x")), "x string", zip(expected)
    )
    assert dict(zip(expected, results)) == expected


def folded(name):
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(filter(str.isascii, decomposed)).upper().strip(WHITE_SPACE)


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    ideographic_space = "\N{IDEOGRAPHIC SPACE}"
    assert_maps_text(
        spark,
        trim,
        {f"\t\xa0 a b\r\n{ideographic_space}": "a b", " ": "", "": "", None: None},
    )


def test_full_code_zero_pads_without_truncating(spark):
    expected = {
        "1": "00001",
        " 59 ": "00059",
        "2A004": "2A004",
        "123456": "123456",
        None: None,
    }
    assert_maps_text(spark, full_code, expected)


def test_geo_code_concatenates_department_and_last_three_commune_digits(spark):
    rows = [("1", "53"), (" 2A", "00004 "), ("971", "12345"), (None, "1"), ("59", None)]
    codes = evaluate_expression(spark, geo_code("d", "c"), "d string, c string", rows)
    assert codes == ["01053", "2A004", "971345", None, None]
    assert_maps_text(spark, department_of, {"01053": "01", "971345": "971", None: None})


def test_fold_name_normalizes_to_uppercase_ascii(spark):
    expected = {
        "Étoile": "ETOILE",
        " ÉTOILE\xa0": "ETOILE",
        "Cœur": "CUR",
        "Maß": "MA",
        None: None,
    }
    assert_maps_text(spark, fold_name, expected)


def test_fold_name_matches_nfd_reference_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    chunks = [
        "".join(characters[start : start + 4000])
        for start in range(0, len(characters), 4000)
    ]
    assert evaluate_expression(spark, fold_name("x"), "x string", zip(chunks)) == list(
        map(folded, chunks)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(WHITE_SPACE + "aéÇœ-'Z")), min_size=20, max_size=50
    )
)
def test_fold_name_matches_nfd_reference_for_names_with_whitespace(spark, names):
    assert evaluate_expression(spark, fold_name("x"), "x string", zip(names)) == list(
        map(folded, names)
    )


def test_keyword_matching(spark):
    contains_all_cases = {
        "CODE de la\ncommune": True,
        "commune (code)": True,
        "code": False,
        None: None,
    }
    assert_maps_text(
        spark, lambda x: contains_all(x, ["code", "commune"]), contains_all_cases
    )
    contains_any_cases = {"x_COD_GEO": True, "a.b": True, "axb": False}
    assert_maps_text(
        spark, lambda x: contains_any(x, ["cod_geo", "a.b"]), contains_any_cases
    )
    equality_cases = {"DiFf": True, "diff ": False, "diff\n": False, "ndiff": False}
    assert_maps_text(spark, lambda x: equals_ignoring_case(x, "diff"), equality_cases)


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid_cases = {" 12.7\t": 12.7, "+.5": 0.5, "3.": 3.0, "-1E3": -1000.0}
    invalid_inputs = ["1 234", "inf", "NaN", "1e999", "1d", "0x10", "١٢", ".", "", None]
    assert_maps_text(spark, parse_decimal, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_head_count_accepts_thousands_separators(spark):
    valid_cases = {"1 234": 1234, "4\xa0203": 4203, "12.7": 12, "-0.9": 0, "1e3": 1000}
    boundary_cases = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    invalid_inputs = [
        "x",
        "inf",
        "1\t234",
        "1\N{NARROW NO-BREAK SPACE}234",
        "1e30",
        "",
        None,
    ]
    assert_maps_text(
        spark,
        parse_head_count,
        valid_cases | boundary_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize(
    ("ratio", "part", "whole", "expected"),
    [
        (percent, 25.16765, 176.77701, 14.24),
        (percent, 1.0, 800.0, 0.12),
        (percent, 3.0, 800.0, 0.38),
        (per_thousand, 183.0, 4440.0, 41.22),
        (percent, 5.0, 0.0, None),
        (per_thousand, None, 4.0, None),
    ],
)
def test_rates_round_half_even_to_two_decimals(spark, ratio, part, whole, expected):
    rate = round_to_hundredths(ratio("a", "b"))
    assert evaluate_expression(spark, rate, "a double, b double", [(part, whole)]) == [
        expected
    ]


def test_round_to_hundredths_matches_numpy_exactly(spark):
    pairs = np.array(
        [
            (numerator, denominator)
            for denominator in range(1, 161)
            for numerator in range(denominator)
        ]
    )
    percentages = evaluate_expression(
        spark,
        round_to_hundredths(percent("a", "b")),
        "a bigint, b bigint",
        pairs.tolist(),
    )
    assert percentages == np.round(pairs[:, 0] / pairs[:, 1] * 100, 2).tolist()


def test_total_returns_zero_for_all_null_input(spark):
    assert evaluate_expression(spark, total("x"), "x bigint", [(None,), (None,)]) == [0]


def test_lookup_falls_back_to_default(spark):
    assert_maps_text(spark, lambda x: lookup(x, {"a": 1}, 9), {"a": 1, "A": 9, None: 9})


def test_ties_resolve_to_first_key_with_zero_margin(spark):
    columns = {name: F.col(name) for name in "abc"}
    schema = "a int, b int, c int"
    rows = [(0, 0, 0), (1, 5, 5), (1, 2, 9)]
    assert evaluate_expression(spark, argmax_key(columns), schema, rows) == [
        "a",
        "b",
        "c",
    ]
    assert evaluate_expression(spark, top_two_margin(columns), schema, rows) == [
        0,
        0,
        7,
    ]
