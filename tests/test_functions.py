"""Tests comparing column expressions with plain Python equivalents on generated text."""

from __future__ import annotations

import csv
import math
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from churnmart.functions.csv_fields import split_fields
from churnmart.functions.numbers import (
    amounts_differ,
    coerce_numeric,
    coerce_whole,
    sum_amounts,
)
from churnmart.functions.text import (
    MISSING_TOKENS,
    WHITE_SPACE,
    blank_to_null,
    encode_label,
    missing_to_null,
    strip,
)
from churnmart.session import local_frame
from tests.awkward_data import LABELS, EDGE_CASE_NUMBERS

few_batches = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def text_batches(*fragments: str):
    texts = st.lists(st.sampled_from(fragments), max_size=7).map("".join)
    return st.lists(texts, min_size=100, max_size=100)


def evaluate_expression(spark, expression, texts) -> list:
    df = local_frame(spark, [[text] for text in texts], "text string")
    return [value for (value,) in df.select(expression(F.col("text"))).collect()]


def parse_number_in_python(text: str) -> float | None:
    stripped = text.strip()
    if not stripped.isascii() or "_" in stripped or "nan" in stripped.lower():
        return None
    try:
        return float(stripped)
    except ValueError:
        return None


def parse_csv_line_in_python(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None


@few_batches
@given(
    text_batches(
        *"0019.+-eEdfx_, \t\xa0\x1f\x00", "inf", "Infinity", "nan", "2147483647"
    )
)
@example(EDGE_CASE_NUMBERS + [f"{space}1.5{space}" for space in WHITE_SPACE])
def test_numeric_parsing_matches_python(spark, texts):
    numbers = [parse_number_in_python(text) for text in texts]
    int32_values = {
        n for n in numbers if n is not None and -(2**31) <= n < 2**31 and n % 1 == 0
    }
    integers = [number if number in int32_values else None for number in numbers]
    assert evaluate_expression(spark, coerce_numeric, texts) == numbers
    assert evaluate_expression(spark, coerce_whole, texts) == integers


@few_batches
@given(text_batches("yes", "YeS", "nan", "é", "\u200b", "\x00", *WHITE_SPACE[::4]))
@example(LABELS + [f"{space}yes{space}" for space in WHITE_SPACE])
def test_whitespace_stripping_matches_python(spark, texts):
    stripped = [text.strip() for text in texts]
    assert evaluate_expression(spark, strip, texts) == stripped
    assert evaluate_expression(spark, encode_label, texts) == [
        int(s.lower() == "yes") for s in stripped
    ]
    blanks_as_null = [None if text in ("", "nan") else text for text in stripped]
    assert evaluate_expression(spark, blank_to_null, texts) == blanks_as_null


@few_batches
@given(text_batches('"', '""', '"a"', '"a,b"', ",", ",", "a", " ", "\\", "é"))
def test_split_fields_matches_strict_csv_reader(spark, lines):
    assert evaluate_expression(spark, split_fields, lines) == [
        parse_csv_line_in_python(line) for line in lines
    ]


def test_split_fields_preserves_very_long_quoted_field(spark):
    long_field = 'said "no", ' * 50_000
    line = 'a,"' + long_field.replace('"', '""') + '",b'
    assert evaluate_expression(spark, split_fields, [line]) == [["a", long_field, "b"]]


def test_null_label_is_encoded_as_zero(spark):
    assert evaluate_expression(spark, encode_label, [None]) == [0]


def test_missing_tokens_must_match_exactly(spark):
    near_misses = [" ", "na", " NA", "NONE", "N/A "]
    actual = evaluate_expression(
        spark, lambda _: missing_to_null("text"), [*MISSING_TOKENS, *near_misses]
    )
    assert actual == [None] * 19 + near_misses


def test_amounts_differ_uses_half_cent_tolerance(spark):
    equal_pairs = [(1.0, 1.004), (None, None), (math.inf, math.inf)]
    unequal_pairs = [(1.0, 1.006), (None, 0.0), (math.inf, -math.inf)]
    pairs_df = local_frame(spark, equal_pairs + unequal_pairs, "a double, b double")
    actual = pairs_df.select(amounts_differ(F.col("a"), F.col("b"))).collect()
    assert [value for (value,) in actual] == [False] * 3 + [True] * 3


def test_sum_amounts_ignores_non_finite_values(spark):
    amounts_df = local_frame(
        spark, [[1.5], [None], [math.nan], [-math.inf], [-4.0]], "a double"
    )
    assert amounts_df.agg(sum_amounts("a")).first()[0] == -2.5
