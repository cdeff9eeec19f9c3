"""Spark expressions for text cleanup and word splitting, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The same characters that \s matches in Spark's regular expressions.
ASCII_WHITESPACE = " \t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so text can be tokenized."""
    return F.make_valid_utf8(null_to_empty(text))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), r"\s+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element wherever a lambda references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
