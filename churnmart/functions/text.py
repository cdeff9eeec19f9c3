"""Column expressions for cleaning and matching exported text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholders written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
PADDING_PATTERN = r"[\s\x1c-\x1f\x85\p{Z}]*+"


def is_missing(column: str) -> Column:
    """Return true if the column is null or exactly matches a missing-value token; never null."""
    return F.expr(f"`{column}` IS NULL OR `{column}` IN {MISSING_TOKENS}")


def missing_to_null(column: str) -> Column:
    """Replace missing-value tokens in the column with null, leaving other values unchanged."""
    return F.expr(f"IF(`{column}` IN {MISSING_TOKENS}, NULL, `{column}`)").alias(column)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    """Strip the text, returning null if the result is empty or ``nan``."""
    stripped = strip(text)
    return F.when(~stripped.isin("", "nan"), stripped)


def matches_stripped(text: Column, pattern: str) -> Column:
    """Return true if the stripped text fully matches ``pattern``, ignoring ASCII case."""
    return text.rlike(rf"(?i)\A{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}\z")


def equals_any_ignore_case(text: Column, *words: str) -> Column:
    """Return true if the stripped text equals any of ``words``, ignoring case; false for null."""
    return F.coalesce(
        matches_stripped(text, "|".join(map(re.escape, words))), F.lit(False)
    )


def encode_label(text: Column, positive: str = "yes") -> Column:
    """Return 1 if the text matches ``positive``, else 0 (including null, ``1`` and ``true``)."""
    return equals_any_ignore_case(text, positive).cast("int")
