"""Column expressions that parse, impute, compare and sum amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.functions.text import matches_stripped, strip

# A decimal number with an optional exponent, or an infinity. Spark's own cast would also accept
# Java literals such as ``12d`` and ``0x1p3``, and ``nan``.
NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)"
)

AMOUNT_TOLERANCE = 0.005


def is_number(text: Column) -> Column:
    """Return true if the stripped text is numeric, or null for null input."""
    return matches_stripped(text, NUMBER_PATTERN)


def to_double(text: Column) -> Column:
    """Cast validated numeric text to double. Only unusual padding needs the expensive strip."""
    return F.coalesce(text.try_cast("double"), strip(text).try_cast("double"))


def coerce_numeric(text: Column) -> Column:
    """Parse text as a double, returning null for non-numeric values."""
    return F.when(is_number(text), to_double(text))


def coerce_whole(text: Column) -> Column:
    """Parse text as an int, accepting ``2.0`` but returning null for fractions or on overflow.

    Nearly all values are short digit strings, which take a fast path.
    """
    number = strip(text).try_cast("double")
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.cast("int")).when(
        is_number(text) & (number % 1 == 0), number.try_cast("int")
    )


def impute_product(value: Column, left: Column, right: Column) -> Column:
    """Fill a null ``value`` with the product of ``left`` and ``right``."""
    return F.coalesce(value, left * right)


def finite(amount: Column | str) -> Column:
    """Return the amount as a double, or null if it is NaN or infinite."""
    amount = (F.col(amount) if isinstance(amount, str) else amount).cast("double")
    return F.when(F.abs(amount) < math.inf, amount)


def finite_or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null, NaN or infinite."""
    return F.coalesce(finite(amount), F.lit(0.0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum the finite amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(finite(amount)), F.lit(0.0))


def amounts_differ(left: Column, right: Column) -> Column:
    """Return true if exactly one amount is null or they differ by more than half a cent."""
    return ~left.eqNullSafe(right) & F.coalesce(
        F.abs(left - right) > AMOUNT_TOLERANCE, F.lit(True)
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
