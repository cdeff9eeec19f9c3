"""Validation, type casting and imputation for raw customer extracts.

A *raw* DataFrame has the 21 customer columns as strings under their warehouse names. A raw row is
*valid* for loading if the ID and the twelve required categorical fields are present, and each of
tenure, senior_citizen and monthly_charges is either missing or a valid number. Total charges and
the churn label never cause a row to be rejected, because both are repaired during cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import (
    coerce_numeric,
    coerce_whole,
    impute_product,
    is_number,
    to_double,
)
from churnmart.functions.text import encode_label, is_missing, missing_to_null
from churnmart.operators.columns import (
    all_of,
    override_where,
    rename_if_present,
    require_columns,
)
from churnmart.schema import (
    CSV_HEADER_NAMES,
    CUSTOMER_COLUMNS,
    RAW_COLUMN_NAMES,
    REQUIRED_COLUMNS,
)
from churnmart.session import built_once

INTEGER_COLUMNS = ("senior_citizen", "tenure")

# Each validated column has exactly one possible reject reason.
REJECT_REASONS = {
    **dict.fromkeys(REQUIRED_COLUMNS, "missing"),
    **dict.fromkeys(INTEGER_COLUMNS, "not_whole"),
    "monthly_charges": "not_number",
}

_WAREHOUSE_NAMES = RAW_COLUMN_NAMES | {
    alias: name for name, aliases in CSV_HEADER_NAMES.items() for alias in aliases
}


def normalize_columns(extract_df: DataFrame) -> DataFrame:
    """Rename an extract's columns to their warehouse names, keeping any extra columns.

    Raises:
        MissingColumnsError: one of the 21 customer columns is missing.
    """
    raw_df = rename_if_present(extract_df, _WAREHOUSE_NAMES)
    require_columns(raw_df, CUSTOMER_COLUMNS)
    return raw_df


@built_once
def is_faulty(column: str) -> Column:
    """Return true if the raw column fails its check in ``REJECT_REASONS``; never null."""
    if column in REQUIRED_COLUMNS:
        return is_missing(column)
    raw_value = F.col(column)
    is_invalid = (
        coerce_whole(raw_value).isNull()
        if column in INTEGER_COLUMNS
        else ~is_number(raw_value)
    )
    return is_invalid & ~is_missing(column)


@built_once
def is_sound() -> Column:
    """Return true if a raw row passes all validation checks; never null."""
    return all_of(~is_faulty(name) for name in REJECT_REASONS)


@built_once
def faulty_columns() -> Column:
    """Return the comma-separated names of the columns that fail validation in a raw row."""
    return F.concat_ws(",", *(F.when(is_faulty(name), name) for name in REJECT_REASONS))


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Convert missing values to null and cast tenure, senior_citizen and monthly_charges.

    Invalid numbers become null. Total charges and the churn label remain strings.
    """
    return raw_df.withColumns(_strict_fields())


def clean(raw_df: DataFrame) -> DataFrame:
    """Cast and repair the 21 customer columns of every row; other columns pass through.

    ``total_charges`` is 0 if tenure is 0, otherwise the source value, falling back to the monthly
    charge times the tenure. The added ``total_source`` column records which applied: ``zeroed``,
    ``parsed``, ``imputed`` or ``unknown``. Categorical values keep their case and whitespace, and
    numbers are not rounded.
    """
    total_source = (
        F.when(F.col("tenure") == 0, "zeroed")
        .when(F.isnotnull("total_charges"), "parsed")
        .when(F.isnotnull("monthly_charges") & F.isnotnull("tenure"), "imputed")
        .otherwise("unknown")
    )
    parsed_df = raw_df.withColumns(_strict_fields() | _lenient_fields())
    return _repair_total(parsed_df.withColumn("total_source", total_source))


def clean_validated(valid_df: DataFrame) -> DataFrame:
    """Return the same values as :func:`clean` for already validated rows, skipping the checks."""
    return _repair_total(
        valid_df.withColumns(_prevalidated_fields() | _lenient_fields())
    )


def _repair_total(parsed_df: DataFrame) -> DataFrame:
    tenure = F.col("tenure")
    total = impute_product(F.col("total_charges"), F.col("monthly_charges"), tenure)
    imputed_df = parsed_df.withColumn("total_charges", total)
    return override_where(imputed_df, "total_charges", tenure == 0, 0.0)


@built_once
def _strict_fields() -> dict[str, Column]:
    return {
        **{name: missing_to_null(name) for name in CUSTOMER_COLUMNS},
        **{name: coerce_whole(F.col(name)) for name in INTEGER_COLUMNS},
        "monthly_charges": coerce_numeric(F.col("monthly_charges")),
    }


@built_once
def _prevalidated_fields() -> dict[str, Column]:
    def parse_number(name: str) -> Column:
        return F.when(~is_missing(name), to_double(F.col(name)))

    return {
        **{
            name: missing_to_null(name)
            for name in CUSTOMER_COLUMNS
            if name not in REJECT_REASONS
        },
        **{name: parse_number(name).cast("int") for name in INTEGER_COLUMNS},
        "monthly_charges": parse_number("monthly_charges"),
    }


@built_once
def _lenient_fields() -> dict[str, Column]:
    return {
        "total_charges": coerce_numeric(F.col("total_charges")),
        "churn": encode_label(F.col("churn")),
    }
