"""Profile the monthly extracts and audit the effects of cleaning. Duplicates are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import coerce_numeric, sum_amounts
from churnmart.functions.text import (
    blank_to_null,
    encode_label,
    missing_to_null,
    equals_any_ignore_case,
    strip,
)
from churnmart.operators.cleaning import clean, is_sound
from churnmart.operators.columns import melt
from churnmart.operators.feed import (
    ARRIVAL_ORDER,
    CUSTOMER_MONTH,
    is_late,
    select_distinct_messages,
)
from churnmart.schema import CUSTOMER_COLUMNS, REQUIRED_CATEGORIES


def repair_audit(feed: DataFrame) -> DataFrame:
    """Report message counts and raw and cleaned charge sums per month and ``total_source``.

    ``junk_totals`` counts non-blank totals that are neither numeric nor a missing-value token.
    """
    cleaned = clean(feed.withColumn("exported", missing_to_null("total_charges")))
    raw_value = F.col("exported")
    totals = select_distinct_messages(
        cleaned,
        "extract_date",
        "total_source",
        "total_charges",
        coerce_numeric(raw_value).alias("raw_total"),
        blank_to_null(raw_value).isNotNull().alias("is_filled"),
    )
    return totals.groupBy("extract_date", "total_source").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("is_filled") & F.isnull("raw_total")).alias("junk_totals"),
        sum_amounts("raw_total").alias("raw_sum"),
        sum_amounts("total_charges").alias("cleaned_sum"),
    )


def label_audit(feed: DataFrame) -> DataFrame:
    """Report each raw label per month, with its encoding and whether it is a recognised yes or no.

    Missing labels are grouped under the empty string.
    """
    label = F.col("raw_label")
    labels = select_distinct_messages(
        feed,
        "extract_date",
        F.coalesce(missing_to_null("churn"), F.lit("")).alias("raw_label"),
    )
    return (
        labels.groupBy("extract_date", "raw_label")
        .agg(F.count("*").alias("messages"))
        .select(
            "extract_date",
            "raw_label",
            encode_label(label).alias("churn"),
            equals_any_ignore_case(label, "yes", "no").alias("recognised"),
            "messages",
        )
    )


def column_profile(feed: DataFrame) -> DataFrame:
    """Profile each raw column per month: missing and distinct counts, maximum length and mode."""
    counts = _value_counts(feed, ["extract_date"], CUSTOMER_COLUMNS)
    has_value = F.isnotnull("value")
    return counts.groupBy("extract_date", "column_name").agg(
        F.sum("messages").alias("messages"),
        F.sum(F.when(has_value, 0).otherwise(F.col("messages"))).alias(
            "missing_values"
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(_frequency_sort_key())["value"].alias("top_value"),
        F.max(F.when(has_value, F.col("messages")).otherwise(0)).alias("top_count"),
    )


def category_variants(feed: DataFrame) -> DataFrame:
    """List category values that differ only in case or padding, with the most frequent variant.

    The window runs over the distinct variants of each normalized value, not over the feed rows.
    """
    window = Window.partitionBy("column_name", "word")
    return (
        _value_counts(feed, [], REQUIRED_CATEGORIES)
        .withColumn("word", F.lower(strip(F.col("value"))))
        .select(
            "column_name",
            F.col("value").alias("spelling"),
            F.min(_frequency_sort_key()).over(window)["value"].alias("usual_spelling"),
            "messages",
            F.count("value").over(window).alias("spellings"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def load_reconciliation(feed: DataFrame) -> DataFrame:
    """Break down each month's input rows into duplicate, invalid, superseded and loaded counts."""
    df = feed.select(
        *ARRIVAL_ORDER,
        "extract_date",
        F.when(is_sound(), F.col("customer_id")).alias("customer_id"),
        (encode_label(F.col("churn")) == 1).alias("churned"),
    )
    outcome = F.struct(is_late().alias("late"), "churned")
    customer_months = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("delivered"))
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            F.sum("delivered").alias("delivered"),
            F.count("*").alias("messages"),
            F.max_by(outcome, F.struct(*ARRIVAL_ORDER)).alias("standing"),
        )
    )
    # Each month's invalid messages are grouped under a null customer_id.
    is_loaded = F.isnotnull("customer_id")
    message_count = F.col("messages")
    return customer_months.groupBy("extract_date").agg(
        F.sum("delivered").alias("delivered"),
        F.sum(F.col("delivered") - message_count).alias("copies"),
        F.sum(F.when(is_loaded, 0).otherwise(message_count)).alias("unsound"),
        F.sum(F.when(is_loaded, message_count - 1).otherwise(0)).alias("superseded"),
        F.count_if(is_loaded).alias("loaded"),
        F.count_if(is_loaded & F.col("standing.late")).alias("loaded_late"),
        F.count_if(is_loaded & F.col("standing.churned")).alias("loaded_churned"),
    )


def _value_counts(
    feed: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count messages per column and value. Each missing-value token gets its own null row."""
    values = {name: F.col(name) for name in columns}
    return (
        melt(
            select_distinct_messages(feed, *by, *columns),
            by,
            values,
            "column_name",
            "value",
        )
        .groupBy(*by, "column_name", "value")
        .agg(F.count("*").alias("messages"))
        .withColumn("value", missing_to_null("value"))
    )


def _frequency_sort_key() -> Column:
    """Return a sort key for non-null values: message count descending, then ``value`` ascending."""
    return F.when(
        F.isnotnull("value"), F.struct((-F.col("messages")).alias("rarity"), "value")
    )
