"""Handle duplicates, arrival order, late data and corrections in the row-level monthly feed.

Rows with the same ``message_id`` are duplicates of one *message*. A customer-month may have several
messages; the latest valid one to arrive takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.operators.cleaning import clean_validated, faulty_columns, is_sound
from churnmart.operators.columns import prevent_inlining
from churnmart.operators.dedup import keep_first, keep_last

ARRIVAL_ORDER = ("received_at", "message_id")
CUSTOMER_MONTH = ("customer_id", "extract_date")
GRACE_DAYS = 7


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Duplicates are identical, so any of them can be kept."""
    return keep_first(df, ["message_id"], order=["message_id"])


def select_distinct_messages(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``message_id`` and ``columns`` once per message, shuffling only those columns."""
    return deduplicate_messages(feed.select("message_id", *columns))


def received_day() -> Column:
    """Return the date part of ``received_at``."""
    return F.col("received_at").cast("date")


def is_late() -> Column:
    """Return true for rows received more than ``GRACE_DAYS`` days after their ``extract_date``."""
    return F.datediff(received_day(), "extract_date") > GRACE_DAYS


def arrival_position() -> Column:
    """Encode ``ARRIVAL_ORDER`` as a single numeric sort key.

    ``min`` over a number uses hash aggregation, whereas ``min`` over a struct would sort every row.
    """
    seconds = (F.col("received_at") - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18, 6)"
    )
    microseconds = (seconds * 1_000_000).cast("decimal(18, 0)")
    return microseconds * F.expr(f"{2**64}BD") + F.col("message_id")


def sound_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that pass validation, cleaned but not deduplicated."""
    return clean_validated(feed.filter(is_sound()))


def unsound_rows(feed: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with ``faulty_columns`` added."""
    return feed.withColumn("faulty_columns", prevent_inlining(faulty_columns())).filter(
        "faulty_columns != ''"
    )


def standing_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each customer and month, cleaned."""
    return clean_validated(
        keep_last(feed.filter(is_sound()), CUSTOMER_MONTH, ARRIVAL_ORDER)
    )
