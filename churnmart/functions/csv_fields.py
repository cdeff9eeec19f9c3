"""Strict parsing of a single CSV line into fields.

``from_csv`` needs the field count in advance and silently repairs invalid quoting, so it cannot
detect malformed lines. These expressions can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is quoted (with inner quotes doubled), unquoted or empty. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_VALID_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"

# Fast path: exporters that quote every field rarely embed a comma or a quote in one.
_SIMPLE_LINE_PATTERN = r'\A(?:"[^",]*+",|[^",]*+,)*+\z'


def split_fields(line: Column) -> Column:
    """Split the line into unquoted fields, or return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated, F.lit(_NEXT_FIELD_PATTERN))
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            terminated.rlike(_SIMPLE_LINE_PATTERN),
            F.split(F.replace(line, F.lit('"')), ","),
        )
        .when(
            terminated.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, _unquote)
        )
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
