"""Reference SQL defining each query's expected result, run in DuckDB against the same tables.

Each package stores its specs in ``sql/<query>.sql``. They favour readability over speed and share
no code with the Spark jobs, so they serve as an independent check. A spec can include another as a
subquery with ``${spec_name}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


@cache
def spec_files() -> dict[str, Path]:
    """Return the paths of all SQL specs, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def spec_sql(name: str) -> str:
    """Return the SQL of the named spec with its includes expanded recursively."""
    sql = spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{spec_sql(match[1])})", sql)
