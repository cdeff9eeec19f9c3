"""Small synthetic corpora and helpers for testing operators on edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.session import local_frame

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Leading and trailing \t\r\n\v\f",
    "no\u00a0break\u2003em\u2028line\u0085next \u3000 end",
    "é\u0301 İ ß \U0001f600\U0001f600 梦 \0 \x1c end",
    "<s> </s> <unk> <0x41> <|endoftext|>  <|endoftext|>it's",
    "a" * 900,
    " " * 70 + "x" + "=-" * 60 + "\r\n" * 9,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row_id",
        "text_hash",
        "node",
        "root",
        "key",
        "row",
        "count",
        "start",
        "shard",
        "rank",
    ),
    *(
        "features",
        "prediction",
        "probability",
        "rawPrediction",
        "suffix",
        "_salt",
        "_slice",
        "a.b",
    ),
    *(
        "n_tokens",
        "token_ids",
        "n_lines",
        "kept",
        "kept_bytes",
        "copies",
        "target",
        "host",
        "rule",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a pseudo-random word sequence specific to the seed, with twelve words per line."""
    rng = random.Random(seed)
    syllables = [
        "the",
        "an",
        "ing",
        "Er",
        "ou",
        "ción",
        "ß",
        "ly",
        "st",
        "é",
        "tion",
        "re",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def edge_case_documents() -> list[Document]:
    """Return edge-case texts, a very long text, a duplicate row, a reused id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (9100, generate_text(9100, 30_000)),
        *[(9101, generate_text(9101, 90))] * 2,
        (9102, generate_text(9102, 80)),
        (9102, generate_text(9103, 80)),
        (None, generate_text(9104, 80)),
        (None, generate_text(9102, 80)),
        (None, None),
        (-(2**63), generate_text(9105, 30)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return local_frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of CONFLICTING_COLUMNS as a string literal equal to the column name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    rows: Sequence, *overwritten_cols: str
) -> None:
    for name in CONFLICTING_COLUMNS:
        assert rows[0].__fields__.count(name) == 1
        assert all(
            (row[name] == name) != (name in overwritten_cols) for row in rows
        ), name


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id of each node's connected component. Edges index into ids."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[n] for n in component} - {None}, default=None)
        for component in components
    ]
