"""A sharded index of each line's document frequency and lowest document id, readable by any task.

Distinct 128-bit line hashes are partitioned into shards. Each shard is one file in shared storage,
holding a minimal perfect hash function and a fingerprint, count and lowest document id per slot.
The function can also map unknown lines to a slot; the 64-bit fingerprint rejects these matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from churnmart.llm.arrays import Ragged, list_offsets, run_offsets, text_slices
from churnmart.llm.perfect_hash import PerfectHash
from churnmart.llm.runtime import SharedFile, alias_columns, prepare_workers, row_key
from churnmart.llm.text import ASCII_WHITESPACE, null_to_empty
from churnmart.session import new_workspace, materialize
from churnmart.sources.files import Folder

LINES_PER_SHARD = 250_000
MAX_OPEN_SHARDS = 32


class HashedLines(NamedTuple):
    """Each text's lines, the flat indices of lines long enough to hash, and their key hashes."""

    lines: pa.ListArray
    keyed: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> HashedLines:
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), ASCII_WHITESPACE))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxh3_128_digest,
            keys.take(eligible_indices).cast(pa.large_binary()).to_pylist(),
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
        return cls(lines, eligible_indices, high, low)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each hashed line."""
        return np.searchsorted(list_offsets(self.lines), self.keyed, "right") - 1


class _Shard(NamedTuple):
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    first_ids: np.ndarray


@dataclass(frozen=True)
class LineIndex:
    """A sharded line hash index. ``files`` maps the id of each non-empty shard to its path."""

    n_shards: int
    files: dict[int, str]
    min_chars: int

    def shard_of(self, high: Column) -> Column:
        return F.pmod(high, F.lit(self.n_shards))

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's document count (0 if not indexed) and lowest document id."""
        counts, first_ids = np.zeros((2, len(high)), np.int64)
        shard_ids = high % self.n_shards
        order = np.argsort(shard_ids)
        for indices in Ragged(order, run_offsets(shard_ids[order])).rows():
            if file := self.files.get(int(shard_ids[indices[0]])):
                shard = _load_shard(file)
                slots = shard.function.slots(high[indices], low[indices])
                is_match = (slots >= 0) & (shard.fingerprints[slots] == low[indices])
                counts[indices[is_match]] = shard.counts[slots[is_match]]
                first_ids[indices[is_match]] = shard.first_ids[slots[is_match]]
        return counts, first_ids


def build_line_index(
    docs: DataFrame,
    min_chars: int,
    min_documents: int,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Build an index of the line keys that appear in at least ``min_documents`` rows."""
    counts = compute_line_hashes(docs, min_chars).groupBy("high", "low")
    counts = counts.agg(F.count("*").alias("count"), F.min("row_id").alias("first_id"))
    counts = materialize(counts.filter(F.col("count") >= min_documents), "line-counts")
    n_shards = max(1, -(-counts.count() // lines_per_shard))
    spark = docs.sparkSession
    index_dir = Folder(spark, new_workspace(spark, "line-index")).create().uri

    def write_group(lines: pa.Table) -> pa.Table:
        file = f"{index_dir}/{uuid.uuid4().hex}.arrow"
        _write_shard(lines, file)
        return pa.table({"shard": lines["shard"][:1], "file": [file]})

    sharded = counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    files = sharded.applyInArrow(write_group, "shard long, file string").collect()
    return LineIndex(n_shards, dict(files), min_chars)


def compute_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the row key, hash and ``line_numbers`` for each distinct line key in each row."""
    prepare_workers(docs.sparkSession)
    return docs.select(
        *alias_columns(row_key()), null_to_empty("text").alias("text")
    ).mapInArrow(
        partial(_hash_lines, min_chars=min_chars),
        "row_id long, text_hash long, high long, low long, line_numbers array<long>",
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        hashed = HashedLines.of(docs["text"], min_chars)
        doc_indices = hashed.text_numbers
        line_numbers = hashed.keyed - list_offsets(hashed.lines)[doc_indices]
        order = np.lexsort((hashed.low, hashed.high, doc_indices))
        group_offsets = run_offsets(
            doc_indices[order], hashed.high[order], hashed.low[order]
        )
        first_indices = order[group_offsets[:-1]]
        yield pa.record_batch(
            {
                "row_id": docs["row_id"].take(doc_indices[first_indices]),
                "text_hash": docs["text_hash"].take(doc_indices[first_indices]),
                "high": hashed.high[first_indices],
                "low": hashed.low[first_indices],
                "line_numbers": Ragged(line_numbers[order], group_offsets).to_lists(),
            }
        )


def _write_shard(lines: pa.Table, file: str) -> None:
    high = lines["high"].to_numpy()
    low = lines["low"].to_numpy()
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = lines["count"].to_numpy()
    arrays = perfect_hash._asdict() | {
        "fingerprints": low[slot_order],
        "counts": counts[slot_order].astype(np.min_scalar_type(counts.max())),
        "first_ids": lines["first_id"].to_numpy()[slot_order],
    }
    batch = pa.record_batch({name: [array] for name, array in arrays.items()})
    with SharedFile(file).create() as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)


@lru_cache(maxsize=MAX_OPEN_SHARDS)
def _load_shard(file: str) -> _Shard:
    with SharedFile(file).open() as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    arrays = [column.values.to_numpy() for column in batch.columns]
    return _Shard(PerfectHash(*arrays[:3]), *arrays[3:])
