"""Line-level deduplication across documents, for boilerplate such as menus, notices and footers.

Line counts are aggregated once into a :class:`~churnmart.llm.line_index.LineIndex`, which avoids a
join on lines. If a task can cache every index shard, lookups run map-side and no text is shuffled.
Otherwise, line hashes are repartitioned so that each task loads only a few shards, and only the
line numbers to drop are joined back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.arrays import list_offsets, lengths_to_offsets, text_slices
from churnmart.llm.line_index import (
    LINES_PER_SHARD,
    MAX_OPEN_SHARDS,
    HashedLines,
    LineIndex,
    build_line_index,
    compute_line_hashes,
)
from churnmart.llm.runtime import (
    left_join_results,
    id_or_last,
    row_key,
    with_struct_fields,
)
from churnmart.llm.text import eval_once, null_to_empty
from churnmart.operators.columns import temp_column_name
from churnmart.session import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    The dedup key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key
    has at least ``min_chars`` code points and appears in at least ``min_documents`` rows, its lines
    are removed from every document except the one with the lowest id. Repeats within a document do
    not count toward the threshold.

    Null or empty text counts as one empty line, and text with every line removed becomes empty.
    Rows tied for the lowest id, such as duplicate rows, all keep the line. Null ids sort last.
    """
    index = build_line_index(docs, min_chars, min_documents, lines_per_shard)
    dedup_fn = _dedup_map_side if index.n_shards <= MAX_OPEN_SHARDS else _dedup_by_shard
    return dedup_fn(docs, index)


def _should_drop(
    index: LineIndex, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    counts, first_ids = index.probe(high, low)
    return (counts > 0) & (first_ids != doc_ids)


def _dedup_map_side(docs: DataFrame, index: LineIndex) -> DataFrame:
    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def dedup_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        chunks = [
            _remove_indexed_lines(index, doc_ids[rows].to_numpy(), texts[rows])
            for rows in text_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    return with_struct_fields(docs, dedup_lines(id_or_last(), null_to_empty("text")))


def _remove_indexed_lines(
    index: LineIndex, doc_ids: np.ndarray, texts: pa.Array
) -> pa.Array:
    hashed = HashedLines.of(texts, index.min_chars)
    offsets = list_offsets(hashed.lines)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[hashed.keyed] = ~_should_drop(
        index, hashed.high, hashed.low, doc_ids[hashed.text_numbers]
    )
    retained_offsets = lengths_to_offsets(keep_mask)[offsets]
    retained_lines = pa.ListArray.from_arrays(
        retained_offsets, hashed.lines.flatten().filter(keep_mask)
    )
    text = pc.binary_join(retained_lines, pa.scalar("\n", texts.type))
    return pa.StructArray.from_arrays(
        [text, np.diff(offsets), np.diff(offsets - retained_offsets)],
        ["text", "n_lines", "n_dropped"],
    )


def _dedup_by_shard(docs: DataFrame, index: LineIndex) -> DataFrame:
    @F.arrow_udf("boolean")
    def should_drop_udf(high: pa.Array, low: pa.Array, doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            _should_drop(index, high.to_numpy(), low.to_numpy(), doc_ids.to_numpy())
        )

    # Range partitioning by shard and document spreads a hot line's shard across tasks to limit skew.
    # The UDF is marked nondeterministic so that Spark does not push the filter below the repartition.
    hashes = materialize(compute_line_hashes(docs, index.min_chars), "line-hashes")
    shard = index.shard_of(F.col("high"))
    dropped_col = temp_column_name("dropped")
    lines_to_drop = (
        hashes.repartitionByRange(shard, *row_key())
        .sortWithinPartitions(shard)
        .filter(should_drop_udf.asNondeterministic()("high", "low", "row_id"))
        .groupBy(*row_key())
        .agg(F.flatten(F.collect_set("line_numbers")).alias(dropped_col))
    )

    def remove_lines(lines: Column) -> Column:
        dropped_indices = F.coalesce(dropped_col, F.array())
        retained_indices = F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size(lines) - 1), dropped_indices
        )
        return F.struct(
            F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
        )

    deduped = eval_once(F.split(null_to_empty("text"), "\n"), remove_lines)
    return with_struct_fields(
        left_join_results(docs, row_key(), lines_to_drop), deduped
    ).drop(dropped_col)
