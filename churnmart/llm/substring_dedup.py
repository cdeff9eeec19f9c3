"""Exact substring deduplication: remove long repeated substrings from a corpus by suffix sorting.

A byte window is repeated if and only if its suffix shares a prefix of that length with an adjacent
suffix in sorted order. :mod:`churnmart.llm.collection_bwt` sorts the suffixes of many strings
column by column, at a cost quadratic in their length, so it runs on segments, not whole documents:

1. Split texts into short segments around anchors; see :mod:`churnmart.llm.anchors`. Equal windows
   have equal anchors, so the collection can be sharded by anchor without losing a match, and a
   segment with a unique anchor has no match.
2. Deduplicate and count the segments. A segment that occurs more than once is repeated in full.
3. Build each shard's Burrows-Wheeler transform (BWT), with anchors replaced by short ids, and find
   the repeated windows from the longest common prefixes.
4. For skewed anchors with more distinct segments than fit in a shard (e.g. at the edge of a very
   common passage), explode the segments into individual windows and count those instead.

Segments with the same anchor, and the windows in step 4, are compared only by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from churnmart.llm.anchors import split_into_segments
from churnmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_slices,
)
from churnmart.llm.collection_bwt import build_bwt, longest_repeat_lengths
from churnmart.llm.runtime import (
    left_join_results,
    alias_columns,
    prepare_workers,
    row_key,
)
from churnmart.llm.text import eval_once, null_to_empty
from churnmart.operators.joins import salted_join
from churnmart.session import new_workspace, materialize
from churnmart.sources.files import Folder

WINDOW_BYTES = 400
SEGMENTS_PER_SHARD = 4096

_ANCHOR_CHOICES = 128
_ANCHOR_ID_DIGIT_BITS = 4
_ROW_KEY_COLUMNS = ["row_id", "text_hash"]
_SPAN_COLUMNS = [*_ROW_KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "row_id long, text_hash long, start long, end long"


@dataclass(frozen=True)
class _Lengths:
    """Window and anchor lengths in bytes."""

    window: int

    @property
    def anchor(self) -> int:
        return self.window - min(_ANCHOR_CHOICES - 1, self.window // 2)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove every substring of at least ``window`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal ``[start, end)`` ranges of removed UTF-8 bytes, and
    ``kept_bytes``, the remaining content. The latter is binary because a span may end mid-character.

    All occurrences are removed, including the first. Matches may overlap or occur within a single
    document, but never span a document boundary. Null text is treated as empty, and text shorter
    than the window is unchanged. Each row is a separate document regardless of its id, so duplicate
    rows match each other. ``segments_per_shard`` controls task size and does not affect the result.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    prepare_workers(docs.sparkSession)
    spans = _find_repeated_spans(docs, _Lengths(window), segments_per_shard)
    docs_with_spans = left_join_results(docs, row_key(), _merge_spans(spans))
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    return docs_with_spans.withColumn(
        "kept_bytes", _remove_spans(_text_bytes(), F.col("removed_spans"))
    )


def _find_repeated_spans(
    docs: DataFrame, lengths: _Lengths, segments_per_shard: int
) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows."""
    segments = _segments_with_shared_anchors(docs, lengths)
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*_SPAN_COLUMNS, "anchor_start")).alias("place"),
    )
    distinct_segments = materialize(
        distinct_segments.select("anchor", "digest", "copies", "place.*"),
        "segment-kinds",
    )
    duplicate_keys = distinct_segments.filter("copies > 1").select("anchor", "digest")
    duplicate_segments = salted_join(
        segments, duplicate_keys, ["anchor", "digest"], "row_id", "left_semi"
    )

    candidate_anchors = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    candidate_anchors = candidate_anchors.filter("variants > 1 AND fewest = 1").drop(
        "fewest"
    )
    candidates = _with_segment_bytes(
        salted_join(
            distinct_segments, candidate_anchors, ["anchor"], "digest", "inner"
        ),
        docs,
    )
    fits_in_shard = F.col("variants") <= segments_per_shard
    return (
        duplicate_segments.select(*_SPAN_COLUMNS)
        .union(
            _find_repeats_by_suffix_sort(
                candidates.filter(fits_in_shard), lengths, segments_per_shard
            )
        )
        .union(
            _find_repeats_by_window_count(
                candidates.filter(~fits_in_shard), lengths.window
            )
        )
    )


def _segments_with_shared_anchors(docs: DataFrame, lengths: _Lengths) -> DataFrame:
    segments = docs.select(
        *alias_columns(row_key()), _text_bytes().alias("utf8")
    ).mapInArrow(
        partial(_segment_batches, lengths=lengths),
        f"{_SPAN_SCHEMA}, anchor_start long, anchor long, digest long",
    )
    segments = materialize(segments, "segments")
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize(
        salted_join(segments, shared_anchors, ["anchor"], "row_id", "left_semi"),
        "segments",
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], lengths: _Lengths
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["utf8"])
    ):
        texts = Ragged.of_bytes(docs["utf8"])
        fields = split_into_segments(texts, lengths.window, lengths.anchor)._asdict()
        doc_indices = fields.pop("text")
        data, doc_offsets = memoryview(texts.values), texts.offsets[doc_indices]
        bounds = zip(
            (doc_offsets + fields["start"]).tolist(),
            (doc_offsets + fields["end"]).tolist(),
        )
        digests = np.array(
            [xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
        )
        keys = {name: docs[name].take(doc_indices) for name in _ROW_KEY_COLUMNS}
        yield pa.record_batch(keys | fields | {"digest": digests.view(np.int64)})


def _with_segment_bytes(segments: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each segment's ``bytes``, extracting all segments of a document in one pass."""
    fields = F.struct("start", "end", "anchor_start", "anchor", "variants")
    spans_by_doc = segments.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_list(fields).alias("wanted")
    )
    texts = docs.select(*alias_columns(row_key()), _text_bytes().alias("utf8"))
    spans_with_bytes = eval_once(
        F.col("utf8"),
        lambda utf8: F.transform(
            "wanted",
            lambda span: span.withField(
                "bytes", _slice_bytes(utf8, span.start, span.end)
            ),
        ),
    )
    joined = texts.join(spans_by_doc, _ROW_KEY_COLUMNS).dropDuplicates(_ROW_KEY_COLUMNS)
    return materialize(
        joined.select(*_ROW_KEY_COLUMNS, F.inline(spans_with_bytes)), "segment-bytes"
    )


def _find_repeats_by_suffix_sort(
    segments: DataFrame, lengths: _Lengths, segments_per_shard: int
) -> DataFrame:
    spark = segments.sparkSession
    folder = Folder(spark, new_workspace(spark, "transforms")).create().uri
    n_shards = max(1, -(-segments.count() // segments_per_shard))
    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, lengths, folder)

    sharded = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    )
    return (
        sharded.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(find_repeats, _SPAN_SCHEMA)
    )


def _find_repeats_in_shard(shard: pa.Table, lengths: _Lengths, folder: str) -> pa.Table:
    starts = shard["start"].to_numpy()
    segments = Ragged.of_bytes(shard["bytes"].combine_chunks())
    anchor_offsets = shard["anchor_start"].to_numpy() - starts
    encoded, id_length = _replace_anchors_with_ids(
        segments, anchor_offsets, lengths.anchor
    )
    window = lengths.window - lengths.anchor + id_length
    is_repeated = (
        longest_repeat_lengths(encoded, *build_bwt(encoded, window, folder)) >= window
    )

    # Windows start before their anchor, so replacing it with an id does not shift their offsets.
    repeat_offsets = np.flatnonzero(is_repeated)
    segment_indices = np.searchsorted(encoded.offsets, repeat_offsets, "right") - 1
    doc_positions = (
        repeat_offsets - encoded.offsets[segment_indices] + starts[segment_indices]
    )
    runs = run_offsets(segment_indices, repeat_offsets - np.arange(len(repeat_offsets)))
    first, last = runs[:-1], runs[1:] - 1
    spans = (
        shard.select(_ROW_KEY_COLUMNS)
        .take(segment_indices[first])
        .append_column("start", [doc_positions[first]])
    )
    return spans.append_column("end", [doc_positions[last] + lengths.window])


def _replace_anchors_with_ids(
    segments: Ragged, anchor_offsets: np.ndarray, anchor_bytes: int
) -> tuple[Ragged, int]:
    """Encode segments as 1-based symbols, replacing each anchor with a shard-local id.

    Id digits lie outside the byte range, so they cannot collide with text. Returns the encoded
    segments and the number of digits per id.
    """
    starts = segments.offsets[:-1]
    data, id_by_anchor = segments.values.tobytes(), {}
    anchors = (
        data[offset : offset + anchor_bytes]
        for offset in (starts + anchor_offsets).tolist()
    )
    anchor_ids = np.array(
        [id_by_anchor.setdefault(anchor, len(id_by_anchor)) for anchor in anchors]
    )
    shifts = np.arange(0, len(id_by_anchor).bit_length(), _ANCHOR_ID_DIGIT_BITS)
    digits = 256 + (anchor_ids[:, None] >> shifts) % 2**_ANCHOR_ID_DIGIT_BITS

    id_starts = len(data) + len(shifts) * np.arange(len(anchor_ids))
    anchor_ends = anchor_offsets + anchor_bytes
    part_starts = np.column_stack([starts, id_starts, starts + anchor_ends])
    part_lengths = np.column_stack(
        [
            anchor_offsets,
            np.full(len(anchor_ids), len(shifts)),
            segments.lengths - anchor_ends,
        ]
    )
    source = np.concatenate([segments.values, digits.ravel().astype(np.uint16)])
    symbols = source[concat_ranges(part_starts.ravel(), part_lengths.ravel())]
    dense_ranks = np.cumsum(np.bincount(symbols) > 0).astype(np.uint16)
    return Ragged(
        dense_ranks[symbols], lengths_to_offsets(part_lengths.sum(axis=1))
    ), len(shifts)


def _find_repeats_by_window_count(segments: DataFrame, window: int) -> DataFrame:
    offset = F.explode(F.sequence(F.lit(0), F.length("bytes") - window)).alias("offset")
    start = F.col("start") + F.col("offset")
    windows = segments.select("*", offset).select(
        *_ROW_KEY_COLUMNS,
        start.alias("start"),
        (start + window).alias("end"),
        "anchor",
        F.xxhash64(F.substring("bytes", F.col("offset") + 1, window)).alias("digest"),
    )
    duplicate_keys = (
        windows.groupBy("anchor", "digest").count().filter("count > 1").drop("count")
    )
    return salted_join(
        windows, duplicate_keys, ["anchor", "digest"], "row_id", "left_semi"
    ).select(_SPAN_COLUMNS)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed_spans`` array."""
    window_spec = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            )
        )
    )


def _text_bytes() -> Column:
    return null_to_empty("text").cast("binary")


def _slice_bytes(utf8: Column, start: Column, end: Column) -> Column:
    return F.substring(utf8, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(utf8: Column, spans: Column) -> Column:
    """Remove sorted spans from ``utf8``. ``array_join`` needs strings; the casts are lossless."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts, ends, lambda start, end: _slice_bytes(data, start, end)
        )

    return F.array_join(eval_once(utf8, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )
