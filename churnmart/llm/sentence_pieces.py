"""SentencePiece encoding and decoding, with large documents split across tasks.

An encoding is the best path through a lattice of pieces; see :mod:`churnmart.llm.piece_lattice`.
Large documents are split into chunks at arbitrary character offsets, possibly mid-word. Which
piece spans each chunk boundary is not known in advance, so encoding takes three steps:

1. Compute a small transfer matrix per chunk, from every piece that could span its start boundary
   to every piece that could span its end boundary.
2. Run a max-plus scan over the document's matrices to select the piece at each boundary.
3. Backtrace each chunk's part of the path between its two boundary pieces.

A single-chunk document has only one state at each end, so it skips to step 3 without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    bounded_slices,
    list_offsets,
    text_slices,
)
from churnmart.llm.piece_lattice import Chunk, piece_lattice
from churnmart.llm.runtime import (
    left_join_results,
    alias_columns,
    row_key,
    with_struct_fields,
)
from churnmart.llm.text import sanitize_text
from churnmart.llm.word_cache import broadcast_vocabulary
from churnmart.session import materialize

LARGE_DOC_CHARS = 65_536
CHUNK_CHARS = 4096

_TEXT_BYTES_PER_BATCH = 1024 * 1024
_CHUNK_BYTES_PER_BATCH = 256 * 1024
_CHUNK_KEY_COLUMNS = ["row_id", "text_hash", "chunk"]
_CHUNK_KEY_SCHEMA = "row_id long, text_hash long, chunk long"


def encode(
    docs: DataFrame,
    model_path: str,
    large_doc_chars: int = LARGE_DOC_CHARS,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``token_ids`` (matching the SentencePiece library), ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. It is false if the model's
    normalizer changes the text or the text contains U+2581, which SentencePiece treats as a space.

    Texts of at least ``large_doc_chars`` characters are encoded in chunks, which does not affect
    the ids. Null text is treated as empty and yields no tokens. Duplicate rows and rows with null
    or duplicate document ids each get their own result.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path)

    @F.arrow_udf("struct<token_ids: array<int>, round_trip: boolean>")
    def encode_whole(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays(
            [_encode_whole(model, texts[row_slice]) for row_slice in slices]
        )

    text = sanitize_text("text")
    # Check the byte length first: it is O(1) and avoids counting characters for almost every row.
    is_large = (F.octet_length("text") >= large_doc_chars) & (
        F.length("text") >= large_doc_chars
    )
    small_docs = with_struct_fields(
        docs.filter(~is_large.eqNullSafe(True)), encode_whole(text)
    )
    large_docs = docs.filter(is_large)
    large_docs = left_join_results(
        large_docs, row_key(), _encode_in_chunks(large_docs, model, chunk_chars)
    )
    large_docs = large_docs.withColumn(
        "round_trip", _decode_tokens(F.col("token_ids"), model) == text
    )
    return small_docs.union(large_docs).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Null or empty arrays decode to an empty string, and control ids are skipped. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model = broadcast_vocabulary(encoded.sparkSession, model_path)
    return encoded.withColumn("text", _decode_tokens(F.col("token_ids"), model))


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices over the (max, +) semiring. The operation is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary of the best path that starts and ends in state 0.

    The up-sweep multiplies adjacent pairs until one matrix remains. The down-sweep uses each
    pair's known entry and exit states to select the state between its two matrices.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_path_states(
        [*(max_plus_matmul(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _encode_whole(model: Broadcast[bytes], texts: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    lattice = piece_lattice(model.value)
    ids = lattice.encode(texts)
    round_trip = pc.equal(lattice.decode(ids), texts.cast(pa.binary()))
    return pa.StructArray.from_arrays(
        [ids.to_lists(), round_trip], ["token_ids", "round_trip"]
    )


def _decode_tokens(token_ids: Column, model: Broadcast[bytes]) -> Column:
    @F.arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        lattice, texts = piece_lattice(model.value), []
        for row_slice in bounded_slices(np.diff(list_offsets(id_lists)), SLICE_BYTES):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            texts.append(lattice.decode(Ragged(ids, list_offsets(id_lists[row_slice]))))
        return pa.concat_arrays(texts)

    return F.make_valid_utf8(to_bytes(token_ids).cast("string"))


def _encode_in_chunks(
    docs: DataFrame, model: Broadcast[bytes], chunk_chars: int
) -> DataFrame:
    """Encode documents in parallel chunks and return the ``token_ids`` for each row key."""
    # Chunks are small but CPU-heavy, so fix the partition count to prevent coalescing by size.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = docs.select(
        *alias_columns(row_key()), sanitize_text("text").alias("text")
    ).mapInArrow(
        partial(_split_into_chunks, model=model, chunk_chars=chunk_chars),
        f"{_CHUNK_KEY_SCHEMA}, text string, start long, end long",
    )
    chunks = materialize(chunks.distinct(), "chunks").repartition(
        n_partitions, *_CHUNK_KEY_COLUMNS
    )
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, model=model),
        f"{_CHUNK_KEY_SCHEMA}, matrix array<array<double>>",
    )
    by_document = matrices.groupBy(*row_key())
    states = by_document.applyInArrow(
        _resolve_boundary_states, f"{_CHUNK_KEY_SCHEMA}, entry long, exit long"
    )
    paths = chunks.join(states, _CHUNK_KEY_COLUMNS).mapInArrow(
        partial(_backtrace, model=model), f"{_CHUNK_KEY_SCHEMA}, ids array<int>"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return paths.groupBy(*row_key()).agg(
        F.flatten(sorted_chunks["ids"]).alias("token_ids")
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in text_slices(batch["text"], _CHUNK_BYTES_PER_BATCH)
        )


def _to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return list(map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields)))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], model: Broadcast[bytes], chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    """Chunk each text. The last chunk includes the remainder, so no piece spans two boundaries."""
    for row in (row for batch in _slice_batches(batches) for row in batch.to_pylist()):
        lattice = piece_lattice(model.value)
        text = lattice.normalize(row["text"])
        chunk_size = max(chunk_chars, 2 * lattice.longest)
        chunks = []
        for start, end in pairwise(
            [0, *range(chunk_size, len(text) - chunk_size, chunk_size), len(text)]
        ):
            context_start = max(start - lattice.longest, 0)
            chunk = Chunk(
                text[context_start : end + lattice.longest],
                start - context_start,
                end - context_start,
            )
            chunks.append(row | chunk._asdict() | {"chunk": len(chunks)})
        yield pa.RecordBatch.from_pylist(chunks).select(
            [*_CHUNK_KEY_COLUMNS, *Chunk._fields]
        )


def _compute_transfer_matrices(
    batches: Iterator[pa.RecordBatch], model: Broadcast[bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        matrices = piece_lattice(model.value).transfer_matrices(_to_chunks(batch))
        yield batch.select(_CHUNK_KEY_COLUMNS).append_column(
            "matrix", [matrix.tolist() for matrix in matrices]
        )


def _resolve_boundary_states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    matrices = (matrix.values for matrix in chunks["matrix"])
    states = find_best_path_states(
        [rows.flatten().to_numpy().reshape(len(rows), -1) for rows in matrices]
    )
    keys = chunks.drop_columns("matrix")
    return keys.append_column("entry", [states[:-1]]).append_column(
        "exit", [states[1:]]
    )


def _backtrace(
    batches: Iterator[pa.RecordBatch], model: Broadcast[bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        chunks_with_states = zip(
            _to_chunks(batch), batch["entry"].to_pylist(), batch["exit"].to_pylist()
        )
        ids = piece_lattice(model.value).backtrace(list(chunks_with_states))
        yield batch.select(_CHUNK_KEY_COLUMNS).append_column(
            "ids", pa.array(ids, pa.list_(pa.int32()))
        )
