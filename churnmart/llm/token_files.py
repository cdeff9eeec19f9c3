"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is a sequence of shards, each consisting of three headerless little-endian arrays:

* ``<name>.bin``: the documents' token ids, as unsigned 16- or 32-bit integers;
* ``<name>.idx``: each document's start offset, then the token total, as unsigned 64-bit integers;
* ``<name>.ids``: the document ids, as signed 64-bit integers. Null ids sort last and are
  omitted.

The ``manifest`` Parquet table lists the shards in order, each with a ``base`` offset: the total
token count of all preceding shards. Each task attempt writes uniquely named files, and only
successful attempts are recorded in the manifest, so executor loss can leave orphaned files but
cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.llm.arrays import Ragged, bounded_slices, text_slices
from churnmart.llm.byte_bpe import byte_level_encoder
from churnmart.llm.runtime import SharedFile, prepare_workers
from churnmart.llm.text import sanitize_text
from churnmart.llm.word_cache import broadcast_vocabulary
from churnmart.session import materialize
from churnmart.sources.files import Folder

_SHARD_SCHEMA = (
    "shard long, name string, id_bytes long, n_documents long, n_tokens long"
)
_TOKENS_PER_READ = 1_000_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize ``docs`` with byte-level BPE and write them to ``folder``, sorted by ``doc_id``.

    ``end_id`` is appended to each document and is the only token for null or empty text. Null ids
    sort last. Rows with duplicate ids are all written, sorted by text. Other columns are ignored,
    and empty input produces a manifest with no shards.

    Raises:
        FileExistsError: the folder already contains a corpus.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    target = Folder(spark, folder).create()
    if target.exists("manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    write_partition = partial(
        _write_shard, folder=target.uri, vocabulary=vocabulary, end_id=end_id
    )
    id_order = F.asc_nulls_last("doc_id")
    shards = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        # A text prefix splits skewed ids across partitions without full texts in the range bounds.
        .repartitionByRange(id_order, F.substring("text", 1, 32))
        .sortWithinPartitions(id_order, "text")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    manifest = materialize(shards, "shards").withColumn(
        "base", cumulative_tokens - F.col("n_tokens")
    )
    manifest.write.parquet(f"{target.uri}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. Token ids are returned as an array or,
    if ``packed``, as binary little-endian uint32 values, which are much cheaper to transfer.
    """
    prepare_workers(spark)
    uri = Folder(spark, folder).uri
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{uri}/manifest"
    )
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder=uri, packed=packed),
        f"doc_id long, start long, n_tokens long, token_ids {ids_type}",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast[bytes],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = byte_level_encoder(vocabulary.value)
    id_bytes = 2 if max(len(encoder.token_bytes) - 1, end_id) < 2**16 else 4
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with (
        SharedFile(f"{folder}/{name}.bin").create() as token_file,
        SharedFile(f"{folder}/{name}.idx").create() as offset_file,
        SharedFile(f"{folder}/{name}.ids").create() as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            for rows in text_slices(batch["text"]):
                ids = encoder.encode(batch["text"][rows])
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                token_file.write(terminated_ids.astype(f"<u{id_bytes}"))
                offset_file.write((n_tokens + np.cumsum(ids.lengths + 1)).astype("<u8"))
                n_tokens += len(terminated_ids)
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
    sizes = {"id_bytes": id_bytes, "n_documents": n_documents, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist([{"shard": shard_id, "name": name, **sizes}])


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{shard['name']}"
        id_bytes = shard["id_bytes"]
        with (
            SharedFile(f"{path}.bin").open() as token_file,
            SharedFile(f"{path}.idx").open() as offset_file,
            SharedFile(f"{path}.ids").open() as id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            if (len(offsets) - 1, token_file.size()) != (
                shard["n_documents"],
                shard["n_tokens"] * id_bytes,
            ):
                raise OSError(f"{path} does not have the size that the manifest states")
            non_null_ids = pa.array(np.frombuffer(id_file.read(), "<i8"))
            null_ids = pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64())
            doc_ids = pa.concat_arrays([non_null_ids, null_ids])
            for rows in bounded_slices(np.diff(offsets), _TOKENS_PER_READ):
                bounds = offsets[rows.start : rows.stop + 1]
                buffer = token_file.read_buffer(int(bounds[-1] - bounds[0]) * id_bytes)
                ids = Ragged(
                    np.frombuffer(buffer, f"<u{id_bytes}").astype("<i4"),
                    bounds - bounds[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": ids.lengths,
                        "token_ids": ids.to_binary() if packed else ids.to_lists(),
                    }
                )
