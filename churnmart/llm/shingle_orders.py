"""Count shingle frequencies and sort each document's shingle set under several global orderings.

Documents with identical sets map to one ``node``, identified by the set's hash. A shingle unique
to one node sorts first in every ordering and cannot match, so it is counted and then dropped. Most
nodes have too few shared shingles to reach the similarity threshold and are pruned here.

There are as many shingles as words, so they are shuffled as packed blocks instead of rows. A first
pass finds the frequent shingles, which are then partitioned by node to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnmart.llm.arrays import Ragged, run_start_mask, run_offsets, mix64, text_slices
from churnmart.llm.runtime import alias_columns, prepare_workers, row_key
from churnmart.llm.shingles import set_digests, shingle_sets
from churnmart.session import materialize

SHINGLES_PER_SHARD = 1_500_000

# These two only affect load balancing: shingles not flagged as common are counted normally.
_MAX_COMMON_SHINGLES = 250_000
_MIN_SLICE_DOC_FREQ = 4

_SHINGLE_STATS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "row_id", "text_hash", "node", "n_shingles", "shingle", "holders"],
        pa.int64(),
    )
)
_ORDERED_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)
_BLOCK_SCHEMA = "shard int, nodes binary, run_lengths binary, shingles binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, Jaccard threshold in percent, and number of global orderings."""

    shingle_words: int = 5
    percent: int = 75
    n_orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or self.n_orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"impossible settings: {self}")


def order_shingle_sets(
    docs: DataFrame,
    config: SimilarityConfig,
    shingles_per_shard: int = SHINGLES_PER_SHARD,
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: node membership and candidate nodes for prefix filtering.

    The first has each row's ``doc_id``, row key, ``n_shingles`` and ``node`` (null for an empty
    set). The second has each node's ``n_shingles``, ``shared`` shingles, their count ``n_shared``
    and one prefix per ordering. Similar sets share a prefix shingle under every ordering.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), *alias_columns(row_key()), "text")
    compute_stats = partial(_compute_shingle_stats, shingle_words=config.shingle_words)
    stats = materialize(
        texts.mapInArrow(compute_stats, from_arrow_schema(_SHINGLE_STATS_SCHEMA)),
        "shingle-census",
    )
    members = stats.where("row_id IS NOT NULL").drop("shingle", "holders")
    n_shards = max(
        1, -(-(members.agg(F.sum("n_shingles")).first()[0] or 0) // shingles_per_shard)
    )
    common = _broadcast_common_shingles(stats)

    def filter_shared(blocks: pa.Table) -> pa.Table:
        return _filter_shared_shingles(blocks, common.value, n_shards)

    def build_prefixes(blocks: pa.Table, sizes: pa.Table) -> pa.Table:
        return _order(blocks, sizes, config)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_shards, "shard").groupBy("shard")

    shard_shingles = partial(
        _shard_shingles,
        shingle_words=config.shingle_words,
        common=common,
        n_shards=n_shards,
    )
    blocks = texts.select("text").mapInArrow(shard_shingles, _BLOCK_SCHEMA)
    shared = group_by_shard(blocks).applyInArrow(
        filter_shared, f"{_BLOCK_SCHEMA}, holders binary"
    )
    sizes = members.where("node IS NOT NULL").select("node", "n_shingles").distinct()
    sizes = sizes.withColumn("shard", F.pmod("node", F.lit(n_shards)).cast("int"))
    nodes = group_by_shard(shared).cogroup(group_by_shard(sizes))
    return members, materialize(
        nodes.applyInArrow(build_prefixes, from_arrow_schema(_ORDERED_SET_SCHEMA)),
        "shingle-sets",
    )


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and one per shingle that is frequent within a batch slice."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        sets = shingle_sets(docs["text"], shingle_words)
        nodes = set_digests(sets)
        yield _to_stats_batch(
            **{name: docs[name] for name in ("doc_id", "row_id", "text_hash")},
            node=pa.array(nodes, mask=sets.lengths == 0),
            n_shingles=sets.lengths,
        )
        shingles = np.sort(sets.take(np.unique(nodes, return_index=True)[1]).values)
        runs = Ragged(shingles, run_offsets(shingles))
        common = np.flatnonzero(runs.lengths >= _MIN_SLICE_DOC_FREQ)
        yield _to_stats_batch(
            shingle=shingles[runs.offsets[common]], holders=runs.lengths[common]
        )


def _to_stats_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    return pa.record_batch(
        [columns.get(name, nulls) for name in _SHINGLE_STATS_SCHEMA.names],
        _SHINGLE_STATS_SCHEMA,
    )


def _broadcast_common_shingles(stats: DataFrame) -> Broadcast[pd.Series]:
    """Broadcast the most frequent shingles with lower-bound estimates of document frequency."""
    totals = (
        stats.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("n"))
    )
    top = totals.orderBy(F.desc("n"), "shingle").limit(_MAX_COMMON_SHINGLES).toArrow()
    common = pd.Series(top["n"].to_numpy(), index=top["shingle"].to_numpy())
    return stats.sparkSession.sparkContext.broadcast(common)


def _shard_shingles(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    common: Broadcast[pd.Series],
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield shingles packed into per-shard blocks, deduplicating nodes within each task."""
    seen_nodes: set[int] = set()
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        sets = shingle_sets(texts, shingle_words)
        digests, first_indices = np.unique(set_digests(sets), return_index=True)
        is_new = np.array([node not in seen_nodes for node in digests.tolist()])
        seen_nodes.update(digests.tolist())
        sets = sets.take(first_indices[is_new])
        nodes = np.repeat(digests[is_new], sets.lengths)
        is_common = common.value.index.get_indexer(sets.values) >= 0
        yield _pack_blocks(
            np.where(is_common, nodes, sets.values),
            n_shards,
            nodes,
            shingles=sets.values,
        )


def _filter_shared_shingles(
    blocks: pa.Table, common: pd.Series, n_shards: int
) -> pa.Table:
    """Count a shard's shingles, keep those found in multiple nodes, and reshard them by node."""
    nodes = _unpack_nodes(blocks)
    shingles = _unpack_column(blocks, "shingles", np.int64)
    sorted_shingles = np.sort(shingles)
    repeated = (
        pd.Index(sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]])
        .append(common.index)
        .unique()
    )
    indices = np.flatnonzero(repeated.get_indexer(shingles) >= 0)
    indices = indices[np.lexsort((nodes[indices], shingles[indices]))]
    indices = indices[run_start_mask(nodes[indices], shingles[indices])]
    nodes = nodes[indices]
    shingles = shingles[indices]

    run_lengths = np.diff(run_offsets(shingles))
    doc_freqs = np.repeat(run_lengths, run_lengths)
    common_indices = common.index.get_indexer(shingles)
    doc_freqs[common_indices >= 0] = common.to_numpy()[
        common_indices[common_indices >= 0]
    ]
    is_shared = doc_freqs > 1
    nodes = nodes[is_shared]
    doc_freqs = doc_freqs[is_shared].clip(max=2**32 - 1).astype(np.uint32)
    return pa.table(
        _pack_blocks(
            nodes, n_shards, nodes, shingles=shingles[is_shared], holders=doc_freqs
        )
    )


def _order(blocks: pa.Table, sizes: pa.Table, config: SimilarityConfig) -> pa.Table:
    nodes = _unpack_nodes(blocks)
    shingles = _unpack_column(blocks, "shingles", np.int64)
    doc_freqs = _unpack_column(blocks, "holders", np.uint32)
    size_by_node = dict(zip(sizes["node"].to_pylist(), sizes["n_shingles"].to_pylist()))
    node_order = np.argsort(nodes)
    rows = []
    for indices in Ragged(node_order, run_offsets(nodes[node_order])).rows():
        node = int(nodes[indices[0]])
        min_overlap = -(-size_by_node[node] * config.percent // 100)
        if (prefix_length := len(indices) - min_overlap + 1) > 0:
            orderings = _generate_orderings(
                shingles[indices], doc_freqs[indices], config.n_orders
            )
            prefixes = [ordering[:prefix_length].copy() for ordering in orderings]
            fields = node, size_by_node[node], len(indices), shingles[indices], prefixes
            rows.append(dict(zip(_ORDERED_SET_SCHEMA.names, fields)))
    return pa.Table.from_pylist(rows, _ORDERED_SET_SCHEMA)


def _generate_orderings(
    shingles: np.ndarray, doc_freqs: np.ndarray, n_orders: int
) -> Iterator[np.ndarray]:
    """Order by ascending frequency, then by increasingly coarse buckets with seeded tie-breaks."""
    yield shingles[np.lexsort((shingles, doc_freqs))]
    freq_exponents = np.frexp(doc_freqs)[1]
    for order_index in range(1, n_orders):
        yield shingles[
            np.lexsort(
                (mix64(shingles, order_index), freq_exponents // (4 * order_index))
            )
        ]


def _pack_blocks(
    shard_keys: np.ndarray, n_shards: int, nodes: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition by ``shard_keys`` and pack one row per shard, run-length encoding the node ids."""
    shards = (shard_keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    shards, nodes = shards[order], nodes[order]
    block_offsets = run_offsets(shards)
    node_offsets = run_offsets(shards, nodes)
    block_run_offsets = np.searchsorted(node_offsets, block_offsets)
    return pa.record_batch(
        {
            "shard": shards[block_offsets[:-1]].astype(np.int32),
            "nodes": Ragged(nodes[node_offsets[:-1]], block_run_offsets).to_binary(),
            "run_lengths": Ragged(
                np.diff(node_offsets).astype(np.int32), block_run_offsets
            ).to_binary(),
            **{
                name: Ragged(values[order], block_offsets).to_binary()
                for name, values in columns.items()
            },
        }
    )


def _unpack_column(blocks: pa.Table, column: str, dtype: type) -> np.ndarray:
    return Ragged.of_bytes(blocks[column].combine_chunks()).values.view(dtype)


def _unpack_nodes(blocks: pa.Table) -> np.ndarray:
    return np.repeat(
        _unpack_column(blocks, "nodes", np.int64),
        _unpack_column(blocks, "run_lengths", np.int32),
    )
