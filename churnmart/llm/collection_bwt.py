"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Implements the algorithm of Bauer, Cox and Rosone (BCR), with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino. Each row is one suffix, in sorted order across all
strings. The BWT stores the symbol preceding the suffix, and the LCP array stores the length of its
common prefix with the previous row. Iteration ``n`` inserts each string's suffix of length ``n``,
adding one symbol per string. Both arrays are spilled to a file that each iteration scans twice,
block by block: once to locate the new rows and once to merge them into the next file. An iteration
therefore holds only one block and a few values per string in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from churnmart.llm.arrays import Ragged, lengths_to_offsets
from churnmart.llm.runtime import SharedFile

BLOCK_ROWS = 1 << 18

# Sentinel that precedes every string and sorts before all other symbols.
_START_SYMBOL = 0

Block = tuple[np.ndarray, np.ndarray]


class _Insertions(NamedTuple):
    """Rows to insert, in ascending order, with their LCPs against the previous and next rows."""

    rows: np.ndarray
    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _BlockSpillStore:
    """Stores ``(bwt, lcp)`` blocks in a spill file. Each write replaces the previous file."""

    def __init__(self, folder: str, dtype: np.dtype, block_rows: int):
        self._folder = folder
        self._dtype = dtype
        self._block_rows = block_rows
        self._file: SharedFile | None = None
        self._sizes: list[int] = []

    def blocks(self) -> Iterator[Block]:
        with self._file.open() as stream:
            for size in self._sizes:
                block = np.frombuffer(
                    stream.read(2 * size * self._dtype.itemsize), self._dtype
                )
                yield block[:size], block[size:]

    def write(self, blocks: Iterable[Block]) -> None:
        file = SharedFile(f"{self._folder}/{uuid.uuid4().hex}.bwt")
        sizes = []
        with file.create() as stream:
            for block in blocks:
                n_splits = -(-len(block[0]) // self._block_rows)
                for bwt, lcp in zip(
                    *(np.array_split(array, n_splits) for array in block)
                ):
                    stream.write(bwt)
                    stream.write(lcp)
                    sizes.append(len(lcp))
        self.discard()
        self._file, self._sizes = file, sizes

    def discard(self) -> None:
        if self._file:
            self._file.delete()


def build_bwt(
    strings: Ragged, max_lcp: int, folder: str, block_rows: int = BLOCK_ROWS
) -> Block:
    """Build the BWT and the LCP array, capped at ``max_lcp``, for strings of positive symbols.

    Requires at least one string, and no empty strings. The first rows are the empty suffixes, in
    input order. Temporary files are written to ``folder`` and deleted afterwards.
    """
    alphabet_size = int(strings.values.max()) + 1
    dtype = np.min_scalar_type(max(alphabet_size, max_lcp))
    text = strings.values.astype(dtype)
    starts = strings.offsets[:-1]
    positions = strings.offsets[1:] - 1
    n_strings = len(starts)
    rows = np.arange(n_strings)
    store = _BlockSpillStore(folder, dtype, block_rows)
    try:
        store.write([(text[positions], np.zeros(n_strings, dtype))])
        while len(rows):
            prepended = text[positions]
            counts, rank, lcp_prev, lcp_next = _locate_insertions(
                store.blocks(), rows, alphabet_size, max_lcp
            )
            order = np.argsort(prepended, kind="stable")
            rows = (
                n_strings
                - counts[_START_SYMBOL]
                + lengths_to_offsets(counts)[prepended]
                + rank
            )[order]
            starts, positions = starts[order], positions[order] - 1
            is_active = positions >= starts
            symbols = np.where(is_active, text[positions], _START_SYMBOL)
            insertions = _Insertions(rows, symbols, lcp_prev[order], lcp_next[order])
            store.write(_merge(store.blocks(), insertions, int(counts.sum())))
            rows, starts, positions = (
                rows[is_active],
                starts[is_active],
                positions[is_active],
            )
        return tuple(map(np.concatenate, zip(*store.blocks())))
    finally:
        store.discard()


def longest_repeat_lengths(
    strings: Ragged, bwt: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return, for each position, the maximum LCP between its suffix and any other suffix.

    Each suffix's row is recovered by following the LF mapping from the empty suffixes.
    """
    rows = np.arange(len(strings.offsets) - 1)
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    max_neighbor_lcp = np.maximum(lcp, np.append(lcp[1:], lcp[:1]))
    repeat_lengths = np.empty(len(strings.values), lcp.dtype)
    positions = strings.offsets[1:] - 1
    while len(rows):
        rows = lf_mapping[rows]
        repeat_lengths[positions] = max_neighbor_lcp[rows]
        is_active = bwt[rows] != _START_SYMBOL
        rows = rows[is_active]
        positions = positions[is_active] - 1
    return repeat_lengths


def _locate_insertions(
    blocks: Iterable[Block], rows: np.ndarray, alphabet_size: int, max_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find where to insert each suffix in sorted ``rows`` after prepending its BWT symbol.

    Returns the symbol counts and, for each suffix, its rank among rows with the same symbol and
    its new LCPs with the previous and next rows. Its new neighbors derive from the nearest
    same-symbol row on either side, and each LCP is one more than the range minimum up to that row.
    """
    rank, lcp_prev, lcp_next = np.zeros((3, len(rows)), np.int64)
    counts = np.zeros(alphabet_size, np.int64)
    running_min = np.full(
        alphabet_size, -1
    )  # Minimum LCP since each symbol's last occurrence.
    pending = np.full(
        alphabet_size, -1
    )  # Suffix at that occurrence, awaiting its next neighbor.
    block_start = 0
    for bwt, lcp in blocks:
        size = len(lcp)
        lcp = np.append(lcp, np.full(2, max_lcp, lcp.dtype))
        order = np.argsort(bwt, kind="stable")
        symbols = np.arange(alphabet_size + 1, dtype=bwt.dtype)
        bounds = np.searchsorted(bwt, symbols, sorter=order)
        present = np.flatnonzero(np.diff(bounds))
        first_row = order[bounds[present]]
        last_row = order[bounds[present + 1] - 1]

        min_to_first = running_min.copy()
        min_to_first[present] = np.minimum(
            min_to_first[present], _range_min(lcp, 0, first_row + 1)
        )
        resolved = present[pending[present] >= 0]
        lcp_next[pending[resolved]] = min_to_first[resolved] + 1
        pending[present] = -1

        low, high = np.searchsorted(rows, [block_start, block_start + size])
        is_query_row = np.zeros(size, bool)
        is_query_row[rows[low:high] - block_start] = True
        idx = np.flatnonzero(is_query_row.take(order))
        suffix = low + np.argsort(bwt[rows[low:high] - block_start], kind="stable")
        row = order[idx]
        symbol = bwt[row].astype(np.int64)
        rank[suffix] = counts[symbol] + idx - bounds[symbol]

        lcp_prev[suffix] = min_to_first[symbol] + 1
        in_block = idx > bounds[symbol]
        lcp_prev[suffix[in_block]] = (
            _range_min(lcp, order[idx[in_block] - 1] + 1, row[in_block] + 1) + 1
        )
        in_block = idx + 1 < bounds[symbol + 1]
        lcp_next[suffix[in_block]] = (
            _range_min(lcp, row[in_block] + 1, order[idx[in_block] + 1] + 1) + 1
        )
        pending[symbol[~in_block]] = suffix[~in_block]

        running_min = np.minimum(running_min, lcp.min())
        running_min[present] = _range_min(lcp, last_row + 1, size + 1)
        counts += np.diff(bounds)
        block_start += size
    return counts, rank, np.minimum(lcp_prev, max_lcp), np.minimum(lcp_next, max_lcp)


def _merge(
    blocks: Iterable[Block], insertions: _Insertions, n_existing: int
) -> Iterator[Block]:
    """Insert the new rows and update the LCP of the existing row after each inserted run."""
    insert_positions = insertions.rows - np.arange(len(insertions.rows))
    is_run_end = np.diff(insert_positions, append=n_existing) > 0
    start = 0
    for bwt, lcp in blocks:
        end = start + len(lcp)
        in_block = slice(
            *np.searchsorted(insert_positions, [start, end + (end == n_existing)])
        )
        idx = insert_positions[in_block] - start
        is_last = is_run_end[in_block]
        lcp = lcp.copy()
        lcp[idx[is_last]] = insertions.below[in_block][is_last]
        yield np.insert(bwt, idx, insertions.symbols[in_block]), np.insert(
            lcp, idx, insertions.above[in_block]
        )
        start = end


def _range_min(
    values: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each non-empty range. Reversing them avoids reducing over the gaps."""
    bounds = np.column_stack(np.broadcast_arrays(starts, ends))[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1].astype(np.int64)
