"""Split texts into overlapping segments so that identical byte windows can be grouped by anchor.

A window's anchor (its minimizer) is the fixed-length substring with the smallest hash, taking the
leftmost on a tie. It depends only on the window's bytes, so identical windows have the same anchor
at the same offset. A segment is a run of consecutive windows that share one occurrence of an
anchor. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from churnmart.llm.arrays import Ragged, run_start_mask

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 15


class Segments(NamedTuple):
    """Per-segment text index, byte range ``[start, end)`` in that text, anchor offset and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray


def split_into_segments(texts: Ragged, window: int, anchor_bytes: int) -> Segments:
    """Split each text into segments. Texts shorter than one window produce none."""
    n_windows = len(texts.values) - window + 1
    if n_windows <= 0:
        return Segments(*np.empty((5, 0), np.int64))
    chunk_runs = [
        _find_anchor_runs(texts.values, chunk_start, window, anchor_bytes)
        for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP)
    ]
    run_starts, anchor_start, anchor = map(np.concatenate, zip(*chunk_runs))
    is_new = run_start_mask(anchor_start)
    run_starts = run_starts[is_new]
    anchor_start = anchor_start[is_new]
    anchor = anchor[is_new]

    # The texts were scanned as one buffer, so drop windows that extend beyond the anchor's text.
    text_idx = np.searchsorted(texts.offsets, anchor_start, "right") - 1
    offset = texts.offsets[text_idx]
    start = np.maximum(run_starts, offset)
    end = np.minimum(
        np.append(run_starts[1:], n_windows) - 1 + window, texts.offsets[text_idx + 1]
    )
    fields = (
        text_idx,
        start - offset,
        end - offset,
        anchor_start - offset,
        anchor.view(np.int64),
    )
    return Segments(*(field[end - start >= window] for field in fields))


def _find_anchor_runs(
    data: np.ndarray, chunk_start: int, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, anchor position and anchor hash of each run in one chunk."""
    data = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1]
    powers, inverses, positions = _rolling_hash_tables(_WINDOWS_PER_STEP + window)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
    hashes *= inverses[: len(hashes)]

    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    sliding_min = hashes & ~position_mask | positions[: len(hashes)]
    span, n_candidates = 1, window - anchor_bytes + 1
    while span < n_candidates:
        shift = min(span, n_candidates - span)
        sliding_min = np.minimum(sliding_min[:-shift], sliding_min[shift:])
        span += shift
    run_starts = np.flatnonzero(run_start_mask(sliding_min))
    anchor_start = (sliding_min[run_starts] & position_mask).view(np.int64)
    return chunk_start + run_starts, chunk_start + anchor_start, hashes[anchor_start]


@lru_cache(maxsize=1)
def _rolling_hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lookup tables of ``BASE ** (n + 1)``, ``BASE ** -n`` and ``n``, modulo 2 ** 64."""
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    return powers, inverses, np.arange(size, dtype=np.uint64)
