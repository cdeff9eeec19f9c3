"""4-bit scalar quantization of vectors, for pruning candidate pairs without false negatives.

Each code stores its quantization error as ``slack``: its angle to the original vector. By the
triangle inequality, the angle between two vectors is at least the angle between their codes minus
both errors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from churnmart.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, row_indices

CODE_TYPE = "struct<levels: binary, slack: float>"

_MAX_LEVEL = 7

# Safety margin added to every slack value, in radians. It far exceeds floating-point error.
_ROUNDING_MARGIN = 1e-4


def quantize(vectors: pa.Array) -> pa.Array:
    """Quantize each vector. Dimensions may differ, but all vectors must be finite and non-zero."""
    ragged = Ragged.of_lists(vectors)
    starts = ragged.offsets[:-1]
    values = ragged.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), starts)[row_indices(ragged.offsets)]
    levels = np.rint(values * _MAX_LEVEL)

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.add.reduceat(a * b, starts)

    slack = _angle(
        dot(values, levels) / np.sqrt(dot(values, values) * dot(levels, levels))
    )
    offsets = lengths_to_offsets((ragged.lengths + 1) // 2)
    nibbles = np.full(2 * offsets[-1], _MAX_LEVEL, np.uint8)
    nibbles[concat_ranges(2 * offsets[:-1], ragged.lengths)] = levels + _MAX_LEVEL
    packed = Ragged(nibbles[0::2] << 4 | nibbles[1::2], offsets).to_binary()
    return pa.StructArray.from_arrays(
        [packed, (slack + _ROUNDING_MARGIN).astype(np.float32)], ["levels", "slack"]
    )


def may_reach_min_cosine(
    codes: pa.StructArray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of the index pairs whose cosine similarity could reach ``min_cosine``.

    All codes must come from vectors of the same dimension.
    """
    packed = Ragged.of_bytes(codes.field("levels")).values.reshape(len(codes), -1)
    directions = np.hstack([packed >> 4, packed & 0xF]) - float(_MAX_LEVEL)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    angles = _angle((directions @ directions.T)[left_idx, right_idx])
    slack = codes.field("slack").to_numpy()
    return angles - slack[left_idx] - slack[right_idx] <= _angle(min_cosine)


def _angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))
