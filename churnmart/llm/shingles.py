"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from churnmart.llm.arrays import (
    Ragged,
    run_start_mask,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields a single shingle, and a text with no words yields none.
    """
    words = _word_hashes(texts)
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_words - 1), 0)
    n_windows = len(padded) - shingle_words + 1
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(shingle_words):
        window_hashes *= _HASH_BASE
        window_hashes += padded[shift : shift + n_windows]
    starts = words.offsets[:-1] + (shingle_words - 1) * np.arange(len(counts))
    shingles = Ragged(
        mix64(window_hashes[concat_ranges(starts, counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )
    for row in shingles.rows():
        row.sort()
    is_new = run_start_mask(shingles.values)
    is_new[shingles.offsets[:-1][counts > 0]] = True
    return Ragged(shingles.values[is_new], lengths_to_offsets(is_new)[shingles.offsets])


def set_digests(sets: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each shingle set."""
    return np.fromiter(map(xxh3_64_intdigest, sets.rows()), np.uint64).view(np.int64)


def _word_hashes(texts: pa.Array) -> Ragged:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Ragged(
        hashes[codes[is_word]], lengths_to_offsets(is_word)[list_offsets(tokens)]
    )
