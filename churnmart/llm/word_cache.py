"""A word-level cache that avoids re-tokenizing repeated words.

Subword tokenizers never merge characters across certain boundaries, such as the end of a word. Text
split at those boundaries can be encoded piece by piece with the same result, and most pieces recur.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from churnmart.llm.arrays import Ragged, lengths_to_offsets, text_slices
from churnmart.llm.runtime import prepare_workers

MAX_CACHED_WORDS = 1_000_000

_NEW_BYTES_PER_CALL = 128 * 1024


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file to the executors. Its size is independent of the corpus."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class WordCache:
    """An LRU cache mapping words to token ids, backed by flat arrays."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Ragged],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))
        self._age = np.empty(0, np.int32)

    def encode(self, texts: Ragged, word_start_mask: np.ndarray) -> Ragged:
        """Return the token ids of each UTF-8 text, given a mask of the bytes that start a word."""
        is_boundary = np.append(word_start_mask, True)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, word_offsets).to_binary().dictionary_encode()
        slots = self._slots(words.dictionary)
        ids = self._ids.take(slots).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, inserting any misses. ``words`` must be distinct."""
        if len(self._words) > self._capacity:
            self._forget_older_half()
        match_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(match_idx >= 0)
        slots = np.full(len(words), -1)
        slots[match_idx[hits]] = hits
        self._age += 1
        self._age[hits] = 0
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self._words) + np.arange(len(misses))
            self._add(words.take(misses))
        return slots

    def _add(self, words: pa.Array) -> None:
        new_ids = [
            self._encode_words(words[rows])
            for rows in text_slices(words, _NEW_BYTES_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._age = np.concatenate([self._age, np.zeros(len(words), np.int32)])
        self._ids = Ragged(
            np.concatenate(
                [chunk.values for chunk in (self._ids, *new_ids)], dtype=np.int32
            ),
            lengths_to_offsets(
                np.concatenate([chunk.lengths for chunk in (self._ids, *new_ids)])
            ),
        )

    def _forget_older_half(self) -> None:
        recent_slots = np.argsort(self._age, kind="stable")[: self._capacity // 2]
        self._words, self._ids = self._words.take(recent_slots), self._ids.take(
            recent_slots
        )
        self._age = self._age[recent_slots]
