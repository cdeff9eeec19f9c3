"""Byte-level BPE encoding of Arrow batches using the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from churnmart.llm.arrays import Ragged, run_start_mask, lengths_to_offsets
from churnmart.llm.word_cache import WordCache

_CALL_BYTES = 4096

# The final UTF-8 byte of every current or former Unicode whitespace character.
_MAY_END_WHITESPACE = np.zeros(256, bool)
_MAY_END_WHITESPACE[
    [*range(0x21), *range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
] = True


class ByteLevelEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer regex always splits where whitespace follows non-whitespace, and
    has no lookbehind. Texts can therefore be split into words at those boundaries, and only cache
    misses are sent to the tokenizer.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        _require_plain_byte_level(tokenizer)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        utf8 = Ragged.of_bytes(texts)
        is_word_start = _is_space_or_newline(utf8.values)
        space_positions = np.flatnonzero(is_word_start)
        is_word_start[space_positions] = _follows_non_space(
            utf8.values, space_positions
        )
        return self._cache.encode(utf8, is_word_start)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in batches by concatenating those the pre-tokenizer will split again."""
        data, offsets = Ragged.of_bytes(words)
        starts = offsets[:-1]
        can_concat = _is_space_or_newline(data[starts]) & _follows_non_space(
            data, starts
        )
        bounds = np.append(
            starts[~can_concat | run_start_mask(starts // _CALL_BYTES)], len(data)
        )
        ids: list[int] = []
        for text in Ragged(data, bounds).to_binary().cast(pa.string()).to_pylist():
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        values = np.array(ids, np.int32)
        return Ragged(
            values,
            np.searchsorted(lengths_to_offsets(self.token_bytes[values]), offsets),
        )


@lru_cache(maxsize=1)
def byte_level_encoder(definition: bytes) -> ByteLevelEncoder:
    """Return the per-process encoder for a tokenizer's JSON, so tasks share its word cache."""
    return ByteLevelEncoder(definition)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_non_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag the positions whose preceding character is guaranteed not to be whitespace."""
    last = data.take(positions - 1, mode="clip")
    lead = data.take(positions - 2, mode="clip")
    return ~_MAY_END_WHITESPACE[last] | ((lead >= 0xC3) & (lead <= 0xDF))


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    consumes_whitespace = any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.normalizer is not None
        or consumes_whitespace
        or not is_plain_byte_level
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE that keeps the text as it is"
        )
