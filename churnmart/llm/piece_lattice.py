"""SentencePiece segmentation as a Viterbi (max-plus semiring) best-path search over a lattice.

The lattice has an edge for every occurrence of a vocabulary piece, weighted by the piece's score.
BPE does not maximize the total score. However, a piece sequence is the BPE encoding if and only if
every adjacent pair, encoded in isolation, yields the same two pieces. Transitions therefore have
weight 0 for such pairs and negative infinity otherwise, so the only path with a finite weight
matches the output of the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from churnmart.llm.arrays import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from churnmart.llm.word_cache import WordCache

SPACE = "▁"
NO_PIECE = -1

_CODE_BITS = 21
_SEPARATOR = 2**_CODE_BITS - 1
_PAIR_SLOT_BITS = 22
_MAX_CACHED_WORDS = 250_000
_CODE_POINTS_PER_PASS = 128 * 1024


class Edge(NamedTuple):
    """An occurrence of a piece. As a boundary state, it covers the character before the boundary."""

    start: int
    end: int
    piece: int


class Chunk(NamedTuple):
    """``text[start:end]`` of a normalized document, with context for pieces that cross its bounds."""

    text: str
    start: int
    end: int


class _TextBatch(NamedTuple):
    """The texts for one forward pass: their delimited code points and the piece preceding each."""

    codes: np.ndarray
    offsets: np.ndarray
    before: np.ndarray | int

    @classmethod
    def of(
        cls, joined_text: str, lengths: np.ndarray, prev_pieces: np.ndarray | int
    ) -> _TextBatch:
        codes = np.insert(_code_points(joined_text), np.cumsum(lengths), _SEPARATOR)
        return cls(codes, lengths_to_offsets(lengths + 1), prev_pieces)

    @classmethod
    def in_groups(
        cls, texts: Sequence[str], entries: Sequence[Edge]
    ) -> Iterator[_TextBatch]:
        lengths = np.array([len(text) for text in texts], np.int64)
        prev_pieces = np.array([entry.piece for entry in entries])
        for batch_slice in bounded_slices(lengths, _CODE_POINTS_PER_PASS):
            yield cls.of(
                "".join(texts[batch_slice]),
                lengths[batch_slice],
                prev_pieces[batch_slice],
            )


class _ForwardPass(NamedTuple):
    """The Viterbi state per position: the best score since the previous cut point and its last edge.

    A cut point is a position that no edge spans, so every path passes through it.
    """

    score: np.ndarray
    piece: np.ndarray
    back: np.ndarray
    is_cut: np.ndarray


class PieceLattice:
    """An encoder and decoder for a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        self._pieces = [self._model.id_to_piece(piece) for piece in ids]
        self._scores = np.array([self._model.get_score(piece) for piece in ids])
        self._unknown = self._model.unk_id()
        self._byte_ids = np.array(
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self._unknown in self._byte_ids:
            raise ValueError("the SentencePiece model must have byte fallback")
        usable_ids = [piece for piece in ids if self._stand_alone([[piece]])[0]]
        self.longest = max(len(self._pieces[piece]) for piece in usable_ids)
        self._steps, self._piece_at = _build_trie(
            {self._pieces[piece]: piece for piece in usable_ids}
        )
        self._joins_words = any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._pieces
        )
        self._surfaces = pa.array(map(self._surface, ids), pa.large_binary())
        self._pair_verdicts = np.zeros(
            2**_PAIR_SLOT_BITS, np.min_scalar_type(2 * len(ids) ** 2)
        )
        self._cache = WordCache(self._encode_words, _MAX_CACHED_WORDS)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization, which uses ``SPACE`` for spaces and as a prefix."""
        return self._model.normalize(text)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode full texts to token ids. Paths are cached per word, as no piece spans a word start."""
        normalized = pa.array(map(self.normalize, texts.to_pylist()), pa.large_string())
        utf8 = Ragged.of_bytes(normalized)
        is_word_start = np.zeros(len(utf8.values), bool)
        if not self._joins_words:
            first, second, third = SPACE.encode()
            positions = np.flatnonzero(utf8.values == first)
            positions = positions[
                (utf8.values[positions + 1] == second)
                & (utf8.values[positions + 2] == third)
            ]
            is_word_start[positions[np.diff(positions, prepend=-1) != 3]] = True
        return self._cache.encode(utf8, is_word_start)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode lists of token ids to UTF-8 bytes."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._pieces))
        surfaces = Ragged.of_bytes(
            self._surfaces.take(np.where(in_vocab, ids.values, self._unknown))
        )
        texts = Ragged(surfaces.values, surfaces.offsets[ids.offsets]).to_binary()
        if not self.normalize("a").startswith(SPACE):
            return texts
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)

    def transfer_matrices(self, chunks: Sequence[Chunk]) -> list[np.ndarray]:
        """Return each chunk's best path weights from every entry (exclusive) to every exit (inclusive).

        A long run of one character has many states, but its identical chunks are computed only once.
        """
        states = {chunk: self._boundary_states(chunk) for chunk in set(chunks)}
        chunk_entries = [
            (chunk, entry)
            for chunk, (entries, _) in states.items()
            for entry in entries
        ]
        texts = [chunk.text[entry.end : chunk.end] for chunk, entry in chunk_entries]
        forward_passes = self._sweep_each(texts, [entry for _, entry in chunk_entries])
        rows = {chunk: [] for chunk in states}
        for (chunk, entry), forward in zip(chunk_entries, forward_passes):
            starts, _, pieces = np.array(states[chunk][1]).T
            rows[chunk].append(self._exit_weights(forward, starts - entry.end, pieces))
        return [np.array(rows[chunk]) for chunk in chunks]

    def backtrace(
        self, selections: Sequence[tuple[Chunk, int, int]]
    ) -> list[np.ndarray]:
        """Return the token ids for each (chunk, entry state index, exit state index) tuple."""
        texts, selected_entries = [], []
        for chunk, entry_index, exit_index in selections:
            entries, exits = self._boundary_states(chunk)
            texts.append(chunk.text[entries[entry_index].end : exits[exit_index].end])
            selected_entries.append(entries[entry_index])
        batches = _TextBatch.in_groups(texts, selected_entries)
        return [ids for batch in batches for ids in self._best_paths(batch).rows()]

    def _boundary_states(self, chunk: Chunk) -> tuple[list[Edge], list[Edge]]:
        return self._states(chunk.text, chunk.start), self._states(
            chunk.text, chunk.end
        )

    def _states(self, text: str, boundary: int) -> list[Edge]:
        """Return the edges that end at or cross ``boundary``."""
        if boundary in (0, len(text)):
            return [Edge(boundary, boundary, NO_PIECE)]
        offset = max(boundary - self.longest, 0)
        starts, ends, pieces = self._edges(
            _code_points(text[offset : boundary + self.longest])
        )
        edges = map(
            Edge, (starts + offset).tolist(), (ends + offset).tolist(), pieces.tolist()
        )
        return sorted(edge for edge in edges if edge.start < boundary <= edge.end)

    def _exit_weights(
        self, forward: _ForwardPass, starts: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        weights = np.cumsum(np.where(forward.is_cut, forward.score, 0))[starts]
        weights += np.where(forward.is_cut[starts], 0, forward.score[starts])
        weights += np.where(pieces == NO_PIECE, 0, self._scores[pieces])
        return np.where(
            self._may_follow(forward.piece[starts], pieces), weights, -np.inf
        )

    def _sweep_each(
        self, texts: Sequence[str], entries: Sequence[Edge]
    ) -> Iterator[_ForwardPass]:
        for batch in _TextBatch.in_groups(texts, entries):
            forward, text_starts = self._sweep(batch), batch.offsets[:-1]
            forward.score[text_starts], forward.piece[text_starts] = 0, batch.before
            for start, end in pairwise(batch.offsets):
                yield _ForwardPass(*(array[start:end] for array in forward))

    def _encode_words(self, words: pa.Array) -> Ragged:
        lengths = pc.utf8_length(words.cast(pa.string())).to_numpy()
        joined_text = Ragged.of_bytes(words).values.tobytes().decode()
        return self._best_paths(_TextBatch.of(joined_text, lengths, NO_PIECE))

    def _best_paths(self, batch: _TextBatch) -> Ragged:
        """Return each text's token ids, backtracking all segments between cut points at once."""
        forward, (codes, offsets, _) = self._sweep(batch), batch
        path_pieces = np.full(len(codes), NO_PIECE, np.int32)
        positions = np.flatnonzero(forward.is_cut)[1:]
        while len(positions):
            start = forward.back[positions]
            path_pieces[start] = forward.piece[positions]
            positions = start[~forward.is_cut[start]]
        starts = np.flatnonzero((path_pieces != NO_PIECE) & (codes != _SEPARATOR))
        ids = self._with_byte_fallback(path_pieces[starts], codes[starts])
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, offsets)])

    def _sweep(self, batch: _TextBatch) -> _ForwardPass:
        """Run the forward pass. Step ``n`` scores paths ending ``n`` characters after a cut point."""
        starts, ends, pieces = self._edges(batch.codes)
        positions = np.arange(len(batch.codes) + 1)
        max_ends = np.zeros(len(positions), np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_cut = np.maximum.accumulate(max_ends) <= positions
        depth = ends - np.maximum.accumulate(np.where(is_cut, positions, 0))[starts]
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))
        order = np.argsort(depth, kind="stable")

        score = np.full(len(positions), -np.inf)
        last_pieces = np.full(len(positions), NO_PIECE, np.int32)
        backpointers = np.zeros(len(positions), np.int64)
        entry_pieces = last_pieces.copy()
        entry_pieces[batch.offsets[:-1]] = batch.before
        for edge_indices in Ragged(order, run_offsets(depth[order])).rows():
            start = starts[edge_indices]
            piece = pieces[edge_indices]
            prev_piece = np.where(
                is_cut[start], entry_pieces[start], last_pieces[start]
            )
            allowed = np.flatnonzero(self._may_follow(prev_piece, piece))
            start = start[allowed]
            end = ends[edge_indices[allowed]]
            piece = piece[allowed]
            weight = np.where(is_cut[start], 0, score[start]) + self._scores[piece]
            np.maximum.at(score, end, weight)
            is_best = weight == score[end]
            last_pieces[end[is_best]], backpointers[end[is_best]] = (
                piece[is_best],
                start[is_best],
            )
        return _ForwardPass(score, last_pieces, backpointers, is_cut)

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and ids of all piece matches.

        Out-of-vocabulary characters get the unknown id.
        """
        starts = np.arange(len(codes))
        nodes = self._steps.get_indexer(codes) + 1
        char_pieces = self._piece_at[nodes]
        matches = [
            (
                starts,
                starts + 1,
                np.where(char_pieces == NO_PIECE, self._unknown, char_pieces),
            )
        ]
        padded = np.append(codes, _SEPARATOR)
        for length in range(2, self.longest + 1):
            if not len(active := np.flatnonzero(nodes)):
                break
            starts = starts[active]
            transitions = nodes[active] << _CODE_BITS | padded[starts + length - 1]
            nodes = self._steps.get_indexer(transitions) + 1
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces != NO_PIECE)
            matches.append(
                (starts[terminal], starts[terminal] + length, pieces[terminal])
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece pair is a valid transition, using a fixed-size result cache."""
        allowed = (left == NO_PIECE) | (left == self._unknown)
        allowed |= (right == NO_PIECE) | (right == self._unknown)
        lookup_indices = np.flatnonzero(~allowed)
        pair_keys = (
            left[lookup_indices].astype(np.int64) * len(self._pieces)
            + right[lookup_indices]
            + 1
        )
        slots = (
            pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ) >> 64 - _PAIR_SLOT_BITS
        slots = slots.view(np.int64)
        cache_entries = self._pair_verdicts[slots].astype(np.int64)
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            piece_pairs = np.column_stack(
                np.divmod(new_keys - 1, len(self._pieces))
            ).tolist()
            cache_entries[misses] = (new_keys << 1 | self._stand_alone(piece_pairs))[
                inverse
            ]
            self._pair_verdicts[slots[misses]] = cache_entries[misses]
        allowed[lookup_indices] = cache_entries & 1
        return allowed

    def _stand_alone(self, sequences: list[list[int]]) -> list[bool]:
        """Return whether each piece sequence round-trips, i.e. its text encodes to the same ids.

        A Unicode noncharacter prefix stops the model's leading space from merging with the pieces.
        """
        texts = [
            "\U0010ffff" + "".join([self._pieces[piece] for piece in ids])
            for ids in sequences
        ]
        encoded = map(self._model.encode, texts)
        return [
            encoded_ids[-len(ids) :] == ids
            for encoded_ids, ids in zip(encoded, sequences)
        ]

    def _with_byte_fallback(
        self, pieces: np.ndarray, first_codes: np.ndarray
    ) -> Ragged:
        """Return each piece's token ids, expanding unknown characters to their UTF-8 byte tokens."""
        unknown = np.flatnonzero(pieces == self._unknown)
        codes = first_codes[unknown]
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] += np.searchsorted([0x80, 0x800, 0x10000], codes, "right")
        ids = Ragged(np.repeat(pieces, counts), lengths_to_offsets(counts))
        utf8 = np.frombuffer(
            codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids.values[concat_ranges(ids.offsets[unknown], counts[unknown])] = (
            self._byte_ids[utf8]
        )
        return ids

    def _surface(self, piece: int) -> bytes:
        if self._model.is_byte(piece):
            return bytes([int(self._pieces[piece][1:-1], 16)])
        if self._model.is_control(piece) or self._model.is_unknown(piece):
            return self._model.decode([piece]).encode()
        return self._pieces[piece].replace(SPACE, " ").encode()


@lru_cache(maxsize=1)
def piece_lattice(model: bytes) -> PieceLattice:
    """Return the lattice for a serialized model, cached per process so tasks share its word cache."""
    return PieceLattice(model)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _build_trie(vocab: dict[str, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's ``(node, character)`` transitions and the piece id at each node.

    The n-th transition, counting from 1, leads to node n.
    """
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in vocab:
        node = 0
        for character in piece:
            node = transitions.setdefault(
                node << _CODE_BITS | ord(character), len(transitions) + 1
            )
        terminal_nodes.append(node)
    node_pieces = np.full(len(transitions) + 1, NO_PIECE, np.int32)
    node_pieces[terminal_nodes] = list(vocab.values())
    return pd.Index(list(transitions)), node_pieces
