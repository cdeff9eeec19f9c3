"""Per-section token counts, computed by tokenizing each document once.

Encoding titles, turns or paragraphs separately gives incorrect counts, because tokenization differs
at their boundaries. Instead, each document is encoded once, each token is mapped to its character
span, and the token spans are joined to the section spans. Both are sorted and belong to the same
row, so the interval join runs as a merge within the task and tokens are never shuffled.
"""

from __future__ import annotations

from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.arrays import (
    Ragged,
    run_start_mask,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    text_slices,
)
from churnmart.llm.byte_bpe import ByteLevelEncoder, byte_level_encoder
from churnmart.llm.runtime import with_struct_fields
from churnmart.llm.text import null_to_empty, sanitize_text
from churnmart.llm.word_cache import broadcast_vocabulary

BoundaryRule = Literal["first", "last", "largest_overlap"]

_COUNTS_SCHEMA = """struct<n_tokens: long, n_unassigned: long, sections: array<struct<
    name: string, start: long, end: long, n_tokens: long, n_crossing: long>>>"""


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: BoundaryRule = "largest_overlap",
) -> DataFrame:
    """Add total (``n_tokens``), per-section (``sections``) and ``n_unassigned`` token counts.

    ``sections`` is an array of ``(name, length)`` describing consecutive spans of the text, in code
    points. Each section is returned with ``start``, ``end``, ``n_tokens`` and ``n_crossing``, the
    number of its tokens that also overlap another section. ``rule`` assigns such a token to the
    first section it overlaps, the last, or the one with the largest overlap (ties go to the first).
    Tokens after the last section are unassigned, so the counts always sum to ``n_tokens``.

    Null text is treated as empty and has no tokens. A null array has no sections, a null or
    negative length is treated as 0, and sections are truncated at the end of the text. Duplicate
    rows are counted separately. Memory usage scales only with the longest text.
    """
    if rule not in get_args(BoundaryRule):
        raise ValueError(f"unknown boundary rule {rule!r}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(texts: pa.Array, section_specs: pa.Array) -> pa.Array:
        encoder = byte_level_encoder(vocabulary.value)
        return pa.concat_arrays(
            [
                _count_section_tokens(encoder, texts[rows], section_specs[rows], rule)
                for rows in text_slices(texts)
            ]
        )

    section_specs = sections.cast("array<struct<name: string, length: long>>")
    return with_struct_fields(
        docs, count_tokens_udf(sanitize_text("text"), section_specs)
    )


def line_sections(text: Column) -> Column:
    """Build one section per line, including its newline: ``lead`` first, then ``body``."""
    lines = F.split(null_to_empty(text), "\n")
    return F.transform(
        lines,
        lambda line, index: F.struct(
            F.when(index == 0, "lead").otherwise("body").alias("name"),
            (F.length(line) + 1).alias("length"),
        ),
    )


def field_sections(*fields: str) -> Column:
    """Build one section per column, for text formed by concatenating those columns."""
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.length(name).alias("length"))
            for name in fields
        )
    )


def _count_section_tokens(
    encoder: ByteLevelEncoder,
    texts: pa.Array,
    section_specs: pa.Array,
    rule: BoundaryRule,
) -> pa.Array:
    """Count tokens per section, using character offsets from the start of the first text."""
    utf8 = Ragged.of_bytes(texts)
    ids = encoder.encode(texts)
    char_offsets = lengths_to_offsets((utf8.values & 0xC0) != 0x80)
    text_bounds = char_offsets[utf8.offsets]
    token_bounds = lengths_to_offsets(encoder.token_bytes[ids.values])
    token_start = char_offsets[token_bounds[:-1] + 1] - 1
    token_end = char_offsets[token_bounds[1:]]

    section_offsets = list_offsets(section_specs)
    section_specs = section_specs.flatten()
    text_idx = row_indices(section_offsets)
    text_start = text_bounds[text_idx]
    text_end = text_bounds[text_idx + 1]
    lengths = (
        pc.struct_field(section_specs, "length")
        .fill_null(0)
        .to_numpy()
        .clip(0, text_end - text_start)
    )
    bounds = lengths_to_offsets(lengths)
    start = np.minimum(
        text_start + bounds[:-1] - bounds[section_offsets[text_idx]], text_end
    )
    end = np.minimum(start + lengths, text_end)

    non_empty = np.flatnonzero(start < end)
    non_crossing, crossing = _assign_tokens_to_sections(
        token_start, token_end, start[non_empty], end[non_empty], rule
    )
    n_crossing = np.bincount(non_empty[crossing], minlength=len(section_specs))
    n_tokens = (
        np.bincount(non_empty[non_crossing], minlength=len(section_specs)) + n_crossing
    )
    sections = pa.StructArray.from_arrays(
        [
            pc.struct_field(section_specs, "name"),
            start - text_start,
            end - text_start,
            n_tokens,
            n_crossing,
        ],
        ["name", "start", "end", "n_tokens", "n_crossing"],
    )
    n_unassigned = ids.lengths - np.diff(lengths_to_offsets(n_tokens)[section_offsets])
    return pa.StructArray.from_arrays(
        [
            ids.lengths,
            n_unassigned,
            pa.ListArray.from_arrays(section_offsets, sections),
        ],
        ["n_tokens", "n_unassigned", "sections"],
    )


def _assign_tokens_to_sections(
    token_start: np.ndarray,
    token_end: np.ndarray,
    section_start: np.ndarray,
    section_end: np.ndarray,
    rule: BoundaryRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the section indices of single-section tokens and of boundary-crossing tokens."""
    first_section = np.searchsorted(section_end, token_start, "right")
    n_overlaps = np.searchsorted(section_start, token_end, "left") - first_section
    crossing = np.flatnonzero(n_overlaps > 1)
    token_idx = np.repeat(crossing, n_overlaps[crossing])
    section_idx = concat_ranges(first_section[crossing], n_overlaps[crossing])
    overlap = np.minimum(token_end[token_idx], section_end[section_idx])
    overlap -= np.maximum(token_start[token_idx], section_start[section_idx])
    sort_key = {
        "first": section_idx,
        "last": -section_idx,
        "largest_overlap": -overlap,
    }[rule]
    order = np.lexsort((sort_key, token_idx))
    return first_section[n_overlaps == 1], section_idx[order][run_start_mask(token_idx)]
