"""Tests for substring deduplication against brute-force suffix sorting and window counting."""

from __future__ import annotations

import random
from collections import Counter
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnmart.llm.anchors import split_into_segments
from churnmart.llm.arrays import Ragged
from churnmart.llm.collection_bwt import build_bwt, longest_repeat_lengths
from churnmart.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STRINGS = st.lists(st.sampled_from([1, 2, 300]), min_size=1, max_size=9)


def without_repeats(rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[n : n + window] for t in texts for n in range(len(t) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = np.ones(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = False
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.item)
            if not keep
        ]
        result.append(
            (
                doc_id,
                [(r[0], r[-1] + 1) for r in removed_runs],
                bytes(compress(text, keep_mask)),
            )
        )
    return result


def to_result_tuples(rows) -> list[tuple]:
    return [
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes)) for r in rows
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(STRINGS, min_size=1, max_size=6),
    st.integers(1, 9),
    st.sampled_from([1, 4, 1000]),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, max_lcp, block_rows):
    work_dir = tmp_path_factory.mktemp("transform")
    ragged = Ragged.of_lists(pa.array(strings))
    bwt, lcp = build_bwt(ragged, max_lcp, str(work_dir), block_rows)

    rows = sorted(
        (s[n:], i, [0, *s][n]) for i, s in enumerate(strings) for n in range(len(s) + 1)
    )
    assert bwt.tolist() == [prev_symbol for *_, prev_symbol in rows]
    expected_lcp = [
        min(len(commonprefix([a[0], b[0]])), max_lcp) for a, b in pairwise(rows)
    ]
    assert lcp.tolist() == [0, *expected_lcp]

    suffixes = [
        string[start:][:max_lcp] for string in strings for start in range(len(string))
    ]
    assert longest_repeat_lengths(ragged, bwt, lcp).tolist() == [
        max(
            (len(commonprefix([a, b])) for j, b in enumerate(suffixes) if j != i),
            default=0,
        )
        for i, a in enumerate(suffixes)
    ]
    assert not list(work_dir.iterdir())


def test_each_window_is_in_one_segment_and_identical_windows_share_anchor():
    texts = [
        generate_text(1, 9000).encode(),
        b"short",
        b"",
        generate_text(1, 9000).encode()[777:],
        b"ab" * 90,
    ]
    anchors, window_positions = {}, []
    segments = split_into_segments(
        Ragged.of_bytes(pa.array(texts)), window=40, anchor_bytes=21
    )
    for text_idx, start, end, anchor_pos, anchor in zip(*segments):
        for n in range(start, end - 39):
            window_positions.append((text_idx, n))
            assert anchors.setdefault(
                texts[text_idx][n : n + 40], (anchor_pos - n, anchor)
            ) == (anchor_pos - n, anchor)
    assert window_positions == [
        (i, n) for i, text in enumerate(texts) for n in range(len(text) - 39)
    ]


@pytest.mark.parametrize("segments_per_shard", [4096, 6])
def test_removes_400_byte_duplicates_at_any_offset(spark, segments_per_shard):
    ascii_text = generate_text(1, 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    too_short = ascii_text[500:899]
    passage = generate_text(2, 110)
    rows = [
        *edge_case_documents(),
        (1, f"<{at_threshold}> <{too_short}>"),
        (2, f"[{too_short}] [{at_threshold}]"),
        (3, f"{generate_text(3, 90)} twice in one text {generate_text(3, 90)}"),
        (4, f"é{generate_text(4, 90)}é"),
        (5, f"©{generate_text(4, 90)}è"),
        (6, ascii_text[1000:1200]),
        (7, ascii_text[1200:1400]),
        (8, ascii_text[1000:1400]),
        *(
            (20 + n, f"{generate_text(20 + n, n)}{passage}{generate_text(60 + n, 30)}")
            for n in range(25)
        ),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped = remove_repeated_substrings(
        docs_df, segments_per_shard=segments_per_shard
    ).collect()
    assert_same_rows(to_result_tuples(deduped), without_repeats(rows, 400))
    spans = {row.doc_id: row.removed_spans for row in deduped}
    assert (spans[1], spans[8]) == ([(1, 401)], [])
    assert_conflicting_columns_preserved(deduped, "kept_bytes")


@pytest.mark.parametrize(("window", "letters"), [(1, "abcdefgh"), (16, "ab")])
def test_finds_all_duplicates_in_random_text(spark, window, letters):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices(letters, k=rng.randrange(900)))) for n in range(40)]
    rows.append((40, "XYZ"))
    deduped = remove_repeated_substrings(
        make_documents_df(spark, rows), window, segments_per_shard=40
    ).collect()
    assert_same_rows(to_result_tuples(deduped), without_repeats(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 200))]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert to_result_tuples(
        remove_repeated_substrings(make_documents_df(spark, rows)).collect()
    ) == without_repeats(rows, 400)
