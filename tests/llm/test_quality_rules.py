"""Test quality signals against a Python reference, plus rule ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from churnmart.llm import quality_rules as quality
from churnmart.llm.quality_rules import Rule, standard_rules
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def compute_expected_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *("".join(rng.choices(["a ", "b ", "a\n", "\n"], k=n * 9)) for n in range(30)),
        *("x " * n for n in (7, 8, 9, 19, 20)),
        *(
            f"{generate_text(1, 15)} {generate_text(2, n_filler)} {generate_text(1, 15)}"
            for n_filler in (69, 70)
        ),
        "#*$%&|<> [^]\\ && a\r\na\na\n \n \n",
        generate_text(3, 15_000) + "\n" + generate_text(3, 9000),
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    actual = quality.with_base_signals(
        make_documents_df(spark, rows).repartition(4)
    ).collect()
    assert_same_rows(
        actual, [(*row, *compute_expected_signals(row[1])) for row in rows]
    )


def test_low_quality_text_is_rejected_by_expected_rule(spark):
    words = split_words(generate_text(1, 100))
    text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words * 2),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "exclamations": "!! ".join(words),
        "few_letters": " ".join(map(str, range(100, 200))),
        "word_length": " ".join(word * 9 for word in words),
        "duplicate_lines": "".join(f"{word}\nshare\nlike\n" for word in words),
        "stutter": " ".join(f"{word} {word} {word}" for word in words),
        None: generate_text(1, 100),
    }
    docs_df = make_documents_df(spark, enumerate(text_by_rule.values()))
    actual = collect_sorted_rows(
        quality.apply_quality_rules(docs_df, standard_rules()),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert actual == [(n, name, name is None) for n, name in enumerate(text_by_rule)]


def test_rules_handle_edge_cases_without_python_udfs_or_shuffle(spark, tmp_path):
    with_conflicting_columns(
        make_documents_df(spark, edge_case_documents())
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    result_df = quality.apply_quality_rules(docs_df, standard_rules(), sample_rows=5)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result_df))
    rows = result_df.collect()
    expected = [
        (doc_id, len(split_words(text)) >= 20) for doc_id, text in edge_case_documents()
    ]
    assert_same_rows([(row.doc_id, row.kept) for row in rows], expected)
    assert_conflicting_columns_preserved(rows, "kept")


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"dear": 100.0, "cheap": 1.0, "echo": 2.0, "other": 5.0, "idle": 0.5}
    rejection_pattern_counts = {
        frozenset({"cheap", "echo", "dear"}): 50,
        frozenset({"other"}): 10,
        frozenset({"dear"}): 30,
        frozenset(): 900,
    }
    assert quality.order_rules(costs, rejection_pattern_counts) == [
        "cheap",
        "other",
        "dear",
        "idle",
        "echo",
    ]


def test_profiled_cascade_puts_cheap_rule_first(spark):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 20)) for n in range(300)])
    is_even = F.col("doc_id") % 2 == 0
    expensive_predicate = F.sha2(F.repeat("text", 20_000), 512) != ""
    rules = [
        Rule("idle", F.lit(None)),
        Rule("dear", expensive_predicate & is_even),
        Rule("cheap", is_even),
    ]
    assert quality.plan_cascade(docs_df, rules, sample_rows=60)[0].name == "cheap"


def test_rules_short_circuit_after_first_rejection(spark):
    raising_predicate = F.when(F.col("id") < 5, F.raise_error("evaluated")).otherwise(
        F.col("id") == 9
    )
    rejection_reason = quality.first_rejection(
        [Rule("low", F.col("id") < 5), Rule("trap", raising_predicate)]
    )
    assert collect_sorted_rows(spark.range(10).where(rejection_reason.isNull())) == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.filter_by_quality(
            make_documents_df(spark, []), standard_rules()
        ).collect()
        == []
    )
