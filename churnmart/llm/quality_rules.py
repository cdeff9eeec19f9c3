"""Document quality filtering with a rule cascade that short-circuits on the first rejection.

Rule order affects cost but not which rows pass, so cheap, selective rules should run before
expensive ones that reject few rows. :func:`plan_cascade` measures cost and selectivity on a sample.
All rules are native Spark expressions, and applying them takes a single scan with no shuffle.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm import quality_signals as signals
from churnmart.llm.text import null_to_empty, word_count
from churnmart.session import materialize

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 1000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_MIN_COST_SECONDS = 0.001


@dataclass(frozen=True, eq=False)
class Rule:
    """A named rejection condition. A row passes if the condition is false or null."""

    name: str
    condition: Column

    @property
    def rejects(self) -> Column:
        return F.coalesce(self.condition, F.lit(False))


class BaseSignals(NamedTuple):
    """Quality signals that are shared by several rules and reported in audits."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def on_demand(cls) -> BaseSignals:
        """Return the signals as expressions on ``text``, evaluated only when a rule needs them."""
        text = F.col("text")
        return cls(
            word_count(text),
            signals.word_chars(text),
            signals.symbol_count(text),
            signals.duplicate_line_count(text),
            signals.repeated_word_count(text),
        )

    @classmethod
    def from_columns(cls) -> BaseSignals:
        """Return references to the columns added by :func:`with_base_signals`."""
        return cls(*map(F.col, cls._fields))


def base_rules(base_signals: BaseSignals) -> list[Rule]:
    """Return the rules for minimum word count and maximum n-gram repetition."""
    return [
        Rule("too_short", base_signals.n_words < MIN_WORDS),
        Rule(
            "repetitive",
            100 * base_signals.n_repeat_words
            > MAX_REPEATED_PERCENT * base_signals.n_words,
        ),
    ]


def standard_rules(base_signals: BaseSignals | None = None) -> list[Rule]:
    """Return the base rules plus further heuristics, suitable for any space-delimited language."""
    base_signals = base_signals or BaseSignals.on_demand()
    text = null_to_empty("text")

    def char_ratio(character_class: str) -> Column:
        return F.try_divide(
            signals.count_matching_chars(text, character_class), F.length(text)
        )

    n_lines = F.size(signals.non_blank_lines(text))
    return [
        *base_rules(base_signals),
        Rule("symbols", F.try_divide(base_signals.n_symbols, F.length(text)) > 0.04),
        Rule("capitals", char_ratio(r"\p{Lu}") > 0.3),
        Rule("exclamations", char_ratio("!") > 0.08),
        Rule("few_letters", char_ratio(r"\p{L}\p{M}") < 0.4),
        Rule(
            "word_length",
            ~F.try_divide(base_signals.word_chars, base_signals.n_words).between(2, 20),
        ),
        Rule("duplicate_lines", F.try_divide(base_signals.n_dup_lines, n_lines) > 0.6),
        Rule(
            "stutter",
            F.try_divide(
                signals.adjacent_duplicate_word_count(text), base_signals.n_words
            )
            > 0.5,
        ),
    ]


def with_base_signals(docs: DataFrame) -> DataFrame:
    """Add the :class:`BaseSignals` columns and ``base_failed``, true if a base rule rejects the row."""
    too_short, repetitive = base_rules(BaseSignals.from_columns())
    docs_with_signals = docs.withColumns(BaseSignals.on_demand()._asdict())
    return docs_with_signals.withColumn(
        "base_failed", too_short.rejects | repetitive.rejects
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the planned cascade to reject the row.

    ``kept`` depends only on the row's content, not its id, so duplicate rows get the same result.
    If several rules match, ``rejected_by`` depends on measured timings and may vary between runs.
    Null text is treated as empty, which the standard rules reject as too short.
    """
    flagged_docs = docs.withColumn(
        "rejected_by", first_rejection(plan_cascade(docs, rules, sample_rows))
    )
    return flagged_docs.withColumn("kept", F.col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that :func:`apply_quality_rules` marks as kept, with the schema unchanged."""
    return docs.filter(first_rejection(plan_cascade(docs, rules, sample_rows)).isNull())


def first_rejection(cascade: Sequence[Rule]) -> Column:
    """Return the name of the first rule to reject the row, or null. Later rules are not evaluated."""
    names = (F.when(rule.rejects, rule.name) for rule in cascade)
    return F.coalesce(*names, F.lit(None).cast("string"))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules by selectivity and cost, measured on at most ``sample_rows`` rows."""
    rules_by_name = {rule.name: rule for rule in rules}
    if len(rules_by_name) < len(rules):
        raise ValueError("the rules must have different names")
    if len(rules) < 2:
        return list(rules)
    sample = _sample(docs, sample_rows)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.rejects, rule.name) for rule in rules))
    )
    rejection_counts = sample.groupBy(failed_rules).count().collect()
    baseline_condition = F.col("text").isNull()
    baseline_seconds = _time_condition(sample, baseline_condition)
    costs = {
        rule.name: max(
            _time_condition(sample, baseline_condition | rule.rejects)
            - baseline_seconds,
            _MIN_COST_SECONDS,
        )
        for rule in rules
    }
    order = order_rules(
        costs, {frozenset(names): count for names, count in rejection_counts}
    )
    logger.info(
        "cascade, with seconds on the sample: %s", {name: costs[name] for name in order}
    )
    return [rules_by_name[name] for name in order]


def order_rules(
    costs: Mapping[str, float], rejection_counts: Mapping[frozenset[str], int]
) -> list[str]:
    """Greedily order the rules by rejections per unit cost among the rows not yet rejected.

    ``rejection_counts`` holds row counts keyed by the set of rules that reject those rows, so a rule
    made redundant by an earlier one is ordered last. Ties go to the cheaper rule.
    """
    order: list[str] = []
    while remaining_rules := [name for name in costs if name not in order]:
        remaining_counts = {
            names: count
            for names, count in rejection_counts.items()
            if names.isdisjoint(order)
        }
        gain = {
            name: sum(
                count for names, count in remaining_counts.items() if name in names
            )
            / costs[name]
            for name in remaining_rules
        }
        order.append(min(remaining_rules, key=lambda name: (-gain[name], costs[name])))
    return order


def _sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a sample using a hash filter, which Spark pushes down below derived columns."""
    fraction = max_rows / max(docs.count(), 1)
    sampled = docs.filter(F.xxhash64("doc_id", "text") / 2.0**64 + 0.5 < fraction)
    return materialize(sampled.limit(max_rows), "quality-sample")


def _time_condition(sample: DataFrame, condition: Column) -> float:
    start = time.perf_counter()
    sample.select(condition).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start
