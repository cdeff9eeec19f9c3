"""Text quality signals as Spark expressions. Each count is a bigint and is 0 for null text."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.llm.text import eval_once, null_to_empty, words

REPEAT_WINDOW_WORDS = 8


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class, given without its brackets."""
    return F.length(
        F.regexp_replace(null_to_empty(text), f"[^{character_class}]+", "")
    ).cast("long")


def word_chars(text: Column) -> Column:
    """Count the non-whitespace code points."""
    return F.length(null_to_empty(text)) - count_matching_chars(text, r"\s")


def symbol_count(text: Column) -> Column:
    """Count the symbols typical of leftover markup and navigation menus."""
    return count_matching_chars(text, r"#*$%\&|<>")


def adjacent_duplicate_word_count(text: Column) -> Column:
    """Count the words that are immediately followed by the same word."""
    return F.regexp_count(
        null_to_empty(text), F.lit(r"(?:^|\s)(\S++)(?=\s++\1(?!\S))")
    ).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return an array of the lines that contain a non-whitespace character."""
    return F.filter(F.split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S"))


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return eval_once(non_blank_lines(text), _duplicate_count).cast("long")


def repeated_word_count(text: Column, ngram_size: int = REPEAT_WINDOW_WORDS) -> Column:
    """Count the words covered by any n-gram of ``ngram_size`` words that occurs more than once.

    Most texts have no duplicate n-gram hashes, so the exact string comparison runs only on the rest.
    """

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(all_words: Column) -> Column:
        hashes = _sliding_windows(all_words, ngram_size, F.xxhash64)
        ngrams = _sliding_windows(all_words, ngram_size, partial(F.concat_ws, " "))
        exact_count = eval_once(_duplicate_positions(ngrams), count_covered_words)
        return F.when(eval_once(hashes, _duplicate_count) > 0, exact_count).otherwise(0)

    return eval_once(words(text), count_repeated_words).cast("long")


def _sliding_windows(
    items: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return one value per window of ``width`` items by combining two subwindows that cover it."""
    if width == 1:
        return items
    shift = width // 2

    def merge_subwindows(subwindows: Column) -> Column:
        n_windows = F.greatest(F.size(subwindows) - shift, F.lit(0))
        halves = F.slice(subwindows, 1, n_windows), F.slice(
            subwindows, 1 + shift, n_windows
        )
        return F.zip_with(*halves, lambda left, right: combine(left, right))

    return eval_once(_sliding_windows(items, width - shift, combine), merge_subwindows)


def _duplicate_count(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _duplicate_positions(items: Column) -> Column:
    """Return the ascending positions of all duplicated items. Sorting makes duplicates adjacent."""
    indexed_items = F.transform(
        items, lambda item, i: F.struct(item.alias("item"), i.alias("place"))
    )

    def find_positions(sorted_items: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_items, i - 1)
            next_entry = F.get(sorted_items, i + 1)
            return (prev_entry["item"] == entry["item"]) | (
                next_entry["item"] == entry["item"]
            )

        return F.sort_array(F.filter(sorted_items, is_duplicate)["place"])

    return eval_once(F.sort_array(indexed_items), find_positions)
