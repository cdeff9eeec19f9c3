"""Lexical URL features as Spark column expressions. Null URLs are treated as empty."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.llm.quality_signals import count_matching_chars
from churnmart.llm.text import eval_once, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def path(url: Column) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def extract_suffixes(url: Column) -> dict[str, Column]:
    """Extract the keys for suffix statistics: the top-level domain and the file extension."""
    return {
        "host_suffix": F.substring_index(host(url), ".", -1),
        "path_suffix": F.lower(F.regexp_extract(path(url), r"\.(\w{1,8})$", 1)),
    }


def extract_lexical_features(url: Column) -> dict[str, Column]:
    """Extract numeric features from the URL string. The values are never null."""
    url, hostname = null_to_empty(url), host(url)
    query = F.regexp_extract(url, _URL_PARTS_PATTERN, 3)
    return {
        "length": F.length(url),
        "host_length": F.length(hostname),
        "host_labels": F.regexp_count(hostname, F.lit("[^.]+")),
        "host_hyphens": count_matching_chars(hostname, r"\-"),
        "depth": F.regexp_count(path(url), F.lit("[^/]+")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(hostname),
        "entropy": entropy(url),
        "host_entropy": entropy(hostname),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "query_length": F.length(query),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for empty text."""

    def entropy_from_sorted_chars(characters: Column) -> Column:
        size = F.size(characters)

        def is_run_end(i: Column) -> Column:
            return ~F.get(characters, i).eqNullSafe(characters[i - 1])

        def entropy_term(count: Column) -> Column:
            return count / size * F.log2(size / count)

        def entropy_from_runs(run_ends: Column) -> Column:
            counts = F.transform(
                run_ends, lambda end, i: end - F.zeroifnull(F.get(run_ends, i - 1))
            )
            return F.aggregate(
                counts, F.lit(0.0), lambda acc, count: acc + entropy_term(count)
            )

        run_ends = F.filter(F.sequence(F.lit(1), size), is_run_end)
        return F.when(size > 0, eval_once(run_ends, entropy_from_runs)).otherwise(0.0)

    return eval_once(F.sort_array(F.split(text, "")), entropy_from_sorted_chars)


def _digit_ratio(text: Column) -> Column:
    return count_matching_chars(text, "0-9") / F.greatest(F.length(text), F.lit(1))
