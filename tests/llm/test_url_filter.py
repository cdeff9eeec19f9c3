"""Tests for URL parsing and rules on handwritten cases, and for the classifier on unseen hosts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnmart.llm import url_features
from churnmart.llm.queries import URL_RULES
from churnmart.llm.url_filter import (
    UrlClassifier,
    UrlRule,
    filter_urls,
    label_by_host_words,
    train_url_classifier,
)
from churnmart.session import local_frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate benign URLs and three kinds of blocked URL, each differing in one component."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        domain = "".join(rng.choices(["news", "lib", "ra", "ry", "town", "wiki"], k=3))
        suffix = rng.choice(["test", "home"])
        query = rng.choice(["", "?page=2"])
        kind = rng.choice(["fine", "fine", "fine", "generated", "tracking", "suffix"])
        if kind == "generated":
            domain = f"{rng.getrandbits(48):012x}"
        elif kind == "tracking":
            query = "?" + "&".join(
                f"{letter}=x" for letter in "abcdefg"[: rng.randint(4, 7)]
            )
        elif kind == "suffix":
            suffix = "spam"
        path = "/".join(rng.choices(["en", "story", "about"], k=rng.randint(0, 3)))
        urls.append((f"https://{domain}.{suffix}/{path}{query}", kind != "fine"))
    return urls


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    rows = [
        *generate_labelled_urls(1, 1500),
        (None, True),
        ("http://unlabelled.test", None),
    ]
    labelled_df = local_frame(spark, rows, LABELLED_URL_SCHEMA)
    return train_url_classifier(labelled_df, labelled_df, max_training_rows=1000)


def test_classifies_unseen_urls(spark, classifier):
    training_urls = {url for url, _ in generate_labelled_urls(1, 1500)}
    held_out = [
        row for row in generate_labelled_urls(2, 800) if row[0] not in training_urls
    ]
    results = filter_urls(
        local_frame(spark, held_out, LABELLED_URL_SCHEMA), [], classifier
    ).collect()
    assert len(results) > 600
    assert sum(
        row.blocked == (row.verdict == "block") for row in results
    ) >= 0.98 * len(results)


def test_longest_matching_rule_takes_precedence(spark, classifier):
    long_path = "/fr/" + "é😀/" * 50_000
    cases = [
        ("https://A.com/x?y#z", "a.com", "/x", "com/", "allow"),
        ("http://com/", "com", "/", "com/", "allow"),
        (
            "http://m.Example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "?://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        *[("http://É.net/es/\n?u=http://a.com/", "É.net", "/es/\n", "net/es/", "block")]
        * 2,
        (f"http://a.net{long_path}", "a.net", long_path, "net/fr/", "block"),
        ("http://a.com?/x", "a.com", "", None, None),
        ("http://a.com:80/", "a.com:80", "/", None, None),
        ("http://internet/es/", "internet", "/es/", None, None),
        *((url, "", "", None, None) for url in (None, "", "a.com/x", "://")),
    ]
    pages_df = with_conflicting_columns(
        local_frame(spark, [case[:1] for case in cases], "url string")
    )
    results = filter_urls(pages_df, URL_RULES, classifier).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.rule and r.verdict) for r in results], cases
    )
    for row in results:
        assert row.rule or row.verdict == (
            "block" if row.block_score > 0.5 else "allow"
        )
    assert_conflicting_columns_preserved(results, "host", "rule")


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/x/")]
    pages_df = local_frame(spark, [("http://a.test/x/",)], "url string")
    result_df = filter_urls(pages_df, rules, UrlClassifier(None, {}, 0.0))
    assert collect_sorted_rows(result_df, "verdict") == [("block",)]


def test_extracts_lexical_features(spark):
    url = "https://a-1.b.test/x//22.html?p=1&q=#top"

    def entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    (row,) = (
        spark.range(1)
        .withColumns(url_features.extract_lexical_features(F.lit(url)))
        .collect()
    )
    assert row.asDict() == pytest.approx(
        {
            **{
                "id": 0,
                "length": 40,
                "host_length": 10,
                "host_labels": 3,
                "host_hyphens": 1,
            },
            **{"depth": 2, "digit_ratio": 4 / 40, "host_digit_ratio": 1 / 10},
            **{"entropy": entropy(url), "host_entropy": entropy("a-1.b.test")},
            **{"parameters": 2, "query_length": 6},
        }
    )


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = ["http://alphabet.test/bet", "http://top-BET24.test/", None]
    labelled_df = label_by_host_words(
        local_frame(spark, zip(urls), "url string"), ["bet"]
    )
    assert collect_sorted_rows(labelled_df) == [(urls[0], False), (urls[1], True)]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_single_class_labels_produce_constant_verdict(spark, labels, verdict):
    labelled_df = local_frame(
        spark, [("http://a.test/", label) for label in labels], LABELLED_URL_SCHEMA
    )
    pages_df = local_frame(spark, [("http://b.test/",)], "url string")
    result_df = filter_urls(
        pages_df, URL_RULES, train_url_classifier(labelled_df, pages_df)
    )
    assert collect_sorted_rows(result_df, "verdict") == [(verdict,)]


def test_empty_input_returns_no_rows(spark, classifier):
    assert (
        filter_urls(
            local_frame(spark, [], "url string"), URL_RULES, classifier
        ).collect()
        == []
    )
