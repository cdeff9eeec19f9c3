"""URL-based filtering of pages for the corpus.

Explicit rules take precedence. If none matches, gradient-boosted trees classify the URL from its
lexical features and suffix statistics, which also catches hosts that are not on any blocklist.
Feature extraction, training and scoring all run in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm import url_features
from churnmart.llm.runtime import left_join_results, with_struct_fields
from churnmart.operators.columns import temp_column_name
from churnmart.operators.sizing import SizedFrame, checkpoint_and_measure
from churnmart.session import cached, materialize

MAX_TRAINING_ROWS = 200_000

# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
_TRAINING_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and the suffix statistics it was trained with.

    If the training data is empty or has a single class, ``trees`` is None and every URL is scored
    as ``block_rate``: the fraction of labels that are blocked, or 0 if there are no labels.
    """

    trees: GBTClassificationModel | None
    suffix_statistics: Mapping[str, SizedFrame]
    block_rate: float

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, the predicted probability that ``url`` should be blocked."""
        if self.trees is None:
            return pages.withColumn("block_score", F.lit(self.block_rate))
        features_col = self.trees.getFeaturesCol()
        probability_col = self.trees.getProbabilityCol()
        scored = self.trees.transform(
            _with_features(pages, self.suffix_statistics, features_col)
        )
        score = vector_to_array(F.col(probability_col))[1]
        return scored.withColumn("block_score", score).drop(
            features_col, probability_col
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule determines the verdict, and block rules win ties. If no rule matches,
    ``rule`` is null and URLs scoring above ``threshold`` are blocked. A URL that is null or lacks
    ``://`` has an empty host and path and falls back to the classifier. Each row is evaluated
    independently, regardless of URL length or duplicates.
    """
    url = F.col("url")
    scored = classifier.score(pages).withColumns(
        {"host": url_features.host(url), "path": url_features.path(url)}
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_decision(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return with_struct_fields(
        scored, F.coalesce(*rule_decisions, build_decision(None, model_verdict))
    )


def label_by_host_words(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` if the host has a blocked word."""
    host_words = F.split(url_features.host(F.col("url")), "[^a-z]+")
    blocked = F.arrays_overlap(
        host_words, F.lit(list(blocked_words)).cast("array<string>")
    )
    return pages.filter("url IS NOT NULL").select("url", blocked.alias("blocked"))


def train_url_classifier(
    labelled: DataFrame,
    corpus: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlClassifier:
    """Train a classifier on ``url`` and ``blocked``, dropping null labels and duplicates.

    Suffix statistics use all labels and every ``url`` in ``corpus``. Only the trees are fitted on
    a seeded sample of at most ``max_training_rows`` labelled URLs.
    """
    label = F.col("blocked").cast("boolean").cast("double").alias("label")
    examples = materialize(
        labelled.select("url", label).dropna(subset="label").distinct(), "url-labels"
    )
    n_examples, block_rate = examples.agg(F.count("*"), F.avg("label")).first()
    if block_rate in (None, 0, 1):
        return UrlClassifier(None, {}, block_rate or 0.0)
    statistics = _compute_suffix_statistics(examples, corpus, block_rate)

    sample_key = F.xxhash64("url", "label", F.lit(seed))
    n_partitions = -(-min(n_examples, max_training_rows) // _TRAINING_ROWS_PER_TASK)
    sample = materialize(
        examples.orderBy(sample_key).limit(max_training_rows), "url-sample"
    )
    features_col = temp_column_name("features")
    train_df = _with_features(
        sample.repartition(n_partitions), statistics, features_col
    )
    estimator = GBTClassifier(
        featuresCol=features_col,
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=seed,
    )
    with cached(train_df.sortWithinPartitions(sample_key)) as train_df:
        model = estimator.fit(train_df)
    model.setProbabilityCol(temp_column_name("probability"))
    model.setRawPredictionCol("").setPredictionCol("")
    return UrlClassifier(model, statistics, block_rate)


def _compute_suffix_statistics(
    examples: DataFrame, corpus: DataFrame, block_rate: float
) -> dict[str, SizedFrame]:
    """Compute each suffix's log frequency and smoothed excess block rate, by suffix type."""
    urls = examples.unionByName(corpus.select("url"), allowMissingColumns=True)
    log_frequency = F.log1p(F.count_if(F.col("label").isNull()))
    excess_blocked = F.count_if(F.col("label") == 1) - F.count("label") * block_rate
    values = F.array(log_frequency, excess_blocked / (F.count("label") + _PRIOR_URLS))
    return {
        suffix_type: checkpoint_and_measure(urls.groupBy(suffix).agg(values))
        for suffix_type, suffix in url_features.extract_suffixes(F.col("url")).items()
    }


def _with_features(
    pages: DataFrame, statistics: Mapping[str, SizedFrame], output_col: str
) -> DataFrame:
    """Add the feature vector as ``output_col``. Statistics for unseen suffixes default to 0."""
    url = F.col("url")
    stats_cols = {
        suffix_type: temp_column_name(suffix_type) for suffix_type in statistics
    }
    for suffix_type, suffix in url_features.extract_suffixes(url).items():
        lookup = statistics[suffix_type].derive(
            lambda df: df.toDF("suffix", stats_cols[suffix_type])
        )
        pages = left_join_results(pages, {"suffix": suffix}, lookup, spread_by="url")
    lexical_features = F.array(*url_features.extract_lexical_features(url).values())
    suffix_features = (
        F.coalesce(column, F.lit([0.0, 0.0])) for column in stats_cols.values()
    )
    vector = array_to_vector(F.concat(lexical_features, *suffix_features))
    return pages.withColumn(output_col, vector).drop(*stats_cols.values())
