"""Turning the 19 features into numbers, by statistics of the training rows alone."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.operators.columns import literal_array, melt
from churnmart.operators.labels import label_counts
from churnmart.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from churnmart.session import run_concurrently

CODE_COLUMNS = {name: f"{name}_code" for name in FEATURES}

MAX_CATEGORIES = 1_000_000

# A list of categories up to this long is searched from its start, which stays in generated code.
_MAX_SEARCHED_VALUES = 64

# Values that are not listed are hashed into slots, and a slot is graded by how far its log odds lie
# from the overall ones. Imagined rows of each label keep a single row from moving its grade.
_HASH_SLOTS = 16_384
_MAX_GRADE = 8
_LOG_ODDS_PER_GRADE = 0.4
_PSEUDO_COUNT = 10


@dataclass(frozen=True)
class Encoding:
    """What the training rows looked like: label counts, numeric scales and category lists.

    A feature that has more values than are listed also has ``slot_codes`` for the others.
    """

    rows: int
    churned: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]
    slot_codes: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, training: DataFrame, commonest: int | None = None) -> Encoding:
        """Learn from labelled rows.

        With ``commonest``, only that many values of a feature get a code of their own. The others
        share a few codes by their churn rate, so any number of values fits a model of fixed size.

        Raises:
            ValueError: there are more than ``MAX_CATEGORIES`` values, too many to hold in a model.
        """
        numbers = [finite(name) for name in NUMERIC_FEATURES]
        moments = training.agg(
            *label_counts("rows"),
            F.array(*(F.coalesce(F.avg(x), F.lit(0.0)) for x in numbers)),
            F.array(*map(_safe_stddev_pop, numbers)),
        )
        listed = _category_values(training, commonest).limit(MAX_CATEGORIES + 1)
        (rows, churned, means, deviations), values = run_concurrently(
            training.sparkSession, [moments.first, listed.collect]
        )
        if len(values) > MAX_CATEGORIES:
            raise ValueError(
                f"the categorical features have more than {MAX_CATEGORIES} values"
            )
        categories = {name: [] for name in CATEGORICAL_FEATURES}
        for feature, value in sorted(values):
            categories[feature].append(value)
        scales = (
            dict(zip(NUMERIC_FEATURES, numbers)) for numbers in (means, deviations)
        )
        encoding = cls(rows, churned, *scales, categories)
        full = [name for name, values in categories.items() if len(values) == commonest]
        return replace(encoding, slot_codes=encoding._grade_slots(training, full))

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.churned < self.rows

    @property
    def churn_rate(self) -> float:
        return self.churned / self.rows

    def n_codes(self, feature: str) -> int:
        """How many codes a categorical feature has, 0 included."""
        return (
            max([len(self.categories[feature]), *self.slot_codes.get(feature, ())]) + 1
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add every feature as a number, under its name in ``CODES``.

        A numeric one is standardised, and 0 if unknown or constant. A categorical one is its place
        in the category list counted from 1, else the code of its slot, and 0 if null or unknown.
        """
        codes = {name: self._standardised(name) for name in NUMERIC_FEATURES}
        for name, values in self.categories.items():
            if len(values) <= _MAX_SEARCHED_VALUES:
                listed = literal_array(values, "string")
                place = F.zeroifnull(
                    F.array_position(listed, F.col(name).cast("string"))
                )
            else:
                # The indexer hashes. It counts from 0, and puts what is not listed after the last.
                indexer = StringIndexerModel.from_labels(
                    list(values), name, CODE_COLUMNS[name], "keep"
                )
                rows = indexer.transform(rows)
                place = (F.col(CODE_COLUMNS[name]) + 1) % (len(values) + 1)
            if name in self.slot_codes:
                by_slot = literal_array(self.slot_codes[name], "int")[_hash_slot(name)]
                place = F.when((place == 0) & F.isnotnull(name), by_slot).otherwise(
                    place
                )
            codes[name] = place.cast("int")
        return rows.withColumns(
            {CODE_COLUMNS[name]: code for name, code in codes.items()}
        )

    def _grade_slots(
        self, training: DataFrame, features: Sequence[str]
    ) -> dict[str, list[int]]:
        """The code of every slot, for those of the features that have unlisted values."""
        if not features:
            return {}
        slots = {
            name: F.when(
                ~F.col(name).cast("string").isin(*self.categories[name]),
                _hash_slot(name),
            )
            for name in features
        }
        unlisted = melt(training, ["churn"], slots, "feature", "slot").dropna()
        counts = (
            unlisted.groupBy("feature", "slot").agg(*label_counts("rows")).collect()
        )
        codes = {name: [0] * _HASH_SLOTS for name in {row.feature for row in counts}}
        for name, slot, rows, churned in counts:
            expected = rows * self.churn_rate
            lean = _smoothed_log_ratio(churned, expected) - _smoothed_log_ratio(
                rows - churned, rows - expected
            )
            grade = max(-_MAX_GRADE, min(round(lean / _LOG_ODDS_PER_GRADE), _MAX_GRADE))
            codes[name][slot] = len(self.categories[name]) + 1 + _MAX_GRADE + grade
        return codes

    def _standardised(self, feature: str) -> Column:
        centred = finite(feature) - self.means[feature]
        return F.zeroifnull(F.try_divide(centred, F.lit(self.deviations[feature])))


def _hash_slot(feature: str) -> Column:
    return F.pmod(F.hash(F.col(feature).cast("string")), F.lit(_HASH_SLOTS))


def _smoothed_log_ratio(found: float, expected: float) -> float:
    return math.log((found + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))


def _safe_stddev_pop(number: Column) -> Column:
    """Aggregate: the population standard deviation; exactly 0 unless the values differ."""
    return F.when(F.min(number) < F.max(number), F.stddev_pop(number)).otherwise(0.0)


def _category_values(training: DataFrame, commonest: int | None) -> DataFrame:
    values = {name: F.col(name).cast("string") for name in CATEGORICAL_FEATURES}
    known = melt(training, [], values, "feature", "value").dropna()
    counts = known.groupBy("feature", "value").count()
    if commonest is not None:
        by_frequency = Window.partitionBy("feature").orderBy(F.desc("count"), "value")
        counts = counts.withColumn("rank", F.row_number().over(by_frequency))
        counts = counts.filter(F.col("rank") <= commonest)
    return counts.select("feature", "value")
