"""Weighted mixing of data sources, with a cap on the number of epochs per source.

:func:`allocate_budget` converts weights to target sizes within the cap, :func:`sample_copy_counts`
assigns each document a copy count, and :func:`explode_copies` emits one row per copy. Sampling needs
only an epoch count and a hash cutoff per source, so the documents themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.llm.runtime import left_join_results
from churnmart.operators.columns import temp_column_name
from churnmart.operators.ranking import number_rows, running_total_by_slice
from churnmart.operators.sizing import checkpoint_and_measure
from churnmart.session import materialize


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum ``size`` by ``source`` as ``source_size``. Null sources form their own group."""
    return docs.groupBy("source").agg(F.sum(_non_negative_size()).alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to sources in code point order, nulls last."""
    row_number_col = temp_column_name("place")
    numbered = number_rows(
        checkpoint_and_measure(sources),
        [],
        [F.asc_nulls_last("source")],
        row_number_col,
    )
    weight = F.lit(list(map(float, weights)))[
        (F.col(row_number_col) - 1) % len(weights)
    ]
    return numbered.withColumn("weight", weight).drop(row_number_col)


def allocate_budget(
    sources: DataFrame, max_epochs: int, budget: float | None = None
) -> DataFrame:
    """Add a ``target`` size per source by allocating the budget in proportion to ``weight``.

    The budget defaults to the total ``source_size``. Allocation uses water-filling: each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed by weight until no source
    exceeds its cap. If every source is capped, the remaining budget is unused. A null or non-positive
    weight gives a target of 0. Only aggregates reach the driver, so any number of sources is supported.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    sources = materialize(sources, "sources")
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = max(scale, (budget - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def sample_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's number of ``copies``, along with its ``source_size`` and ``target``.

    ``docs`` must have ``doc_id``, ``source`` and ``size``. Each document gets one copy per full epoch
    in its source's target. For the partial epoch, documents are ordered by a seeded hash and selected
    up to the cutoff closest to the remainder, so a source misses its target by at most half a
    document. The result is independent of partitioning and row order.

    Null or negative sizes count as 0. A source with no size or no target gets no copies. Rows with
    the same id, source and size are sampled as one combined document and get the same copy count.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    join_keys = {"key": F.struct("source")}
    plan = targets.withColumns({**join_keys, "epochs": epochs, "remainder": remainder})

    sample_hash = F.xxhash64(F.lit(seed), "doc_id", _non_negative_size())
    sizes_by_hash = docs.groupBy(
        join_keys["key"].alias("key"), sample_hash.alias("draw")
    )
    sizes_by_hash = materialize(
        sizes_by_hash.agg(F.sum(_non_negative_size()).alias("size")), "draws"
    )
    epochs_col = temp_column_name("epochs")
    cutoff_col = temp_column_name("cut")
    plan = plan.join(
        _find_sampling_cutoffs(sizes_by_hash, plan.select("key", "remainder")),
        "key",
        "left",
    ).select(
        "key",
        "source_size",
        "target",
        F.col("epochs").alias(epochs_col),
        F.col("cut").alias(cutoff_col),
    )
    copies = F.coalesce(epochs_col, F.lit(0)) + F.when(
        sample_hash <= F.col(cutoff_col), 1
    ).otherwise(0)
    docs_with_plan = left_join_results(docs, join_keys, checkpoint_and_measure(plan))
    return docs_with_plan.withColumn("copies", copies).drop(epochs_col, cutoff_col)


def explode_copies(docs: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by a 1-based ``epoch`` column."""
    epochs = F.sequence(F.lit(1), F.col("copies"))
    return docs.filter("copies > 0").withColumn("epoch", F.explode(epochs))


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _find_sampling_cutoffs(
    sizes_by_hash: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Return each source's largest hash for which more than half the size fits in the remainder.

    Hashes are uniform, so bucketing on their high bits spreads even the largest source across tasks.
    """
    n_partitions = int(
        sizes_by_hash.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_id = F.shiftright("draw", 64 - n_partitions.bit_length())
    totals = running_total_by_slice(
        sizes_by_hash, ["key"], slice_id, ["draw"], F.col("size"), "through"
    )
    totals = left_join_results(
        totals, {"key": F.col("key")}, checkpoint_and_measure(remainders), "draw"
    )
    selected = totals.filter(F.col("through") - F.col("size") / 2 < F.col("remainder"))
    return selected.groupBy("key").agg(F.max("draw").alias("cut"))
