"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: when all sets are sorted in one global order, two similar sets must
share a shingle within a short prefix. This holds for any ordering, so several are applied. The
first generates candidate pairs, the others prune them, and only then are full sets compared.

To avoid all-pairs comparisons among thousands of near-duplicates, candidates are generated in two
passes. The first pairs each set only with a representative of each prefix shingle, which connects
nearly everything. The second generates the remaining pairs that still span different clusters.
Skipped pairs are therefore already connected, and the clusters exactly match those of a full join.

Shingles and full sets are treated as equal if their 64-bit hashes match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.llm.components import connected_components, assign_component_ids
from churnmart.llm.runtime import row_key
from churnmart.llm.shingle_orders import (
    SHINGLES_PER_SHARD,
    SimilarityConfig,
    order_shingle_sets,
)
from churnmart.operators.columns import temp_column_name
from churnmart.operators.joins import salted_join
from churnmart.session import materialize

_POSTINGS_PER_SALT = 256


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_shard: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Cluster documents, returning only ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the minimum id in a connected component of similar sets; the similarity
    threshold is inclusive. A text shorter than the shingle size counts as one shingle. A text that
    is null or has no words has no shingles and is never linked. Duplicate rows are preserved, and
    rows with the same id but different texts are treated as separate documents. ``component_id``
    is null only if every id in the component is null.
    """
    clusters = _build_clusters(docs, similarity, shingles_per_shard)
    return clusters.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the minimum id in each :func:`cluster_near_duplicates` cluster.

    Ties are broken by column hashes. Texts with no words are all kept, except for duplicate rows.
    """
    key_columns = {temp_column_name(name): column for name, column in row_key().items()}
    clusters = _build_clusters(docs, similarity, SHINGLES_PER_SHARD)
    min_key = F.min(F.struct(*row_key())).alias("first")
    cluster_keys = (
        clusters.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(min_key)
        .select("first.*")
    )
    keys_to_keep = cluster_keys.union(
        clusters.filter("root IS NULL").select(*row_key())
    ).toDF(*key_columns)

    rank_column = temp_column_name("rank")
    row_hash = F.xxhash64(F.struct(docs["*"]).cast("string"))
    return (
        docs.withColumns(key_columns)
        .join(keys_to_keep, list(key_columns), "left_semi")
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*key_columns).orderBy(row_hash)),
        )
        .filter(F.col(rank_column) == 1)
        .drop(rank_column, *key_columns)
    )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, shingles_per_shard: int
) -> DataFrame:
    members, nodes = order_shingle_sets(docs, similarity, shingles_per_shard)
    postings = _build_prefix_postings(nodes)
    edges = _verified(
        _pair_with_representatives(postings, similarity), nodes, similarity
    )
    roots = connected_components(edges)
    cross_edges = _verified(
        _pair_across_clusters(postings, roots, similarity), nodes, similarity
    )
    if not cross_edges.isEmpty():
        roots = connected_components(edges.union(cross_edges))
    return assign_component_ids(members, roots, "doc_id")


def _build_prefix_postings(nodes: DataFrame) -> DataFrame:
    """Explode each node's first prefix. ``rest`` counts the set's shingles from that position on."""
    shingles = F.posexplode(F.col("prefixes")[0]).alias("position", "shingle")
    exploded = nodes.select("node", "n_shingles", "n_shared", shingles)
    n_remaining = (F.col("n_shared") - F.col("position")).alias("rest")
    return exploded.select("shingle", "node", "n_shingles", n_remaining)


def _min_overlap(
    size: Column, other_size: Column, similarity: SimilarityConfig
) -> Column:
    """Return the minimum overlap required for sets of these sizes, in exact integer arithmetic."""
    denominator = 100 + similarity.percent
    numerator = similarity.percent * (size + other_size) + denominator - 1
    return F.call_function("div", numerator, F.lit(denominator))


def _passes_positional_filter(other: Column, similarity: SimilarityConfig) -> Column:
    """Check that two postings can overlap enough, assuming this is their first common shingle."""
    min_overlap = _min_overlap(F.col("n_shingles"), other["n_shingles"], similarity)
    return F.least("rest", other["rest"]) >= min_overlap


def _distinct_pairs(rows: DataFrame, other: Column) -> DataFrame:
    endpoints = F.col("node"), other["node"]
    pairs = rows.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return materialize(pairs.filter("a != b").distinct(), "candidates")


def _pair_with_representatives(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node in a posting list with the one that has the lowest share of rarer shingles."""
    remaining_ratio = (F.col("rest") / F.col("n_shingles")).alias("typicality")
    representatives = postings.groupBy("shingle").agg(
        F.max(F.struct(remaining_ratio, "node", "n_shingles", "rest")).alias("leader"),
        F.count("*").alias("holders"),
    )
    pairs = salted_join(
        postings, representatives.filter("holders > 1"), ["shingle"], "node", "inner"
    )
    return _distinct_pairs(
        pairs.filter(_passes_positional_filter(F.col("leader"), similarity)),
        F.col("leader"),
    )


def _pair_across_clusters(
    postings: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each shingle, pair nodes outside its largest cluster with its nodes in other clusters."""
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_stats = with_roots.groupBy("shingle", "root").agg(
        F.count("*").alias("holders"), F.min("n_shingles").alias("smallest")
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("holders", "root"))["root"].alias("largest_class"),
        F.min("smallest").alias("smallest"),
        F.ceil(F.sum("holders") / _POSTINGS_PER_SALT).alias("salts"),
    )
    shingle_stats = shingle_stats.filter("classes > 1").drop("classes")
    candidates = salted_join(
        with_roots, shingle_stats, ["shingle"], "node", "inner", keys_from=postings
    )
    may_match = F.col("rest") >= _min_overlap(
        F.col("n_shingles"), F.col("smallest"), similarity
    )
    candidates = materialize(candidates.filter(may_match), "postings")

    minority_postings = candidates.filter("root != largest_class").select(
        "shingle",
        F.struct("node", "n_shingles", "rest", "root").alias("other"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
    )
    salted_postings = candidates.withColumn("salt", F.pmod("node", "salts"))
    pairs = salted_postings.join(minority_postings, ["shingle", "salt"]).filter(
        "root != other.root"
    )
    return _distinct_pairs(
        pairs.filter(_passes_positional_filter(F.col("other"), similarity)),
        F.col("other"),
    )


def _verified(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that pass the prefix filter under every ordering and meet the Jaccard threshold."""
    if pairs.isEmpty():
        return pairs
    a, b = F.col("of_a"), F.col("of_b")
    min_overlap = _min_overlap(a["n_shingles"], b["n_shingles"], similarity)

    def get_prefix(node: Column, order: int) -> Column:
        length = F.greatest(node["n_shared"] - min_overlap + 1, F.lit(0))
        return F.slice(node["prefixes"][order], 1, length.cast("int"))

    candidates = _join_pair_columns(pairs, nodes, "n_shingles", "n_shared", "prefixes")
    for order in range(1, similarity.n_orders):
        candidates = candidates.filter(
            F.arrays_overlap(get_prefix(a, order), get_prefix(b, order))
        )
    candidates = materialize(candidates.select("a", "b"), "candidates")
    is_similar = F.size(F.array_intersect(a["shared"], b["shared"])) >= min_overlap
    edges = _join_pair_columns(candidates, nodes, "n_shingles", "shared").filter(
        is_similar
    )
    return materialize(edges.select("a", "b"), "links")


def _join_pair_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join the given node columns onto each pair as the structs ``of_a`` and ``of_b``."""
    joined = pairs
    for join_key, salt_column in ("ab", "ba"):
        lookup = nodes.select(
            F.col("node").alias(join_key), F.struct(*columns).alias(f"of_{join_key}")
        )
        joined = salted_join(
            joined, lookup, [join_key], salt_column, "inner", keys_from=pairs
        )
    return joined
