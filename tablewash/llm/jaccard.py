"""Exact Jaccard similarity join on word n-grams using vertical partitioning.

The method follows Rong et al., "Fast and scalable distributed set similarity joins for big data
analytics" (2017). The global n-gram ordering is split into fragments; a pair's overlap is counted per
fragment, and the partial counts are summed. Candidate pairs are pruned with no false negatives:

* documents with identical n-gram sets are collapsed to one representative;
* the fragments count every n-gram, and n-grams unique to one document cannot contribute to an overlap;
* similar documents must share one of their rarest n-grams, with enough n-grams remaining after it in
  both documents (prefix and positional filtering).

Clustering needs no edge between documents that are already connected. Each document is therefore first
compared with a single leader, which connects most of a large cluster with one pair per member, and then
all remaining candidate pairs across components are verified. The n-grams and the leader of a large
cluster are hot keys, so every join on them is salted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.shingles import (
    SimilaritySettings,
    find_frequent_ngrams,
    shingle_set_digests,
    shared_ngrams,
)
from tablewash.llm.tasks import select_keyed_rows, select_keyed_texts
from tablewash.operators.components import connected_components
from tablewash.operators.lookup import (
    two_sided_salted_join,
    salted_join,
    split_by_candidate_keys,
)
from tablewash.parallel import run_concurrently
from tablewash.session import default_settings
from tablewash.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Leader matching is repeated while the remaining candidate pairs per posting exceed this threshold.
CANDIDATE_PAIRS_PER_POSTING = 8

_POSTING_GROUP_KEY = ("ngram", "cohort")
# Partitioning by fragment is the only large shuffle. Its files can be deleted once the result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _assign_representatives(texts: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Map each document to the smallest id with an identical n-gram set.

    Return one row per id with ``text_hash``, ``size``, ``n_rows`` and ``representative``, along with the
    total n-gram count of all representatives.
    """
    min_hash_set = F.min(F.struct("text_hash", "size", "digest")).alias("set")
    sets = (
        shingle_set_digests(texts, n)
        .groupBy("doc_id")
        .agg(min_hash_set, F.count("*").alias("n_rows"))
    )
    sets = materialize(sets.select("doc_id", "set.*", "n_rows"), "sets")
    digest_groups = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    members = salted_join(sets, digest_groups.filter("n > 1"), ["digest"], "left")
    members = members.selectExpr(
        "doc_id",
        "text_hash",
        "size",
        "n_rows",
        "coalesce(first, doc_id) AS representative",
    )
    representative_size = F.when(
        F.col("doc_id") == F.col("representative"), F.col("size")
    )
    members, metrics = materialize_with_metrics(
        members, "members", n_ngrams=F.zeroifnull(F.sum(representative_size))
    )
    return members, metrics["n_ngrams"]


def _deduplicate_member_rows(
    rows: DataFrame, members: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep one row per member that satisfies ``keep_condition``, plus rows that match no member.

    ``rows`` must include ``ROW_KEY``. Most rows bypass the shuffle.
    """
    affected = members.filter(~keep_condition | (F.col("n_rows") > 1))
    affected = affected.select(
        "doc_id", keep_condition.alias("stays"), F.col("text_hash").alias("chosen")
    )
    candidates, passthrough = split_by_candidate_keys(rows, affected, ["doc_id"])
    retained = candidates.join(affected, "doc_id", "left").filter(
        "stays IS NULL OR (stays AND text_hash = chosen)"
    )
    return passthrough.unionByName(
        retained.dropDuplicates(["doc_id"]).select(*rows.columns)
    )


def _prepare(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Materialize the members from ``_assign_representatives`` and the ``shared_ngrams`` of their representatives."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    (members, n_ngrams), frequent_ngrams = run_concurrently(
        spark,
        lambda: _assign_representatives(texts, similarity.n),
        lambda: find_frequent_ngrams(texts, similarity.n),
    )
    distinct_texts = _deduplicate_member_rows(
        texts, members, F.col("doc_id") == F.col("representative")
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return members, materialize(
            shared_ngrams(distinct_texts, n_ngrams, frequent_ngrams, similarity),
            "shared-ngrams",
        )


def _build_prefix_postings(
    shared: DataFrame, percent: int, classes: DataFrame | None = None
) -> DataFrame:
    """Build an inverted index with one row per document and prefix n-gram.

    ``class`` is the document's component and defaults to its own id. ``reach`` is the maximum size of a
    matching document, assuming this is the first n-gram the two have in common.
    """
    docs = shared.drop("segments")
    docs = (
        docs.withColumn("class", F.col("doc_id"))
        if classes is None
        else docs.join(classes, "doc_id", "left")
    )
    return docs.selectExpr("*", "posexplode(prefix) AS (place, ngram)").selectExpr(
        "ngram",
        "doc_id",
        "coalesce(class, doc_id) AS class",
        "size",
        f"(n_shared - place) * {100 + percent} DIV {percent} - size AS reach",
        "oddity",
    )


def _leader_candidate_pairs(postings: DataFrame, sort_key: Column) -> DataFrame:
    """Pair each document with at most one leader from another component.

    An n-gram's leader is its document with the lowest ``sort_key``. The same ordering selects among the
    leaders of a document's n-grams.
    """
    postings = postings.filter("reach >= size")
    leader = F.min(
        F.struct(sort_key.alias("preference"), "doc_id", "class", "size", "reach")
    ).alias("leader")
    leaders = postings.groupBy("ngram").agg(
        leader, (F.min("class") < F.max("class")).alias("is_mixed")
    )
    candidates = salted_join(
        postings, materialize(leaders.filter("is_mixed"), "leaders"), ["ngram"]
    )
    candidates = candidates.filter(
        "class <> leader.class AND size <= leader.reach AND leader.size <= reach"
    )
    return candidates.groupBy(F.col("doc_id").alias("b")).agg(
        F.min_by("leader.doc_id", "leader.preference").alias("a")
    )


def _aggregate_posting_groups(postings: DataFrame) -> DataFrame:
    """Compute the document count, minimum size and maximum reach per n-gram and component.

    Only postings that can be the smaller side of a pair are included.
    """
    return (
        postings.filter("reach >= size")
        .groupBy("ngram", F.col("class").alias("cohort"))
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )


def _all_candidate_pairs(postings: DataFrame, posting_groups: DataFrame) -> DataFrame:
    """Generate all cross-component candidate pairs, expanding a group only for documents that may match it."""
    probes = salted_join(postings, posting_groups, ["ngram"])
    probes = probes.filter(
        "class <> cohort AND least_size <= least(size, reach) AND size <= most_reach"
    )
    probes = materialize(
        probes.select(*_POSTING_GROUP_KEY, "doc_id", "size", "reach"), "probes"
    )
    smaller = postings.filter("reach >= size")
    smaller = smaller.selectExpr(
        "ngram", "class AS cohort", "doc_id AS a", "size AS a_size", "reach AS a_reach"
    )
    candidates, _ = split_by_candidate_keys(smaller, probes, _POSTING_GROUP_KEY)
    pairs = two_sided_salted_join(probes, candidates, _POSTING_GROUP_KEY).filter(
        "a_size <= reach AND size <= a_reach"
    )
    return (
        pairs.filter("a_size < size OR (a_size = size AND a < doc_id)")
        .selectExpr("a", "doc_id AS b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, shared: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Materialize the pairs that meet the Jaccard threshold, with their intersection and union sizes."""
    pairs = materialize(pairs, "pairs")

    def explode_segments(side: str) -> DataFrame:
        candidates, _ = split_by_candidate_keys(
            shared.withColumnRenamed("doc_id", side), pairs, [side]
        )
        return candidates.selectExpr(
            side,
            f"size AS {side}_size",
            f"posexplode(segments) AS (fragment, {side}_ngrams)",
        )

    pair_fragments = pairs.withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(similarity.fragments - 1)))
    )
    # Join the leaders last to avoid shuffling their n-grams once per pair.
    with_b_ngrams = salted_join(
        pair_fragments, explode_segments("b"), ["b", "fragment"]
    )
    joined = salted_join(
        with_b_ngrams,
        explode_segments("a"),
        ["a", "fragment"],
        key_source=pair_fragments,
    )
    partial_overlap = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    overlaps = joined.groupBy("a", "b", "a_size", "b_size").agg(
        F.sum(partial_overlap).alias("n_common")
    )
    pair_stats = overlaps.selectExpr(
        "a", "b", "n_common", "a_size + b_size - n_common AS n_union"
    )
    return materialize(
        pair_stats.filter(f"100 * n_common >= {similarity.percent} * n_union"), "links"
    )


def _assign_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select("a", "b", F.col("a").alias("locality"))
    ).toDF("doc_id", "class")


def _find_spanning_edges(
    shared: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""
    edges = _verified(
        _leader_candidate_pairs(
            _build_prefix_postings(shared, similarity.percent), F.col("oddity")
        ),
        shared,
        similarity,
    )
    components = edges.selectExpr("b AS doc_id", "a AS class")
    prev_n_candidates = float("inf")
    for iteration in count():
        postings = _build_prefix_postings(shared, similarity.percent, components)
        posting_groups = materialize(_aggregate_posting_groups(postings), "cohorts")
        ngram_stats = posting_groups.groupBy("ngram").agg(
            F.sum("n").alias("n"), F.sum(F.pow("n", 2)).alias("squares")
        )
        n_candidates, n_postings = ngram_stats.selectExpr(
            "sum(pow(n, 2) - squares) / 2", "sum(n)"
        ).first()
        if (
            not n_candidates
            or n_candidates <= CANDIDATE_PAIRS_PER_POSTING * n_postings
            or n_candidates > 0.75 * prev_n_candidates
        ):
            return edges.unionByName(
                _verified(
                    _all_candidate_pairs(postings, posting_groups), shared, similarity
                )
            )
        random_order = F.xxhash64("doc_id", F.lit(iteration))
        edges = edges.unionByName(
            _verified(
                _leader_candidate_pairs(postings, random_order), shared, similarity
            )
        )
        components = materialize(_assign_components(edges), "classes")
        prev_n_candidates = n_candidates


def _members_with_components(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    members, shared = _prepare(docs, similarity)
    components = _assign_components(_find_spanning_edges(shared, similarity))
    with_min_id = salted_join(
        components,
        components.groupBy("class").agg(F.min("doc_id").alias("least")),
        ["class"],
    )
    joined = salted_join(
        members,
        with_min_id.selectExpr("doc_id AS representative", "least"),
        ["representative"],
        "left",
    )
    return joined.withColumn("component_id", F.coalesce("least", "representative"))


@frees_scratch
def near_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. A text that is null or has
    no words has an empty n-gram set and matches nothing. Rows with a null id are excluded. Rows that share
    an id are treated as one document, using the text with the smallest hash. Other columns are ignored.
    """
    return _members_with_components(docs, similarity).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


@frees_scratch
def similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct n-gram sets and the document-to-representative mapping.

    Each pair has representatives ``a`` < ``b``, with ``n_common`` and ``n_union``. The mapping assigns each
    ``doc_id`` its ``representative``, the smallest id with an identical set. The number of pairs is
    quadratic in the size of a near-duplicate cluster; ``near_duplicate_classes`` clusters without that cost.
    """
    members, shared = _prepare(docs, similarity)
    postings = _build_prefix_postings(shared, similarity.percent)
    edges = _verified(
        _all_candidate_pairs(postings, _aggregate_posting_groups(postings)),
        shared,
        similarity,
    )
    ordered_pairs = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "n_common", "n_union"
    )
    return ordered_pairs, members.select("doc_id", "representative")


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, per ``near_duplicate_classes`` component.

    All rows with a null id are kept.
    """
    members = materialize(_members_with_components(docs, similarity), "classified")
    has_id = F.col("doc_id").isNotNull()
    deduplicated = _deduplicate_member_rows(
        select_keyed_rows(docs.filter(has_id)),
        members,
        F.col("doc_id") == F.col("component_id"),
    )
    return deduplicated.select("row.*").union(docs.filter(~has_id))
