"""Seed-and-align detection of exact and near-duplicate benchmark items in training documents.

1. Count the corpus frequency of each benchmark word. An item's seeds are its rare n-grams, those least
   likely to occur by chance given these frequencies. Rarity is based on word frequencies rather than the
   n-gram's own count, so a widely leaked item still keeps its seeds.
2. In a second pass, extract the passages around candidate seeds. The remaining text never leaves its task.
3. Join passages to items on their seeds, and score each pair with a word-level Smith-Waterman alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.arrays import to_list_array, lengths_to_offsets, ranges, run_offsets
from tablewash.llm.bloom import build_bloom_filter
from tablewash.llm.tasks import (
    ROW_KEY,
    select_keyed_rows,
    text_slices,
    select_keyed_texts,
)
from tablewash.llm.words import Words, ngram_hashes
from tablewash.operators.lookup import (
    lookup_join,
    materialize_lookup_table,
    null_safe_join,
    split_by_candidate_keys,
)
from tablewash.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

_ITEM_KEY = ("item_id", "item_hash")
_PASSAGE_KEY = (*ROW_KEY, "tile")


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a passage to a benchmark item.

    Attributes:
        seed_words: the seed n-gram length in words. A match must contain at least one intact seed.
        seed_bits: an n-gram is rare if its probability, times the number of items containing it, is at most
            ``2 ** -seed_bits``. The rarer half of an item's n-grams are always seeds.
        min_similarity: the minimum alignment score, as a fraction of the exact-match score. At 0.5, half an
            item matches, as does a full item with a third of its words replaced.
        min_words: a partial match must score at least as high as this many matching words.
    """

    seed_words: int = 3
    seed_bits: float = 26.0
    min_similarity: float = 0.5
    min_words: int = 8


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end positions in the passage.

    Each cell packs its score into the high bits and its alignment start into the low bits, so only one
    matrix row needs to be stored. Gaps within a row are computed with a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row = initial_row
    best_cell = 0
    end = 0
    for word in item:
        prev_row = row
        row = np.maximum(initial_row, row - (GAP << 32))
        np.maximum(
            row[1:],
            prev_row[:-1] + np.where(passage == word, MATCH << 32, -MISMATCH << 32),
            out=row[1:],
        )
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[max_index := row.argmax()] >> 32 > best_cell >> 32:
            best_cell = int(row[max_index])
            end = int(max_index)
    return best_cell >> 32, best_cell & 0xFFFFFFFF, end


def _hash_items(items: DataFrame, ngram_size: int) -> DataFrame:
    """Deduplicate the items and return the hashes of their ``words`` and ``ngrams``."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.folded(batch["text"])
            ngrams, n_ngrams = ngram_hashes(
                hashes := words.hashes(), words.counts, ngram_size
            )
            word_lists = to_list_array(hashes.view(np.int64), words.offsets)
            ngram_lists = to_list_array(
                ngrams.view(np.int64), lengths_to_offsets(n_ngrams)
            )
            yield pa.record_batch(
                [*batch.columns[:2], word_lists, ngram_lists],
                [*_ITEM_KEY, "words", "ngrams"],
            )

    texts_df = select_keyed_texts(
        items.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    return texts_df.mapInArrow(
        hash_words,
        "item_id long, item_hash long, words array<long>, ngrams array<long>",
    )


def _count_word_occurrences(
    texts_df: DataFrame, might_contain: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Count occurrences (``uses``) of each ``word`` that passes the filter. All other words are grouped under null."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes = Words.folded(batch["text"]).hashes()
            counts = pc.value_counts(
                pa.array(hashes.view(np.int64), mask=~might_contain(hashes))
            )
            yield pa.record_batch(counts.flatten(), ["word", "uses"])

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_words, "word long, uses long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))


def _select_rare_seeds(
    items: DataFrame, n_item_words: int, texts_df: DataFrame, settings: MatchSettings
) -> DataFrame:
    positions_df = items.select(
        *_ITEM_KEY, F.posexplode(F.arrays_zip("words", "ngrams")).alias("place", "at")
    )
    positions_df = positions_df.select(
        *_ITEM_KEY,
        "place",
        F.col("at.words").alias("word"),
        F.col("at.ngrams").alias("seed"),
    )
    word_counts_df = _count_word_occurrences(
        texts_df, build_bloom_filter(positions_df.select("word"), n_item_words)
    )
    word_counts_df, corpus_metrics = materialize_with_metrics(
        word_counts_df, "word-uses", n_words=F.zeroifnull(F.sum("uses"))
    )
    item_counts_df = (
        items.select(F.explode(F.array_distinct("ngrams")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    positions_df = lookup_join(
        lookup_join(positions_df, word_counts_df, ["word"]), item_counts_df, ["seed"]
    )

    item_window = Window.partitionBy(*_ITEM_KEY)
    word_bits = F.log2((corpus_metrics["n_words"] + 1) / (F.zeroifnull("uses") + 1))
    ngram_bits = F.sum(word_bits).over(
        item_window.orderBy("place").rowsBetween(0, settings.seed_words - 1)
    ) - F.log2("count")
    ngrams_df = positions_df.withColumn("bits", ngram_bits).filter("seed IS NOT NULL")
    ranked_df = ngrams_df.withColumn(
        "rarer_share", F.percent_rank().over(item_window.orderBy(F.desc("bits")))
    )
    return ranked_df.filter(
        (F.col("bits") >= settings.seed_bits) | (F.col("rarer_share") <= 0.5)
    ).select("seed", *_ITEM_KEY)


def _extract_candidate_passages(
    texts_df: DataFrame,
    might_be_seed: Callable[[np.ndarray], np.ndarray],
    ngram_size: int,
    max_span: int,
) -> DataFrame:
    """Group candidate ``seeds`` into tiles of ``max_span`` words and extract the ``words`` within ``max_span`` of them."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.folded(batch["text"])
            ngrams, n_ngrams = ngram_hashes(
                hashes := words.hashes(), words.counts, ngram_size
            )
            hits = np.flatnonzero(might_be_seed(ngrams))
            ngram_offsets = lengths_to_offsets(n_ngrams)
            hit_rows = ngram_offsets.searchsorted(hits, "right") - 1
            positions = hits - ngram_offsets[hit_rows]
            tile_offsets = run_offsets(hit_rows, positions // max_span)
            tile_rows, first_hit, last_hit = (
                hit_rows[tile_offsets[:-1]],
                positions[tile_offsets[:-1]],
                positions[tile_offsets[1:] - 1],
            )
            starts = np.maximum(first_hit - max_span, 0)
            lengths = np.minimum(last_hit + max_span, words.counts[tile_rows]) - starts
            passage_words = hashes[ranges(words.offsets[tile_rows] + starts, lengths)]
            passages = {
                "tile": first_hit // max_span,
                "first_word": starts,
                "words": to_list_array(
                    passage_words.view(np.int64), lengths_to_offsets(lengths)
                ),
                "seeds": to_list_array(ngrams[hits].view(np.int64), tile_offsets),
            }
            yield pa.record_batch(
                {name: batch[name].take(tile_rows) for name in ROW_KEY} | passages
            )

    schema = "doc_id long, text_hash long, tile long, first_word long, words array<long>, seeds array<long>"
    return texts_df.mapInArrow(extract_passages, schema)


def _align_passages(items: pa.Array, passages: pa.Array) -> pa.Array:
    alignments = [
        smith_waterman(*(words.values.to_numpy() for words in pair))
        for pair in zip(items, passages)
    ]
    return pa.array(
        alignments, pa.struct(dict.fromkeys(("score", "start", "end"), pa.int64()))
    )


@frees_scratch
def find_benchmark_copies(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Materialize and return the best alignment for each matching document-item pair, taking the last on ties.

    ``items`` must have ``item_id`` and ``text`` columns. The output columns are ``doc_id``, ``text_hash``,
    ``item_id``, ``similarity``, and the match's zero-based ``start_word`` and exclusive ``end_word``.

    Matching ignores case and punctuation. Null and empty texts never match, and an item shorter than a
    seed only matches a document consisting of exactly those words. Duplicate rows count once, ids may be
    null, and other columns are ignored.
    """
    texts_df = select_keyed_texts(docs)
    word_count = F.size("words")
    items, item_metrics = materialize_with_metrics(
        _hash_items(items, settings.seed_words),
        "items",
        total=F.zeroifnull(F.sum(word_count)),
        longest=F.max(word_count),
    )
    seeds_df, seed_bytes = materialize_lookup_table(
        _select_rare_seeds(items, item_metrics["total"], texts_df, settings).distinct(),
        "seeds",
    )
    # Upper bound on the number of words spanned by an alignment that meets min_similarity.
    max_span = (
        int(
            (item_metrics["longest"] or 1)
            * (1 + (1 - settings.min_similarity) * MATCH / GAP)
        )
        + 1
    )
    might_be_seed = build_bloom_filter(seeds_df.select("seed"), item_metrics["total"])
    passages_df = materialize(
        _extract_candidate_passages(
            texts_df, might_be_seed, settings.seed_words, max_span
        ),
        "passages",
    )

    hits_df = passages_df.select(
        *_PASSAGE_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs_df = (
        lookup_join(hits_df, seeds_df, ["seed"], "inner", seed_bytes)
        .select(*_PASSAGE_KEY, *_ITEM_KEY)
        .distinct()
    )
    pairs_df = null_safe_join(passages_df.drop("seeds"), pairs_df, _PASSAGE_KEY)
    pairs_df = lookup_join(
        pairs_df,
        items.select(*_ITEM_KEY, F.col("words").alias("item")),
        _ITEM_KEY,
        "inner",
    )

    align_udf = F.arrow_udf(_align_passages, "score long, start long, end long")
    aligned_df = pairs_df.select("*", F.inline(F.array(align_udf("item", "words"))))
    score = F.col("score")
    max_score = MATCH * F.size("item")
    is_long_enough = score >= F.least(max_score, F.lit(MATCH * settings.min_words))
    is_match = is_long_enough & (score >= settings.min_similarity * max_score)
    span = [
        (F.col("first_word") + F.col(bound)).alias(f"{bound}_word")
        for bound in ("start", "end")
    ]
    best_alignment = F.max(
        F.struct((score / max_score).alias("similarity"), *span)
    ).alias("best")
    matches_df = (
        aligned_df.filter(is_match).groupBy(*ROW_KEY, "item_id").agg(best_alignment)
    )
    return materialize(
        matches_df.select(*ROW_KEY, "item_id", "best.*"), "benchmark-copies"
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best-matching item for each input row.

    The best match is described by ``item_id``, ``similarity``, ``start_word`` and ``end_word``, all of which
    are null for an uncontaminated document. Ties are broken by the lowest ``item_id``.
    """
    match_columns = ("item_id", "similarity", "start_word", "end_word")
    best_match = F.min(F.struct(-F.col("similarity"), *match_columns)).alias("closest")
    match_summary_df = (
        find_benchmark_copies(docs, items, settings)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n"), best_match)
    )
    return null_safe_join(
        select_keyed_texts(docs).select(*ROW_KEY), match_summary_df, ROW_KEY, "left"
    ).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.zeroifnull("n").alias("n_items"),
        *(F.col("closest")[name].alias(name) for name in match_columns),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that match a benchmark item and return the rest unchanged. Only candidate matches are shuffled."""
    contaminated_keys_df = find_benchmark_copies(docs, items, settings).select(*ROW_KEY)
    candidates_df, clean_df = split_by_candidate_keys(
        select_keyed_rows(docs), contaminated_keys_df, ROW_KEY
    )
    return clean_df.unionByName(
        null_safe_join(candidates_df, contaminated_keys_df, ROW_KEY, "left_anti")
    ).select("row.*")
