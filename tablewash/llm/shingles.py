"""Build word n-gram (shingle) sets for documents and find the n-grams shared between documents.

Each n-gram is identified by a 64-bit hash, which defines a global ordering. Splitting the hash space into
ranges, or *fragments*, partitions the corpus vertically: a fragment holds part of every document and all
occurrences of its own n-grams, so it can count them locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_offsets,
    run_sums,
    mix64,
)
from tablewash.llm.tasks import ROW_KEY, broadcast_factory, text_slices
from tablewash.llm.words import NOT_SPACE, Words, to_line_buffer, ngram_hashes

# Target number of n-gram occurrences that a task sorts at once.
FRAGMENT_NGRAMS = 500_000
# An n-gram is frequent if it appears in at least this many documents within one slice.
FREQUENT_NGRAM_THRESHOLD = 10
# Maximum number of frequent n-grams to broadcast. Any beyond this limit are counted like ordinary n-grams.
MOST_COMMON = 1 << 18

# Larger slices produce larger packed blocks and detect frequent n-grams sooner.
_SLICE_BYTES = 2 << 20
_PACKED_SCHEMA = "address int, parcel binary"
# Added to a frequent n-gram's estimated count so that it ranks after all n-grams with exact counts.
_FREQUENT_RANK = 1 << 40


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``n``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    The overlap of a pair is counted separately in each of ``fragments`` hash ranges.
    """

    n: int = 5
    percent: int = 75
    fragments: int = 4

    def __post_init__(self) -> None:
        if self.n < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes in one flat array, and the count per text.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than ``n`` words
    has one n-gram, and a text with no words has none.
    """
    words = Words.split(*to_line_buffer(pc.ascii_lower(texts)), NOT_SPACE)
    ngrams, counts = ngram_hashes(words.hashes(), words.counts, n)
    for doc_ngrams in np.split(ngrams, lengths_to_offsets(counts)[1:-1]):
        doc_ngrams.sort()
    unique_idx = run_offsets(ngrams, lengths_to_run_ids(counts))[:-1]
    return ngrams[unique_idx], np.diff(
        unique_idx.searchsorted(lengths_to_offsets(counts))
    )


def assign_fragments(hashes: np.ndarray, n_fragments: int) -> np.ndarray:
    """Assign each hash to one of ``n_fragments`` equal-width hash ranges."""
    return ((hashes >> 32) * n_fragments >> 32).astype(np.min_scalar_type(n_fragments))


def shingle_set_digests(texts: DataFrame, n: int) -> DataFrame:
    """Return the row key and the shingle set's ``size`` and ``digest`` for each row of ``select_keyed_texts``.

    Identical sets have the same digest.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ngrams, sizes = shingle_sets(batch["text"], n)
            digests = [
                xxhash.xxh3_128_digest(doc_ngrams)
                for doc_ngrams in np.split(ngrams, lengths_to_offsets(sizes)[1:-1])
            ]
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY}
                | {"size": sizes, "digest": digests}
            )

    return texts.mapInArrow(
        compute_digests, "doc_id long, text_hash long, size long, digest binary"
    )


def find_frequent_ngrams(texts: DataFrame, n: int) -> pd.Series:
    """Find n-grams frequent enough to cause partition skew, and map each to a rank that increases with frequency."""

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            ngrams = np.sort(shingle_sets(batch["text"], n)[0]).view(np.int64)
            offsets = run_offsets(ngrams)
            frequent_idx = np.flatnonzero(np.diff(offsets) >= FREQUENT_NGRAM_THRESHOLD)
            yield pa.record_batch(
                {
                    "ngram": ngrams[offsets[frequent_idx]],
                    "n": np.diff(offsets)[frequent_idx],
                }
            )

    counts = (
        texts.select("text")
        .mapInArrow(count_frequent, "ngram long, n long")
        .groupBy("ngram")
        .agg(F.sum("n").alias("n"))
    )
    top_ngrams = counts.orderBy(F.desc("n"), "ngram").limit(MOST_COMMON).toArrow()
    return pd.Series(
        top_ngrams["n"].to_numpy() + _FREQUENT_RANK,
        top_ngrams["ngram"].to_numpy().view(np.uint64),
    )


def _pack(partition_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack 64-bit columns into one binary block per partition, grouping bytes by significance to compress well."""
    order = np.argsort(partition_ids, kind="stable")
    offsets = run_offsets(partition_ids[order])
    row_bytes = np.column_stack(
        [column.view(np.uint64)[order] for column in columns]
    ).view(np.uint8)
    blocks = pa.array(
        [row_bytes[start:end].T.tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "address": partition_ids[order[offsets[:-1]]].astype(np.int32),
            "parcel": blocks,
        }
    )


def _unpack(blocks: pa.Table, n_columns: int) -> np.ndarray:
    """Decode blocks produced by ``_pack`` back into columns of unsigned 64-bit integers."""
    planes = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(8 * n_columns, -1)
        for block in blocks["parcel"]
    ]
    row_bytes = np.empty(
        (sum(part.shape[1] for part in planes), 8 * n_columns), np.uint8
    )
    for part, start in zip(
        planes, lengths_to_offsets([part.shape[1] for part in planes])
    ):
        row_bytes[start : start + part.shape[1]] = part.T
    return row_bytes.view(np.uint64).T


def shared_ngrams(
    texts: DataFrame,
    n_ngrams: int,
    frequent_ranks: pd.Series,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the documents that share enough n-grams with the rest of the corpus to be match candidates.

    ``texts`` must have unique ids and ``n_ngrams`` n-grams in total. Each output row has a ``doc_id`` and:

    * ``size`` and ``n_shared``: its n-gram count, and how many of those also occur in another document;
    * ``segments``: the shared n-grams, as one list per fragment;
    * ``prefix``: its rarest shared n-grams, rarest first. Matching documents have at least one in common;
    * ``oddity``: the mean inverse count of its n-grams, which is lowest at the centre of a duplicate cluster.

    To avoid skew, n-grams in ``frequent_ranks`` are partitioned by document instead of by hash range, and
    use their rank in place of an exact count.
    """
    spark = texts.sparkSession
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(n_ngrams / FRAGMENT_NGRAMS)
    )
    get_ranks = broadcast_factory(spark, lambda: frequent_ranks)

    def partition_by_doc(doc_ids: np.ndarray) -> np.ndarray:
        return assign_fragments(mix64(doc_ids.view(np.uint64)), n_partitions)

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            ngrams, sizes = shingle_sets(batch["text"], similarity.n)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
            partition_ids = assign_fragments(ngrams, n_partitions)
            is_frequent = get_ranks().index.get_indexer(ngrams) >= 0
            partition_ids[is_frequent] = partition_by_doc(doc_ids[is_frequent])
            yield _pack(partition_ids, doc_ids, ngrams)
            # Send the set sizes through the same shuffle, using partition ids above those of the fragments.
            yield _pack(
                n_partitions
                + partition_by_doc(ids := batch["doc_id"].to_numpy()).astype(np.int64),
                ids,
                sizes,
            )

    def count_ngrams(blocks: pa.Table) -> pa.Table:
        doc_ids, values = _unpack(blocks, 2)
        if blocks["address"][0].as_py() >= n_partitions:
            return pa.table(
                _pack(partition_by_doc(doc_ids), doc_ids, values, np.zeros_like(values))
            )
        codes, ngrams = pd.factorize(values)
        counts = np.bincount(codes)
        rank_idx = get_ranks().index.get_indexer(ngrams)
        counts[rank_idx >= 0] = get_ranks().to_numpy()[rank_idx[rank_idx >= 0]]
        shared_idx = np.flatnonzero(counts[codes] > 1)
        return pa.table(
            _pack(
                partition_by_doc(doc_ids[shared_idx]),
                doc_ids[shared_idx],
                values[shared_idx],
                counts[codes[shared_idx]],
            )
        )

    fragments = (
        texts.select("doc_id", "text")
        .mapInArrow(partition_ngrams, _PACKED_SCHEMA)
        .groupBy("address")
    )
    return (
        fragments.applyInArrow(count_ngrams, _PACKED_SCHEMA)
        .groupBy("address")
        .applyInArrow(
            lambda blocks: _aggregate_document_entries(*_unpack(blocks, 3), similarity),
            "doc_id long, size long, n_shared long, segments array<array<long>>, prefix array<long>, oddity double",
        )
    )


def _aggregate_document_entries(
    doc_ids: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    similarity: SimilaritySettings,
) -> pa.Table:
    """Aggregate entries into one row per candidate document.

    Each entry is either a shared n-gram with its count, or a shingle set size marked by a count of 0.
    """
    is_size = counts == 0
    unique_ids = doc_ids[is_size]
    sizes = values[is_size].astype(np.int64)
    doc_idx = pd.Index(unique_ids).get_indexer(doc_ids)
    n_shared = np.bincount(doc_idx) - 1
    min_overlap = -(-similarity.percent * sizes // 100)
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)

    entry_idx = np.flatnonzero(is_candidate[doc_idx] & ~is_size)
    entry_idx = entry_idx[np.lexsort((values[entry_idx], doc_idx[entry_idx]))]
    ngrams = values[entry_idx]
    counts = counts[entry_idx]
    sizes, n_shared, prefix_lengths = (
        sizes[is_candidate],
        n_shared[is_candidate],
        (n_shared - min_overlap + 1)[is_candidate],
    )
    doc_idx = lengths_to_run_ids(n_shared)
    offsets = lengths_to_offsets(n_shared)
    n_fragments = similarity.fragments

    segment_sizes = np.bincount(
        doc_idx * n_fragments + assign_fragments(ngrams, n_fragments),
        minlength=len(sizes) * n_fragments,
    )
    segments = to_list_array(ngrams.view(np.int64), lengths_to_offsets(segment_sizes))
    rarest_first = ngrams[np.lexsort((counts, doc_idx))]
    return pa.table(
        {
            "doc_id": unique_ids[is_candidate].view(np.int64),
            "size": sizes,
            "n_shared": n_shared,
            "segments": to_list_array(segments, n_fragments * np.arange(len(offsets))),
            "prefix": to_list_array(
                rarest_first[ranges(offsets[:-1], prefix_lengths)].view(np.int64),
                lengths_to_offsets(prefix_lengths),
            ),
            "oddity": (sizes - n_shared + run_sums(1 / counts, offsets)) / sizes,
        }
    )
