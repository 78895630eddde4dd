"""Corpus tokenization with chunk-level deduplication, so that repeated text is encoded only once.

1. Split each text into content-defined chunks with a rolling hash. Boundaries depend only on nearby
   bytes, so duplicate passages produce the same chunks at any offset. Only fingerprints are shuffled.
2. Encode each repeated chunk once, using the first document that contains it.
3. Join the shared chunks' token ids back to each document, encode the gaps between them, and re-encode
   around the boundaries. Documents with no shared chunks are encoded without a shuffle.

The token ids are identical to those from encoding each full text independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.arrays import mix64
from tablewash.llm.bpe import WORD_END, Codec, EncodedSpan, token_ids_to_arrow
from tablewash.llm.tasks import (
    ROW_KEY,
    broadcast_factory,
    text_slices,
    select_keyed_texts,
    resolve_tokenizer_path,
)
from tablewash.llm.words import to_line_buffer
from tablewash.operators.lookup import (
    null_safe_join,
    salted_join,
    split_by_candidate_keys,
)
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import frees_scratch, materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CHUNK_BYTES = 768

# Rolling hash window size in bytes. Must be a power of two.
_WINDOW = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Split texts into chunks and return each reusable chunk's row index, offset within its text, and bytes.

    A boundary is placed before a character when the gear hash of the preceding bytes is below a threshold,
    on average every ``chunk_bytes``. Chunks that are very short or contain no word end are dropped, since
    merging them would cost more than reuse saves.
    """
    data, offsets = to_line_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    min_chunk_bytes = chunk_bytes // 4
    rolling_hashes = _GEAR_TABLE.take(byte_values)
    for lag in 1 << np.arange(_WINDOW.bit_length() - 1):
        rolling_hashes[lag:] += rolling_hashes[:-lag] << np.uint32(2 * lag)
    boundaries = np.flatnonzero(rolling_hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    has_full_window = (
        boundaries - offsets[offsets.searchsorted(boundaries, "right") - 1] >= _WINDOW
    )
    boundaries = np.union1d(
        boundaries[has_full_window & (byte_values[boundaries] >> 6 != 0b10)], offsets
    )
    boundaries = np.union1d(
        boundaries[1:][np.diff(boundaries) >= min_chunk_bytes], offsets
    )

    rows = offsets.searchsorted(boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[rows + 1] - 1)
    chunks = [
        data[start:end] for start, end in zip(boundaries[:-1].tolist(), ends.tolist())
    ]
    reusable_indices = [
        i
        for i, chunk in enumerate(chunks)
        if len(chunk) >= min_chunk_bytes and WORD_END.search(chunk)
    ]
    return (
        rows[reusable_indices],
        (boundaries[:-1] - offsets[rows])[reusable_indices],
        [chunks[i] for i in reusable_indices],
    )


def _fingerprint_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, starts, chunks = split_into_chunks(batch["text"], chunk_bytes)
            locations = {
                "start": starts.astype(np.int32),
                "length": pa.array(map(len, chunks), pa.int32()),
            }
            digests = pa.array(map(xxhash.xxh3_128_digest, chunks), pa.binary())
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ROW_KEY}
                | locations
                | {"chunk": digests}
            )

    return texts_df.mapInArrow(
        fingerprint_batches,
        "doc_id long, text_hash long, start int, length int, chunk binary",
    )


def _encode_shared_chunks(
    texts_df: DataFrame, shared_chunks_df: DataFrame, get_codec: Callable[[], Codec]
) -> DataFrame:
    """Return the token ``ids`` of each shared ``chunk``, read from the document referenced in ``shared_chunks_df``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chunks = {
                location["chunk"]: text[
                    location["start"] : location["start"] + location["length"]
                ]
                for text, locations in zip(
                    batch["text"].cast(pa.large_binary()).to_pylist(),
                    batch["places"].to_pylist(),
                )
                for location in locations
            }
            yield pa.record_batch(
                {
                    "chunk": list(chunks),
                    "ids": get_codec().encode(list(chunks.values())),
                }
            )

    locations_df = shared_chunks_df.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("chunk", "start", "length")).alias("places")
    )
    candidates_df, _ = split_by_candidate_keys(texts_df, shared_chunks_df, ROW_KEY)
    sources_df = null_safe_join(candidates_df, locations_df, ROW_KEY).select(
        "text", "places"
    )
    return sources_df.mapInArrow(
        encode_batches, "chunk binary, ids binary"
    ).dropDuplicates(["chunk"])


def _assemble_token_ids(
    codec: Codec, texts: list[bytes], shared_chunks: list[list[dict] | None]
) -> list[bytes]:
    """Build each text's token ids by encoding the gaps between its shared chunks and merging all spans."""
    spans_by_row = [
        sorted(
            (EncodedSpan(**chunk) for chunk in chunks or ()),
            key=lambda span: span.start,
        )
        for chunks in shared_chunks
    ]
    gaps = [
        (row, start, end)
        for row, (text, spans) in enumerate(zip(texts, spans_by_row))
        for start, end in zip(
            [0, *(span.end for span in spans)],
            [*(span.start for span in spans), len(text)],
        )
        if start < end
    ]
    for (row, start, end), ids in zip(
        gaps, codec.encode([texts[row][start:end] for row, start, end in gaps])
    ):
        spans_by_row[row].append(EncodedSpan(start, end, ids))
    return [
        codec.join(text, sorted(spans, key=lambda span: span.start))
        for text, spans in zip(texts, spans_by_row)
    ]


def _broadcast_codec(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[[], Codec]:
    tokenizer_json = resolve_tokenizer_path(
        tokenizer_path, DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")
    return broadcast_factory(spark, lambda: Codec(tokenizer_json))


@frees_scratch
def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each input row and return its ``doc_id``, token ``ids`` and shared chunk count ``n_reused``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file and defaults to the word-level tokenizer in
    TOKENIZER_DIR. ``with_decoded`` adds a ``decoded`` column by decoding the tokens in the same task. Null or
    empty text produces no tokens. Null and duplicate document ids are allowed, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts_df = select_keyed_texts(docs)
    get_codec = _broadcast_codec(spark, tokenizer_path)
    chunks_df = materialize(_fingerprint_chunks(texts_df, chunk_bytes), "chunks")
    first_occurrence = F.min(F.struct(*ROW_KEY, "start", "length"))
    counts_df = chunks_df.groupBy("chunk").agg(
        F.count("*").alias("n"), first_occurrence.alias("at")
    )
    shared_chunks_df = materialize(
        counts_df.filter("n > 1").select("chunk", "at.*"), "shared-chunks"
    )
    encoded_chunks_df, occurrences_df = run_concurrently(
        spark,
        lambda: materialize(
            _encode_shared_chunks(texts_df, shared_chunks_df, get_codec),
            "encoded-chunks",
        ),
        lambda: materialize(
            split_by_candidate_keys(chunks_df, shared_chunks_df, ["chunk"])[0],
            "chunk-uses",
        ),
    )

    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"), "ids")
    spans_df = (
        salted_join(occurrences_df, encoded_chunks_df, ["chunk"])
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(span).alias("pieces"))
    )
    candidates_df, unmatched_df = split_by_candidate_keys(
        texts_df, occurrences_df, ROW_KEY
    )
    texts_with_spans_df = null_safe_join(
        candidates_df, spans_df, ROW_KEY, "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            packed_ids = _assemble_token_ids(
                get_codec(),
                batch["text"].cast(pa.large_binary()).to_pylist(),
                batch["pieces"].to_pylist(),
            )
            ids = token_ids_to_arrow(packed_ids)
            n_reused = batch["pieces"].value_lengths().fill_null(0)
            decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "n_reused": n_reused} | decoded
            )

    schema = "doc_id long, ids array<int>, n_reused int" + (
        ", decoded string" if with_decoded else ""
    )
    return texts_with_spans_df.drop("text_hash").mapInArrow(encode_batches, schema)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing it if it exists. Null ids decode to an empty string."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))
