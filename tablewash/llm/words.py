"""Vectorized word tokenization, hashing and counting, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges, mix64
from tablewash.llm.tasks import limit_arrow_batches, text_slices, sanitize_text


def byte_class(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps the bytes in ``members`` to 1 and all others to 0."""
    return bytes(byte in members for byte in range(256))


_NON_ASCII = bytes(range(128, 256))
LETTERS = byte_class(string.ascii_letters.encode() + _NON_ASCII)
LETTERS_AND_DIGITS = byte_class(
    (string.ascii_letters + string.digits).encode() + _NON_ASCII
)
NOT_SPACE = byte_class(bytes(range(256)).translate(None, string.whitespace.encode()))

# Number of words a task buffers before aggregating them into counts.
COUNT_BATCH_SIZE = 1_000_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Words longer than this are hashed individually instead of in vectorized eight-byte blocks.
_LONG_WORD_BYTES = 64


def to_line_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a line feed, and return the bytes and the text offsets."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    lines = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, line_feed)
    offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    return (
        lines.buffers()[2][: offsets[-1]].to_pybytes() if len(lines) else b""
    ), offsets


def to_normalized_line_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Like ``to_line_buffer``, but lowercase and replace the Latin-1, general and CJK punctuation blocks with spaces."""
    data, offsets = to_line_buffer(pc.utf8_lower(texts))
    codes = np.frombuffer(data, np.uint8).copy()
    lead_positions = np.flatnonzero(codes >= 0xC2)
    prefixes = codes[lead_positions].astype(np.int32) << 8 | codes[lead_positions + 1]
    two_byte_starts = lead_positions[codes[lead_positions] == 0xC2]
    three_byte_starts = lead_positions[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
    codes[two_byte_starts[:, None] + np.arange(2)] = codes[
        three_byte_starts[:, None] + np.arange(3)
    ] = ord(" ")
    return codes.tobytes(), offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of one byte buffer. ``offsets`` delimits each text's words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, data: bytes, text_offsets: np.ndarray, word_bytes: bytes) -> Words:
        """Tokenize the output of ``to_line_buffer`` into maximal runs of a ``byte_class``."""
        is_word_byte = np.frombuffer(b"\0" + data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array, word_bytes: bytes = LETTERS_AND_DIGITS) -> Words:
        """Tokenize texts into lowercase words with punctuation removed."""
        return cls.split(*to_normalized_line_buffer(texts), word_bytes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words at ``indices`` (all by default) as strings."""
        lengths = self.lengths[indices]
        word_data = np.frombuffer(self.data, np.uint8)[
            ranges(self.starts[indices], lengths)
        ]
        return pa.LargeStringArray.from_buffers(
            len(lengths),
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(word_data),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def mix_block(
            state: np.ndarray, starts: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state + (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            )

        hashes = mix_block(
            self.lengths.astype(np.uint64) * _ODD_MULTIPLIER, self.starts, self.lengths
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix_block(
                hashes[pending],
                self.starts[pending] + offset,
                self.lengths[pending] - offset,
            )
            pending = pending[self.lengths[pending] > offset + 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes


def ngram_hashes(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and the number of n-grams per text.

    A text with fewer than ``n`` words yields one hash for the whole sequence; a text with no words yields none.
    """
    # Zero-pad each text so that n-grams never cross into the next one.
    text_starts = lengths_to_offsets(counts + n - 1)
    padded = np.zeros(text_starts[-1] + n, np.uint64)
    padded[ranges(text_starts[:-1], counts)] = hashes
    combined = padded[:-n].copy()
    for shift in range(1, n):
        combined *= _ODD_MULTIPLIER
        combined += padded[shift : shift - n]
    n_ngrams = np.maximum(counts - n + 1, counts > 0)
    return mix64(combined[ranges(text_starts[:-1], n_ngrams)]), n_ngrams


class WordCache:
    """A fixed-size, direct-mapped cache of ``width`` values per word. A new word evicts the entry in its slot."""

    def __init__(
        self,
        compute: Callable[[pa.Array], np.ndarray],
        width: int,
        table_bytes: int = 32 << 20,
    ) -> None:
        n_slots = table_bytes // (8 + 4 * width)
        self._compute = compute
        self._hashes = np.zeros(n_slots, np.uint64)
        self._values = np.zeros((n_slots, width), np.float32)

    def values(self, words: Words) -> np.ndarray:
        """Return one row per word. Only cache misses are computed, once per distinct word."""
        hashes = words.hashes()
        slots = (hashes % np.uint64(len(self._hashes))).astype(np.int64)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        if misses.size:
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            values[misses] = self._compute(words.spellings(unique_misses))[inverse]
            self._hashes[slots[unique_misses]] = hashes[unique_misses]
            inserted = unique_misses[
                self._hashes[slots[unique_misses]] == hashes[unique_misses]
            ]
            self._values[slots[inserted]] = values[inserted]
        return values


def word_counts(
    docs: DataFrame, by: Sequence[str] = (), word_bytes: bytes = LETTERS_AND_DIGITS
) -> DataFrame:
    """Return the count ``n`` of each normalized ``word`` per group. Tasks pre-aggregate before the shuffle."""
    keys = [*by, "word"]

    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        counts = (
            pa.Table.from_batches(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([([], "count_all")])
        )
        return (
            counts.select([*keys, "count_all"])
            .rename_columns([*keys, "n"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in text_slices(batches):
            words = Words.folded(batch["text"], word_bytes)
            group_columns = {
                name: batch[name].take(lengths_to_run_ids(words.counts)) for name in by
            }
            buffer.append(
                pa.record_batch(
                    group_columns | {"word": words.spellings().cast(pa.string())}
                )
            )
            if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
                yield from aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield from aggregate_counts(buffer)

    limit_arrow_batches(docs.sparkSession)
    schema = docs.select(
        *by, F.lit("").alias("word"), F.lit(0).cast("long").alias("n")
    ).schema
    partial_counts = docs.select(*by, sanitize_text().alias("text")).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy(*keys).agg(F.sum("n").alias("n"))
