"""A Bloom filter built with Spark and probed in Python tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.tasks import broadcast_factory

# Maximum filter size in 64-bit words (16 MB). At this size, more keys only raise the false positive rate.
MAX_WORDS = 1 << 21

# Offsets of the six-bit hash fields. A key sets one bit per field, all in the word indexed by its low bits.
_HASH_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(
    hashes_df: DataFrame, n_keys: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side membership test from a single long column, with few false positives and no false negatives."""
    n_words = min(MAX_WORDS, 1 << (8 * n_keys).bit_length())
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _HASH_SHIFTS
    )
    masks_df = hashes_df.toDF("hash").selectExpr(
        f"hash & {n_words - 1} AS word", f"{mask_expr} AS bits"
    )
    nonzero_words = (
        masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    get_bitset = broadcast_factory(hashes_df.sparkSession, lambda: bitset)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        words = get_bitset().take(signed & n_words - 1)
        return (
            np.bitwise_and.reduce(
                [words >> (signed >> shift & 63) for shift in _HASH_SHIFTS]
            )
            & 1
            == 1
        )

    return might_contain
