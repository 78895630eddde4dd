"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablewash.frames import col, cols, create_local_df
from tablewash.functions.rowwise import total
from tablewash.parallel import run_concurrently, get_shuffle_partitions
from tablewash.sources.scratch import materialize_with_metrics

# Maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_BYTES = 32 * 1024 * 1024
# Number of hash buckets used to count keys, which bounds the cost of skew detection.
KEY_BUCKETS = 16_384
# Maximum number of 64-bit words in the Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 20

_FIELD_BYTES = 16


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key, using null-safe equality.

    The lookup table is materialized and sized in one pass, unless it comes from ``materialize_lookup_table``
    and its ``table_bytes`` is passed. Small tables are broadcast. Larger ones use ``salted_join``, with
    ``rows`` prefiltered by ``split_by_candidate_keys`` for inner and semi joins.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if table_bytes is None:
        lookup_df, table_bytes = materialize_lookup_table(lookup_df, "lookup")
    if table_bytes <= BROADCAST_BYTES:
        return null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    if how in ("inner", "left_semi"):
        rows, _ = split_by_candidate_keys(rows, lookup_df, keys)
    return salted_join(rows, lookup_df, keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def materialize_lookup_table(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a table and estimate its in-memory size in bytes, which file sizes can understate by 1000x."""

    def estimate_variable_bytes(field: StructField) -> Column | None:
        if isinstance(field.dataType, (StringType, BinaryType)):
            return F.zeroifnull(F.octet_length(col(field.name)).cast("long"))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return F.zeroifnull(F.octet_length(F.to_json(col(field.name))).cast("long"))
        return None

    sizes = [
        size for size in map(estimate_variable_bytes, df.schema) if size is not None
    ]
    row_bytes = total([F.lit(_FIELD_BYTES * len(df.columns)), *sizes])
    materialized_df, sizes = materialize_with_metrics(
        df, label, n_bytes=F.zeroifnull(F.sum(row_bytes))
    )
    return materialized_df, sizes["n_bytes"]


def split_by_candidate_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup_df`` and definite non-matches.

    A selective join of wide rows then needs to shuffle only the possible matches. The split uses a
    single-hash Bloom filter with a fixed maximum size; more keys only raise the false positive rate.
    """
    key_hash = _key_hash(rows, keys)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap_df = lookup_df.groupBy(word.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_marks")
    )
    probed_df = rows.join(F.broadcast(bitmap_df), word == F.col("_word"), "left")
    may_match = F.bit_get(F.zeroifnull("_marks"), bit) == 1
    return probed_df.filter(may_match).drop("_word", "_marks"), probed_df.filter(
        ~may_match
    ).drop("_word", "_marks")


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Cast to the key types of ``rows``, since equal values of different types can hash differently.
    return F.xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))


def _find_skewed_buckets(rows: DataFrame, bucket: Column) -> list[tuple[int, int]]:
    """Return ``(bucket id, salt count)`` for each key bucket with more than twice the average rows per task."""
    counts = rows.groupBy(bucket.alias("bucket")).count().collect()
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_rows = sum(count for _, count in counts)
    threshold = 2 * n_rows / min(n_partitions, KEY_BUCKETS)
    # Target a quarter of an average partition per salt, so tasks stay small even if several salts hash to the same one.
    return [
        (bucket_id, math.ceil(4 * n_partitions * count / n_rows))
        for bucket_id, count in counts
        if count > threshold
    ]


def _with_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    bucket: Column,
    skewed_buckets: list[tuple[int, int]],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides. In a skewed bucket, each input row gets one salt and lookup rows are replicated per salt."""
    if not skewed_buckets:
        return rows.withColumn(salt_column, F.lit(0)), lookup_df.withColumn(
            salt_column, F.lit(0)
        )

    skew_df = F.broadcast(
        create_local_df(rows.sparkSession, skewed_buckets, "_bucket long, _pieces long")
    )
    n_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skew_df, bucket == F.col("_bucket"), "left").select(
            *cols(df.columns), salt.alias(salt_column)
        )

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*cols(rows.columns)), n_salts))
    return salted_df, add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe shuffle join, salting skewed keys by row hash to spread them across tasks.

    Skew detection scans the join keys of ``rows``. If they are expensive to compute, materialize ``rows``
    or pass a cheaper ``key_source`` with the same key distribution. Identical rows get the same salt,
    so aggregate them into counts first.
    """
    bucket = F.pmod(_key_hash(rows, keys), F.lit(KEY_BUCKETS))
    skewed_buckets = _find_skewed_buckets(
        rows if key_source is None else key_source, bucket
    )
    if not skewed_buckets:
        return null_safe_join(rows, lookup_df.hint("merge"), keys, how)
    salted_df, replicated_df = _with_salt(
        rows, lookup_df, bucket, skewed_buckets, "_salt"
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner ``salted_join`` that handles skew on either or both sides. Scans the join keys of both."""
    bucket = F.pmod(_key_hash(left, keys), F.lit(KEY_BUCKETS))
    left_skewed_buckets, right_skewed_buckets = run_concurrently(
        left.sparkSession,
        lambda: _find_skewed_buckets(left, bucket),
        lambda: _find_skewed_buckets(right, bucket),
    )
    left, right = _with_salt(left, right, bucket, left_skewed_buckets, "_left_salt")
    right, left = _with_salt(right, left, bucket, right_skewed_buckets, "_right_salt")
    salt_columns = ("_left_salt", "_right_salt")
    return null_safe_join(left, right.hint("merge"), [*keys, *salt_columns]).drop(
        *salt_columns
    )
