"""Infer a cleaning spec for an all-string table from its values, never from its column names."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import create_local_df, unpivot_as_string, add_missing_column_rows
from tablewash.functions.scalar import (
    finite_or_null,
    is_token,
    map_values,
    normalized,
    null_tokens,
    to_numeric,
)
from tablewash.functions.tokens import FLAG_VALUES, READER_NA_TOKENS, SENTINELS
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import frees_scratch, materialize
from tablewash.spec import CATEGORY, FLAG, MEASURE, CleaningSpec

EMPTY = "empty"
MIXED = "mixed"

# Common spellings of yes and no, without punctuation.
TRUE_TOKENS = ("yes", "y", "true", "t", "1", "on", "si", "sí", "oui", "ja")
FALSE_TOKENS = ("no", "n", "false", "f", "0", "off", "non", "nein")

# A sentinel or flag token must occur in at least one in this many cells, which bounds the number of tokens.
TOKEN_ONE_IN = 1_000_000
# Longer strings are treated as free text rather than tokens.
MAX_TOKEN_LENGTH = 64
# A token with at least this share of a mostly populated category column is a valid value, not a sentinel.
ANSWER_SHARE = 0.05
# Outlier bounds, as a multiple of the distance from the median to the 5th and 95th percentiles.
RANGE_MULTIPLIER = 4.0


def _role_from_counts(n_present: Column, n_number: Column, n_yes_no: Column) -> Column:
    return (
        F.when(n_present == 0, EMPTY)
        .when(10 * n_number >= 9 * n_present, MEASURE)
        .when(10 * n_yes_no >= 9 * n_present, FLAG)
        .when(10 * n_number >= n_present, MIXED)
        .otherwise(CATEGORY)
    )


def infer_column_roles(
    raw: DataFrame,
    columns: Sequence[str],
    reader_tokens: Collection[str] = READER_NA_TOKENS,
    sentinels: Collection[str] = SENTINELS,
) -> DataFrame:
    """Count the non-missing, numeric and yes/no values in each string column and infer its ``role``.

    A column is a 'measure' or a 'flag' if at least 90% of its non-missing values parse as such. Otherwise it
    is 'mixed' if at least 10% are numeric, and a 'category' if not. A column with no values is 'empty'.
    """
    token = null_tokens(
        normalized(null_tokens(F.col("value"), reader_tokens)), sentinels
    )
    tokens_df = unpivot_as_string(raw, columns).select(
        "column_name", token.alias("word")
    )
    counts_df = tokens_df.groupBy("column_name").agg(
        F.count("word").alias("n_present"),
        F.count(to_numeric(F.col("word"))).alias("n_number"),
        F.count_if(F.col("word").isin(*FLAG_VALUES)).alias("n_yes_no"),
    )
    count_columns = ["n_present", "n_number", "n_yes_no"]
    return add_missing_column_rows(counts_df, columns, zero=count_columns).withColumn(
        "role", _role_from_counts(*map(F.col, count_columns))
    )


@frees_scratch
def suggest_spec(raw: DataFrame, columns: Sequence[str]) -> CleaningSpec:
    """Suggest a cleaning spec for the string ``columns`` of a raw table, for manual review.

    * Sentinels are tokens without digits that occur in multiple measure or flag columns, where text is
      not a valid value. All that meet the token length and frequency thresholds are included.
    * Roles follow ``infer_column_roles``, excluding those sentinels and accepting all known yes/no
      tokens. Empty, mixed and constant numeric columns are dropped.
    * A measure's range is its min and max, excluding outliers far beyond the 5th and 95th percentiles.
    """
    n_rows = raw.count()
    is_token_candidate = (F.col("n") >= n_rows * len(columns) / TOKEN_ONE_IN) & (
        F.length("word") <= MAX_TOKEN_LENGTH
    )
    token_counts_df = materialize(_count_words(raw, columns), "word-counts")
    sentinels = [
        *SENTINELS,
        *_infer_sentinels(
            token_counts_df,
            _infer_roles(token_counts_df, SENTINELS),
            n_rows,
            is_token_candidate,
        ),
    ]
    roles = dict.fromkeys(columns, EMPTY) | _infer_roles(token_counts_df, sentinels)

    def get_columns_by_role(*target_roles: str) -> list[str]:
        return [name for name in columns if roles[name] in target_roles]

    ranges, flag_mapping = run_concurrently(
        raw.sparkSession,
        lambda: _infer_ranges(raw, get_columns_by_role(MEASURE)),
        lambda: _infer_flag_mapping(
            token_counts_df, get_columns_by_role(FLAG), is_token_candidate
        ),
    )
    roles |= {
        name: EMPTY for name in get_columns_by_role(MEASURE) if name not in ranges
    }
    return CleaningSpec(
        measures=get_columns_by_role(MEASURE),
        flags=get_columns_by_role(FLAG),
        categories=get_columns_by_role(CATEGORY),
        drop=get_columns_by_role(EMPTY, MIXED),
        ranges=ranges,
        flag_values=FLAG_VALUES | flag_mapping,
        sentinels=sentinels,
    )


def describe_spec(spark: SparkSession, spec: CleaningSpec) -> DataFrame:
    """Return one row per column in the spec, with its ``role`` (or 'drop') and the rules that apply to it."""

    def get_flag_tokens(code: int) -> list[str]:
        return [token for token, value in spec.flag_values.items() if value == code]

    def describe_column(name: str, role: str) -> tuple:
        flag_tokens = (
            (get_flag_tokens(1), get_flag_tokens(0)) if role == FLAG else ([], [])
        )
        sentinels = [] if role == "drop" else list(spec.sentinels)
        return name, role, sentinels, *flag_tokens, *spec.ranges.get(name, (None, None))

    rows = [
        describe_column(name, role)
        for name, role in (spec.roles | dict.fromkeys(spec.drop, "drop")).items()
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, role string, placeholders array<string>, "
        "yes_spellings array<string>, no_spellings array<string>, low double, high double",
    )


def _count_words(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` per column and normalised ``word``, with a flag ``code`` for yes/no tokens.

    Numeric values are grouped under a null ``word``, except for "0" and "1", which may be flag codes.
    """
    value = F.col("value")
    present_df = unpivot_as_string(raw, columns).filter(
        ~is_token(value, READER_NA_TOKENS)
    )
    raw_token = F.when(is_token(value, ("0", "1")) | to_numeric(value).isNull(), value)
    raw_counts_df = present_df.groupBy("column_name", raw_token.alias("value")).count()
    token_counts_df = raw_counts_df.groupBy(
        "column_name", normalized(value).alias("word")
    ).agg(F.sum("count").alias("n"))
    flag_codes = dict.fromkeys(TRUE_TOKENS, 1) | dict.fromkeys(FALSE_TOKENS, 0)
    return token_counts_df.withColumn(
        "code", map_values(F.regexp_replace("word", r"[.!]+$|\p{Cf}", ""), flag_codes)
    )


def _infer_roles(
    token_counts_df: DataFrame, sentinels: Collection[str]
) -> dict[str, str]:
    token, n = F.col("word"), F.col("n")

    def count_cells(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    n_present = count_cells(token.isNull() | ~token.isin(*sentinels))
    n_yes_no = count_cells(F.col("code").isNotNull())
    n_number = count_cells(token.isNull() | token.isin("0", "1"))
    role = F.when(
        _role_from_counts(n_present, F.lit(0), n_yes_no) == FLAG, FLAG
    ).otherwise(_role_from_counts(n_present, n_number, n_yes_no))
    return dict(token_counts_df.groupBy("column_name").agg(role).collect())


def _infer_sentinels(
    token_counts_df: DataFrame,
    roles: dict[str, str],
    n_rows: int,
    is_token_candidate: Column,
) -> list[str]:
    non_text_columns = [name for name, role in roles.items() if role in (MEASURE, FLAG)]
    category_columns = [name for name, role in roles.items() if role == CATEGORY]
    token = F.col("word")
    column_name = F.col("column_name")
    non_sentinel_df = token_counts_df.filter(token.isNull() | ~token.isin(*SENTINELS))
    totals_df = non_sentinel_df.groupBy("column_name").agg(
        F.sum("n").alias("n_answered")
    )
    is_dense_category = column_name.isin(category_columns) & (
        2 * F.col("n_answered") > n_rows
    )
    token_stats_df = (
        non_sentinel_df.filter(F.col("code").isNull() & ~token.rlike(r"\p{N}"))
        .join(F.broadcast(totals_df), "column_name")
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.count_if(column_name.isin(non_text_columns)).alias("n_strict"),
            F.some(
                is_dense_category & (F.col("n") >= ANSWER_SHARE * F.col("n_answered"))
            ).alias("is_answer"),
        )
    )
    candidates_df = token_stats_df.filter((F.col("n_strict") > 1) & ~F.col("is_answer"))
    return sorted(
        row.word for row in candidates_df.filter(is_token_candidate).collect()
    )


def _infer_flag_mapping(
    token_counts_df: DataFrame, flags: Sequence[str], is_token_candidate: Column
) -> dict[str, int]:
    flag_tokens_df = token_counts_df.filter(
        F.col("column_name").isin(flags) & F.col("code").isNotNull()
    )
    totals_df = flag_tokens_df.groupBy("word", "code").agg(F.sum("n").alias("n"))
    return dict(
        sorted(totals_df.filter(is_token_candidate).select("word", "code").collect())
    )


def _infer_ranges(
    raw: DataFrame, measures: Sequence[str]
) -> dict[str, tuple[float, float]]:
    value = F.col("value")
    numeric_df = unpivot_as_string(raw, measures).withColumn(
        "value", finite_or_null(to_numeric(value))
    )
    p05, p50, p95 = (
        F.percentile_approx(value, [0.05, 0.5, 0.95], 1_000)[i] for i in range(3)
    )
    lower_bound = p50 - RANGE_MULTIPLIER * (p50 - p05)
    upper_bound = p50 + RANGE_MULTIPLIER * (p95 - p50)
    # If nearly all values are non-negative, treat negative values as sentinel codes such as -1.
    lower_bound = F.when(p05 >= 0, F.greatest(lower_bound, F.lit(0.0))).otherwise(
        lower_bound
    )
    bounds_df = numeric_df.groupBy("column_name").agg(
        lower_bound.alias("low"), upper_bound.alias("high")
    )
    in_range_value = F.when(value.between(F.col("low"), F.col("high")), value)
    with_bounds_df = numeric_df.join(F.broadcast(bounds_df), "column_name")
    ranges_df = with_bounds_df.groupBy("column_name").agg(
        F.min(in_range_value), F.max(in_range_value)
    )
    return {
        name: (low, high)
        for name, low, high in sorted(ranges_df.collect())
        if low != high
    }
