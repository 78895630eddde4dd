"""Point-in-time filtering of captured URLs against block and allow lists, as of each URL's fetch time.

A list is a history of timestamped entries. Each entry is valid until the next one for the same pattern,
and an as-of join matches each capture to the validity intervals that contain its fetch time.

Only built-in Spark functions are used. Windows and joins are split by day, so none holds a pattern's
full history, and the captures of high-volume hosts are salted to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.operators.lookup import salted_join, split_by_candidate_keys
from tablewash.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Entry actions in ascending order of precedence, which breaks ties between entries with the same timestamp.
REMOVE, ALLOW, BLOCK = ACTIONS = ("remove", "allow", "block")
UNLISTED = "unlisted"
INVALID_URL = "invalid_url"
UNDATED = "undated"

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)*+"  # optional scheme and userinfo
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?+(?=[/?#]|\s*+$)"  # host and optional port
    r"([^?#]*+)"  # path
)
_CAPTURE_COLUMNS = ("capture_id", "url", "fetched_at")
_RULE_KEY = ("list_name", "pattern")


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.trim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments in a pattern."""
    return (
        F.size(F.split(F.substring_index(pattern, "/", 1), r"\.")),
        F.size(F.split(pattern, "/")) - 1,
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to intervals: ``list_name``, ``pattern``, ``action``, ``valid_from``, ``valid_to`` (null if open).

    ``entries`` needs ``list_name``, ``pattern``, ``action`` and ``effective_at``. A pattern is a domain with
    an optional path, and also matches subdomains and subpaths. A null list name becomes the empty string.
    Entries without a host, a timestamp or one of the ``ACTIONS`` are ignored, and duplicates are removed.
    """
    labels = _host_labels(F.col("pattern"))
    precedence = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    valid_entries = entries.filter(
        (F.size(labels) > 0) & (precedence > 0) & F.col("effective_at").isNotNull()
    )
    changes = valid_entries.groupBy(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _build_pattern(labels, _path_segments(F.col("pattern"))).alias("pattern"),
        F.col("effective_at").alias("valid_from"),
    ).agg(F.max_by(F.lower("action"), precedence).alias("action"))
    changes = changes.withColumn("day", F.to_date("valid_from"))

    # A day's last interval ends at the first change on the next day that has changes.
    days = changes.groupBy(*_RULE_KEY, "day").agg(
        F.min("valid_from").alias("valid_from")
    )
    next_days = days.withColumn(
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy(*_RULE_KEY).orderBy("day")),
    )
    boundaries = changes.unionByName(
        next_days.filter("valid_from IS NOT NULL"), allowMissingColumns=True
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "day").orderBy("valid_from")
    )
    intervals = boundaries.select(
        *_RULE_KEY, "action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter(F.col("action") != REMOVE)


def _explode_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every ``pattern`` that would match it, up to the maximum pattern depth in the lists."""
    parsed = captures.withColumns(
        {"labels": _host_labels(F.col("url")), "segments": _path_segments(F.col("url"))}
    )
    exploded = (
        parsed.filter("size(labels) > 0 AND fetched_at IS NOT NULL")
        .withColumn(
            "n_labels",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
            ),
        )
        .withColumn(
            "n_segments",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
            ),
        )
    )
    pattern = _build_pattern(
        F.slice("labels", -F.col("n_labels"), "n_labels"),
        F.slice("segments", 1, "n_segments"),
    )
    return exploded.select(
        *_CAPTURE_COLUMNS,
        pattern.alias("pattern"),
        F.to_date("fetched_at").alias("day"),
    )


def _daily_intervals(intervals: DataFrame, probes: DataFrame) -> DataFrame:
    """Emit each interval for its start ``day`` and for each later day it covers that has a matching capture.

    For each rule, the probe days and the multi-day intervals (at most one starts per day) are merged in time
    order, and the latest interval is forward-filled. This avoids pairing a day with unrelated intervals.
    """
    first_day = F.to_date("valid_from")
    last_day = F.to_date("valid_to")
    multi_day = intervals.filter(last_day.isNull() | (last_day > first_day))
    interval = F.struct("action", "valid_from", "valid_to").alias("interval")
    fill_starts = multi_day.select(
        *_RULE_KEY, F.date_add(first_day, 1).alias("day"), interval
    )
    probe_days = (
        probes.select("pattern", "day")
        .distinct()
        .join(multi_day.select(*_RULE_KEY).distinct(), "pattern")
    )
    timeline = fill_starts.unionByName(probe_days, allowMissingColumns=True).withColumn(
        "is_needed", F.isnull("interval")
    )

    window = (
        Window.partitionBy(*_RULE_KEY)
        .orderBy("day", "is_needed")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "interval", F.last("interval", ignorenulls=True).over(window)
    )
    carried_forward = filled.filter("is_needed AND interval IS NOT NULL").select(
        *_RULE_KEY, "interval.*", "day"
    )
    carried_forward = carried_forward.filter(
        last_day.isNull() | (F.col("day") <= last_day)
    )
    return intervals.withColumn("day", first_day).unionByName(carried_forward)


@frees_scratch
def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per distinct ``capture_id``, ``url`` and ``fetched_at``, with the verdict as of that time.

    Intervals are start-inclusive and end-exclusive. Among the active entries that match a URL, the longest
    host takes precedence, then the longest path, then 'block' over 'allow', then the list whose name
    sorts last. Host matching is case-insensitive; path matching is case-sensitive.

    On a match, ``verdict`` is 'block' or 'allow', with that rule's ``list_name``, ``pattern``, ``valid_from``
    and ``valid_to``. Otherwise it is 'invalid_url' (no host), 'undated' (no fetch time) or 'unlisted'.
    Other columns of either input are ignored; see ``validity_intervals`` for the ``entries`` schema.
    """
    captures = captures.select(*_CAPTURE_COLUMNS)
    typed_entries = entries.withColumn(
        "effective_at",
        F.col("effective_at").cast(captures.schema["fetched_at"].dataType),
    )
    n_labels, n_segments = _pattern_depths(F.col("pattern"))
    intervals, max_depths = materialize_with_metrics(
        validity_intervals(typed_entries),
        "intervals",
        labels=F.max(n_labels),
        segments=F.max(n_segments),
    )
    probes, _ = split_by_candidate_keys(
        _explode_candidate_patterns(
            captures, max_depths["labels"] or 1, max_depths["segments"] or 0
        ),
        intervals,
        ["pattern"],
    )
    probes = materialize(probes.distinct(), "probes")

    fetched_at = F.col("fetched_at")
    is_active = (F.col("valid_from") <= fetched_at) & F.coalesce(
        fetched_at < F.col("valid_to"), F.lit(True)
    )
    matches = salted_join(
        probes, _daily_intervals(intervals, probes), ["pattern", "day"]
    ).filter(is_active)
    rule_columns = (*_RULE_KEY, "valid_from", "valid_to")
    rules = matches.select(
        *_CAPTURE_COLUMNS,
        F.struct(n_labels, n_segments, "action", *rule_columns).alias("rule"),
    )
    resolved = (
        captures.unionByName(rules, allowMissingColumns=True)
        .groupBy(*_CAPTURE_COLUMNS)
        .agg(F.max("rule").alias("rule"))
    )

    has_host = F.coalesce(F.size(_host_labels(F.col("url"))) > 0, F.lit(False))
    default_verdict = (
        F.when(~has_host, INVALID_URL)
        .when(fetched_at.isNull(), UNDATED)
        .otherwise(UNLISTED)
    )
    verdict = F.coalesce("rule.action", default_verdict).alias("verdict")
    return resolved.select(
        *_CAPTURE_COLUMNS,
        verdict,
        *(F.col("rule")[name].alias(name) for name in rule_columns),
    )
