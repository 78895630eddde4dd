"""Tests for point-in-time matching of captures against URL blocklists and allowlists. All hosts are synthetic."""

import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from tablewash.llm.url_lists import ACTIONS, judge_captures, validity_intervals
from tests.helpers import assert_rows_equal, make_df

CAPTURES_SCHEMA = "capture_id long, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)


def hour(n: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=n)


def reference_verdict(url: str, fetched_at: datetime, entries: list[tuple]) -> str:
    """Replay entries in order up to `fetched_at` and return the action of the most specific active matching rule."""
    history = sorted(
        (effective_at, ACTIONS.index(action), name, pattern)
        for name, pattern, action, effective_at in entries
        if effective_at <= fetched_at
    )
    state = {
        (name, pattern): ACTIONS[action_index]
        for _, action_index, name, pattern in history
    }
    parts = urlsplit(url)
    matches = [(0, 0, "unlisted")]
    for (_, pattern), action in state.items():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{parts.hostname}".endswith(f".{domain}")
            and parts.path.split("/")[1 : 1 + len(segments)] == segments
        )
        if is_match and action != "remove":
            matches.append((len(domain), len(segments), action))
    return max(matches)[2]


def test_builds_validity_intervals_within_and_across_days(spark):
    history = [
        ("block", 1),
        ("block", 1),
        ("allow", 5),
        ("remove", 5),
        ("remove", 100),
        ("BLOCK", 200),
    ]
    rows = [("ads", "HTTP://Ads.Test./x/", action, hour(n)) for action, n in history]
    rows += [
        (None, "b.test", "allow", hour(2)),
        ("ads", None, "block", hour(3)),
        ("ads", "c.test", "block", None),
    ]
    rows += [("ads", "ads.test/x", action, hour(3)) for action in (None, "unheard of")]
    expected = [
        ("block", hour(1), hour(5)),
        ("allow", hour(5), hour(100)),
        ("block", hour(200), None),
    ]
    expected = [
        *(("ads", "ads.test/x", *interval) for interval in expected),
        ("", "b.test", "allow", hour(2), None),
    ]
    assert_rows_equal(
        validity_intervals(make_df(spark, ENTRIES_SCHEMA, rows)), expected
    )


def test_matches_reference_on_random_histories_with_host_skew(spark):
    rng = random.Random(1)
    hosts = ["busy.a.test"] * 3 + ["a.test", "x.busy.a.test", "nota.test", "b.test"]
    paths = ["", "/ads", "/ads/new", "/adsx", "/Ads"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            hour(rng.randrange(0, 600, 4)),
        )
        for _ in range(300)
    ]
    urls = (
        f"https://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '/', '/1?x=/ads'])}"
        for _ in range(1_500)
    )
    captures = [
        (n, url, hour(rng.randrange(-20, 700) if n % 3 else 300))
        for n, url in enumerate(urls)
    ]
    verdicts_df = judge_captures(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    expected = [
        (n, reference_verdict(url, fetched_at, entries))
        for n, url, fetched_at in captures
    ]
    assert {verdict for _, verdict in expected} == {"block", "allow", "unlisted"}
    assert_rows_equal(verdicts_df.select("capture_id", "verdict"), expected)


def test_handles_edge_case_captures(spark):
    entries = make_df(
        spark,
        ENTRIES_SCHEMA,
        [("l", "bad.test", "block", hour(0)), ("l", "[::1]", "block", hour(0))],
    )
    cases = [
        (1, " HTTPS://good.test@WWW.Bad.Test.:8080/a#b", hour(0), "block"),
        (1, "https://bad.test@good.test/?u=http://bad.test", hour(0), "unlisted"),
        (None, "bad.test:80", hour(9_000), "block"),
        (2, "http://[::1]:80/", hour(1), "block"),
        (3, "http://" + "a." * 5_000 + "bad.test" + "/a" * 20_000, hour(1), "block"),
        (4, "http://bad.test", hour(-1), "unlisted"),
        (5, "http://bad.test", None, "undated"),
        *(
            (6, url, hour(1), "invalid_url")
            for url in (None, "", "http:///a", "not a url")
        ),
    ]
    captures = make_df(
        spark, f"{CAPTURES_SCHEMA}, verdict string", cases * 2
    ).withColumn("pattern", F.lit("clash"))
    assert_rows_equal(
        judge_captures(captures, entries).select(
            "capture_id", "url", "fetched_at", "verdict"
        ),
        cases,
    )


def test_intervals_span_day_boundaries_and_days_without_entries(spark):
    history = [
        ("p", "block", 23),
        ("p", "remove", 48),
        ("q", "allow", 24),
        ("q", "remove", 241),
        ("p", "block", 264),
    ]
    entries = [(name, "a.test", action, hour(n)) for name, action, n in history]
    expected = {
        22: "unlisted",
        24: "block",
        47: "block",
        48: "allow",
        150: "allow",
        240: "allow",
    }
    expected |= {241: "unlisted", 263: "unlisted", 264: "block", 90_000: "block"}
    captures = make_df(
        spark, CAPTURES_SCHEMA, [(n, "http://a.test", hour(n)) for n in expected]
    )
    verdicts_df = judge_captures(captures, make_df(spark, ENTRIES_SCHEMA, entries))
    assert_rows_equal(verdicts_df.select("capture_id", "verdict"), expected.items())
