"""Tests that captures are evaluated against URL blocklists and allowlists as of their fetch time."""

import random
from datetime import UTC, datetime, timedelta

from spendlink.llm import queries
from spendlink.llm.url_lists import (
    ENTRY_SCHEMA,
    evaluate_captures,
    build_validity_intervals,
)
from tests.helpers import create_df, collect_sorted

CAPTURE_SCHEMA = "n int, url string, fetched_at timestamp"
ACTIONS = ["remove", "allow", "block"]


def timestamp_for_day(day: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)


def replay_log(
    entries: list[tuple], host: str, path: str, as_of: datetime | None
) -> tuple:
    """Replay the log up to ``as_of`` and return ``(blocked, list_name, pattern)`` for the most specific match."""
    min_time = timestamp_for_day(-(10**5))
    max_time = timestamp_for_day(10**6)
    state = {}
    as_of = as_of or max_time - timedelta(1)
    sorted_entries = sorted(
        (start or min_time, ACTIONS.index(a), end or max_time, n, p)
        for n, p, a, start, end in entries
    )
    for start, action, end, name, pattern in sorted_entries:
        if start <= as_of:
            state[name, pattern] = action if as_of < end else 0
    matches = [
        (pattern.count("."), pattern.count("/"), action, name, pattern)
        for (name, pattern), action in state.items()
        for domain, _, prefix in [f"{pattern}/".partition("/")]
        if action
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"/{prefix}")
    ]
    *_, action, name, pattern = max(matches, default=(0, None, None))
    return ACTIONS[action] == "block", name, pattern


def test_matches_log_replay_for_each_capture(spark, as_if_large, tmp_path):
    rng = random.Random(14)
    hosts = ["a.test", "m.a.test", "x.m.a.test", "ma.test", "b.test"]
    paths = ["", "/en", "/en/1", "/english"]

    def sample_timestamp() -> datetime | None:
        return rng.choices(
            [
                timestamp_for_day(10 * rng.randrange(40)),
                None,
                timestamp_for_day(-9_000),
                timestamp_for_day(90_000),
            ],
            [20, 1, 1, 1],
        )[0]

    patterns = [rng.choice(hosts) + rng.choice(paths) for _ in range(250)]
    entries = [
        (
            rng.choice("AB"),
            p,
            rng.choice(ACTIONS),
            sample_timestamp(),
            rng.choice([None, sample_timestamp()]),
        )
        for p in patterns
    ]
    captures = [
        (
            rng.choice(hosts),
            rng.choice(paths) + rng.choice(["", "/deeper/still"]),
            sample_timestamp(),
        )
        for _ in range(900)
    ]
    captures_df = create_df(
        spark,
        CAPTURE_SCHEMA,
        [
            (n, f"https://{h}{path}?q=/en", ts)
            for n, (h, path, ts) in enumerate(captures)
        ],
    )
    expected = [
        (n, *replay_log(entries, *capture)) for n, capture in enumerate(captures)
    ]
    assert 200 < sum(blocked for _, blocked, *_ in expected) < 700
    captures_df.write.parquet(str(tmp_path / "captures.parquet"))
    create_df(spark, ENTRY_SCHEMA, entries + entries[:20]).write.parquet(
        str(tmp_path / "url_lists.parquet")
    )
    result_df = queries.listed_captures(spark, str(tmp_path))
    assert collect_sorted(result_df, "n", "blocked", "list_name", "pattern") == expected


def test_entries_become_half_open_intervals(spark):
    entries = [
        ("spam", "HTTP://*.Velmo.Test/ads/", "Block", timestamp_for_day(1), None),
        ("spam", "velmo.test/ads", "remove", timestamp_for_day(5), None),
        (
            "spam",
            "velmo.test/ads",
            "block",
            timestamp_for_day(9),
            timestamp_for_day(12),
        ),
        ("spam", "velmo.test/ads", "allow", timestamp_for_day(9), None),
        ("spam", None, "block", timestamp_for_day(1), None),
        ("spam", "/no/host", "block", timestamp_for_day(1), None),
        ("spam", "other.test", None, timestamp_for_day(1), None),
    ]
    expected = [
        (
            "spam",
            "velmo.test/ads",
            "block",
            timestamp_for_day(start),
            timestamp_for_day(end),
        )
        for start, end in ((1, 5), (9, 12))
    ]
    assert (
        collect_sorted(
            build_validity_intervals(create_df(spark, ENTRY_SCHEMA, entries))
        )
        == expected
    )


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    # The username and password are dummy values.
    blocked_urls = [
        "velmo.test",
        " ftp://user:pw@WWW.Velmo.Test.:21/x#y",
        "//velmo.test?a",
        "velmo.test" + "/a" * 50_000,
    ]
    allowed_urls = [
        None,
        "",
        "http://",
        "http://velmo.test@other.test/",
        "http://other.test/velmo.test",
        "http://[::1]:80/",
    ]
    rows = [
        (n, url, timestamp_for_day(3))
        for n, url in enumerate(blocked_urls + allowed_urls)
    ] * 2
    captures = create_df(spark, CAPTURE_SCHEMA, rows).selectExpr(
        "*", "'old' AS blocked", "7 AS key", "8 AS found", "9 AS bucket"
    )
    entries = create_df(
        spark, ENTRY_SCHEMA, [(None, "velmo.test", "block", None, None)]
    )
    actual = collect_sorted(
        evaluate_captures(captures, entries), "n", "blocked", "key", "found", "bucket"
    )
    assert actual == sorted((n, n < len(blocked_urls), 7, 8, 9) for n, *_ in rows)
    assert evaluate_captures(captures, entries.limit(0)).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert evaluate_captures(captures.limit(0), entries).isEmpty()
