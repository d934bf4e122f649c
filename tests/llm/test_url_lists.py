"""Tests for the point-in-time URL list join against a per-capture replay of the list entries."""

import random
import re
from datetime import datetime, timedelta

from marketlens.llm.url_lists import evaluate_captures, build_validity_intervals
from tests.llm.corpus import add_conflicting_columns

ENTRY_SCHEMA = """list_name string, pattern string, action string,
    effective_at timestamp_ntz, expires_at timestamp_ntz"""
CAPTURE_SCHEMA = "capture_id long, url string, fetched_at timestamp_ntz"


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight on a day with a DST gap in the test time zone."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def find_matching_rule(
    entries: list[tuple], host: str, path: str, fetched_at: datetime
) -> tuple:
    """Return the list name, pattern and action of the highest-priority rule as of `fetched_at`."""
    state = {}
    action_priority = ["remove", "allow", "block"].index
    for list_name, pattern, action, start, end in sorted(
        entries,
        key=lambda entry: (
            entry[3],
            action_priority(entry[2]),
            entry[4] or datetime.max,
        ),
    ):
        if start <= fetched_at:
            state[list_name, pattern] = (
                action if fetched_at < (end or datetime.max) else "remove"
            )
    candidates = [(0, 0, None, None, None)]
    for (list_name, pattern), action in state.items():
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and action != "remove":
            candidates.append((len(domain), len(pattern), action, list_name, pattern))
    *_, action, list_name, pattern = max(candidates)
    return list_name, pattern, action


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTPS://Bad.Example./ads/?x=1", "block", timestamp_at(0), None),
        ("spam", "bad.example/ads", "remove", timestamp_at(50), None),
        ("spam", "bad.example/ads", "allow", timestamp_at(70), timestamp_at(90)),
        ("spam", "bad.example/ads", "BLOCK", timestamp_at(70), timestamp_at(80)),
        *[("spam", "bad.example/ads", "block", timestamp_at(100), None)] * 2,
        (None, "bad.example/ads", "allow", timestamp_at(1), None),
        ("spam", "stale.example", "block", timestamp_at(5), timestamp_at(5)),
        *(
            ("spam", *invalid, None)
            for invalid in [
                (None, "block", timestamp_at(1)),
                ("a.example", None, timestamp_at(1)),
            ]
        ),
        *(
            ("spam", "bad.example/ads", *invalid, None)
            for invalid in [("block", None), ("maybe", timestamp_at(9))]
        ),
    ]
    intervals_df = build_validity_intervals(
        spark.createDataFrame(entries, ENTRY_SCHEMA)
    ).orderBy("valid_from")
    assert list(map(tuple, intervals_df.collect())) == [
        ("spam", "bad.example/ads", "block", timestamp_at(0), timestamp_at(50)),
        (None, "bad.example/ads", "allow", timestamp_at(1), None),
        ("spam", "bad.example/ads", "block", timestamp_at(70), timestamp_at(80)),
        ("spam", "bad.example/ads", "block", timestamp_at(100), None),
    ]


def test_decisions_match_replay_without_python_udfs(spark):
    rng = random.Random(6)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.test"]
    paths = ["", "/en", "/en/1", "/end", "/de/en"]
    timestamps = [timestamp_at(n / 2) for n in range(120)]
    entries = [
        (
            rng.choice(["spam", "malware"]),
            rng.choice(hosts) + rng.choice(paths[:3]),
            rng.choice(["block", "allow", "remove"]),
            rng.choice(timestamps),
            rng.choice([None, rng.choice(timestamps)]),
        )
        for _ in range(200)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(timestamps))
        for _ in range(600)
    ]
    captures += [captures[0]] * 300
    rows = [
        (capture_id, f"https://me@{host.upper()}:8080{path}?q=/en#top", fetched_at)
        for capture_id, (host, path, fetched_at) in enumerate(captures)
    ]
    result_df = evaluate_captures(
        spark.createDataFrame(rows, CAPTURE_SCHEMA),
        spark.createDataFrame(entries, ENTRY_SCHEMA),
    )
    actual = sorted(result_df.collect())
    decisions = [(row.list_name, row.pattern, row.action) for row in actual]
    assert decisions == [find_matching_rule(entries, *capture) for capture in captures]
    assert all(row.blocked == (row.action == "block") for row in actual)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    patterns = ["a.example", "10.0.0.1", "0.2", "[::1]"]
    entries_df = spark.createDataFrame(
        [("l", pattern, "block", timestamp_at(0), None) for pattern in patterns],
        ENTRY_SCHEMA,
    )
    blocked_urls = ["a.example" + "/x" * 50_000, "x." * 5000 + "a.example"]
    blocked_urls += ["//10.0.0.1", "ftp://[::1]:2"]
    unmatched_urls = [
        None,
        "",
        "http://",
        "not a url",
        "10.0.0.2",
        "http://b.test/a.example",
    ]
    rows = [(1, url, timestamp_at(0)) for url in blocked_urls * 2] + [
        (None, url, timestamp_at(0)) for url in unmatched_urls
    ]
    captures_df = spark.createDataFrame(
        [*rows, (None, "a.example", None)], CAPTURE_SCHEMA
    )
    captures_df = add_conflicting_columns(
        captures_df, "blocked pattern address at entry row rule _salt"
    )
    actual = evaluate_captures(
        captures_df,
        add_conflicting_columns(entries_df.drop("expires_at"), "entry next"),
    ).collect()
    assert len(actual) == len(rows) + 1
    assert all(
        row.blocked == (row.capture_id == 1) and row.address == "clash"
        for row in actual
    )
    assert not any(
        row.blocked
        for row in evaluate_captures(captures_df, entries_df.limit(0)).collect()
    )
    assert evaluate_captures(captures_df.limit(0), entries_df).count() == 0
