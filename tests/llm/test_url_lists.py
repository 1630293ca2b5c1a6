"""Tests for validity intervals, and for point-in-time URL blocking against a per-capture replay of synthetic lists."""

import random
from datetime import UTC, datetime, timedelta

from panelflow.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.samples import make_df, uses_python_udf, with_conflicting_columns


def timestamp_for_day(day):
    return (
        None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def make_entries_df(spark, rows):
    timestamped_rows = [
        (*entry, timestamp_for_day(listed_day), timestamp_for_day(expiry_day))
        for *entry, listed_day, expiry_day in rows
    ]
    schema = "list_name STRING, pattern STRING, action STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"
    return make_df(spark, timestamped_rows, schema)


def make_captures_df(spark, rows):
    timestamped_rows = [
        (capture_id, url, timestamp_for_day(fetch_day))
        for capture_id, (url, fetch_day) in enumerate(rows)
    ]
    return make_df(
        spark, timestamped_rows, "id BIGINT, url STRING, fetched_at TIMESTAMP"
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [("l", "A.test/", "block", 0, None)] * 2 + [
        ("l", "a.test", "remove", 100, None)
    ]
    rows += [("l", "a.test", "block", 101, 103), ("l", "a.test", "remove", 101, None)]
    rows += [("l", "a.test", "allow", 400, None)]
    rows += [
        ("l", None, "block", 0, None),
        ("l", "b.test", None, 0, None),
        ("l", "b.test", "block", None, None),
    ]
    intervals = (
        build_validity_intervals(make_entries_df(spark, rows))
        .toArrow()
        .sort_by("valid_from")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in intervals] == [
        ("l", "a.test", "block", timestamp_for_day(0), timestamp_for_day(100)),
        ("l", "a.test", "block", timestamp_for_day(101), timestamp_for_day(103)),
        ("l", "a.test", "allow", timestamp_for_day(400), None),
    ]


def test_blocked_flags_match_list_history_replay(spark):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    history = []
    for _ in range(150):
        listed_day, pattern = 5 * rng.randrange(60), rng.choice(hosts[:4]) + rng.choice(
            paths
        )
        history.append(
            (
                rng.choice("lm"),
                pattern,
                rng.choice(ACTIONS),
                listed_day,
                rng.choice([None, listed_day + 20]),
            )
        )
    captures = [
        (rng.choice(hosts), rng.choice(paths), 5 * rng.randrange(-2, 70))
        for _ in range(600)
    ]

    def evaluate_capture(host, path, fetch_day):
        sorted_history = sorted(
            history,
            key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or 9999),
        )
        latest_entries = {
            entry[:2]: entry for entry in sorted_history if entry[3] <= fetch_day
        }
        matches = []
        for list_name, pattern, action, _, expiry_day in latest_entries.values():
            domain, slash, prefix = pattern.partition("/")
            matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{slash}{prefix}/"
            )
            if matches_url and action != "remove" and fetch_day < (expiry_day or 9999):
                matches.append(
                    (
                        pattern.count("."),
                        pattern.count("/"),
                        action == "allow",
                        list_name,
                        pattern,
                    )
                )
        *_, is_allowed, list_name, pattern = max(matches, default=(True, None, None))
        return not is_allowed, list_name, pattern

    captures_df = make_captures_df(
        spark,
        [
            (f"https://{host}{path}?x=/p", fetch_day)
            for host, path, fetch_day in captures
        ],
    )
    flagged_df = flag_blocked_captures(captures_df, make_entries_df(spark, history))
    assert [row[3:6] for row in sorted(flagged_df.collect())] == [
        evaluate_capture(*capture) for capture in captures
    ]
    assert not uses_python_udf(flagged_df)


def test_handles_edge_case_captures(spark):
    entries_df = make_entries_df(
        spark,
        [(None, "bad.test", "block", 0, None), ("l", "past.test/a", "block", 0, 10)],
    )
    blocked = [
        ("HTTP://user:pw@WWW.Bad.Test.:8080/", 0),
        ("bad.test", None),
        ("//bad.test" + "/x" * 50_000, 1),
    ]
    allowed = [
        (None, 1),
        ("", 1),
        ("http://bad.test@good.test/bad.test", 1),
        ("past.test/a", None),
        ("bad.test", -1),
    ]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, blocked + allowed),
        "blocked",
        "pattern",
        "capture",
        "original",
        "allows",
    )
    allowed_df = drop_blocked(
        captures_df.union(captures_df),
        with_conflicting_columns(entries_df, "period", "valid_from"),
    )
    assert allowed_df.columns == captures_df.columns
    assert sorted((row.id, row.blocked) for row in allowed_df.collect()) == sorted(
        [(capture_id, "theirs") for capture_id in range(3, 8)] * 2
    )
    unmatched_rows = flag_blocked_captures(captures_df, entries_df.limit(0)).collect()
    assert {(row.blocked, row.capture) for row in unmatched_rows} == {(False, "theirs")}
    assert (
        flag_blocked_captures(
            captures_df.limit(0), entries_df.drop("expires_at")
        ).collect()
        == []
    )
