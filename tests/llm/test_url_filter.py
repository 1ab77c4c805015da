"""Tests that captures are classified by the filter list entries valid at fetch time. All hosts and lists are synthetic."""

import random

from claimspark.llm.url_filter import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.helpers import assert_rows_equal, timestamp_at, create_df, collect_records
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp, expected boolean"

FILTER_LIST_ENTRIES = [
    ("spam", "Bad.example", "block", timestamp_at(10), None),
    ("spam", "bad.example", "block", timestamp_at(10), None),
    ("spam", "http://bad.example/", "remove", timestamp_at(20), None),
    ("spam", "bad.example", "remove", timestamp_at(30), None),
    ("spam", "*.bad.example", "block", timestamp_at(30), timestamp_at(40)),
    ("reviewed", "bad.example/news", "allow", timestamp_at(0), None),
    ("reviewed", "tie.example", "allow", timestamp_at(0), None),
    (None, "tie.example", "BLOCK", timestamp_at(0), None),
    ("hosts", "192.0.2.1", "block", timestamp_at(0), None),
    ("hosts", "expired.example", "block", timestamp_at(5), timestamp_at(5)),
    ("broken", None, "block", timestamp_at(0), None),
    ("broken", "good.example", "block", None, None),
    ("broken", "good.example", None, timestamp_at(0), None),
]


def test_builds_validity_intervals_from_entries(spark):
    assert_rows_equal(
        build_validity_intervals(create_df(spark, FILTER_LIST_ENTRIES, ENTRIES_SCHEMA)),
        [
            ("spam", "bad.example", "block", timestamp_at(10), timestamp_at(20)),
            ("spam", "bad.example", "block", timestamp_at(30), timestamp_at(40)),
            ("reviewed", "bad.example/news", "allow", timestamp_at(0), None),
            ("reviewed", "tie.example", "allow", timestamp_at(0), None),
            ("", "tie.example", "block", timestamp_at(0), None),
            ("hosts", "192.0.2.1", "block", timestamp_at(0), None),
        ],
    )


def test_classifies_captures_by_url_and_fetch_time(spark):
    blocked_by_time = {
        9.999999: False,
        10: True,
        19: True,
        20: False,
        30: True,
        40: False,
    }
    cases = [
        ("https://bad.example/", timestamp_at(time), blocked)
        for time, blocked in blocked_by_time.items()
    ]
    blocked_by_url = {
        " HTTPS://user:pw@WWW.Bad.Example.:8080/a?b=/news#c": True,
        "https://notbad.example/": False,
        "https://bad.example@good.example/bad.example": False,
        "https://m.bad.example//%6Eews/today?x": False,
        "https://bad.example/newsletter%": True,
        "https://" + "a." * 5000 + "bad.example" + "/b" * 50_000: True,
        "tie.example": True,
        "http://192.0.2.1/x": True,
        "http://10.192.0.2.1/x": False,
        "http://expired.example": False,
        "": False,
        None: False,
    }
    cases += [
        *((url, timestamp_at(15), blocked) for url, blocked in blocked_by_url.items()),
        ("bad.example", None, False),
        cases[1],
    ]
    captures_df = with_conflicting_columns(
        create_df(spark, cases, CAPTURES_SCHEMA), "blocked"
    )
    entries_df = create_df(spark, FILTER_LIST_ENTRIES, ENTRIES_SCHEMA)
    rows = collect_records(classify_captures(captures_df, entries_df))
    assert len(rows) == len(cases) and not [
        row["url"] for row in rows if row["blocked"] != row["expected"]
    ]
    assert [
        (row["list_name"], row["valid_to"])
        for row in rows
        if row["fetched_at"] == timestamp_at(30)
    ] == [("spam", timestamp_at(40))]
    assert_conflicting_columns_preserved(rows)
    allowed_rows = [
        (row["expected"], row["blocked"])
        for row in collect_records(drop_blocked(captures_df, entries_df))
    ]
    assert allowed_rows == [(False, "blocked") for case in cases if not case[2]]


def test_skewed_host_with_long_history_matches_change_log_replay(spark, no_broadcast):
    rng = random.Random(0)
    hosts = ["hot.example"] * 20 + [f"site{i}.example" for i in range(20)]
    change_log = {
        (rng.choice(hosts), rng.randrange(1000)): rng.choice(
            ["block", "allow", "remove"]
        )
        for _ in range(300)
    }

    def is_blocked_at(host: str, time: int) -> bool:
        prior_times = [
            listed_at
            for entry_host, listed_at in change_log
            if entry_host == host and listed_at <= time
        ]
        return bool(prior_times) and change_log[host, max(prior_times)] == "block"

    fetches = [
        (rng.choice(hosts), rng.choice([500, rng.randrange(1000)])) for _ in range(4000)
    ]
    cases = [
        (f"https://{host}/{page}", timestamp_at(time), is_blocked_at(host, time))
        for page, (host, time) in enumerate(fetches)
    ]
    entries_df = create_df(
        spark,
        [
            ("list", host, action, timestamp_at(time), None)
            for (host, time), action in change_log.items()
        ],
        ENTRIES_SCHEMA,
    )
    rows = collect_records(
        classify_captures(
            create_df(spark, cases, CAPTURES_SCHEMA), entries_df.drop("expires_at")
        )
    )
    assert len(rows) == len(cases) and all(
        row["blocked"] == row["expected"] for row in rows
    )


def test_empty_tables(spark):
    captures_df = create_df(
        spark, [("bad.example", timestamp_at(15), False)], CAPTURES_SCHEMA
    )
    entries_df = create_df(spark, FILTER_LIST_ENTRIES, ENTRIES_SCHEMA)
    assert [
        row["blocked"]
        for row in collect_records(classify_captures(captures_df, entries_df.limit(0)))
    ] == [False]
    assert not collect_records(classify_captures(captures_df.limit(0), entries_df))
