"""Tests for URL blocklists and allowlists. Hosts and lists are fictional, and timestamps are plain integers."""

import random

from axlework.execution import create_local_df
from axlework.llm.url_lists import apply_url_lists, build_validity_intervals
from tests.support import assert_same_rows, collect_tuples

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at int"


def judged(spark, captures, entries):
    pages_df = create_local_df(
        spark, captures, "page_id long, url string, fetched_at int"
    )
    conflicting_columns_df = pages_df.selectExpr(
        "*", "'mine' as fetch", "'mine' as pattern", "'mine' as blocked"
    )
    return apply_url_lists(
        conflicting_columns_df,
        create_local_df(spark, entries, ENTRIES_SCHEMA),
        allow_lists=["allowed"],
    )


def test_builds_half_open_validity_intervals_from_change_history(spark, both_plans):
    history = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 3),
        ("remove", 5),
        ("add", 7),
        ("remove", 7),
        ("add", 9),
    ]
    entries = [("spam", "HTTP://Bad.Example./x/", *change) for change in history]
    invalid_entries = [
        (None, "a.b", "add", 1),
        ("x", None, "add", 1),
        ("x", "a.b", None, 1),
        ("x", "a.b", "add", None),
    ]
    intervals_df = build_validity_intervals(
        create_local_df(
            spark,
            [*entries, *invalid_entries, ("spam", "/x", "add", 1)],
            ENTRIES_SCHEMA,
        )
    )
    assert_same_rows(
        collect_tuples(intervals_df),
        [("spam", "bad.example/x", 2, 5), ("spam", "bad.example/x", 9, None)],
    )


def test_most_specific_entry_at_fetch_time_takes_precedence(spark):
    entries = [
        ("spam", "bad.example", "add", 10),
        ("spam", "bad.example", "remove", 20),
        ("allowed", "bad.example/docs", "add", 15),
        ("spam", "x.bad.example", "add", 0),
        ("spam", "tie.example", "add", 0),
        ("allowed", "tie.example", "add", 0),
    ]
    cases = [
        ("https://bad.example/", 9, False, None),
        ("https://bad.example/", 10, True, "bad.example"),
        ("https://bad.example/", 20, False, None),
        (" HTTP://me:pw@WWW.BAD.EXAMPLE.:8080?a=/docs", 16, True, "bad.example"),
        ("https://notbad.example/bad.example", 16, False, None),
        ("https://bad.example@good.example/", 16, False, None),
        ("bad.example/docs/a#b", 14, True, "bad.example"),
        ("bad.example/docs/a#b", 15, False, "bad.example/docs"),
        ("bad.example/docsify", 15, True, "bad.example"),
        ("x.bad.example/docs", 15, True, "x.bad.example"),
        ("a." * 20_000 + "bad.example" + "/b" * 20_000, 15, True, "bad.example"),
        ("tie.example", 1, False, "tie.example"),
        ("bad.example", None, False, None),
        (None, 15, False, None),
        ("", 15, False, None),
    ]
    ids, cases = [*range(len(cases)), 1, None], [*cases, cases[1], cases[1]]
    result_df = judged(spark, [(n, *case[:2]) for n, case in zip(ids, cases)], entries)
    actual = collect_tuples(
        result_df.select("page_id", "url", "fetched_at", "blocked", "pattern")
    )
    assert_same_rows(actual, [(n, *case) for n, case in zip(ids, cases)])


def test_skewed_host_with_long_history_matches_sequential_replay(spark):
    rng = random.Random(3)
    hosts = ["hot.example"] * 5 + ["a.hot.example", "b.example", "c.example"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(hosts),
            rng.choice(["add", "remove"]),
            rng.randrange(200),
        )
        for _ in range(300)
    ]
    captures = [
        (n, rng.choice(hosts), rng.choice([100, rng.randrange(200)]))
        for n in range(1500)
    ]
    sorted_entries = sorted(entries, key=lambda entry: (entry[3], entry[2]))

    def count_active_entries(host, fetched_at):
        latest_actions = {
            entry[:2]: entry[2]
            for entry in sorted_entries
            if entry[3] <= fetched_at and f".{host}".endswith(f".{entry[1]}")
        }
        return list(latest_actions.values()).count("add")

    actual = collect_tuples(
        judged(spark, captures, entries).select("page_id", "active_entries", "blocked")
    )
    assert sorted(actual) == [
        (
            n,
            count_active_entries(host, fetched_at),
            count_active_entries(host, fetched_at) > 0,
        )
        for n, host, fetched_at in captures
    ]


def test_handles_empty_pages_or_entries(spark):
    assert collect_tuples(
        judged(spark, [(1, "a.example", 1)], []).select("blocked", "active_entries")
    ) == [(False, 0)]
    assert judged(spark, [], [("spam", "a.example", "add", 0)]).count() == 0
