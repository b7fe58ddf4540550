"""Test point-in-time URL filtering against the blocklist as of each fetch. All hosts and entries are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest

from shelflife.llm.url_filter import (
    ACTIONS,
    build_validity_intervals,
    with_url_verdicts,
)
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows_equal, assert_scalable, make_df

pytestmark = pytest.mark.usefixtures("native")

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp_ntz, expires_at timestamp_ntz"


def _day(offset_days):
    return datetime(2024, 1, 1) + timedelta(offset_days)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("https://Bad.Example/", "block", "spam", _day(1), None),
        ("bad.example", "allow", "tie", _day(1), None),
        ("bad.example", "remove", None, _day(3), None),
        ("bad.example", "block", "again", _day(5), _day(6)),
        ("bad.example", "block", "last", _day(8), None),
        ("bad.example", "block", "last", _day(8), None),
        ("bad.example", "unheard of", None, _day(9), None),
        ("bad.example", None, None, _day(9), None),
        ("bad.example", "remove", None, None, None),
        ("old.example", "block", "over before it began", _day(2), _day(2)),
        (None, "block", None, _day(1), None),
    ]
    assert_rows_equal(
        build_validity_intervals(make_df(spark, entries, ENTRIES_SCHEMA)),
        [
            ("bad.example", "block", "spam", _day(1), _day(3)),
            ("bad.example", "block", "again", _day(5), _day(6)),
            ("bad.example", "block", "last", _day(8), None),
        ],
    )


def test_handles_url_variants_and_edge_case_rows(spark):
    entries = [
        ("bad.example", "block", "spam", _day(1), None),
        ("bad.example/ok", "allow", None, _day(1), None),
    ]
    expected_verdicts = {
        "HTTP://user:made-up@WWW.Bad.Example.:8080?x=1": "blocked",
        "bad.example/okay": "blocked",
        "//bad.example//ok/page#top": "allowed",
        f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}": "blocked",
        "http://notbad.example/": "unlisted",
        "http://bad.example.org/": "unlisted",
        "http://bad.example@good.example/bad.example": "unlisted",
        "http://[::1]:80/": "unlisted",
        **dict.fromkeys([None, "", "https:///path"], "malformed"),
    }
    rows = [(page_id, url, _day(1)) for page_id, url in enumerate(expected_verdicts)]
    rows += [
        rows[0],
        (1, "zzz.example", _day(1)),
        (None, "bad.example", _day(1)),
        (99, "bad.example", None),
    ]
    verdicts_df = with_url_verdicts(
        with_clashing_columns(make_df(spark, rows, CAPTURES_SCHEMA)),
        make_df(spark, entries, ENTRIES_SCHEMA),
    )
    expected = [*expected_verdicts.items(), ("bad.example", "undated")]
    assert_rows_equal(verdicts_df.select("url", "verdict"), expected)
    assert_rows_equal(
        verdicts_df.filter("kept").select("verdict").distinct(),
        [("allowed",), ("unlisted",)],
    )


def test_path_normalization_prevents_blocklist_bypass(spark):
    patterns = (
        "a.example/bad",
        "a.example/x/../%7Eme",
        "a.example/c++",
        "a.example/%%32E/deep",
    )
    entries = [(pattern, "block", None, _day(1), None) for pattern in patterns]
    blocked_paths = [
        "/./bad",
        "/x/y/../../bad/z",
        "/../../bad",
        "/%62%61d",
        "/x/%2e%2E/bad",
        "/~me",
        "/c++",
        "/bad/100%",
    ]
    blocked_paths += ["/%%32E/deep", f"{'/x/..' * 20_000}/bad"]
    unlisted_paths = [
        "/bad/..",
        "/bad/../good",
        "/.../bad",
        "/bad%2Fx",
        "/%2562ad",
        "/%42ad",
        "/c%20%20",
        "/%zz%e9é%",
    ]
    rows = [
        (page_id, f"http://a.example{path}", _day(1))
        for page_id, path in enumerate(blocked_paths + unlisted_paths)
    ]
    verdicts_df = with_url_verdicts(
        make_df(spark, rows, CAPTURES_SCHEMA), make_df(spark, entries, ENTRIES_SCHEMA)
    )
    expected = [
        (url, "blocked" if page_id < len(blocked_paths) else "unlisted")
        for page_id, url, _ in rows
    ]
    assert_rows_equal(verdicts_df.select("url", "verdict"), expected)


def test_long_histories_with_host_skew_match_brute_force(cluster):
    rng = Random(1)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "b.example"]
    paths = ["", "/p", "/p/q", "/r"]
    entries = [
        (
            host + path,
            rng.choice(ACTIONS),
            "any",
            _day(day),
            rng.choice([None, _day(day + rng.randrange(9))]),
        )
        for host in hosts
        for path in paths[:3]
        for day in rng.choices(range(60), k=40 if host == hosts[0] else 4)
    ]
    fetched_hosts = rng.choices(hosts, [5, 1, 1, 1], k=900)
    captures = [
        (page_id, host, rng.choice(paths), _day(page_id % 70))
        for page_id, host in enumerate(fetched_hosts)
    ]

    def compute_expected_verdict(host, path, fetched_at):
        matching_hosts = sorted(
            (name for name in hosts if f".{host}".endswith(f".{name}")),
            key=len,
            reverse=True,
        )
        for pattern in (
            name + prefix
            for name in matching_hosts
            for prefix in reversed(paths)
            if path.startswith(prefix)
        ):
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[3] <= fetched_at
            ]
            latest_entry = max(
                history,
                key=lambda e: (e[3], -ACTIONS.index(e[1]), e[4] or datetime.max),
                default=None,
            )
            if (
                latest_entry
                and latest_entry[1] != "remove"
                and fetched_at < (latest_entry[4] or datetime.max)
            ):
                return f"{latest_entry[1]}ed", pattern
        return "unlisted", None

    captures_df = make_df(
        cluster,
        [
            (page_id, f"https://{host}{path}", fetched_at)
            for page_id, host, path, fetched_at in captures
        ],
        CAPTURES_SCHEMA,
    )
    verdicts_df = with_url_verdicts(
        captures_df, make_df(cluster, entries, ENTRIES_SCHEMA)
    )
    assert_scalable(verdicts_df)
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict", "pattern"),
        [
            (page_id, *compute_expected_verdict(*fields))
            for page_id, *fields in captures
        ],
    )


def test_handles_empty_captures_or_blocklist(spark):
    captures_df = make_df(spark, [(1, "a.example", _day(1))], CAPTURES_SCHEMA)
    entries_df = make_df(
        spark, [("a.example", "block", None, _day(0), None)], ENTRIES_SCHEMA
    )
    assert_rows_equal(
        with_url_verdicts(captures_df, entries_df.limit(0)).select("verdict"),
        [("unlisted",)],
    )
    assert_rows_equal(with_url_verdicts(captures_df.limit(0), entries_df), [])
