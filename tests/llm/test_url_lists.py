import random

import pytest
from pyspark.sql.functions import bool_or, count

from tests.building import at, make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import collect_column, with_extra_columns
from tillflow.llm.url_lists import ENTRIES_SCHEMA, filter_urls, build_validity_intervals

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def brute_force_match(host, path, fetched_at, entries):
    latest_entries = {}
    for list_name, pattern, action, effective_at, expires_at in sorted(
        entries, key=lambda e: (e[3], e[2], e[4] or at(10**6))
    ):
        if effective_at <= fetched_at:
            latest_entries[list_name, pattern] = action, expires_at
    matches = []
    for (list_name, pattern), (action, expires_at) in latest_entries.items():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"/{prefix}/" if prefix else "/"
        )
        if (
            is_match
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            matches.append((len(domain), len(prefix), action, list_name, pattern))
    return max(matches, default=(None,) * 5)[2:]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_point_in_time_filtering_matches_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]

    def make_random_entry():
        effective_seconds = rng.randrange(30)
        action = rng.choice(["block", "block", "allow", "remove"])
        expires_at = rng.choice([None, at(effective_seconds + rng.randrange(12))])
        return (
            rng.choice("mn"),
            rng.choice(hosts[:3]) + rng.choice(paths[:3]),
            action,
            at(effective_seconds),
            expires_at,
        )

    entries = [make_random_entry() for _ in range(90)]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), at(rng.randrange(35)))
        for _ in range(400)
    ]
    captures = [
        (page_id, f"https://{host}{path}", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(fetches)
    ]
    result_df = filter_urls(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    expected = [
        (page_id, *brute_force_match(*fetch, entries))
        for page_id, fetch in enumerate(fetches)
    ]
    assert (
        collect_sorted_rows(result_df, "page_id", "action", "list_name", "pattern")
        == expected
    )


def test_builds_non_overlapping_validity_intervals(spark):
    history = [
        ("block", 0, None),
        ("block", 0, None),
        ("allow", 10, 15),
        ("block", 20, None),
        ("remove", 20, None),
    ]
    history += [("BLOCK", 30, None), ("shrug", 40, None), (None, 41, None)]
    entries = [
        (
            None,
            "A.test.",
            action,
            at(effective_seconds),
            expiry_seconds and at(expiry_seconds),
        )
        for action, effective_seconds, expiry_seconds in history
    ]
    entries += [
        ("m", host, "block", effective_at, None)
        for host, effective_at in [(None, at()), ("", at()), ("a.test", None)]
    ]
    intervals_df = build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries))
    assert collect_sorted_rows(
        intervals_df, "valid_from", "valid_to", "action", "pattern"
    ) == [
        (at(0), at(10), "block", "a.test"),
        (at(10), at(15), "allow", "a.test"),
        (at(30), None, "block", "a.test"),
    ]


def test_normalizes_urls_before_matching(spark):
    blocked_by_url = {
        " HTTPS://me@WWW.Bad.test.:8080?x#y": True,
        "bad.test/page": True,
        "http://bad.test@good.test/": False,
        "http://good.test/?next=//bad.test": False,
        "http://good.test//%41ds/1": True,
        "http://good.test/adsense%zz": False,
        "http://192.0.2.1/": True,
        "http://198.51.2.1/": False,
        "http://[2001:db8::1]:80/": True,
        f"http://{'sub.' * 5000}bad.test{'/deep' * 5000}": True,
    }
    patterns = ["bad.test", "good.test/ads/", "192.0.2.1", "2.1", "[2001:db8::1]"]
    entries_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [("m", pattern, "block", at(0), None) for pattern in patterns],
    )
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(page_id, url, at(0)) for page_id, url in enumerate(blocked_by_url)],
    )
    assert collect_column(
        filter_urls(captures_df, entries_df), "blocked", "page_id"
    ) == list(blocked_by_url.values())


def test_handles_edge_case_rows(strained):
    rows = [
        (1, None, at(1)),
        (2, "", at(1)),
        (3, "a.test", None),
        *[(None, "a.test", at(1))] * 30,
    ]
    captures_df = with_extra_columns(
        make_df(strained, CAPTURES_SCHEMA, rows),
        "blocked",
        "pattern",
        "capture",
        "time",
    )
    entries_df = with_extra_columns(
        make_df(strained, ENTRIES_SCHEMA, [(None, "a.test", "block", at(0), None)]),
        "valid_from",
    )
    counts_df = (
        filter_urls(captures_df, entries_df)
        .groupBy("page_id", "blocked", "pattern", "listed_since", "time")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (None, True, "a.test", at(0), "clutter", 30),
        *((page_id, False, None, None, "clutter", 1) for page_id in (1, 2, 3)),
    ]
    assert filter_urls(captures_df, entries_df.limit(0)).agg(
        count("*"), bool_or("blocked")
    ).first() == (33, False)
    assert filter_urls(captures_df.limit(0), entries_df).count() == 0
