import random
from datetime import datetime, timedelta, timezone

from mirqam.llm.url_filter import ACTIONS, apply_url_rules, build_validity_intervals
from tests.llm.corpus import uses_python_udf, with_clashing_columns
from tests.support import assert_rows_equal, count_shuffles

FILTER_ENTRY_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset):
    return (
        None
        if offset is None
        else datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(offset)
    )


def create_filter_entries(table, *entries):
    return table(
        [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries],
        FILTER_ENTRY_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(table):
    entries_df = create_filter_entries(
        table,
        ("a.example", "block", "spam", 1, None),
        ("a.example", "block", "spam", 1, None),
        ("https://A.example./", "remove", None, 5, None),
        ("*.a.example", "BLOCK", "malware", 8, 10),
        ("a.example", "allow", "cleared", 8, None),
        ("b.example//x/", "allow", None, 2, None),
        ("c.example", "block", "expired at once", 3, 3),
        *[(None, "block", "", 1, None), ("", "block", "", 1, None)],
        *[("d.example", None, "", 1, None), ("d.example", "block", "", None, None)],
    )
    expected = [
        ("a.example", "block", "spam", day(1), day(5)),
        ("a.example", "block", "malware", day(8), day(10)),
        ("b.example/x", "allow", None, day(2), None),
    ]
    assert_rows_equal(
        build_validity_intervals(with_clashing_columns(entries_df)), expected
    )


def test_results_match_point_in_time_changelog_replay(table, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    hosts = ["hot.example"] * 5 + [
        "www.hot.example",
        "a.b.cold.example",
        "cold.example",
        "x.test",
    ]
    paths = ["", "", "/a", "/a/b", "/ab", "/a/b/c"]
    entries = {
        (rng.choice(hosts[:-1]), rng.choice(paths[:-1]), rng.randrange(100)): (
            rng.choice(ACTIONS),
            rng.choice([None, None, rng.randrange(120)]),
        )
        for _ in range(60)
    }
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-5, 110))
        for _ in range(3000)
    ]
    expected = []
    for page_id, (host, path, fetch_day) in enumerate(captures):
        snapshot = {
            key[:2]: entries[key] for key in sorted(entries) if key[2] <= fetch_day
        }
        matching_rules = [
            (len(domain), len(prefix), domain + prefix, action)
            for (domain, prefix), (action, expiry) in snapshot.items()
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(f"{prefix}/")
            if action != "remove" and (expiry is None or fetch_day < expiry)
        ]
        *_, pattern, action = max(matching_rules, default=(None, None))
        expected.append((page_id, action == "block", pattern))

    rows = [
        (n, f"https://{host}{path}?q=1", day(t))
        for n, (host, path, t) in enumerate(captures)
    ]
    changelog = [
        (d + p, action, "test", t, expiry)
        for (d, p, t), (action, expiry) in entries.items()
    ]
    result_df = apply_url_rules(
        table(rows, CAPTURE_SCHEMA), create_filter_entries(table, *changelog)
    )
    assert not uses_python_udf(result_df)
    assert_rows_equal(result_df.select("page_id", "blocked", "pattern"), expected)


def test_handles_edge_case_urls_and_captures(table):
    # The username and password are synthetic test data.
    blocked = [
        " HTTP://user:pw@WWW.Bad.Example.:8080/x#y",
        "bad.example",
        "//bad.example?x=/y",
        "http://good.example@bad.example/",
        "http://[2001:db8::1]:80/",
        "http://192.0.2.1/",
        "http://" + "a." * 5000 + "bad.example" + "/p" * 50_000,
    ]
    allowed = [
        None,
        "",
        "no url",
        "http://notbad.example",
        "http://ok.example/@bad.example",
    ]
    allowed += [
        "http://bad.example.org",
        "http://bad.example@ok.example",
        "http://10.192.0.2.1",
    ]
    rows = [(1, url, day(1)) for url in blocked * 2] + [
        (None, url, day(1)) for url in allowed
    ]
    rows += [(None, "http://bad.example", None), (None, "http://bad.example", day(-1))]
    patterns = ["bad.example", "[2001:db8::1]", "192.0.2.1"]
    entries_df = create_filter_entries(
        table, *[(pattern, "block", "spam", 0, None) for pattern in patterns]
    )
    captures_df = with_clashing_columns(table(rows, CAPTURE_SCHEMA))
    result_df = apply_url_rules(captures_df, entries_df.drop("expires_at"))
    assert result_df.columns[: len(captures_df.columns)] == captures_df.columns
    expected = [(url, page_id == 1, "host", "_rule") for page_id, url, _ in rows]
    assert_rows_equal(result_df.select("url", "blocked", "host", "_rule"), expected)


def test_handles_empty_entries_or_captures(table):
    captures_df = table([(1, "http://a.example", day(1))], CAPTURE_SCHEMA)
    assert_rows_equal(
        apply_url_rules(captures_df, create_filter_entries(table)).select("blocked"),
        [(False,)],
    )
    entries_df = create_filter_entries(table, ("a.example", "block", "", 0, None))
    assert apply_url_rules(table([], CAPTURE_SCHEMA), entries_df).isEmpty()


def test_heavily_duplicated_captures_are_not_shuffled(table, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    blocked_by_capture = {
        ("http://bad.example", "2025-02-01"): True,
        ("http://ok.example", "2025-02-01"): False,
        ("http://bad.example", "no date"): False,
        ("http://bad.example", None): False,
        (None, "2025-02-01"): False,
        (None, None): False,
    }
    captures_df = table(list(blocked_by_capture) * 500, "url string, fetched_at string")
    result_df = apply_url_rules(
        captures_df,
        create_filter_entries(table, ("bad.example", "block", "spam", 0, None)),
    )
    assert count_shuffles(result_df) == 0
    expected = [
        (*capture, blocked, 500) for capture, blocked in blocked_by_capture.items()
    ]
    assert_rows_equal(
        result_df.groupBy("url", "fetched_at", "blocked").count(), expected
    )
