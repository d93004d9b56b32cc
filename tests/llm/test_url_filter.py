"""Tests for matching captures against the URL list entries active at fetch time."""

from datetime import UTC, date, datetime

from panelwise.llm.url_filter import apply_url_lists, build_validity_intervals
from tests.support import make_df, collect_sorted_rows

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def collect_verdicts(spark, entries, captures) -> list:
    rows = [(n, *capture) for n, capture in enumerate(captures)]
    verdicts = apply_url_lists(
        make_df(spark, rows, CAPTURES_SCHEMA), make_df(spark, entries, ENTRIES_SCHEMA)
    )
    return sorted(verdicts.collect(), key=lambda row: row.n)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("a", "HTTP://Bad.example./x/", "block", day(1), None)] * 2,
        ("a", "bad.example/x", "remove", day(5), None),
        ("a", "bad.example/x", "block", day(5), None),
        ("a", "bad.example/x", "allow", day(9), None),
        ("a", "bad.example/x", "block", day(9), day(11)),
        ("a", "bad.example/x", "block", day(9), day(12)),
        (None, "bad.example", "allow", day(2), None),
        ("a", "lapsed.example", "block", day(3), day(3)),
        *[("a", None, "block", day(1), None), ("a", "/x", "block", day(1), None)],
        *[
            ("a", "b.example", None, day(1), None),
            ("a", "b.example", "block", None, None),
        ],
    ]
    assert collect_sorted_rows(
        build_validity_intervals(make_df(spark, entries, ENTRIES_SCHEMA))
    ) == [
        (None, "bad.example", "allow", day(2), None),
        ("a", "bad.example/x", "block", day(1), day(5)),
        ("a", "bad.example/x", "block", day(9), day(12)),
    ]


def test_applies_entries_active_on_utc_fetch_date(cramped):
    entries = [
        ("a", "bad.example", "block", day(3), None),
        ("a", "bad.example", "remove", day(5), None),
        ("a", "bad.example", "block", day(7), day(8)),
    ]
    fetch_times = [
        datetime(2024, 1, n, hour, tzinfo=UTC) for n in range(1, 10) for hour in (0, 23)
    ] * 4
    rows = collect_verdicts(
        cramped, entries, [("http://bad.example/", ts) for ts in fetch_times]
    )
    assert [row.blocked for row in rows] == [ts.day in (3, 4, 7) for ts in fetch_times]


def test_most_specific_entry_takes_precedence(spark):
    entries = [
        (list_name, pattern, action, day(1), None)
        for list_name, pattern, action in [
            ("z", "bad.example", "block"),
            ("y", "bad.example", "block"),
            ("x", "bad.example", "allow"),
            ("x", "bad.example/docs", "allow"),
            ("x", "ads.bad.example", "block"),
        ]
    ]
    domain_blocked = (True, "y", "bad.example", 3)
    no_match = (False, None, None, 0)
    expected = {
        "https://User@WWW.Bad.Example.:8080/a?b=/docs#c": domain_blocked,
        "bad.example/docsets": domain_blocked,
        "http://" + "a." * 5000 + "bad.example" + "/b" * 5000: domain_blocked,
        "http://bad.example//docs/page": (False, "x", "bad.example/docs", 4),
        "http://ads.bad.example/docs": (True, "x", "ads.bad.example", 5),
        "http://notbad.example/": no_match,
        "http://bad.example@good.example/bad.example": no_match,
        **dict.fromkeys([None, "", "://", "%%% not a url"], no_match),
    }
    captures = [(url, datetime(2024, 2, 1, tzinfo=UTC)) for url in expected]
    rows = collect_verdicts(spark, entries, [*captures, ("bad.example", None)])
    actual = [(row.blocked, row.list_name, row.pattern, row.n_entries) for row in rows]
    assert actual == [*expected.values(), no_match]


def test_handles_empty_tables_and_conflicting_columns(spark):
    entries = make_df(
        spark, [("a", "bad.example", "block", day(1), None)], ENTRIES_SCHEMA
    )
    captures = make_df(
        spark, [(1, "bad.example", datetime(2024, 2, 1, tzinfo=UTC))], CAPTURES_SCHEMA
    )
    assert apply_url_lists(captures.limit(0), entries).count() == 0
    assert not apply_url_lists(captures, entries.limit(0)).first().blocked

    exprs = [
        "*",
        *(f"'mine' AS {name}" for name in ("blocked", "visit", "entry", "valid_to")),
    ]
    [row] = apply_url_lists(
        captures.selectExpr(exprs), entries.selectExpr(exprs)
    ).collect()
    assert row.blocked is True and row.visit == row.entry == row.valid_to == "mine"
