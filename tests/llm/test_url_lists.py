"""Test effective-dated URL blocklists and allowlists. All URLs are fictitious."""

from datetime import UTC, date, datetime, timedelta

from tests.comparison import collect_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from txnlake.llm.url_lists import apply_url_rules, build_validity_intervals
from txnlake.session import create_small_dataframe


def day(day_of_month: int | None) -> date | None:
    return day_of_month and date(2024, 1, day_of_month)


def create_entries_df(spark, *rows):
    schema = "list_name string, kind string, pattern string, action string, listed_on date, expires_on date"
    return create_small_dataframe(
        spark, [(*row[:4], day(row[4]), day(row[5])) for row in rows], schema
    )


def create_captures_df(spark, *rows):
    """Create page captures from ``(url, day of January)`` rows. Fractional days set the time of day."""
    start = datetime(2023, 12, 31, tzinfo=UTC)
    captures = [
        (page_id, url, days and start + timedelta(days))
        for page_id, (url, days, *_) in enumerate(rows)
    ]
    return create_small_dataframe(
        spark, captures, "page_id int, url string, fetched_at timestamp"
    )


def assert_kept_flags(spark, entries, *rows):
    result_df = apply_url_rules(
        create_captures_df(spark, *rows), create_entries_df(spark, *entries)
    )
    assert collect_tuples(result_df, "page_id", "kept") == [
        (page_id, kept) for page_id, (*_, kept) in enumerate(rows)
    ]


def test_builds_non_overlapping_validity_intervals(spark):
    entries_df = create_entries_df(
        spark,
        ("spam", "domain", "A.example", "block", 2, 20),
        ("spam", "domain", "a.example.", "remove", 5, None),
        ("spam", "domain", "a.example", "block", 8, 9),
        ("spam", "domain", "a.example", "block", 8, 10),
        ("spam", "domain", "a.example", "allow", 8, None),
        ("spam", "domain", "a.example", "allow", 12, None),
        ("spam", "domain", "b.example", "block", 7, 7),
        *[
            ("spam", *invalid_fields, None)
            for invalid_fields in [
                (None, "c.example", "block", 1),
                ("url", None, "block", 1),
            ]
        ],
        *[
            ("spam", "domain", "c.example", *invalid_fields, None)
            for invalid_fields in [(None, 1), ("warn", 1), ("block", None)]
        ],
    )
    expected = [
        (day(2), day(5), "block"),
        (day(8), day(10), "block"),
        (day(12), None, "allow"),
    ]
    assert (
        collect_tuples(
            build_validity_intervals(entries_df), "valid_from", "valid_to", "action"
        )
        == expected
    )


def test_applies_rules_as_of_capture_time_in_utc(cramped_spark):
    entries = [
        (None, "domain", "a.example", action, listed_on, expires_on)
        for action, listed_on, expires_on in [
            ("block", 2, None),
            ("remove", 5, None),
            ("block", 8, 10),
        ]
    ]
    kept_by_day = {
        1.9999: True,
        2: False,
        4.9999: False,
        5: True,
        8: False,
        9.9999: False,
        10: True,
        None: True,
    }
    assert_kept_flags(
        cramped_spark,
        entries,
        *(("http://a.example/", days, kept) for days, kept in kept_by_day.items()),
    )


def test_most_specific_active_rule_takes_precedence(spark):
    entries = [
        ("spam", "domain", "a.example", "block", 1, None),
        ("reviewed", "domain", "docs.a.example", "allow", 1, None),
        ("reviewed", "path", "a.example/open/", "allow", 3, None),
        ("takedown", "url", "https://a.example/open/x?v=1", "block", 1, None),
        ("reviewed", "domain", "tie.example", "allow", 1, None),
        ("abuse", "domain", "tie.example", "block", 1, None),
    ]
    assert_kept_flags(
        spark,
        entries,
        ("HTTPS://user:pw@WWW.A.Example.:8080/p#top", 5, False),
        ("http://nota.example/", 5, True),
        ("http://a.example.other.example/", 5, True),
        ("http://other.example/@a.example", 5, True),
        ("http://x.docs.a.example/", 5, True),
        ("a.example/open/x", 5, True),
        ("a.example/open/x", 2, False),
        ("http://a.example/opener", 5, False),
        ("http://a.example/open/x/?v=1#end", 5, False),
        ("http://a.example/open/x?v=2", 5, True),
        ("http://tie.example", 5, False),
        (f"http://{'x.' * 50_000}a.example/{'deep/' * 50_000}", 5, False),
    )


def test_preserves_malformed_and_duplicate_captures_and_input_columns(spark):
    pages_df = with_conflicting_columns(
        create_captures_df(
            spark, (None, 5), ("", 5), ("not a url", 5), ("http://a.example", 5)
        )
    )
    result_df = apply_url_rules(
        pages_df.union(pages_df),
        create_entries_df(
            spark, *[("spam", "domain", "a.example", "block", 1, None)] * 2
        ),
    )
    assert result_df.columns == [*pages_df.columns, "rule", "kept"]
    expected = [
        (page_id, *CONFLICTING_COLUMNS, page_id < 3)
        for page_id in (0, 0, 1, 1, 2, 2, 3, 3)
    ]
    assert collect_tuples(result_df.drop("url", "fetched_at", "rule")) == expected


def test_empty_tables(spark):
    assert_kept_flags(spark, [], ("http://a.example", 5, True))
    assert_kept_flags(spark, [("spam", "domain", "a.example", "block", 1, None)])
