"""Test column expressions on edge cases. The malformed strings are synthetic test data."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_records
from txnlake.functions import csv_cells, geo, holders, measures, times
from txnlake.schemas import BIGINT, DOUBLE, INT
from txnlake.session import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against an ``{input: expected}`` dict, given the inputs' SQL types."""

    def assert_expression(expression, input_types: str, expected: dict) -> None:
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
        )
        input_df = create_small_dataframe(
            spark,
            (key if isinstance(key, tuple) else (key,) for key in expected),
            schema,
        )
        actual = collect_records(
            input_df.select(expression(*map(col, input_df.columns)).alias("value"))
        )
        assert {
            key: row["value"] for key, row in zip(expected, actual, strict=True)
        } == expected

    return assert_expression


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_timestamps_are_parsed_as_utc_regardless_of_session_timezone(check):
    valid = {
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.25": utc(2024, 2, 29, 23, 59, 59, 250_000),
        "2024-03-01 01:00:00+02:00": utc(2024, 2, 29, 23),
        "2024-03-01 10:30": utc(2024, 3, 1, 10, 30),
        "2024-03-01": utc(2024, 3, 1),
    }
    invalid = [
        None,
        "",
        "2024",
        "10:30",
        "now",
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "03/01/2024 10:00",
    ]
    check(times.utc_timestamp, "string", valid | dict.fromkeys(invalid))


def test_birth_dates_must_be_complete_iso_dates(check):
    valid = {"1990-06-15": date(1990, 6, 15), "1990-06-15 23:00:00": date(1990, 6, 15)}
    check(
        times.iso_date,
        "string",
        valid
        | dict.fromkeys([None, "1990", "1990-06", "1990-02-30", "1990-06-15 or so"]),
    )


def test_date_and_hour_round_down_before_and_after_epoch(check):
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    midnight = utc(2024, 3, 1)
    check(
        times.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), midnight: date(2024, 3, 1), None: None},
    )
    check(times.utc_hour, "timestamp", {pre_epoch: 23, midnight: 0, None: None})
    check(
        times.seconds_between,
        "timestamp timestamp",
        {(utc(1970, 1, 1), pre_epoch): -1, (pre_epoch, utc(1970, 1, 1)): 0},
    )


def test_calendar_attributes(check):
    leap_day = date(2024, 2, 29)
    check(times.date_key, "date", {leap_day: 20240229, None: None})
    check(times.month_label, "date", {leap_day: "2024-02", None: None})
    check(times.weekday_name, "date", {leap_day: "Thursday", None: None})


def test_age_uses_mean_year_length_not_birthdays(check):
    dob = date(2000, 3, 1)
    ages = {
        (date(2018, 3, 1), dob): 17,
        (date(2018, 3, 2), dob): 18,
        (date(2000, 2, 29), dob): -1,
    }
    check(holders.age_on, "date date", ages | {(dob, None): None})


def test_full_name_skips_nulls_and_keeps_blanks(check):
    names = {
        ("Ada", "Example"): "Ada Example",
        (None, "Example"): "Example",
        (None, None): "",
        (" A", ""): " A ",
    }
    check(holders.full_name, "string string", names)


def test_distance_is_null_for_invalid_coordinates(check):
    half_circumference = pytest.approx(math.pi * geo.EARTH_RADIUS_KM)
    valid = {
        (10, 20, 10, 20): 0,
        (0, 0, 0, 180): half_circumference,
        (90, 0, -90, 0): half_circumference,
    }
    invalid = [(999, 0, 0, 0), (0, 0, 0, -181), (0, None, 0, 0), (0, 0, math.nan, 0)]
    check(
        geo.distance_km, "double double double double", valid | dict.fromkeys(invalid)
    )


def test_bucket_lower_bound_is_inclusive(check):
    check(
        lambda value: measures.bucket_lower_bound(value, [0, 10]),
        "double",
        {-1.0: None, 0.0: 0, 9.99: 0, 10.0: 10, None: None},
    )


def test_cell_count_ignores_quoted_delimiters(check):
    check(
        csv_cells.cell_count,
        "string",
        {"a": 1, ",": 2, '"a,b",c': 2, '"a"",b",': 2, 'a"b,c"d': 2},
    )
    check(
        csv_cells.has_unclosed_quote,
        "string",
        {'a,"b': True, '"a""': True, '"a,""b"""': False, 'a"b': False},
    )


def test_cast_cell_accepts_only_plain_numbers(check):
    non_numeric_cases = dict.fromkeys(
        ["$12.5", "12,5", "n/a", "1f", "NaN", " 1", "0x1", None]
    )
    expected = {
        INT: {"+7": 7, "007": 7, "2147483648": None, "1.0": None},
        BIGINT: {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
        DOUBLE: {"-.5": -0.5, "1e2": 100.0, "3.": 3.0},
    }
    for data_type, numeric_cases in expected.items():
        check(
            lambda cell, data_type=data_type: csv_cells.cast_cell(cell, data_type),
            "string",
            numeric_cases | non_numeric_cases,
        )


def test_infers_narrowest_type_that_fits_all_values(spark):
    expected = {
        ("1", "-2147483648", None): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", ".5", "1e3"): "double",
        ("2024-02-29",): "date",
        ("2024-02-29", "2024-03-01 10:00:00"): "timestamp",
        ("2024-02-29", "2023-02-29"): "string",
        ("2024", "2024-02-29"): "string",
        ("1", " 2"): "string",
        ("1", "é"): "string",
        (None,): "string",
    }
    rows = [
        (case_id, cell)
        for case_id, column_values in enumerate(expected)
        for cell in column_values
    ]
    cells_df = create_small_dataframe(spark, rows, "at int, c string")
    actual = collect_records(
        cells_df.groupBy("at")
        .agg(csv_cells.inferred_type(col("c")).alias("kind"))
        .orderBy("at")
    )
    assert [row["kind"] for row in actual] == list(expected.values())
