"""Tests for reports and data quality checks, using datasets small enough to verify by hand."""

from datetime import date

from tests.comparison import collect_tuples
from tests.feeds import CARD_NUMBER, at, create_history_df, create_live_df, transaction
from txnlake.functions.times import DAY, HOUR, MINUTE
from txnlake.plans.silver import first_arrivals, to_silver
from txnlake.plans.star import Star
from txnlake.plans.versions import build_profile_versions, with_profile_as_of
from txnlake.quality import accounting, timing
from txnlake.reports import places, star_reports, trends


def create_facts_df(spark, *rows: dict):
    """Build a facts DataFrame, assigning each transaction a unique ID."""
    return to_silver(
        create_history_df(
            spark, *(row | {"trans_num": str(index)} for index, row in enumerate(rows))
        )
    )


def fraud(seconds: int = 0, **overrides) -> dict:
    return transaction(None, seconds, is_fraud=1, **overrides)


def test_categories_are_ranked_by_fraud_count_using_first_category_per_merchant(spark):
    facts_df = create_facts_df(
        spark,
        fraud(merchant="Bakery", category="food"),
        fraud(merchant="Kiosk", category=None),
        fraud(merchant="Airline", category="travel"),
        fraud(DAY, merchant="Airline", category="food"),
        transaction(None, merchant="Florist", category="home"),
    )
    ranking_df = star_reports.rank_categories_by_fraud(
        Star.unstored(facts_df, facts_df)
    )
    assert ranking_df.collect() == [("travel", 2, 1), ("food", 1, 2), (None, 1, 2)]


def test_monthly_kpis_compare_only_with_previous_calendar_month(spark):
    facts_df = create_facts_df(
        spark, fraud(), transaction(None), fraud(31 * DAY), fraud(100 * DAY)
    )
    ratios = collect_tuples(
        trends.compute_monthly_kpis(facts_df), "trans_month", "fraud_rate_ratio"
    )
    assert ratios == [("2024-03", None), ("2024-04", 2.0), ("2024-06", None)]


def test_daily_trend_fills_gaps_and_uses_seven_day_rolling_window(spark):
    trend_df = trends.compute_daily_trend(
        create_facts_df(spark, fraud(), transaction(None, 8 * DAY))
    )
    days = collect_tuples(
        trend_df, "trans_date", "txn_count", "fraud_rate_7d", "running_fraud_amount"
    )
    assert [day[1:] for day in days] == [
        (1, 1.0, 10.0),
        *[(0, 1.0, 10.0)] * 6,
        (0, None, 10.0),
        (1, 0.0, 10.0),
    ]


def test_cube_distinguishes_nulls_from_rollups_and_counts_distinct_cards(spark):
    cube_df = trends.build_dashboard_cube(
        create_facts_df(
            spark, fraud(gender=None), fraud(), fraud(cc_num=CARD_NUMBER + 1)
        )
    )
    by_gender = collect_tuples(
        cube_df.filter("rolled_up >= 14"),
        "rolled_up",
        "gender",
        "txn_count",
        "card_count",
    )
    assert by_gender == [(14, "F", 2, 2), (14, None, 1, 1), (15, None, 3, 2)]


def test_merchant_spike_requires_low_or_empty_baseline(spark):
    facts_df = create_facts_df(
        spark, *(fraud(day * DAY) for day in (0, 28, 57) for _ in range(3))
    )
    assert collect_tuples(trends.detect_merchant_spikes(facts_df), "trans_date") == [
        (date(2024, 3, 1),),
        (date(2024, 4, 27),),
    ]


def test_grid_cells_floor_coordinates_and_do_not_wrap_at_antimeridian(spark):
    facts_df = create_facts_df(
        spark,
        *(
            fraud(merch_lat=0.0, merch_long=long)
            for long in (-0.1, 0.1, -180.0, 179.9, 999.0)
        )
    )
    assert collect_tuples(
        places.fraud_by_grid_cell(facts_df), "cell_x", "area_txns"
    ) == [(-360, 1), (-1, 2), (0, 2), (359, 1)]


def test_reverted_profile_creates_new_version_and_facts_join_as_of_transaction_time(
    spark,
):
    jobs = [None, "Baker", None, "Pilot", "Baker"]
    facts_df = create_facts_df(
        spark, *(transaction(None, day * DAY, job=job) for day, job in enumerate(jobs))
    )
    actual = collect_tuples(
        with_profile_as_of(facts_df, build_profile_versions(facts_df)),
        "trans_num",
        "version_no",
        "job",
    )
    assert [row[1:] for row in actual] == [
        (None, None),
        (1, "Baker"),
        (1, "Baker"),
        (2, "Pilot"),
        (3, "Baker"),
    ]


def test_merge_preview_assigns_first_matching_outcome(spark):
    facts_df = to_silver(
        create_history_df(
            spark, transaction("a", is_fraud=None), transaction("b"), transaction(None)
        )
    )
    updates = [transaction("a", is_fraud=None, job="Pilot"), transaction("b", amt=1.0)]
    live_df = create_live_df(spark, *updates, *map(transaction, ("b", "c", None)))
    outcomes = [
        row[2:]
        for row in collect_tuples(accounting.preview_merge_outcomes(live_df, facts_df))
    ]
    assert outcomes == [
        ("same", 10.0),
        ("conflict", 10.0),
        ("repeat", 10.0),
        ("insert", None),
        ("no_id", None),
    ]


def test_event_exactly_at_watermark_is_not_late(spark):
    duplicate = transaction("newest", event_enqueued_ts=at(MINUTE + 1))
    live_df = create_live_df(
        spark,
        transaction("newest"),
        transaction("edge", -MINUTE),
        transaction("late", -MINUTE - 1),
        duplicate,
    )
    assert collect_tuples(
        timing.evaluate_watermark_delays(live_df, [MINUTE, HOUR])
    ) == [(MINUTE, 3, 1, 1, 0, 1), (HOUR, 3, 1, 0, 0, 0)]


def test_gaps_and_completeness_use_arrival_times(spark):
    arrivals = (0, HOUR, DAY, 8 * DAY)
    live_df = create_live_df(
        spark,
        *(
            transaction(str(seconds), event_enqueued_ts=at(seconds))
            for seconds in arrivals
        )
    )
    assert collect_tuples(timing.find_arrival_gaps(live_df)) == [
        (at(HOUR), at(DAY), 23 * HOUR),
        (at(DAY), at(8 * DAY), 7 * DAY),
    ]
    assert collect_tuples(timing.completeness_per_day(first_arrivals(live_df))) == [
        (date(2024, 3, 1), 4, 0, 0, 0.5, 0.75, 0.75)
    ]
