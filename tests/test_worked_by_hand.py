"""Edge-case tests that run jobs on a few transactions and compare against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.comparison import collect_tuples
from tests.feeds import (
    CARD_NUMBER,
    add_to_feeds,
    make_history_rows,
    make_live_rows,
    at,
    transaction,
)
from txnlake.catalog import all_jobs
from txnlake.functions.times import DAY, HOUR

OTHER_CARD_NUMBER = CARD_NUMBER + 1
MERCHANT_NAME = "Corner Shop"
INVALID_TIMESTAMP = {"trans_date_trans_time": "soon"}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, history=(), live=()):
        return all_jobs()[name](
            spark,
            add_to_feeds(
                tmp_path,
                card_history=make_history_rows(history),
                card_live=make_live_rows(live),
            ),
        )

    return run_job


def fraud(trans_num: str, seconds: int = 0, **overrides) -> dict:
    return transaction(trans_num, seconds, is_fraud=1, **overrides)


def test_summary_counts_all_facts_but_averages_only_non_null_amounts(run):
    history = [transaction("a"), transaction("b", amt=30.0), fraud("c", amt=0.0)]
    live = [
        fraud("a"),
        fraud("c", amt=-4.0),
        fraud("d", amt=None),
        transaction("e", amt=None, is_fraud=None),
    ]
    assert collect_tuples(run("fraud_summary", history, live)) == [
        (0, 2, 20.0, 40.0),
        (1, 2, -4.0, -4.0),
        (None, 1, None, None),
    ]


def test_breakdown_uses_fact_timestamps_and_earliest_cardholder_record(run):
    history = [fraud("later", DAY, state="XX", amt=30.0), transaction("first", DAY - 1)]
    actual = collect_tuples(
        run("fraud_breakdown", history).filter(
            "attribute IN ('trans_hour', 'day_of_week', 'state')"
        )
    )
    assert actual == [
        ("day_of_week", "Friday", 1, 0, 10.0, 0.0, 0.0),
        ("day_of_week", "Saturday", 1, 1, 30.0, 30.0, 1.0),
        ("state", "TS", 2, 1, 40.0, 30.0, 0.5),
        ("trans_hour", "0", 1, 1, 30.0, 30.0, 1.0),
        ("trans_hour", "23", 1, 0, 10.0, 0.0, 0.0),
    ]


def test_top_merchants_break_ties_by_name_and_compute_share_over_all_merchants(run):
    history = [
        *(fraud(name, merchant=name) for name in "abcdefghijk"),
        fraud("x", merchant="k"),
        transaction("y", merchant="k"),
    ]
    expected = [
        ("grocery", rank, name, 1, 1, 10.0, 1 / 12)
        for rank, name in enumerate("abcdefghi", 2)
    ]
    assert collect_tuples(run("top_fraud_merchants", history)) == [
        ("grocery", 1, "k", 3, 2, 20.0, 2 / 12),
        *expected,
    ]


def test_distance_buckets_use_great_circle_distance(run):
    km_per_degree = 6371 * math.pi / 180
    km_north = {"a": 9.99, "b": 10.01, "c": 24.99}
    history = [
        transaction(name, merch_lat=40 + km / km_per_degree, merch_long=-100.0)
        for name, km in km_north.items()
    ]
    actual = collect_tuples(
        run("fraud_by_distance", [*history, fraud("d", merch_lat=90.01)])
    )
    assert actual == [
        (0, 1, 0, 0.0, approx(9.99)),
        (10, 2, 0, 0.0, approx(17.5)),
        (None, 1, 1, 1.0, None),
    ]


def test_amount_rule_uses_inclusive_integer_thresholds(run):
    history = [
        transaction("a", amt=0.5),
        fraud("b", amt=5.0),
        transaction("c", amt=5.99),
        fraud("d", amt=6.0),
    ]
    actual = collect_tuples(
        run("amount_rule_curve", [*history, transaction("e", is_fraud=None)])
    )
    assert actual == [
        (0.0, 4, 2, 11.0, 0.5, 1.0),
        (5.0, 3, 2, 11.0, 2 / 3, 1.0),
        (6.0, 1, 1, 6.0, 1.0, 0.5),
    ]


def test_card_summary_breaks_category_ties_and_skips_invalid_timestamps(run):
    history = [
        fraud("a", DAY - 1, category="travel"),
        transaction("b", DAY, merchant="Kiosk"),
    ]
    history += [
        transaction("c", category=None, **INVALID_TIMESTAMP),
        transaction("d", cc_num=OTHER_CARD_NUMBER, category=None, **INVALID_TIMESTAMP),
    ]
    assert collect_tuples(run("card_summary", history)) == [
        (CARD_NUMBER, 3, 30.0, 1, 10.0, 2, at(DAY - 1), at(DAY), 2, "grocery", 1),
        (OTHER_CARD_NUMBER, 1, 10.0, 0, 0.0, 1, None, None, 0, None, 2),
    ]


def test_profile_counts_blanks_and_code_points_and_ignores_nan_in_min_max(run):
    values = [
        (" ", math.nan, CARD_NUMBER),
        ("😀é", -2.0, OTHER_CARD_NUMBER),
        (None, 3.0, CARD_NUMBER),
        ("", None, CARD_NUMBER),
    ]
    profile_df = run(
        "column_profile",
        [transaction("a", job=job, amt=amt, cc_num=card) for job, amt, card in values],
    )
    assert collect_tuples(
        profile_df.filter(
            "column_name IN ('job', 'amt', 'cc_num') AND table_name = 'card_history'"
        ).drop("table_name")
    ) == [
        ("amt", 4, 1, 3, None, None, -2.0, 3.0),
        ("cc_num", 4, 0, 2, None, None, float(CARD_NUMBER), float(CARD_NUMBER)),
        ("job", 4, 1, 3, 2, 2, None, None),
    ]


def test_drift_applies_add_one_smoothing_to_bucket_shares(run):
    drift_df = run(
        "history_live_drift",
        [transaction("a", amt=9.99), transaction("b", amt=9.0)],
        map(transaction, "cdd"),
    )
    bucket_psi = approx(math.log(3) / 2)
    assert collect_tuples(
        drift_df.filter("attribute = 'amount'").drop("attribute")
    ) == [
        ("0", 2, 0, 0.75, 0.25, bucket_psi, approx(math.log(3))),
        ("10", 0, 2, 0.25, 0.75, bucket_psi, approx(math.log(3))),
    ]


def test_reconciliation_prefers_transaction_date_from_history(run):
    history = [
        transaction("same", amt=None),
        transaction("differs"),
        transaction("old"),
        transaction(None),
    ]
    live = [
        transaction("same", DAY, amt=None),
        transaction("differs", amt=1.0),
        transaction("differs"),
        transaction("new", DAY),
    ]
    assert collect_tuples(run("batch_stream_reconciliation", history, live)) == [
        (date(2024, 3, 1), 1, 0, 1, 1, 20.0, 1.0),
        (date(2024, 3, 2), 0, 1, 0, 0, 0.0, 10.0),
    ]


def test_conflicts_use_null_safe_comparison_and_ignore_exact_duplicates(run):
    history = [
        transaction("a"),
        transaction("a"),
        transaction("copy", amt=math.nan),
        transaction(None),
    ]
    live = [
        transaction("a", job=None, merchant=MERCHANT_NAME.lower()),
        transaction("copy", amt=math.nan),
        fraud(None),
    ]
    assert collect_tuples(run("duplicate_conflicts", history, live)) == [
        ("a", 2, 1, 2, "merchant,job")
    ]


def test_rejected_rows_report_first_matching_reason(run):
    history = [
        transaction("a", amt=0.0, cc_num=None),
        transaction("a"),
        transaction("b"),
        transaction("b", amt=None),
    ]
    assert collect_tuples(
        run("silver_rejects", [*history, transaction("c", cc_num=None, merchant=None)])
    ) == [
        (0, "a", 0.0, 0, "bad_amount", 0, True),
        (1, "a", 10.0, 0, "duplicate", 0, True),
        (3, "b", None, 0, "duplicate", 2, False),
        (4, "c", 10.0, 0, "no_card", 4, True),
    ]


def test_category_conflicts_count_fraud_misattributed_to_merchants_first_category(run):
    history = [
        fraud("a", 1),
        fraud("b", 2),
        transaction("c", 3),
        fraud("d", category=None),
        fraud("e", merchant="Kiosk"),
    ]
    expected = [
        (MERCHANT_NAME, "grocery", 3, 2, 0.75, None, 2),
        (MERCHANT_NAME, None, 1, 1, 0.25, None, 0),
    ]
    assert collect_tuples(run("merchant_category_conflicts", history)) == expected


def test_arrival_lag_of_exactly_one_hour_is_not_late(run):
    live = [
        transaction("a", -lag, event_enqueued_ts=at(0))
        for lag in (-1, 0, HOUR, HOUR + 1)
    ]
    actual = collect_tuples(
        run(
            "arrival_lag_report",
            live=[
                *live,
                transaction("b", event_enqueued_ts=at(HOUR), **INVALID_TIMESTAMP),
            ],
        )
    )
    assert actual == [
        (at(0), 4, 0, 1, 1, 0, HOUR + 1, HOUR + 1),
        (at(HOUR), 1, 1, 0, 0, None, None, None),
    ]


def test_card_exposure_window_covers_fourteen_days_before_first_fraud(run):
    visits = {MERCHANT_NAME: 0, "Too early": -1, "Same second": 14 * DAY}
    history = [
        transaction(name, seconds, merchant=name) for name, seconds in visits.items()
    ]
    history += [
        fraud("a", 14 * DAY),
        fraud("b", 15 * DAY),
        transaction("c", cc_num=OTHER_CARD_NUMBER),
    ]
    assert collect_tuples(run("common_points_of_purchase", history)) == [
        (MERCHANT_NAME, 1, 2, 0.5, at(0), at(0))
    ]


def test_gap_of_exactly_two_days_does_not_split_fraud_episode(run):
    history = [
        fraud("a"),
        fraud("b", 2 * DAY, merchant="Kiosk"),
        fraud("c", 4 * DAY + 1),
    ]
    assert collect_tuples(
        run(
            "fraud_episodes",
            [*history, transaction("d", 2 * DAY), transaction("e", 3 * DAY)],
        )
    ) == [
        (CARD_NUMBER, 1, at(0), at(2 * DAY), 2, 20.0, 2, 1),
        (CARD_NUMBER, 2, at(4 * DAY + 1), at(4 * DAY + 1), 1, 10.0, 1, 0),
    ]


def test_enrichment_uses_only_historical_data(run):
    live = [
        transaction("c", amt=50.0),
        transaction("c", amt=None),
        transaction("d", cc_num=OTHER_CARD_NUMBER, merchant=None),
    ]
    assert collect_tuples(
        run("stream_enrich", [transaction("a"), fraud("b", amt=30.0)], live)
    ) == [
        (0, "c", 50.0, 2, 20.0, 2.5, 2, 0.5),
        (1, "c", None, 2, 20.0, None, 2, 0.5),
        (2, "d", 10.0, 0, None, None, 0, None),
    ]
