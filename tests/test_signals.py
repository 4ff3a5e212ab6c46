"""Tests for fraud signal edge cases and the backtest that compares the signals."""

import math

import pytest

from tests.comparison import run_sql, collect_tuples
from tests.feeds import CARD_NUMBER, create_history_df, transaction
from txnlake.catalog import expected_sql
from txnlake.functions.times import DAY, HOUR
from txnlake.plans.facts import read_batch_facts
from txnlake.plans.silver import to_silver
from txnlake.signals import activity, jobs, networks


def create_facts_df(spark, *rows: dict):
    return to_silver(create_history_df(spark, *rows))


def test_huge_or_nan_amount_affects_trailing_sum_for_only_24_hours(spark):
    amounts = {
        0: 1e15,
        2 * DAY: math.nan,
        3 * DAY: 0.01,
        3 * DAY + 1: 0.02,
        4 * DAY: 5.0,
    }
    facts_df = create_facts_df(
        spark,
        *(
            transaction(str(seconds), seconds, amt=amount)
            for seconds, amount in amounts.items()
        ),
    )
    totals = [
        amount
        for _, amount in collect_tuples(
            activity.recent_card_activity(facts_df), "trans_ts", "amount_24h"
        )
    ]
    assert repr(totals) == repr([0.0, 0.0, math.nan, 0.01, 0.03])


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_trailing_sums_preserve_precision_across_magnitudes(request, session):
    amounts = {
        0: 1e20,
        DAY: 1e-12,
        DAY + 1: 1e300,
        3 * DAY: 1 / 3,
        **{3 * DAY + 900 * n: 1e-12 for n in range(1, 200)},
    }
    rows = (
        transaction(str(seconds), seconds, amt=amount)
        for seconds, amount in amounts.items()
    )
    actual = collect_tuples(
        activity.recent_card_activity(
            create_facts_df(request.getfixturevalue(session), *rows)
        ),
        "trans_ts",
        "amount_24h",
    )
    expected = [
        math.fsum(
            amount
            for seconds, amount in amounts.items()
            if 0 < window_end - seconds <= DAY
        )
        for window_end in amounts
    ]
    assert [total for _, total in actual] == pytest.approx(expected, rel=1e-12, abs=0)
    assert [total for _, total in actual[:3]] == [0.0, 1e20, 1e-12]


def test_distant_transactions_in_same_second_are_flagged_with_null_speed(spark):
    facts_df = create_facts_df(
        spark,
        transaction("a"),
        transaction("b", merch_lat=45.0),
        transaction("flown", HOUR),
    )
    assert collect_tuples(
        activity.too_fast_journeys(facts_df), "trans_num", "gap_seconds", "speed_kmh"
    ) == [("b", 0, None)]


def test_merchant_and_card_with_same_id_are_distinct_nodes(spark):
    node_id = str(CARD_NUMBER)
    facts_df = create_facts_df(
        spark,
        transaction("a", is_fraud=1),
        transaction("b", cc_num=CARD_NUMBER + 1, merchant=node_id),
    )
    risks = collect_tuples(
        networks.propagate_risk(facts_df, steps=2).filter(f"node = '{node_id}'"),
        "node_type",
        "risk",
    )
    assert risks == [("card", 1.0), ("merchant", 0.0)]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_backtest_reports_flagged_counts_and_recall_per_signal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = dict(
        collect_tuples(
            read_batch_facts(spark, data_dir).filter("is_fraud IN (0, 1)"),
            "trans_num",
            "is_fraud",
        )
    )
    signals = {
        "double_charge": jobs.double_charges,
        "impossible_travel": jobs.impossible_travel,
        "outsized_amount": jobs.card_amount_outliers,
        "third_charge_in_an_hour": jobs.card_velocity,
    }
    expected = []
    for rule, job in signals.items():
        rows = [
            row
            for row in run_sql(expected_sql(job), data_dir).to_pylist()
            if row.get("txns_1h", 2) >= 2
        ]
        flagged_labels = [
            labels[row["trans_num"]] for row in rows if row["trans_num"] in labels
        ]
        expected.append(
            (
                rule,
                len(flagged_labels),
                sum(flagged_labels),
                sum(flagged_labels) / sum(labels.values()),
            )
        )
    assert (
        collect_tuples(
            jobs.signal_backtest(spark, data_dir),
            "rule",
            "txn_count",
            "fraud_txns",
            "recall",
        )
        == expected
    )
