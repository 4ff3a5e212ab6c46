"""Test cleaning rules, star schema loads and merges on small sets of hand-written transactions."""

import logging
import math
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.feeds import (
    CARD_NUMBER,
    at,
    csv_lines,
    create_history_df,
    create_live_df,
    create_messages_df,
    transaction,
    write_csv_files,
)
from txnlake import settings
from txnlake.functions.times import DAY
from txnlake.plans import pipelines
from txnlake.plans.daily_totals import DailyTotals
from txnlake.plans.incremental import IncrementalLoad
from txnlake.plans.merge import (
    merge_live,
    merge_stream_silver,
    repair_keys,
    upsert_live,
)
from txnlake.plans.pipelines import (
    StageFailedError,
    load_history,
    run_batch,
    run_hybrid,
)
from txnlake.plans.serving import count_view_rows, create_views
from txnlake.plans.silver import first_arrivals, to_silver
from txnlake.plans.star import Star
from txnlake.quality.star_checks import audit_facts
from txnlake.schemas import FACT
from txnlake.sources.lake import Lake
from txnlake.steps.jobs import merge_insert_only
from txnlake.streaming.consumer import backfill_stream_silver
from txnlake.streaming.runtime import Streams

NEW_CARD_NUMBER = CARD_NUMBER + 1


@pytest.fixture
def loaded(spark, lake) -> Lake:
    """Return a lake with a single fact, ``known``. The ``refund`` row is rejected during the history load."""
    load_history(
        create_history_df(spark, transaction("known"), transaction("refund", amt=-1.0)),
        lake,
    )
    return lake


def test_drops_transaction_when_first_occurrence_is_invalid(spark):
    history_df = create_history_df(
        spark,
        *(transaction("lost", amt=amount) for amount in (0.0, 5.0)),
        *(transaction("kept", amt=amount) for amount in (5.0, None)),
        *(transaction(None, amt=amount) for amount in (1.0, 2.0)),
    )
    assert collect_tuples(to_silver(history_df), "trans_num", "amt") == [
        ("kept", 5.0),
        (None, 1.0),
    ]


def test_keeps_row_with_nan_amount_and_invalid_timestamp(spark):
    history_df = create_history_df(
        spark, transaction("a", amt=math.nan, trans_date_trans_time="pending")
    )
    derived_columns = ("trans_ts", "trans_hour", "trans_date", "customer_age", "dob")
    assert collect_tuples(to_silver(history_df), *derived_columns) == [
        (None, None, None, None, date(1990, 6, 15))
    ]


def test_deduplication_without_row_id_keeps_earliest_record_in_any_input_order(spark):
    duplicates = [
        transaction("a", trans_date_trans_time=""),
        transaction("a", 5, amt=2.0),
        transaction("a", 5, amt=1.0),
    ]
    for rows in (duplicates, duplicates[::-1]):
        assert collect_tuples(
            to_silver(create_history_df(spark, *rows).drop("row_id")), "amt"
        ) == [(1.0,)]


def test_dimensions_use_earliest_row_and_facts_require_card_and_merchant(spark, lake):
    history_df = create_history_df(
        spark,
        transaction("later", DAY, job="Promoted", category="travel"),
        transaction("first", 0, job=None, category="home"),
        transaction("no card", cc_num=None, trans_date_trans_time=None),
        transaction("no merchant", 5, merchant=None),
    )
    assert load_history(history_df, lake) == {
        "fact_transaction": 2,
        "dim_customer": 2,
        "dim_merchant": 2,
        "dim_date": 3,
    }
    assert collect_tuples(
        Star.stored(lake).joined(), "trans_num", "job", "category", "day_of_week"
    ) == [
        ("first", None, "home", "Friday"),
        ("later", None, "home", "Saturday"),
    ]


def test_rebuild_with_new_members_preserves_surrogate_keys(spark, loaded):
    keys_before = collect_tuples(loaded.customers.read(), "cc_num", "customer_key")
    load_history(
        create_history_df(
            spark, transaction("a", cc_num=CARD_NUMBER - 1), transaction("b")
        ),
        loaded,
    )
    assert (
        collect_tuples(loaded.customers.read(), "cc_num", "customer_key")[1:]
        == keys_before
    )


def test_customer_keys_differ_between_lakes_and_are_stable_across_rebuilds(
    spark, tmp_path, configure
):
    configure(settings.KEY_SECRET, "")

    def load_and_collect_keys(lake_name: str) -> list[tuple]:
        lake = Lake(spark, str(tmp_path / lake_name))
        load_history(create_history_df(spark, transaction("a")), lake)
        return collect_tuples(
            Star.stored(lake).with_natural_keys(), "cc_num", "customer_key"
        )

    initial_keys, other_keys, rebuilt_keys = map(
        load_and_collect_keys, ["one", "other", "one"]
    )
    assert (
        initial_keys == rebuilt_keys != other_keys
        and initial_keys[0][0] == other_keys[0][0] == CARD_NUMBER
    )


def test_incremental_loads_match_full_load_regardless_of_arrival_order(spark, tmp_path):
    rng = random.Random(1)
    choices = {
        "amt": [0.0, 1.0, 2.0],
        "cc_num": [None, *range(CARD_NUMBER, CARD_NUMBER + 12)],
        "merchant": [None, *"ABCDEFGH"],
        "job": "xyz",
    }

    def generate_transaction() -> dict:
        overrides = {name: rng.choice(values) for name, values in choices.items()}
        return transaction(
            rng.choice([None, *"abcdefghijkl"]),
            rng.randrange(4) * 20 * DAY,
            **overrides,
        )

    incremental_lake, full_load_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("stepwise", "at_once")
    )
    load = IncrementalLoad(str(tmp_path / "landing"), incremental_lake)
    for file_index in range(3):
        write_csv_files(
            tmp_path / "landing",
            {f"{file_index}.csv": csv_lines(generate_transaction() for _ in range(15))},
        )
        load.run()
        load.extend_star()
    run_batch(load.landing_dir, full_load_lake)
    assert not load.changes.read().filter("NOT is_added").isEmpty()
    assert_same_rows(incremental_lake.silver.read(), full_load_lake.silver.read())
    for name, table in full_load_lake.gold().items():
        assert_same_rows(incremental_lake.gold()[name].read(), table.read())


def test_merge_is_insert_only_and_idempotent(spark, loaded):
    live_df = create_live_df(
        spark,
        transaction("known", amt=99.0),
        transaction("refund", amt=-1.0),
        transaction("stranger", 40 * DAY, cc_num=NEW_CARD_NUMBER, merchant="New Shop"),
        transaction("stranger", amt=99.0),
        transaction(None),
    )
    assert [merge_live(live_df, loaded), merge_live(live_df, loaded)] == [2, 0]
    assert collect_tuples(
        Star.stored(loaded).joined(), "trans_num", "amt", "cc_num", "date_key", "day"
    ) == [
        ("known", 10.0, CARD_NUMBER, 20240301, 1),
        ("refund", -1.0, CARD_NUMBER, 20240301, 1),
        ("stranger", 10.0, None, 20240410, None),
    ]


def test_merge_deduplicates_streaming_silver(spark, loaded):
    backfill_stream_silver(create_live_df(spark, transaction("a")), loaded)
    loaded.stream_silver.append(loaded.stream_silver.read())
    assert merge_stream_silver(loaded) == (1, 2)


def test_rerun_completes_partially_written_merge(spark, loaded, tmp_path):
    live_df = create_live_df(
        spark, transaction("march"), transaction("april", 40 * DAY)
    )
    merge_live(live_df, loaded)
    for file in tmp_path.rglob("month_key=202404/*.parquet"):
        file.unlink()
    assert merge_live(live_df, loaded) == 1
    assert collect_tuples(loaded.facts.read(), "trans_num") == [
        ("april",),
        ("known",),
        ("march",),
    ]


def test_inserts_late_arriving_members_with_attributes_and_preserves_existing(
    spark, loaded
):
    customers_before = collect_tuples(loaded.customers.read())
    live_df = create_live_df(
        spark,
        transaction("a", job="Promoted"),
        transaction("b", DAY, cc_num=NEW_CARD_NUMBER, dob="2000-01-01", merchant=None),
    )
    assert [merge_live(live_df, loaded, add_members=True) for _ in range(2)] == [2, 0]
    existing_customer, new_customer = collect_tuples(loaded.customers.read())
    assert [existing_customer] == customers_before and new_customer[:5] == (
        NEW_CARD_NUMBER,
        "Ada Example",
        "F",
        date(2000, 1, 1),
        24,
    )
    assert (loaded.merchants.read().count(), loaded.dates.read().count()) == (1, 2)


def test_repair_fills_only_null_keys_and_is_idempotent(spark, loaded):
    live_df = create_live_df(
        spark,
        transaction("a", cc_num=NEW_CARD_NUMBER),
        transaction("b", cc_num=None, merchant="New Shop"),
    )
    merge_live(live_df, loaded)
    unchanged_columns = [
        name for name in FACT.names if name not in ("customer_key", "merchant_key")
    ]
    facts_before = collect_tuples(loaded.facts.read(), *unchanged_columns)

    assert collect_tuples(repair_keys(live_df, loaded)) == [
        ("a", True, False),
        ("b", False, True),
    ]
    assert collect_tuples(repair_keys(live_df, loaded)) == [("b", False, False)]
    assert collect_tuples(loaded.facts.read(), *unchanged_columns) == facts_before
    assert collect_tuples(
        Star.stored(loaded).with_natural_keys(), "trans_num", "cc_num", "merchant"
    )[:2] == [
        ("a", NEW_CARD_NUMBER, "Corner Shop"),
        ("b", None, "New Shop"),
    ]


def test_upsert_updates_only_amount_and_label_from_latest_record(spark, loaded):
    live_df = create_live_df(
        spark,
        transaction("known", amt=1.0),
        transaction("known", 40 * DAY, amt=None, is_fraud=1),
    )
    assert collect_tuples(upsert_live(live_df, loaded)) == [
        ("known", "updated", 10.0, 0)
    ]
    assert upsert_live(live_df, loaded).isEmpty()
    assert collect_tuples(loaded.facts.read(), "trans_ts", "amt", "is_fraud") == [
        (at(0), None, 1)
    ]


def test_views_reflect_merges_and_upserts_without_refresh(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"))
    load_history(create_history_df(spark, transaction("known")), lake)
    assert create_views(lake, "serving_test") == create_views(lake, "serving_test")
    assert spark.table("serving_test.vw_fact_transaction").columns == FACT.names

    merge_live(create_live_df(spark, transaction("new")), lake)
    assert count_view_rows(spark, "serving_test")["vw_fact_transaction"] == 2
    upsert_live(create_live_df(spark, transaction("known", amt=5.0)), lake)
    assert collect_tuples(
        spark.sql("SELECT sum(amt) FROM serving_test.vw_fact_transaction")
    ) == [(15.0,)]


def test_audit_detects_duplicate_facts_and_orphaned_keys(loaded):
    loaded.facts.append(loaded.facts.read())
    loaded.merchants.overwrite(loaded.table("nothing", loaded.merchants.schema).read())
    failed_checks = collect_tuples(
        audit_facts(Star.stored(loaded)).filter("failed_rows > 0")
    )
    assert failed_checks == [("null_merchant_key", 2, 2), ("repeated_id", 2, 2)]


def test_totals_refresh_rewrites_only_partitions_with_new_facts(spark, lake, tmp_path):
    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("lake/marts/daily_merchant_totals/*/*.parquet"))

    daily_totals = DailyTotals(lake)
    daily_totals.rebuild(
        to_silver(create_history_df(spark, transaction("a"), transaction("b", DAY)))
    )
    initial_files = list_data_files()
    incoming_df = first_arrivals(
        create_live_df(
            spark,
            transaction("a"),
            transaction("c", DAY),
            transaction("d", trans_date_trans_time=None),
        )
    )
    assert daily_totals.add(incoming_df) == 2
    refreshed_files = list_data_files()
    assert [file.parent.name for file in initial_files & refreshed_files] == [
        "trans_date=2024-03-01"
    ]
    assert daily_totals.add(incoming_df) == 0 and list_data_files() == refreshed_files
    counts = collect_tuples(daily_totals.totals.read(), "trans_date", "txn_count")
    assert counts == [(date(2024, 3, 1), 1), (date(2024, 3, 2), 2), (None, 1)]


def test_totals_refresh_handles_sentinel_dates_and_restores_missing_partition(
    spark, lake, tmp_path
):
    daily_totals = DailyTotals(lake)
    daily_totals.rebuild(to_silver(create_history_df(spark, transaction("a"))))
    for file in tmp_path.rglob("trans_date=2024-03-01/*.parquet"):
        file.unlink()
    sentinel_dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    daily_totals.add(
        first_arrivals(
            create_live_df(
                spark,
                *(
                    transaction(day, trans_date_trans_time=day)
                    for day in sentinel_dates
                ),
            )
        )
    )
    assert [
        str(day) for (day,) in collect_tuples(daily_totals.totals.read(), "trans_date")
    ] == sorted([*sentinel_dates, "2024-03-01"])


def test_failed_stage_aborts_load_and_rerun_completes_it(
    spark, lake, tmp_path, monkeypatch, caplog
):
    csv_dir = write_csv_files(
        tmp_path / "in", {"a.csv": csv_lines([transaction("a"), transaction("b", DAY)])}
    )
    with monkeypatch.context() as patch, pytest.raises(StageFailedError) as exc_info:
        patch.setattr(pipelines, "to_silver", Mock(side_effect=OSError))
        run_batch(csv_dir, lake)
    assert exc_info.value.stage == "silver" and "silver stage failed" in caplog.text
    assert lake.bronze.exists() and not lake.facts.exists()

    with caplog.at_level(logging.INFO, "txnlake"):
        run_batch(csv_dir, lake)
    assert (
        "Bronze schema" in caplog.text
        and f"Wrote 2 rows to {lake.facts.path}" in caplog.text
    )
    baseline_lake = Lake(spark, str(tmp_path / "undisturbed"))
    run_batch(csv_dir, baseline_lake)
    assert_same_rows(Star.stored(lake).joined(), Star.stored(baseline_lake).joined())


def test_hybrid_rerun_restores_streamed_facts(spark, lake, tmp_path):
    lake.inbox.append_batch(
        create_messages_df(spark, transaction("a", amt=1.0), transaction("b")), 0
    )
    with pytest.raises(StageFailedError, match="bronze"):
        run_hybrid(str(tmp_path / "in"), Streams(lake))
    assert not lake.has_progress()

    csv_dir = write_csv_files(tmp_path / "in", {"a.csv": csv_lines([transaction("a")])})
    for _ in range(2):
        facts_df = spark.table(
            f"{run_hybrid(csv_dir, Streams(lake))}.vw_fact_transaction"
        )
        assert collect_tuples(facts_df, "trans_num", "amt") == [
            ("a", 10.0),
            ("b", 10.0),
        ]
