"""Test that streams produce the same tables regardless of batch boundaries, restarts and crashes."""

import os
import time
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from pathlib import Path

import pytest

from tests.ahead import started_ahead
from tests.awkward import generate_edge_case_feeds
from tests.comparison import assert_matches_sql, collect_records, collect_tuples
from tests.crashes import delete_last_commits
from tests.feeds import add_to_feeds, make_live_rows, make_message_rows, transaction
from txnlake import settings
from txnlake.catalog import all_jobs, expected_sql, load_sql
from txnlake.functions.times import DAY
from txnlake.operators.parallelism import default_task_count
from txnlake.plans.star import Star
from txnlake.sources.feeds import live_table, message_table
from txnlake.sources.lake import Lake
from txnlake.streaming import jobs

NUM_BATCHES = 3

UPSERT_JOBS = (
    "stream_card_sessions",
    "stream_velocity_alerts",
    "stream_card_totals",
    "stream_fraud_metrics",
)
RESUMABLE_JOBS = (
    *UPSERT_JOBS,
    "stream_charges_after_fraud",
    "stream_closed_windows",
    "stream_consumer",
    "stream_dead_letters",
    "stream_enrich",
    "stream_silver",
    "stream_silver_full_clean",
    "stream_bronze",
)


def run_batches_with_crash(job, spark, base_dir: Path):
    """Run a job after each input batch, simulating a crash after the second; return the result and feed directory."""
    feeds = generate_edge_case_feeds(seed=1)
    data_dir = add_to_feeds(base_dir / "feeds", card_history=feeds["card_history"])
    for batch_index in range(NUM_BATCHES):
        batch_rows_by_feed = {
            name: rows[
                len(rows)
                * batch_index
                // NUM_BATCHES : len(rows)
                * (batch_index + 1)
                // NUM_BATCHES
            ]
            for name, rows in feeds.items()
            if name in ("card_live", "card_messages")
        }
        add_to_feeds(base_dir / "feeds", **batch_rows_by_feed)
        result_df = job(spark, data_dir, str(base_dir / "lake"))
        if batch_index == 1:
            delete_last_commits(base_dir / "lake")
    return result_df, data_dir


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("resumed")

    def check_resume(name: str, tables: str) -> None:
        session = spark.newSession()
        if tables == "large":
            session.conf.set(settings.FILE_BYTES.key, 1)
            session.conf.set(settings.MAX_BROADCAST_BYTES.key, 2000)
        job = all_jobs()[name]
        result_df, data_dir = run_batches_with_crash(
            job, session, base_dir / tables / name
        )
        assert_matches_sql(result_df, expected_sql(job), data_dir)

    with started_ahead(request, check_resume) as futures:
        yield futures


@pytest.fixture(scope="module")
def replayed(request, spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("replayed")

    def check_replay(name: str) -> None:
        session = spark.newSession()
        lake = Lake(session, str(base_dir / name))
        get_source_table, target_table = (
            (message_table, lake.inbox)
            if name == "stream_consumer"
            else (live_table, lake.stream_bronze)
        )
        batch_bytes = get_source_table(session, awkward_dir).size_bytes() // 2
        session.conf.set(
            settings.BATCH_BYTES_PER_TASK.key,
            batch_bytes // default_task_count(session) - 1,
        )
        job = all_jobs()[name]
        for _ in range(2):
            assert_matches_sql(
                job(session, awkward_dir, lake.root), expected_sql(job), awkward_dir
            )
            assert target_table.next_batch_id() == 3

    with started_ahead(request, check_replay) as futures:
        yield futures


@pytest.mark.parametrize(
    "name",
    ["stream_silver", "stream_consumer", "stream_closed_windows", "stream_card_totals"],
)
def test_multi_batch_backlog_is_replayed_in_order_exactly_once(replayed, name):
    replayed[name,].result()


def test_reload_recovery_keeps_earliest_duplicate_when_periods_span_multiple_batches(
    spark, tmp_path, configure
):
    def make_message(trans_num: str, offset_hours: int | None, amt: float) -> dict:
        (message,) = make_message_rows(
            [transaction(trans_num, amt=amt, is_fraud=int(amt > 1))]
        )
        return message | {
            "enqueued_time": (
                None
                if offset_hours is None
                else jobs.RESTART_AT + timedelta(hours=offset_hours)
            )
        }

    # In both periods each file has a later version of a transaction in the other, so neither file order is correct.
    first_file_rows = [
        make_message("a", -4, 1.0),
        make_message("b", -1, 50.0),
        make_message("c", 0, 1.0),
        make_message("d", 4, 50.0),
        make_message("tie", 2, 50.0),
    ]
    second_file_rows = [
        make_message("a", -2, 50.0),
        make_message("b", -3, 1.0),
        make_message("c", 3, 50.0),
        make_message("d", 1, 1.0),
        make_message("tie", 2, 1.0),
    ]
    for messages in (
        first_file_rows,
        [*second_file_rows, make_message("c", None, 50.0)],
    ):
        data_dir = add_to_feeds(tmp_path / "feeds", card_messages=messages)
    configure(
        settings.BATCH_BYTES_PER_TASK.key,
        message_table(spark, data_dir).size_bytes() // 3 // default_task_count(spark),
    )

    steps_df = jobs.scheduled_reload_recovery(spark, data_dir)
    assert collect_tuples(steps_df) == [
        (2, 0, 2, 2.0, 4),
        (4, 0, 2, 2.0, 0),
        (5, 0, 5, 5.0, 7),
    ]


def make_live_events(*id_ranges: range) -> list[dict]:
    return [
        row
        for ids in id_ranges
        for row in make_live_rows((transaction(f"id-{i}") for i in ids), ids.start)
    ]


@pytest.mark.parametrize("bytes_per_task", [2**28, 1000])
def test_new_file_is_ingested_regardless_of_ids_and_modification_time(
    spark, tmp_path, configure, bytes_per_task
):
    configure(settings.BATCH_BYTES_PER_TASK.key, bytes_per_task)
    feeds_dir = tmp_path / "feeds"
    lake_dir = str(tmp_path / "lake")
    assert (
        jobs.stream_silver(
            spark,
            add_to_feeds(feeds_dir, card_live=make_live_events(range(100, 120))),
            lake_dir,
        ).count()
        == 20
    )

    add_to_feeds(feeds_dir, card_live=make_live_events(range(10), range(200, 205)))
    add_to_feeds(
        feeds_dir,
        card_live=make_live_rows(
            [transaction("id-3"), transaction("restored")], first_id=300
        ),
    )
    os.utime(
        feeds_dir / "card_live.parquet" / "part-2.parquet",
        (time.time() - 30 * DAY,) * 2,
    )
    arrival_ids = dict(
        collect_tuples(
            jobs.stream_silver(spark, str(feeds_dir), lake_dir),
            "trans_num",
            "arrival_id",
        )
    )
    assert (len(arrival_ids), arrival_ids["id-3"], arrival_ids["restored"]) == (
        36,
        3,
        301,
    )


def test_multi_run_jobs_ingest_new_rows_on_rerun(spark, tmp_path):
    for ids in (range(20), range(20, 30)):
        messages = make_message_rows((transaction(f"id-{i}") for i in ids), ids.start)
        data_dir = add_to_feeds(
            tmp_path / "feeds", card_live=make_live_events(ids), card_messages=messages
        )
        reconciliation_df = jobs.stream_stop_resume(
            spark, data_dir, str(tmp_path / "restarted")
        )
        runs_df = jobs.stream_scheduled_runs(
            spark, data_dir, str(tmp_path / "scheduled"), schedule=()
        )
        assert (
            collect_tuples(reconciliation_df, "bronze_rows", "silver_rows")
            == [(1, 1)] * ids.stop
        )
        assert collect_tuples(runs_df, "rows_read", "fact_rows") == [
            (len(ids), ids.stop)
        ]


def test_continuous_merge_inserts_each_fact_and_dimension_row_once(spark, tmp_path):
    inserted_df, data_dir = run_batches_with_crash(
        jobs.stream_merge_to_gold, spark, tmp_path
    )

    star = Star.stored(Lake(spark, str(tmp_path / "lake")))
    expected_query = load_sql("txnlake.streaming", "streamed_facts")
    assert_matches_sql(
        inserted_df.drop("customer_key", "merchant_key"), expected_query, data_dir
    )
    assert star.joined().filter("date_key IS NOT NULL AND trans_date IS NULL").isEmpty()
    for dim_df in (star.customers, star.merchants):
        for key in (dim_df.columns[0], dim_df.columns[-1]):
            assert dim_df.select(key).distinct().count() == dim_df.count()
    assert star.dates.distinct().count() == star.dates.count()


def test_continuous_merge_returns_inserted_facts(spark, data_dir):
    inserted_df = jobs.stream_merge_to_gold(spark, data_dir).drop(
        "customer_key", "merchant_key"
    )
    assert_matches_sql(
        inserted_df, load_sql("txnlake.streaming", "streamed_facts"), data_dir
    )


def test_bounded_dedupe_keeps_every_id_and_drops_duplicates_within_an_hour(
    spark, tmp_path
):
    result_df, data_dir = run_batches_with_crash(
        jobs.stream_dedupe_watermark, spark, tmp_path
    )

    deduped_rows = collect_records(result_df.orderBy("trans_num", "event_enqueued_ts"))
    source_rows = {
        row["arrival_id"]: row
        for row in collect_records(
            live_table(spark, data_dir).read().select(*result_df.columns)
        )
    }
    assert all(
        repr(row) == repr(source_rows[row["arrival_id"]]) for row in deduped_rows
    )
    assert max(Counter(row["arrival_id"] for row in deduped_rows).values()) == 1
    assert {row["trans_num"] for row in deduped_rows} == {
        row["trans_num"] for row in source_rows.values()
    } - {None}
    for _, txn_rows in groupby(deduped_rows, key=lambda row: row["trans_num"]):
        enqueued_times = [row["event_enqueued_ts"] for row in txn_rows]
        assert all(
            later - earlier >= timedelta(hours=1)
            for earlier, later in pairwise(enqueued_times)
        )
