"""Tests for streaming query lifecycle, progress monitoring and per-stream event handling."""

import time
from functools import partial
from unittest.mock import Mock

import pytest

from tests.comparison import collect_records, collect_tuples
from tests.feeds import (
    CARD_NUMBER,
    at,
    create_history_df,
    create_live_df,
    create_messages_df,
    transaction,
)
from txnlake import settings
from txnlake.functions.times import DAY, HOUR, MINUTE
from txnlake.plans.events import Envelope
from txnlake.plans.pipelines import load_history
from txnlake.sources.feeds import read_messages
from txnlake.sources.lake import Lake
from txnlake.streaming import archive, cards, consumer, dead_letters, hourly, jobs
from txnlake.streaming.consumer import CONSUMER_STAGES
from txnlake.streaming.gold import start_silver_merge
from txnlake.streaming.progress import ProgressLog, batch_reports, progress_table
from txnlake.streaming.runtime import Streams, process_all_available


def append_and_run_streams(lake: Lake, stages, *events: dict) -> list:
    """Append events to streaming bronze and run the streams over them."""
    batch_id = lake.stream_bronze.next_batch_id()
    lake.stream_bronze.append_batch(
        create_live_df(lake.spark, *events, first_id=100 * batch_id).coalesce(1),
        batch_id,
    )
    return Streams(lake, feed_bytes=1, count_state_rows=True).run_available(*stages)


def test_stopping_the_consumer_leaves_other_streams_running(spark, lake, tmp_path):
    other_lake = Lake(spark, str(tmp_path / "other"))
    with Streams(other_lake).running(consumer.start_bronze) as (other_query,):
        with Streams(lake).running(*CONSUMER_STAGES) as queries:
            lake.inbox.append_batch(
                create_messages_df(
                    spark, transaction("a"), transaction("a"), transaction("b")
                ),
                0,
            )
            process_all_available(queries)
        assert other_query.isActive and not any(query.isActive for query in queries)
    assert collect_tuples(lake.stream_silver.read(), "trans_num", "arrival_id") == [
        ("a", 0),
        ("b", 2),
    ]


def test_running_stream_failure_is_propagated(spark, lake):
    def start_failing_stream(streams: Streams):
        return streams.each_batch(
            "failing",
            streams.read(lake.inbox),
            Mock(side_effect=OSError("No space left")),
        )

    lake.inbox.append_batch(create_messages_df(spark, transaction("a")), 0)
    with pytest.raises(Exception, match="No space left"), Streams(lake).running(
        start_failing_stream
    ) as (query,):
        while query.isActive:
            time.sleep(0.05)


def test_starting_a_stream_preserves_session_config(spark, lake):
    conf_before = spark.conf.getAll
    append_and_run_streams(lake, [consumer.start_silver], transaction("a"))
    assert spark.conf.getAll == conf_before


def test_persistent_lake_uses_session_partition_count_for_state(spark, lake):
    (persistent_query,), (scratch_query,) = (
        append_and_run_streams(target, [consumer.start_silver], transaction("a"))
        for target in (lake, Lake(spark))
    )
    assert [
        query.lastProgress.stateOperators[0].numShufflePartitions
        for query in (persistent_query, scratch_query)
    ] == [4, 2]


def test_bronze_accepts_a_custom_message_source(spark, lake):
    broker = lake.table("broker", lake.inbox.schema)
    broker.overwrite(create_messages_df(spark, transaction("a")))
    Streams(lake).run_available(
        partial(consumer.start_bronze, messages=broker.read_stream())
    )
    assert collect_tuples(lake.stream_bronze.read(), "trans_num", "cc_num") == [
        ("a", CARD_NUMBER)
    ]


def test_messages_with_only_body_and_timestamp_reach_silver(spark, lake):
    bodies = [transaction("a", amt=amount) for amount in (9.0, 1.0)] + [
        transaction("b", amt=amount) for amount in (None, 7.0, 5.0)
    ]
    messages_df = create_messages_df(spark, *bodies).selectExpr(
        "body AS value", "timestamp_seconds(least(message_id, 2)) AS enqueuedTime"
    )
    broker = lake.table("broker", messages_df.schema)
    broker.overwrite(messages_df)
    bronze_stage = partial(
        consumer.start_bronze,
        messages=broker.read_stream(),
        envelope=Envelope("value", "enqueuedTime", None),
    )
    Streams(lake).run_available(
        bronze_stage, partial(consumer.start_silver, ties_by_fields=True)
    )
    assert collect_tuples(lake.stream_silver.read(), "trans_num", "amt") == [
        ("a", 9.0),
        ("b", 5.0),
    ]


def corrupt_files(files) -> None:
    """Overwrite files with invalid data so that any query that reads them fails."""
    bytes_written = [file.write_bytes(b"spoiled by the test") for file in files]
    assert bytes_written


def test_scheduled_merge_restores_facts_after_reload_and_is_otherwise_incremental(
    spark, lake, tmp_path
):
    load_history(create_history_df(spark, transaction("old")), lake)
    stages = [consumer.start_silver, start_silver_merge]
    append_and_run_streams(lake, stages, transaction("old", amt=1.0), transaction("a"))
    load_history(create_history_df(spark, transaction("old")), lake)
    Streams(lake).run_available(start_silver_merge)
    assert collect_tuples(lake.facts.read(), "trans_num", "amt") == [
        ("a", 10.0),
        ("old", 10.0),
    ]

    corrupt_files(
        tmp_path.glob("lake/silver_streaming/transactions/batch_id=0/*.parquet")
    )
    append_and_run_streams(
        lake, stages, transaction("a"), transaction("b"), transaction(None)
    )
    assert collect_tuples(lake.facts.read(), "trans_num") == [("a",), ("b",), ("old",)]


def test_batches_are_size_limited_and_counted_beyond_progress_retention(
    spark, lake, configure
):
    configure(settings.BATCH_BYTES_PER_TASK.key, 1)
    configure("spark.sql.streaming.numRecentProgressUpdates", 3)
    for batch_id in range(6):
        lake.inbox.append_batch(
            create_messages_df(
                spark, transaction(str(batch_id)), first_id=batch_id
            ).coalesce(1),
            batch_id,
        )
    with batch_reports(spark) as reports, batch_reports(spark) as counts:
        bronze, silver = Streams(lake, feed_bytes=1).run_available(*CONSUMER_STAGES)
        assert counts.rows_read(bronze) == counts.rows_read(silver) == 6
        assert ProgressLog(lake, reports).update([bronze, silver]) == 12
    backlog = collect_tuples(
        progress_table(lake).read().filter("stream_name = 'silver'"),
        "batch_id",
        "backlog_rows",
    )
    assert backlog == [(batch_id, 5 - batch_id) for batch_id in range(6)]


def test_live_table_files_are_up_to_date_after_every_batch(spark, lake, configure):
    configure(settings.FILE_BYTES.key, 1)
    live_stages = [
        cards.start_card_totals,
        hourly.start_fraud_metrics,
        cards.start_velocity_alerts,
        cards.start_card_sessions,
    ]
    table_factories = [
        cards.card_totals_table,
        hourly.fraud_metrics_table,
        cards.velocity_alerts_table,
        cards.card_sessions_table,
    ]

    def run_batch_and_read_tables(*events: dict) -> list[list[tuple]]:
        append_and_run_streams(lake, [consumer.start_silver, live_stages], *events)
        return [
            collect_tuples(
                spark.read.parquet(get_table(lake).path), *get_table(lake).schema.names
            )
            for get_table in table_factories
        ]

    assert run_batch_and_read_tables(
        transaction("a", 1),
        transaction("b", 299),
        transaction("c", 599, merchant="Kiosk"),
    ) == [
        [(CARD_NUMBER, 3, 0, 30.0, at(1), at(599), "Kiosk")],
        [(at(0), at(HOUR), "grocery", 3, 0, 30.0, 0.0, 0.0)],
        [(CARD_NUMBER, at(0), at(600), 3, 2, 10.0)],
        [(CARD_NUMBER, at(1), at(599), 3, 10.0, False)],
    ]
    configure(settings.CARD_BUCKETS.key, 3)
    assert run_batch_and_read_tables(
        transaction("a", 1),
        transaction("late", 0, amt=50.0, is_fraud=1),
        transaction("d", HOUR, amt=None),
    ) == [
        [(CARD_NUMBER, 5, 1, 80.0, at(0), at(HOUR), "Corner Shop")],
        [
            (at(0), at(HOUR), "grocery", 4, 1, 80.0, 50.0, 0.25),
            (at(HOUR), at(2 * HOUR), "grocery", 1, 0, 0.0, 0.0, 0.0),
        ],
        [
            (CARD_NUMBER, at(-300), at(300), 3, 1, 50.0),
            (CARD_NUMBER, at(0), at(600), 4, 2, 50.0),
        ],
        [
            (CARD_NUMBER, at(0), at(599), 4, 50.0, True),
            (CARD_NUMBER, at(HOUR), at(HOUR), 1, None, False),
        ],
    ]


def test_single_day_batch_prunes_unrelated_day_partitions(lake, tmp_path):
    stages = [
        [
            cards.start_velocity_alerts,
            cards.start_card_sessions,
            cards.start_charges_after_fraud,
        ]
    ]
    append_and_run_streams(
        lake,
        stages,
        *(
            transaction(f"{day}-{n}", day * DAY + n, is_fraud=1)
            for day in (0, 5)
            for n in range(3)
        ),
    )
    unrelated_day = int(at(0).timestamp()) // DAY
    corrupt_files(tmp_path.glob(f"lake/*/*/day*={unrelated_day}/**/*.parquet"))
    append_and_run_streams(lake, stages, transaction("new", 5 * DAY + 9))
    assert collect_tuples(
        cards.card_sessions_table(lake).read_from_partition(unrelated_day + 1),
        "txn_count",
    ) == [(4,)]
    assert (
        cards.charges_after_fraud_table(lake).read().filter("trans_num = 'new'").count()
        == 3
    )


def test_bounded_dedupe_evicts_expired_ids_and_accepts_old_transactions(lake):
    stages = [consumer.start_bounded_dedupe]
    (first_query,) = append_and_run_streams(
        lake, stages, *(transaction(f"id-{i}") for i in range(20))
    )
    (second_query,) = append_and_run_streams(
        lake, stages, transaction("ancient", -400 * DAY, event_enqueued_ts=at(DAY))
    )

    def get_max_state_rows(query) -> int:
        return max(state.numRowsTotal for state in query.lastProgress.stateOperators)

    assert (get_max_state_rows(first_query), get_max_state_rows(second_query)) == (
        20,
        1,
    )
    assert consumer.recent_dedupe_table(lake).read().count() == 21


def test_hourly_window_is_finalized_and_evicted_three_hours_after_its_end(lake):
    stages = [[hourly.start_closed_hours, hourly.start_off_time]]

    def make_on_time_event(trans_num: str, seconds: int) -> dict:
        return transaction(trans_num, seconds, event_enqueued_ts=at(seconds))

    append_and_run_streams(
        lake,
        stages,
        make_on_time_event("a", 0),
        make_on_time_event("a", 1),
        make_on_time_event("b", 4 * HOUR - 1),
    )
    assert hourly.final_hourly_counts_table(lake).read().isEmpty()

    late_event = transaction("late", 2, event_enqueued_ts=at(4 * HOUR))
    closed_hours_query, _ = append_and_run_streams(
        lake, stages, late_event, make_on_time_event("c", 4 * HOUR)
    )
    assert collect_tuples(hourly.final_hourly_counts_table(lake).read()) == [
        (at(0), "TS", 2, 1, 0)
    ]
    assert collect_tuples(hourly.excluded_events_table(lake).read(), "trans_num") == [
        ("late",)
    ]
    assert (
        sum(
            state.numRowsTotal
            for state in closed_hours_query.lastProgress.stateOperators
        )
        == 2
    )


def test_late_event_merges_sessions_across_a_month_boundary(lake):
    sessions = cards.card_sessions_table(lake)
    append_and_run_streams(
        lake,
        [cards.start_card_sessions],
        transaction("a", -20 * MINUTE),
        transaction("b", 40 * MINUTE),
    )
    assert sessions.read().count() == 2

    append_and_run_streams(
        lake,
        [cards.start_card_sessions],
        transaction("c", 10 * MINUTE, amt=70.0, is_fraud=1),
    )
    assert collect_tuples(sessions.read()) == [
        (CARD_NUMBER, at(-20 * MINUTE), at(40 * MINUTE), 3, 70.0, True)
    ]


def test_charge_is_matched_once_when_fraud_event_is_late_and_duplicated(lake):
    fraud = transaction("fraud", 0, is_fraud=1)
    for batch in (
        [transaction("in time", HOUR), transaction("too late", HOUR + 1)],
        [fraud],
        [fraud],
    ):
        append_and_run_streams(lake, [cards.start_charges_after_fraud], *batch)
    assert collect_tuples(
        cards.charges_after_fraud_table(lake).read(), "trans_num", "gap_seconds"
    ) == [("in time", HOUR)]


def test_every_message_is_routed_to_either_bronze_or_dead_letter_table(
    spark, lake, awkward_dir
):
    jobs.stream_dead_letters(spark, awkward_dir, lake.root)
    accepted_ids = set(collect_tuples(lake.stream_bronze.read(), "arrival_id"))
    rejected_ids = set(
        collect_tuples(dead_letters.dead_letter_table(lake).read(), "message_id")
    )
    assert accepted_ids and rejected_ids and not accepted_ids & rejected_ids
    assert accepted_ids | rejected_ids == set(
        collect_tuples(read_messages(spark, awkward_dir), "message_id")
    )


def test_consumer_resumes_after_bronze_is_archived(spark, lake):
    for batch_id, ids in enumerate(["abc", "cd"]):
        lake.inbox.append_batch(
            create_messages_df(spark, *map(transaction, ids), first_id=10 * batch_id),
            batch_id,
        )
        Streams(lake).run_available(consumer.start_bronze)
        archived_count = archive.compact_stream_bronze(lake)
    assert archived_count == 5
    assert collect_tuples(
        archive.summarize_archive(lake), "row_count", "distinct_txns", "file_count"
    ) == [(5, 4, 1)]


def test_large_date_partition_is_archived_by_multiple_tasks(spark, lake):
    lake.stream_bronze.overwrite(
        create_live_df(spark, *(transaction(str(i)) for i in range(200)))
    )
    archive.compact_stream_bronze(lake, rows_per_file=20)
    assert collect_tuples(
        archive.summarize_archive(lake), "row_count", "file_count"
    ) == [(200, 10)]


def test_progress_log_records_each_batch_once(spark, lake):
    streams = Streams(lake, feed_bytes=1, count_state_rows=True)
    for batch_id, ids in enumerate(["aab", "bc"]):
        lake.inbox.append_batch(
            create_messages_df(spark, *map(transaction, ids), first_id=10 * batch_id),
            batch_id,
        )
        with batch_reports(spark) as reports:
            log, queries = ProgressLog(lake, reports), streams.run_available(
                *CONSUMER_STAGES
            )
            assert [log.update(queries), log.update(queries)] == [2, 0]
    progress_columns = (
        "stream_name",
        "batch_id",
        "input_rows",
        "backlog_rows",
        "remembered_ids",
    )
    assert collect_tuples(progress_table(lake).read(), *progress_columns) == [
        ("bronze", 0, 3, 0, 0),
        ("bronze", 1, 2, 0, 0),
        ("silver", 0, 3, 0, 2),
        ("silver", 1, 2, 0, 3),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_progress_log_reconciles_with_feed_row_count(spark, lake, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = collect_records(
        jobs.stream_progress_log(spark, data_dir, lake.root).orderBy("batch_id")
    )
    for stream_name in ("bronze", "silver"):
        batches = [batch for batch in log if batch["stream_name"] == stream_name]
        assert (
            sum(batch["input_rows"] for batch in batches)
            == read_messages(spark, data_dir).count()
        )
        assert (
            min(batch["backlog_rows"] for batch in batches)
            == batches[-1]["backlog_rows"]
            == 0
        )
    assert batches[-1]["remembered_ids"] == lake.stream_silver.read().count()
