"""Streaming jobs over a data directory.

Each job runs its streams until the feed is fully consumed, and returns the resulting table, stored in
``lake_dir`` or in a new scratch lake. Rerunning with the same ``lake_dir`` resumes from the checkpoints.
"""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from txnlake.functions.measures import total_amount_excluding_nan, txn_count
from txnlake.operators.joins import filter_new_rows
from txnlake.plans.events import Envelope, publish_events
from txnlake.plans.facts import read_batch_facts
from txnlake.plans.merge import merge_stream_silver
from txnlake.plans.pipelines import load_history, run_batch
from txnlake.plans.seeding import land_exports, seed_history_lake
from txnlake.plans.serving import create_views, read_served_star
from txnlake.plans.star import Star
from txnlake.quality.repairs import repair_messages
from txnlake.schemas import BINARY, TIMESTAMP, schema
from txnlake.session import materialize, create_small_dataframe
from txnlake.sources.feeds import live_table, message_table, read_history
from txnlake.sources.lake import Lake
from txnlake.sources.table import row_counts
from txnlake.streaming import archive, cards, consumer, dead_letters, hourly
from txnlake.streaming.consumer import CONSUMER_STAGES, start_bronze, start_silver
from txnlake.streaming.enrich import Enrichment
from txnlake.streaming.gold import start_gold_merge, start_silver_merge
from txnlake.streaming.progress import ProgressLog, batch_reports, progress_table
from txnlake.streaming.replay import (
    DeliveryQueue,
    consume_live,
    consume_messages,
    replay,
    create_streams_for_feed,
)
from txnlake.streaming.runtime import process_all_available, start_copy
from txnlake.streaming.upgrade import PayloadVersion

# Minimum number of micro-batches to split a feed into, for jobs that exercise batching.
MIN_BATCHES = 3

# Default arrival-time boundaries for splitting a stored feed into runs.
RESTART_AT = datetime(2024, 3, 20, tzinfo=UTC)
SCHEDULE = (datetime(2024, 3, 10, tzinfo=UTC), datetime(2024, 3, 20, tzinfo=UTC))

# Default payload schema after the producer's upgrade.
EVOLVED_PAYLOAD = PayloadVersion(
    2, {"channel": ["channel"], "device_state": ["device", "state"]}, {"amt": "amount"}
)


def _ensure_history_loaded(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> Lake:
    """Load the history only before the first streaming run, since a reload would drop rows merged by the streams."""
    lake = Lake(spark, lake_dir)
    if not (lake.has_progress() and lake.facts.exists()):
        load_history(read_history(spark, data_dir), lake)
    return lake


def stream_bronze(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse every broker message against the transaction schema and append it to streaming bronze."""
    lake = consume_messages(data_dir, Lake(spark, lake_dir), start_bronze)
    return lake.stream_bronze.read().withColumnRenamed("arrival_id", "message_id")


def stream_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate live transactions into streaming silver, keeping first arrivals and adding time and name columns."""
    return consume_live(
        data_dir, Lake(spark, lake_dir), start_silver, order="arrival_id"
    ).stream_silver.read()


def stream_silver_full_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the live stream with the same rules as the batch pipeline."""
    lake = consume_live(
        data_dir, Lake(spark, lake_dir), consumer.start_clean_silver, order="arrival_id"
    )
    return consumer.clean_silver_table(lake).read()


def stream_consumer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the consumer end to end, from broker messages to streaming silver, as two chained streams."""
    lake = consume_messages(
        data_dir, Lake(spark, lake_dir), *CONSUMER_STAGES, order="message_id"
    )
    return lake.stream_silver.read().drop("arrival_id")


def stream_stop_resume(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Stop and restart the always-on consumer while messages keep arriving, and return row counts per transaction."""
    lake = Lake(spark, lake_dir)
    feed = message_table(spark, data_dir)
    streams = create_streams_for_feed(feed, lake)
    deliveries = DeliveryQueue(feed, lake.inbox, lake)
    deliveries.take_in_periods("enqueued_time", [restart_at])
    bronze_snapshots = []
    for period in range(2):
        deliveries.release(period)
        with streams.running(*CONSUMER_STAGES) as queries:
            process_all_available(queries)
        bronze_snapshots.append(lake.stream_bronze.read())

    at_stop_df, final_df = bronze_snapshots
    return _count_rows_per_id(
        bronze_rows=final_df,
        bronze_rows_at_stop=at_stop_df,
        silver_rows=lake.stream_silver.read(),
    )


def _count_rows_per_id(**tables: DataFrame) -> DataFrame:
    id_dfs = (
        df.select("trans_num", lit(name).alias("source")) for name, df in tables.items()
    )
    counts = (count_if(col("source") == name).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, id_dfs).groupBy("trans_num").agg(*counts)


def stream_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    schedule: tuple[datetime, ...] = SCHEDULE,
) -> DataFrame:
    """Process the live feed in scheduled runs that each merge into gold and then terminate.

    Each run processes the events that arrived before its time in ``schedule``, and a final run processes the rest.
    """
    lake = _ensure_history_loaded(spark, data_dir, lake_dir)
    feed = live_table(spark, data_dir)
    streams = create_streams_for_feed(feed, lake)
    deliveries = DeliveryQueue(feed, lake.stream_bronze, lake)
    deliveries.take_in_periods("event_enqueued_ts", schedule)
    run_metrics = []
    silver_count, fact_count = row_counts(lake.stream_silver, lake.facts)
    for period in range(len(schedule) + 1):
        deliveries.release(period)
        with batch_reports(spark) as listener:
            silver_query, _ = streams.run_available(start_silver, start_silver_merge)
            rows_read = listener.rows_read(silver_query)
        silver_after, facts_after = row_counts(lake.stream_silver, lake.facts)
        run_metrics.append(
            (
                period + 1,
                rows_read,
                silver_after - silver_count,
                facts_after - fact_count,
                facts_after,
            )
        )
        silver_count = silver_after
        fact_count = facts_after
    return create_small_dataframe(
        spark,
        run_metrics,
        "run_no int, rows_read bigint, silver_added bigint, facts_added bigint, fact_rows bigint",
    )


def replay_twice(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish, consume and merge the same live feed twice, to show that a replay never double-counts."""
    lake = seed_history_lake(spark, data_dir, lake_dir)
    feed = live_table(spark, data_dir)
    streams = replace(create_streams_for_feed(feed, lake), inbox_is_spread=True)
    round_metrics = []
    for round_no in (1, 2):
        publish_events(feed.read().withColumnRenamed("arrival_id", "row_id"), lake)
        streams.run_available(*CONSUMER_STAGES)
        merge_result = merge_stream_silver(lake)
        bronze_count, silver_count = row_counts(lake.stream_bronze, lake.stream_silver)
        round_metrics.append(
            (
                round_no,
                bronze_count,
                silver_count,
                merge_result.fact_rows,
                merge_result.inserted,
            )
        )
    return create_small_dataframe(
        spark,
        round_metrics,
        "round_no int, bronze_rows bigint, silver_rows bigint, fact_rows bigint, inserted_rows bigint",
    )


def stream_dedupe_watermark(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live stream with bounded state, retaining each ID for at least an hour."""
    lake = consume_live(
        data_dir,
        Lake(spark, lake_dir),
        consumer.start_bounded_dedupe,
        order="event_enqueued_ts",
    )
    deduplicated_df = consumer.recent_dedupe_table(lake).read()
    return deduplicated_df.select(
        "arrival_id", "trans_num", "event_enqueued_ts", "cc_num", "amt", "is_fraud"
    )


def stream_merge_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the live stream into the star schema continuously, and return all facts that it has added."""
    lake = _ensure_history_loaded(spark, data_dir, lake_dir)
    star = Star.stored(
        consume_live(data_dir, lake, start_gold_merge, order="arrival_id")
    )
    streamed_facts_df = filter_new_rows(
        star.facts, read_batch_facts(spark, data_dir), "trans_num", bulk=True
    )
    return replace(star, facts=streamed_facts_df).with_natural_keys()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate broker messages as they arrive, and return the dead-letter records with their rejection reasons."""
    lake = consume_messages(
        data_dir, Lake(spark, lake_dir), dead_letters.start_validating_bronze
    )
    return dead_letters.dead_letter_table(lake).read()


def dead_letter_repair(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recover transactions for republishing from quarantined messages that only have value formatting errors."""
    return repair_messages(stream_dead_letters(spark, data_dir, lake_dir))


def stream_enrich(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich each live event with the historical profiles of its card and merchant."""
    enrichment = Enrichment(Lake(spark, lake_dir))
    enrichment.store_profiles(read_batch_facts(spark, data_dir))
    consume_live(data_dir, enrichment.lake, enrichment.start)
    return enrichment.events.read()


def stream_progress_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Log the row count, throughput, backlog and state size of each micro-batch of the running consumer."""
    lake = Lake(spark, lake_dir)
    feed = message_table(spark, data_dir)
    streams = replace(create_streams_for_feed(feed, lake), count_state_rows=True)
    deliveries = DeliveryQueue(feed, lake.inbox, lake)
    deliveries.take_in_order("message_id", MIN_BATCHES)
    with batch_reports(spark) as listener:
        progress_log = ProgressLog(lake, listener)
        with streams.running(*CONSUMER_STAGES) as queries:
            for _ in deliveries.released():
                progress_log.update(queries)
            process_all_available(queries)
        progress_log.update(queries)
    return progress_table(lake).read()


def stream_fraud_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain hourly fraud counts and amounts per category from the silver stream."""
    lake = Lake(spark, lake_dir)
    start_metrics = partial(
        hourly.start_fraud_metrics, silver=consumer.slim_silver_table(lake)
    )
    consume_live(
        data_dir, lake, consumer.start_slim_silver, start_metrics, order="arrival_id"
    )
    return hourly.fraud_metrics_table(lake).read()


def stream_closed_windows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit final counts per state as each hourly window closes, routing events that are not on time separately."""
    concurrent_starters = [hourly.start_closed_hours, hourly.start_off_time]
    lake = consume_live(
        data_dir, Lake(spark, lake_dir), concurrent_starters, order="event_enqueued_ts"
    )
    return hourly.final_hourly_counts_table(lake).read()


def stream_card_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain each card's running totals, fraud count and latest transaction."""
    lake = Lake(spark, lake_dir)
    start_totals = partial(
        cards.start_card_totals, silver=consumer.slim_silver_table(lake)
    )
    consume_live(
        data_dir, lake, consumer.start_slim_silver, start_totals, order="arrival_id"
    )
    return cards.card_totals_table(lake).read()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Alert on cards that make three or more transactions within a sliding ten-minute window."""
    lake = consume_live(data_dir, Lake(spark, lake_dir), cards.start_velocity_alerts)
    return cards.velocity_alerts_table(lake).read()


def stream_card_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize each card's live transactions, ending a session after more than 30 minutes of inactivity."""
    lake = consume_live(data_dir, Lake(spark, lake_dir), cards.start_card_sessions)
    return cards.card_sessions_table(lake).read()


def stream_charges_after_fraud(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match each fraudulent live event with the same card's other charges in the following hour."""
    lake = consume_live(
        data_dir, Lake(spark, lake_dir), cards.start_charges_after_fraud
    )
    return cards.charges_after_fraud_table(lake).read()


def compact_stream_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the live feed into bronze, compact it into an archive, and return the archive's totals per date."""
    lake = Lake(spark, lake_dir)
    feed = live_table(spark, data_dir)
    parsed_table = lake.table("inbox/parsed_events", feed.schema)
    start_append = partial(
        start_copy, "parsed_events", parsed_table, lake.stream_bronze
    )
    replay(
        feed, "arrival_id", parsed_table, lake, start_append, min_deliveries=MIN_BATCHES
    )
    archive.compact_stream_bronze(lake)
    return archive.summarize_archive(lake)


def scheduled_reload_recovery(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    envelope: Envelope = Envelope("body", "enqueuedTime", None),
    database: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Reload the history between scheduled runs over messages without IDs, and total the served facts after each step.

    The steps are a load, a run, a reload, a run with no new input that restores the streamed facts, and a final run.
    Runs read messages in time order, one delivery per batch, so the earliest duplicate is kept at any backlog size.
    """
    lake = Lake(spark, lake_dir)
    feed = message_table(spark, data_dir)
    exports = land_exports(data_dir, lake)
    streams = replace(create_streams_for_feed(feed, lake), takes_whole_deliveries=True)
    broker_table = lake.table(
        "inbox/envelopes", schema(**{envelope.body: BINARY, envelope.time: TIMESTAMP})
    )
    deliveries = DeliveryQueue(
        feed,
        broker_table,
        lake,
        {"body": envelope.body, "enqueued_time": envelope.time},
    )
    deliveries.take_in_ordered_periods("enqueued_time", [restart_at])

    def run_streams() -> int:
        bronze_stage = partial(
            start_bronze, messages=streams.read(broker_table), envelope=envelope
        )
        silver_stage = partial(start_silver, ties_by_fields=True)
        with batch_reports(spark) as listener:
            return listener.rows_read(
                streams.run_available(bronze_stage, silver_stage, start_silver_merge)[0]
            )

    def run_period(period: int) -> int:
        message_counts = [
            run_streams() for _ in deliveries.released_for(period, [restart_at])
        ]
        # Even with no new deliveries, the merge must run to restore the facts dropped by a reload.
        return sum(message_counts) if message_counts else run_streams()

    load = partial(run_batch, exports, lake)
    run_first = partial(run_period, 0)
    run_last = partial(run_period, 1)
    step_dfs = []
    for step_no, step in enumerate(
        [load, run_first, load, run_first, run_last], start=1
    ):
        messages_read = step() or 0
        served_star = read_served_star(spark, create_views(lake, database))
        totals_df = served_star.facts.groupBy("is_fraud").agg(
            txn_count(), total_amount_excluding_nan()
        )
        step_dfs.append(
            materialize(
                totals_df.selectExpr(
                    f"{step_no} AS step_no", "*", f"{messages_read}L AS messages_read"
                )
            )
        )
    return reduce(DataFrame.union, step_dfs)


def stream_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    new_version: PayloadVersion = EVOLVED_PAYLOAD,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Restart the bronze stream with a schema that adds and renames keys, keeping its table and checkpoint."""
    lake = Lake(spark, lake_dir)
    feed = message_table(spark, data_dir)
    deliveries = DeliveryQueue(feed, lake.inbox, lake)
    deliveries.take_in_periods("enqueued_time", [restart_at])
    upgrade_marker = lake.note("payload_upgraded")
    if not upgrade_marker.exists():
        deliveries.release(0)
        create_streams_for_feed(feed, lake).run_available(PayloadVersion().start_bronze)
        upgrade_marker.write_text("")
    deliveries.release(1)
    create_streams_for_feed(feed, lake).run_available(new_version.start_bronze)
    output_columns = ("schema_version", "trans_num", "state", "amt", *new_version.added)
    return (
        new_version.table(lake)
        .read()
        .selectExpr("arrival_id AS message_id", *output_columns)
    )
