"""Real-time activity per card. These streams accept arbitrarily late events, so they use no watermark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnlake import settings
from txnlake.functions.measures import fraud_txns, is_fraud, total_amount, txn_count
from txnlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    duration,
    elapsed,
    seconds_between,
    time_bucket,
)
from txnlake.operators.joins import look_up
from txnlake.operators.sessions import with_sessions
from txnlake.schemas import BIGINT, BOOLEAN, DOUBLE, TEXT, TIMESTAMP, schema
from txnlake.session import materialize
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table, partition_by_day, partition_by_hash
from txnlake.streaming.event_log import (
    CARD_SLOT_COLUMNS,
    CardBatch,
    start_logged_stream,
)
from txnlake.streaming.runtime import Streams


def card_totals_table(lake: Lake) -> Table:
    """Return the table of running totals per card."""
    table_schema = schema(
        cc_num=BIGINT,
        txn_count=BIGINT,
        fraud_txns=BIGINT,
        total_amount=DOUBLE,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        last_merchant=TEXT,
    )
    num_buckets = lake.settled(
        "card_buckets", lambda: settings.CARD_BUCKETS.of(lake.spark)
    )
    return lake.table(
        "live/card_totals", table_schema, partition_by_hash("cc_num", int(num_buckets))
    )


def start_card_totals(streams: Streams, silver: Table | None = None) -> StreamingQuery:
    """Upsert running totals per card from streaming silver. A late event never replaces a newer one as the latest."""
    latest_txn = F.max(
        when(col("trans_ts").isNotNull(), struct("trans_ts", "arrival_id", "merchant"))
    )
    totals_df = (
        streams.read(silver or streams.lake.stream_silver)
        .dropna(subset="cc_num")
        .groupBy("cc_num")
        .agg(
            txn_count(),
            fraud_txns(),
            total_amount(),
            F.min("trans_ts").alias("first_ts"),
            latest_txn.alias("latest"),
        )
        .withColumns(
            {"last_ts": col("latest.trans_ts"), "last_merchant": col("latest.merchant")}
        )
    )
    table = card_totals_table(streams.lake)
    return streams.each_change(
        "card_totals",
        totals_df,
        lambda updates_df, _: table.upsert(updates_df, ["cc_num"]),
    )


def velocity_alerts_table(lake: Lake) -> Table:
    """Return the velocity alerts table, with one row per card and window."""
    table_schema = schema(
        cc_num=BIGINT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        txn_count=BIGINT,
        merchant_count=BIGINT,
        max_amount=DOUBLE,
    )
    return lake.table(
        "live/velocity_alerts", table_schema, partition_by_day("window_start")
    )


def start_velocity_alerts(
    streams: Streams,
    min_txns: int = 3,
    window_seconds: int = 10 * MINUTE,
    slide_seconds: int = 5 * MINUTE,
) -> StreamingQuery:
    """Alert on cards with at least ``min_txns`` distinct transactions in a sliding window.

    A cheap row count acts as a prefilter, so distinct transactions and merchants are counted only for
    the few windows that have enough rows and are affected by the current micro-batch.
    """
    keys = ["cc_num", "window_start", "window_end"]
    window = F.window(
        "trans_ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )

    def upsert_alerts(batch: CardBatch) -> None:
        windowed_df = (
            batch.with_earlier(batch.nearby_slots())
            .withColumn("window", window)
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )
        is_candidate = (count("*") >= min_txns) & bool_or(batch.is_new())
        candidates_df = (
            windowed_df.groupBy(*keys)
            .agg(is_candidate.alias("may_alert"))
            .filter("may_alert")
        )
        alerts_df = (
            look_up(windowed_df, candidates_df, keys, "left_semi")
            .groupBy(*keys)
            .agg(
                count_distinct("trans_num").alias("txn_count"),
                count_distinct("merchant").alias("merchant_count"),
                F.max("amt").alias("max_amount"),
            )
        )
        velocity_alerts_table(streams.lake).upsert(
            alerts_df.filter(col("txn_count") >= min_txns), keys
        )

    return start_logged_stream(
        streams, "velocity_alerts", window_seconds, ["merchant", "amt"], upsert_alerts
    )


def card_sessions_table(lake: Lake) -> Table:
    """Return the table of spending sessions per card, including open sessions, partitioned by end date."""
    table_schema = schema(
        cc_num=BIGINT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        txn_count=BIGINT,
        max_amount=DOUBLE,
        has_fraud=BOOLEAN,
    )
    return lake.table(
        "live/card_sessions", table_schema, partition_by_day("session_end")
    )


def build_spending_sessions(events_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each card's events into sessions, with at most ``gap_seconds`` between consecutive events."""
    return (
        with_sessions(events_df, events_df, "cc_num", "trans_ts", gap_seconds)
        .groupBy("cc_num", "session_no")
        .agg(
            F.min("trans_ts").alias("session_start"),
            F.max("trans_ts").alias("session_end"),
            count_distinct("trans_num").alias("txn_count"),
            F.max("amt").alias("max_amount"),
            (count_if(is_fraud()) > 0).alias("has_fraud"),
        )
    )


def start_card_sessions(
    streams: Streams, gap_seconds: int = 30 * MINUTE
) -> StreamingQuery:
    """Update sessions incrementally, merging two sessions when a late event closes the gap between them.

    Without a watermark, Spark's session windows re-emit every session in every micro-batch. This query
    instead recomputes only the existing sessions that the new events could extend.
    """
    sessions_table = card_sessions_table(streams.lake)
    slots = explode(
        sequence(
            *(
                time_bucket(col(name), gap_seconds)
                for name in ("session_start", "session_end")
            )
        )
    )

    def upsert_sessions(batch: CardBatch) -> None:
        if batch.number == 0:
            sessions_table.overwrite(build_spending_sessions(batch.events, gap_seconds))
            return
        sessions_table.recover()
        existing_df = sessions_table.read_from_partition(batch.reach.start // DAY)
        candidates_df = existing_df.filter(
            col("session_start") < timestamp_seconds(lit(batch.reach.stop))
        )
        matched_df = look_up(
            candidates_df.withColumn("slot", slots),
            batch.nearby_slots(),
            CARD_SLOT_COLUMNS,
            "left_semi",
        )
        affected_df = materialize(matched_df.drop("slot").distinct())
        events_df = batch.with_earlier(affected_df.withColumn("slot", slots))
        sessions_table.upsert(
            build_spending_sessions(events_df, gap_seconds),
            ["cc_num", "session_end"],
            obsolete=affected_df,
        )

    return start_logged_stream(
        streams, "card_sessions", gap_seconds, ["amt", "is_fraud"], upsert_sessions
    )


def charges_after_fraud_table(lake: Lake) -> Table:
    """Return the table of fraudulent transactions paired with subsequent charges on the same card."""
    table_schema = schema(
        cc_num=BIGINT,
        fraud_trans_num=TEXT,
        fraud_ts=TIMESTAMP,
        trans_num=TEXT,
        trans_ts=TIMESTAMP,
        gap_seconds=BIGINT,
    )
    return lake.table("live/charges_after_fraud", table_schema)


def start_charges_after_fraud(
    streams: Streams, within_seconds: int = HOUR
) -> StreamingQuery:
    """Append each pair of a fraudulent transaction and a subsequent charge once, regardless of arrival order.

    Each fraud is joined only to charges on the same card in the same or next time slot. Both sides are
    deduplicated before the join, so the cost scales with the number of matches.
    """
    fraud_ts = col("fraud_ts")
    trans_ts = col("trans_ts")

    def append_matches(batch: CardBatch) -> None:
        events_df = batch.with_earlier(batch.nearby_slots())
        fraud_df = _deduplicate_events(
            events_df.filter(is_fraud()), batch.is_new()
        ).selectExpr(
            "cc_num",
            "explode(array(slot, slot + 1)) AS slot",
            "trans_num AS fraud_trans_num",
            "trans_ts AS fraud_ts",
            "is_unseen AS fraud_is_unseen",
        )
        matches_df = (
            look_up(
                _deduplicate_events(events_df, batch.is_new()),
                fraud_df,
                CARD_SLOT_COLUMNS,
            )
            .filter("(is_unseen OR fraud_is_unseen) AND trans_num != fraud_trans_num")
            .filter(elapsed(fraud_ts, trans_ts).between(0, duration(within_seconds)))
            .withColumn("gap_seconds", seconds_between(fraud_ts, trans_ts))
        )
        charges_after_fraud_table(streams.lake).append_batch(matches_df, batch.number)

    return start_logged_stream(
        streams, "charges_after_fraud", within_seconds, ["is_fraud"], append_matches
    )


def _deduplicate_events(events_df: DataFrame, is_new: Column) -> DataFrame:
    return events_df.groupBy(*CARD_SLOT_COLUMNS, "trans_num", "trans_ts").agg(
        bool_and(is_new).alias("is_unseen")
    )
