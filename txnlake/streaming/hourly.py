"""Hourly metrics for a real-time dashboard: running totals updated by late events, and finalized counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.measures import fraud_rate, fraud_totals, is_fraud
from txnlake.functions.times import HOUR, duration, elapsed
from txnlake.plans.silver import with_trans_ts
from txnlake.schemas import BIGINT, DOUBLE, STREAM_BRONZE, TEXT, TIMESTAMP, schema
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table, partition_by_day
from txnlake.streaming.runtime import Streams

# Maximum difference between event time and arrival time, in either direction, for a row to count as on time.
ON_TIME_TOLERANCE_HOURS = 1

# Delay from window end to finalization. On-time rows lag the latest event by at most twice the tolerance above.
WATERMARK_DELAY_HOURS = 3


def fraud_metrics_table(lake: Lake) -> Table:
    """Return the table of running totals per hourly window and category."""
    table_schema = schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        category=TEXT,
        txn_count=BIGINT,
        fraud_txns=BIGINT,
        total_amount=DOUBLE,
        fraud_amount=DOUBLE,
        fraud_rate=DOUBLE,
    )
    return lake.table(
        "live/fraud_metrics", table_schema, partition_by_day("window_start")
    )


def start_fraud_metrics(
    streams: Streams, silver: Table | None = None
) -> StreamingQuery:
    """Upsert hourly totals from streaming silver. Late events are never dropped; state holds one row per group."""
    totals_df = (
        streams.read(silver or streams.lake.stream_silver)
        .groupBy(window("trans_ts", "1 hour"), "category")
        .agg(*fraud_totals())
        .select(
            "*",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            fraud_rate(),
        )
    )
    table = fraud_metrics_table(streams.lake)
    keys = ["window_start", "category"]
    return streams.each_change(
        "fraud_metrics", totals_df, lambda updates_df, _: table.upsert(updates_df, keys)
    )


def final_hourly_counts_table(lake: Lake) -> Table:
    """Return the table of finalized counts per hourly window and ``state``."""
    table_schema = schema(
        window_start=TIMESTAMP,
        state=TEXT,
        delivery_count=BIGINT,
        txn_count=BIGINT,
        fraud_txns=BIGINT,
    )
    return lake.table("live/closed_hours", table_schema)


def excluded_events_table(lake: Lake) -> Table:
    """Return the table of events excluded from the finalized counts: late, early or missing a valid timestamp."""
    return lake.table("live/off_time_events", STREAM_BRONZE)


def _is_on_time() -> Column:
    lag = elapsed(col("trans_ts"), col("event_enqueued_ts"))
    return coalesce(F.abs(lag) <= duration(ON_TIME_TOLERANCE_HOURS * HOUR), lit(False))


def _read_timestamped_events(streams: Streams) -> DataFrame:
    return with_trans_ts(streams.read(streams.lake.stream_bronze))


def start_closed_hours(streams: Streams) -> StreamingQuery:
    """Append each hourly window's counts once the watermark passes it, then evict its state.

    Streaming queries do not support distinct counts, and a set of IDs per window would be unbounded. Instead,
    one aggregation deduplicates by transaction ID and a second counts the resulting rows when the window closes.
    """
    counts_df = (
        _read_timestamped_events(streams)
        .filter(_is_on_time())
        .select("trans_ts", "state", "trans_num", "is_fraud")
        .withWatermark("trans_ts", f"{WATERMARK_DELAY_HOURS} hours")
        .groupBy(window("trans_ts", "1 hour"), "state", "trans_num")
        .agg(count("*").alias("copies"), bool_or(is_fraud()).alias("is_fraud"))
        .groupBy("window", "state")
        .agg(
            F.sum("copies").alias("delivery_count"),
            count("trans_num").alias("txn_count"),
            count(when(col("is_fraud"), col("trans_num"))).alias("fraud_txns"),
        )
        .withColumn("window_start", col("window.start"))
    )
    table = final_hourly_counts_table(streams.lake)
    return streams.append(
        "closed_hours", counts_df.select(*table.schema.names), table, stateful=True
    )


def start_off_time(streams: Streams) -> StreamingQuery:
    """Append events that fail the on-time check to the excluded events table."""
    excluded_df = (
        _read_timestamped_events(streams).filter(~_is_on_time()).drop("trans_ts")
    )
    return streams.append(
        "off_time_events", excluded_df, excluded_events_table(streams.lake)
    )
