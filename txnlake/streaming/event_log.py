"""Event log that holds the state of streams that correlate a card's events with unbounded lateness.

Without a watermark, these streams must retain every event. A state store would keep all of them on the
executors and send a hot card or a burst of duplicates to a single task. Instead, events are written to a
narrow Parquet log partitioned by day, and each micro-batch reads only the partitions it needs. Processing
is then regular DataFrame code, which can aggregate before the shuffle and split skewed keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.times import DAY, floor_div, time_bucket
from txnlake.operators.joins import look_up
from txnlake.plans.silver import with_trans_ts
from txnlake.session import materialize_with_metrics
from txnlake.sources.files import Location, literal_path
from txnlake.streaming.runtime import Streams

CARD_SLOT_COLUMNS = ("cc_num", "slot")


@dataclass(frozen=True)
class CardBatch:
    """A micro-batch already written to the event log. Each event has a ``slot`` (time bucket) and a ``batch_no``.

    ``reach`` is the time range of the batch's slots in epoch seconds, padded by one slot on each side.
    """

    log_dir: str
    number: int
    slot_seconds: int
    events: DataFrame
    reach: range

    def is_new(self) -> Column:
        """Return a predicate that is true for events from this batch."""
        return col("batch_no") == self.number

    def nearby_slots(self) -> DataFrame:
        """Return the distinct (card, slot) pairs in this batch, including the previous and next slot of each."""
        return self.events.selectExpr(
            "cc_num", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()

    def with_earlier(self, slots_df: DataFrame) -> DataFrame:
        """Union this batch with earlier batches' events that match the given distinct (card, slot) pairs."""
        if self.number == 0:
            return self.events
        spark = self.events.sparkSession
        # Safe to hold on the driver: both lists have at most one entry per day.
        keys_df, metrics = materialize_with_metrics(
            slots_df.select(*CARD_SLOT_COLUMNS),
            days=collect_set(_slot_to_day(self.slot_seconds)),
        )
        days = {
            day for (day,) in Location(spark, self.log_dir).numbered_folders("day")
        } & set(metrics["days"])
        if not days:
            return self.events
        partition_paths = (literal_path(f"{self.log_dir}/day={day}") for day in days)
        log_df = (
            spark.read.schema(self.events.schema)
            .option("basePath", self.log_dir)
            .parquet(*partition_paths)
        )
        earlier_df = log_df.filter(col("batch_no") < self.number)
        return self.events.unionByName(
            look_up(earlier_df, keys_df, CARD_SLOT_COLUMNS, "left_semi")
        )


def start_logged_stream(
    streams: Streams,
    name: str,
    slot_seconds: int,
    columns: Sequence[str],
    batch_handler: Callable[[CardBatch], None],
) -> StreamingQuery:
    """Log events that have a card, ID and valid timestamp, with ``columns``, and call ``batch_handler`` per batch."""
    key_columns = ["cc_num", "trans_num", "trans_ts"]
    events_df = (
        with_trans_ts(streams.read(streams.lake.stream_bronze))
        .dropna(subset=key_columns)
        .select(
            *key_columns,
            *columns,
            time_bucket(col("trans_ts"), slot_seconds).alias("slot"),
        )
        .withColumn("day", _slot_to_day(slot_seconds))
    )
    log_dir = streams.lake.path(f"event_logs/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch_no", lit(batch_id).cast("bigint")).hint(
            "rebalance", "day"
        )
        new_events_df, slot_bounds = materialize_with_metrics(
            tagged_df, first=F.min("slot"), last=F.max("slot")
        )
        if slot_bounds["first"] is None:
            return
        # Dynamic partition overwrite keeps retries idempotent: a retried batch replaces its own partitions.
        writer = new_events_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch_no").parquet(log_dir)
        time_range = range(
            (slot_bounds["first"] - 1) * slot_seconds,
            (slot_bounds["last"] + 2) * slot_seconds,
        )
        batch_handler(
            CardBatch(log_dir, batch_id, slot_seconds, new_events_df, time_range)
        )

    return streams.each_batch(name, events_df, process_batch)


def _slot_to_day(slot_seconds: int) -> Column:
    return floor_div(col("slot") * slot_seconds, DAY)
