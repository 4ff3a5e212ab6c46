"""Streaming deduplication of transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

# Number of salt buckets used to spread one ID's duplicates across tasks before the final deduplication.
NUM_SALT_BUCKETS = 64


def with_occurrence_counts(events_df: DataFrame) -> DataFrame:
    """Add a running-count row per ID to each micro-batch, for :func:`keep_first_arrivals`. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and send all rows for a hot key to
    one task. A running count is partially aggregated before the shuffle, and its state is just the ID and count.
    """
    counts_df = events_df.groupBy("trans_num").agg(count("*").alias("_copies_so_far"))
    return events_df.unionByName(counts_df, allowMissingColumns=True)


def keep_first_arrivals(
    batch_df: DataFrame, tiebreak_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the first arrival of each new ID. An ID is new if its count in this batch equals its running count.

    Ties on arrival order are broken by ``tiebreak_columns``, ascending with nulls last.
    """
    nulls_last_keys = (key for name in tiebreak_columns for key in (isnull(name), name))
    sort_key = (
        when(isnotnull("arrival_id"), struct("arrival_id", *nulls_last_keys))
        if tiebreak_columns
        else "arrival_id"
    )
    event_struct = struct(
        *(name for name in batch_df.columns if name != "_copies_so_far")
    )
    return (
        batch_df.groupBy("trans_num")
        .agg(
            min_by(event_struct, sort_key).alias("event"),
            (count("arrival_id") == F.max("_copies_so_far")).alias("is_new"),
        )
        .filter("is_new")
        .select("event.*")
    )


def drop_recent_duplicates(events_df: DataFrame, watermark_delay: str) -> DataFrame:
    """Drop rows with a null transaction ID, and duplicates arriving within ``watermark_delay`` of a retained row.

    The watermark is on arrival time, so state stays bounded and old transactions are not dropped as late data.
    A first pass on a salted key reduces skew from heavily duplicated IDs.
    """
    return (
        events_df.filter(col("trans_num").isNotNull())
        .withWatermark("event_enqueued_ts", watermark_delay)
        .withColumn("_salt", pmod(xxhash64("arrival_id"), lit(NUM_SALT_BUCKETS)))
        .dropDuplicatesWithinWatermark(["trans_num", "_salt"])
        .drop("_salt")
        .dropDuplicatesWithinWatermark(["trans_num"])
    )
