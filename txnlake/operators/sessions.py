"""Event sessionization based on inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from txnlake.functions.times import duration, elapsed, time_bucket
from txnlake.operators.joins import look_up


def with_sessions(
    df: DataFrame, events_df: DataFrame, key: str, time: str, gap_seconds: int
) -> DataFrame:
    """Filter ``df`` to rows within a session of ``events_df`` and add ``session_no``, starting at 1 per key.

    An event starts a new session if it occurs more than ``gap_seconds`` after the key's previous event.

    Events are pre-aggregated into time buckets of ``gap_seconds``. A bucket cannot contain two sessions,
    and a session cannot skip a bucket. The window therefore processes at most one row per bucket, even
    for hot keys, and rows are matched to sessions with an equi-join on the bucket.
    """
    bucket = time_bucket(col(time), gap_seconds).alias("_slot")
    key_window = Window.partitionBy(key).orderBy("_slot")
    session_window = Window.partitionBy(key, "session_no")
    is_same_session = elapsed(lag("_last").over(key_window), col("_first")) <= duration(
        gap_seconds
    )
    buckets_df = (
        events_df.groupBy(key, bucket)
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .withColumn("_starts", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_starts").over(key_window).cast("int"))
        .withColumns(
            {
                "_first": F.min("_first").over(session_window),
                "_last": F.max("_last").over(session_window),
            }
        )
    )
    return (
        look_up(df.select("*", bucket), buckets_df.drop("_starts"), [key, "_slot"])
        .filter(col(time).between(col("_first"), col("_last")))
        .select(*df.columns, "session_no")
    )
