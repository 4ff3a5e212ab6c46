"""Arrival lag metrics and watermark sizing for live events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    inline,
    lit,
    min_by,
    struct,
)

from txnlake.functions.measures import fraud_txns, is_fraud, txn_count
from txnlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    duration,
    elapsed,
    hour_start,
    seconds_between,
    time_bucket,
    utc_date,
)
from txnlake.operators.joins import look_up
from txnlake.operators.ordered import max_before, scan_groups
from txnlake.operators.quantiles import exact_quantiles
from txnlake.plans.silver import with_trans_ts

CANDIDATE_DELAYS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, 7 * DAY)


def lag_per_hour(live: DataFrame) -> DataFrame:
    """Summarize event-to-broker lag in seconds by arrival hour, with exact percentiles."""
    arrival_ts = col("event_enqueued_ts")
    lag = col("lag")
    lags = with_trans_ts(live).select(
        hour_start(arrival_ts).alias("arrival_hour"),
        seconds_between(col("trans_ts"), arrival_ts).alias("lag"),
    )
    counts = lags.groupBy("arrival_hour").agg(
        count("*").alias("delivery_count"),
        count_if(lag.isNull()).alias("untimed_count"),
        count_if(lag < 0).alias("early_count"),
        count_if(lag > HOUR).alias("late_count"),
    )
    percentiles = exact_quantiles(
        lags, ["arrival_hour"], "lag", lag_p50=50, lag_p95=95, lag_max=100
    )
    return counts.join(percentiles.drop("value_count"), "arrival_hour", "left")


def evaluate_watermark_delays(
    live: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the first arrivals each watermark delay (in seconds) would drop and the duplicates it would miss."""
    events = with_trans_ts(live.dropna(subset="trans_num")).select(
        "arrival_id", "trans_num", "trans_ts", "event_enqueued_ts", "is_fraud"
    )
    duplicate_ids = (
        events.groupBy("trans_num")
        .agg(
            F.min("arrival_id").alias("first_id"),
            min_by("event_enqueued_ts", "arrival_id").alias("first_arrived"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    events_with_max_ts = scan_groups(
        events, [], ["arrival_id"], newest=max_before(col("trans_ts"))
    )

    is_duplicate = coalesce(col("arrival_id") > col("first_id"), lit(False))

    def build_delay_metrics(delay: int) -> Column:
        is_late = ~is_duplicate & (
            elapsed(col("trans_ts"), col("newest")) > duration(delay)
        )
        is_missed = is_duplicate & (
            elapsed(col("first_arrived"), col("event_enqueued_ts")) > duration(delay)
        )
        return struct(
            lit(delay).alias("delay_seconds"),
            count_if(~is_duplicate).alias("original_count"),
            count_if(is_duplicate).alias("repeat_count"),
            count_if(is_late).alias("late_originals"),
            count_if(is_late & is_fraud()).alias("late_frauds"),
            count_if(is_missed).alias("escaped_repeats"),
        )

    return (
        look_up(events_with_max_ts, duplicate_ids, ["trans_num"], "left")
        .agg(array(*map(build_delay_metrics, delays)).alias("costs"))
        .select(inline("costs"))
    )


def find_arrival_gaps(live: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive arrivals.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's first and last arrivals
    are needed. The size of the global sort is therefore bounded by the time range, not the event count.
    """
    arrival_ts = col("event_enqueued_ts")
    gap_start = col("silent_from")
    gap_end = col("silent_until")
    return (
        live.groupBy(time_bucket(arrival_ts, min_seconds))
        .agg(F.min(arrival_ts).alias("silent_until"), F.max(arrival_ts).alias("last"))
        .withColumn("silent_from", F.lag("last").over(Window.orderBy("last")))
        .filter(elapsed(gap_start, gap_end) > duration(min_seconds))
        .select(
            gap_start,
            gap_end,
            seconds_between(gap_start, gap_end).alias("silent_seconds"),
        )
    )


def completeness_per_day(arrivals: DataFrame) -> DataFrame:
    """Compute each transaction date's share of first arrivals received by end of day, a day later and a week later."""
    days_late = date_diff(utc_date(col("event_enqueued_ts")), "trans_date")
    cutoff_days = {"same_day_share": 0, "next_day_share": 1, "week_later_share": 7}
    shares = (
        (count_if(days_late <= days) / count("*")).alias(name)
        for name, days in cutoff_days.items()
    )
    late_frauds = count_if(is_fraud() & (days_late > 0)).alias("late_frauds")
    arrivals_with_date = arrivals.dropna(subset="trans_date")
    return arrivals_with_date.groupBy("trans_date").agg(
        txn_count(), fraud_txns(), late_frauds, *shares
    )
