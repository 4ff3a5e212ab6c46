"""Sketch jobs over a data directory. Jobs that persist a sketch write it to ``lake_dir`` or a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from txnlake.plans.facts import read_batch_facts
from txnlake.sketches.heavy_merchants import MerchantHeavyHitters
from txnlake.sketches.known_ids import KnownIdsFilter
from txnlake.sketches.merchants import (
    estimate_amount_quantiles,
    estimate_distinct_cards,
)
from txnlake.sources.feeds import read_all_transactions, read_history, read_live
from txnlake.sources.lake import Lake
from txnlake.streaming.replay import consume_live


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's distinct card count, per month and overall."""
    return estimate_distinct_cards(read_all_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's median and upper-percentile amounts, to set review limits."""
    return estimate_amount_quantiles(read_batch_facts(spark, data_dir))


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track merchants with over 1% of the live stream in bounded memory, to detect traffic spikes and skew."""
    tracker = MerchantHeavyHitters(Lake(spark, lake_dir))
    consume_live(data_dir, tracker.lake, tracker.start)
    return tracker.above(0.01)


def approx_known_ids(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check live ids against a stored Bloom filter of the history, so that only possible duplicates need a lookup."""
    bloom_filter = KnownIdsFilter(Lake(spark, lake_dir))
    bloom_filter.store(read_history(spark, data_dir))
    live = read_live(spark, data_dir).dropna(subset="trans_num")
    return bloom_filter.screen(
        live.groupBy("trans_num").agg(count("*").alias("delivery_count"))
    )
