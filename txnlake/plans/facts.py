"""Denormalized fact transactions with all their source columns.

The stored fact table contains only keys and measures. Analyses that need a transaction's original card,
category or address use these DataFrames instead, which contain exactly the same transactions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from txnlake.plans.silver import first_arrivals, to_silver
from txnlake.sources.feeds import read_history, read_live


def batch_facts(silver: DataFrame) -> DataFrame:
    """Return the silver rows that the batch load turns into facts: those with a non-null card and merchant."""
    return silver.filter("cc_num IS NOT NULL AND merchant IS NOT NULL")


def merged_facts(silver: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the batch facts after an insert-only merge of ``live_df``, with each row's source in ``origin``.

    Deduplication has already partitioned both sides by transaction id, so the join adds no shuffle.
    """
    batch_df = batch_facts(silver).withColumn("origin", lit("batch")).alias("batch")
    select_exprs = (
        f"IF(origin IS NULL, stream.{name}, batch.{name}) AS {name}"
        for name in silver.columns
    )
    return batch_df.join(
        first_arrivals(live_df).alias("stream"),
        expr("batch.trans_num = stream.trans_num"),
        "full",
    ).selectExpr(*select_exprs, "coalesce(origin, 'stream') AS origin")


def read_silver(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Read and clean the historical data in ``data_dir``. ``in_place`` shuffles far less when most columns are needed."""
    return to_silver(read_history(spark, data_dir), in_place=in_place)


def read_batch_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts from the historical data in ``data_dir``."""
    return batch_facts(read_silver(spark, data_dir))


def read_merged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and merge the facts from the historical data and live feed in ``data_dir``."""
    return merged_facts(read_silver(spark, data_dir), read_live(spark, data_dir))
