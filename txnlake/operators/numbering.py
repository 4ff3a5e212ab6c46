"""Global row numbering and ranking without a single-partition sort of the table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from txnlake.operators.joins import join_on_values
from txnlake.session import materialize, create_small_dataframe


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive row index in the given sort order.

    Rows are range-partitioned and sorted, and each partition's local ids are offset by the preceding row count.
    The partitions are materialized because their bounds are sampled; only per-partition statistics are collected.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_local"), count("*")).collect()
    )
    start_indices = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets = [
        (partition_id, start_index - min_id)
        for (partition_id, min_id, _), start_index in zip(
            partition_stats, start_indices, strict=False
        )
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    index = col("_local") + col("_shift")
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, index.alias(output_col)
    )


def with_count_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank groups by descending row count. The rank is 1 plus the number of groups with a larger count.

    Only the distinct counts are sorted in a single partition, and n rows produce at most sqrt(2n) of them.
    """
    larger_counts_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("_groups").over(larger_counts_window), lit(0)) + 1
    ranks_df = (
        df.groupBy(count_col)
        .agg(count("*").alias("_groups"))
        .select(count_col, rank.alias(output_col))
    )
    return join_on_values(df, ranks_df, [count_col])
