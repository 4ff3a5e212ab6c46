"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txnlake.operators.ordered import group_sum, scan_groups, sum_before


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    **percentiles: int
) -> DataFrame:
    """Return ``value_count`` and the requested nearest-rank percentiles for each group.

    Percentile 0 is the minimum and 100 the maximum. Nulls are ignored and values are not interpolated.
    ``weight`` optionally names a frequency column. Spark's built-in exact percentiles hold a whole group
    in memory, whereas this uses cumulative counts over the sorted values.
    """
    frequency = col("_copies")
    frequencies_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("_copies"))
    )
    cumulative_df = scan_groups(
        frequencies_df,
        keys,
        [value_col],
        _below=sum_before(frequency),
        _all=group_sum(frequency),
    )

    def compute_percentile(percentile: int) -> Column:
        return F.min(
            when(
                (col("_below") + frequency) * 100 >= col("_all") * percentile,
                col(value_col),
            )
        )

    percentile_cols = (
        compute_percentile(percentile).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"), *percentile_cols
    )
