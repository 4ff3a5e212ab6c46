"""Skew-tolerant window functions: running aggregates, lag and lead over groups of any size.

A Spark window processes each group in one task, which fails when a fleet card or retail chain accounts
for a third of a table. Such groups are range-partitioned into slices that are scanned in parallel. Each
slice is then joined to a one-row summary of the others, so the result matches that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from txnlake import settings
from txnlake.operators.joins import (
    join_on_values,
    look_up,
    materialize_lookup_with_metrics,
)
from txnlake.session import materialize, materialize_with_metrics

# Expected number of rows in the skew detection sample for a group at the size limit.
_EXPECTED_SAMPLES_AT_LIMIT = 500


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    ``over`` applies the same function to both a slice's rows and the per-slice summaries. ``summary``
    aggregates a slice to one value, and ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum over the group's preceding rows, or 0 if there are none."""
    return WindowScan(
        value,
        over=lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_frame(window))
        ),
        summary=F.sum,
        combine=lambda slice_sum, cross_slice_sum: slice_sum
        + zeroifnull(cross_slice_sum),
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum over the group's preceding rows."""
    return WindowScan(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        F.max,
        greatest,
    )


def group_sum(value: Column) -> WindowScan:
    """Build a scan for the sum over the whole group."""
    return WindowScan(
        value,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        summary=F.sum,
        combine=lambda slice_sum, cross_slice_sum: coalesce(cross_slice_sum, slice_sum),
    )


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for the previous row's ``columns`` as a struct, or null for a group's first row."""
    return WindowScan(
        struct(*columns),
        over=lambda column, window: lag(column).over(window),
        summary=lambda column: max_by(column, "_position"),
        combine=coalesce,
    )


def next_row(*columns: str) -> WindowScan:
    """Build a scan for the next row's ``columns`` as a struct, or null for a group's last row."""
    return WindowScan(
        struct(*columns),
        over=lambda column, window: lead(column).over(window),
        summary=lambda column: min_by(column, "_position"),
        combine=coalesce,
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and skewed groups. The second result is None if no group is skewed.

    ``spark.txnlake.maxGroupRows`` sets the threshold. Group sizes are estimated from a sample,
    which only affects how a group is processed: every row appears in exactly one of the two results.
    """
    max_group_rows = settings.MAX_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_group_rows)
    materialized_df = materialize(df)
    sample_counts_df = (
        materialized_df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"))
    )
    skewed_keys_df, metrics = materialize_lookup_with_metrics(
        sample_counts_df.filter(col("_sampled") > max_group_rows * fraction)
    )
    if not metrics["rows"]:
        return materialized_df, None
    return join_on_values(
        materialized_df, skewed_keys_df, keys, "left_anti"
    ), join_on_values(materialized_df, skewed_keys_df, keys, "left_semi")


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **scans: WindowScan
) -> DataFrame:
    """Add one column per scan, computed over each group sorted by ``order``, which must have no ties.

    If ``keys`` is empty, the whole table is one group and is always sliced, so skew detection is skipped.
    """
    if not keys:
        return scan_in_slices(df, keys, order, **scans)
    regular_df, skewed_df = split_by_group_size(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    scanned_df = regular_df.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )
    return (
        scanned_df
        if skewed_df is None
        else scanned_df.unionByName(scan_in_slices(skewed_df, keys, order, **scans))
    )


def scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **scans: WindowScan
) -> DataFrame:
    """Compute :func:`scan_groups` over range-partitioned slices, for groups known to be large."""
    sliced_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        ),
        slices=zeroifnull(F.max("_slice")) + 1,
    )
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy("_position")
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")

    summaries_df = sliced_df.groupBy(*slice_keys).agg(
        *(scan.summary(scan.value).alias(name) for name, scan in scans.items())
    )
    cross_slice_values = struct(
        *(
            scan.over(col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        )
    )
    cross_slice_df = summaries_df.select(
        *slice_keys, cross_slice_values.alias("_carried")
    )

    # The window's default hash partitioning would assign several slices to some tasks and none to others.
    repartitioned_df = sliced_df.repartitionById(metrics["slices"], "_slice")
    scanned_df = repartitioned_df.withColumns(
        {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
    )
    result_cols = (
        scan.combine(col(name), col("_carried")[name]).alias(name)
        for name, scan in scans.items()
    )
    return look_up(scanned_df, cross_slice_df, slice_keys).select(
        *df.columns, *result_cols
    )
