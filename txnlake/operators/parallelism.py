"""Helpers for choosing task counts and repartitioning data."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays, pmod

from txnlake.settings import MEGABYTE

# Minimum and maximum compressed input size per task.
_MIN_TASK_BYTES = MEGABYTE // 3
_MAX_TASK_BYTES = 128 * MEGABYTE


def default_task_count(spark: SparkSession) -> int:
    """Return the task count per stage. Core count alone is misleading because autoscaling clusters start small."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count_for_size(
    spark: SparkSession, size_bytes: int, max_task_bytes: int = _MAX_TASK_BYTES
) -> int:
    """Return a task count of one per core, adjusted to keep the input per task within the size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(size_bytes / max_task_bytes))


def spread_for_parsing(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a small table across the available cores before expensive per-row processing.

    Each Parquet row group is read by one task, so a table with few row groups leaves most cores idle.
    The shuffle is skipped if the table can already use at least half of the cores.
    """
    num_tasks = task_count_for_size(rows.sparkSession, size_bytes)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 2 * math.ceil(size_bytes / _MAX_TASK_BYTES) > 0
        else rows
    )


def repartition_for_write(
    rows: DataFrame,
    partition_col: Column,
    files_per_partition: Mapping[int, int],
    row_hash: Column,
) -> DataFrame:
    """Repartition so that a partitioned write uses one task per output file.

    ``files_per_partition`` maps each integer value of ``partition_col`` to a file count, and ``row_hash``
    selects the file for each row. Hash partitioning on both would assign some files to the same task.
    """
    if not files_per_partition:
        return rows
    file_counts = list(files_per_partition.values())
    *offsets, total_files = accumulate(file_counts, initial=0)
    offset, file_count = (
        map_from_arrays(lit(list(files_per_partition)), lit(values))[partition_col]
        for values in (offsets, file_counts)
    )
    return rows.repartitionById(
        total_files, (offset + pmod(row_hash, file_count)).cast("int")
    )
