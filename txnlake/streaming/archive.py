"""Small-file compaction of streaming bronze into an archive table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_date, xxhash64
from pyspark.sql.types import StructType

from txnlake.functions.measures import total_amount
from txnlake.functions.times import utc_date
from txnlake.operators.parallelism import repartition_for_write
from txnlake.schemas import DATE, STREAM_BRONZE
from txnlake.sources.lake import Lake
from txnlake.sources.table import PartitionSpec, Table

ROWS_PER_FILE = 1_000_000


def archive_table(lake: Lake) -> Table:
    """Return the streaming bronze archive table, partitioned by UTC arrival date."""
    table_schema = StructType(list(STREAM_BRONZE)).add("arrival_date", DATE)
    return lake.table(
        "archive/transactions", table_schema, PartitionSpec("arrival_date")
    )


def compact_stream_bronze(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Compact streaming bronze into the archive, verify that the row counts match, and return the count.

    Each date partition gets as few files as ``rows_per_file`` allows, with one task per file. The source
    table and its checkpoint are not modified, so this is safe to run while the stream is active.
    """
    bronze_df = lake.stream_bronze.read().withColumn(
        "arrival_date", utc_date(col("event_enqueued_ts"))
    )
    epoch_day = unix_date("arrival_date")
    # Safe to collect: there is only one row per day.
    rows_per_day = dict(bronze_df.groupBy(epoch_day).count().collect())
    files_per_day = {
        day: math.ceil(count / rows_per_file)
        for day, count in rows_per_day.items()
        if day is not None
    }
    archive = archive_table(lake)
    archive.overwrite(
        repartition_for_write(
            bronze_df, epoch_day, files_per_day, xxhash64("arrival_id")
        )
    )

    archived_count = archive.read().count()
    source_count = sum(rows_per_day.values())
    if archived_count != source_count:
        raise RuntimeError(
            f"The archive holds {archived_count} rows, but streaming bronze had {source_count}."
        )
    return archived_count


def summarize_archive(lake: Lake) -> DataFrame:
    """Return control totals and the data file count for each archive partition."""
    return (
        archive_table(lake)
        .read()
        .withColumn("file", col("_metadata.file_name"))
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("trans_num").alias("distinct_txns"),
            F.min("arrival_id").alias("first_arrival_id"),
            F.max("arrival_id").alias("last_arrival_id"),
            total_amount(),
            count_distinct("file").alias("file_count"),
        )
    )
