"""Replay a stored feed through streams in bounded micro-batches, checkpointing progress by source file.

A feed's files may contain rows in any order. Order-independent streams read the feed in place. Order-dependent
streams receive it in deliveries, regardless of its size: rows from new files are range-partitioned, and each
partition is delivered as one micro-batch.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    percentile_approx,
    size,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from txnlake.sources.feeds import live_table, message_table
from txnlake.sources.files import Location
from txnlake.sources.lake import Lake
from txnlake.sources.table import PartitionSpec, Table
from txnlake.streaming.runtime import Stage, Streams, get_max_batch_bytes


def create_streams_for_feed(feed: Table, lake: Lake) -> Streams:
    """Create a :class:`Streams` configured for the feed's size."""
    return Streams(lake, feed_bytes=feed.size_bytes())


def consume_messages(
    data_dir: str, lake: Lake, *stages: Stage, order: str | None = None
) -> Lake:
    """Run streams with a data directory's messages as the inbox; see :func:`consume_live`."""
    feed = message_table(lake.spark, data_dir)
    return (
        replay(feed, order, lake.inbox, lake, *stages)
        if order
        else _run_in_place(feed, lake.fed_by(inbox=feed), stages)
    )


def consume_live(
    data_dir: str, lake: Lake, *stages: Stage, order: str | None = None
) -> Lake:
    """Run streams with a data directory's live events as streaming bronze, and return the lake they ran against.

    A later call resumes from the checkpoint and processes every new file, regardless of its age or contents.
    """
    feed = live_table(lake.spark, data_dir)
    if order:
        return replay(feed, order, lake.stream_bronze, lake, *stages)
    return _run_in_place(feed, lake.fed_by(stream_bronze=feed), stages)


def replay(
    feed: Table,
    order: str,
    target: Table,
    lake: Lake,
    *stages: Stage,
    min_deliveries: int = 1,
) -> Lake:
    """Deliver a feed's new rows to ``target`` in batches ordered by ``order``, running the streams after each one."""
    streams = replace(create_streams_for_feed(feed, lake), takes_whole_deliveries=True)
    deliveries = DeliveryQueue(feed, target, lake)
    has_run_before = target.exists()
    deliveries.take_in_order(order, min_deliveries)
    if has_run_before or not deliveries.waiting():
        streams.run_available(*stages)
    for _ in deliveries.released():
        streams.run_available(*stages)
    return lake


class DeliveryQueue:
    """Stages rows from a feed's new files in numbered partitions, and releases those to a target table.

    Spark's file source tracks ingested files. A partition is staged or released by a single rename, so a retry after
    any failure neither loses nor duplicates rows. ``renames`` maps feed columns to target columns whose names differ.
    """

    def __init__(
        self,
        feed: Table,
        target: Table,
        lake: Lake,
        renames: Mapping[str, str] | None = None,
    ) -> None:
        self._feed = feed
        self._into = target
        self._lake = lake
        self._renamed = dict(renames or {})
        staging_schema = StructType(list(target.schema)).add("part", "integer")
        self._held = Table(
            lake.spark, f"{target.path}/_held", staging_schema, PartitionSpec("part")
        )

    def take_in_order(self, order: str, min_partitions: int = 1) -> None:
        """Stage new rows in batch-sized range partitions on the ``order`` column, with nulls first."""

        def assign_partition(df: DataFrame) -> Column:
            sort_key = (
                unix_micros(order)
                if dict(df.dtypes)[order] == "timestamp"
                else col(order)
            )
            return _assign_quantile_bucket(
                df, sort_key, max(min_partitions, self._batches_for(df))
            )

        self._take_in(assign_partition)

    def take_in_periods(self, time_col: str, boundaries: Sequence) -> None:
        """Stage new rows by period: partition n holds the rows at or after exactly n of the ascending ``boundaries``."""
        self._take_in(lambda _: _bucket_index(col(time_col), boundaries))

    def take_in_ordered_periods(self, time_col: str, boundaries: Sequence) -> None:
        """Stage new rows split at the ascending ``boundaries``, and further into roughly batch-sized range partitions.

        Rows with the same timestamp always share a partition, and nulls come last. See :meth:`released_for`.
        """

        def assign_partition(df: DataFrame) -> Column:
            sort_key = coalesce(unix_micros(time_col), lit(2**63 - 1))
            period = when(isnull(time_col), len(boundaries)).otherwise(
                _bucket_index(col(time_col), boundaries)
            )
            # The partition ID increases with time, and later runs recover the period as the ID modulo the period count.
            return (
                _assign_quantile_bucket(df, sort_key, self._batches_for(df))
                * (len(boundaries) + 1)
                + period
            )

        self._take_in(assign_partition)

    def waiting(self) -> list[tuple[int, int]]:
        """Return the staging batch ID and partition ID of each pending delivery, in order."""
        return Location(self._lake.spark, self._held.path).numbered_folders(
            "batch_id", "part"
        )

    def released(self, max_partition_id: float = math.inf) -> Iterator[int]:
        """Release deliveries through ``max_partition_id`` one at a time, yielding each one's target batch ID."""
        for staging_batch_id, partition_id in self.waiting():
            if partition_id <= max_partition_id:
                yield self._deliver(staging_batch_id, partition_id)

    def released_for(self, period: int, boundaries: Sequence) -> Iterator[int]:
        """Like :meth:`released`, through a period staged by :meth:`take_in_ordered_periods` with ``boundaries``."""
        for staging_batch_id, partition_id in self.waiting():
            if partition_id % (len(boundaries) + 1) <= period:
                yield self._deliver(staging_batch_id, partition_id)

    def release(self, max_partition_id: int) -> list[int]:
        """Eagerly release all deliveries through ``max_partition_id``."""
        return list(self.released(max_partition_id))

    def _deliver(self, staging_batch_id: int, partition_id: int) -> int:
        return self._into.adopt_batch(
            f"{self._held.path}/batch_id={staging_batch_id}/part={partition_id}"
        )

    def _take_in(self, partitioner: Callable[[DataFrame], Column]) -> None:
        def stage_batch(df: DataFrame, batch_id: int) -> None:
            self._held.append_batch(
                df.withColumn("part", partitioner(df)).withColumnsRenamed(
                    self._renamed
                ),
                batch_id,
            )

        # Ordering requires all of a run's new rows at once, so this staging pass has no batch size limit.
        stream_name = f"intake/{self._into.path.removeprefix(self._lake.root).strip('/')}".replace(
            "/", "_"
        )
        Streams(self._lake, takes_whole_deliveries=True).run_available(
            lambda streams: streams.each_batch(
                stream_name, streams.read(self._feed), stage_batch
            )
        )

    def _batches_for(self, df: DataFrame) -> int:
        feed_batch_count = self._feed.size_bytes() / get_max_batch_bytes(
            self._lake.spark
        )
        if feed_batch_count <= 1:
            return 1
        return math.ceil(
            feed_batch_count * df.count() / max(1, self._feed.read().count())
        )


def split_at(df: DataFrame, column: str, boundaries: Sequence) -> list[DataFrame]:
    """Split a DataFrame on a non-null column; each of the ascending ``boundaries`` starts a new range."""
    before_conditions = [
        lit(False),
        *(col(column) < lit(boundary) for boundary in boundaries),
        lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_conditions)
    ]


def _assign_quantile_bucket(
    df: DataFrame, sort_key: Column, num_buckets: int
) -> Column:
    """Return each row's bucket index among ``num_buckets`` ranges of ``sort_key`` with roughly equal row counts."""
    if num_buckets <= 1:
        return lit(0)
    boundaries = df.agg(
        percentile_approx(sort_key, [i / num_buckets for i in range(1, num_buckets)])
    ).first()[0]
    return _bucket_index(sort_key, boundaries or [])


def _bucket_index(sort_key: Column, boundaries: Sequence) -> Column:
    return (
        size(F.filter(lit(list(boundaries)), lambda boundary: boundary <= sort_key))
        if boundaries
        else lit(0)
    )


def _run_in_place(feed: Table, lake: Lake, stages: Sequence[Stage]) -> Lake:
    create_streams_for_feed(feed, lake).run_available(*stages)
    return lake
