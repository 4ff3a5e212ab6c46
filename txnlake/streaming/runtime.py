"""Start and stop a lake's streaming queries.

A stream is defined by a ``start_...`` function that takes :class:`Streams`. The same definition runs
always-on when it is called directly, and as a scheduled job through :meth:`Streams.run_available`.
"""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnlake.operators.parallelism import (
    spread_for_parsing,
    task_count_for_size,
    default_task_count,
)
from txnlake.settings import BATCH_BYTES_PER_TASK, MEGABYTE, parquet_codec
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table

StreamStarter = Callable[["Streams"], StreamingQuery]

# A single stream, or several that run concurrently.
Stage = StreamStarter | Sequence[StreamStarter]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Use RocksDB because state that tracks every transaction does not fit on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_FEED_BYTES_PER_STATE_PARTITION = 1024 * MEGABYTE

# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Streams:
    """Configures and runs the streaming queries of one lake.

    ``trigger`` holds the arguments of ``DataStreamWriter.trigger``. ``feed_bytes`` is the input size, if known, and
    sets the partition counts for parsing and state. ``count_state_rows`` reports the state row count in each batch's
    progress, at the cost of an extra lookup per write. A backlog is read in batches of :func:`get_max_batch_bytes`,
    oldest file first, unless the caller limits batch sizes itself and sets ``takes_whole_deliveries``.
    ``inbox_is_spread`` skips repartitioning when the inbox already has one file per task, as it does after publishing.
    """

    lake: Lake
    trigger: dict = field(default_factory=lambda: {"processingTime": "0 seconds"})
    feed_bytes: int = 0
    count_state_rows: bool = False
    takes_whole_deliveries: bool = False
    inbox_is_spread: bool = False

    def read(self, table: Table) -> DataFrame:
        """Read one of the lake's tables as a stream."""
        options = (
            {}
            if self.takes_whole_deliveries
            else {"maxBytesPerTrigger": str(get_max_batch_bytes(self.lake.spark))}
        )
        return table.read_stream(**options)

    def read_inbox(self) -> DataFrame:
        """Stream the broker's messages, in enough partitions to parse them on all cores."""
        messages_df = self.read(self.lake.inbox)
        return (
            messages_df
            if self.inbox_is_spread
            else spread_for_parsing(messages_df, self.feed_bytes)
        )

    def append(
        self, name: str, stream_df: DataFrame, table: Table, stateful: bool = False
    ) -> StreamingQuery:
        """Append a stream to a table with exactly-once semantics. The table must never have another writer."""
        writer = stream_df.writeStream.format("parquet").option(
            "compression", parquet_codec(self.lake.spark)
        )
        return self._start(name, writer.option("path", table.path), stateful)

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``handler``, which must be idempotent as the last batch may be retried."""
        return self._start(
            name, stream_df.writeStream.foreachBatch(handler), stateful=False
        )

    def each_change(
        self, name: str, agg_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Like :meth:`each_batch`, but in update mode: pass only the aggregate rows that each batch changed."""
        return self._start(
            name,
            agg_df.writeStream.outputMode("update").foreachBatch(handler),
            stateful=True,
        )

    def run_available(self, *stages: Stage) -> list[StreamingQuery]:
        """Process all available data, then stop and return the finished queries.

        Stages run sequentially so that each sees the output of the previous one.
        """
        available_now_streams = replace(self, trigger={"availableNow": True})
        queries: list[StreamingQuery] = []
        try:
            for stage in stages:
                for start in stage if isinstance(stage, Sequence) else [stage]:
                    queries.append(start(available_now_streams))
                for query in queries:
                    query.awaitTermination()
        finally:
            stop_streams(queries)
        return queries

    @contextmanager
    def running(self, *starters: StreamStarter) -> Iterator[list[StreamingQuery]]:
        """Run streams for the duration of a ``with`` block, and raise on exit if any has failed."""
        queries: list[StreamingQuery] = []
        try:
            for start in starters:
                queries.append(start(self))
            yield queries
            for query in queries:
                if error := query.exception():
                    raise error
        finally:
            stop_streams(queries)

    def _state_partitions(self) -> int:
        """Return the state partition count. It cannot change later, so only scratch lakes go below the session's."""
        spark = self.lake.spark
        min_partitions = (
            2 if self.lake.is_scratch else int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
        )
        return max(
            min_partitions,
            task_count_for_size(
                spark, self.feed_bytes, _FEED_BYTES_PER_STATE_PARTITION
            ),
        )

    def _start(
        self, name: str, writer: DataStreamWriter, stateful: bool
    ) -> StreamingQuery:
        defaults = _STATE_DEFAULTS | {
            _TRACK_STATE_ROWS_CONF: str(self.count_state_rows).lower()
        }
        if self.lake.root.startswith("file:"):
            defaults |= _MOUNTED_FS_DEFAULTS
        overrides = {}
        if stateful and self.feed_bytes:
            overrides[_SHUFFLE_PARTITIONS_CONF] = str(self._state_partitions())
        with _temporary_settings(self.lake.spark, defaults, overrides):
            return writer.trigger(**self.trigger).start(
                checkpointLocation=self.lake.progress_dir(name)
            )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes on disk."""
    return BATCH_BYTES_PER_TASK.of(spark) * default_task_count(spark)


def start_copy(
    name: str, source: Table, target: Table, streams: Streams
) -> StreamingQuery:
    """Start a stream that appends rows from ``source`` to ``target`` unchanged."""
    return streams.append(name, streams.read(source), target)


def append_idempotent(rows: DataFrame, table: Table, batch_id: int) -> None:
    """Append a stateful stream's micro-batch output, unless a previous attempt already wrote it."""
    if table.has_batch(batch_id):
        # The batch must still be computed for the state store to be updated.
        rows.write.format("noop").mode("append").save()
    else:
        table.append_batch(rows, batch_id)


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Block until the running queries have processed all available data. Pass upstream queries first."""
    for query in queries:
        query.processAllAvailable()


def stop_streams(queries: Iterable[StreamingQuery]) -> None:
    """Stop the given queries, leaving other queries in the session running."""
    for query in queries:
        query.stop()


@contextmanager
def _temporary_settings(
    spark: SparkSession, defaults: dict[str, str], overrides: dict[str, str]
) -> Iterator[None]:
    """Apply session settings temporarily so that a query can copy them at startup."""
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in defaults | overrides}
        changes = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        } | overrides
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in changes:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
