"""Per-batch consumer metrics for monitoring ingestion."""

import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from txnlake.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, schema
from txnlake.session import create_small_dataframe
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.consumer import INPUT_METRIC

_REPORT_TIMEOUT_SECONDS = 120


class BatchProgressListener(StreamingQueryListener):
    """Buffers every bronze and silver progress report until consumed, since Spark retains only the most recent ones."""

    def __init__(self) -> None:
        self._untaken = defaultdict(list)
        self._last_heard = defaultdict(lambda: -1)
        self._arrival = threading.Condition()

    def onQueryStarted(self, event) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryTerminated(self, event) -> None:
        """Ignore termination events, which carry no metrics."""

    def onQueryProgress(self, event) -> None:
        """Buffer the progress report if the batch read input rows."""
        report = event.progress
        if INPUT_METRIC in report.observedMetrics:
            with self._arrival:
                self._untaken[str(report.runId)].append(report)
                self._last_heard[str(report.runId)] = report.batchId
                self._arrival.notify_all()

    def take(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        """Wait for and return the reports of all batches that the query has completed since the last call."""
        completed_ids = [
            report.batchId
            for report in query.recentProgress
            if INPUT_METRIC in report.observedMetrics
        ]
        run_id = query.runId
        last_batch_id = max(completed_ids, default=-1)
        with self._arrival:
            if not self._arrival.wait_for(
                lambda: self._last_heard[run_id] >= last_batch_id,
                _REPORT_TIMEOUT_SECONDS,
            ):
                raise TimeoutError(
                    f"Spark did not deliver the report of batch {last_batch_id}."
                )
            return self._untaken.pop(run_id, [])

    def rows_read(self, query: StreamingQuery) -> int:
        """Consume the reports from :meth:`take` and return their total input row count, including duplicates."""
        return sum(map(_get_input_row_count, self.take(query)))


@contextmanager
def batch_reports(spark: SparkSession) -> Iterator[BatchProgressListener]:
    """Register a progress listener for the duration of a ``with`` block."""
    listener = BatchProgressListener()
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)


def progress_table(lake: Lake) -> Table:
    """Return the table of metrics per stream and batch. ``backlog_rows`` counts unread source rows after the batch."""
    progress_schema = schema(
        stream_name=TEXT,
        batch_id=BIGINT,
        started_at=TIMESTAMP,
        duration_ms=BIGINT,
        input_rows=BIGINT,
        rows_per_second=DOUBLE,
        backlog_rows=BIGINT,
        remembered_ids=BIGINT,
        state_bytes=BIGINT,
    )
    return lake.table("monitoring/consumer_progress", progress_schema)


class ProgressLog:
    """Appends the consumer's reports to :func:`progress_table`. Each delivery to the inbox is counted only once."""

    def __init__(self, lake: Lake, listener: BatchProgressListener) -> None:
        self._lake = lake
        self._reports = listener
        self._table = progress_table(lake)
        logged_totals_df = (
            self._table.read().groupBy("stream_name").agg(F.sum("input_rows"))
        )
        self._rows_read = defaultdict(int, logged_totals_df.collect())
        self._inbox_rows = self._inbox_batches = 0

    def update(self, queries: Sequence[StreamingQuery]) -> int:
        """Log the newly completed bronze and silver batches, and return how many were logged.

        The backlog is measured against each stream's source row count at the time of the call.
        """
        bronze_query, silver_query = queries
        # Fetch the downstream reports first so that silver is never ahead of bronze.
        silver_reports = self._reports.take(silver_query)
        entries = []
        source_row_count = self._count_inbox()
        for stream_name, reports in [
            ("bronze", self._reports.take(bronze_query)),
            ("silver", silver_reports),
        ]:
            for report in reports:
                input_row_count = _get_input_row_count(report)
                self._rows_read[stream_name] += input_row_count
                entries.append(
                    (
                        stream_name,
                        report.batchId,
                        datetime.fromisoformat(report.timestamp),
                        report.batchDuration,
                        input_row_count,
                        1000 * input_row_count / max(report.batchDuration, 1),
                        max(0, source_row_count - self._rows_read[stream_name]),
                        sum(state.numRowsTotal for state in report.stateOperators),
                        sum(state.memoryUsedBytes for state in report.stateOperators),
                    )
                )
            source_row_count = self._rows_read[stream_name]
        return (
            self._table.append(
                create_small_dataframe(self._lake.spark, entries, self._table.schema)
            )
            if entries
            else 0
        )

    def _count_inbox(self) -> int:
        next_batch_id = self._lake.inbox.next_batch_id()
        if next_batch_id > self._inbox_batches:
            self._inbox_rows += self._lake.inbox.read_batches(
                range(self._inbox_batches, next_batch_id)
            ).count()
            self._inbox_batches = next_batch_id
        return self._inbox_rows


def _get_input_row_count(report: StreamingQueryProgress) -> int:
    return report.observedMetrics[INPUT_METRIC]["rows"]
