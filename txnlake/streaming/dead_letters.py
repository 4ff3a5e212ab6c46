"""Validating bronze stream that routes invalid messages to a dead-letter table instead of storing them as nulls."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnlake.plans.events import parse_messages
from txnlake.quality.messages import with_rejection_reason
from txnlake.schemas import BIGINT, BINARY, TEXT, TIMESTAMP, schema
from txnlake.session import materialize_with_metrics, run_concurrently
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.runtime import Streams


def dead_letter_table(lake: Lake) -> Table:
    """Return the table of rejected messages, which retains their raw bytes so they can be fixed and replayed."""
    table_schema = schema(
        message_id=BIGINT, enqueued_time=TIMESTAMP, reason=TEXT, body=BINARY
    )
    return lake.table("quarantine/messages", table_schema)


def start_validating_bronze(streams: Streams) -> StreamingQuery:
    """Route each message to streaming bronze or the dead-letter table. Use instead of the standard bronze stream.

    A rejected message is written only once, even if the broker redelivers it.
    """
    lake = streams.lake
    quarantine_table = dead_letter_table(lake)

    def route_messages(batch_df: DataFrame, batch_id: int) -> None:
        message_id = col("message_id")
        validated_df, id_bounds = materialize_with_metrics(
            with_rejection_reason(batch_df),
            low=F.min(message_id),
            high=F.max(message_id),
        )
        valid_df = parse_messages(validated_df.filter("reason IS NULL"))
        existing_df = quarantine_table.read().filter(
            message_id.between(id_bounds["low"], id_bounds["high"])
        )
        rejected_df = (
            validated_df.filter("reason IS NOT NULL")
            .distinct()
            .join(existing_df, "message_id", "left_anti")
        )
        run_concurrently(
            lake.spark,
            partial(lake.stream_bronze.append_batch, valid_df, batch_id),
            partial(quarantine_table.append_batch, rejected_df, batch_id),
        )

    return streams.each_batch("validating_bronze", streams.read_inbox(), route_messages)
