"""Publish transactions as broker messages and parse messages back into transactions."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)

from txnlake.functions.payloads import decode_body, encode_payload, with_payload_fields
from txnlake.functions.times import floor_div
from txnlake.operators.dedupe import ascending
from txnlake.operators.numbering import with_row_index
from txnlake.schemas import BIGINT, BINARY, FIELDS, STREAM_BRONZE, TIMESTAMP, schema
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table

log = logging.getLogger(__name__)

PRODUCER_BATCH_SIZE = 50

# Payload key for the source row index.
INDEX_KEY = "Unnamed: 0"

# Inclusive range of epoch seconds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_PUBLISHED_EVENTS_SCHEMA = schema(
    message_id=BIGINT,
    row_id=BIGINT,
    seq=BIGINT,
    batch_no=BIGINT,
    enqueued_time=TIMESTAMP,
    body=BINARY,
)


class Envelope(NamedTuple):
    """Column names of the message envelope.

    Without an ``id`` that increases in arrival order, messages are ordered by timestamp: ``arrival_id`` is the
    timestamp in epoch microseconds, and messages with a null timestamp sort last.
    """

    body: str = "body"
    time: str = "enqueued_time"
    id: str | None = "message_id"


def with_replay_sequence(df: DataFrame) -> DataFrame:
    """Add a zero-based ``seq`` ordered by ``unix_time``, with ``trans_num`` and the unique ``row_id`` as tiebreakers.

    If there is no ``row_id`` column, the remaining fields break ties and ``row_id`` is set to ``seq``.
    """
    if "row_id" in df.columns:
        return with_row_index(
            df, ascending("unix_time", "trans_num", "row_id"), "seq", start=0
        )
    order = ascending(*dict.fromkeys(["unix_time", "trans_num", *FIELDS]))
    return with_row_index(df, order, "seq", start=0).withColumn("row_id", col("seq"))


def with_batch_number(
    sequenced_df: DataFrame, batch_size: int = PRODUCER_BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no``, which groups rows into producer batches by ``seq``."""
    return sequenced_df.withColumn("batch_no", floor_div(col("seq"), batch_size))


def with_json_body(df: DataFrame) -> DataFrame:
    """Add ``body``, containing the row index and the 22 transaction fields serialized as JSON."""
    return df.withColumn("body", encode_payload(col("row_id").alias(INDEX_KEY)))


def published_events_table(lake: Lake) -> Table:
    """Return the inbox table with its schema extended by the extra columns written when publishing."""
    return replace(lake.inbox, schema=_PUBLISHED_EVENTS_SCHEMA)


def publish_events(df: DataFrame, lake: Lake) -> int:
    """Publish each row to the lake's inbox as a new event, in time order, and return the event count.

    Message ids continue from the highest id in the inbox, and the export becomes visible to the consumer atomically.
    """
    inbox = published_events_table(lake)
    first_id = (
        inbox.read().agg(zeroifnull(F.max("message_id") + 1)).first()[0]
        if inbox.exists()
        else 0
    )
    unix_time = col("unix_time")
    events_df = with_json_body(with_batch_number(with_replay_sequence(df))).withColumns(
        {
            "message_id": col("seq") + first_id,
            "enqueued_time": timestamp_seconds(
                when(unix_time.between(*_EPOCH_SECONDS_RANGE), unix_time)
            ),
            "body": col("body").cast("binary"),
        }
    )
    published_count = inbox.append_batch(events_df, inbox.next_batch_id())
    log.info("Published %d events to %s", published_count, inbox.path)
    return published_count


def decode_messages(messages: DataFrame, envelope: Envelope = Envelope()) -> DataFrame:
    """Return each message's ``arrival_id``, decoded body (``json_text``) and enqueue timestamp."""
    enqueued_ts = col(envelope.time).cast("timestamp")
    arrival_id = (
        col(envelope.id).cast("bigint")
        if envelope.id
        else coalesce(unix_micros(enqueued_ts), lit(2**63 - 1))
    )
    json_text = decode_body(col(envelope.body))
    return messages.select(
        arrival_id.alias("arrival_id"),
        json_text.alias("json_text"),
        enqueued_ts.alias("event_enqueued_ts"),
    )


def parse_messages(messages: DataFrame, envelope: Envelope = Envelope()) -> DataFrame:
    """Parse batch or streaming messages into streaming bronze rows, one per message, even if malformed."""
    return with_payload_fields(decode_messages(messages, envelope), "json_text").select(
        *STREAM_BRONZE.names
    )
