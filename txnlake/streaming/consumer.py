"""Consumer that ingests broker messages into streaming bronze and deduplicates them into streaming silver."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnlake.operators.dedupe import first_per_key
from txnlake.plans.events import Envelope, parse_messages
from txnlake.plans.silver import (
    keep_valid_amounts,
    with_event_columns,
    with_holder_age,
    with_trans_ts,
)
from txnlake.schemas import FIELDS, SILVER, STREAM_BRONZE, STREAM_SILVER
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.dedupe import (
    keep_first_arrivals,
    with_occurrence_counts,
    drop_recent_duplicates,
)
from txnlake.streaming.runtime import Streams, append_idempotent

# Name of the observed metric that reports each micro-batch's input row count.
INPUT_METRIC = "input"


def _observe_input_count(stream_df: DataFrame) -> DataFrame:
    return stream_df.observe(INPUT_METRIC, count("arrival_id").alias("rows"))


def start_bronze(
    streams: Streams, messages: DataFrame | None = None, envelope: Envelope = Envelope()
) -> StreamingQuery:
    """Parse every message and append it to streaming bronze.

    Reads from the lake's inbox unless ``messages`` is provided. ``envelope`` specifies the source column names.
    """
    if messages is None:
        messages = streams.read_inbox()
    return streams.append(
        "bronze",
        _observe_input_count(parse_messages(messages, envelope)),
        streams.lake.stream_bronze,
    )


def start_silver(streams: Streams, ties_by_fields: bool = False) -> StreamingQuery:
    """Append each transaction's first arrival to streaming silver, regardless of lateness or amount.

    Messages without an ID can tie on arrival order. ``ties_by_fields`` breaks ties by the 22 fields, ascending.
    """
    events_df = streams.read(streams.lake.stream_bronze)
    table = streams.lake.stream_silver
    tiebreak_columns = list(FIELDS) if ties_by_fields else []
    return _start_dedupe_stream(
        streams, "silver", events_df, table, with_event_columns, ties=tiebreak_columns
    )


# The consumer's two stages, in dependency order.
CONSUMER_STAGES = (start_bronze, start_silver)


def backfill_stream_silver(live: DataFrame, lake: Lake) -> int:
    """Overwrite streaming silver from an archived feed in one batch job, with the same result as the stream."""
    deduped_df = first_per_key(live, ["trans_num"], ["arrival_id"], in_place=True)
    return lake.stream_silver.overwrite(with_event_columns(deduped_df))


def slim_silver_table(lake: Lake) -> Table:
    """Return the silver table that has only the columns needed for live totals and no cardholder details."""
    columns = (
        "arrival_id",
        "trans_num",
        "trans_ts",
        "cc_num",
        "merchant",
        "category",
        "amt",
        "is_fraud",
    )
    return lake.table(
        "silver_streaming/charges",
        StructType([STREAM_SILVER[name] for name in columns]),
    )


def start_slim_silver(streams: Streams) -> StreamingQuery:
    """Like :func:`start_silver`, but with a third of the columns, for lakes that only maintain live totals."""
    table = slim_silver_table(streams.lake)
    events_df = with_trans_ts(streams.read(streams.lake.stream_bronze)).select(
        *table.schema.names
    )
    return _start_dedupe_stream(streams, "slim_silver", events_df, table)


def clean_silver_table(lake: Lake) -> Table:
    """Return the table of live transactions cleaned with the same rules as the history."""
    return lake.table(
        "silver_streaming/clean_transactions",
        StructType([*SILVER, STREAM_BRONZE["event_enqueued_ts"]]),
    )


def start_clean_silver(streams: Streams) -> StreamingQuery:
    """Like :func:`start_silver`, but with the batch pipeline's amount filter and its birth date and age columns."""
    events_df = streams.read(streams.lake.stream_bronze)
    transforms = (keep_valid_amounts, with_event_columns, with_holder_age)
    return _start_dedupe_stream(
        streams,
        "clean_silver",
        events_df,
        clean_silver_table(streams.lake),
        *transforms,
    )


def recent_dedupe_table(lake: Lake) -> Table:
    """Return the table of live rows deduplicated within the watermark delay."""
    return lake.table("silver_streaming/recently_unique", STREAM_BRONZE)


def start_bounded_dedupe(streams: Streams, memory: str = "1 hour") -> StreamingQuery:
    """Deduplicate with state bounded by the watermark delay ``memory``. The merge removes any later duplicates."""
    deduped_df = drop_recent_duplicates(
        streams.read(streams.lake.stream_bronze), memory
    )
    return streams.append(
        "bounded_dedupe", deduped_df, recent_dedupe_table(streams.lake), stateful=True
    )


def _start_dedupe_stream(
    streams: Streams,
    name: str,
    events_df: DataFrame,
    table: Table,
    *transforms: Callable[[DataFrame], DataFrame],
    ties: Sequence[str] = (),
) -> StreamingQuery:
    """Keep the first event per transaction ID, apply ``transforms`` and append the result to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = keep_first_arrivals(batch_df, ties)
        for transform in transforms:
            output_df = transform(output_df)
        append_idempotent(output_df, table, batch_id)

    return streams.each_change(
        name, _observe_input_count(with_occurrence_counts(events_df)), write_batch
    )
