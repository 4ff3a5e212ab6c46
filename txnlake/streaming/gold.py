"""Incremental merge of the live stream into the star schema.

Reloading the history drops the streamed facts. Both streams check for a reload at startup and before each
micro-batch, and re-merge their entire source table if they detect one.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnlake.plans.merge import insert_facts, merge_silver_rows, filter_unmerged
from txnlake.plans.silver import first_arrivals
from txnlake.sources.table import Table
from txnlake.streaming.runtime import Streams


def start_silver_merge(streams: Streams, add_members: bool = False) -> StreamingQuery:
    """Merge the rows added to streaming silver since the last batch, so that normal runs do not rescan older rows."""
    merge_fn = partial(merge_silver_rows, lake=streams.lake, add_members=add_members)
    return _start_merge(streams, "silver_merge", streams.lake.stream_silver, merge_fn)


def start_gold_merge(streams: Streams) -> StreamingQuery:
    """Insert new streaming bronze transactions as facts, after adding missing card, merchant and date dimension rows.

    The target tables are the only state. Each step skips existing rows, so retrying a batch after a
    failure is idempotent.
    """
    lake = streams.lake

    def merge_bronze_rows(bronze_df: DataFrame, bulk: bool) -> None:
        insert_facts(
            filter_unmerged(first_arrivals(bronze_df), lake, bulk),
            lake,
            add_members=True,
        )

    return _start_merge(streams, "gold_merge", lake.stream_bronze, merge_bronze_rows)


def _start_merge(
    streams: Streams, name: str, source: Table, merge_fn: Callable[..., object]
) -> StreamingQuery:
    lake = streams.lake
    load_marker = lake.note(f"{name}_load")

    def restore_after_reload() -> None:
        if (current_load := lake.last_load.read_text()) != load_marker.read_text():
            if lake.has_progress(name):
                merge_fn(source.read(), bulk=True)
            load_marker.write_text(current_load)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        restore_after_reload()
        merge_fn(batch_df, bulk=False)

    restore_after_reload()
    return streams.each_batch(name, streams.read(source), merge_batch)
