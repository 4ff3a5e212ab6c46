"""End-to-end pipelines. Each stage reads the previous stage's stored output and is safe to rerun."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from txnlake.functions.measures import is_fraud, total_amount
from txnlake.plans.bronze import load_bronze
from txnlake.plans.merge import merge_stream_silver
from txnlake.plans.serving import create_views
from txnlake.plans.silver import to_silver
from txnlake.plans.star import select_star_columns, store_star
from txnlake.session import temporary_columns
from txnlake.sources.csv_files import CsvFiles
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.consumer import CONSUMER_STAGES
from txnlake.streaming.replay import replay
from txnlake.streaming.runtime import Streams

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The {stage} stage failed; later stages were not run.")
        self.stage = stage


@contextmanager
def _stage(name: str) -> Iterator[None]:
    log.info("Starting the %s stage", name)
    try:
        yield
    except Exception as error:
        log.error("The %s stage failed", name)
        raise StageFailedError(name) from error


def run_batch(csv_dir: CsvFiles, lake: Lake) -> None:
    """Load a directory of CSV exports into bronze, silver and the star schema, overwriting all three."""
    with _stage("bronze"):
        load_bronze(csv_dir, lake)
    with _stage("silver"):
        lake.silver.overwrite(
            to_silver(lake.bronze.read().drop("row_id"), in_place=True)
        )
    with _stage("gold"):
        store_star(lake.silver.read(), lake)


def run_hybrid(
    csv_dir: CsvFiles,
    streams: Streams,
    database: str | None = None,
    messages: Table | None = None,
) -> str:
    """Load the CSV history, consume the lake's inbox, merge the two and return the serving database name.

    If ``messages`` is given, that table is replayed through the inbox in ``message_id`` order.
    """
    lake = streams.lake
    run_batch(csv_dir, lake)
    with _stage("stream"):
        if messages:
            replay(messages, "message_id", lake.inbox, lake, *CONSUMER_STAGES)
        else:
            streams.run_available(*CONSUMER_STAGES)
    with _stage("merge"):
        merge_stream_silver(lake)
    with _stage("serving"):
        return create_views(lake, database)


def load_history(history: DataFrame, lake: Lake) -> dict[str, int]:
    """Rebuild the star schema from stored, already typed history and return its row counts."""
    with temporary_columns(
        select_star_columns(to_silver(history, in_place=True))
    ) as silver:
        return store_star(silver, lake)


def control_totals(tables: dict[str, Table]) -> DataFrame:
    """Return each table's row count, plus the fraud count and total amount for transaction tables."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        measures = [count("*").alias("row_count")]
        if "amt" in df.columns:
            measures += [count_if(is_fraud()).alias("fraud_rows"), total_amount()]
        return df.agg(lit(name).alias("table_name"), *measures)

    table_totals = (
        compute_totals(name, table.read()) for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_totals
    )
