"""Seed a lake from a data directory, the first step of many jobs."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from txnlake.operators.quantiles import exact_quantiles
from txnlake.plans.incremental import IncrementalLoad
from txnlake.plans.merge import merge_live, merge_stream_silver
from txnlake.plans.pipelines import load_history
from txnlake.plans.silver import to_silver
from txnlake.plans.star import store_star
from txnlake.session import run_concurrently
from txnlake.sources.csv_archive import list_archived_files, restore_files
from txnlake.sources.csv_files import KnownFiles
from txnlake.sources.feeds import read_csv_lines, read_history, read_live
from txnlake.sources.lake import Lake
from txnlake.streaming.consumer import backfill_stream_silver


def land_exports(data_dir: str, lake: Lake) -> KnownFiles:
    """Restore archived CSV exports to the lake's landing directory and return the restored files."""
    return restore_files(
        read_csv_lines(lake.spark, data_dir), lake.path("landing/exports")
    )


def seed_history_lake(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    """Return a lake with the history loaded into its star schema."""
    lake = Lake(spark, lake_dir)
    load_history(read_history(spark, data_dir), lake)
    return lake


def seed_merged_lake(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    """Return a lake with the history loaded and the live feed merged into its star schema."""
    lake = seed_history_lake(spark, data_dir, lake_dir)
    merge_live(read_live(spark, data_dir), lake)
    return lake


def store_all_layers(data_dir: str, lake: Lake) -> None:
    """Write bronze and silver for both typed feeds, then the merged star schema, using batch jobs."""
    history = read_history(lake.spark, data_dir)
    live = read_live(lake.spark, data_dir)
    run_concurrently(
        lake.spark,
        partial(lake.bronze.overwrite, history),
        partial(lake.silver.overwrite, to_silver(history, in_place=True)),
        partial(lake.stream_bronze.overwrite, live),
        partial(backfill_stream_silver, live, lake),
    )
    store_star(lake.silver.read(), lake)
    merge_stream_silver(lake)


def deliver_in_halves(data_dir: str, loader: IncrementalLoad) -> Iterator[int]:
    """Simulate three deliveries: the first half of the exports by file name, the rest, and an empty delivery.

    Yields the number of the run to execute after each delivery.
    """
    lines = read_csv_lines(loader.lake.spark, data_dir)
    median_file_name = (
        exact_quantiles(list_archived_files(lines), [], "file_name", last_early=50)
        .first()
        .last_early
    )
    in_first_half = col("file_name") <= median_file_name
    pending_lines = lines.join(loader.loaded_files.read(), "file_name", "left_anti")
    for run_no, file_filter in enumerate([in_first_half, ~in_first_half], start=1):
        restore_files(
            pending_lines.filter(file_filter), f"{loader.landing_dir}/delivery-{run_no}"
        )
        yield run_no
    yield 3
