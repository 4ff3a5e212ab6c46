"""Run the card-transaction lakehouse from the command line."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from txnlake.catalog import all_jobs
from txnlake.plans.bronze import to_bronze
from txnlake.plans.events import publish_events
from txnlake.plans.incremental import IncrementalLoad
from txnlake.plans.merge import merge_stream_silver
from txnlake.plans.pipelines import control_totals, run_batch
from txnlake.plans.serving import create_views
from txnlake.schemas import FIELDS
from txnlake.session import create_session
from txnlake.sources.csv_files import read_csv
from txnlake.sources.lake import Lake
from txnlake.streaming.consumer import CONSUMER_STAGES
from txnlake.streaming.gold import start_silver_merge
from txnlake.streaming.progress import ProgressLog, batch_reports
from txnlake.streaming.runtime import Streams

# How often the long-running consumer polls its streaming queries and updates the progress log.
PROGRESS_INTERVAL_SECONDS = 30


def load(options: argparse.Namespace) -> None:
    """Load a directory of CSV exports into bronze, silver and the star schema."""
    lake = _lake(options)
    bronze = lake.bronze
    if options.incremental:
        loader = IncrementalLoad(options.csv_dir, lake)
        loader.run()
        loader.extend_star()
        bronze = loader.bronze
    else:
        run_batch(options.csv_dir, lake)
    control_totals({"bronze": bronze, "silver": lake.silver} | lake.gold()).show(
        truncate=False
    )


def publish(options: argparse.Namespace) -> None:
    """Publish CSV rows to the lake's inbox as time-ordered JSON events."""
    lake = _lake(options)
    transactions_df = to_bronze(read_csv(lake.spark, options.csv_dir)).select(*FIELDS)
    print(f"Published {publish_events(transactions_df, lake)} events.")


def consume(options: argparse.Namespace) -> None:
    """Stream the inbox into streaming bronze and silver, resuming from the last checkpoint.

    Without ``--once``, the queries run until SIGINT or SIGTERM is received or one of them fails.
    """
    lake = _lake(options)
    streams = Streams(
        lake, trigger={"processingTime": options.every}, count_state_rows=True
    )
    stages = (
        [*CONSUMER_STAGES, partial(start_silver_merge, add_members=options.add_members)]
        if options.merge
        else CONSUMER_STAGES
    )
    with batch_reports(lake.spark) as reports:
        progress_log = ProgressLog(lake, reports)
        if options.once:
            progress_log.update(streams.run_available(*stages)[: len(CONSUMER_STAGES)])
            return
        stop_requested = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_requested.set())
        with streams.running(*stages) as queries:
            while not stop_requested.is_set() and all(
                query.isActive for query in queries
            ):
                stop_requested.wait(PROGRESS_INTERVAL_SECONDS)
                progress_log.update(queries[: len(CONSUMER_STAGES)])


def merge(options: argparse.Namespace) -> None:
    """Insert new transactions from streaming silver into the fact table."""
    counts = merge_stream_silver(_lake(options), options.add_members)
    print(f"Inserted {counts.inserted} facts; there are now {counts.fact_rows}.")


def sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the four serving views."""
    lake = _lake(options)
    catalog = lake.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(create_views(lake, options.database))
    try:
        _deliver(lake.spark.sql(options.statement), options)
    finally:
        catalog.setCurrentDatabase(previous_database)


def run(options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = all_jobs()[options.job]
    job_kwargs = (
        {"lake_dir": options.lake}
        if "lake_dir" in inspect.signature(job).parameters
        else {}
    )
    _deliver(
        job(create_session(options.master), options.data_dir, **job_kwargs), options
    )


def jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30}{_get_doc_summary(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnlake").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log stages and row counts"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    argument_specs = {
        "csv_dir": {"help": "a folder of CSV files with headers"},
        "lake": {"help": "the lake's root folder"},
        "statement": {
            "help": "SQL on vw_fact_transaction, vw_dim_customer, vw_dim_merchant and vw_dim_date"
        },
        "job": {
            "choices": all_jobs(),
            "metavar": "job",
            "help": "a name that the jobs command lists",
        },
        "data_dir": {"help": "the folder that holds the feeds"},
        "--lake": {
            "help": "where the job stores its tables; a new scratch lake if left out"
        },
        "--incremental": {
            "action": "store_true",
            "help": "take in the files not loaded before instead of rebuilding",
        },
        "--once": {"action": "store_true", "help": "process what has arrived and stop"},
        "--every": {"default": "10 seconds", "help": "the interval between batches"},
        "--merge": {
            "action": "store_true",
            "help": "also merge each batch into the fact table",
        },
        "--add-members": {
            "action": "store_true",
            "help": "add unseen cards, merchants and dates before merging",
        },
        "--database": {
            "help": "the name of the views' database; derived from the lake's path if left out"
        },
        "--output": {
            "help": "write the whole result to this new Parquet folder instead of showing it"
        },
        "--show": {
            "type": int,
            "default": 50,
            "metavar": "ROWS",
            "help": "how many rows to show",
        },
    }
    arguments_by_command = {
        load: ["csv_dir", "lake", "--incremental"],
        publish: ["csv_dir", "lake"],
        consume: ["lake", "--once", "--every", "--merge", "--add-members"],
        merge: ["lake", "--add-members"],
        sql: ["lake", "statement", "--database", "--output", "--show"],
        run: ["job", "data_dir", "--lake", "--output", "--show"],
        jobs: [],
    }
    for command, names in arguments_by_command.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=_get_doc_summary(command),
            description=_get_doc_summary(command),
        )
        subparser.set_defaults(command=command)
        for name in names:
            subparser.add_argument(name, **argument_specs[name])
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _lake(options: argparse.Namespace) -> Lake:
    return Lake(create_session(options.master), options.lake)


def _deliver(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
