"""Scheduled incremental CSV loads that ingest each file once and produce the same tables as a full load."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnlake.functions.measures import is_fraud, total_amount
from txnlake.operators.joins import join_on_values, look_up, materialize_lookup
from txnlake.plans.bronze import to_bronze
from txnlake.plans.facts import batch_facts
from txnlake.plans.silver import to_silver
from txnlake.plans.star import build_facts_for_known_members, refresh_dimensions
from txnlake.schemas import BOOLEAN, FIELDS, INT, SILVER, TEXT, schema
from txnlake.session import materialize
from txnlake.sources.csv_archive import export_name, decode_file_uri
from txnlake.sources.csv_files import SOURCE_PATH, read_csv
from txnlake.sources.files import Location, literal_path
from txnlake.sources.lake import Lake
from txnlake.sources.table import UNLIMITED_FILE_AGE, Table, partition_by_month
from txnlake.streaming.runtime import Streams

FILES_PER_BATCH = 10_000

_ID_COLUMNS = ["trans_num"]
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class IncrementalLoad:
    """Ingests new files from a landing directory into an append-only bronze table.

    Spark's file source tracks which files have been processed. Only file paths are streamed, because
    each file must be parsed with its own header. Writes are idempotent: a micro-batch retried after a
    failure lists the same files and is stored only once.
    """

    def __init__(self, landing_dir: str, lake: Lake) -> None:
        self.landing_dir = landing_dir
        self.lake = lake
        self.bronze = lake.table("bronze/deliveries", schema(**FIELDS, file_name=TEXT))
        self.loaded_files = lake.table(
            "bronze/loaded_files", schema(file_name=TEXT, run_no=INT)
        )
        self.changes = lake.table(
            "silver/changes", StructType([*SILVER, *schema(is_added=BOOLEAN)])
        )

    def run(self, run_no: int | None = None) -> None:
        """Ingest unprocessed files and record them under ``run_no``, which defaults to the next run number."""
        if run_no is None:
            run_no = (
                self.loaded_files.read().agg(zeroifnull(F.max("run_no"))).first()[0] + 1
            )
        Streams(self.lake).run_available(partial(self._start, run_no))

    def extend_star(self) -> None:
        """Propagate new bronze rows to silver and the star schema.

        The result does not depend on how files were split into deliveries: a late-arriving but earlier
        duplicate of a transaction replaces the stored row. Only the affected month partitions are rewritten.
        """
        Streams(self.lake).run_available(
            lambda streams: streams.each_batch(
                "csv_to_gold", streams.read(self.bronze), self._take_in
            )
        )

    def totals_per_file(self) -> DataFrame:
        """Return the run number, row count, fraud count and total amount for each loaded file."""
        runs = (
            self.loaded_files.read()
            .groupBy("file_name")
            .agg(F.min("run_no").alias("run_no"))
        )
        totals = (
            self.bronze.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("row_count"),
                count_if(is_fraud()).alias("fraud_rows"),
                total_amount(),
            )
        )
        measures = (
            zeroifnull(name).alias(name)
            for name in ("row_count", "fraud_rows", "total_amount")
        )
        return runs.join(totals, "file_name", "left").select(
            "file_name", "run_no", *measures
        )

    def _start(self, run_no: int, streams: Streams) -> StreamingQuery:
        file_stream = (
            self.lake.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=FILES_PER_BATCH,
                maxFileAge=UNLIMITED_FILE_AGE,
            )
            .load(self.landing_dir)
        )
        return streams.each_batch(
            "csv_deliveries", file_stream.select("path"), partial(self._load, run_no)
        )

    def _load(self, run_no: int, files: DataFrame, batch_id: int) -> None:
        literal_paths = [literal_path(file.path) for file in files.collect()]
        if not literal_paths:
            return
        rows = to_bronze(read_csv(self.lake.spark, literal_paths))
        self.bronze.append_batch(
            rows.withColumn(
                "file_name", export_name(decode_file_uri(col(SOURCE_PATH)))
            ),
            batch_id,
        )
        loaded_files = files.select(
            export_name(col("path")).alias("file_name"), lit(run_no).alias("run_no")
        )
        self.loaded_files.append_batch(loaded_files, batch_id)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes to the change log, then apply them. Each apply step is safe to retry."""
        lake, silver = self.lake, self._silver_by_month()
        if not self.changes.has_batch(batch_id):
            self.changes.append_batch(self._changes_by(batch_df), batch_id)
        changes = self.changes.read_batch(batch_id)
        silver.upsert(
            changes.filter("is_added"),
            _ID_COLUMNS,
            obsolete=changes.filter("NOT is_added"),
        )
        refresh_dimensions(changes, silver.read(), lake)

        lake.facts.recover()
        stale_facts = look_up(
            lake.facts.read(),
            batch_facts(changes).select(*_ID_COLUMNS).distinct(),
            _ID_COLUMNS,
            "left_semi",
        )
        lake.facts.upsert(
            build_facts_for_known_members(
                batch_facts(changes.filter("is_added")), lake
            ),
            _ID_COLUMNS,
            obsolete=stale_facts,
        )

    def _silver_by_month(self) -> Table:
        """Return silver partitioned by month. Full loads write it unpartitioned, so it is rewritten once after each."""
        unpartitioned = self.lake.silver
        partitioned = replace(unpartitioned, partition=partition_by_month("trans_ts"))
        partitioned.recover()
        if unpartitioned.exists() and not Location(
            unpartitioned.spark, unpartitioned.path
        ).numbered_folders(partitioned.partition.column):
            partitioned.rewrite(unpartitioned.read())
        return partitioned

    def _changes_by(self, batch_df: DataFrame) -> DataFrame:
        """Reprocess all bronze rows for the batch's ids, including rejected rows, and diff the result against silver."""
        lake = self.lake
        ids = materialize_lookup(batch_df.select(*_ID_COLUMNS).distinct())
        bronze_dfs = (
            table.read().select(*FIELDS)
            for table in (self.bronze, lake.bronze)
            if table.exists()
        )
        recomputed = materialize(
            to_silver(
                join_on_values(
                    reduce(DataFrame.union, bronze_dfs), ids, _ID_COLUMNS, "left_semi"
                )
            )
        )
        stored = materialize(
            join_on_values(lake.silver.read(), ids, _ID_COLUMNS, "left_semi")
        )
        added = recomputed.subtract(stored).withColumn("is_added", lit(True))
        return added.union(
            stored.subtract(recomputed).withColumn("is_added", lit(False))
        )
