"""Parquet tables whose writes can be retried after a failure. Each table supports one writer at a time."""

import json
import logging
import math
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from txnlake import settings
from txnlake.operators.joins import (
    broadcast_if_small,
    join_on_values,
    estimate_size_bytes,
)
from txnlake.operators.parallelism import repartition_for_write, default_task_count
from txnlake.schemas import INT
from txnlake.session import (
    materialize_with_metrics,
    run_concurrently,
    create_small_dataframe,
)
from txnlake.sources.files import Location, literal_path, work_folder

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# A task that scans a full input split can write to this many partitions without producing small files.
_FEW_FOLDERS = 8

# By default a file stream skips files over a week older than the newest one, which would miss restored files.
UNLIMITED_FILE_AGE = "365000d"


class PartitionSpec(NamedTuple):
    """A table's partition column and how it is written.

    With an ``expression`` (SQL that returns a non-null integer) the column is derived on write and
    hidden on read. Each write task can create a file in every partition, so when stages have more than
    ``most_files`` tasks, rows are first rebalanced by the partition column.
    """

    column: str
    expression: str | None = None
    most_files: float = math.inf


def partition_by_date_month(date_expr: str) -> PartitionSpec:
    """Partition by the month (``yyyyMM``) of a SQL date expression; null dates go to partition 0."""
    return PartitionSpec(
        "month_key",
        f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)",
        most_files=16,
    )


def partition_by_month(timestamp_col: str) -> PartitionSpec:
    """Partition by the UTC month of a timestamp column."""
    return partition_by_date_month(
        f"date_from_unix_date({partition_by_day(timestamp_col).expression})"
    )


def partition_by_day(timestamp_col: str) -> PartitionSpec:
    """Partition by the UTC day of a non-null timestamp column, as days since the Unix epoch."""
    return PartitionSpec(
        "day_no",
        f"CAST(floor(unix_seconds({timestamp_col}) / 86400) AS int)",
        most_files=1,
    )


def partition_by_hash(key_col: str, num_buckets: int) -> PartitionSpec:
    """Hash-partition by a key column into a fixed number of buckets."""
    return PartitionSpec(
        f"{key_col}_bucket", f"pmod(hash({key_col}), {num_buckets})", most_files=1
    )


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. If ``schema`` is omitted, it is inferred from the files."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition: PartitionSpec | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._at("").exists()

    def size_bytes(self) -> int:
        """Return the total size of the table's files."""
        return self._at("").size_bytes()

    def read(self) -> DataFrame:
        """Read the table. Return an empty DataFrame if it has a schema but was never written."""
        if self.schema is None:
            return self._scan()
        if not self.exists():
            return create_small_dataframe(self.spark, [], self.schema)
        return self._scan().selectExpr(*self.schema.names)

    def read_partitions(self, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions, including the partition column; all other partitions are pruned."""
        return self._scan().filter(col(self.partition.column).isin(sorted(partitions)))

    def read_from_partition(self, min_partition: int) -> DataFrame:
        """Read the partitions from ``min_partition`` onwards; earlier partitions are pruned."""
        if not self.exists():
            return self.read()
        return (
            self._scan()
            .filter(col(self.partition.column) >= min_partition)
            .selectExpr(*self.schema.names)
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the table's existing rows and later appends. ``options`` are passed to the file source."""
        if not self.exists():
            self._at("").make_folder()
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE, **options
        ).parquet(self.path)

    def overwrite(self, rows: DataFrame, from_files: bool = False) -> int:
        """Overwrite the table and return its new row count. Any interrupted rewrite is discarded.

        Set ``from_files`` if the rows come directly from a file scan and are cheap to inspect first. The
        rebalance is then skipped if each task already holds only a few partitions.
        """
        if self._pending().read_text():
            self._pending().write_text("")
        return self._replace_all(rows, from_files)

    def _replace_all(self, rows: DataFrame, from_files: bool = False) -> int:
        output = self._gathered(self._laid_out(rows), from_files)
        row_count = self._write(output, "overwrite", partitionOverwriteMode="static")
        if self.partition and not row_count:
            # An empty partitioned write produces no files, but SQL views need one to infer the schema.
            self._write_empty_partition(_NULL_PARTITION)
        return row_count

    def overwrite_partitions(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows`` and leave the others untouched."""
        return self._write(
            self._laid_out(rows), "overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the number written.

        Each append uses its own attempt id. Otherwise its commit would also publish the output of
        a killed job's completed tasks, and a retry would duplicate those rows.
        """
        return self._write(
            self._gathered(self._laid_out(rows)),
            "append",
            **{_ATTEMPT_ID_KEY: str(secrets.randbelow(2**31))},
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether :meth:`append_batch` has committed this batch."""
        return self._batch(batch_id).exists()

    def next_batch_id(self) -> int:
        """Return the highest committed batch id plus one, or 0 if there are no batches."""
        return max(
            (batch_id + 1 for (batch_id,) in self._at("").numbered_folders("batch_id")),
            default=0,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch by id; the result is empty if it was never committed."""
        return self._batch(batch_id).read()

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given committed batches without listing any other directory."""
        paths = (literal_path(self._batch(batch_id).path) for batch_id in batch_ids)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def append_batch(self, rows: DataFrame, batch_id: int) -> int:
        """Append a batch unless ``batch_id`` is already committed, and return the number of rows added.

        The batch is written to a hidden staging directory and then renamed, so that readers, including
        streams, see it atomically and exactly once.
        """
        if self.has_batch(batch_id):
            return 0
        staged_batch = replace(self, path=f"{self.path}/_incoming")._batch(batch_id)
        row_count = staged_batch.overwrite(rows)
        staged_batch._at("").move_to(self._batch(batch_id)._at(""))
        return row_count

    def adopt_batch(self, source_dir: str) -> int:
        """Atomically move a fully written directory into the table as the next batch, and return its id."""
        batch_id = self.next_batch_id()
        Location(self.spark, source_dir).move_to(self._batch(batch_id)._at(""))
        return batch_id

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], obsolete: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``, also deleting existing rows whose keys appear in ``obsolete``.

        The keys must determine the partition, and only affected partitions are rewritten. Their
        new contents are fully staged first, so :meth:`recover` can complete an interrupted upsert.
        """
        self.recover()
        if not self.exists():
            self.overwrite(rows)
            return
        changes = self._laid_out(rows).withColumn("_stays", lit(True))
        if obsolete is not None:
            changes = changes.unionByName(
                self._laid_out(obsolete), allowMissingColumns=True
            )
        partitions = collect_set(self.partition.column)
        changes, metrics = materialize_with_metrics(
            changes, partitions=partitions, key_bytes=estimate_size_bytes(*keys)
        )
        if not metrics["partitions"]:
            return
        existing = self.read_partitions(metrics["partitions"])
        unchanged = join_on_values(
            existing,
            broadcast_if_small(changes.select(*keys), metrics["key_bytes"]),
            keys,
            "left_anti",
        )
        self._rewrite(
            metrics["partitions"],
            self._gathered(
                unchanged.unionByName(changes.filter("_stays").drop("_stays"))
            ),
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with rows that may be derived from it.

        As in an upsert, the data is staged first. The staged files are then moved into place, so rows are written once.
        """
        self._rewrite(None, self._gathered(self._laid_out(rows), from_files=True))

    def files_per_partition(self) -> DataFrame:
        """Return ``file_count``, ``bytes`` and ``row_count`` per partition, from the footers of non-empty files."""
        partition_col = self.partition.column
        return (
            self._scan()
            .groupBy(partition_col, "_metadata.file_name", "_metadata.file_size")
            .count()
            .groupBy(partition_col)
            .agg(
                count("*").alias("file_count"),
                F.sum("file_size").alias("bytes"),
                F.sum("count").alias("row_count"),
            )
        )

    def compact(self) -> list[int]:
        """Compact partitions with a small average file size into fewer, larger files, and return those partitions.

        As in an upsert, the data is staged first, so an interruption causes no data loss.
        """
        self.recover()
        column = self.partition.column
        target_file_count = ceil(col("bytes") / settings.FILE_BYTES.of(self.spark))
        fragmented = self.files_per_partition().filter(
            col("file_count") >= 2 * target_file_count
        )
        file_counts = dict(fragmented.select(column, target_file_count).collect())
        if file_counts:
            rows = self.read_partitions(file_counts)
            self._rewrite(
                list(file_counts),
                repartition_for_write(
                    rows, col(column), file_counts, xxhash64(*self.schema.names)
                ),
            )
        return sorted(file_counts)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before any read-modify-write of the table."""
        pending_file = self._pending()
        if not (manifest := pending_file.read_text()):
            return
        staging_id, partitions = json.loads(manifest)
        if partitions is None:
            self._adopt_all(self._staged(staging_id))
        else:
            self._replace_partitions(
                partitions, self.spark.read.parquet(self._staged(staging_id))
            )
        pending_file.write_text("")

    def _adopt_all(self, staging_dir: str) -> None:
        # Once the move has started, the table holds the only copy of moved files and must not be truncated again.
        move_marker = Location(self.spark, f"{staging_dir}/_moving")
        if not move_marker.exists():
            self._replace_all(
                create_small_dataframe(
                    self.spark,
                    [],
                    self.schema or self.spark.read.parquet(staging_dir).schema,
                )
            )
            move_marker.write_text("")
        Location(self.spark, staging_dir).move_data_into(self._at(""))

    def _replace_partitions(self, partitions: list[int], rows: DataFrame) -> None:
        observation = Observation()
        self.overwrite_partitions(
            rows.observe(
                observation, collect_set(self.partition.column).alias("partitions")
            )
        )
        for empty_partition in set(partitions) - set(observation.get["partitions"]):
            self._write_empty_partition(empty_partition)

    def _rewrite(self, partitions: list[int] | None, rows: DataFrame) -> None:
        with work_folder(self.spark, self._staged("")) as staging_id:
            partition_spec = self.partition if partitions is None else None
            replace(
                self, path=self._staged(staging_id), partition=partition_spec
            )._write(rows, "error")
            self._pending().write_text(json.dumps([staging_id, partitions]))
            self.recover()

    def _pending(self) -> Location:
        return Location(self.spark, self._staged("pending"))

    def _staged(self, name: str) -> str:
        parent, _, table_name = self.path.rpartition("/")
        return f"{parent}/_staged/{table_name}/{name}"

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _batch(self, batch_id: int) -> "Table":
        return replace(self, path=f"{self.path}/batch_id={batch_id}")

    def _scan(self) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", self.partition is None)
        if self.schema is not None:
            derived = (
                [StructField(self.partition.column, INT)]
                if self.partition and self.partition.expression
                else []
            )
            reader = reader.schema(StructType([*self.schema, *derived]))
        return reader.parquet(self.path)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if self.schema is not None:
            rows = rows.selectExpr(*self.schema.names)
        if self.partition and self.partition.expression:
            rows = rows.withColumn(
                self.partition.column, expr(self.partition.expression)
            )
        return rows

    def _gathered(self, rows: DataFrame, from_files: bool = False) -> DataFrame:
        needs_rebalance = (
            self.partition
            and default_task_count(self.spark) > self.partition.most_files
        )
        if needs_rebalance and from_files:
            output_files = rows.select(
                spark_partition_id().alias("_task"), self.partition.column
            ).distinct()
            needs_rebalance = output_files.agg(
                count("*") > _FEW_FOLDERS * count_distinct("_task")
            ).first()[0]
        return (
            rows.hint("rebalance", self.partition.column) if needs_rebalance else rows
        )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> int:
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write
        if self.partition:
            writer = writer.partitionBy(self.partition.column)
        writer.mode(mode).options(**options).parquet(
            self.path, compression=settings.parquet_codec(self.spark)
        )
        row_count = observation.get["rows"]
        log.info("Wrote %d rows to %s", row_count, self.path)
        return row_count

    def _write_empty_partition(self, value: int | str) -> None:
        empty_df = create_small_dataframe(self.spark, [], self.schema).drop(
            self.partition.column
        )
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{self.partition.column}={value}"
        )


def row_counts(*tables: Table) -> list[int]:
    """Count the rows of several tables concurrently. Counts come from Parquet footers, so no column is read."""
    return run_concurrently(tables[0].spark, *(table.read().count for table in tables))
