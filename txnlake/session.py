"""Spark session setup, shared scratch storage and fault-tolerant materialization of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake.sources.files import literal_path, work_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with the UTC time zone. Resource sizing is left to ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Unlike the default encoding, this has the statistics needed for data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Capturing the Python call site of a column expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A load overflows the default codegen cache, and artifact isolation makes each stream compile its own classes.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("txnlake").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the checkpoint directory; it falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="txnlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/txnlake-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but writes Parquet, which is smaller and supports column pruning."""
    return _read_materialized(scratch_dir(df.sparkSession), df)


@contextmanager
def temporary_columns(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_columns`, but deletes the files when the ``with`` block exits successfully."""
    parent_dir = shared_dir(df.sparkSession)
    with work_folder(df.sparkSession, parent_dir) as dir_name:
        yield _read_materialized(f"{parent_dir}/{dir_name}", df)


def _read_materialized(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as control totals, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
