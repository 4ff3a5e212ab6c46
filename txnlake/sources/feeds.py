"""Readers for the four raw feeds, stored as Parquet tables in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlake import schemas
from txnlake.sources.table import Table


def _feed(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> Table:
    table = Table(spark, f"{data_dir}/{name}.parquet", schema)
    if not table.exists():
        raise FileNotFoundError(f"There is no feed at {table.path}")
    return table


def live_table(spark: SparkSession, data_dir: str) -> Table:
    """Return the table of parsed live events, one row per delivery; ``arrival_id`` defines the order."""
    return _feed(spark, data_dir, "card_live", schemas.STREAM_BRONZE)


def message_table(spark: SparkSession, data_dir: str) -> Table:
    """Return the table of broker messages with binary JSON payloads; ``message_id`` defines the order."""
    return _feed(spark, data_dir, "card_messages", schemas.MESSAGES)


def csv_line_table(spark: SparkSession, data_dir: str) -> Table:
    """Return the table of archived CSV exports, one row per line; ``line_id`` defines the order."""
    return _feed(spark, data_dir, "card_csv_lines", schemas.CSV_LINES)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed history export, including duplicate and invalid rows; ``row_id`` defines the order."""
    return _feed(spark, data_dir, "card_history", schemas.HISTORY).read()


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all CSV exports archived so far."""
    return csv_line_table(spark, data_dir).read()


def read_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live events received so far."""
    return live_table(spark, data_dir).read()


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all broker messages received so far."""
    return message_table(spark, data_dir).read()


def read_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 22 fields of the history and live feeds, tagging each row's source in ``table_name``."""
    history = read_history(spark, data_dir).selectExpr(
        "'card_history' AS table_name", *schemas.FIELDS
    )
    return history.unionByName(
        read_live(spark, data_dir).selectExpr(
            "'card_live' AS table_name", *schemas.FIELDS
        )
    )
