"""Builders for small test feeds. All card numbers, names and addresses are synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake import schemas

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
CARD_NUMBER = 4000000000000000001

FEED_SCHEMAS = {
    "card_history": schemas.HISTORY,
    "card_live": schemas.STREAM_BRONZE,
    "card_csv_lines": schemas.CSV_LINES,
    "card_messages": schemas.MESSAGES,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def transaction(trans_num: str | None, seconds: int = 0, **changes) -> dict:
    """Build a valid transaction dated ``seconds`` after ``START_TIME``, overriding fields with ``changes``."""
    return {
        "trans_date_trans_time": f"{at(seconds):%Y-%m-%d %H:%M:%S}",
        "cc_num": CARD_NUMBER,
        "merchant": "Corner Shop",
        "category": "grocery",
        "amt": 10.0,
        "first": "Ada",
        "last": "Example",
        "gender": "F",
        "street": "1 Test Lane",
        "city": "Sampleton",
        "state": "TS",
        "zip": 12345,
        "lat": 40.0,
        "long": -100.0,
        "city_pop": 500,
        "job": "Tester, senior",
        "dob": "1990-06-15",
        "trans_num": trans_num,
        "unix_time": int(at(seconds).timestamp()),
        "merch_lat": 40.1,
        "merch_long": -100.1,
        "is_fraud": 0,
    } | changes


def make_history_rows(rows: Iterable[dict]) -> list[dict]:
    """Add a sequential ``row_id`` to each transaction, as an export would."""
    return [{"row_id": row_id} | row for row_id, row in enumerate(rows)]


def make_live_rows(rows: Iterable[dict], first_id: int = 0) -> list[dict]:
    """Add sequential arrival ids and enqueue timestamps one second apart, unless a row already has them."""
    return [
        {"arrival_id": i, "event_enqueued_ts": at(i)} | row
        for i, row in enumerate(rows, first_id)
    ]


def make_message_rows(
    bodies: Iterable[dict | str | bytes | None], first_id: int = 0
) -> list[dict]:
    """Wrap bodies as broker messages, serializing dictionaries to JSON."""

    def encode_body(body):
        text = json.dumps(body) if isinstance(body, dict) else body
        return text.encode() if isinstance(text, str) else text

    return [
        {
            "message_id": message_id,
            "body": encode_body(body),
            "enqueued_time": at(message_id),
        }
        for message_id, body in enumerate(bodies, first_id)
    ]


def csv_lines(
    rows: Iterable[dict], columns: Sequence[str] = tuple(schemas.FIELDS)
) -> list[str]:
    """Serialize rows to CSV lines, starting with a header."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [columns, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue().split("\n")[:-1]


def make_archive_rows(files: dict[str, Sequence[str]]) -> list[dict]:
    """Build one archive row per line of the given CSV files."""
    lines = ((name, line) for name, file_lines in files.items() for line in file_lines)
    return [
        {"line_id": line_id, "file_name": name, "line_text": line}
        for line_id, (name, line) in enumerate(lines)
    ]


def write_csv_files(output_dir: Path, files: dict[str, Sequence[str]]) -> str:
    """Write CSV files to ``output_dir`` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows, preserving the distinction between NaN and null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a history DataFrame from the given transactions, in order."""
    return create_df(spark, make_history_rows(rows), schemas.HISTORY)


def create_live_df(spark: SparkSession, *rows: dict, first_id: int = 0) -> DataFrame:
    """Create a live feed DataFrame from the given transactions, in order."""
    return create_df(spark, make_live_rows(rows, first_id), schemas.STREAM_BRONZE)


def create_messages_df(
    spark: SparkSession, *bodies: dict | str | bytes | None, first_id: int = 0
) -> DataFrame:
    """Create a DataFrame of broker messages from the given bodies, in order."""
    return create_df(spark, make_message_rows(bodies, first_id), schemas.MESSAGES)


def add_to_feeds(data_dir: Path, **feeds: Sequence[dict]) -> str:
    """Append a Parquet file to each given feed, create any missing feeds as empty tables, and return ``data_dir``."""
    for name, schema in FEED_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in feeds or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                list(feeds.get(name, [])), to_arrow_schema(schema)
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(data_dir)
