"""Bronze layer: load CSV exports into a typed table, retaining every row for auditing."""

import logging
import re
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnlake.functions.csv_cells import cast_cell
from txnlake.schemas import FIELDS
from txnlake.sources.csv_files import SOURCE_PATH, CsvFiles, read_csv
from txnlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Column names that export tools use for the row index.
INDEX_COLUMNS = ("", "Unnamed: 0", "_c0")

# Characters that table formats do not allow in column names.
UNSAFE_IN_NAMES = r"[ ,;{}()\n\t=]"


def drop_index_columns(raw_df: DataFrame) -> DataFrame:
    """Drop the export tool's row index column, if present."""
    return raw_df.drop(*INDEX_COLUMNS)


def sanitize_column_names(raw_df: DataFrame) -> DataFrame:
    """Replace unsafe characters in column names with underscores.

    A name that then collides case-insensitively with an earlier column or a transaction field gets a numeric
    suffix (``Amt`` becomes ``Amt_2``), so no column is lost or mistaken for a transaction field.
    """
    unmatched_fields = set(FIELDS)
    used_names = set(FIELDS)
    sanitized_names = []
    for name in raw_df.columns:
        if name in unmatched_fields:
            unmatched_fields.remove(name)
        else:
            name = _first_unused_name(re.sub(UNSAFE_IN_NAMES, "_", name), used_names)
            used_names.add(name.lower())
        sanitized_names.append(name)
    return raw_df.toDF(*sanitized_names)


def _first_unused_name(name: str, used_names: set[str]) -> str:
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )


def to_bronze(raw_df: DataFrame) -> DataFrame:
    """Cast the 22 transaction fields to their schema types and keep any extra columns as strings.

    Missing fields and unparseable numbers become null. No rows are dropped.
    """
    sanitized_df = sanitize_column_names(drop_index_columns(raw_df))
    existing_cols = set(sanitized_df.columns)
    return sanitized_df.withColumns(
        {
            name: (
                cast_cell(col(name), data_type)
                if name in existing_cols
                else lit(None).cast(data_type)
            )
            for name, data_type in FIELDS.items()
        }
    )


def load_bronze(csv_dir: CsvFiles, lake: Lake) -> int:
    """Overwrite the bronze table with the contents of a CSV directory and return the row count."""
    bronze_df = to_bronze(read_csv(lake.spark, csv_dir)).drop(SOURCE_PATH)
    log.info("Bronze schema: %s", bronze_df.schema.simpleString())
    return lake.bronze.overwrite(bronze_df)
