"""Read and write directories of CSV files whose headers may differ between files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    from_csv,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.types import DataType

from txnlake.functions.csv_cells import (
    DIALECT,
    cell_columns,
    cell_count,
    cell_schema,
    inferred_type,
    cast_cell,
)
from txnlake.operators.joins import materialize_lookup
from txnlake.session import materialize_with_metrics

SOURCE_PATH = "_source_path"

# Exceeding this many distinct column names indicates that files are missing their headers.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class KnownFiles:
    """A CSV directory with precomputed ``headers``, as ``(_source_path, header)``, so no header scan is needed."""

    folder: str
    headers: DataFrame


CsvFiles = str | Sequence[str] | KnownFiles


def with_cells(lines: DataFrame, line_col: str, num_columns: int) -> DataFrame:
    """Add ``cells``, an array of the first ``num_columns`` cells of each line. Empty and missing cells are null."""
    cells_sql = ", ".join(f"_record.{name}" for name in cell_columns(num_columns))
    parsed = lines.withColumn(
        "_record", from_csv(line_col, cell_schema(num_columns), DIALECT)
    )
    return parsed.withColumn("cells", expr(f"array({cells_sql})")).drop("_record")


def split_headers(headers: DataFrame) -> tuple[DataFrame, int]:
    """Replace each file's ``header`` line with a ``names`` array; also return the maximum column count."""
    with_width = headers.withColumn("_width", cell_count(col("header")))
    df, metrics = materialize_with_metrics(with_width, width=F.max("_width"))
    width = metrics["width"] or 1
    names = transform(
        F.slice("cells", 1, col("_width")), lambda name: coalesce(name, lit(""))
    )
    return (
        with_cells(df, "header", width)
        .withColumn("names", names)
        .drop("header", "cells", "_width"),
        width,
    )


def read_csv(spark: SparkSession, files: CsvFiles) -> DataFrame:
    """Read CSV files as string columns, resolving each file's columns from its own header.

    The result has the union of all header columns, under their raw names, followed by ``_source_path``.
    By default Spark applies one header to all files, silently misaligning those that differ. To avoid this,
    files are read positionally, split across tasks as usual, and joined to a per-file column mapping.
    """
    has_known_headers = isinstance(files, KnownFiles)
    paths = files.folder if has_known_headers else files
    headers, width = split_headers(
        files.headers if has_known_headers else _read_header_lines(spark, paths)
    )
    file_labels = headers.select(
        SOURCE_PATH, transform("names", _name_with_occurrence).alias("labels")
    )
    labels = (
        file_labels.select(posexplode("labels").alias("position", "label"))
        .groupBy("label")
        .agg(F.min("position").alias("position"))
        .select("label.repeat", "position", "label.name")
    )
    columns = [
        (name, occurrence)
        for occurrence, _, name in labels.orderBy(*labels.columns).take(MAX_COLUMNS + 1)
    ]
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files' first lines name over {MAX_COLUMNS} columns. Does every file have a header?"
        )

    targets = (
        struct(lit(name).alias("name"), lit(occurrence).alias("repeat"))
        for name, occurrence in columns
    )
    positions = array(
        *((array_position("labels", label) - 1).cast("int") for label in targets)
    )
    column_mappings = materialize_lookup(
        file_labels.select(SOURCE_PATH, positions.alias("positions"))
    )

    records = (
        spark.read.schema(cell_schema(width))
        .options(header=True, recursiveFileLookup=True, **DIALECT)
        .csv(paths)
    )
    return (
        records.selectExpr("array(*) AS cells", f"_metadata.file_path AS {SOURCE_PATH}")
        .join(column_mappings, SOURCE_PATH, "left")
        .selectExpr(
            *(f"get(cells, positions[{i}]) AS cell_{i}" for i in range(len(columns))),
            SOURCE_PATH,
        )
        .toDF(*(name for name, _ in columns), SOURCE_PATH)
    )


def with_inferred_types(raw: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. Requires an extra pass."""
    columns = cell_columns(len(raw.columns))
    cells = raw.toDF(*columns)
    column_types = dict(
        cells.unpivot([], columns, "position", "cell")
        .groupBy("position")
        .agg(inferred_type(col("cell")))
        .collect()
    )
    cast_exprs = (
        cast_cell(col(column), DataType.fromDDL(column_types.get(column, "string")))
        for column in columns
    )
    return cells.select(*cast_exprs).toDF(*raw.columns)


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Overwrite ``path`` as CSV with headers, preserving surrounding whitespace and writing timestamps in UTC."""
    writer = df.write.options(
        header=True, timeZone="UTC", partitionOverwriteMode="static", **DIALECT
    )
    (writer.partitionBy(folder_per) if folder_per else writer).mode("overwrite").csv(
        path
    )


def _read_header_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each file's first non-blank line, which Spark's CSV reader skips as the header."""
    return (
        spark.read.text(paths, recursiveFileLookup=True)
        .filter(r"_metadata.file_block_start = 0 AND value RLIKE '[^\\x00-\\x20]'")
        .selectExpr(
            f"_metadata.file_path AS {SOURCE_PATH}",
            "value",
            "monotonically_increasing_id() AS position",
        )
        .groupBy(SOURCE_PATH)
        .agg(min_by("value", "position").alias("header"))
    )


def _name_with_occurrence(name: Column, position: Column) -> Column:
    """Pair a column name with its occurrence index to disambiguate duplicates within a header."""
    prior_occurrences = F.filter(
        F.slice("names", 1, position), lambda other: other == name
    )
    return struct(name.alias("name"), size(prior_occurrences).alias("repeat"))
