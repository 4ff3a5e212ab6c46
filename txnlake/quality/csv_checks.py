"""Schema inference and validation for archived CSV exports."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    when,
    zeroifnull,
)

from txnlake.functions.csv_cells import (
    cell_count,
    has_unclosed_quote,
    inferred_type,
    cast_cell,
)
from txnlake.functions.measures import has_valid_amount
from txnlake.functions.times import utc_timestamp
from txnlake.plans.bronze import INDEX_COLUMNS, UNSAFE_IN_NAMES
from txnlake.schemas import BIGINT, DOUBLE, FIELDS, INT, fields_of_type
from txnlake.session import materialize, run_concurrently
from txnlake.sources.csv_archive import parse_archived_headers, parse_data_lines
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table


def describe_columns(archive: Table) -> DataFrame:
    """Return the raw name, stored name and narrowest type that fits all values for each column of each file."""
    headers, width = parse_archived_headers(archive.read())
    # Use an outer explode: for a plain explode, Spark adds a filter that reparses the line once per cell.
    cells = parse_data_lines(archive, headers.drop("names"), width).select(
        "file_name", posexplode_outer("cells").alias("position", "cell")
    )
    column_stats = cells.groupBy("file_name", "position").agg(
        count("cell").alias("filled_cells"),
        inferred_type(col("cell")).alias("inferred_type"),
    )
    name = col("raw_name")
    return (
        headers.select("file_name", posexplode("names").alias("position", "raw_name"))
        .join(column_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            name,
            when(
                ~name.isin(*INDEX_COLUMNS), regexp_replace(name, UNSAFE_IN_NAMES, "_")
            ).alias("stored_name"),
            zeroifnull("filled_cells").alias("filled_cells"),
            coalesce("inferred_type", lit("string")).alias("inferred_type"),
        )
    )


def validate_lines(archive: Table) -> DataFrame:
    """Parse each data line into 22 typed fields and add the first rejection ``reason``, or null if valid."""
    headers, width = parse_archived_headers(archive.read())
    positions = ", ".join(
        f"CAST(array_position(names, '{name}') AS int) - 1 AS {name}" for name in FIELDS
    )
    layouts = headers.selectExpr(
        "file_name",
        "header_id",
        "size(names) AS header_cells",
        f"struct({positions}) AS at",
    )
    raw_rows = parse_data_lines(archive, layouts, width).selectExpr(
        *archive.schema.names,
        "header_cells",
        *(f"get(cells, at.{name}) AS {name}" for name in FIELDS),
    )
    numeric_cols = {
        name: cast_cell(col(name), FIELDS[name])
        for name in fields_of_type(INT, BIGINT, DOUBLE)
    }
    has_bad_number = reduce(
        or_,
        (
            col(name).isNotNull() & parsed.isNull()
            for name, parsed in numeric_cols.items()
        ),
    )
    line = col("line_text")
    reason = (
        when(
            (cell_count(line) != col("header_cells")) | has_unclosed_quote(line),
            "cell_count",
        )
        .when(col("has_bad_number"), "bad_number")
        .when(col("trans_num").isNull(), "no_id")
        .when(utc_timestamp(col("trans_date_trans_time")).isNull(), "bad_time")
        .when(~has_valid_amount(), "bad_amount")
    )
    typed_rows = raw_rows.withColumns(numeric_cols | {"has_bad_number": has_bad_number})
    return typed_rows.select(
        "line_id", "file_name", reason.alias("reason"), "line_text", *FIELDS
    )


def quarantine_table(lake: Lake) -> Table:
    """Return the table of rejected CSV lines, including their source and raw text."""
    return lake.table("quarantine/csv_lines")


def load_valid_lines(archive: Table, lake: Lake) -> None:
    """Overwrite bronze with valid lines and the quarantine table with rejected lines, parsing each line once."""
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        validate_lines(archive).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        )
    )
    run_concurrently(
        lake.spark,
        partial(lake.bronze.overwrite, validated.filter(~is_rejected).select(*FIELDS)),
        partial(
            quarantine_table(lake).overwrite,
            validated.filter(is_rejected).drop(*FIELDS),
        ),
    )
