"""Helpers for comparing Spark results against reference SQL run by DuckDB on the same feeds."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.feeds import FEED_SCHEMAS

# Test-only secret that lets the reference SQL compute the customer keys.
KEY_SECRET = "known to the tests"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the feeds in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute(f"SET VARIABLE key_secret = '{KEY_SECRET}'")
        for feed in FEED_SCHEMAS:
            table_path = Path(data_dir, f"{feed}.parquet")
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create(feed)
        return conn.sql(sql).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, using the same rules as :func:`assert_matches_sql`."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, ignoring row order and floating-point rounding."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, using the same rules as :func:`assert_matches_sql`."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row}\n!=\n{expected_row}"


def values_match(actual, expected) -> bool:
    """Return whether two values are equal, treating NaNs as equal and tolerating floating-point rounding."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, dtypes, strict=True)))


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()
