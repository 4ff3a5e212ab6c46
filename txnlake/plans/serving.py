"""SQL views over the gold tables, for dashboards and ad-hoc queries."""

import hashlib
from functools import partial

from pyspark.sql import SparkSession

from txnlake.plans.star import Star
from txnlake.session import run_concurrently
from txnlake.sources.lake import Lake

VIEWS = ("vw_fact_transaction", "vw_dim_customer", "vw_dim_merchant", "vw_dim_date")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def default_database(lake: Lake) -> str:
    """Return a database name derived from the lake's root path, so that two lakes never share views."""
    return f"gold_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"


def create_views(lake: Lake, database: str | None = None) -> str:
    """Create or replace the four views in the session catalog and return the database name.

    The views query the table paths directly. An intermediate catalog table would cache its file listing and
    hide newly merged rows until refreshed.
    """
    database = database or default_database(lake)
    location = lake.path("catalog").replace("\\", "\\\\").replace("'", "\\'")
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{location}'"
    )
    statements = (
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.vw_{name} AS "
        f"SELECT {', '.join(table.schema.names)} FROM parquet.{_quote_identifier(table.path)}"
        for name, table in lake.gold().items()
    )
    run_concurrently(
        lake.spark, *(partial(lake.spark.sql, statement) for statement in statements)
    )
    return database


def read_served_star(spark: SparkSession, database: str) -> Star:
    """Read the current star schema from the serving views."""
    return Star(
        *run_concurrently(
            spark,
            *(
                partial(spark.table, f"{_quote_identifier(database)}.{view}")
                for view in VIEWS
            ),
        )
    )


def count_view_rows(spark: SparkSession, database: str) -> dict[str, int]:
    """Count each view's rows through SQL, as a client would."""
    count_queries = (
        f"SELECT '{view}', count(*) FROM {_quote_identifier(database)}.{view}"
        for view in VIEWS
    )
    return dict(spark.sql(" UNION ALL ".join(count_queries)).collect())
