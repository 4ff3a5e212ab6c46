"""Registry of built-in jobs and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "streaming",
    "reports",
    "quality",
    "signals",
    "sketches",
    "models",
    "steps",
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of each package's ``jobs`` module by name. Each takes ``(spark, data_dir)``."""
    modules = (import_module(f"txnlake.{package}.jobs") for package in PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(package: str, name: str) -> str | None:
    """Load a DuckDB query over the four feeds from a package's ``sql`` directory, or return None if it is missing."""
    query_file = resources.files(package) / "sql" / f"{name}.sql"
    if not query_file.is_file():
        return None
    layers_file = resources.files("txnlake") / "sql" / "layers.sql"
    return f"{layers_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"


def expected_sql(job: Job) -> str | None:
    """Return the reference query for a job's exact result, or None for approximate jobs and models."""
    return load_sql(inspect.getmodule(job).__package__, job.__name__)
