"""Row keys and helpers for joining results computed on narrow DataFrames back to the source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

KEY_TYPE = "struct<id: bigint, content: bigint>"


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key from a row's id and content hash, to distinguish rows that share an id.

    Keys sort by id. Rows with the same id and content have the same key.
    """
    return struct(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(*content_columns).alias("content"),
    )


def document_key() -> Column:
    """Return the :func:`row_key` of a document."""
    return row_key("doc_id", "text")


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting all document columns in ``row`` to avoid collisions with intermediate columns."""
    return docs_df.select(document_key().alias("key"), struct("*").alias("row"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside an array function Spark would evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def is_finite_vector(vector: Column) -> Column:
    """Check whether a vector is non-null and contains only finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def hash_sample(
    df: DataFrame, key_column: str, total_rows: int, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``total_rows`` rows by hashing ``key_column``, independently of partitioning."""
    hash_fraction = pmod(xxhash64(key_column), lit(2**48)) / 2**48
    return (
        df.filter(hash_fraction * total_rows < 2 * sample_size + 64)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )
