"""Join helpers that let Spark broadcast small tables or split skewed partitions."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from txnlake import settings
from txnlake.operators.bloom import should_prefilter, bloom_prefilter
from txnlake.session import materialize_with_metrics

# Per-row overhead of a broadcast hash table.
_BYTES_PER_ENTRY = 32


def join_on_values(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, using null-safe equality.

    Also use this to join a DataFrame to its own aggregate. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution from splitting skewed partitions. Null-safe
    keys force a new exchange on both sides that it can split.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        per_key.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_on_values`, but for a computed lookup table that is usually much smaller than ``rows``.

    Spark cannot estimate the size of such a table, and would shuffle all rows before learning it. The
    lookup is therefore measured first and broadcast if it fits. Otherwise, unless it is too large, a
    Bloom filter removes most of the rows that the join would drop before they are shuffled.
    """
    lookup_df, metrics = materialize_lookup_with_metrics(per_key)
    spark = rows.sparkSession
    needs_shuffle = metrics["bytes"] > settings.MAX_BROADCAST_BYTES.of(spark)
    if (
        needs_shuffle
        and how in ("inner", "left_semi")
        and should_prefilter(spark, metrics["rows"])
    ):
        rows = bloom_prefilter(
            rows,
            lookup_df.select(*keys).to(rows.select(*keys).schema.toNullable()),
            keys,
        )
    return join_on_values(rows, lookup_df, keys, how)


def filter_new_rows(
    source: DataFrame, target: DataFrame, key: str, bulk: bool = False
) -> DataFrame:
    """Return the source rows whose key is non-null and not in the target. Neither side may have a hot key.

    Target keys are prefiltered with a Bloom filter of the source keys, so an incremental load into a large
    target scans its key column but shuffles very little of it. Set ``bulk`` to skip the prefilter when
    the source is comparable in size to the target and would not benefit from it.
    """
    valid_source = source.dropna(subset=key)
    target_keys = target.select(key)
    return valid_source.join(
        target_keys if bulk else bloom_prefilter(target_keys, valid_source, [key]),
        key,
        "left_anti",
    ).select(*source.columns)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if its measured size allows."""
    return materialize_lookup_with_metrics(df)[0]


def materialize_lookup_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_lookup`, but also return the ``rows`` and ``bytes`` metrics and the given aggregates."""
    materialized_df, metrics = materialize_with_metrics(
        df, rows=count("*"), bytes=estimate_size_bytes(*df.columns), **aggregates
    )
    return broadcast_if_small(materialized_df, metrics["bytes"]), metrics


def estimate_size_bytes(*columns: str) -> Column:
    """Return an aggregate that estimates the columns' size in bytes from JSON length, unaffected by compression."""
    return zeroifnull(F.sum(octet_length(to_json(struct(*columns))) + _BYTES_PER_ENTRY))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Mark a table for broadcast if it is within the size limit; larger tables fall back to a shuffle join."""
    return (
        broadcast(df)
        if size_bytes <= settings.MAX_BROADCAST_BYTES.of(df.sparkSession)
        else df
    )
