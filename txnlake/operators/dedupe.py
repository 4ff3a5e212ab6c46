"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, xxhash64

from txnlake.operators.bloom import split_by_bloom_filter


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions, the standard tie-break order in this project."""
    return [asc_nulls_last(column) for column in columns]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    in_place: bool = False,
) -> DataFrame:
    """Keep the first row for each key in the given order. Null is treated as a regular key value.

    Spark plans a filter on ``row_number`` as a group limit that also runs before the shuffle. Each
    task therefore emits one row per key, so duplicates of a hot key do not cause skew. Unlike
    ``min_by`` over a struct, this form also lets unused columns be pruned from the scan.

    ``in_place`` suits wide rows read directly from files, and scans them three times. It finds candidate duplicate
    keys by hash and shuffles only their rows. The result is the same regardless of the number of duplicates.
    """
    if in_place:
        hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
        duplicate_hashes = hashed_df.groupBy("_key_hash").count().filter("count > 1")
        candidates_df, unique_df = split_by_bloom_filter(
            hashed_df, duplicate_hashes, ["_key_hash"]
        )
        return unique_df.unionByName(first_per_key(candidates_df, keys, order_by)).drop(
            "_key_hash"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
