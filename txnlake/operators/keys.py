"""Hash-based surrogate keys that can be derived from the natural key without a dimension join.

A member's base key is a prefix of its MD5 digest followed by one reserved byte. Members whose base keys
collide are numbered within that byte, so keys are always unique and only the few with a nonzero offset
need a lookup. A member assigned its base key has the same key in every rebuild. For guessable natural
keys, such as card numbers, a ``secret`` is also included in the digest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    lit,
    md5,
    raise_error,
    row_number,
    substring,
    when,
    zeroifnull,
)

from txnlake.operators.bloom import bloom_prefilter
from txnlake.operators.joins import materialize_lookup

# With this many hex digits, ten billion members produce about 11,000 collisions.
DIGEST_DIGITS = 13
KEYS_PER_HASH_BUCKET = 256


def assign_surrogate_keys(
    members_df: DataFrame, natural_key: str, key: str, secret: str = ""
) -> DataFrame:
    """Assign unique surrogate keys to deduplicated members. A null natural key is also assigned a key."""
    return _assign_keys_in_bucket(
        members_df.withColumn("_home", _base_hash_key(natural_key, secret)),
        natural_key,
        key,
        col("_home"),
    )


def assign_keys_to_new_members(
    members_df: DataFrame,
    existing_df: DataFrame,
    natural_key: str,
    key: str,
    secret: str = "",
) -> DataFrame:
    """Return the non-null members missing from ``existing_df``, each with an unused surrogate key."""
    base_key = _base_hash_key(natural_key, secret).alias("_home")
    candidates_df = members_df.dropna(subset=natural_key).select("*", base_key)
    used_buckets_df = (
        bloom_prefilter(
            existing_df.withColumn("_home", col(key) - col(key) % KEYS_PER_HASH_BUCKET),
            candidates_df,
            ["_home"],
        )
        .groupBy("_home")
        .agg(
            collect_list(natural_key).alias("_residents"),
            (F.max(key) + 1).alias("_next_key"),
        )
    )
    is_new = col("_residents").isNull() | ~array_contains(
        "_residents", col(natural_key)
    )
    new_members_df = candidates_df.join(used_buckets_df, "_home", "left").filter(is_new)
    return _assign_keys_in_bucket(
        new_members_df, natural_key, key, coalesce("_next_key", "_home")
    ).select(*members_df.columns, key)


def find_key_collisions(
    existing_df: DataFrame, natural_key: str, key: str
) -> DataFrame | None:
    """Return a lookup table of members whose key differs from their base key, or None if there are none."""
    collisions_df = existing_df.filter(col(key) % KEYS_PER_HASH_BUCKET != 0).select(
        natural_key, key
    )
    return None if collisions_df.isEmpty() else materialize_lookup(collisions_df)


def resolve_surrogate_keys(
    rows: DataFrame,
    collisions_df: DataFrame | None,
    natural_key: str,
    key: str,
    secret: str = "",
) -> DataFrame:
    """Add the surrogate key to rows whose natural key is known to be in the dimension. Nulls get a null key."""
    base_key = when(col(natural_key).isNotNull(), _base_hash_key(natural_key, secret))
    if collisions_df is None:
        return rows.withColumn(key, base_key)
    return rows.join(collisions_df, natural_key, "left").withColumn(
        key, coalesce(key, base_key)
    )


def _base_hash_key(natural_key: str, secret: str) -> Column:
    digest = md5(concat(lit(secret), col(natural_key).cast("string")))
    return (
        zeroifnull(conv(substring(digest, 1, DIGEST_DIGITS), 16, 10).cast("bigint"))
        * KEYS_PER_HASH_BUCKET
    )


def _assign_keys_in_bucket(
    members_df: DataFrame, natural_key: str, key: str, first_free_key: Column
) -> DataFrame:
    candidate_key = (
        first_free_key
        + row_number().over(
            Window.partitionBy("_home").orderBy(asc_nulls_last(natural_key))
        )
        - 1
    )
    overflow_error = raise_error(
        f"Over {KEYS_PER_HASH_BUCKET} values of {natural_key} have the same digest."
    )
    validated_key = when(
        candidate_key < col("_home") + KEYS_PER_HASH_BUCKET, candidate_key
    ).otherwise(overflow_error)
    return members_df.withColumn(key, validated_key).drop("_home")
