"""Bloom filters stored as tables of 64-bit words, built with one aggregation and probed with one join.

The filters are register-blocked (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): all
bits of a key are in one word. Keys are hashed, so their types must match on the build and probe sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from txnlake import settings
from txnlake.session import materialize

BITS_PER_KEY = 6

# Above this many keys per word, the false positive rate exceeds one third.
_MAX_KEYS_PER_WORD = 20

# Size of one word's entry in a broadcast hash table.
_BYTES_PER_WORD = 48


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], word_count: int
) -> DataFrame:
    """Build a Bloom filter of ``word_count`` words over the keys, returning ``(word_no, bits)`` for non-zero words."""
    return (
        df.groupBy(_word_index(keys, word_count))
        .agg(bit_or(_bit_mask(keys)))
        .toDF("word_no", "bits")
    )


def might_contain(keys: Sequence[str], word_count: int) -> Column:
    """Return a join condition that matches a row to its filter word if the filter might contain its key."""
    has_all_bits = bitwise_not("bits").bitwiseAND(_bit_mask(keys)) == 0
    return (_word_index(keys, word_count) == col("word_no")) & has_all_bits


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose key is in ``build_df`` plus some false positives.

    The filter is sized to the broadcast limit. More build-side keys never grow it beyond that limit;
    they only increase the false positive rate.
    """
    word_count = _max_broadcast_words(probe_df.sparkSession)
    return probe_df.join(
        broadcast(build_bloom_filter(build_df, keys, word_count)),
        might_contain(keys, word_count),
        "left_semi",
    )


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass :func:`bloom_prefilter` and the rest, whose keys are definitely not in ``build_df``."""
    word_count = _max_broadcast_words(probe_df.sparkSession)
    bloom_filter = broadcast(
        materialize(build_bloom_filter(build_df, keys, word_count))
    )
    join_condition = might_contain(keys, word_count)
    return probe_df.join(bloom_filter, join_condition, "left_semi"), probe_df.join(
        bloom_filter, join_condition, "left_anti"
    )


def should_prefilter(spark: SparkSession, key_count: int) -> bool:
    """Return whether :func:`bloom_prefilter` would still drop most non-matching rows with ``key_count`` keys."""
    return key_count <= _MAX_KEYS_PER_WORD * _max_broadcast_words(spark)


def _max_broadcast_words(spark: SparkSession) -> int:
    return max(1, settings.MAX_BROADCAST_BYTES.of(spark) // _BYTES_PER_WORD)


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(word_count))


def _bit_mask(keys: Sequence[str]) -> Column:
    hash_sql = f"xxhash64('bits', {', '.join(keys)})"
    bit_positions = (
        f"CAST(shiftright({hash_sql}, {6 * i}) & 63 AS int)"
        for i in range(BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
