"""Exact set overlap join that uses prefix filtering to find pairs of sets sharing at least two members.

Based on Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from txnlake.operators.joins import join_on_values
from txnlake.session import materialize

# Approximate number of sets per salted join key (member, tile).
TILE_SETS = 256


def find_overlapping_sets(
    df: DataFrame, set_col: str, member_col: str, sets_per_tile: int = TILE_SETS
) -> DataFrame:
    """Return ``(set_a, set_b, shared, size_a, size_b)`` for pairs with ``set_a < set_b`` and ``shared >= 2``.

    Each set's prefix excludes its most frequent member. Two sets with two members in common still share
    the rarer one, so no pair is missed, while a member present in every set generates no candidates.
    Excluded members are counted afterwards with one lookup per candidate pair.
    """
    members_df = materialize(
        df.select(col(set_col).alias("set"), col(member_col).alias("member")).distinct()
    )
    candidates_df = _find_candidate_pairs(
        materialize(_build_prefixes(members_df)), sets_per_tile
    )

    # No shared member is more frequent than the rarer of the two excluded members, so only that one needs checking.
    a_is_rarer = col("aside_a") <= col("aside_b")
    probe_df = candidates_df.withColumns(
        {
            "member": least("aside_a", "aside_b")["member"],
            "set": when(a_is_rarer, col("set_b")).otherwise(col("set_a")),
        }
    )
    joined_df = probe_df.join(
        members_df.withColumn("also_shared", lit(1)), ["set", "member"], "left"
    )
    shared_count = col("shared") + zeroifnull("also_shared")
    return joined_df.select(
        "set_a", "set_b", shared_count.alias("shared"), "size_a", "size_b"
    ).filter("shared >= 2")


def _build_prefixes(members_df: DataFrame) -> DataFrame:
    """Return each set's members that also occur in other sets, excluding its most frequent member."""
    frequencies_df = members_df.groupBy("member").agg(count("*").alias("spread"))
    with_frequency_df = join_on_values(members_df, frequencies_df, ["member"])
    set_stats_df = with_frequency_df.groupBy("set").agg(
        count("*").alias("size"), F.max(struct("spread", "member")).alias("aside")
    )
    return join_on_values(
        with_frequency_df.filter("spread > 1"), set_stats_df, ["set"]
    ).filter("member != aside.member")


def _find_candidate_pairs(prefixes_df: DataFrame, sets_per_tile: int) -> DataFrame:
    """Count shared members per pair of prefixes, salting the join to distribute frequent members across tasks."""
    num_tiles = ceil(col("spread") / sets_per_tile)

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = (
            col(column).alias(f"{column}_{suffix}")
            for column in ("set", "size", "aside")
        )
        return prefixes_df.select("member", tile.alias("tile"), *suffixed_cols)

    left_df = build_join_side(
        "a", explode(sequence(lit(0), num_tiles - 1))
    ).repartition("member", "tile")
    right_df = build_join_side("b", pmod(xxhash64("set"), num_tiles))
    return (
        left_df.join(right_df, ["member", "tile"])
        .filter("set_a < set_b")
        .groupBy("set_a", "set_b", "size_a", "size_b", "aside_a", "aside_b")
        .agg(count("*").alias("shared"))
    )
