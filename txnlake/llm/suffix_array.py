"""Generalized suffix array construction by distributed prefix doubling, in pure Spark SQL.

Based on Manber and Myers, "Suffix Arrays: A New Method for On-Line String Searches" (1993). Each iteration doubles
the prefix length used to rank suffixes, so the iteration count is logarithmic in the length of the longest repeat.
Identical suffixes share one entry, so a passage with a million duplicates does not skew any range of the array.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
)

from txnlake.operators.dedupe import first_per_key
from txnlake.operators.joins import join_on_values
from txnlake.operators.numbering import with_row_index
from txnlake.session import materialize, materialize_with_metrics

# Rank of positions past the end of a sequence; it sorts before every symbol.
_END_SENTINEL = -1


def with_increasing_id(
    df: DataFrame, sort_cols: Sequence[str], id_col: str
) -> tuple[DataFrame, int]:
    """Add unique, non-consecutive ids that increase in ``sort_cols`` order. Also returns the row count."""
    with_ids = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(id_col, monotonically_increasing_id())
    )
    materialized, metrics = materialize_with_metrics(with_ids, rows=count("*"))
    return materialized, metrics["rows"]


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank the suffixes of ``(sequence, at, symbol)``, where ``at`` is the zero-based position in the sequence.

    Returns ``(sequence, at, rank, ranks)``. ``rank`` orders whole suffixes, and ``ranks[k]`` their first 2^k symbols.
    """
    empty_ranks = array().cast("array<bigint>").alias("ranks")
    suffixes = symbols.select(
        "sequence",
        "at",
        empty_ranks,
        col("symbol").alias("rank"),
        lit(_END_SENTINEL).alias("next"),
    )
    prefix_length, prev_num_ranks = 1, None
    while True:
        pair_ranks, num_ranks = with_increasing_id(
            suffixes.select("rank", "next").distinct(), ["rank", "next"], "name"
        )
        if num_ranks == prev_num_ranks:
            return suffixes.select("sequence", "at", "rank", "ranks")
        next_rank = lead("name", prefix_length, _END_SENTINEL).over(
            Window.partitionBy("sequence").orderBy("at")
        )
        suffixes = materialize(
            join_on_values(suffixes, pair_ranks, ["rank", "next"]).select(
                "sequence",
                "at",
                array_append("ranks", col("name")).alias("ranks"),
                col("name").alias("rank"),
                next_rank.alias("next"),
            )
        )
        prefix_length = 2 * prefix_length
        prev_num_ranks = num_ranks


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return one row ``(rank, place, lcp)`` per distinct suffix.

    ``lcp`` is the length of the longest common prefix with the previous entry. It is computed by advancing both
    suffixes by the largest power of two at which their ranks match, until no ranks match.
    """
    entries = with_row_index(
        first_per_key(suffixes, ["rank"], ["sequence", "at"]), ["rank"], "place"
    )
    previous_entries = entries.selectExpr(
        "place + 1 AS place", "sequence AS sequence_2", "at AS at_2", "ranks AS ranks_2"
    )
    pairs = entries.join(previous_entries, "place", "left").withColumn("lcp", lit(0))
    rank_lookup = suffixes.select("sequence", "at", "ranks")
    resolved_dfs = []
    while True:
        advanced = pairs.withColumn("skip", _common_prefix_step()).selectExpr(
            "rank",
            "place",
            "sequence",
            "sequence_2",
            "at + skip AS at",
            "at_2 + skip AS at_2",
            "lcp + skip AS lcp",
            "skip > 1 AS is_open",
        )
        materialized, metrics = materialize_with_metrics(
            advanced, open=count_if("is_open")
        )
        resolved_dfs.append(
            materialized.filter("NOT is_open").select("rank", "place", "lcp")
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        pairs = (
            materialized.filter("is_open")
            .join(rank_lookup, ["sequence", "at"], "left")
            .join(
                rank_lookup.toDF("sequence_2", "at_2", "ranks_2"),
                ["sequence_2", "at_2"],
                "left",
            )
        )


def find_lcp_intervals(suffix_array: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Group the prefixes ``(rank, depth)`` into intervals of adjacent entries that share their first ``depth`` symbols.

    Returns ``(rank, depth, interval)``; entries with a unique prefix are omitted. A prefix must be listed for all
    entries that have it.
    """
    prefix_entries = prefixes.distinct().join(suffix_array, "rank")
    lcp_matches = with_row_index(
        prefix_entries.filter("lcp >= depth").select("depth", "place"),
        ["depth", "place"],
        "number",
    )
    # Gaps and islands: place - number is constant within an interval, which starts one entry before its first match.
    members = lcp_matches.selectExpr(
        "depth",
        "place - number AS interval",
        "explode(array(place - 1, place)) AS place",
    )
    return (
        members.distinct()
        .join(suffix_array, "place")
        .select("rank", "depth", "interval")
    )


def _common_prefix_step() -> Column:
    matching_levels = (
        "size(filter(zip_with(ranks, ranks_2, (a, b) -> a = b), same -> same))"
    )
    return expr(f"IF(ranks[0] = ranks_2[0], shiftleft(1, {matching_levels} - 1), 0)")
