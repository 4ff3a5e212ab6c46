"""Deduplication of repeated runs of lines using a suffix array over line ids, implemented entirely in Spark SQL.

Texts are read twice and only digests are shuffled to find the runs:

1. A unique line cannot be part of a repeat, so unique lines split documents into *segments* of repeated lines.
2. Identical segments are deduplicated; only the first occurrence is added to the suffix array.
3. A longest common prefix (LCP) interval of sufficient depth contains all occurrences of one run. All but the
   earliest are deleted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from txnlake.llm.frames import document_key, to_keyed_rows, let
from txnlake.llm.suffix_array import (
    find_lcp_intervals,
    rank_suffixes,
    build_suffix_array,
    with_increasing_id,
)
from txnlake.operators.joins import join_on_values, look_up
from txnlake.session import materialize

_WHITESPACE = " \t\r\f\v"
_RUNS_TYPE = "array<struct<first_line: int, last_line: int>>"


def delete_repeated_runs(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Delete every maximal run of lines that also starts at an earlier position, by default regardless of length.

    Positions are ordered by ``doc_id`` and then line number, so the first occurrence of every line is kept. Lines are
    trimmed before comparison. Blank lines are ignored when matching and are removed only between deleted lines.
    Returns every row with the updated ``text`` and ``deleted_runs``, the zero-based first and last line of each run.
    Runs with fewer than ``min_words`` words are kept, however often they repeat.

    Rows with a null id or a null or empty text pass through unchanged. Texts are never truncated. Rows with the same
    id and text count as one document; different texts with the same id are ordered by hash. Other columns pass
    through, but an existing ``deleted_runs`` column is overwritten. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A run needs at least one word.")
    segments = _split_into_segments(docs, min_words)
    first_occurrences = segments.groupBy("digest").agg(
        F.min(struct("key", "first", "lines")).alias("copy")
    )
    unique_segments, _ = with_increasing_id(
        first_occurrences.select("copy.*"), ["key", "first"], "sequence"
    )
    duplicate_segments = segments.join(
        unique_segments, ["key", "first"], "left_anti"
    ).selectExpr("key", "first", "size(lines)")
    partial_duplicates = (
        _find_repeated_prefixes(unique_segments, min_words)
        .join(unique_segments, "sequence")
        .selectExpr("key", "first + at", "depth")
    )
    spans = duplicate_segments.union(partial_duplicates).toDF("key", "first", "lines")

    covered_lines = expr(
        "array_distinct(sort_array(flatten(collect_list(sequence(first, first + lines - 1)))))"
    )
    runs = spans.groupBy("key").agg(let(covered_lines, _collapse_to_runs).alias("runs"))
    edited = look_up(to_keyed_rows(docs), runs, ["key"], "left").select(
        "row", _remove_line_runs("row.text", "runs").alias("edit")
    )
    row = (
        col("row")
        .withField("text", coalesce("edit.text", "row.text"))
        .withField("deleted_runs", coalesce("edit.runs", array().cast(_RUNS_TYPE)))
    )
    return edited.select(inline(array(row)))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE))


def _split_into_segments(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``(key, first, lines, digest)`` per segment, where ``first`` is its start index among non-blank lines."""
    non_blank_lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    # Compute the key before posexplode; in the same select, the text would be hashed once per line.
    keyed = docs.dropna(subset="doc_id").select(document_key().alias("key"), "text")
    exploded = keyed.select("key", posexplode(non_blank_lines).alias("at", "line"))
    # Cap the word count at the threshold, since higher counts do not affect the result.
    word_count = size(split("line", r"\s+", min_words))
    lines = materialize(
        exploded.select(
            "key", "at", unhex(md5("line")).alias("symbol"), word_count.alias("words")
        )
    )

    repeated_symbols = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    island_id = col("at") - row_number().over(Window.partitionBy("key").orderBy("at"))
    sorted_lines = sort_array(
        collect_list(struct("at", struct("symbol", "words").alias("line")))
    )["line"]
    segments = (
        join_on_values(lines, repeated_symbols, ["symbol"], "left_semi")
        .distinct()
        .withColumn("island", island_id)
        .groupBy("key", "island")
        .agg(
            F.min("at").alias("first"),
            sorted_lines.alias("lines"),
            F.sum("words").alias("words"),
        )
    )
    digest = expr(
        "unhex(md5(array_join(transform(lines, line -> hex(line.symbol)), '')))"
    )
    eligible_segments = segments.filter(col("words") >= min_words)
    return materialize(
        eligible_segments.select("key", "first", "lines", digest.alias("digest"))
    )


def _find_repeated_prefixes(unique_segments: DataFrame, min_words: int) -> DataFrame:
    """Return ``(sequence, at, depth)`` for prefixes that meet ``min_words``, except the earliest per LCP interval."""
    symbols = unique_segments.selectExpr(
        "sequence", "posexplode(lines) AS (at, line)"
    ).select("sequence", "at", "line.*")
    suffixes = rank_suffixes(symbols)
    prefixes = materialize(
        _find_minimal_runs(symbols, min_words).join(
            suffixes.drop("ranks"), ["sequence", "at"]
        )
    )

    position = struct("sequence", "at")
    earliest_per_entry = prefixes.groupBy("rank", "depth").agg(
        F.min(position).alias("earliest")
    )
    intervals = find_lcp_intervals(
        build_suffix_array(suffixes), prefixes.select("rank", "depth")
    )
    # A singleton interval is identified by the rank of its only entry.
    interval_key = struct(
        "interval", when(col("interval").isNull(), col("rank")).alias("alone")
    )
    entries = materialize(
        earliest_per_entry.join(intervals, ["rank", "depth"], "left").withColumn(
            "interval", interval_key
        )
    )
    earliest_per_interval = entries.groupBy("depth", "interval").agg(
        F.min("earliest").alias("earliest")
    )
    first_occurrences = join_on_values(
        entries.drop("earliest"), earliest_per_interval, ["depth", "interval"]
    )
    duplicates = join_on_values(prefixes, first_occurrences, ["rank", "depth"]).filter(
        position > col("earliest")
    )
    return duplicates.select("sequence", "at", "depth")


def _find_minimal_runs(symbols: DataFrame, min_words: int) -> DataFrame:
    """Return the shortest runs of at least ``min_words`` words that start or end at each line.

    Every longer run is a union of these, so their intervals identify all maximal repeats with two rows per line.
    """
    segment_window = Window.partitionBy("sequence")
    running_totals = symbols.withColumn(
        "through", F.sum("words").over(segment_window.orderBy("at"))
    )
    forward_frame = segment_window.orderBy(col("through") - col("words")).rangeBetween(
        0, min_words - 1
    )
    backward_frame = segment_window.orderBy("through").rangeBetween(1 - min_words, 0)
    aggregates = {"at": F.min("at"), "depth": count("*"), "words": F.sum("words")}
    runs = (
        struct(*(agg.over(frame).alias(name) for name, agg in aggregates.items()))
        for frame in (forward_frame, backward_frame)
    )
    candidate_runs = running_totals.select(
        "sequence", array_distinct(array(*runs)).alias("runs")
    )
    eligible_runs = candidate_runs.select("sequence", inline("runs")).filter(
        col("words") >= min_words
    )
    return eligible_runs.select("sequence", "at", col("depth").cast("int"))


def _collapse_to_runs(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into consecutive ``(first, last)`` runs."""
    starts = array_except(numbers, transform(numbers, lambda number: number + 1))
    ends = array_except(numbers, transform(numbers, lambda number: number - 1))
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _remove_line_runs(text_col: str, runs_col: str) -> Column:
    """Delete runs indexed by non-blank line and return ``(text, runs)``, or null if the runs are null."""

    def to_line_ranges(non_blank_indices: Column) -> Column:
        return transform(
            runs_col,
            lambda run: struct(
                non_blank_indices[run["first"]], non_blank_indices[run["last"]]
            ),
        ).cast(_RUNS_TYPE)

    def edit_lines(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)

        def drop_runs(deleted_runs: Column) -> Column:
            deleted_indices = flatten(
                transform(
                    deleted_runs,
                    lambda run: sequence(run["first_line"], run["last_line"]),
                )
            )
            remaining_lines = transform(
                array_except(indices, deleted_indices), lambda index: lines[index]
            )
            return struct(
                array_join(remaining_lines, "\n").alias("text"),
                deleted_runs.alias("runs"),
            )

        return let(
            let(
                F.filter(indices, lambda index: _trim_line(lines[index]) != ""),
                to_line_ranges,
            ),
            drop_runs,
        )

    return when(col(runs_col).isNotNull(), let(split(text_col, "\n"), edit_lines))
