"""Lattice-based subword segmentation in pure Spark SQL.

Each word's substrings, up to the maximum piece length, are joined to the piece table. The matches form the edges of
its lattice. Edges are grouped by word, and a higher-order ``aggregate`` runs the Viterbi recurrence over them.

A unigram model selects the highest-scoring path. A BPE model has no path scores, but its segmentation is the only
one in which every adjacent pair of pieces is unchanged when tokenized in isolation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The same recurrence therefore finds it once all other transitions are excluded.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_insert,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from txnlake.llm.frames import let
from txnlake.llm.piece_model import PieceModel, iter_piece_rows
from txnlake.session import (
    materialize_columns,
    materialize_with_metrics,
    create_small_dataframe,
)

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# Edges take a few hundred bytes per character. At this size a task can sort them in memory.
_CHARS_PER_TASK = 120_000

# Spark copies the ``aggregate`` accumulator at every step, so long lattices are processed in runs of this many edges.
_EDGES_PER_RUN = 256

_PIECE_SCHEMA = (
    "piece string, id int, score float, turn int, heads array<int>, tails array<int>"
)

# Per position, in reverse order: the last edge of the best path to it and, for unigram models, that path's score.
_NODES_TYPE = "struct<edge: array<int>, score: array<float>>"


def segment_words(
    words_df: DataFrame, model: PieceModel, stretch: int = 2**16
) -> DataFrame:
    """Add an ``ids`` column to a DataFrame of distinct, non-empty ``word`` values and materialize the result.

    Each lattice covers at most about ``stretch`` characters. Longer words, such as gene sequences, take additional
    passes, each resuming from the exact Viterbi state of the previous one.
    """
    pieces_df = create_small_dataframe(
        words_df.sparkSession, iter_piece_rows(model), _PIECE_SCHEMA
    )
    longest = max(map(len, model.pieces), default=1)
    pending_df = words_df.selectExpr(
        "struct(*) AS row",
        "0 AS done",
        f"CAST(NULL AS {_NODES_TYPE}) AS nodes",
        "'' AS trail",
    )
    is_pending = isnotnull("nodes")
    backpointers = col("trail")
    result_columns = {
        "trail": when(is_pending, backpointers),
        "ids": when(~is_pending, _backtrack_ids(backpointers, longest)),
    }
    finished_dfs = []
    while not finished_dfs or not pending_df.isEmpty():
        lattices_df = _build_lattices(pending_df, pieces_df, model, longest, stretch)
        forward_df = materialize_columns(
            _run_forward_pass(lattices_df, model, longest).withColumns(result_columns)
        )
        finished_dfs.append(forward_df.dropna(subset="ids").select("row.*", "ids"))
        pending_df = forward_df.dropna(subset="trail").drop("ids")
    return reduce(DataFrame.union, finished_dfs)


def _build_lattices(
    pending_df: DataFrame,
    pieces_df: DataFrame,
    model: PieceModel,
    longest: int,
    stretch: int,
) -> DataFrame:
    """Add the lattice ``edges`` for each word's next chunk of characters, sorted by end position.

    Words are repartitioned before the explode and the piece table is broadcast, so edges are never shuffled. Edges
    reference their word by ``word_id``, and only the first edge carries the word's row.
    """
    indexed_df, metrics = materialize_with_metrics(
        pending_df.selectExpr(
            "monotonically_increasing_id() AS word_id", "struct(*) AS state"
        ),
        letters=zeroifnull(F.sum(least(length("state.row.word"), lit(stretch)))),
    )
    num_partitions = max(
        pending_df.sparkSession.sparkContext.defaultParallelism,
        metrics["letters"] // _CHARS_PER_TASK,
    )
    substrings_df = (
        indexed_df.repartition(num_partitions, "word_id")
        # Overlap the previous chunk: edges that end just before this one can still invalidate a transition in it.
        .selectExpr("*", f"greatest(state.done - {2 * longest}, 0) AS skipped")
        .selectExpr(
            "*",
            f"substr(string(state.row.word), skipped + 1, {2 * longest + stretch}) AS letters",
        )
        .selectExpr("*", "explode(sequence(1, length(letters))) AS stop")
        .withColumns(
            {
                "reach": least("stop", lit(longest)),
                "state": expr("IF(stop = 1, state, NULL)"),
            }
        )
        .selectExpr(
            "* EXCEPT (letters)", "substr(letters, stop - reach + 1, reach) AS ending"
        )
        .withColumns(
            {
                "stop": expr("skipped + stop"),
                "size": expr("explode(sequence(reach, 1, -1))"),
            }
        )
        .selectExpr(
            "word_id",
            "state",
            "stop - size AS start",
            "stop",
            "substr(ending, reach - size + 1) AS piece",
        )
    )
    matched_df = substrings_df.join(broadcast(pieces_df), "piece", "left").filter(
        "id IS NOT NULL OR stop - start = 1"
    )
    unknown_score = (
        min((score for _, score in model.pieces.values()), default=0.0)
        - _UNKNOWN_PENALTY
    )
    edge = struct(
        "stop",
        "start",
        coalesce("score", lit(unknown_score).cast("float")).alias("score"),
        expr("concat(string(stop - start), ':', string(id)) AS pointer"),
        expr("IF(id IS NULL, piece, NULL) AS unknown"),
        "turn",
        "heads",
        "tails",
    )
    # The explode lets codegen build the edge struct. Inside the aggregation it would be interpreted.
    edges_df = matched_df.select("word_id", "state", explode(array(edge)).alias("edge"))
    lattices_df = edges_df.groupBy("word_id").agg(
        any_value("state", True).alias("state"),
        sort_array(collect_list("edge")).alias("edges"),
    )
    return lattices_df.select("state.*", "edges")


def _reversed_fallback_ids(character: Column, model: PieceModel) -> Column:
    """Return the fallback ids of an out-of-vocabulary character as a space-separated string, in reverse order."""
    if not model.byte_ids:
        return lit(str(model.unknown_id))
    byte_ids = split(lit(" ".join(map(str, model.byte_ids))), " ")
    hex_bytes = reverse(regexp_extract_all(F.hex(character), lit(".."), 0))
    return array_join(
        transform(hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")]), " "
    )


def _run_forward_pass(
    lattices_df: DataFrame, model: PieceModel, longest: int
) -> DataFrame:
    """Run Viterbi over each word's new edges and prepend the backpointers to ``trail``, encoded as ``size:ids;``.

    Between passes, nodes index edges relative to the end of the lattice, which overlaps the start of the next one.
    """

    def encode_backpointer(edge: Column) -> Column:
        return coalesce(
            edge["pointer"],
            concat(lit("1:"), _reversed_fallback_ids(edge["unknown"], model)),
        )

    def process_lattice(lattice: Column) -> Column:
        edges = lattice["edges"]

        def build_next_state(nodes: Column) -> Column:
            relative_indices = transform(
                F.slice(nodes["edge"], 1, longest + 1),
                lambda edge_index: edge_index - F.size(edges),
            )
            saved_nodes = struct(
                relative_indices.alias("edge"),
                F.slice(nodes["score"], 1, longest + 1).alias("score"),
            )
            new_indices = F.slice(nodes["edge"], 1, end_position - col("done"))
            backpointers = array_join(
                transform(
                    new_indices,
                    lambda edge_index: encode_backpointer(edges[edge_index]),
                ),
                ";",
            )
            return struct(
                end_position.alias("done"),
                when(
                    end_position < length(col("row.word").cast("string")), saved_nodes
                ).alias("nodes"),
                concat(backpointers, lit(";"), "trail").alias("trail"),
            )

        end_position = element_at(lattice["stops"], -1)
        resumed = transform(
            expr("coalesce(nodes.edge, array(-1))"),
            lambda offset: offset + lattice["first"],
        )
        return let(
            (_bpe_paths if model.merges else _unigram_paths)(lattice, resumed, longest),
            build_next_state,
        )

    first_edge_sql = "IF(done = 0, 0, size(filter(edges, edge -> edge.stop <= done)))"
    lattice_struct = expr(
        f"struct(slice(edges, 1, size(edges)) AS edges, edges.stop AS stops, {first_edge_sql} AS first)"
    )
    # As a generator input, the aggregate is evaluated once regardless of how many output fields are referenced.
    return lattices_df.select(
        "row", inline(array(let(lattice_struct, process_lattice)))
    )


def _viterbi(
    lattice: Column,
    initial_nodes: Column,
    step: Callable[[Column, Column], Column],
    longest: int,
) -> Column:
    """Fold ``step`` over the indices of the new edges, prepending one node per position to ``initial_nodes``."""
    num_edges = F.size(lattice["stops"])

    def aggregate_run(nodes: Column, start: Column) -> Column:
        edge_indices = sequence(start, least(start + _EDGES_PER_RUN, num_edges) - 1)
        recent_nodes = aggregate(edge_indices, F.slice(nodes, 1, longest + 1), step)
        return concat(recent_nodes, F.slice(nodes, longest + 2, F.size(nodes)))

    return aggregate(
        sequence(lattice["first"], num_edges - 1, lit(_EDGES_PER_RUN)),
        initial_nodes,
        aggregate_run,
    )


def _unigram_paths(lattice: Column, resumed: Column, longest: int) -> Column:
    """Find the last edge of the highest-scoring path to each position."""

    def step(nodes: Column, edge_index: Column) -> Column:
        edge = lattice["edges"][edge_index]
        latest_node = nodes[0]
        is_same_position = edge["stop"].eqNullSafe(
            get(lattice["stops"], latest_node["edge"])
        )
        previous_nodes = when(
            is_same_position, F.slice(nodes, 2, F.size(nodes))
        ).otherwise(nodes)
        score = (
            previous_nodes[edge["stop"] - edge["start"] - 1]["score"] + edge["score"]
        )
        node = struct(edge_index.alias("edge"), score.alias("score"))
        return when(
            ~is_same_position | (score > latest_node["score"]),
            concat(array(node), previous_nodes),
        ).otherwise(nodes)

    scores = expr("coalesce(nodes.score, array(0F))")
    initial_nodes = zip_with(
        resumed,
        scores,
        lambda edge, score: struct(edge.alias("edge"), score.alias("score")),
    )
    final_nodes = _viterbi(lattice, initial_nodes, step, longest)
    return let(
        final_nodes,
        lambda nodes: struct(
            nodes["edge"].alias("edge"), nodes["score"].alias("score")
        ),
    )


def _bpe_paths(lattice: Column, resumed: Column, longest: int) -> Column:
    """Find, for each position, the unique incoming edge that validly extends the BPE path to that edge's start."""
    edges, stops = lattice["edges"], lattice["stops"]

    def step(nodes: Column, edge_index: Column) -> Column:
        edge = edges[edge_index]
        size = stops[edge_index] - edge["start"]
        previous_index = element_at(nodes, size)
        pair = struct(
            edge["start"].alias("border"),
            edges[previous_index]["tails"].alias("tails"),
            edge["heads"].alias("heads"),
            F.slice(edges, previous_index + 2, edge_index - previous_index - 1).alias(
                "between"
            ),
        )
        # Every position has a valid incoming edge, so the single-character edge, which is tried last, needs no check.
        is_valid_transition = (
            (size == 1) | (edge["start"] == 0) | let(pair, _is_bpe_boundary)
        )
        is_unresolved = ~stops[edge_index].eqNullSafe(get(stops, nodes[0]))
        return when(
            is_unresolved & is_valid_transition, array_insert(nodes, 1, edge_index)
        ).otherwise(nodes)

    null_scores = lit(None).cast("array<float>").alias("score")
    return struct(_viterbi(lattice, resumed, step, longest).alias("edge"), null_scores)


def _is_bpe_boundary(pair: Column) -> Column:
    """Check whether BPE preserves the boundary between two adjacent pieces.

    The boundary is lost if an edge spans it, both halves of that edge exist as symbols at the same time, and its merge
    applies before either half is consumed by another. Ties in merge rank go to the leftmost merge.
    """
    boundary = pair["border"]
    suffix_ranks = pair["tails"]
    prefix_ranks = pair["heads"]

    def get_creation_rank(end_ranks: Column, size: Column) -> Column:
        return coalesce(array_max(F.slice(end_ranks, 1, size - 1)), lit(-1))

    def merges_across_boundary(edge: Column) -> Column:
        left_size = boundary - edge["start"]
        right_size = edge["stop"] - boundary
        left_end_rank = try_element_at(suffix_ranks, left_size)
        right_end_rank = try_element_at(prefix_ranks, right_size)
        has_priority = coalesce(edge["turn"] < left_end_rank, lit(False)) & (
            edge["turn"] <= right_end_rank
        )
        halves_coexist = (
            get_creation_rank(suffix_ranks, left_size) <= right_end_rank
        ) & (get_creation_rank(prefix_ranks, right_size) < left_end_rank)
        return (
            (edge["start"] < boundary)
            & (edge["stop"] > boundary)
            & has_priority
            & halves_coexist
        )

    return ~exists(pair["between"], merges_across_boundary)


def _backtrack_ids(backpointers: Column, longest: int) -> Column:
    """Return the best path's piece ids. Each regex match reads one backpointer's ids and advances ``size`` entries."""
    skip_pattern = "|".join(
        f"{size}:(?:[^;]*;){{{size}}}" for size in range(1, longest + 1)
    )
    reversed_ids = regexp_extract_all(
        backpointers, lit(rf"(?=\d+:([^;]*))(?:{skip_pattern})"), 1
    )
    return reverse(split(array_join(reversed_ids, " "), " ")).cast("array<int>")
