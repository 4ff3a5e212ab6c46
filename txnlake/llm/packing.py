"""Hierarchical packing of documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Short documents go into short windows, where attention
is cheap, and long ones keep their context. Texts are tokenized once and materialized. Planning uses only lengths,
and the token ids are read again only to slice them into the planned pieces.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from txnlake.llm.frames import document_key
from txnlake.llm.packing_plan import Allocation, WindowSpan, plan_windows
from txnlake.llm.token_ids import ID_TYPE, token_ids
from txnlake.operators.joins import materialize_lookup
from txnlake.operators.numbering import with_row_index
from txnlake.session import materialize_columns, create_small_dataframe

TIERS = (512, 1024, 2048)

_ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    tiers: Sequence[int] = TIERS,
    eos_id: int = 1,
    step_tokens: int = 65_536,
) -> DataFrame:
    """Split documents into pieces that fill sequences of the sizes in ``tiers``; at most one sequence is underfilled.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, the piece's ``start`` in its document, its ``length``,
    ``sequence_id`` and ``offset``, the sequence's ``window`` and ``step``, and the ``ids`` as little-endian unsigned
    32-bit integers. A training step holds ``step_tokens`` tokens in sequences with the same window size and similar
    attention cost, which balances the load across devices. Shuffle steps, not sequences.

    Every document ends with ``eos_id``; a null or empty text yields only that token. Long texts fill whole windows of
    the largest tier, and the remainder is packed like a separate document. Every row is packed once, including
    duplicates and rows with a null id. Length ties are broken by hash. Other columns are ignored, and empty input
    returns no rows.
    """
    ids = token_ids(docs.sparkSession, col("text"), tokenizer_file, eos_id)
    tokenized = materialize_columns(
        docs.select(document_key().alias("key"), ids.alias("ids")).withColumns(
            {
                "row": monotonically_increasing_id(),
                "doc_tokens": expr(f"length(ids) div {_ID_BYTES}"),
            }
        )
    )
    chunks = _chunk_documents(tokenized, max(tiers))
    allocations, spans = plan_windows(
        dict(chunks.groupBy("length").count().collect()), tiers
    )
    pieces = _assign_training_steps(
        _split_at_window_boundaries(_assign_positions(chunks, allocations), spans),
        spans,
        step_tokens,
    )

    placement = struct("start", "length", "sequence_id", "offset", "window", "step")
    plans = materialize_lookup(
        pieces.groupBy("row").agg(collect_list(placement).alias("pieces"))
    )
    packed = tokenized.join(plans, "row").select(
        col("key.id").alias("doc_id"), "doc_tokens", inline("pieces"), "ids"
    )
    return packed.withColumn(
        "ids", substring("ids", col("start") * _ID_BYTES + 1, col("length") * _ID_BYTES)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the window and piece ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "window", "step").agg(
        sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        col("window") * _ID_BYTES,
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.withColumns({"ids": padded, "lengths": col("pieces.length")}).drop(
        "pieces"
    )


def _chunk_documents(tokenized: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks of at most ``max_length`` tokens."""
    starts = explode(sequence(lit(0), col("doc_tokens") - 1, lit(max_length))).alias(
        "start"
    )
    length = least(col("doc_tokens") - col("start"), lit(max_length)).alias("length")
    chunk_hash = xxhash64("key", "start").alias("mixed")
    return tokenized.select("row", "key", "doc_tokens", starts).select(
        "row", "start", length, chunk_hash
    )


def _assign_positions(
    chunks: DataFrame, allocations: Sequence[Allocation]
) -> DataFrame:
    """Index chunks by length and assign each allocation a contiguous range. A frequent length spans many tasks."""
    sorted_allocations = sorted(allocations)
    start_indices = accumulate(
        (allocation.count for allocation in sorted_allocations), initial=0
    )
    allocation_df = create_small_dataframe(
        chunks.sparkSession,
        [
            (*allocation, start)
            for allocation, start in zip(
                sorted_allocations, start_indices, strict=False
            )
        ],
        "length bigint, count bigint, position bigint, together bigint, stride bigint, first bigint",
    )
    indexed = with_row_index(chunks, ["length", "mixed", "row"], "number", start=0)
    joined = indexed.join(broadcast(allocation_df), "length").withColumn(
        "nth", col("number") - col("first")
    )
    position_expr = (
        "position + nth div together * stride + nth % together * length AS position"
    )
    return joined.filter("nth >= 0 AND nth < count").selectExpr(
        "row", "start", "length", position_expr
    )


def _lookup_by_span(
    spans: Sequence[WindowSpan],
    condition_sql: Callable[[WindowSpan], str],
    value_sql: Callable[[WindowSpan], str],
) -> Column:
    """Evaluate ``value_sql`` for the last span that satisfies ``condition_sql``; both return SQL expressions."""
    cases = (
        when(expr(condition_sql(span)), expr(value_sql(span)))
        for span in reversed(spans)
    )
    return coalesce(*cases, lit(0)).cast("bigint")


def _split_at_window_boundaries(
    chunks: DataFrame, spans: Sequence[WindowSpan]
) -> DataFrame:
    def get_window_index(position: str) -> Column:
        return _lookup_by_span(
            spans,
            lambda span: f"{position} >= {span.position}",
            lambda span: f"{span.first} + ({position} - {span.position}) div {span.window}",
        )

    def lookup_by_window(value_sql: Callable[[WindowSpan], str]) -> Column:
        return _lookup_by_span(
            spans, lambda span: f"planned >= {span.first}", value_sql
        )

    window_indices = explode(
        sequence(
            get_window_index("position"), get_window_index("position + length - 1")
        )
    )
    windows = chunks.withColumn("planned", window_indices).withColumns(
        {
            "window": lookup_by_window(lambda span: f"{span.window}").cast("int"),
            "opens": lookup_by_window(
                lambda span: f"{span.position} + (planned - {span.first}) * {span.window}"
            ),
        }
    )
    return windows.selectExpr(
        "row",
        "planned",
        "window",
        "start + greatest(opens - position, 0) AS start",
        "least(position + length, opens + window) - greatest(position, opens) AS length",
        "greatest(position - opens, 0) AS offset",
    )


def _assign_training_steps(
    pieces: DataFrame, spans: Sequence[WindowSpan], step_tokens: int
) -> DataFrame:
    """Number each tier's sequences in order of attention cost and batch them into training steps."""
    tier_rows, sequence_offset, step_offset = [], 0, 0
    for window in sorted({span.window for span in spans}):
        num_sequences = sum(span.count for span in spans if span.window == window)
        sequences_per_step = max(1, step_tokens // window)
        tier_rows.append((window, sequence_offset, step_offset, sequences_per_step))
        sequence_offset = sequence_offset + num_sequences
        step_offset = step_offset - (-num_sequences // sequences_per_step)
    tier_offsets = create_small_dataframe(
        pieces.sparkSession,
        tier_rows,
        "window int, first_id bigint, first_step bigint, per_step bigint",
    )

    costs = pieces.groupBy("planned", "window").agg(
        F.sum(col("length") * col("length")).alias("cost")
    )
    indexed = with_row_index(
        costs, ["window", "cost", "planned"], "sequence_id", start=0
    )
    step_expr = "first_step + (sequence_id - first_id) div per_step AS step"
    step_assignments = indexed.join(broadcast(tier_offsets), "window").selectExpr(
        "planned", "sequence_id", step_expr
    )
    return pieces.join(step_assignments, "planned")
