"""Near-duplicate embedding detection using product quantisation, with each match verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest inverted list with a PQ code,
and probes the lists whose boundaries are nearby. Lookup tables give its distance to every code in those lists.
Subtracting the quantisation error gives a lower bound on the true distance, so quantisation causes no false negatives.
A match can only be missed if its list is not probed.

Large lists are split into tiles of bounded size. Each tile emits match counts and a spanning forest, not all pairs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    expr,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from txnlake.llm.batches import (
    matrix_to_binary_array,
    flatten_bytes,
    list_array_to_matrix,
    spanning_forest_edges,
)
from txnlake.llm.frames import KEY_TYPE, hash_sample, is_finite_vector, row_key
from txnlake.llm.quantizer import Quantizer, fit_quantizer
from txnlake.operators.components import connected_components
from txnlake.operators.joins import join_on_values, look_up
from txnlake.operators.parallelism import default_task_count
from txnlake.session import materialize

_CELL_KEYS = ["label", "size", "list"]
_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-6


class IndexConfig(NamedTuple):
    """Index parameters. The quantizer is fitted on at most ``sample_size`` vectors, then all vectors are indexed.

    ``lists`` defaults to the square root of the largest label's vector count, capped by what the sample supports.
    A vector probes each list whose boundary is within ``probe_deviations`` standard deviations of the offset, along
    one direction, of a duplicate at the threshold. Setting it to infinity guarantees full recall.
    """

    lists: int | None = None
    subspaces: int = 16
    probe_deviations: float = 3.0
    sample_size: int = 50_000
    block_rows: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row, marking each component's smallest id as kept.

    Vectors with the same ``label`` and length match if their double-precision cosine similarity is at least
    ``threshold``. ``n_links`` counts a row's direct matches, and ``component_id`` is the smallest id in its
    connected component.

    A row has no matches if its id, label or vector is null, or if the vector is empty, zero, or contains a null or
    non-finite element. A row with a null id has a null component and is kept. Duplicate rows match each other, and
    different vectors with the same id are treated separately. Other columns are ignored. Empty input returns no rows.
    """
    vector = col("embedding")
    is_valid = expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_finite_vector(
        vector
    )
    digest = struct(
        xxhash64("label", vector).alias("a"),
        xxhash64(size(vector), vector, "label").alias("b"),
    )
    keyed_df = vectors.select(
        row_key("vec_id", "label", "embedding").alias("key"),
        when(is_valid & exists(vector, lambda x: x != 0), digest).alias("digest"),
        "label",
        vector.alias("vector"),
    )
    grouped = keyed_df.dropna(subset="digest").groupBy("digest", "label", "vector")
    distinct_df = materialize(
        grouped.agg(F.min("key").alias("key"), count("*").alias("copies"))
    )

    edges = materialize(_find_similarity_edges(distinct_df, threshold, index))
    components = connected_components(
        edges.dropna(subset="root").select("key", "root"), "key", "leader"
    )
    match_counts = edges.groupBy("key").agg(F.sum("links").alias("links"))
    per_vector = (
        distinct_df.join(match_counts, "key", "left")
        .join(components, "key", "left")
        .selectExpr(
            "digest",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(leader.id, key.id) AS component_id",
        )
    )
    result_df = join_on_values(
        keyed_df.select("key", "digest"), per_vector, ["digest"], "left"
    ).selectExpr(
        "key.id AS vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, key.id) AS component_id",
    )
    return result_df.withColumn("kept", expr("vec_id <=> component_id"))


def _find_similarity_edges(
    distinct_df: DataFrame, threshold: float, index: IndexConfig
) -> DataFrame:
    """Return ``(key, links, root)`` per matched vector and tile; ``root`` is its root in the tile's spanning forest."""
    spark = distinct_df.sparkSession
    quantizer = _fit_index_quantizer(distinct_df, index)
    broadcast_quantizer = spark.sparkContext.broadcast(tuple(quantizer))
    radius = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    entries = materialize(
        _build_index_entries(
            distinct_df,
            broadcast_quantizer,
            radius * min(1, index.probe_deviations / quantizer.spread**0.5),
        )
    )

    block_counts = entries.groupBy(*_CELL_KEYS).agg(
        ceil(count("*") / index.block_rows).alias("blocks")
    )
    with_block_counts = look_up(
        entries, block_counts.filter("blocks > 1"), _CELL_KEYS, "left"
    ).fillna({"blocks": 1})
    with_block_ids = with_block_counts.withColumn(
        "block", pmod(xxhash64("key"), "blocks")
    )
    block_pairs_sql = (
        "transform(sequence(0, blocks - 1), other -> sort_array(array(block, other)))"
    )
    tiles = with_block_ids.selectExpr("*", f"explode({block_pairs_sql}) AS tile")
    return (
        tiles.repartition(default_task_count(spark), *_CELL_KEYS, "tile")
        .groupBy(*_CELL_KEYS, "tile")
        .applyInArrow(
            lambda tile: _find_tile_edges(
                tile, Quantizer(*broadcast_quantizer.value), threshold, radius
            ),
            f"key {KEY_TYPE}, links bigint, root {KEY_TYPE}",
        )
    )


def _fit_index_quantizer(distinct_df: DataFrame, index: IndexConfig) -> Quantizer:
    label_stats = distinct_df.groupBy("label").agg(
        count("*").alias("rows"), F.max(size("vector")).alias("size")
    )
    total_rows, max_label_rows, max_dim = (
        value or 1
        for value in label_stats.agg(
            F.sum("rows"), F.max("rows"), F.max("size")
        ).first()
    )
    width = index.subspaces * math.ceil(max_dim / index.subspaces)
    sample = _normalize_rows(
        hash_sample(distinct_df, "digest", total_rows, index.sample_size)
        .select("vector")
        .toArrow()[0],
        width,
    )
    num_lists = index.lists or max(
        1, min(math.isqrt(max_label_rows), len(sample) // 16)
    )
    return fit_quantizer(
        sample if len(sample) else np.zeros((1, width)), num_lists, index.subspaces
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    scaled = _rescale_rows(vectors, width)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Cast vectors to double and scale each by a power of two so squares cannot overflow. Cosines are unchanged."""
    matrix = list_array_to_matrix(vectors, width).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_index_entries(
    distinct_df: DataFrame, broadcast_quantizer: Broadcast, margin: float
) -> DataFrame:
    """Emit an encoded entry for each vector's assigned list, and a query entry for each higher-numbered list it probes.

    Vectors from different lists are only compared in the higher-numbered list, so no match is counted twice.
    """

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = Quantizer(*broadcast_quantizer.value)
        num_lists, width = quantizer.centroids.shape
        for batch in (
            input_batch.slice(offset, _BATCH_SIZE)
            for input_batch in batches
            for offset in range(0, len(input_batch), _BATCH_SIZE)
        ):
            unit_vectors = _normalize_rows(batch["vector"], width)
            assigned_lists, codes, errors = quantizer.encode(unit_vectors)
            list_offsets = np.arange(num_lists) - assigned_lists[:, None]
            row_indices, list_ids = np.nonzero(
                (list_offsets == 0)
                | (list_offsets > 0)
                & quantizer.probes(unit_vectors, assigned_lists, margin)
            )
            code_indices = pa.array(
                row_indices, mask=list_ids != assigned_lists[row_indices]
            )
            index_columns = {
                "list": list_ids,
                "code": matrix_to_binary_array(codes).take(code_indices),
                "error": errors[row_indices],
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in batch.column_names}
                | index_columns
            )

    input_df = distinct_df.select(
        "key", "copies", "label", size("vector").alias("size"), "vector"
    )
    return input_df.mapInArrow(
        assign_to_lists,
        f"{input_df.schema.toNullable().toDDL()}, list bigint, code binary, error double",
    )


def _find_tile_edges(
    tile: pa.Table, quantizer: Quantizer, threshold: float, radius: float
) -> pa.Table:
    is_member = tile["code"].is_valid().to_numpy()
    blocks = tile["block"].to_numpy()
    member_indices = np.flatnonzero(is_member)
    row_indices = np.arange(len(tile))
    vectors = _rescale_rows(tile["vector"], quantizer.centroids.shape[1])
    norms = np.linalg.norm(vectors, axis=1)

    codes = flatten_bytes(tile["code"].combine_chunks())[0].reshape(
        len(member_indices), len(quantizer.codebooks)
    )
    distances = quantizer.coded_distances(
        vectors / norms[:, None], tile["list"][0].as_py(), codes
    )
    is_candidate = distances - tile["error"].to_numpy()[member_indices] <= radius
    is_candidate &= ~is_member[:, None] | (row_indices[:, None] < member_indices)
    if len(set(tile["tile"][0].as_py())) > 1:
        is_candidate &= blocks[:, None] != blocks[member_indices]

    left = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    right = member_indices[columns]
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    left_matches, right_matches = np.nonzero(
        is_candidate[np.ix_(left, columns)] & (cosines >= threshold)
    )
    left = left[left_matches]
    right = right[right_matches]

    copy_counts = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    roots = row_indices.copy()
    np.add.at(match_counts, left, copy_counts[right])
    np.add.at(match_counts, right, copy_counts[left])
    forest_nodes, forest_roots = spanning_forest_edges(left, right, len(tile))
    roots[forest_nodes] = forest_roots
    root_keys = tile["key"].take(pa.array(roots, mask=roots == row_indices))
    return pa.table(
        {"key": tile["key"], "links": match_counts, "root": root_keys}
    ).filter(match_counts > 0)
