"""Exact top-k inner product search with pivot-based candidate pruning.

Based on Micó et al., "A new version of the nearest-neighbour approximating and eliminating search algorithm" (1994).
Every vector stores its distances to a shared set of pivots. By the triangle inequality, the largest difference between
two vectors' pivot distances is a lower bound d on their distance, so (|q|² + |x|² - d²) / 2 is an upper bound on their
score. Each query scores candidates in descending order of this bound and stops once no remaining candidate can enter
its top k. Pruning depends on the data: almost nothing is pruned when vectors are spread evenly over many dimensions.

Queries and candidates are partitioned into blocks, and each task searches one pair of blocks (a tile) at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from txnlake.llm.batches import matrix_to_list_array, list_array_to_matrix
from txnlake.llm.frames import hash_sample, is_finite_vector
from txnlake.operators.parallelism import default_task_count
from txnlake.session import materialize

_PIVOT_SAMPLE_SIZE = 4096
_HIT_SCHEMA = "row bigint, query_id bigint, vec_id bigint, score bigint"

# Upper bounds are padded by this fraction of the largest squared distance, well above any floating-point error.
_BOUND_TOLERANCE = 1e-9


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 5,
    scale: int = 256,
    pivots: int = 32,
    block_values: int = 2**20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Components are quantized to ``floor(scale * x)``, and the score is their exact integer inner product. Ties go to
    the smaller id, and a query never matches its own id. Each block holds about ``block_values`` components. Pivots
    are selected from a sample of 4,096 candidates. Neither block size nor pivots affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate rows are kept, both as queries and as candidates. Norms large enough that a score could overflow 64 bits
    raise an error. Other columns are ignored, and empty input yields no rows.
    """
    quantized_dfs = [_quantize_vectors(df, scale) for df in (queries_df, candidates_df)]
    counts, dims = zip(
        *(
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in quantized_dfs
        ),
        strict=True,
    )
    dim = max(size or 1 for size in dims)
    sample = hash_sample(
        quantized_dfs[1], "vector", counts[1], _PIVOT_SAMPLE_SIZE
    ).toArrow()["vector"]
    pivot_vectors = _select_farthest_pivots(
        list_array_to_matrix(sample, dim).astype(float), pivots
    )
    indexed_queries_df, indexed_candidates_df = (
        materialize(_with_pivot_distances(df, pivot_vectors)) for df in quantized_dfs
    )

    query_blocks, candidate_blocks = (
        max(1, math.ceil(count * dim / block_values)) for count in counts
    )
    tiles_df = indexed_queries_df.withColumns(
        {
            "asks": lit(True),
            "query_block": _hash_to_block(query_blocks),
            "candidate_block": _replicate_to_blocks(candidate_blocks),
        }
    ).unionByName(
        indexed_candidates_df.withColumns(
            {
                "asks": lit(False),
                "candidate_block": _hash_to_block(candidate_blocks),
                "query_block": _replicate_to_blocks(query_blocks),
            }
        )
    )
    # Tiles are compute-heavy for their size, so partition explicitly to keep them from being coalesced into few tasks.
    num_partitions = min(
        query_blocks * candidate_blocks,
        16 * default_task_count(queries_df.sparkSession),
    )
    partition_id = (
        col("query_block") * candidate_blocks + col("candidate_block")
    ) % num_partitions
    hits_df = (
        tiles_df.withColumn("task", partition_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "query_block", "candidate_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, dim, len(pivot_vectors)), _HIT_SCHEMA
        )
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def score_with_pruning(
    query: np.ndarray,
    vectors: np.ndarray,
    order: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates in ``order``, in growing batches, until the next upper bound is below the k-th best score.

    Returns the indices of the scored candidates and their scores, including all ties with the k-th best.
    """
    scores = np.empty(0, np.int64)
    while (num_scored := len(scores)) < len(order) and (
        num_scored < k or bounds[order[num_scored]] >= np.partition(scores, -k)[-k]
    ):
        scores = np.append(
            scores, vectors[order[num_scored : 2 * num_scored + 4 * k]] @ query
        )
    return order[: len(scores)], scores


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite_vector(col("embedding")))
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = list_array_to_matrix(batch["vector"], pivots.shape[1]).astype(
                float
            )
            distances = np.column_stack(
                [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
            )
            if distances[:, 0].max(initial=0) > 2**31:
                raise OverflowError("Scores might not fit 64 bits. Lower the scale.")
            yield batch.append_column("distances", matrix_to_list_array(distances))

    distances_df = df.mapInArrow(
        add_distances, "vec_id bigint, vector array<bigint>, distances array<double>"
    )
    return distances_df.withColumn("row", monotonically_increasing_id())


def _hash_to_block(num_blocks: int) -> Column:
    return pmod(xxhash64("row"), lit(num_blocks))


def _replicate_to_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(num_blocks - 1)))


def _search_tile(tile: pa.Table, k: int, dim: int, num_pivots: int) -> pa.Table:
    is_query = tile["asks"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = list_array_to_matrix(tile["vector"], dim)
    distances = list_array_to_matrix(tile["distances"], num_pivots)
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    pivot_table = np.ascontiguousarray(distances[~is_query].T)
    tolerance = _BOUND_TOLERANCE * distances.max() ** 2

    hits = [np.empty((3, 0), np.int64)]
    for query_index in np.flatnonzero(is_query):
        distance_bounds = np.abs(pivot_table - distances[query_index][:, None]).max(
            axis=0
        )
        # The first pivot is the origin, so the distances to it are the vector norms.
        score_bounds = (
            distances[query_index, 0] ** 2 + pivot_table[0] ** 2 - distance_bounds**2
        ) / 2 + tolerance
        order = np.argsort(-score_bounds)
        scored_indices, scores = score_with_pruning(
            vectors[query_index],
            candidates,
            order[candidate_ids[order] != ids[query_index]],
            score_bounds,
            k,
        )
        top_with_ties = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(scores) > k
            else np.arange(len(scores))
        )
        top_k = top_with_ties[
            np.lexsort(
                (candidate_ids[scored_indices[top_with_ties]], -scores[top_with_ties])
            )[:k]
        ]
        hits.append(
            np.stack(
                [
                    np.full(len(top_k), query_index),
                    candidate_ids[scored_indices[top_k]],
                    scores[top_k],
                ]
            )
        )
    query_indices, hit_ids, scores = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "row": tile["row"].take(query_indices),
            "query_id": ids[query_indices],
            "vec_id": hit_ids,
            "score": scores,
        }
    )
