"""Near-duplicate detection using a MinHash LSH forest, with every match verified on the full shingle sets.

Based on Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree is a sorted list
of signature paths, in which adjacent entries have the longest common prefixes.

1. Documents with identical shingle sets are deduplicated before the forest is sorted.
2. Each document is compared with the neighbours that share its longest prefixes. The depth therefore adapts to local
   density at a fixed cost per document: deep among thousands of near-duplicates, shallow where the forest is sparse.
3. Documents that share a region (a minimum-depth prefix) but were not connected in step 2 are compared exactly, in
   tiles of bounded size. A large connected component is compared only with documents outside it.

No step emits all pairs of a group. The number of tiles grows quadratically only when many texts are similar but
all fall below the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from txnlake.llm.batches import (
    matrix_to_binary_array,
    flatten_bytes,
    split_batches,
    spanning_forest_edges,
)
from txnlake.llm.frames import KEY_TYPE, document_key, to_keyed_rows
from txnlake.llm.shingles import (
    meets_jaccard_threshold,
    compute_minhashes,
    overlap_matrix,
    build_shingle_sets,
)
from txnlake.operators.components import connected_components
from txnlake.operators.dedupe import first_per_key
from txnlake.operators.joins import (
    join_on_values,
    look_up,
    materialize_lookup_with_metrics,
    materialize_lookup,
)
from txnlake.session import materialize, materialize_columns

_EDGE_SCHEMA = f"key {KEY_TYPE}, other {KEY_TYPE}"

# Minimum weight of a document, in shingles. Limits the number of short documents per tile.
_MIN_WEIGHT = 512


class LSHForestConfig(NamedTuple):
    """LSH forest index parameters.

    Two documents with similarity s become candidates unless their paths diverge before ``min_depth`` in every tree.
    The false negative rate is (1 - s^min_depth)^trees: by default 0.2% at 0.8 and 0.008% at 0.85. ``depth``,
    ``neighbours`` and ``block_shingles`` (half the size of a tile) affect only performance.
    """

    trees: int = 20
    min_depth: int = 6
    depth: int = 12
    neighbours: int = 2
    block_shingles: int = 2**18
    seed: int = 0


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row; each group's smallest id labels it and is kept.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard similarity of
    their shingle sets is at least ``threshold``. Groups are the connected components of those matches.

    Null texts and texts without words never match. Rows with a null id never match either; they get a null group and
    are kept. Texts are never truncated. Duplicate rows get the same result, and different texts with the same id are
    separate documents. Other columns are ignored, and empty input returns no rows.
    """
    return _find_representatives(docs, threshold, shingle_words, forest).selectExpr(
        "key.id AS doc_id",
        "n_shingles",
        "leader.id AS component_id",
        "key.id <=> leader.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Among rows with the same id and text, the first is kept, ordered by the JSON encoding of the other columns.
    """
    key_stats = (
        _find_representatives(docs, threshold, shingle_words, forest)
        .groupBy("key")
        .agg(
            bool_and(col("key") == col("leader")).alias("leads"),
            count("*").alias("copies"),
        )
    )
    duplicate_keys, metrics = materialize_lookup_with_metrics(
        key_stats.filter("NOT leads OR copies > 1"), repeated=count_if("leads")
    )
    deduplicated = join_on_values(
        to_keyed_rows(docs), duplicate_keys, ["key"], "left_anti"
    )
    if metrics["repeated"]:
        duplicate_representatives = join_on_values(
            to_keyed_rows(docs), duplicate_keys.filter("leads"), ["key"], "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_key(duplicate_representatives, ["key"], [to_json("row")])
        )
    return deduplicated.select("row.*")


def _find_representatives(
    docs: DataFrame, threshold: float, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    """Return ``(key, n_shingles, leader)`` for every row, where ``leader`` is the smallest key in its group."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed_docs = docs.select(document_key().alias("key"), "text")
    signatures = materialize_columns(
        _compute_signatures(keyed_docs, shingle_words, forest)
    )
    unique_sets = first_per_key(signatures.dropna(subset="digest"), ["digest"], ["key"])
    candidates = materialize(_find_sorted_neighbours(unique_sets, forest))
    candidate_docs = look_up(
        keyed_docs, candidates.select("key").distinct(), ["key"], "left_semi"
    )
    texts = materialize_columns(first_per_key(candidate_docs, ["key"], ["key"]))

    neighbour_edges = _verify_candidate_pairs(
        _pair_nearest_neighbours(candidates, forest.neighbours),
        texts,
        threshold,
        shingle_words,
    )
    components = connected_components(neighbour_edges, "key", "leader")
    grouped_candidates = _join_representatives(
        candidates.select("region", "key", "n_shingles"), components
    )
    tile_edges = _verify_tile_pairs(
        _build_candidate_tiles(grouped_candidates, forest.block_shingles),
        texts,
        threshold,
        shingle_words,
    )
    representatives = connected_components(
        components.union(tile_edges), "first", "leader"
    )

    first_keys = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("key").alias("first"))
    )
    representatives_by_digest = first_keys.join(representatives, "first", "left")
    joined = join_on_values(
        signatures.drop("signature"), representatives_by_digest, ["digest"], "left"
    )
    return joined.select(
        "key", "n_shingles", coalesce("leader", "first", "key").alias("leader")
    )


def _join_representatives(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "key", "left").withColumn(
        "leader", coalesce("leader", "key")
    )


def _compute_signatures(
    keyed_docs: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    """Compute each row's shingle count, MinHash signature and set ``digest`` (null for rows that cannot match)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    "signature": matrix_to_binary_array(
                        compute_minhashes(
                            shingle_sets, forest.trees * forest.depth, forest.seed
                        )
                    ),
                }
            )

    signatures = keyed_docs.mapInArrow(
        hash_batches,
        f"key {KEY_TYPE}, n_shingles bigint, digest binary, signature binary",
    )
    return signatures.withColumn(
        "digest", expr("IF(n_shingles > 0 AND key.id IS NOT NULL, digest, NULL)")
    )


def _find_sorted_neighbours(
    signatures: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Sort the trees and return ``(region, key, n_shingles, other, depth)`` for leaves that may share a region.

    A region is a tree's minimum-depth prefix. ``other`` is the previous leaf and ``depth`` their common prefix length.
    Leaves at batch boundaries are always returned, so a region may span any number of tasks.
    """

    def compare_adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (
                flatten_bytes(batch["path"])[0]
                .view(np.uint16)
                .reshape(len(batch), 1 + forest.depth)
            )
            depth = np.append(
                -1,
                np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
                - 1,
            )
            is_candidate = np.maximum(depth, np.roll(depth, -1)) >= forest.min_depth
            is_candidate[[0, -1]] = True
            indices = np.flatnonzero(is_candidate)
            yield pa.record_batch(
                {
                    "region": matrix_to_binary_array(
                        paths[indices, : 1 + forest.min_depth]
                    ),
                    "key": batch["key"].take(indices),
                    "n_shingles": batch["n_shingles"].take(indices),
                    "other": batch["key"].take(
                        pa.array(indices - 1, mask=depth[indices] < forest.min_depth)
                    ),
                    "depth": depth[indices],
                }
            )

    tree, path_bytes = col("tree"), 2 * forest.depth
    # Prefix each path with its tree index so that a single sort orders the whole forest.
    path = concat(
        unhex(lpad(F.hex(tree), 4, "0")),
        substring("signature", tree * path_bytes + 1, path_bytes),
    )
    exploded = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    )
    leaves = exploded.select(path.alias("path"), "key", "n_shingles")
    sorted_leaves = leaves.repartitionByRange("path", "key").sortWithinPartitions(
        "path", "key"
    )
    return sorted_leaves.mapInArrow(
        compare_adjacent,
        f"region binary, key {KEY_TYPE}, n_shingles bigint, other {KEY_TYPE}, depth bigint",
    )


def _pair_nearest_neighbours(candidates: DataFrame, max_neighbours: int) -> DataFrame:
    """Pair each document with its nearest neighbours among smaller keys. Each tree contributes at most two."""
    pair_keys = greatest("key", "other").alias("key"), least("key", "other").alias(
        "other"
    )
    similarity_aggs = F.max("depth").alias("depth"), count("*").alias("trees")
    pairs = candidates.dropna(subset="other").groupBy(*pair_keys).agg(*similarity_aggs)
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("depth"), desc("trees"), "other")
    )
    return (
        pairs.withColumn("place", rank)
        .filter(col("place") <= max_neighbours)
        .select("key", "other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_indices = pc.list_parent_indices(batch["others"])
            neighbours = batch["others"].flatten()
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            set_pairs = [
                (shingle_sets[index], other)
                for index, other in zip(
                    doc_indices.to_numpy(),
                    build_shingle_sets(neighbours.field("text"), shingle_words),
                )
            ]
            intersection_sizes = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
            )
            is_match = meets_jaccard_threshold(
                intersection_sizes,
                np.array([len(a) + len(b) for a, b in set_pairs]),
                threshold,
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices),
                    "other": neighbours.field("other"),
                }
            ).filter(is_match)

    neighbour_texts = texts.toDF("other", "text").join(
        materialize_lookup(pairs), "other"
    )
    neighbours_by_key = (
        neighbour_texts.repartition("key")
        .groupBy("key")
        .agg(collect_list(struct("other", "text")).alias("others"))
    )
    return neighbours_by_key.join(texts, "key").mapInArrow(verify_batches, _EDGE_SCHEMA)


def _build_candidate_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``(key, tile)`` such that any two documents in the same region but different groups share a tile.

    A tile is a pair of blocks. Block assignments are the same for all trees, so a document is shuffled to a tile
    only once, even if it has the same candidates in many regions.
    """
    min_max_aggs = F.min("leader").alias("lowest"), F.max("leader").alias("highest")
    unresolved_regions = (
        candidates.groupBy("region")
        .agg(*min_max_aggs)
        .filter("lowest != highest")
        .drop("highest")
    )
    unresolved = materialize(join_on_values(candidates, unresolved_regions, ["region"]))
    block_assignments = materialize(
        unresolved.select("region", "key", "leader").join(
            _assign_blocks(unresolved, block_shingles), "key"
        )
    )

    region_blocks = block_assignments.groupBy(
        "region", col("block").alias("other")
    ).agg(*min_max_aggs)
    comparisons = join_on_values(block_assignments, region_blocks, ["region"]).filter(
        "leader != lowest OR leader != highest"
    )
    return comparisons.select(
        "key", sort_array(array("block", "other")).alias("tile")
    ).distinct()


def _assign_blocks(unresolved: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition documents into blocks of roughly ``block_shingles`` shingles.

    Groups are bucketed by the smallest representative they share a region with. Large groups get their own blocks.
    """
    weight = greatest(F.max("n_shingles"), lit(_MIN_WEIGHT))
    docs = unresolved.groupBy("key", "leader").agg(
        F.min("lowest").alias("lowest"), weight.alias("weight")
    )
    groups = docs.groupBy("leader").agg(
        F.min("lowest").alias("lowest"), F.sum("weight").alias("weight")
    )
    is_large = col("weight") > block_shingles // 2
    bucketed_groups = groups.withColumn(
        "family", xxhash64(is_large, when(is_large, col("leader")), "lowest")
    )
    block_counts = bucketed_groups.groupBy("family").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    bucketed_docs = join_on_values(
        docs.select("key", "leader"),
        join_on_values(bucketed_groups, block_counts, ["family"]),
        ["leader"],
    )
    return bucketed_docs.select(
        "key", xxhash64("family", pmod(xxhash64("key"), "blocks")).alias("block")
    )


def _verify_tile_pairs(
    tiles: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        is_match = np.triu(
            meets_jaccard_threshold(
                overlap_matrix(shingle_sets), sizes[:, None] + sizes, threshold
            ),
            1,
        )
        nodes, roots = spanning_forest_edges(*np.nonzero(is_match), len(shingle_sets))
        return pa.table(
            {"key": tile["key"].take(nodes), "other": tile["key"].take(roots)}
        )

    return (
        texts.join(materialize_lookup(tiles), "key")
        .groupBy("tile")
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )
