"""Word shingles, MinHash signatures and exact intersection sizes for a batch of texts."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlake.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix_hashes,
    slice_texts,
    hash_words,
)

# Maximum number of cells in each incidence matrix chunk when computing a tile's overlaps.
_MAX_MATRIX_CELLS = 4_000_000


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    shingle_sets = []
    for text_slice in slice_texts(texts):
        word_hashes, offsets = hash_words(pc.ascii_lower(texts[text_slice]))
        # Zero-pad each text so that shingles never cross text boundaries and short texts form a full shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
        hashes = mix_hashes(padded)
        for shift in range(1, shingle_size):
            hashes = mix_hashes(hashes[:-1] + padded[shift:])
        starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(offsets) - 1)
        counts = np.maximum(np.diff(offsets) - shingle_size + 1, np.diff(offsets) > 0)
        shingle_sets += [
            _distinct(hashes[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]
    return shingle_sets


def compute_minhashes(
    shingle_sets: list[np.ndarray], num_permutations: int, seed: int
) -> np.ndarray:
    """Compute each set's MinHash signature, keeping 16 bits per permutation. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((num_permutations, len(starts)), np.uint32)
    for row, multiplier in zip(
        min_hashes,
        np.random.default_rng(seed).integers(
            2**32, size=num_permutations, dtype=np.uint32
        )
        | 1,
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(shingle_sets), num_permutations), np.uint16)
    signatures[sizes > 0] = min_hashes.T
    return signatures


def meets_jaccard_threshold(
    intersection_sizes: np.ndarray, size_sums: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold``, using integers to avoid rounding errors on ties."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return ratio.denominator * intersection_sizes >= ratio.numerator * (
        size_sums - intersection_sizes
    )


def overlap_matrix(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = offsets_to_parent_indices(
        lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])
    )[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = rows[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(shingle_sets))
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_size):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + chunk_size]
        )
        incidence = np.zeros(
            (len(shingle_sets), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
