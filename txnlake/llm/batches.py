"""Moving Arrow batches in and out of numpy inside tasks, in pieces of bounded size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Work on a text takes some tens of times its size in memory, so batches are cut into slices of about this size.
_SLICE_BYTES = 2 * 1024 * 1024


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a run of items into consecutive slices that weigh at most ``limit`` plus their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Cut a column of texts into slices of a few megabytes. No text is split."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold a few megabytes of ``text``."""
    return (batch[part] for batch in batches for part in slice_texts(batch["text"]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a run of lists starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value of a run of lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values laid end to end, and their offsets. A null has none."""
    _, bounds, data = (large := values.cast(pa.large_binary()).fill_null(b"")).buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`. The offsets count items of ``data``, whatever their width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one list."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists end in zeros."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def split_words(
    data: np.ndarray, offsets: np.ndarray, begins: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before each byte that ``begins`` marks. Returns all words in order, and each text's offset in them."""
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins)
    return to_binary_array(
        data, np.append(starts, len(data))
    ).dictionary_encode(), np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words between ASCII white space. Returns all hashes in order, and each text's offset in them."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return (
        hashes[coded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values. ``scramble(a) + b`` hashes the ordered pair."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the links found in one tile to fewer than ``nodes`` links that connect the same nodes."""
    root = np.arange(nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(onward := root[root], root):
            root = onward
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    moved = np.flatnonzero(root != np.arange(nodes))
    return moved, root[moved]
