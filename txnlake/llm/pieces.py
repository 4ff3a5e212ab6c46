"""SentencePiece encoding and decoding of whole corpora.

Texts are split into words at boundaries that no piece can span. Words are deduplicated and segmented once, and
documents then look up their ids. The most frequent words are broadcast, up to a size limit; the rest are joined to
the documents that contain them, with the texts compressed for that join.
"""

import json
from base64 import b64encode
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    substr,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from txnlake.llm.batches import (
    flatten_bytes,
    split_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
)
from txnlake.llm.frames import KEY_TYPE, document_key, let
from txnlake.llm.piece_lattice import segment_words
from txnlake.llm.piece_model import SPACE_SYMBOL, UNKNOWN_TEXT, PieceModel
from txnlake.operators.joins import join_on_values

# Per-word overhead in the broadcast table, excluding the text and ids.
_BYTES_PER_ENTRY = 8


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, max_table_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row. The ids match SentencePiece's own output, without control pieces.

    ``max_table_bytes`` limits the broadcast table size and does not affect results. Null text yields null ids, and
    empty text yields an empty array. Texts and words are never truncated. Score ties go to the longer final piece.
    Rows with a null ``doc_id`` and duplicate rows are encoded normally. Other columns are ignored, and empty input
    yields no rows.
    """
    keyed_df = docs_df.select(document_key().alias("key"), "text")
    joinable = _joinable_bytes(model)
    lexicon_df = segment_words(_count_words(keyed_df, joinable), model)
    max_id = max(
        model.unknown_id,
        *model.byte_ids,
        *(piece_id for piece_id, _ in model.pieces.values()),
    )
    id_type, id_bytes = ("smallint", 2) if max_id < 2**15 else ("int", 4)
    lexicon_df = lexicon_df.withColumn("ids", col("ids").cast(f"array<{id_type}>"))

    frequency_cutoff = _find_frequency_cutoff(lexicon_df, id_bytes, max_table_bytes)
    frequent_words = docs_df.sparkSession.sparkContext.broadcast(
        lexicon_df.filter(col("n") > frequency_cutoff).drop("n").toArrow()
    )
    if frequency_cutoff:
        rare_words_df = _find_rare_words(keyed_df, joinable, frequent_words)
        rare_ids_df = join_on_values(
            rare_words_df, lexicon_df.filter(col("n") <= frequency_cutoff), ["word"]
        )
        rare_by_doc_df = rare_ids_df.groupBy("key").agg(
            collect_set(struct("word", "ids")).alias("rare")
        )
        keyed_df = join_on_values(
            _compress_texts(keyed_df), rare_by_doc_df, ["key"], "left"
        )
    return _lookup_word_ids(
        keyed_df, joinable, frequent_words, None if model.byte_ids else model.unknown_id
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Encoded text round-trips, except that U+2581 decodes to a space.

    A null array yields null. Control pieces decode to empty text, null or out-of-vocabulary ids decode as unknown,
    and invalid UTF-8 bytes become U+FFFD.
    """
    bytes_by_id = {
        piece_id: piece.encode() for piece, (piece_id, _) in model.pieces.items()
    }
    bytes_by_id |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
    }
    bytes_by_id |= dict.fromkeys(model.control_ids, b"")
    base64_pieces = [
        b64encode(bytes_by_id.get(piece_id, UNKNOWN_TEXT.encode())).decode()
        for piece_id in range(max(bytes_by_id) + 1)
    ]
    # Catalyst constant-folds this into one literal. Individual bytes may not be valid UTF-8 until concatenated.
    pieces = from_json(lit(json.dumps(base64_pieces)), "array<binary>").cast(
        "array<string>"
    )
    text = make_valid_utf8(
        array_join(
            F.transform(ids, lambda piece_id: get(pieces, piece_id)), "", UNKNOWN_TEXT
        )
    )
    return let(text, lambda text: substr(text, text.startswith(" ").cast("int") + 1))


def _joinable_bytes(model: PieceModel) -> np.ndarray:
    """Build a flat mask of the byte pairs that can be adjacent within one piece or one UTF-8 character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece in model.pieces:
        data = np.frombuffer(piece.encode(), np.uint8)
        joinable[data[:-1], data[1:]] = True
    return joinable.ravel()


def _split_texts_into_words(
    texts: pa.Array, joinable: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_SYMBOL, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    is_word_start = np.ones(len(data), bool)
    is_word_start[1:] = ~joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    return split_words(data, offsets, is_word_start)


def _count_words(docs_df: DataFrame, joinable: np.ndarray) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, _ = _split_texts_into_words(batch["text"], joinable)
            yield pa.record_batch(
                {"word": words.dictionary, "n": np.bincount(words.indices.to_numpy())}
            )

    return (
        docs_df.select("text")
        .mapInArrow(count_per_batch, "word binary, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _find_frequency_cutoff(lexicon_df: DataFrame, id_bytes: int, max_bytes: int) -> int:
    """Return the frequency above which all words together fit in ``max_bytes``.

    The collected histogram is small: N word occurrences have at most sqrt(2N) distinct frequencies.
    """
    size_bytes = F.sum(length("word") + id_bytes * size("ids") + _BYTES_PER_ENTRY)
    histogram = sorted(lexicon_df.groupBy("n").agg(size_bytes).collect(), reverse=True)
    cumulative_bytes = accumulate(size_bytes for _, size_bytes in histogram)
    return next(
        (
            count
            for (count, _), total in zip(histogram, cumulative_bytes, strict=True)
            if total > max_bytes
        ),
        0,
    )


def _filter_frequent_words(frequent_words: pa.Table, words: pa.Array) -> pa.Table:
    """Return the frequent words used by a batch. A scan avoids a per-task index several times the table's size."""
    return frequent_words.filter(pc.is_in(frequent_words["word"], words))


def _find_rare_words(
    keyed_df: DataFrame, joinable: np.ndarray, frequent_words: Broadcast
) -> DataFrame:
    """Return ``(key, word)`` for each document's distinct words that are missing from the broadcast table."""

    def find_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, doc_offsets = _split_texts_into_words(batch["text"], joinable)
            codes = words.indices.to_numpy()
            is_frequent = pc.is_in(
                words.dictionary,
                _filter_frequent_words(frequent_words.value, words.dictionary)[
                    "word"
                ].combine_chunks(),
            )
            is_rare = ~is_frequent.to_numpy(zero_copy_only=False)[codes]
            row_indices, rare_codes = np.unique(
                [offsets_to_parent_indices(doc_offsets)[is_rare], codes[is_rare]],
                axis=1,
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "word": words.dictionary.take(rare_codes),
                }
            )

    return keyed_df.mapInArrow(find_missing, f"key {KEY_TYPE}, word binary")


def _compress_texts(keyed_df: DataFrame) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _map_texts(batch, ZstdCompressor().compress)
            for batch in split_batches(batches)
        )

    return keyed_df.mapInArrow(compress, f"key {KEY_TYPE}, text binary")


def _map_texts(
    batch: pa.RecordBatch, transform: Callable[[bytes], bytes]
) -> pa.RecordBatch:
    texts = [
        text and transform(text) for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    return batch.drop_columns("text").append_column(
        "text", pa.array(texts, pa.binary())
    )


def _lookup_word_ids(
    keyed_df: DataFrame,
    joinable: np.ndarray,
    frequent_words: Broadcast,
    unknown_id: int | None,
) -> DataFrame:
    """Look up piece ids in the broadcast table and the batch's ``rare`` column, collapsing consecutive unknown ids."""
    has_rare = "rare" in keyed_df.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if has_rare:
            batches = (
                _map_texts(batch, ZstdDecompressor().decompress)
                for batch in split_batches(batches)
            )
        for batch in split_batches(batches):
            words, doc_offsets = _split_texts_into_words(batch["text"], joinable)
            lookup = _filter_frequent_words(frequent_words.value, words.dictionary)
            if has_rare:
                lookup = pa.concat_tables(
                    [
                        lookup,
                        pa.table(
                            batch["rare"].flatten().flatten(), schema=lookup.schema
                        ),
                    ]
                )
            lookup_words, lookup_ids = (
                column.combine_chunks() for column in lookup.columns
            )
            ids_per_word = lookup_ids.cast(pa.list_(pa.int32())).take(
                pc.index_in(words.dictionary, lookup_words)
            )
            encoded_words = ids_per_word.take(words.indices)
            ids = encoded_words.flatten().to_numpy()
            offsets = encoded_words.offsets.to_numpy()[doc_offsets]
            if unknown_id is not None:
                keep_mask = (ids != unknown_id) | (np.roll(ids, 1) != unknown_id)
                keep_mask[offsets[offsets < len(ids)]] = True
                ids = ids[keep_mask]
                offsets = lengths_to_offsets(keep_mask)[offsets]
            ids_per_doc = pa.ListArray.from_arrays(
                offsets, ids, mask=batch["text"].is_null()
            )
            yield pa.record_batch(
                {"doc_id": batch["key"].field("id"), "ids": ids_per_doc}
            )

    return keyed_df.mapInArrow(encode, "doc_id bigint, ids array<int>")
