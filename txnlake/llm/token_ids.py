"""Tokenization with a ``tokenizers`` file. Ids are packed into binary values as little-endian uint32."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from txnlake.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_words,
    lengths_to_offsets,
    slice_texts,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_RUN = 256


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def token_ids(
    spark: SparkSession, text: Column, tokenizer_file: str, end_id: int
) -> Column:
    """Encode the full text without adding special tokens, then append ``end_id``. A null text is treated as empty."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        encoder = (
            _WordEncoder(tokenizer)
            if _splits_at_word_ends(tokenizer)
            else _TextEncoder(tokenizer)
        )
        for texts in batches:
            for text_slice in slice_texts(texts):
                ids, offsets = encoder.encode(texts[text_slice])
                yield to_binary_array(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )

    return encode(make_valid_utf8(text))


class _TextEncoder:
    """Encodes texts one at a time so that the tokenizer does not spawn its own threads."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text or ""])[0].ids for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


class _WordEncoder(_TextEncoder):
    """Caching encoder for byte-level tokenizers that encodes each distinct word rather than every occurrence."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        words, first_word_indices = split_words(
            data, offsets, _mark_word_boundaries(data)
        )
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[first_word_indices] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_bytes = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, word_bytes)), pa.binary())
        cache_misses = np.flatnonzero(
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        )
        ids = self._encode_in_runs(words.take(cache_misses))
        if len(self._known) < _MAX_CACHED_WORDS:
            is_cacheable = (
                pc.binary_length(words).to_numpy()[cache_misses]
                <= _MAX_CACHED_WORD_LENGTH
            )
            self._known.update(
                zip(
                    word_bytes[cache_misses[is_cacheable]],
                    ids.to_numpy(zero_copy_only=False)[is_cacheable],
                    strict=True,
                )
            )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode words in fewer costly tokenizer calls by concatenating them wherever they will be split again."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        is_run_start = ~_mark_word_boundaries(data)[starts] | (
            np.arange(len(words)) % _WORDS_PER_RUN == 0
        )
        ids, _ = super().encode(
            to_binary_array(data, np.append(starts[is_run_start], len(data))).cast(
                pa.string()
            )
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer, whose default regex splits wherever :func:`_mark_word_boundaries` does."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _mark_word_boundaries(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added_tokens
        )
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a visible character, and each comma or period that follows an ASCII letter."""
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_visible & (current == ord(" ")) | is_letter & (
        (current == ord(",")) | (current == ord("."))
    )
    return is_boundary
