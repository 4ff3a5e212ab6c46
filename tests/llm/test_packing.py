"""Tests for sequence packing: each token is packed exactly once, windows are full, and training steps are balanced."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparison import collect_records, collect_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from txnlake.llm.jobs import PACKING_TOKENIZER
from txnlake.llm.packing import assemble_sequences, pack_documents
from txnlake.llm.packing_plan import plan_windows
from txnlake.llm.token_ids import ID_TYPE, token_ids, tokenizer_path


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, ID_TYPE).tolist()


def encode_texts(
    texts: list[str | None], tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(1)
    fragments = [
        *"ab Zé,.'1\n\t梦😀 \u0085 ",
        "  ",
        " ",
        "'s",
        "'ll",
        "...",
        "<|endoftext|>",
        " the",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)
    ] + [None]
    ids_col = token_ids(spark, col("text"), tokenizer_path(name), end_id=1)
    actual = collect_tuples(
        documents(spark, enumerate(texts)).select("doc_id", ids_col)
    )
    assert [unpack_token_ids(data) for _, data in actual] == encode_texts(texts, name)


@settings(max_examples=150, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_covers_token_stream_without_gaps_or_overlaps(histogram):
    allocations, spans = plan_windows(histogram, (8, 16, 32))
    items = sorted(
        (
            alloc.position
            + i // alloc.together * alloc.stride
            + i % alloc.together * alloc.length,
            alloc.length,
        )
        for alloc in allocations
        for i in range(alloc.count)
    )
    *starts, total = accumulate((length for _, length in items), initial=0)
    assert [position for position, _ in items] == starts and Counter(
        length for _, length in items
    ) == histogram
    assert all(
        span.position + span.window * span.count == next_span.position
        for span, next_span in pairwise(spans)
    )
    assert (
        not spans
        or 0
        <= spans[-1].position + spans[-1].window * spans[-1].count - total
        < spans[-1].window
    )


def test_segments_reconstruct_documents_and_fill_windows(cramped_spark):
    rng = random.Random(2)
    texts = [
        *(generate_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(400)),
        *["one hot text"] * 200,
    ]
    texts += [generate_text(rng, 20_000), None]
    docs = documents(cramped_spark, enumerate(texts))
    packed_df = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), tiers=(32, 64, 128), step_tokens=512
    )
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    segments = collect_records(packed_df)
    expected = encode_texts(texts)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        assert (segment["start"], segment["doc_tokens"]) == (
            len(tokens_by_doc[segment["doc_id"]]),
            len(expected[segment["doc_id"]]),
        )
        tokens_by_doc[segment["doc_id"]] += unpack_token_ids(segment["ids"])
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == len(tokens_by_sequence[segment["sequence_id"]])
            and 0 < segment["length"] == len(segment["ids"]) // 4
        )
        tokens_by_sequence[segment["sequence_id"]] += unpack_token_ids(segment["ids"])
    assert [tokens_by_doc[doc_id] for doc_id in range(len(texts))] == expected

    sequences = collect_records(
        assemble_sequences(packed_df, pad_id=7).orderBy("sequence_id")
    )
    assert [seq["sequence_id"] for seq in sequences] == list(range(len(sequences)))
    assert {seq["window"] for seq in sequences} == {32, 64, 128}
    assert sum(sum(seq["lengths"]) != seq["window"] for seq in sequences) <= 1
    assert all(
        unpack_token_ids(seq["ids"])
        == (tokens_by_sequence[seq["sequence_id"]] + [7] * 128)[: seq["window"]]
        for seq in sequences
    )

    costs = [
        (seq["window"], sum(length**2 for length in seq["lengths"]), seq["step"])
        for seq in sequences
    ]
    assert costs == sorted(costs) and [step for *_, step in costs] == sorted(
        step for *_, step in costs
    )
    step_counts = Counter((seq["step"], seq["window"]) for seq in sequences)
    assert (
        len(step_counts) == costs[-1][2] + 1
        and sum(window * count != 512 for (_, window), count in step_counts.items())
        <= 3
    )


def test_fills_gaps_in_long_windows_with_unsplit_short_documents():
    allocations, spans = plan_windows({20: 3, 12: 1, 5: 2, 7: 2, 4: 2}, (8, 16, 32))
    assert [(span.window, span.count) for span in spans] == [(32, 3), (8, 1)]
    assert all(alloc.stride in (8, 32) for alloc in allocations)


def test_packs_each_edge_case_row_once(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "a")])
    )
    packed_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    assert collect_tuples(packed_df, "doc_id", "length", "sequence_id") == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 3, 0),
        (3, 3, 0),
        (None, 2, 0),
    ]


def test_empty_table_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_path(PACKING_TOKENIZER)
    ).isEmpty()
