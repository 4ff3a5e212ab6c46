"""Test SentencePiece encoding against the reference library, a brute-force search and round-trip decoding."""

import random
from itertools import pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparison import collect_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from txnlake.llm.jobs import PIECE_MODEL
from txnlake.llm.piece_lattice import segment_words
from txnlake.llm.piece_model import PieceModel, load_piece_model
from txnlake.llm.pieces import decode_pieces, encode_pieces
from txnlake.llm.token_ids import tokenizer_path
from txnlake.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    "",
    " ",
    " x",
    "a  b\n\nc \t d ",
    "x" + " " * 47 + "y",
    "ﬁ Ａ\x00😀𝄞 梦梦",
    "<s> <0x41> </s>",
    "aaaaaaaaaaaaa",
    "=" * 3000,
    "f(x);\r\n\r\r",
    "12345.678",
    "thethethethe" * 40,
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model(tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize("max_table_bytes", [2**27, 20_000])
def test_token_ids_match_sentencepiece_and_round_trip(spark, model, max_table_bytes):
    rng, pieces = random.Random(1), list(model.pieces)
    piece_texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, 32_000])], k=60))
        for _ in range(150)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *piece_texts, generate_text(rng, 60_000), None]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "other"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows)), model, max_table_bytes
    )

    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    expected = [
        (doc_id, None if text is None else reference_tokenizer.encode(text), text)
        for doc_id, text in rows
    ]
    actual = collect_tuples(
        encoded_df.withColumn("decoded", decode_pieces("ids", model))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_word_spanning_multiple_lattices_matches_sentencepiece(spark, model):
    words = [
        " short",
        " " + "a" * 3001,
        " " + "".join(random.Random(1).choices("ACGT", k=3500)),
        " " * 2500,
    ]
    segmented_df = segment_words(
        create_small_dataframe(spark, zip(words), "word string"), model, stretch=1000
    )
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert dict(collect_tuples(segmented_df)) == {
        word: reference_tokenizer.encode(word[1:]) for word in words
    }


def test_unigram_model_selects_highest_scoring_path(spark):
    rng = random.Random(2)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab", repeat=size)
        if rng.random() < 0.6
    ]
    pieces = {
        piece: (token_id, -rng.randint(8, 200) / 16)
        for token_id, piece in enumerate([" ", "a", "b", *ngrams], 1)
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)]

    def brute_force_best_score(text: str) -> float:
        boundary_lists = (
            [
                0,
                *(i + 1 for i, is_split in enumerate(split_mask) if is_split),
                len(text),
            ]
            for split_mask in product([0, 1], repeat=len(text) - 1)
        )
        paths = (
            [text[start:stop] for start, stop in pairwise(boundaries)]
            for boundaries in boundary_lists
        )
        return max(
            sum(pieces[piece][1] for piece in path)
            for path in paths
            if set(path) <= set(pieces)
        )

    piece_by_id = {token_id: piece for piece, (token_id, _) in pieces.items()}
    score_by_id = dict(pieces.values())
    for doc_id, ids in collect_tuples(
        encode_pieces(documents(spark, enumerate(texts)), PieceModel(pieces), 0)
    ):
        assert "".join(map(piece_by_id.get, ids)) == f" {texts[doc_id]}"
        assert sum(map(score_by_id.get, ids)) == brute_force_best_score(
            f" {texts[doc_id]}"
        )


def test_ties_prefer_longer_last_piece_and_adjacent_unknowns_are_merged(spark):
    pieces = {" ": (1, -1.0), "a": (2, -1.0), "aa": (3, -2.0)}
    encoded_df = encode_pieces(
        documents(spark, [(1, "aaa"), (2, "a?!a")]), PieceModel(pieces)
    )
    assert collect_tuples(encoded_df) == [(1, [1, 2, 3]), (2, [1, 2, 0, 2])]


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    word_id = model.pieces[" the"][0]
    utf8_lead_byte_id = model.byte_ids[0xC3]
    ids_df = create_small_dataframe(
        spark,
        enumerate(
            [
                None,
                [],
                [1, word_id, 2],
                [utf8_lead_byte_id],
                [word_id, -5],
                [word_id, None],
            ]
        ),
        "n int, ids array<int>",
    )
    decoded = [
        text
        for _, text in collect_tuples(ids_df.select("n", decode_pieces("ids", model)))
    ]
    assert decoded == [None, "", "the", "�", "the ⁇ ", "the ⁇ "]


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(documents(spark, []), PieceModel({"a": (1, -0.5)})).isEmpty()
