"""Load a SentencePiece model and build the piece table used in the lattice join."""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker, and the text that an unknown piece decodes to.
SPACE_SYMBOL = "▁"
UNKNOWN_TEXT = " ⁇ "

_NO_MERGE_RANK = 2**31 - 1


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. ``pieces`` maps each piece's text, with plain spaces, to its id and score.

    Unigram scores are log probabilities, and the best segmentation maximizes their sum. For BPE models (``merges`` is
    true), scores only define the merge order. ``byte_ids`` holds the 256 byte-fallback ids used to encode
    out-of-vocabulary characters; if it is empty, those characters map to ``unknown_id``.
    """

    pieces: Mapping[str, tuple[int, float]]
    merges: bool = False
    byte_ids: tuple[int, ...] = ()
    unknown_id: int = 0
    control_ids: tuple[int, ...] = ()


def load_piece_model(path: str) -> PieceModel:
    """Load a model file. The model must prepend a space to each text and apply no other normalization."""
    processor = SentencePieceProcessor(model_file=path)
    probe = "A  ﬁ\tＡ\n"
    if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_SYMBOL):
        raise ValueError(
            f"{path} rewrites text before it cuts it into pieces, which is not supported."
        )
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    pieces = {
        processor.id_to_piece(piece_id).replace(SPACE_SYMBOL, " "): (
            piece_id,
            processor.get_score(piece_id),
        )
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    # Detect BPE from the scores: merge ranks are all integers, which never holds for log probabilities.
    is_bpe = all(score.is_integer() for _, score in pieces.values())
    byte_ids = tuple(filter(processor.is_byte, ids))
    control_ids = tuple(filter(processor.is_control, ids))
    return PieceModel(pieces, is_bpe, byte_ids, processor.unk_id(), control_ids)


def iter_piece_rows(model: PieceModel) -> Iterator[tuple]:
    """Yield ``(piece, id, score, turn, heads, tails)`` for each piece that can occur in a segmentation.

    The last three fields apply only to BPE. ``turn`` is the piece's merge rank. ``heads[n - 1]`` is the rank of the
    merge that consumes its n-character prefix, or -1 if that prefix is never a single symbol. ``tails`` holds the
    same for suffixes.
    """
    if not model.merges:
        yield from (
            (piece, piece_id, score, None, None, None)
            for piece, (piece_id, score) in model.pieces.items()
        )
        return
    scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores)}
    merge_ranks = {
        piece: rank_by_score[score] for piece, (_, score) in model.pieces.items()
    }
    for piece, (piece_id, score) in model.pieces.items():
        if boundary_ranks := _trace_boundary_merges(piece, merge_ranks):
            yield piece, piece_id, score, merge_ranks[piece], *boundary_ranks


def _trace_boundary_merges(
    piece: str, merge_ranks: Mapping[str, int]
) -> tuple[list[int], list[int]] | None:
    """Run BPE on a piece's characters and return the ranks at which its prefixes and suffixes are consumed.

    Returns None if the characters do not merge into a single piece.
    """
    symbols, last_rank = list(piece), 0
    prefix_ranks = [-1] * (len(piece) - 1) + [_NO_MERGE_RANK]
    suffix_ranks = [-1] * (len(piece) - 1) + [_NO_MERGE_RANK]
    while candidates := [
        (merge_ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in merge_ranks
    ]:
        rank, index = min(candidates)
        if rank < last_rank:
            raise ValueError(
                f"The piece {piece!r} scores higher than its parts, as no trained merge does."
            )
        if index == 0:
            prefix_ranks[len(symbols[0]) - 1] = rank
        if index == len(symbols) - 2:
            suffix_ranks[len(symbols[-1]) - 1] = rank
        symbols[index : index + 2], last_rank = [
            symbols[index] + symbols[index + 1]
        ], rank
    return (prefix_ranks, suffix_ranks) if len(symbols) == 1 else None
