"""Sequence packing plans built from a length histogram, whose size depends on the largest window, not the corpus.

A plan concatenates all windows into one global range of token positions and assigns positions to the items of each
length. Histogram-based packing follows Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021).
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Allocation(NamedTuple):
    """``count`` items of one length, in groups of ``together`` placed every ``stride`` tokens from ``position``."""

    length: int
    count: int
    position: int
    together: int
    stride: int


class WindowSpan(NamedTuple):
    """``count`` consecutive windows of one size, starting at token ``position`` and numbered from ``first``."""

    window: int
    count: int
    position: int
    first: int


def plan_windows(
    histogram: Mapping[int, int], tiers: Sequence[int]
) -> tuple[list[Allocation], list[WindowSpan]]:
    """Assign each length to the smallest tier that fits it, and pack the tiers from largest to smallest.

    An item starts a new window in its tier if whole shorter items can fill the remaining space exactly. Leftover items
    are concatenated across window boundaries, and each tier's final gap is filled from the next smaller tier. As a
    result, only the last window can have unused capacity.
    """
    layouts, leftovers = _find_exact_layouts(histogram, tiers)
    allocations, spans = [], [WindowSpan(0, 0, 0, 0)]

    def extend_spans(window: int, end: int) -> None:
        start = spans[-1].position + spans[-1].window * spans[-1].count
        if end > start:
            spans.append(
                WindowSpan(
                    window,
                    -((start - end) // window),
                    start,
                    spans[-1].first + spans[-1].count,
                )
            )

    position = 0
    for window in sorted(tiers, reverse=True):
        for layout, repeats in layouts[window]:
            offset = 0
            for length, per_window in layout.items():
                allocations.append(
                    Allocation(
                        length,
                        repeats * per_window,
                        position + offset,
                        per_window,
                        window,
                    )
                )
                offset += length * per_window
            position += window * repeats
        extend_spans(window, position)
    for window in sorted(tiers, reverse=True):
        for length, count in leftovers[window]:
            allocations.append(Allocation(length, count, position, 1, length))
            position += length * count
        extend_spans(window, position)
    return allocations, spans[1:]


def _find_exact_layouts(
    histogram: Mapping[int, int], tiers: Sequence[int]
) -> tuple[dict[int, list], dict[int, list]]:
    """Return, per tier, the exact-fit ``(layout, repeats)`` pairs and the leftover ``(length, count)`` pairs."""
    remaining = np.array(
        [histogram.get(length, 0) for length in range(max(tiers) + 1)], np.int64
    )
    layouts = {window: [] for window in tiers}
    leftovers = {window: [] for window in tiers}
    for length in sorted(histogram, reverse=True):
        window = min(tier for tier in tiers if tier >= length)
        while remaining[length] and (
            layout := _fill_gap(remaining.copy(), length, window)
        ):
            repeats = int(
                min(
                    remaining[item_length] // per_window
                    for item_length, per_window in layout.items()
                )
            )
            remaining[list(layout)] -= repeats * np.array(list(layout.values()))
            layouts[window].append((layout, repeats))
        if remaining[length]:
            leftovers[window].append((length, int(remaining[length])))
            remaining[length] = 0
    return layouts, leftovers


def _fill_gap(remaining: np.ndarray, length: int, gap: int) -> Counter | None:
    """Greedily build a layout that starts with ``length`` and fills ``gap`` exactly, or return None.

    Each step prefers a single item that closes the gap, then a pair, then the longest item that fits.
    """
    layout = Counter()
    while True:
        layout[length] += 1
        remaining[length] -= 1
        gap -= length
        if not gap:
            return layout
        candidates = np.flatnonzero(remaining[: gap + 1])
        if not len(candidates):
            return None
        exact_fits = candidates[
            (candidates == gap)
            | (remaining[gap - candidates] > (2 * candidates == gap))
        ]
        length = int((exact_fits if len(exact_fits) else candidates)[-1])
