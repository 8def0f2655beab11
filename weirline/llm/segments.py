"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment, with cumulative scores ``low`` at its start and ``high`` at its end.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``low``, or -1.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those to its left and right, in sequence order.

    Only positive scores can begin or end a segment, so the loop skips all others.
    """
    positive_idx = np.flatnonzero(scores > 0)
    highs = np.cumsum(scores)[positive_idx]
    lows = highs - scores[positive_idx]
    candidates: list[_Candidate] = []
    for position, low, high in zip(
        positive_idx.tolist(), lows.tolist(), highs.tolist()
    ):
        start, prev_idx = position, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].high >= high:
                break
            to_merge = candidates[prev_idx]
            del candidates[prev_idx:]
            start, low, prev_idx = to_merge.start, to_merge.low, to_merge.lower
        candidates.append(_Candidate(start, position + 1, low, high, prev_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]
