"""Exact Jaccard similarity join of a task-sized region, using recursive Voronoi partitioning.

Each set has a bitmask, and two sets are compared only if their masks are disjoint. A split sets one
bit on all sets replicated to a cell other than their home cell. Each pair is therefore compared in
at most one cell, and matching pairs can be counted without being materialized.
"""

from dataclasses import dataclass, field

import numpy as np

from weirline.llm import ragged
from weirline.llm.shingle_prefixes import ShingleConfig

NUM_PIVOTS = 8

# Maximum fraction of candidate pairs that may remain after a split. Above it, the sets are too
# close together for triangle inequality pruning and are compared by brute force.
MAX_SPLIT_RATIO = 0.8

# Added to the replication threshold so that rounding errors can add a replica but never drop one.
TOLERANCE = 1e-9

# Distributed splits use the low bits of a mask; task-local splits use the high bits.
FIRST_LOCAL_BIT, _LAST_BIT = 32, 62

_ROWS_PER_PRODUCT = 256
_CELLS_PER_PRODUCT = 1 << 22


@dataclass
class RegionJoin:
    """Similarity self-join of sets stored as ragged ``shingles``, with multiplicities ``copies``.

    ``join`` accumulates each set's match count in ``links`` and updates the union-find ``roots``,
    which point to the first set of each connected component.
    """

    shingles: np.ndarray
    bounds: np.ndarray
    copies: np.ndarray
    shingling: ShingleConfig
    links: np.ndarray = field(init=False)
    roots: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.sizes = np.diff(self.bounds)
        self.links, self.roots = np.zeros(len(self.sizes), np.int64), np.arange(
            len(self.sizes)
        )
        # Only shingles that occur more than once can be in an intersection. Reindex them from 0.
        _, inverse, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        self._shared = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        self._shared_bounds = ragged.lengths_to_offsets(is_shared)[self.bounds]
        self._column = np.full(np.count_nonzero(counts > 1), -1)

    def join(
        self, rows: np.ndarray, masks: np.ndarray, bit: int = FIRST_LOCAL_BIT
    ) -> None:
        """Self-join the given sets. Pass them in random order, as the first become the pivots."""
        if len(rows) < 2 or np.bitwise_and.reduce(masks):
            return
        distances = self._compare_first(NUM_PIVOTS, rows, masks)[NUM_PIVOTS:]
        rows = rows[NUM_PIVOTS:]
        masks = masks[NUM_PIVOTS:]
        if len(rows) < 2:
            return
        # A set within the radius of a member of another cell is at most twice the radius further
        # from that cell's pivot than from its own. Replicating to lower-indexed cells is enough,
        # so sets that are equidistant from all pivots stay in the first cell.
        home_cell = distances.argmin(axis=1, keepdims=True)
        cells = np.arange(NUM_PIVOTS)
        max_distance = (
            distances.min(axis=1, keepdims=True) + 2 * self.shingling.radius + TOLERANCE
        )
        is_assigned = (cells <= home_cell) & (distances <= max_distance)
        if (
            bit <= _LAST_BIT
            and (is_assigned.mean(axis=0) ** 2).sum() <= MAX_SPLIT_RATIO
        ):
            for cell, in_cell in enumerate(is_assigned.T):
                cell_masks = masks | (home_cell[:, 0] != cell).astype(np.int64) << bit
                self.join(rows[in_cell], cell_masks[in_cell], bit + 1)
        else:
            for start in range(0, len(rows), _ROWS_PER_PRODUCT):
                self._compare_first(_ROWS_PER_PRODUCT, rows[start:], masks[start:])

    def _compare_first(
        self, count: int, rows: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Record matches with the first ``count`` sets and return all Jaccard distances to them."""
        query_rows = rows[:count]
        intersection = self._intersections(rows, len(query_rows))
        union = self.sizes[rows, None] + self.sizes[query_rows] - intersection
        is_candidate = (masks[:, None] & masks[:count] == 0) & np.tri(
            *intersection.shape, -1, dtype=bool
        )
        is_match = is_candidate & (100 * intersection >= self.shingling.percent * union)
        self.links[rows] += is_match @ self.copies[query_rows]
        self.links[query_rows] += self.copies[rows] @ is_match
        self._merge(*(rows[indices] for indices in np.nonzero(is_match)))
        return 1 - intersection / union

    def _intersections(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Compute intersection sizes with the first ``count`` sets via binary matrix products."""
        starts = self._shared_bounds[rows]
        offsets = ragged.lengths_to_offsets(self._shared_bounds[rows + 1] - starts)
        row_indices = ragged.row_indices(offsets)
        shingles = self._shared[starts[row_indices] + ragged.positions_in_row(offsets)]
        query_shingles = np.unique(shingles[: offsets[count]])
        self._column[query_shingles] = np.arange(len(query_shingles))
        col_indices = self._column[shingles]
        self._column[query_shingles] = -1

        intersection = np.zeros((len(rows), count), np.int64)
        block_width = _CELLS_PER_PRODUCT // len(rows)
        for start in range(0, len(query_shingles), block_width):
            in_block = (col_indices >= start) & (col_indices < start + block_width)
            matrix = np.zeros(
                (len(rows), min(block_width, len(query_shingles) - start)), np.float32
            )
            matrix[row_indices[in_block], col_indices[in_block] - start] = 1
            intersection += (matrix @ matrix[:count].T).astype(np.int64)
        return intersection

    def _merge(self, src: np.ndarray, dst: np.ndarray) -> None:
        while len(src):
            src, dst = self.roots[src], self.roots[dst]
            src, dst = src[src != dst], dst[src != dst]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
