"""Task-local steps of the Jaccard join: pivot-based partitioning of a region and its exact self-join.

Jaccard distance is a metric, and two sets are linked if their distance is at most a radius r. Each set is
assigned to the Voronoi region of its nearest pivot. By the triangle inequality, it can link to a set in another
region only if that region's pivot is at most 2r farther away. It is replicated to such regions, but only those
with a lower index, so that each pair is compared once. Replicas are flagged by a bit in their ``mask``: two
sets whose masks share a bit are compared in another region and skipped in this one.
"""

from collections.abc import Iterator

import numpy as np

from roadtally.llm.words import distinct, find_sorted

N_PIVOTS = 16
MASK_BITS = 60

_MAX_LEAF_SETS = 8
_TILE_SETS = 512
_TILE_CELLS = 1 << 22

# A region is split again only if its size is at most this fraction of its parent's.
MAX_RETAINED_FRACTION = 0.8


class Sets:
    """A collection of non-empty sets of shingle hashes, each stored as a sorted array."""

    def __init__(self, members: list[np.ndarray]):
        self.members = members
        self.sizes = np.array([len(member) for member in members], np.int64)
        self.flat = np.concatenate(members)

    def take(self, rows: np.ndarray) -> "Sets":
        return Sets([self.members[row] for row in rows])

    def overlaps(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes of each set's intersection and union with ``other``."""
        intersection = np.add.reduceat(
            find_sorted(other, self.flat) >= 0,
            np.cumsum(self.sizes) - self.sizes,
            dtype=np.int64,
        )
        return intersection, self.sizes + len(other) - intersection

    def distances(self, other: np.ndarray) -> np.ndarray:
        intersection, union = self.overlaps(other)
        return 1 - intersection / union

    def intersections(self, other: "Sets") -> np.ndarray:
        """Return all pairwise intersection sizes by multiplying incidence matrices over the common shingles."""
        common_shingles = np.intersect1d(
            distinct(self.flat), distinct(other.flat), assume_unique=True
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = _TILE_CELLS // max(counts.shape)
        for left, right in zip(
            self._incidence(common_shingles, chunk_size),
            other._incidence(common_shingles, chunk_size),
        ):
            counts += (left @ right.T).astype(np.int64)
        return counts

    def _incidence(self, shingles: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        columns = find_sorted(shingles, self.flat)
        for start in range(0, len(shingles), chunk_size):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrix = np.zeros(
                (len(self.sizes), min(chunk_size, len(shingles) - start)), np.float32
            )
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix


def choose_pivots(sample: Sets, percent: int) -> list[int]:
    """Greedily select sample rows that are more than a window width apart, starting with the medoid."""
    distances = np.array([sample.distances(member) for member in sample.members])
    pivots: list[int] = []
    for row in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[row, pivots] > _window_width(percent)).all():
            pivots.append(int(row))
    return pivots


def split(
    sets: Sets, pivots: list[np.ndarray], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each pivot's region and a boolean array marking the replicas."""
    distances = np.array([sets.distances(pivot) for pivot in pivots])
    nearest_pivot = distances.argmin(axis=0)
    min_distances = distances.min(axis=0)
    for region, pivot_distances in enumerate(distances):
        rows = np.flatnonzero(
            (nearest_pivot >= region)
            & (pivot_distances - min_distances <= _window_width(percent))
        )
        yield rows, nearest_pivot[rows] != region


def find_links(
    sets: Sets, masks: np.ndarray, percent: int, next_bit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each linked pair of rows with disjoint masks once, in batches. ``next_bit`` is the first unused mask bit."""
    n_sets = len(masks)
    regions = []
    if n_sets > _MAX_LEAF_SETS and next_bit < MASK_BITS:
        sample = sets.take(
            np.random.default_rng(next_bit).permutation(n_sets)[:N_PIVOTS]
        )
        regions = list(
            split(
                sets,
                [sample.members[row] for row in choose_pivots(sample, percent)],
                percent,
            )
        )
    if len(regions) < 2:
        yield from _compare_pairs(sets, masks, percent)
        return
    for rows, is_replica in regions:
        region = sets.take(rows)
        region_masks = masks[rows] | is_replica.astype(np.int64) << next_bit
        has_shrunk = len(rows) <= MAX_RETAINED_FRACTION * n_sets
        for left, right in find_links(
            region, region_masks, percent, next_bit + 1 if has_shrunk else MASK_BITS
        ):
            yield rows[left], rows[right]


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of linked rows. ``roots`` maps each row to the smallest row index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _window_width(percent: int) -> float:
    """Return twice the radius, plus a tolerance so that rounding errors never drop a replica."""
    return 2 * (1 - percent / 100) + 1e-9


def _compare_pairs(
    sets: Sets, masks: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the linked pairs of a leaf region by pairwise comparison in exact integer arithmetic."""
    size_order = np.argsort(sets.sizes, kind="stable")
    tiles = [
        size_order[start : start + _TILE_SETS]
        for start in range(0, len(size_order), _TILE_SETS)
    ]
    for i, left in enumerate(tiles):
        for right in tiles[i:]:
            if 100 * sets.sizes[left[-1]] < percent * sets.sizes[right[0]]:
                break
            is_candidate = (masks[left, None] & masks[right]) == 0
            if left is right:
                is_candidate = np.triu(is_candidate, 1)
            if is_candidate.any():
                intersection = sets.take(left).intersections(sets.take(right))
                union = sets.sizes[left, None] + sets.sizes[right] - intersection
                left_idx, right_idx = np.nonzero(
                    is_candidate & (100 * intersection >= percent * union)
                )
                yield left[left_idx], right[right_idx]
