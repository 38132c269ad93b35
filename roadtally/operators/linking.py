"""The tracker's inner loop: vectorised linking of the points that Spark has grouped into blocks.

A track's next point depends only on its last point, and several tracks may share a point.
Every point therefore has at most one successor, tracks start at points with no predecessor, and a
track is the chain of successors from its start. Many blocks are processed at once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

Points = dict[str, np.ndarray]
"""Parallel arrays keyed by field name."""

NO_SUCCESSOR = -1

# Composite sort and search keys are packed into one integer, with the frame number or x in the low bits.
_FRAME_BITS = 32
_X_BITS = 34
_POINTS_PER_SLICE = 1 << 16


def flatten_visited_points(blocks: pa.RecordBatch) -> Points:
    """Flatten the points on visited (non-failed) frames, ordered by block, frame and ``det_idx``.

    Adds ``row`` (the block's row in the batch), ``step`` (increases by exactly one only between consecutive
    visited frames), ``next_frame`` (the next visited frame) and ``at_end`` (whether that frame is past the block).
    """
    point_lists = blocks["points"]
    failed_frames = blocks["failed_frames"]
    flattened = point_lists.flatten()
    points = {
        field.name: flattened.field(field.name).to_numpy() for field in flattened.type
    }
    row = points["row"] = point_lists.value_parent_indices().to_numpy()
    frame_key = points["place"] = (row << _FRAME_BITS) + points["frame_no"]
    failed_keys = np.unique(
        (failed_frames.value_parent_indices().to_numpy() << _FRAME_BITS)
        + failed_frames.flatten()
    )

    end_frame = blocks["end_frame"].to_numpy()
    has_failed = (
        np.append(failed_keys, NO_SUCCESSOR)[np.searchsorted(failed_keys, frame_key)]
        == frame_key
    )
    valid_idx = np.flatnonzero((points["frame_no"] <= end_frame[row]) & ~has_failed)
    points = take(
        points,
        valid_idx[np.lexsort((points["det_idx"][valid_idx], frame_key[valid_idx]))],
    )

    frame_key = points.pop("place")
    visit_key = frame_key - np.searchsorted(failed_keys, frame_key)
    n_skipped = np.searchsorted(
        failed_keys - np.arange(len(failed_keys)), visit_key + 1, side="right"
    )
    points["next_frame"] = visit_key + 1 + n_skipped - (points["row"] << _FRAME_BITS)
    points["at_end"] = points["next_frame"] > end_frame[points["row"]]
    points["step"] = np.cumsum(np.minimum(np.diff(visit_key, prepend=visit_key[:1]), 2))
    return points


def take(points: Points, indices: np.ndarray) -> Points:
    return {name: values[indices] for name, values in points.items()}


def find_successors(points: Points, radius: int) -> np.ndarray:
    """Return the index of each point's nearest neighbour in the next step, or ``NO_SUCCESSOR``.

    The distance must be strictly less than ``radius``, and ties go to the lowest index.
    Each step is sorted by x. The search scans the next step right and then left from the point's own x,
    stopping once the x distance alone exceeds the best distance so far. This keeps dense frames cheap.
    """
    key = (points["step"] << _X_BITS) + points["cx"]
    sort_order = np.argsort(key, kind="stable")
    key = key[sort_order]
    y = points["cy"][sort_order].astype(np.int64)
    same_x_next_step = key + (1 << _X_BITS)
    insertion_idx = np.searchsorted(key, same_x_next_step)
    key = np.append(
        key, -(1 << 62)
    )  # Sentinel that stops a scan running past either end of the array.

    best_idx = np.full(len(y), NO_SUCCESSOR)
    best_d2 = np.full(len(y), radius * radius)
    for stride, candidate in ((1, insertion_idx), (-1, insertion_idx - 1)):
        query = np.arange(len(y))
        while query.size:
            dx = np.minimum(
                np.abs(key[candidate] - same_x_next_step[query]), radius + 1
            )
            in_range = np.flatnonzero(dx * dx <= best_d2[query])
            query = query[in_range]
            candidate = candidate[in_range]
            d2 = (
                dx[in_range] ** 2
                + np.minimum(np.abs(y[query] - y[candidate]), radius) ** 2
            )
            improved = np.flatnonzero(
                (d2 < best_d2[query])
                | ((d2 == best_d2[query]) & (sort_order[candidate] < best_idx[query]))
            )
            best_idx[query[improved]], best_d2[query[improved]] = (
                sort_order[candidate[improved]],
                d2[improved],
            )
            candidate = candidate + stride

    successor = np.empty_like(best_idx)
    successor[sort_order] = best_idx
    return successor


def squared_distances(points: Points, successor: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to its successor, or infinity if it has none."""
    d2 = sum(
        (points[axis].astype(np.float64) - points[axis][successor]) ** 2
        for axis in ("cx", "cy")
    )
    return np.where(successor == NO_SUCCESSOR, np.inf, d2)


def find_chain_starts(successor: np.ndarray) -> np.ndarray:
    """Return the indices of the points with no predecessor, in ascending order."""
    return np.flatnonzero(
        np.bincount(successor[successor != NO_SUCCESSOR], minlength=len(successor)) == 0
    )


def reduce_chains(
    successor: np.ndarray, *reductions: tuple[np.ufunc, np.ndarray]
) -> list[np.ndarray]:
    """Reduce each array from every point to the end of its chain using pointer jumping."""
    next_idx = successor.copy()
    results = [values.copy() for _, values in reductions]
    active = np.flatnonzero(next_idx != NO_SUCCESSOR)
    while active.size:
        target = next_idx[active]
        for (reduce, _), values in zip(reductions, results):
            values[active] = reduce(values[active], values[target])
        next_idx[active] = next_idx[target]
        active = active[next_idx[active] != NO_SUCCESSOR]
    return results


def collect_chain_members(
    successor: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the point indices of the chains beginning at ``starts``, with chain i at ``offsets[i]:offsets[i + 1]``."""
    members = np.empty(offsets[-1], np.int64)
    point_idx, output_idx = starts, offsets[:-1]
    while point_idx.size:
        members[output_idx] = point_idx
        point_idx = successor[point_idx]
        has_next = point_idx != NO_SUCCESSOR
        point_idx = point_idx[has_next]
        output_idx = output_idx[has_next] + 1
    return members


def iter_work_slices(n_points: np.ndarray) -> Iterator[slice]:
    """Split a list of blocks or chains into slices whose points roughly fit in the CPU cache."""
    starts = np.unique(np.cumsum(n_points) // _POINTS_PER_SLICE, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(n_points)])


def to_struct_array(
    points: Points,
    fields: Sequence[str],
    indices: np.ndarray,
    null_mask: np.ndarray | None = None,
) -> pa.StructArray:
    """Build a struct array from the ``fields`` of the points at ``indices``, with nulls where ``null_mask`` is set."""
    values = [points[field].take(indices, mode="clip") for field in fields]
    return pa.StructArray.from_arrays(
        values, fields, mask=None if null_mask is None else pa.array(null_mask)
    )
