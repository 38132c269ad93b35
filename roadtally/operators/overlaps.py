"""Greedy non-maximum suppression within a task, vectorised across many groups of boxes."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

# Per-group x offset, so that all groups can share one sorted axis without overlapping.
_GROUP_STRIDE = 1 << 34


def non_max_suppression(groups: pa.ListArray, iou_threshold: float) -> pa.ListArray:
    """Process each list's boxes in order, dropping those whose IoU with a kept box exceeds ``iou_threshold``.

    The n-th box of every list is processed in the same iteration. A kept box is compared only with its neighbours
    in x, and suppressed boxes are skipped, so both sparse and heavily overlapping inputs take near-linear time.
    """
    boxes = groups.flatten()
    lengths = groups.value_lengths().to_numpy()
    x, y, w, h = (
        boxes.field(name).fill_null(0).to_numpy().astype(float) for name in "xywh"
    )
    offsets = np.cumulative_sum(lengths, include_initial=True)
    group_idx = np.repeat(np.arange(len(lengths)), lengths)
    rank = np.arange(len(group_idx)) - offsets[group_idx]

    # Any box that starts further left than the lookback would have to be too wide to exceed the IoU threshold.
    max_width = w.max(initial=0)
    lookback = (
        np.minimum(w / iou_threshold + 1, max_width)
        if iou_threshold > 0
        else np.full_like(w, max_width)
    )
    sort_key = group_idx * _GROUP_STRIDE + x.astype(np.int64)
    sort_order = np.argsort(sort_key)
    lower, upper = (
        np.searchsorted(sort_key[sort_order], sort_key + dx.astype(np.int64))
        for dx in (-lookback, w)
    )
    n_neighbours = np.maximum(upper - lower, 0)

    # Cross-multiply whole numbers to avoid rounding errors for pairs exactly at the threshold.
    numerator, denominator = Fraction(str(iou_threshold)).as_integer_ratio()
    keep_mask = np.ones(len(group_idx), bool)
    for current in np.split(
        np.argsort(rank, kind="stable"), np.cumsum(np.bincount(rank))[:-1]
    ):
        current = current[keep_mask[current]]
        counts = n_neighbours[current]
        box = np.repeat(current, counts)
        neighbour = sort_order[
            np.arange(len(box))
            + np.repeat(lower[current] - np.cumsum(counts) + counts, counts)
        ]
        overlap_w, overlap_h = (
            np.minimum(start[box] + size[box], start[neighbour] + size[neighbour])
            - np.maximum(start[box], start[neighbour])
            for start, size in ((x, w), (y, h))
        )
        intersection = overlap_w.clip(0) * overlap_h.clip(0)
        area_sum = w[box] * h[box] + w[neighbour] * h[neighbour]
        keep_mask[
            neighbour[
                (neighbour > box)
                & (intersection * (denominator + numerator) > area_sum * numerator)
            ]
        ] = False
    n_kept_before = np.cumulative_sum(keep_mask, dtype=np.int32, include_initial=True)
    return pa.ListArray.from_arrays(
        n_kept_before[offsets], boxes.filter(keep_mask), groups.type
    )
