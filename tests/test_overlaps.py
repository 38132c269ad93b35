"""Test non-maximum suppression against a brute-force reference that compares each box with every retained box."""

import time
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.operators.overlaps import non_max_suppression

BOX_ARRAY_TYPE = pa.list_(pa.struct(dict.fromkeys("xywh", pa.int32())))


def survivors(groups: list[list[tuple]], max_overlap: float = 0.4) -> list[list[tuple]]:
    retained_groups = non_max_suppression(
        pa.array(groups, BOX_ARRAY_TYPE), max_overlap
    ).to_pylist()
    return [[tuple(box.values()) for box in group] for group in retained_groups]


def suppress_overlaps_reference(
    boxes: list[tuple], max_overlap: Fraction
) -> list[tuple]:
    def get_pixels(x: int, y: int, w: int, h: int) -> set:
        return {(i, j) for i in range(x, x + w) for j in range(y, y + h)}

    retained_boxes = []
    for box in boxes:
        pixels = get_pixels(*box)
        if not any(
            len(pixels & get_pixels(*other))
            > max_overlap * len(pixels | get_pixels(*other))
            for other in retained_boxes
        ):
            retained_boxes.append(box)
    return retained_boxes


box_strategy = st.tuples(
    st.integers(-8, 8), st.integers(0, 2), st.integers(0, 12), st.integers(0, 3)
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(box_strategy, max_size=12), max_size=4),
    st.sampled_from(["0", "0.4", "0.75"]),
)
def test_nms_matches_reference_on_random_frames(groups, max_overlap):
    assert survivors(groups, float(max_overlap)) == [
        suppress_overlaps_reference(group, Fraction(max_overlap)) for group in groups
    ]


def test_nms_keeps_box_with_iou_equal_to_threshold():
    at_threshold = [(6, 0, 4, 1), (0, 0, 10, 1)]
    above_threshold = [(5, 0, 4, 1), (0, 0, 9, 1)]
    assert survivors([at_threshold, above_threshold]) == [
        at_threshold,
        above_threshold[:1],
    ]


@pytest.mark.parametrize(("step", "n_kept"), [(20, 20_000), (0, 1)])
def test_nms_processes_dense_frame_within_time_limit(step, n_kept):
    boxes = [(step * (i % 200), step * (i // 200), 10, 10) for i in range(20_000)]
    start_time = time.process_time()
    assert len(survivors([boxes])[0]) == n_kept
    assert time.process_time() - start_time < 10
