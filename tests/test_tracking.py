"""Example-based and property-based tests for tracking and vehicle measurement."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from roadtally import Settings
from roadtally.analytics.stitching import build_stitched_records
from roadtally.analytics.tracker import setting_sweep
from roadtally.operators import linking
from roadtally.operators.blocks import build_blocks
from roadtally.operators.detections import suppress_overlaps
from roadtally.operators.measuring import vehicle_records
from roadtally.operators.overlays import track_overlays
from roadtally.operators.recordings import track_recordings
from roadtally.operators.tracking import nearest_links, track_outlines, track_paths
from roadtally.sources.inputs import load
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_detection,
    make_path,
    explain_plan,
    collect_rows,
    segment,
    table,
)

# Each case is (centres by frame, failed frames, expected closing frame and centres of each track).
TRACKING_CASES = {
    "a distance of exactly 50 does not link": (
        {1: [(0, 0)], 2: [(30, 40)]},
        None,
        [(2, [(0, 0)]), (3, [(30, 40)])],
    ),
    "just under 50 links": (
        {1: [(0, 0)], 2: [(30, 39)]},
        None,
        [(3, [(0, 0), (30, 39)])],
    ),
    "ties go to the first detection": (
        {1: [(100, 0)], 2: [(110, 0), (90, 0)]},
        None,
        [(3, [(100, 0), (110, 0)]), (3, [(90, 0)])],
    ),
    "two tracks may share points": (
        {1: [(90, 0), (110, 0)], 2: [(100, 5)]},
        None,
        [(3, [(90, 0), (100, 5)]), (3, [(110, 0), (100, 5)])],
    ),
    "an empty frame ends a track": (
        {1: [(0, 0)], 3: [(0, 0)]},
        [],
        [(2, [(0, 0)]), (4, [(0, 0)])],
    ),
    "a failed frame does not": (
        {1: [(0, 0)], 2: [(9, 9)], 3: [(0, 0)]},
        [4, 2],
        [(5, [(0, 0), (0, 0)])],
    ),
    "tracks on the last visited frame stay open": (
        {9: [(0, 0)], 11: [(0, 0)]},
        [10],
        [(None, [(0, 0)])],
    ),
}


@pytest.fixture(scope="module")
def scene_tracks(spark) -> dict[str, list]:
    detections = [
        make_detection(segment_id, frame_no, det_idx, *centre)
        for segment_id, (frames, _, _) in enumerate(TRACKING_CASES.values())
        for frame_no, centres in frames.items()
        for det_idx, centre in enumerate(centres)
    ]
    segments = [
        segment(segment_id, failed=failed)
        for segment_id, (_, failed, _) in enumerate(TRACKING_CASES.values())
    ]
    tracks_by_case = {name: [] for name in TRACKING_CASES}
    tracks = track_paths(
        table(spark, "detections", detections), table(spark, "segments", segments)
    )
    for track in sorted(tracks.collect()):
        tracks_by_case[list(TRACKING_CASES)[track.segment_id]].append(
            (track.closed_frame, [(p.cx, p.cy) for p in track.path])
        )
    return tracks_by_case


@pytest.mark.parametrize("name", TRACKING_CASES)
def test_track_paths_returns_expected_tracks(scene_tracks, name):
    assert scene_tracks[name] == TRACKING_CASES[name][2]


grid_coordinate_strategy = st.integers(-6, 6).map(lambda step: 10 * step)


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.booleans(),
            st.lists(
                st.tuples(grid_coordinate_strategy, grid_coordinate_strategy),
                max_size=5,
            ),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_vectorised_linking_matches_reference_tracker(frames):
    tracker = by_hand.ReferenceTracker()
    for frame_no, (visited, centres) in enumerate(frames, 1):
        if visited:
            tracker.see(None, frame_no, [(2, 1.0, cx, cy, 0, 0) for cx, cy in centres])

    point_rows = [
        (no, i, *centre)
        for no, (_, centres) in enumerate(frames, 1)
        for i, centre in enumerate(centres)
    ]
    point_type = pa.struct(
        dict.fromkeys(["frame_no", "det_idx", "cx", "cy"], pa.int32())
    )
    failed_frames = [no for no, (visited, _) in enumerate(frames, 1) if not visited]
    block = {
        "points": pa.array([point_rows[::-1]], pa.list_(point_type)),
        "failed_frames": pa.array([failed_frames], pa.list_(pa.int32())),
        "end_frame": [len(frames)],
    }
    points = linking.flatten_visited_points(pa.record_batch(block))
    successors = linking.find_successors(points, 50)
    chain_starts = linking.find_chain_starts(successors)
    (lengths,) = linking.reduce_chains(
        successors, (np.add, np.ones(len(successors), int))
    )
    offsets = np.concatenate(([0], np.cumsum(lengths[chain_starts])))
    members = linking.collect_chain_members(successors, chain_starts, offsets)

    centres = list(zip(points["cx"][members].tolist(), points["cy"][members].tolist()))
    assert [centres[start:end] for start, end in zip(offsets, offsets[1:])] == [
        track.points for track in tracker.tracks
    ]


@pytest.mark.parametrize(
    ("operator", "block_frames"),
    [
        (track_paths, 1),
        (track_outlines, 4),
        (nearest_links, 3),
        (track_recordings, 5),
        (setting_sweep, 7),
    ],
)
def test_results_are_independent_of_block_size(
    spark, data_dirs, operator, block_frames
):
    inputs = [
        load(spark, data_dirs["awkward"], name) for name in ("detections", "segments")
    ]
    expected = operator(*inputs, Settings(block_frames=10_000))
    assert_same_rows(operator(*inputs, Settings(block_frames=block_frames)), expected)


@pytest.mark.parametrize(
    ("operator", "block_points"), [(track_paths, 25), (nearest_links, 1)]
)
def test_splitting_dense_segments_preserves_results(
    spark, data_dirs, operator, block_points
):
    inputs = [
        load(spark, data_dirs["awkward"], name) for name in ("detections", "segments")
    ]
    expected = operator(*inputs, Settings(block_frames=10_000))
    assert_same_rows(
        operator(*inputs, Settings(block_frames=10_000, block_points=block_points)),
        expected,
    )


def test_blocks_respect_size_limit_and_small_segments_are_not_split(spark):
    dense_rows = [
        make_detection(1, frame_no, i, 7 * i, 0)
        for frame_no in range(1, 11)
        for i in range(frame_no)
    ]
    detections = table(
        spark,
        "detections",
        [*dense_rows, *dense_rows[:1] * 500, make_detection(2, 1, 0, 0, 0)],
    )
    segments = table(spark, "segments", [segment(1), segment(2)])
    blocks = build_blocks(detections, segments, 0.5, Settings(block_points=20))
    assert collect_rows(blocks.whole.select("segment_id")) == [(2,)]
    assert_same_rows(
        blocks.cut.selectExpr("size(points)"), [(3,), (7,), (11,), (15,), (19,)]
    )


def test_partition_count_scales_with_detection_count(spark, monkeypatch):
    monkeypatch.setattr("roadtally.cluster.TASK_ROWS", 20)
    monkeypatch.setattr("roadtally.operators.blocks._LEAST_TASK_BOXES", 20)
    # Blocks this small may be broadcast, in which case the join would inherit the partitioning of the segments instead.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_tasks in (20, 40):
        segment_ids = range(2 * n_tasks)
        detections = table(
            session,
            "detections",
            [make_detection(n, 1, i, 7 * i, 0) for n in segment_ids for i in range(10)],
        )
        blocks = build_blocks(
            detections,
            table(session, "segments", map(segment, segment_ids)),
            0.5,
            Settings(),
        )
        assert blocks.whole.rdd.getNumPartitions() >= n_tasks


def test_blocks_exclude_duplicates_and_detections_without_readable_segment(spark):
    unmatched_rows = [
        make_detection(segment_id, 1, i, 7 * i, 0)
        for segment_id in (None, 2, 3)
        for i in range(30)
    ]
    rows_with_nulls = [
        make_detection(1, None, 0, 0, 0),
        make_detection(1, 2, 0, 0, 0, score=None),
    ]
    detections = table(
        spark,
        "detections",
        [*unmatched_rows, *rows_with_nulls, *[make_detection(1, 1, 0, 0, 0)] * 3],
    )
    segments = table(
        spark, "segments", [segment(1), segment(2, n_frames=None), segment(4)]
    )
    blocks = build_blocks(detections, segments, 0.5, Settings(block_points=20))
    assert blocks.cut is None
    assert collect_rows(blocks.whole.selectExpr("segment_id", "size(points)")) == [
        (1, 1)
    ]
    assert build_blocks(
        table(spark, "detections", []), segments, 0.5, Settings()
    ).whole.isEmpty()


@pytest.mark.parametrize(("n_copies", "packed_first"), [(2, False), (500, True)])
def test_only_heavily_duplicated_detections_are_aggregated_before_shuffle(
    spark, monkeypatch, n_copies, packed_first
):
    monkeypatch.setattr("roadtally.operators.blocks.TASK_ROWS", 100)
    dense_rows = [
        make_detection(1, frame_no, i, 7 * i, 0)
        for frame_no in range(1, 4)
        for i in range(10)
    ]
    detections = table(spark, "detections", [*dense_rows, *dense_rows[:1] * n_copies])
    split_blocks = build_blocks(
        detections,
        table(spark, "segments", [segment(1)]),
        0.5,
        Settings(block_points=20),
    ).cut
    assert ("REPARTITION_BY_NUM" not in explain_plan(split_blocks)) == packed_first
    assert_same_rows(split_blocks.selectExpr("size(points)"), [(20,), (10,)])


def test_nearest_links_match_brute_force_search_on_dense_frames(spark):
    """Use enough points that a single task has to process them in several chunks."""
    scenes = np.random.default_rng(0).integers(0, 700, (120, 2, 600, 2))
    segment_id, frame, det_idx = np.indices(scenes.shape[:3], np.int32).reshape(3, -1)
    x, y = scenes.reshape(-1, 2).T.astype(np.int32)
    positions = pa.table(
        dict(segment_id=segment_id, frame_no=frame + 1, det_idx=det_idx, x=x, y=y)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    detections = session.createDataFrame(positions).selectExpr(
        "*", "0 AS w", "0 AS h", "2L AS class_id", "1D AS score"
    )
    links = nearest_links(
        detections, table(session, "segments", map(segment, range(len(scenes))))
    )

    expected = []
    for scene_idx, (prev_points, next_points) in enumerate(scenes):
        squared_distances = ((prev_points[:, None] - next_points) ** 2).sum(axis=2)
        expected += [
            (scene_idx, i, int(row.argmin()))
            for i, row in enumerate(squared_distances)
            if row.min() < 2500
        ]
    assert_same_rows(links.select("segment_id", "det_idx", "next_det_idx"), expected)


def test_track_continues_through_empty_segment_and_closes_at_gap(spark):
    segments = [
        segment(1, "cam-1-of-2-1-of-2.mp4"),
        segment(2, "cam-1-of-2-2-of-2.mp4", n_frames=3, failed=[1, 2, 3]),
        segment(3, "cam-2-of-2-1-of-3.mp4", n_frames=1),
        segment(4, "cam-2-of-2-3-of-3.mp4", n_frames=1),
    ]
    detections = [
        make_detection(1, 9, 0, 0, 0, class_id=7),
        make_detection(1, 10, 0, 0, 5),
    ]
    detections += [make_detection(3, 1, 0, 0, 9), make_detection(4, 1, 0, 0, 9)]
    tracks = track_recordings(
        table(spark, "detections", detections), table(spark, "segments", segments)
    )
    assert_same_rows(
        tracks.select(
            "segment_id", "vehicle_type", "last_segment_id", "n_points", "closed_frame"
        ),
        [(1, "truck", 3, 3, 15), (4, "car", 4, 1, None)],
    )


def test_vehicle_records_have_expected_direction_speed_and_timestamp(spark):
    cases = [
        ([550, 540, 530, 520, 510], 24, ("outbound", 129.6, timestamp_at(620))),
        ([550, 540, 530, 520, 509], 25, ("outbound", 132.8, timestamp_at(621))),
        ([510, 520, 530, 540, 550], 1, ("inbound", 64.8, timestamp_at(620))),
        ([400, 410, 420, 430], 1, ("inbound", 40.5, timestamp_at(620))),
        ([410, 450, 440, 430], 1, ("inbound", 54.0, timestamp_at(620))),
        ([500, 500, 500, 500], 1, ("outbound", 0.0, timestamp_at(620))),
        ([390, 400, 410, 420], 1, None),
        ([430, 440, 450], 1, None),
    ]
    tracks = [
        (
            1,
            i,
            "car",
            first_frame + len(ys),
            make_path(*((100, y) for y in ys), first_frame=first_frame),
            1,
        )
        for i, (ys, first_frame, _) in enumerate(cases)
    ]
    records = vehicle_records(
        table(spark, "tracks", tracks),
        table(spark, "segments", [segment(1, "c-2-of-5-2-of-5")]),
    )
    assert_same_rows(
        records.select("track_id", "direction", "speed", "timestamp"),
        [(i, *expected) for i, (_, _, expected) in enumerate(cases) if expected],
    )


def test_stitched_track_produces_same_record_as_continuous_track(spark):
    path = make_path(*((100, y) for y in range(400, 580, 6)), first_frame=40)
    fragments = [path[:2], path[3:12], path[15:]]
    segments = table(spark, "segments", [segment(1)])
    continuous, fragmented = (
        table(
            spark,
            "tracks",
            [(1, i, "car", part[-1][0] + 1, part, 1) for i, part in enumerate(parts)],
        )
        for parts in ([path], fragments)
    )
    assert vehicle_records(fragmented, segments).count() == 2
    assert_same_rows(
        build_stitched_records(fragmented, segments),
        vehicle_records(continuous, segments).selectExpr("*", "3"),
    )


def test_overlay_shows_direction_as_of_each_frame(spark):
    tracks = table(
        spark,
        "tracks",
        [(1, 7, "truck", None, make_path((100, 400), (100, 410)), 1)] * 2,
    )
    assert_same_rows(
        track_overlays(tracks).select("frame_no", "x", "y", "label"),
        [(1, 75, 375, "ID: 7 truck outbound"), (2, 75, 385, "ID: 7 truck inbound")],
    )


def test_boxes_are_suppressed_only_by_retained_boxes_of_same_class(spark):
    boxes = [
        (1, 1, 0, 2, 0.9, 0, 0, 40, 30, 1),
        (1, 1, 1, 2, 0.8, 12, 0, 40, 30, 1),
        (1, 1, 2, 2, 0.7, 24, 0, 40, 30, 1),
        (1, 1, 3, 7, 0.6, 0, 0, 40, 30, 1),
        (1, 2, 0, 2, 0.9, 0, 0, 28, 30, 1),
        (
            1,
            2,
            1,
            2,
            0.9,
            12,
            0,
            28,
            30,
            1,
        ),  # IoU with the previous box is exactly 0.4.
    ]
    retained = suppress_overlaps(table(spark, "candidates", boxes))
    assert_same_rows(retained, [boxes[0], *boxes[2:]])
    assert_same_rows(suppress_overlaps(retained), retained)
