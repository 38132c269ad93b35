"""Check queries against hand-computed results on small inputs that cover both sides of each threshold."""

import math

import pytest

from roadtally.queries.catalog import QUERIES
from tests.helpers import (
    BASE_TIME,
    assert_same_rows,
    timestamp_at,
    make_detection,
    make_path,
    collect_rows,
    segment,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[tuple]):
        for table_name, rows in tables.items():
            write_table(f"{tmp_path}/{table_name}.parquet", table_name, rows)
        return QUERIES[name].run(spark, str(tmp_path))

    return run_query


def make_track_row(
    track_id: int, *points: tuple[int, int], closed: bool = True, camera_id: int = 1
) -> tuple:
    return (
        1,
        track_id,
        "car",
        len(points) + 1 if closed else None,
        make_path(*points),
        camera_id,
    )


def make_vertical_path(*ys: int, x: int = 0) -> list[tuple[int, int]]:
    return [(x, y) for y in ys]


def boxes(
    segment_id: int,
    points: list[tuple[int, int]],
    class_ids: tuple[int, ...] = (2, 2, 2, 2),
) -> list[tuple]:
    return [
        make_detection(segment_id, i + 1, 0, *point, class_id)
        for i, (point, class_id) in enumerate(zip(points, class_ids))
    ]


def test_sloped_zone_speeds(run):
    # At x = 100 the sloped zone spans y from exactly 417 to 540.17.
    tracks = [
        make_track_row(0, *make_vertical_path(416, 417, 540, 541, x=100)),
        make_track_row(1, *make_vertical_path(560, 550, 545, 540, x=100)),
        make_track_row(2, *make_vertical_path(430, 440, 450)),
        make_track_row(3, *make_vertical_path(430, 440, 450, 460), closed=False),
    ]
    expected = [
        (1, 0, "inbound", 2, 2, 4.0, 498.2),
        (1, 1, "outbound", 3, 1, 54.0, None),
    ]
    assert_same_rows(run("sloped_zone_speeds", tracks=tracks), expected)


def test_track_heading(run):
    end_points = [(0, 10), (0, -10), (10, 0), (-10, 0), (10, 10), (0, 0)]
    headings = [-math.pi / 2, math.pi / 2, math.pi, 0.0, -3 * math.pi / 4, 0.0]
    directions = ["inbound", "outbound", "outbound", "outbound", "inbound", "outbound"]
    result = run(
        "track_heading",
        tracks=[
            make_track_row(i, (0, 0), (99, 99), end) for i, end in enumerate(end_points)
        ],
    )
    assert_same_rows(
        result, [(1, i, *row) for i, row in enumerate(zip(directions, headings))]
    )


def test_zone_paths(run):
    reentering_track = make_track_row(
        0, *make_vertical_path(419, 420, 551, 550), closed=False
    )
    tracks = [
        reentering_track,
        reentering_track,
        make_track_row(1, *make_vertical_path(430, 440, 450)),
        make_track_row(2, *make_vertical_path(400, 410, 419, 420)),
    ]
    zone_path = [
        {"frame_no": 2, "cx": 0, "cy": 420},
        {"frame_no": 4, "cx": 0, "cy": 550},
    ]
    assert collect_rows(run("zone_paths", tracks=tracks)) == [(1, 0, 4, 2, zone_path)]


def test_detection_points(run):
    detections = [
        (1, 1, 0, 2, 0.5, 10, -2, 3, 3, 1),
        (1, 1, 0, 2, 0.5, 10, -2, 3, 3, 1),
        (1, 1, 1, 2, 0.4999, 0, 0, 2, 2, 1),
        (1, 1, 2, 7, 0.9, -4, 0, 3, 0, 1),
        (1, 1, 3, 5, 0.9, 0, 0, 2, 2, 1),
    ]
    expected = [
        (1, 1, 0, 11, 0, "car"),
        (1, 1, 2, -2, 0, "truck"),
        (1, 1, 3, 1, 1, "unknown"),
    ]
    assert_same_rows(run("detection_points", detections=detections), expected)


def test_class_lookup(run):
    detection_specs = [
        (0, 2, 0.5),
        (0, 2, 0.5),
        (1, 2, 1.0),
        (2, 2, 0.49),
        (3, 3, 0.6),
        (4, 4, 0.7),
        (5, 7, 0.8),
    ]
    detections = [
        make_detection(1, 1, det_idx, 0, 0, class_id, score)
        for det_idx, class_id, score in detection_specs
    ]
    result = run(
        "class_lookup",
        detections=detections,
        classes=[(2, "\t Motor car\r"), (3, " "), (4, "truck")],
    )
    assert_same_rows(
        result,
        [
            (1, 2, "Motor car", "car", 2, 0.75),
            (1, 3, "", "unknown", 1, 0.6),
            (1, 4, "truck", "unknown", 1, 0.7),
            (1, 7, None, "truck", 1, 0.8),
        ],
    )


def test_recut_detections(run):
    segments = [
        segment(1, "cam-2-of-3-2-of-5.mp4"),
        segment(2, "untimed.mp4"),
    ]  # Segment 1 starts at 620 s.
    detections = [
        make_detection(1, frame_no, 0, 0, 0, score=0.1)
        for frame_no in (0, 1, 2500, 2501)
    ] + [make_detection(2, 1, 0, 0, 0)]
    assert_same_rows(
        run("recut_detections", detections=detections, segments=segments),
        [
            (1, 1, 0, "cam-", 15_500, 6, 501),
            (1, 2500, 0, "cam-", 17_999, 6, 3000),
            (1, 2501, 0, "cam-", 18_000, 7, 1),
        ],
    )


def test_count_by_window(run):
    events = [("in", -1), ("in", 0), ("in", 299), ("in", 300), (None, 0), ("In", 0)]
    records = [
        (i, "car", direction, 1.0, timestamp_at(second), i)
        for i, (direction, second) in enumerate(events)
    ]
    base_window = (BASE_TIME.date(), timestamp_at(0), timestamp_at(300))
    assert_same_rows(
        run("count_by_window", tracking_data=records),
        [
            (timestamp_at(-1).date(), timestamp_at(-300), timestamp_at(0), "in", 1),
            (*base_window, "in", 2),
            (*base_window, None, 1),
            (*base_window, "In", 1),
            (BASE_TIME.date(), timestamp_at(300), timestamp_at(600), "in", 1),
        ],
    )


def test_records_preview(run):
    early_records = [
        (2002, None, None, None, timestamp_at(minutes=4, seconds=59), 1),
        (2001, "car", "in", 5.0, timestamp_at(minutes=5), 1),
    ]
    late_records = [
        (i, "car", "in", 1.0, timestamp_at(hours=23, minutes=59), 1)
        for i in range(1000, 0, -1)
    ]
    rows = sorted(
        collect_rows(run("records_preview", tracking_data=late_records + early_records))
    )
    assert [*rows[:2], rows[-1]] == [
        (1, 2002, None, None, None, timestamp_at(299), BASE_TIME.date(), 0, 4, 0),
        (2, 2001, "car", "in", 5.0, timestamp_at(300), BASE_TIME.date(), 0, 5, 1),
        (
            1000,
            998,
            "car",
            "in",
            1.0,
            timestamp_at(hours=23, minutes=59),
            BASE_TIME.date(),
            23,
            59,
            11,
        ),
    ]


def test_missing_segments(run):
    deliveries = [
        ("a-1-of-3-1-of-3", 5),
        ("a-1-of-2-2-of-2", None),
        ("b-1-of-1-1-of-1", None),
        ("b-1-of-1-1-of-1", 0),
    ]
    result = run(
        "missing_segments",
        segments=[segment(i, *row) for i, row in enumerate(deliveries)],
    )
    missing_outer_part_rows = [
        ("a-", 2, inner_part, "absent") for inner_part in (1, 2, 3, 4, 5)
    ]
    assert_same_rows(
        result,
        [
            ("a-", 1, 2, "unread"),
            ("a-", 1, 3, "absent"),
            *missing_outer_part_rows,
            ("a-", 3, 1, "absent"),
        ],
    )


def test_stopped_vehicles(run):
    tracks = [
        make_track_row(0, (50, 50), *[(0, 0), (10, 10)] * 63, (21, 10)),
        make_track_row(1, *[(0, 0)] * 124),
        make_track_row(2, *[(0, 0)] * 124, (0, 11)),
        make_track_row(3, *[(0, 0)] * 125, *[(40, 0)] * 125, closed=False),
    ]
    expected = [(1, 0, 1, "car", 2, 0, 0, 126), (1, 3, 1, "car", 1, 0, 0, 250)]
    assert_same_rows(run("stopped_vehicles", tracks=tracks), expected)


def test_wrong_way_tracks(run):
    inbound_paths = (
        [make_vertical_path(0, 1, 2, 50, x=79)] * 9
        + [make_vertical_path(0, 1, 2, 50, x=80)] * 8
        + [make_vertical_path(0, 1, 2, 49, x=80)]
    )
    outbound_paths = [
        make_vertical_path(50, 2, 1, 0, x=0),
        make_vertical_path(50, 2, 1, 0, x=159),
        make_vertical_path(50, 1, 0, x=0),
    ]
    tracks = [
        make_track_row(i, *points)
        for i, points in enumerate(outbound_paths + inbound_paths)
    ]
    assert collect_rows(run("wrong_way_tracks", tracks=tracks)) == [
        (1, 0, 1, "outbound", 0, 10, 1)
    ]


def test_congestion_episodes(run):
    speeds_by_window = {
        -1: [39.9, 40, 40],
        0: [10, 20, 30.1],
        1: [39.9, 40, 40.1],
        2: [1, 1, None],
        3: [1, 2, 3],
        5: [4, 4, 4],
    }
    records = [
        (i, "car", "in", speed, timestamp_at(300 * w), 1)
        for w in speeds_by_window
        for i, speed in enumerate(speeds_by_window[w])
    ]
    assert_same_rows(
        run("congestion_episodes", tracking_data=records),
        [
            (1, "in", timestamp_at(-300), timestamp_at(300), 2, 6, 30.0),
            (1, "in", timestamp_at(900), timestamp_at(1200), 1, 3, 2.0),
            (1, "in", timestamp_at(1500), timestamp_at(1800), 1, 3, 4.0),
        ],
    )


def test_fit_pixel_scale(run):
    # 40 pixels over 4 points gives an unscaled speed u = 900, so a mean reading of 90 km/h implies 0.1 metres per pixel.
    tracks = [
        make_track_row(0, *make_vertical_path(420, 430, 440, 460)),
        make_track_row(1, *make_vertical_path(420, 430, 440, 460), camera_id=2),
    ]
    readings = [
        (0, 87.0),
        (0, 90.0),
        (0, 93.0),
        (0, 0.0),
        (1, 90.0),
        (1, 90.0),
        (1, None),
    ]
    result = run(
        "fit_pixel_scale",
        tracks=tracks,
        radar_checks=[(i, 1, *row) for i, row in enumerate(readings)],
    )
    assert_same_rows(result, [(1, "inbound", 3, 0.1, 2.449, 9.327)])


def test_near_misses(run):
    def make_approaching_tracks(
        segment_id: int, x: int, y: int, shared_start: bool = False
    ) -> list[tuple]:
        """Return a stationary track at the origin and one that reaches (x, y) on frame 7, moving left 40 px per 5 frames."""
        moving_path = [
            (0, 0) if shared_start else (x, -900),
            *((x + 8 * steps, y) for steps in range(5, -1, -1)),
        ]
        return [
            (segment_id, i, "car", None, make_path(*points), 1)
            for i, points in enumerate(([(0, 0)] * 7, moving_path))
        ]

    cases = [(300, 24), (301, 0), (40, 25), (0, 5), (40, 0), (40, 0, True)]
    tracks = [
        row
        for segment_id, case in enumerate(cases)
        for row in make_approaching_tracks(segment_id, *case)
    ]
    assert_same_rows(
        run("near_misses", tracks=tracks * 2),
        [(0, 0, 1, 1, 1.5, 7), (4, 0, 1, 1, 0.2, 7)],
    )


def test_traffic_by_class(run):
    slow_path, fast_path = make_vertical_path(420, 430, 440, 460), make_vertical_path(
        420, 450, 480, 500
    )  # 81 and 162 km/h
    detections = (
        boxes(1, slow_path, (5, 2, 2, 2))
        + boxes(2, fast_path, (5, 5, 5, 5))
        + boxes(3, slow_path, (9, 5, 5, 5))
    )
    result = run(
        "traffic_by_class",
        detections=detections,
        segments=map(segment, (1, 2, 3)),
        classes=[(5, " bus\r")],
    )
    assert_same_rows(
        result,
        [(1, "inbound", 5, "bus", 2, 121.5, 1), (1, "inbound", 9, None, 1, 81.0, 0)],
    )


def test_rezone_stored_records(run):
    paths = [
        (400, 410, 417, 419),
        (420, 430, 440, 460),
        (541, 549, 560, 570),
        (417, 457, 477, 497),
    ]
    detections = [
        box
        for i, ys in enumerate(paths)
        for box in boxes(i, make_vertical_path(*ys, x=100))
    ]
    result = run(
        "rezone_stored_records", detections=detections, segments=map(segment, range(4))
    )
    assert_same_rows(
        result.select("segment_id", "id", "old_speed", "speed", "alert", "change"),
        [
            (0, 4, None, 8.1, False, "added"),
            (1, 1, 81.0, 81.0, False, "kept"),
            (2, 2, 32.4, None, False, "removed"),
            (3, 3, 108.0, 162.0, True, "updated"),
        ],
    )
