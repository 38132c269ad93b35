"""A small edge-case data set with many ties, nulls, duplicates, gaps and boundary values.

All data is synthetic, including the malformed names, timestamps and files.
"""

import random
from functools import cache
from itertools import product

import numpy as np

from tests.helpers import timestamp_at, make_detection, make_path, encode_raw_video

INT32_MAX = 2**31 - 1
VEHICLE_TYPES = (
    ["car"] * 5 + ["truck"] * 3 + ["unknown", "Car", "truck ", "", None, "🚚" * 50]
)
DIRECTIONS = ["inbound"] * 6 + ["outbound"] * 3 + ["Inbound", "", None, "None"]


@cache
def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    segments = _make_segments(rng)
    tracks = _make_tracks(rng, segments)
    return {
        "cameras": [
            (1, "north", "A1", 400, 500, 0.1, 0.2, 60, 50),
            (2, "south", None, None, 600, None, 0.15, None, 70),
            (3, "upside down", "A1", 550, 420, None, None, None, None),
            (5, "unused", "B2", None, None, None, None, None, None),
        ],
        "classes": [(0, " \t"), (2, " car\r"), (7, "heavy  truck \n"), (8, "car")],
        "videos": _make_videos(rng),
        "media": _make_media(rng),
        "segments": segments,
        "frames": _shuffle_with_duplicates(rng, _frames(rng)),
        "detections": _shuffle_with_duplicates(
            rng, _make_boxes(rng, segments, copies=1)
        ),
        "candidates": _shuffle_with_duplicates(
            rng, _make_boxes(rng, segments[::3], copies=3)
        ),
        "tracks": _shuffle_with_duplicates(rng, tracks),
        "radar_checks": [
            (
                i,
                *rng.choice([*tracks, (-1, 0)])[:2],
                rng.choice([None, 0.0, -5.0, *range(40, 140, 7)]),
            )
            for i in range(300)
        ],
        "record_queue": _shuffle_with_duplicates(rng, _make_messages(rng)),
        "tracking_data": _make_records(rng),
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 50
    return rng.sample(rows, len(rows))


def _make_videos(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "",
        ".mp4",
        "a.mp4",
        "x/a.mp4",
        "a.MP4",
        "a.mp4 ",
        "a.v2.mp4",
        "d\\a.mp4",
        "a.mp4/",
        "🎥\n.mp4",
    ]
    names += ["a-1-of-1.mp4", "a.mp4.mp4", "x/.mp4", "100%s.mp4"]
    durations = [
        None,
        -1e300,
        0.0,
        0.9,
        1.0,
        59.9,
        120.0,
        120.9,
        121.0,
        240.9,
        500.0,
        501.5,
        1000.0,
        3333.3,
    ]
    return [
        (i, *pair, timestamp_at(rng.randrange(3)), i % 4)
        for i, pair in enumerate(product(names, durations))
    ]


def _make_segments(rng: random.Random) -> list[tuple]:
    names = [
        f"{recording}{outer}-of-{rng.choice([3, 3, 5])}-{inner}-of-{rng.choice([3, 3, 3, 2])}.mp4"
        for recording in ("", "cam-", "cam", "🎥 a\nb-", "x-1-of-2-y")
        for outer, inner in product((1, 2, 3), (1, 2, 3))
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]
    names += [
        "cam-1-of-3-4-of-3.mp4",
        "cam-9-of-5-1-of-1",
        "cam-0000000000000000000002-of-03-01-of-3.avi",
        "",
    ]
    names += [
        "cam-1-of-5.mp4",
        "cam-0-of-1-1-of-1-1-of-1-1-of-1.mp4",
        "cam-1-OF-1-1-of-1.mp4",
        "c-1-of-1-1-of-100000",
    ]
    names += [
        "c-99999999999999999999-of-1-1-of-1.mp4",
        "far-99999-of-1-99999-of-2-7-of-9.mp4",
        "c-١-of-1-1-of-1.mp4",
    ]
    rows = []
    for segment_id, name in enumerate(names):
        n_frames = rng.choice([None, 0, 1, 2, 6, 12, 12, 12, 30, 30, 30])
        failure_rate = rng.choice([0, 0, 0, 0.2, 0.2, 0.5, 1])
        failed = (
            [f for f in range(n_frames or 0, 0, -1) if rng.random() < failure_rate]
            if n_frames != 6
            else None
        )
        rows.append((segment_id, name, n_frames, failed))
    # Two multi-block segments; in the second, the failed frames cover a whole block and extend past both ends.
    rows.append((2**40, "long-1-of-1-1-of-2.mp4", 8200, [4090, 8192, 8193]))
    rows.append((-5, "long-1-of-1-2-of-2.mp4", 8210, list(range(4095, 8195))))
    return [
        (
            i,
            name,
            timestamp_at(days=rng.choice([0, 6, 6, 20])).date(),
            n,
            failed,
            timestamp_at(hours=rng.randrange(30)),
            rng.randrange(1, 5),
        )
        for i, name, n, failed in rows
    ]


def _make_boxes(rng: random.Random, segments: list[tuple], copies: int) -> list[tuple]:
    """Generate bounding boxes on a coarse grid, so that tied distances and distances of exactly 50 are common."""
    rows = []
    for segment_id, _, _, n_frames, *_ in [*segments, (999, "", None, 5)]:
        last_frame = n_frames or 3
        frames = (
            range(last_frame + 2)
            if last_frame < 100
            else [*range(1, 9), *range(4085, 4105), *range(8185, last_frame + 2)]
        )
        for frame_no in frames:
            centres = [
                (rng.randrange(-30, 91, 30), rng.randrange(380, 581, 20))
                for _ in range(rng.randrange(6))
            ]
            centres += [(900, 430 + frame_no % 3)] * (rng.random() < 0.97) + [
                (7, -1)
            ] * (frame_no % 5 == 0)
            centres += [(INT32_MAX - 99, (INT32_MAX - 99) * (-1) ** frame_no)] * (
                segment_id % 7 == 0
            )
            det_indices = rng.sample(range(-1, 40), len(centres) * copies)
            for det_idx, ((cx, cy), shift) in zip(
                det_indices, product(centres, range(copies))
            ):
                score = (
                    0.9
                    if cx == 900
                    else rng.choice([0.49, 0.5, 0.6, 0.7, 0.7, 0.9, 0.9, 1.0])
                )
                w, h = rng.choice([(28, 30), (28, 30), (28, 30), (29, 31), (0, 30)])
                box = (cx - w // 2 + 12 * shift, cy - h // 2, w, h)
                class_id = rng.choice([2, 2, 2, 7, 7, 0, 2**40])
                rows.append(
                    (segment_id, frame_no, det_idx, class_id, score, *box, frame_no % 3)
                )
    return [*rows, make_detection(0, -4, 0, 0, 0)]


def _make_tracks(rng: random.Random, segments: list[tuple]) -> list[tuple]:
    paths = []
    for segment_id in [row[0] for row in segments[::6]] + [999]:
        for _ in range(45):
            cx = rng.randrange(-40, 121, 20)
            cy = rng.randrange(400, 561, 10)
            direction = -1 if rng.random() < 0.1 else 1
            points = []
            for _ in range(rng.choice([1, 2, 3, 4, 4, 6, 9])):
                points.append((cx, cy))
                cx = cx + rng.choice([0, 0, 0, 20, -20])
                cy = cy + direction * rng.choice([0, 10, 20, 30])
            paths.append(
                (segment_id, make_path(*points, first_frame=rng.randrange(1, 15)))
            )

    first_segment_id = segments[0][0]
    chained_paths = [
        make_path((500, i), (500, i + 1), first_frame=100 + i) for i in range(20)
    ]
    fragmented_paths = [
        make_path((700, 10 * i), first_frame=200 + 3 * i) for i in range(12)
    ]
    stationary_paths = [
        make_path(
            *[(300 + i % span, 500) for i in range(n_stationary)],
            *[(0, 0)] * n_gap,
            *[(600, 450 + i // 15) for i in range(n_slow)],
        )
        for span, n_stationary, n_gap, n_slow in product(
            (11, 12), (124, 125, 140), (0, 3), (0, 400)
        )
    ]
    boundary_path = make_path(
        (52, 416), (52, 415), (197, 419), (15, 539), (14, 539), (INT32_MAX, -INT32_MAX)
    )
    edge_cases = [*chained_paths, *fragmented_paths, *stationary_paths, boundary_path]
    paths += [
        (first_segment_id, path) for path in rng.sample(edge_cases, len(edge_cases))
    ]
    return [
        (
            segment_id,
            i,
            rng.choice(VEHICLE_TYPES[:9]),
            rng.choice([None, *[path[-1][0] + 1] * 5, 1, 90]),
            path,
            rng.choice([1, 1, 2, 3, 4]),
        )
        for i, (segment_id, path) in enumerate(paths)
    ]


def _random_speed(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            0.0,
            80.0,
            80.1,
            90.0,
            130.0,
            250.0,
            1234.5,
            *[rng.randrange(700, 1100) / 10] * 24,
        ]
    )


def _make_records(rng: random.Random) -> list[tuple]:
    """Generate bursts of records around midnight, around hour boundaries and within the daylight saving gap."""
    centres = [
        timestamp_at(days=1),
        timestamp_at(days=1, hours=6),
        timestamp_at(days=6, hours=2, minutes=30),
        timestamp_at(days=6, hours=3),
        timestamp_at(days=15),
    ]
    times = [
        centre - (timestamp_at(rng.randrange(-150, 150)) - timestamp_at())
        for centre in centres
        for _ in range(300)
    ]
    cameras = [1, 1, 1, 2, 4]
    rows = [
        (
            rng.choice(VEHICLE_TYPES),
            rng.choice(DIRECTIONS),
            _random_speed(rng),
            time,
            rng.choice(cameras),
        )
        for time in times
    ]
    rows += [
        (
            "car",
            None,
            rng.choice([39.9, 40.0, 40.1]),
            timestamp_at(days=2, seconds=100 * i),
            3,
        )
        for i in range(-40, 40)
    ]
    rows += [
        ("car", "inbound", None, timestamp_at(days=3, seconds=3 * i), 9)
        for i in range(-5, 1210)
    ]
    rows += [
        ("truck", "outbound", 81.0, timestamp_at(days=4, seconds=s), 8)
        for s in (0, 21600, 43199, 86399)
    ]
    rows += rng.sample(rows, 100)
    rows_by_key = {
        (rng.choice([i] * 30 + [7, 2**40]), row[3]): row
        for i, row in enumerate(rng.sample(rows, len(rows)))
    }
    return [(record_id, *row) for (record_id, _), row in rows_by_key.items()]


def _make_messages(rng: random.Random) -> list[tuple]:
    times = [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    times += [
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        *(str(timestamp_at(431 * i)) for i in range(30)),
    ]
    times += [
        None,
        "",
        "2023-02-29 00:00:00",
        "2024-03-04 24:00:00",
        "2024-03-04 00:00:60",
        "2024-3-4 0:00:00",
    ]
    times += [
        "2024-03-04 00:00:00\n",
        " 2024-03-04 00:00:00",
        "2024-03-04T00:00:00",
        "２024-03-04 00:00:00",
    ]
    times += ["0000-01-01 00:00:00", "2024-03-04 00:00:00.5"]
    return [
        (
            3 * i,
            rng.randrange(12),
            rng.randrange(12),
            rng.choice([*VEHICLE_TYPES, "x" * 51]),
            rng.choice([*DIRECTIONS, "é" * 51]),
            _random_speed(rng),
            rng.choice(times),
            timestamp_at(hours=rng.randrange(200)),
            rng.randrange(3),
        )
        for i in range(400)
    ]


def _make_blob_image(rng: random.Random, height: int, width: int) -> np.ndarray:
    """Generate random colour patches that blur into separate, touching or interlocking regions."""
    patches = np.random.default_rng(rng.getrandbits(32)).integers(
        0, 230, (height // 5 + 1, width // 5 + 1, 3)
    )
    return patches.repeat(5, axis=0).repeat(5, axis=1)[:height, :width].astype(np.uint8)


def _frames(rng: random.Random) -> list[tuple]:
    rows = []
    for segment_id in range(6):
        for decode_idx in sorted(
            rng.sample([*range(12), *range(4090, 4102), INT32_MAX], 16)
        ):
            height, width = rng.choice(
                [(1, 1), (1, 20), (2, 3), (8, 1), (7, 8), (36, 40), (36, 40), (45, 70)]
            )
            pixels = _make_blob_image(rng, height, width).tobytes()
            malformed = [
                (0, 0, 3, b""),
                (height, width, 3, pixels[1:]),
                (height, width, 1, pixels),
            ]
            malformed += [
                (-height, -width, 3, pixels),
                (INT32_MAX, INT32_MAX, 3, pixels),
                (height, width, 3, b""),
            ]
            malformed += [(height, width, 3, None)] * (segment_id % 3)
            rows.append(
                (
                    segment_id,
                    decode_idx,
                    *rng.choice([(height, width, 3, pixels)] * 20 + malformed),
                )
            )
    return rows


def road(first_frame: int, n_frames: int) -> list[np.ndarray]:
    """Generate frames of a looping scene in which bright vehicles drive down the left side and up the right."""
    frames = np.zeros((n_frames, 48, 40, 3), np.uint8)
    for frame, frame_no in zip(frames, range(first_frame, first_frame + n_frames)):
        left_y = 20 + 2 * (frame_no % 13)
        right_y = 38 - 2 * (frame_no % 9)
        frame[left_y : left_y + 8, 3:13] = 240 * (frame_no % 13 < 10)
        frame[right_y - 5 : right_y + 8, 26:36] = 250 * (frame_no % 9 < 7)
    return list(frames)


def _make_media(rng: random.Random) -> list[tuple]:
    empty_frame = np.zeros((0, 5, 3), np.uint8)
    one_pixel_frames = [np.full((1, 1, 3), i % 100, np.uint8) for i in range(6030)]
    files = {
        "cam-1-of-2-1-of-3.mp4": encode_raw_video(road(0, 20)),
        "cam-1-of-2-1-of-3.copy.mp4": encode_raw_video(road(3, 20)),
        "cam-1-of-2-2-of-3.MKV": encode_raw_video(
            [*road(20, 10), empty_frame, *road(30, 15)]
        ),
        "cam-1-of-2-3-of-3.mp4": b"RAWV\x00",
        "cam-2-of-2-1-of-3.part": encode_raw_video(road(45, 30))
        + b"\x00\x09\x00\x09abc",
        "cam-2-of-2-2-of-3.mp4": b"not a video",
        "cam-2-of-2-3-of-3.avi": encode_raw_video(road(99, 27))[:-1],
        "_early 🎥-2-of-2-2-of-2.mov": encode_raw_video(road(5, 26)),
        "held/cam-1-of-2-1-of-3.mp4": encode_raw_video(road(7, 30)),
        "mixed-1-of-1-1-of-1.mp4": encode_raw_video(
            _make_blob_image(rng, *rng.choice([(2, 9), (30, 30)])) for _ in range(26)
        ),
        "untimed.mp4": encode_raw_video(road(0, 26)),
        "upload.mp4": encode_raw_video(one_pixel_frames),
        "again/upload.mp4": encode_raw_video([empty_frame, *one_pixel_frames[::-1]]),
        "exact.mp4": encode_raw_video(one_pixel_frames[:6024]),
        "lone.mp4": encode_raw_video(one_pixel_frames[:3024]),
        "brief.mp4": encode_raw_video(one_pixel_frames[:24]),
        ".mp4": encode_raw_video(one_pixel_frames[:25]),
        "empty-1-of-1-1-of-1.mp4": b"",
        "newline.mp4\n": b"RAWV",
        "kelvin.mKv": b"RAW",
    }
    return [
        (path, timestamp_at(hours=20 * rng.randrange(3)), len(content), content)
        for path, content in files.items()
    ]
