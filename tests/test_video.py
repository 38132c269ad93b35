"""Compare the video jobs with per-pixel reference implementations."""

import math
from collections import defaultdict
from itertools import groupby, product, takewhile

import numpy as np
import pyarrow as pa
import pytest

from roadtally import Settings
from roadtally.operators.footage import detect_in_files, few_files_at_a_time
from roadtally.operators.frames import detect_in_frames, preprocess_frames
from roadtally.plans import footage, frames, ingest
from roadtally.queries import streams, uploads, video
from roadtally.sources.folders import read_folder
from roadtally.sources.inputs import load
from roadtally.sources.tables import read_output
from roadtally.vision import Vision
from roadtally.vision.codecs import RawCodec
from roadtally.vision.detectors import BrightRegionDetector, make_batch_detector
from roadtally.vision.guarded import FrameReader
from tests import by_hand
from tests.awkward import road
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    timestamp_at,
    encode_raw_video,
    read_rows,
    collect_rows,
    table,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def media(spark, **files: bytes):
    return table(
        spark,
        "media",
        [
            (path, timestamp_at(), len(content), content)
            for path, content in files.items()
        ],
    )


def iter_preprocessed_frames(data_dir: str):
    """Yield ``(segment_id, frame_no, image)`` for every valid frame, after preprocessing."""
    sorted_rows = sorted(set(read_rows(data_dir, "frames")), key=lambda row: row[:2])
    for segment_id, rows in groupby(sorted_rows, lambda row: row[0]):
        decoded_rows = [
            row for row in takewhile(lambda row: row[5] is not None, rows) if row[5]
        ]
        for frame_no, (_, _, height, width, channels, data) in enumerate(
            decoded_rows, 1
        ):
            if (
                channels == 3
                and min(height, width) > 0
                and len(data) == height * width * 3
            ):
                yield segment_id, frame_no, by_hand.preprocess_frame(
                    np.frombuffer(data, np.uint8).reshape(height, width, 3)
                )


def test_frame_extract(spark, data_dir):
    expected = [
        (path, frame_no, *frame.shape[:2], frame.tobytes())
        for path, _, _, content in read_rows(data_dir, "media")
        for frame_no, frame in enumerate(by_hand.decode(content) or [], 1)
    ]
    assert_same_rows(video.frame_extract(spark, data_dir), expected)


def test_frame_preprocess(spark, data_dir):
    expected = [
        (*key, *image.shape, image.repeat(3).tobytes())
        for *key, image in iter_preprocessed_frames(data_dir)
    ]
    assert_same_rows(video.frame_preprocess(spark, data_dir), expected)


@pytest.mark.parametrize(
    "operator", [preprocess_frames, lambda df: detect_in_frames(df).segments]
)
def test_frame_operators_limit_input_and_output_arrow_batch_size(
    spark, monkeypatch, operator
):
    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 3 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: map(check_batch_size, func(map(check_batch_size, batches))),
            schema,
        )

    columns = [
        "id AS segment_id",
        "0 AS decode_idx",
        "100 AS height",
        "100 AS width",
        "3 AS channels",
    ]
    n_frames = 200 * spark.sparkContext.defaultParallelism
    frames_df = (
        spark.newSession()
        .range(n_frames)
        .selectExpr(*columns, "binary(repeat('a', 30000)) AS data")
    )
    map_in_arrow = type(frames_df).mapInArrow
    monkeypatch.setattr(type(frames_df), "mapInArrow", checked_map_in_arrow)
    assert_same_rows(
        operator(frames_df).select("segment_id"), [(i,) for i in range(n_frames)]
    )


def test_detect_objects(spark, data_dir):
    expected = [
        (*key, det_idx, *box)
        for *key, image in iter_preprocessed_frames(data_dir)
        for det_idx, box in enumerate(by_hand.detect_bright_regions(image))
    ]
    assert expected
    assert_same_rows(video.detect_objects(spark, data_dir), expected)


def test_process_video_folder(spark, data_dir):
    expected = by_hand.expected_folder_records(read_rows(data_dir, "media"))
    assert expected
    assert_same_rows(video.process_video_folder(spark, data_dir), expected)


def test_process_video_arrivals(spark, data_dir):
    expected = by_hand.expected_arrival_records(read_rows(data_dir, "media"))
    assert expected
    assert_same_rows(streams.process_video_arrivals(spark, data_dir), expected)


def build_expected_segments(data_dir: str) -> list[tuple]:
    """Return each stored segment's name, upload path, part, total parts, frame count, content and modification time."""
    segments_by_name = {}
    for path, modified_at, _, content in sorted(
        read_rows(data_dir, "media"), key=lambda row: (row[1], row[0])
    ):
        decoded_frames = (path.endswith(".mp4") and by_hand.decode(content)) or []
        duration_s = len(decoded_frames) // 25
        n_parts = math.ceil(duration_s / 120)
        for part in range(1, n_parts + 1):
            segment_frames = decoded_frames[3000 * (part - 1) :][
                : 25 * duration_s if n_parts == 1 else 3000
            ]
            name = f"{path.split('/')[-1][:-4]}-{part}-of-{n_parts}.mp4"
            segments_by_name[name] = (
                name,
                path,
                part,
                n_parts,
                len(segment_frames),
                encode_raw_video(segment_frames),
                modified_at,
            )
    return list(segments_by_name.values())


def test_cut_video_files(spark, data_dir):
    assert_same_rows(
        uploads.cut_video_files(spark, data_dir),
        [row[:-1] for row in build_expected_segments(data_dir)],
    )


def test_uploads_to_reports(spark, data_dir):
    rows_by_interval = defaultdict(list)
    segments = [
        (name, modified_at, 0, content)
        for name, *_, content, modified_at in build_expected_segments(data_dir)
    ]
    for (
        *_,
        vehicle_type,
        direction,
        speed,
        timestamp,
    ) in by_hand.expected_arrival_records(segments):
        is_speeding = speed > {"car": 90, "truck": 80}.get(vehicle_type, math.inf)
        rows_by_interval[
            direction, f"{timestamp:%H}:{timestamp.minute // 5 * 5:02}:00"
        ].append((1, is_speeding, speed >= 130, speed))
    totals = {
        key: [sum(column) for column in zip(*rows)]
        for key, rows in rows_by_interval.items()
    }
    expected = [
        (*key, n, n_speeding, n_alerts, speed_sum / n)
        for key, (n, n_speeding, n_alerts, speed_sum) in totals.items()
    ]
    assert expected
    assert_same_rows(
        video.uploads_to_reports(spark, data_dir).drop("interval_index", "line"),
        expected,
    )


def test_video_jobs_limit_input_arrow_batch_size(spark, monkeypatch, output):
    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 3 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    session = spark.newSession()
    n_files = 8 * spark.sparkContext.defaultParallelism
    clip = encode_raw_video(np.zeros((3, 250, 250, 3), np.uint8))
    # The corrupt content is synthetic test data.
    invalid_rows = [
        (None, timestamp_at(), 0, clip),
        ("null.mp4", timestamp_at(), 0, None),
        ("empty.mp4", timestamp_at(), 0, b""),
        ("bad.mp4", timestamp_at(), 1, b"?"),
    ]
    files = table(
        session,
        "media",
        [
            *invalid_rows,
            *((f"cam{i}-1-of-1.mp4", timestamp_at(), 0, clip) for i in range(n_files)),
        ],
    )
    map_in_arrow = type(files).mapInArrow
    monkeypatch.setattr(type(files), "mapInArrow", checked_map_in_arrow)
    stored_segments = ingest.cut_video_files(
        files, output, settings=Settings(fps=1, segment_s=1)
    )
    result = detect_in_files(
        stored_segments.selectExpr("segment_name AS path", "modified_at", "content")
    )
    expected = [
        (f"cam{i}-1-of-1-{part}-of-3.mp4", 1)
        for i in range(n_files)
        for part in (1, 2, 3)
    ]
    assert_same_rows(result.segments.select("segment_id", "n_frames"), expected)
    assert (
        collect_rows(read_output(session, f"{output}/rejects").select("reject_reason"))
        == [("unreadable",)] * 3
    )


def test_batch_size_overrides_are_reverted_on_exit_and_respect_session_config(spark):
    batch_rows_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    session.conf.set(batch_bytes_key, "5m")
    with pytest.raises(SimulatedCrash), few_files_at_a_time(session):
        assert [
            session.conf.get(key, None) for key in (batch_rows_key, batch_bytes_key)
        ] == ["16", "5m"]
        raise SimulatedCrash
    assert [
        session.conf.get(key, None) for key in (batch_rows_key, batch_bytes_key)
    ] == [None, "5m"]


def test_reprocess_overwritten_videos(spark, data_dir):
    writes = sorted(read_rows(data_dir, "media"), key=lambda row: (row[1], row[0]))
    latest_by_name = {row[0].split("/")[-1]: row for row in writes}
    records = by_hand.expected_folder_records(
        [(name, *row[1:]) for name, row in latest_by_name.items()]
    )
    expected = [
        (name, track_id, *latest_by_name[name][:2], *measures)
        for name, track_id, *measures in records
    ]
    assert_same_rows(video.reprocess_overwritten_videos(spark, data_dir), expected)


def test_violation_clips(spark, data_dir):
    def draw_box(frame: np.ndarray, cx: int, cy: int) -> np.ndarray:
        frame, (height, width, _) = frame.copy(), frame.shape
        rows = range((cy - 25) * height // 720, (cy + 25) * height // 720 + 1)
        columns = range((cx - 25) * width // 1280, (cx + 25) * width // 1280 + 1)
        for row, column in product(rows, columns):
            if (
                0 <= row < height
                and 0 <= column < width
                and not (row in rows[2:-2] and column in columns[2:-2])
            ):
                frame[row, column] = 0, 255, 0
        return frame

    files, expected = read_rows(data_dir, "media"), []
    content_by_path = {row[0]: row[3] for row in files}
    for (
        path,
        track_id,
        vehicle_type,
        _,
        speed,
        timestamp,
    ) in by_hand.expected_folder_records(files):
        if speed >= 130 or speed > {"car": 90, "truck": 80}.get(vehicle_type, math.inf):
            tracker = by_hand.ReferenceTracker()
            tracker.watch(path, content_by_path[path])
            (_, first_frame, _), points = (
                tracker.tracks[track_id].origin,
                tracker.tracks[track_id].points,
            )
            clip = [
                draw_box(frame, *point)
                for frame, point in zip(
                    by_hand.decode(content_by_path[path])[first_frame - 1 :], points
                )
            ]
            expected.append(
                (
                    path,
                    track_id,
                    vehicle_type,
                    speed,
                    timestamp,
                    first_frame,
                    first_frame + len(clip) - 1,
                    encode_raw_video(clip),
                )
            )
    assert expected
    assert_same_rows(video.violation_clips(spark, data_dir), expected)


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (9, 1), (12, 17)])
@pytest.mark.parametrize("brightest", [100, 200, 256])
def test_bright_region_detector_matches_flood_fill_on_noise(shape, brightest):
    images = (
        np.random.default_rng(0).integers(0, brightest, (20, *shape)).astype(np.uint8)
    )
    expected = [
        (i, *box)
        for i, image in enumerate(images)
        for box in by_hand.detect_bright_regions(image, min_score=0)
    ]
    assert list(zip(*BrightRegionDetector()(images))) == expected


# The corrupt trailing bytes are synthetic test data.
@pytest.mark.parametrize(
    ("ending", "problem"),
    [(b"", None), (b"\0", "cut_off"), (b"\0\2\0\3abc", "cut_off")],
)
def test_raw_codec_reads_consecutive_same_size_frames_in_batches(ending, problem):
    sizes = (
        [(2, 3)] * 600 + [(3, 2), (0, 0), (0, 0), (0, 5), (3, 2), (1, 1)] + [(2, 3)] * 7
    )
    images = [
        np.random.default_rng(i).integers(0, 256, (*size, 3), np.uint8)
        for i, size in enumerate(sizes)
    ]
    codec = RawCodec(fps=10)
    content = encode_raw_video(images) + ending
    non_empty_images = [image for image in images if image.size]
    reader = FrameReader(codec.decode, content)
    assert (
        encode_raw_video(reader) == encode_raw_video(non_empty_images)
        and reader.problem == problem
    )
    assert codec.duration_s(content) == 61
    expected_clips = [
        non_empty_images[:10],
        non_empty_images[250:270],
        non_empty_images[590:],
        [],
    ]
    assert list(codec.cut(content, [(0, 1), (25, 2), (59, 5), (64, 1)])) == [
        (len(c), encode_raw_video(c)) for c in expected_clips
    ]
    assert len(list(codec._whole_frames(content))) < 10


def test_corrupt_files_are_reported_with_reasons(spark, output):
    # The corrupt content is synthetic test data.
    files = media(
        spark,
        good=encode_raw_video(road(0, 2)),
        short=encode_raw_video(road(0, 2))[:-1],
        bare=b"RAWV\0",
        text=b"hello",
    )
    assert frames.extract_frames(files, output).count() == 3
    assert_same_rows(
        spark.read.parquet(f"{output}/problems").drop("edition"),
        [("short", "cut_off"), ("bare", "cut_off"), ("text", "unreadable")],
    )


def test_detector_error_skips_only_the_failing_frame(spark):
    def detect(image):
        if image[0, 0] == 13:
            raise RuntimeError("unlucky frame")
        return [(5, 0.4, 0, 0, 1, 1), (7, 0.8, image[0, 0], 2, 3, 4)]

    frame_specs = [(10, 12), (13, 12), (20, 11), (30, 12)]
    rows = [
        (1, i, 2, 2, 3, bytes([value] * size))
        for i, (value, size) in enumerate(frame_specs)
    ]
    result = detect_in_frames(
        table(spark, "frames", rows),
        Vision(load_detector=lambda: make_batch_detector(detect)),
    )
    assert_same_rows(
        result.detections,
        [(1, 1, 0, 7, 0.8, 10, 2, 3, 4), (1, 4, 0, 7, 0.8, 30, 2, 3, 4)],
    )
    assert collect_rows(result.segments) == [(1, 4, [2, 3])]


def test_folder_job_supports_custom_decoder_and_detector_and_can_be_rerun(
    spark, output
):
    def decode(content: bytes):
        """Decode each byte as a single-pixel frame."""
        if not content:
            raise ValueError("nothing to read")
        return [np.full((1, 1, 3), value, np.uint8) for value in content]

    def detect(image):
        if image[0, 0] == 255:
            raise RuntimeError("dazzled")
        return [(7, 1.0, 100, 400 + int(image[0, 0]), 0, 0)] if image[0, 0] else []

    vision = Vision(decode, lambda: make_batch_detector(detect))
    fast_video = {"a-1-of-1-2-of-2.mp4": bytes([150, 140, 255, 130, 120, 109, 0])}
    invalid_files = {
        "b-1-of-1-1-of-1.mp4": b"",
        "untimed.mp4": b"\1",
        "notes-1-of-1-1-of-1.txt": b"\1",
    }
    slow_video = {"c-1-of-1-1-of-1.AVI": bytes([110, 120, 130, 140, 150, 0])}
    footage.process_video_folder(
        media(spark, **fast_video, **invalid_files), output, vision
    )
    records = footage.process_video_folder(
        media(spark, **fast_video, **invalid_files, **slow_video), output, vision
    )

    expected = [
        (*fast_video, 0, "truck", "outbound", 132.8, timestamp_at(120)),
        (*slow_video, 0, "truck", "inbound", 64.8, timestamp_at()),
    ]
    assert_same_rows(records, expected)
    assert_same_rows(
        read_output(spark, f"{output}/rejects").drop("file_name"),
        [("b-1-of-1-1-of-1.mp4", "unread"), ("untimed.mp4", "untimed_name")],
    )
    assert collect_rows(spark.read.parquet(f"{output}/alerts").select("message")) == [
        ("Speed Alert: Vehicle 0 (truck) detected with speed 132.80 km/h.",)
    ]


def test_missing_decoder_executable_fails_job_instead_of_rejecting_files(spark, output):
    def decode(_content: bytes):
        raise FileNotFoundError("no decoder installed")

    with pytest.raises(Exception, match="no decoder installed"):
        frames.extract_frames(media(spark, clip=b"RAWV"), output, Vision(decode))


def test_cut_video_files_is_idempotent_and_preserves_rejects(spark, data_dirs, output):
    files = load(spark, data_dirs["awkward"], "media")
    first_run_rows = collect_rows(ingest.cut_video_files(files, output))
    assert_same_rows(ingest.cut_video_files(files, output), first_run_rows)
    assert collect_rows(
        spark.read.parquet(f"{output}/segments").select("batch").distinct()
    ) == [(0,)]

    reasons = collect_rows(
        spark.read.parquet(f"{output}/rejects").select("path", "reject_reason")
    )
    assert len(reasons) == len(dict(reasons))
    assert {
        ("cam-2-of-2-2-of-3.mp4", "unreadable"),
        ("cam-1-of-2-2-of-3.MKV", "not_mp4"),
    } <= set(reasons)


def test_cutting_files_on_disk_matches_loaded_files_and_parallelises_long_videos(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    long_video = encode_raw_video(
        np.full((1, 1, 3), i % 251, np.uint8) for i in range(11_000)
    )
    input_dir.mkdir()
    (input_dir / "long day.mp4").write_bytes(long_video)
    (input_dir / "broken.mp4").write_bytes(b"made up for the test")
    from_disk, from_memory = (
        ingest.cut_video_files(
            files, f"{tmp_path}/{i}", None, Settings(fps=1), nested=True
        ).drop("modified_at")
        for i, files in enumerate(
            [
                read_folder(spark, str(input_dir)),
                media(spark, **{"long day.mp4": long_video}),
            ]
        )
    )
    assert_same_rows(from_disk, from_memory)
    assert collect_rows(from_disk.groupBy().sum("n_frames")) == [(11_000,)]
    assert from_disk.selectExpr("input_file_name()").distinct().count() > 1
