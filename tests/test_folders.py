"""Test video jobs on real folders with edge-case names, reruns and overwritten files. Corrupt content is synthetic."""

import datetime as dt
import os
import re
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from roadtally import Settings
from roadtally.analytics.reports import count_by_direction
from roadtally.operators.measuring import MEASURE_COLUMNS
from roadtally.plans import footage, ingest
from roadtally.sources.folders import load_content, read_folder
from roadtally.sources.tables import read_output
from roadtally.streaming.tracking import watch_folder
from roadtally.vision import STUB_VISION, Vision
from roadtally.vision.codecs import RawCodec
from tests import awkward, by_hand
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    crash_at,
    list_files,
    explain_plan,
    encode_raw_video,
    collect_rows,
    table,
)

CLIP = encode_raw_video(awkward.road(0, 30))
CLIP_NAME = "cam-1-of-1-1-of-1.mp4"


def file(
    path: str, content: bytes = CLIP, modified_at: dt.datetime = timestamp_at()
) -> tuple:
    return path, modified_at, len(content), content


EDGE_CASE_FILES = [
    *(
        file(prefix + CLIP_NAME)
        for prefix in ("_", ".", "08:00 ", "100%20 [a]*", "day=1/")
    ),
    file(f"empty {CLIP_NAME}", b""),
    file("untimed.mp4"),
]


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that writes ``media`` rows as files to an input folder and returns the folder's path."""

    def write_files(*files: tuple) -> str:
        for path, modified_at, _, content in files:
            target = tmp_path / "inbox" / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(content)
            mtime = modified_at.replace(
                tzinfo=ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
            ).timestamp()
            os.utime(target, (mtime, mtime))
        return f"{tmp_path}/inbox"

    return write_files


def test_edge_case_files_are_processed_or_rejected(spark, inbox, output):
    files = read_folder(spark, inbox(*EDGE_CASE_FILES))
    records = footage.process_video_folder(
        files, output, settings=Settings(camera_id=7)
    )
    assert_same_rows(records, by_hand.expected_folder_records(EDGE_CASE_FILES))
    assert records.select("path").distinct().count() == 4
    assert_same_rows(
        read_output(spark, f"{output}/rejects").drop("file_name"),
        [(f"empty {CLIP_NAME}", "unread"), ("untimed.mp4", "untimed_name")],
    )
    assert collect_rows(
        read_output(spark, f"{output}/records").select("camera_id").distinct()
    ) == [(7,)]


def test_watcher_processes_each_file_exactly_once_after_crash(spark, inbox, output):
    folder = inbox(*EDGE_CASE_FILES)
    with crash_at("records"):
        watch_folder(spark, folder, output).drain()
    later_file = file(f"later {CLIP_NAME}", modified_at=timestamp_at(1))
    assert_same_rows(
        watch_folder(spark, inbox(later_file), output).drain(),
        by_hand.expected_arrival_records([*EDGE_CASE_FILES, later_file]),
    )
    assert read_output(spark, f"{output}/rejects").count() == 2

    last_file = file(f"last {CLIP_NAME}", modified_at=timestamp_at(2))
    records = watch_folder(spark, inbox(last_file), output).drain()
    assert_same_rows(
        records,
        by_hand.expected_arrival_records([*EDGE_CASE_FILES, later_file, last_file]),
    )


def test_rerun_recovers_from_detector_failure_and_truncated_file(spark, inbox, output):
    def run_job(content: bytes, vision: Vision = STUB_VISION):
        files = read_folder(spark, inbox(file(CLIP_NAME, content)))
        return footage.process_video_folder(
            files, output, vision, Settings(alert_kmh=0)
        )

    def raise_error(_input):
        raise RuntimeError("out of order")

    truncated_clip = CLIP[: len(CLIP) // 2]
    assert run_job(truncated_clip, Vision(load_detector=lambda: raise_error)).isEmpty()
    assert collect_rows(read_output(spark, f"{output}/rejects")) == [
        (CLIP_NAME, CLIP_NAME, "detector_failed")
    ]
    for content in (truncated_clip, CLIP):
        assert_same_rows(
            run_job(content),
            by_hand.expected_folder_records([file(CLIP_NAME, content)]),
        )
    assert read_output(spark, f"{output}/rejects").isEmpty()
    assert_same_rows(
        read_output(spark, f"{output}/alerts").drop("message"),
        read_output(spark, f"{output}/records"),
    )

    files_before = list_files(output)
    run_job(CLIP, Vision(decode=raise_error))
    assert list_files(output) == files_before


def test_video_bytes_are_not_shuffled_even_with_broadcast_disabled(
    spark, inbox, output, monkeypatch
):
    df_class, captured_dfs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: captured_dfs.append(df) or map_in_arrow(df, *args),
    )
    monkeypatch.setattr("roadtally.cluster.BROADCAST_BYTES", 0)

    ingest.cut_video_files(read_folder(spark, inbox(file(CLIP_NAME))), f"{output}/cut")
    assert all(dict(df.dtypes).get("content") != "binary" for df in captured_dfs)
    captured_dfs.clear()
    for names in ([CLIP_NAME, f"old/{CLIP_NAME}"], [CLIP_NAME, f"new {CLIP_NAME}"]):
        footage.process_video_folder(table(spark, "media", map(file, names)), output)
        ingest.cut_video_files(
            table(spark, "media", map(file, names)), f"{output}/from table"
        )
    content_plans = [explain_plan(df) for df in captured_dfs if "content" in df.columns]
    assert content_plans and not any(
        re.search(r"Exchange\nInput .*content", plan) for plan in content_plans
    )


def test_newer_upload_overwrites_only_matching_segment_names(spark, output):
    frames = [np.zeros((1, 1, 3), np.uint8)] * 8
    uploads = table(
        spark,
        "media",
        [
            file("a/x.mp4", encode_raw_video(frames)),
            file("b/x.mp4", encode_raw_video(frames[:5]), timestamp_at(1)),
        ],
    )
    segments = ingest.cut_video_files(
        uploads, output, None, Settings(fps=1, stretch_s=4, segment_s=2), nested=True
    )
    newer = [
        (f"x-{suffix}.mp4", "b/x.mp4")
        for suffix in ("1-of-2-1-of-2", "1-of-2-2-of-2", "2-of-2-1-of-1")
    ]
    older = [
        (f"x-{suffix}.mp4", "a/x.mp4") for suffix in ("2-of-2-1-of-2", "2-of-2-2-of-2")
    ]
    assert_same_rows(segments.select("segment_name", "path"), newer + older)


def test_every_file_in_mixed_folder_is_processed_or_rejected(spark, inbox, output):
    clip = encode_raw_video(awkward.road(0, 50))
    folder = inbox(
        file("held/upload.mp4", clip),
        file(f"held/{CLIP_NAME}", clip),
        file("notes-1-of-1-1-of-1.txt"),
    )
    records = footage.process_footage(
        read_folder(spark, folder, True), output, RawCodec(), STUB_VISION
    )
    measurements = [
        row[1:] for row in by_hand.expected_folder_records([file(CLIP_NAME, clip)])
    ]
    paths = ("upload-1-of-1-1-of-1.mp4", f"held/{CLIP_NAME}")
    assert_same_rows(records, [(path, *row) for path in paths for row in measurements])
    assert collect_rows(
        read_output(spark, f"{output}/cut/rejects").select("reject_reason")
    ) == [("not_mp4",)]


def test_rerun_on_updated_uploads_replaces_records_and_reports(spark, inbox, output):
    other_clip = encode_raw_video(awkward.road(5, 25))
    for content, day in ((encode_raw_video(awkward.road(0, 50)), 0), (other_clip, 1)):
        folder = inbox(
            file("a-1-of-1.mp4", content, timestamp_at(days=day)),
            file("b-1-of-1.mp4", other_clip),
            file("untimed.mp4"),
        )
        records = footage.uploads_to_reports(read_folder(spark, folder), output)
    final_files = [
        file("a-1-of-1-1-of-1.mp4", other_clip, timestamp_at(days=1)),
        file("b-1-of-1-1-of-1.mp4", other_clip),
    ]
    assert_same_rows(
        records.select("segment_id", "first_frame", "det_idx", *MEASURE_COLUMNS),
        by_hand.expected_arrival_records(final_files),
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/count_by_direction"), count_by_direction(records)
    )
    assert spark.read.text(f"{output}/speed_log").count() == 2
    assert collect_rows(read_output(spark, f"{output}/rejects")) == [
        ("untimed-1-of-1.mp4", "untimed_name")
    ]


def test_violation_clips_are_not_duplicated_after_crash(spark, inbox, output):
    files = read_folder(spark, Path(inbox(file(f"50% {CLIP_NAME}"))).as_uri())
    with crash_at("searched"):
        footage.violation_clips(files, output)
    first_run_clips = collect_rows(read_output(spark, f"{output}/clips"))
    assert first_run_clips
    assert_same_rows(footage.violation_clips(files, output), first_run_clips)


def test_missing_file_loads_as_empty_but_missing_mount_raises(tmp_path):
    assert load_content(f"{tmp_path}/gone.mp4") == b""
    with pytest.raises(FileNotFoundError):
        load_content(f"{tmp_path}/unmounted/clip.mp4")
