"""End-to-end CLI tests against the local filesystem."""

import os
from pathlib import Path

import pytest

from roadtally.cli import main
from roadtally.sources.database import embedded_database
from roadtally.sources.inputs import table_path
from roadtally.sources.tables import read_output
from tests import by_hand
from tests.awkward import road
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    encode_raw_video,
    sample_dir,
    write_table,
)

SMALLEST_SAMPLE_DIR = sample_dir("sf0.001")

pytestmark = pytest.mark.usefixtures("spark")


def test_streaming_segmented_upload_matches_unsegmented_tracking(spark, tmp_path):
    clip = encode_raw_video(road(0, 100))
    Path(tmp_path, "uploads").mkdir()
    Path(tmp_path, "uploads", "bridge.mp4").write_bytes(clip)
    duration_args = ["--stretch-s", "3", "--segment-s", "2"]
    export_args = ["--export", f"{tmp_path}/inbox"]
    main(
        [
            "cut-videos",
            f"{tmp_path}/uploads",
            f"{tmp_path}/store",
            "--nested",
            *export_args,
            *duration_args,
        ]
    )
    suffixes = ("1-of-2-1-of-2", "1-of-2-2-of-2", "2-of-2-1-of-1")
    assert sorted(os.listdir(tmp_path / "inbox")) == [
        f"bridge-{suffix}.mp4" for suffix in suffixes
    ]

    main(
        [
            "stream-folder",
            f"{tmp_path}/inbox",
            f"{tmp_path}/live",
            "--files-per-batch",
            "2",
            *duration_args,
        ]
    )
    expected = by_hand.expected_folder_records(
        [("bridge-1-of-1-1-of-1.mp4", timestamp_at(), len(clip), clip)]
    )
    main(["show", f"{tmp_path}/live/records", "--save", f"{tmp_path}/export"])
    records = spark.read.parquet(f"{tmp_path}/export")
    assert_same_rows(
        records.selectExpr("vehicle_type", "direction", "speed", "second(timestamp)"),
        [(*fields, timestamp.second) for _, _, *fields, timestamp in expected],
    )
    main(
        [
            "count-by-direction",
            f"{tmp_path}/live/records",
            "--save",
            f"{tmp_path}/counts",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts"), records.groupBy("direction").count()
    )


def test_export_accepts_relative_paths_and_writes_each_segment_once(
    tmp_path, output, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    Path("uploads").mkdir()
    mtimes_by_run = []
    for name in ("a", "b"):
        Path(f"uploads/{name}.mp4").write_bytes(encode_raw_video(road(0, 25)))
        main(["cut-videos", "uploads", output, "--export", "in box"])
        mtimes_by_run.append(
            {path.name: path.stat().st_mtime_ns for path in Path("in box").iterdir()}
        )
    assert (
        sorted(mtimes_by_run[1]) == ["a-1-of-1.mp4", "b-1-of-1.mp4"]
        and mtimes_by_run[0].items() < mtimes_by_run[1].items()
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("process-folder", "records"),
        ("process-versions", "records"),
        ("uploads-to-reports", "count_over_limit"),
        ("violation-clips", "clips"),
        ("extract-frames", "decoded"),
    ],
)
def test_folder_commands_write_output_table(spark, tmp_path, output, command, table):
    Path(tmp_path, "inbox").mkdir()
    Path(tmp_path, "inbox", "bridge-1-of-1-1-of-1.mp4").write_bytes(
        encode_raw_video(road(0, 30))
    )
    Path(tmp_path, "inbox", "notes.txt").write_text("no video")
    main([*command.split(), f"{tmp_path}/inbox", output])
    assert spark.read.parquet(f"{output}/{table}").count()


def test_reports_read_tracking_output_from_parquet_and_database(
    spark, output, capsys, monkeypatch
):
    main(
        [
            "detections-to-speed-report",
            table_path(SMALLEST_SAMPLE_DIR, "detections"),
            table_path(SMALLEST_SAMPLE_DIR, "segments"),
            output,
        ]
    )
    n_vehicles = (
        spark.read.parquet(f"{output}/records")
        .filter("vehicle_type != 'unknown'")
        .count()
    )
    assert list(Path(output).glob("speed_log/part-*.txt"))

    with embedded_database(spark) as database:
        monkeypatch.setenv("ROADTALLY_JDBC_URL", database.url)
        main(["load-database", f"{output}/records"])
        for source in (f"{output}/records", "database"):
            main(
                ["count-over-limit", source, "--car-limit", "-1", "--truck-limit", "-1"]
            )
            assert capsys.readouterr().out == f"total_exceeded\n{n_vehicles}\n"


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("ingest-uploads", "videos", "segments"),
        ("detect-objects", "frames", "detections"),
        ("detections-to-records", "detections segments", "records"),
        ("rezone-records", "detections segments", "records"),
        ("store-records", "record_queue", "records"),
        ("avg-speed-report", "tracking_data", "speed_log"),
        ("daily-summary", "tracking_data", "daily_summary"),
        ("clean-records", "tracking_data", "clean_records"),
        ("merge-catalog", "segments", "catalog"),
        ("apply-deliveries", "segments tracks", "records"),
        ("merge-corrections", "record_queue", "records"),
        ("refresh-totals", "tracking_data record_queue", "slot_totals"),
        ("stream-detections", "detections segments", "records"),
        ("stream-intake", "segments", "accepted"),
        ("stream-records", "record_queue", "records"),
        ("stream-alerts", "tracks segments", "alerts"),
        ("stream-traffic", "tracking_data", "windows"),
        ("stream-violations", "tracking_data", "warnings"),
        ("stream-report", "tracking_data", "report"),
        ("stream-platoons", "tracking_data", "platoons"),
    ],
)
def test_table_commands_write_output_table(output, command, inputs, table):
    main(
        [
            command,
            *(table_path(SMALLEST_SAMPLE_DIR, name) for name in inputs.split()),
            output,
        ]
    )
    assert list(Path(output, table).rglob("part-*"))


@pytest.mark.parametrize("report", ["count_by_direction", "count_by_time_of_day"])
def test_report_command_matches_query_with_same_name(spark, tmp_path, report):
    main(
        [
            report.replace("_", "-"),
            table_path(SMALLEST_SAMPLE_DIR, "tracking_data"),
            "--save",
            f"{tmp_path}/command",
        ]
    )
    main(["query", report, SMALLEST_SAMPLE_DIR, "--save", f"{tmp_path}/query"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/command"),
        spark.read.parquet(f"{tmp_path}/query"),
    )


def test_stream_reads_append_only_table_but_rejects_table_with_updates(spark, tmp_path):
    queue_path = table_path(SMALLEST_SAMPLE_DIR, "record_queue")
    main(["stream-records", queue_path, f"{tmp_path}/facts"])
    main(["stream-report", f"{tmp_path}/facts/records", f"{tmp_path}/live"])
    total_df = (
        read_output(spark, f"{tmp_path}/live/report").groupBy().sum("total_count")
    )
    assert_same_rows(
        total_df, [(read_output(spark, f"{tmp_path}/facts/records").count(),)]
    )

    main(["merge-corrections", queue_path, f"{tmp_path}/corrected"])
    with pytest.raises(ValueError, match="revises its rows"):
        main(["stream-report", f"{tmp_path}/corrected/records", f"{tmp_path}/other"])


def test_prints_reports_without_truncation(tmp_path, capsys):
    records = [(i, "car", f"{i:0120}", 1.0, timestamp_at(), 1) for i in range(1500)]
    write_table(f"{tmp_path}/records.parquet", "tracking_data", records)
    main(["count-by-time-of-day", f"{tmp_path}/records.parquet"])
    assert capsys.readouterr().out.splitlines()[1:] == [
        f"00:00:00\t{row[2]}\t1" for row in records
    ]


def test_reads_class_names_from_detector_label_file(spark, tmp_path, output):
    Path(tmp_path, "classes.txt").write_text("person\n\n auto \n")
    input_paths = (
        table_path(SMALLEST_SAMPLE_DIR, name) for name in ("detections", "segments")
    )
    main(["traffic-by-class", *input_paths, f"{tmp_path}/classes.txt", output])
    cars = read_output(spark, f"{output}/records").filter("vehicle_type = 'car'")
    assert_same_rows(cars.select("class_id", "class_name").distinct(), [(2, "auto")])


def test_process_footage_requires_model(tmp_path, output):
    with pytest.raises(SystemExit, match="--model"):
        main(["process-footage", str(tmp_path), output])


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "How many vehicles went in each direction." in capsys.readouterr().out
