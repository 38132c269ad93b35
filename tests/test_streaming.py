"""Compare streaming and batch results across multiple micro-batches, late data, restarts and a crash."""

import random
from unittest import mock

import pytest

from roadtally import Settings
from roadtally.operators import recordings
from roadtally.operators.measuring import MEASURE_COLUMNS
from roadtally.queries.catalog import QUERIES
from roadtally.sources.database import read_records
from roadtally.sources.inputs import load, stream_input, table_path
from roadtally.sources.schemas import SCHEMAS
from roadtally.sources.tables import AppendTable
from roadtally.streaming.intake import ingest_segments
from roadtally.streaming.platoons import platoons
from roadtally.streaming.records import stream_queue_to_records, stream_track_alerts
from roadtally.streaming.tracking import (
    RecordingTracker,
    track_deliveries,
    track_video_arrivals,
)
from roadtally.streaming.windows import (
    sliding_violations,
    time_of_day_report,
    window_traffic,
)
from tests import awkward, by_hand
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_detection,
    crash_at,
    explain_plan,
    collect_rows,
    run_sql,
    segment,
    table,
    write_table,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Write rows in three batches, restarting the job for each. If ``crash_table`` is set, the second run crashes once."""

    def run_in_batches(
        table_name: str,
        rows: list[tuple],
        job,
        crash_table: str | None = None,
        after_writing: bool = False,
    ):
        input_dir = f"{tmp_path}/inbox"
        batch_size = len(rows) // 3 + 1
        for batch_id in range(3):
            write_table(
                f"{input_dir}/{batch_id}.parquet",
                table_name,
                rows[batch_id * batch_size : (batch_id + 1) * batch_size],
            )
            if batch_id == 1 and crash_table:
                with crash_at(crash_table, after_writing):
                    job(stream_input(spark, table_name, input_dir)).drain()
            result = job(stream_input(spark, table_name, input_dir)).drain()
        return result

    return run_in_batches


@pytest.fixture
def expected(data_dirs):
    return lambda query: run_sql(QUERIES[query].sql, data_dirs["awkward"])


def get_shuffled_rows(table_name: str) -> list[tuple]:
    rows = awkward.tables()[table_name]
    return random.Random(3).sample(rows, len(rows))


def get_segments_in_arrival_order() -> list[tuple]:
    return sorted(awkward.tables()["segments"], key=lambda row: (row[5], row[0]))


@pytest.mark.parametrize(
    ("query", "job", "crash_table"),
    [
        ("stream_window_traffic", window_traffic, "windows"),
        ("stream_sliding_violations", sliding_violations, "warnings"),
        ("stream_time_of_day_report", time_of_day_report, "report"),
        ("stream_platoons", platoons, "runs"),
    ],
)
def test_streaming_tables_include_late_records(
    feed, expected, output, query, job, crash_table
):
    result = feed(
        "tracking_data",
        get_shuffled_rows("tracking_data"),
        lambda df: job(df, output),
        crash_table,
        True,
    )
    assert_same_rows(result, expected(query))


def test_window_counts_include_arbitrarily_late_records(spark, tmp_path, output):
    input_dir = f"{tmp_path}/inbox"
    for record_id, day in enumerate([0, 400, 0]):
        write_table(
            f"{input_dir}/{record_id}.parquet",
            "tracking_data",
            [(record_id, "car", None, 1.0, timestamp_at(days=day), 1)],
        )
        windows = window_traffic(
            stream_input(spark, "tracking_data", input_dir), output
        ).drain()
    assert_same_rows(
        windows.select("window_start", "vehicle_count"),
        [(timestamp_at(), 2), (timestamp_at(days=400), 1)],
    )


@pytest.mark.parametrize("growing", [False, True])
def test_stream_preserves_partition_columns(spark, tmp_path, output, growing):
    records = [
        (i, "car", direction, 1.0, timestamp_at(), i % 2)
        for i, direction in enumerate(["in", None, "a+b/c: 50% süd", "in"])
    ]
    df = table(spark, "tracking_data", records)
    table_dir = f"{tmp_path}/id=9/records"
    partition_cols = ["camera_id", "direction"]
    if growing:
        AppendTable(
            spark, table_dir, SCHEMAS["tracking_data"], partition_by=partition_cols
        ).append(df)
    else:
        df.write.partitionBy(partition_cols).parquet(table_dir)
    windows = window_traffic(
        stream_input(spark, "tracking_data", table_dir), output
    ).drain()
    assert_same_rows(windows.select(partition_cols), df.select(partition_cols))


def test_late_records_extend_and_merge_multi_hour_platoons(spark, tmp_path, output):
    regular_seconds = list(range(3300, 11_400, 3))
    batches = [
        [s for s in regular_seconds if s not in (5400, 7200)],
        [5400, 9001, 3297],
        [7200, 11_400, 20_000],
    ]
    for batch_id, seconds in enumerate(batches):
        records = [
            (second, "car", None, 5.0, timestamp_at(second), 1) for second in seconds
        ]
        write_table(f"{tmp_path}/in/{batch_id}.parquet", "tracking_data", records)
        result = platoons(
            stream_input(spark, "tracking_data", f"{tmp_path}/in"), output
        ).drain()
        assert result.count() == 3 - batch_id
    assert collect_rows(result) == [
        (
            1,
            None,
            timestamp_at(3297),
            timestamp_at(11_400),
            len(regular_seconds) + 3,
            5.0,
        )
    ]


def test_database_matches_fact_table_after_crash_recovery(
    spark, feed, output, database
):
    # Derby cannot represent the ten days skipped by the 1582 Gregorian calendar reform.
    messages = [
        message
        for message in get_shuffled_rows("record_queue")
        if not str(message[6]).startswith("1582")
    ]
    stored = feed(
        "record_queue",
        messages,
        lambda df: stream_queue_to_records(df, output, database),
        "records",
        True,
    )
    assert_same_rows(
        read_records(spark, database), stored.drop("message_id", "record_date")
    )


def test_messages_are_stored_exactly_once_with_unique_ids(feed, expected, output):
    stored = feed(
        "record_queue",
        get_shuffled_rows("record_queue"),
        lambda queue: stream_queue_to_records(queue, output),
        "records",
        True,
    )
    expected_records = expected("stream_store_records")
    data_cols = [name for name in expected_records.schema.names if name != "id"]
    assert_same_rows(stored.select(data_cols), expected_records.select(data_cols))
    assert_same_rows(stored.select("id"), expected_records.select(["id"]))


def test_redelivered_track_alerts_once(spark, feed, expected, data_dirs, output):
    segments = load(spark, data_dirs["awkward"], "segments")
    alerts = feed(
        "tracks",
        get_shuffled_rows("tracks") * 2,
        lambda tracks: stream_track_alerts(tracks, segments, output),
    )
    assert_same_rows(alerts, expected("stream_alerts"))


def test_batch_too_large_to_broadcast_is_tracked_without_shuffling_detections(
    spark, monkeypatch, output
):
    for module in ("cluster", "sources.scopes"):
        monkeypatch.setattr(f"roadtally.{module}.BROADCAST_BYTES", 0)
    # Segment 2 is a redelivery, 3 has no timing in its name and 4 has not arrived. All have detections, each duplicated.
    deliveries = [
        segment(1),
        segment(2),
        segment(3, "untimed.mp4"),
        segment(5, "other-1-of-1-1-of-1.mp4"),
    ]
    detections = [
        make_detection(n, frame, 0, 100, 400 + 20 * frame)
        for n in (None, 1, 2, 3, 4, 5)
        for frame in range(1, 5)
    ]
    tracker = RecordingTracker(spark, output, "bigint")
    with mock.patch.object(
        recordings, "segment_pieces", wraps=recordings.segment_pieces
    ) as segment_pieces_spy:
        tracker.take(
            table(spark, "detections", detections * 2),
            table(spark, "segments", deliveries),
            0,
        )
    assert "Exchange" not in explain_plan(segment_pieces_spy.call_args.args[0])
    assert_same_rows(
        tracker.records.read().select("segment_id", "speed"), [(1, 121.5), (5, 121.5)]
    )


def test_ingestion_persists_accepted_positions_across_restarts(feed, expected, output):
    statuses = feed(
        "segments",
        get_segments_in_arrival_order(),
        lambda df: ingest_segments(df, output),
        "accepted",
        True,
    )
    expected_statuses = expected("stream_segment_intake")
    assert_same_rows(statuses.select(expected_statuses.schema.names), expected_statuses)


@pytest.mark.parametrize("crash_table", ["spans", "records"])
def test_incremental_tracking_matches_batch_tracking(
    spark, feed, expected, data_dirs, output, crash_table
):
    detections_path = table_path(data_dirs["awkward"], "detections")
    settings = Settings(alert_kmh=60, block_frames=10_000)

    def start_job(segments):
        return track_deliveries(segments, detections_path, output, settings)

    records = feed("segments", get_segments_in_arrival_order(), start_job, crash_table)
    assert_same_rows(
        records.drop("alert"),
        expected("stream_detections_to_records").drop_columns("alert"),
    )

    tracker = RecordingTracker(spark, output, "bigint")
    assert_same_rows(
        tracker.alerts.read().select(records.columns), records.filter("speed >= 60")
    )
    statuses = collect_rows(
        expected("stream_segment_intake").select(["segment_id", "status"])
    )
    assert_same_rows(
        tracker.rejects.read().select("segment_id", "status"),
        [row for row in statuses if row[1] != "accepted"],
    )


def test_late_segment_merges_records_on_both_sides_of_gap(
    spark, tmp_path, output, database
):
    detections_dir = f"{tmp_path}/detections"
    segments_dir = f"{tmp_path}/segments"
    snapshots = []
    for part, n_frames in [(1, 4), (3, 5), (2, 4)]:
        detections = [
            make_detection(part, frame, 0, 100, 420 + 8 * (4 * part + frame - 5))
            for frame in (1, 2, 3, 4)
        ]
        write_table(f"{detections_dir}/{part}.parquet", "detections", detections)
        write_table(
            f"{segments_dir}/{part}.parquet",
            "segments",
            [segment(part, f"c-1-of-1-{part}-of-3", n_frames)],
        )
        segment_stream = stream_input(spark, "segments", segments_dir)
        records = track_deliveries(
            segment_stream, detections_dir, output, database=database
        ).drain()
        snapshots.append(
            sorted(collect_rows(records.select("segment_id", "speed", "timestamp")))
        )
        assert_same_rows(
            read_records(spark, database).select(MEASURE_COLUMNS),
            records.select(MEASURE_COLUMNS),
        )
    assert snapshots == [
        [],
        [(1, 48.6, timestamp_at()), (3, 48.6, timestamp_at(240))],
        [(1, 59.4, timestamp_at())],
    ]


def test_late_segment_between_previously_adjacent_segments_splits_track(spark, output):
    tracker = RecordingTracker(spark, output, "bigint")
    snapshots = []
    detections = [
        make_detection(part, frame, 0, 100, 390 + 8 * (4 * part + frame))
        for part in (1, 2)
        for frame in (1, 2, 3, 4)
    ]
    batches = [
        [segment(1, "c-1-of-2-1-of-1", 4), segment(2, "c-2-of-2-1-of-1", 5)],
        [segment(3, "c-1-of-2-2-of-2")],
    ]
    for batch_id, deliveries in enumerate(batches):
        tracker.take(
            table(spark, "detections", detections),
            table(spark, "segments", deliveries),
            batch_id,
        )
        snapshots.append(
            sorted(collect_rows(tracker.records.read().select("segment_id", "speed")))
        )
    assert snapshots == [[(1, 56.7)], [(1, 48.6), (2, 48.6)]]


def test_tracker_state_does_not_grow_with_recording_length(spark, output):
    tracker = RecordingTracker(spark, output, "bigint")
    edge_track_counts = []
    for part in range(1, 5):
        stationary_detections = [
            make_detection(part, frame, 0, 900, 100) for frame in range(1, 7)
        ]
        moving_detections = [
            make_detection(part, frame, 1, 100, y)
            for frame, y in {1: 440, 2: 450, 5: 420, 6: 430}.items()
        ]
        delivery = table(spark, "segments", [segment(part, f"c-1-of-1-{part}-of-9", 6)])
        tracker.take(
            table(spark, "detections", stationary_detections + moving_detections),
            delivery,
            part - 1,
        )
        edge_track_counts.append(tracker.edge_tracks.read(since=part - 1).count())
    assert edge_track_counts == [3, 3, 3, 3]
    assert collect_rows(tracker.spans.read().select("n_frames", "version")) == [(24, 3)]
    assert_same_rows(
        tracker.records.read().select("segment_id", "first_frame"),
        [(1, 5), (2, 5), (3, 5)],
    )


def test_streamed_video_files_match_reference_records(feed, output):
    files = sorted(awkward.tables()["media"], key=lambda row: (row[1], row[0]))
    records = feed(
        "media",
        files,
        lambda arrivals: track_video_arrivals(arrivals, output),
        "alerts",
    )
    assert_same_rows(records, by_hand.expected_arrival_records(files))
