"""Batch jobs that turn video files into stored vehicle records, reports and evidence clips.

Every job writes a ``rejects`` table under ``output`` and checkpoints its progress as the last step. A failed run
can therefore be retried, and later runs decode only what has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from roadtally.cluster import materialize
from roadtally.functions.names import base_name, is_timed, video_extension
from roadtally.functions.speeds import is_alert, is_violation
from roadtally.operators.clips import cut_clips
from roadtally.operators.footage import (
    detect_in_files,
    filter_by_paths,
    filter_video_files,
)
from roadtally.operators.keyed import latest_per_key
from roadtally.operators.measuring import (
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    record_id,
    build_speed_alerts,
    to_records,
)
from roadtally.operators.recordings import build_recording_records
from roadtally.operators.segments import (
    filter_timed_segments,
    unusable_reason,
    with_position,
)
from roadtally.operators.tracking import track_outlines
from roadtally.plans.ingest import cut_video_files
from roadtally.plans.processing import measure_detections
from roadtally.plans.publishing import publish_reports
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import AppendTable, KeyedTable, read_output
from roadtally.vision import STUB_VISION, Vision
from roadtally.vision.codecs import Codec

_VERSION_COLUMNS = ["file_name", "path", "modified_at", "size_bytes"]
_FILE_SCHEMA = "file_name string, path string, modified_at timestamp_ntz"
_RECORD_SCHEMA = f"id bigint, track_id bigint, camera_id bigint, {MEASURES_SCHEMA}"
_REJECT_SCHEMA = "path string, reject_reason string"


def process_video_folder(
    files: DataFrame,
    output: str,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run decoding, detection, tracking and measurement on each video file independently and return the records.

    ``records`` and ``alerts`` are updated incrementally: an overwritten file replaces the existing rows
    for its name. Unreadable files and files on which the detector failed are retried on every run.
    The ``processed`` table holds the latest attempt for each file.
    """
    videos = filter_video_files(files).withColumn("file_name", col("path"))
    return _sync_video_records(videos, output, vision, settings).select(
        "path", "track_id", *MEASURE_COLUMNS
    )


def process_video_writes(
    writes: DataFrame,
    output: str,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``process_video_folder``, but treat same-named files in different subfolders as versions of one file.

    The most recently modified version is used, with ties broken by the path that sorts last.
    """
    videos = writes.withColumn("file_name", base_name(col("path"))).filter(
        video_extension(col("path")).isNotNull()
    )
    records = _sync_video_records(videos, output, vision, settings)
    return records.selectExpr(
        "file_name", "track_id", "path AS source_path", "modified_at", *MEASURE_COLUMNS
    )


def process_footage(
    files: DataFrame,
    output: str,
    codec: Codec,
    vision: Vision,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process an input folder, including subfolders, that contains both timed segments and uncut uploads.

    All files except timed videos go to ``cut_video_files``, which writes ``segments`` and ``rejects`` under
    ``output/cut``. A timed input video takes precedence over a generated segment of the same name.
    """
    path = col("path")
    is_segment = is_timed(path) & video_extension(path).isNotNull()
    timed_videos = files.filter(is_segment)
    cut_segments = _segments_to_files(
        cut_video_files(
            files.filter(~is_segment), f"{output}/cut", codec, settings, nested=True
        )
    )
    _sync_video_records(
        cut_segments.withColumn("file_name", path),
        output,
        vision,
        settings,
        but_for=timed_videos.select("path"),
    )
    records = _sync_video_records(
        timed_videos.withColumn("file_name", path), output, vision, settings
    )
    return records.select("path", "track_id", *MEASURE_COLUMNS)


def uploads_to_reports(
    uploads: DataFrame,
    output: str,
    codec: Codec | None = None,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split uploads into segments, track vehicles across them, and publish the four standard reports.

    The sender must number uploads as ``STEM-a-of-b.mp4`` for their segments to get timed names.
    Only recordings with a new or overwritten segment are reprocessed. Returns the records.
    """
    spark = uploads.sparkSession
    segments = _segments_to_files(
        cut_video_files(uploads, f"{output}/cut", codec, settings)
    )
    checkpoint = AppendTable(
        spark,
        f"{output}/tracked",
        "path string, upload string, modified_at timestamp_ntz",
    )
    segment_metadata = segments.selectExpr(
        *checkpoint.columns, "path AS segment_name", "date(modified_at) AS base_date"
    )
    parsed = materialize(with_position(segment_metadata, settings))
    changed = materialize(checkpoint.unseen(parsed, checkpoint.columns))
    recording_scope = KeyScope(changed.select("recording").dropna())

    untimed = changed.filter("recording IS NULL").selectExpr("path", "'untimed_name'")
    rejected = (
        read_output(spark, f"{output}/cut/rejects")
        .select("path", "reject_reason")
        .union(untimed)
        .distinct()
    )
    AppendTable(spark, f"{output}/rejects", _REJECT_SCHEMA).append_unseen(
        rejected, rejected.columns
    )

    pending = recording_scope.pick(parsed).select("path")
    detections, deliveries = _detect_in_files(segments, pending, vision, settings)
    measured = build_recording_records(detections, deliveries, settings)
    key = ["recording", "segment_id", "first_frame", "det_idx"]
    schema = f"recording string, segment_id string, first_frame int, det_idx int, {_RECORD_SCHEMA}"
    records = _store(measured, recording_scope, output, schema, key, settings)
    checkpoint.append(changed)
    publish_reports(records, output, settings)
    return records


def violation_clips(
    files: DataFrame,
    output: str,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write an annotated clip to ``output/clips`` for each vehicle that exceeded its speed limit or raised an alert.

    Clips are append-only: successfully processed files are skipped on later runs.
    """
    spark = files.sparkSession
    videos = filter_video_files(files)
    checkpoint = AppendTable(spark, f"{output}/searched", "path string")
    pending = materialize(checkpoint.unseen(videos.select("path"), ["path"]))
    detections, deliveries = _detect_in_files(videos, pending, vision, settings)
    AppendTable(spark, f"{output}/rejects", _REJECT_SCHEMA).append_unseen(
        _get_rejected_deliveries(deliveries, settings), ["path"]
    )

    vehicle_schema = "path string, track_id bigint, vehicle_type string, speed double, timestamp timestamp_ntz"
    clips = AppendTable(
        spark,
        f"{output}/clips",
        f"{vehicle_schema}, first_frame int, last_frame int, content binary",
    )
    timed_segments = filter_timed_segments(deliveries, settings)
    tracks = track_outlines(
        detections, timed_segments, settings, path_fields=("frame_no", "cx", "cy")
    )
    violations = (
        to_records(tracks.withColumnRenamed("path", "points"), timed_segments, settings)
        .filter(is_violation(settings) | is_alert(settings))
        .selectExpr(
            *clips.columns[:5],
            "first.frame_no AS first_frame",
            "last.frame_no AS last_frame",
            "points",
        )
    )
    clips.append(
        cut_clips(videos, clips.unseen(violations, ["path", "track_id"]), vision.decode)
    )
    checkpoint.append(deliveries.filter("NOT retry"))
    return clips.read()


def _sync_video_records(
    videos: DataFrame,
    output: str,
    vision: Vision,
    settings: Settings,
    but_for: DataFrame | None = None,
) -> DataFrame:
    """Process the latest version of each ``file_name``, skipping completed versions and paths in ``but_for``."""
    spark = videos.sparkSession
    attempt_schema = "size_bytes bigint, n_frames int, failed_frames array<int>, problem string, retry boolean"
    processed = KeyedTable(
        spark, f"{output}/processed", f"{_FILE_SCHEMA}, {attempt_schema}", ["file_name"]
    )
    latest = latest_per_key(
        videos.select(_VERSION_COLUMNS), ["file_name"], ["modified_at", "path"]
    )
    if but_for is not None:
        latest = latest.join(but_for, "path", "left_anti")
    pending = materialize(
        latest.join(processed.read().filter("NOT retry"), _VERSION_COLUMNS, "left_anti")
    )
    detections, deliveries = _detect_in_files(videos, pending, vision, settings)

    file_scope = KeyScope(pending.select("file_name"))
    rejects = KeyedTable(
        spark, f"{output}/rejects", f"file_name string, {_REJECT_SCHEMA}", ["file_name"]
    )
    rejects.replace(file_scope, _get_rejected_deliveries(deliveries, settings))
    measured = measure_detections(detections, deliveries, settings)
    records = _store(
        measured,
        file_scope,
        output,
        f"{_FILE_SCHEMA}, {_RECORD_SCHEMA}",
        ["file_name", "track_id"],
        settings,
    )
    processed.replace(file_scope, deliveries)
    return records


def _detect_in_files(
    files: DataFrame, pending: DataFrame, vision: Vision, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return detections and deliveries for the paths in ``pending``. Deliveries retain the ``pending`` columns."""
    detections, deliveries = detect_in_files(
        filter_by_paths(files, pending.select("path")), vision, settings
    )
    needs_retry = expr("problem <=> 'unreadable' OR size(failed_frames) > 0")
    return detections, deliveries.join(pending, expr("segment_id = path")).withColumn(
        "retry", needs_retry
    )


def _get_rejected_deliveries(deliveries: DataFrame, settings: Settings) -> DataFrame:
    reason = when(col("problem") == "detector_failed", col("problem")).otherwise(
        unusable_reason()
    )
    return (
        with_position(deliveries, settings)
        .withColumn("reject_reason", reason)
        .filter("reject_reason IS NOT NULL")
    )


def _store(
    measured: DataFrame,
    scope: KeyScope,
    output: str,
    schema: str,
    key: list[str],
    settings: Settings,
) -> DataFrame:
    """Replace the records and alerts in ``scope``, and return all records."""
    records = KeyedTable(measured.sparkSession, f"{output}/records", schema, key)
    alerts = KeyedTable(
        measured.sparkSession, f"{output}/alerts", f"{schema}, message string", key
    )
    new_records = materialize(
        measured.withColumn("id", record_id("camera_id", *key)).select(records.columns)
    )
    alerts.replace(scope, build_speed_alerts(new_records, "track_id", settings))
    records.replace(scope, new_records)
    return records.read()


def _segments_to_files(segments: DataFrame) -> DataFrame:
    """Convert stored segments to the file schema. Frame count is a proxy for size, to avoid loading the content."""
    return segments.selectExpr(
        "segment_name AS path",
        "path AS upload",
        "modified_at",
        "bigint(n_frames) AS size_bytes",
        "content",
    )
