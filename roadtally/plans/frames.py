"""Standalone decoding and detection jobs that persist their intermediate results."""

from pyspark.sql import DataFrame

from roadtally.operators.footage import decode_files
from roadtally.operators.frames import detect_in_frames
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.tables import SnapshotTable
from roadtally.vision import STUB_VISION, Vision


def extract_frames(
    files: DataFrame, output: str, vision: Vision = STUB_VISION
) -> DataFrame:
    """Decode every file once and return the frames.

    Writes two tables under ``output``: ``decoded``, and ``problems`` for unreadable or truncated files.
    """
    spark = files.sparkSession
    schema = (
        "path string, frame_no int, height int, width int, data binary, problem string"
    )
    decoded = SnapshotTable(spark, f"{output}/decoded", schema)
    decoded.publish(decode_files(files, vision.decode))

    problems = SnapshotTable(spark, f"{output}/problems", "path string, problem string")
    problems.publish(decoded.read().filter("problem IS NOT NULL"))
    return decoded.read().filter("frame_no IS NOT NULL").drop("problem")


def detect_objects(
    frames: DataFrame,
    output: str,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run object detection on all frames and return the bounding boxes.

    Writes two tables under ``output``: ``detections``, and ``segments`` with each segment's frame count and
    failed frames.
    """
    spark = frames.sparkSession
    result = detect_in_frames(frames, vision, settings)
    segments = SnapshotTable(
        spark,
        f"{output}/segments",
        "segment_id bigint, n_frames int, failed_frames array<int>",
    )
    segments.publish(result.segments)

    schema = "segment_id bigint, frame_no int, det_idx int, class_id bigint, score double, x int, y int, w int, h int"
    detections = SnapshotTable(spark, f"{output}/detections", schema)
    detections.publish(result.detections)
    return detections.read()
