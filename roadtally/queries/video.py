"""Queries on video files and their frames."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import reports
from roadtally.cluster import new_work_dir
from roadtally.operators.footage import filter_video_files
from roadtally.operators.frames import number_frames, preprocess_frames
from roadtally.plans import footage, frames, merging
from roadtally.sources.inputs import load


def media_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the video files in the input directory, excluding subdirectories."""
    return filter_video_files(load(spark, data_dir, "media")).select(
        "path", "extension", "modified_at", "size_bytes"
    )


MEDIA_SCAN_SQL = """
SELECT path, lower(right(path, 3)) AS extension, modified_at, size_bytes
FROM media WHERE regexp_full_match(path, '[^/]*[.]([mM][pP]4|[aA][vV][iI]|[mM][oO][vV]|[mM][kK][vV])')
"""


def frame_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every readable file into numbered frames."""
    return frames.extract_frames(
        load(spark, data_dir, "media"), new_work_dir(spark, "frames")
    )


def frame_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the tracker's frame numbers within each segment and flag usable frames."""
    return number_frames(load(spark, data_dir, "frames"))


FRAME_NUMBERING_SQL = """
WITH read AS (
    SELECT * FROM (SELECT DISTINCT * FROM frames)
    QUALIFY bool_and(data IS NOT NULL) OVER (PARTITION BY segment_id ORDER BY decode_idx))
SELECT segment_id, decode_idx, row_number() OVER (PARTITION BY segment_id ORDER BY decode_idx)::INT AS frame_no,
       channels = 3 AND height > 0 AND width > 0 AND octet_length(data) = 3::HUGEINT * height * width AS usable
FROM read WHERE octet_length(data) > 0
"""


def frame_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert frames to greyscale and blur them for the detector."""
    return preprocess_frames(load(spark, data_dir, "frames"))


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-region detector on all frames and return the bounding boxes."""
    return frames.detect_objects(
        load(spark, data_dir, "frames"), new_work_dir(spark, "detections")
    )


def process_video_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each segment file in the input directory independently and write its vehicle records."""
    return footage.process_video_folder(
        load(spark, data_dir, "media"), new_work_dir(spark, "folder")
    )


def reprocess_overwritten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process file writes in batches by modification time, keeping records in sync with overwritten files."""
    output_dir = new_work_dir(spark, "overwritten")
    for batch in merging.split_by_time(load(spark, data_dir, "media"), "modified_at"):
        records = footage.process_video_writes(batch, output_dir)
    return records


def uploads_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end video pipeline: split uploads, track across segments and publish the four reports."""
    records = footage.uploads_to_reports(
        load(spark, data_dir, "media"), new_work_dir(spark, "uploads")
    )
    return reports.slot_overview(records)


def violation_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a clip of each speeding vehicle with the tracker overlay, as evidence for manual review."""
    return footage.violation_clips(
        load(spark, data_dir, "media"), new_work_dir(spark, "clips")
    )
