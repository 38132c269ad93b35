"""Queries that validate uploads and split them into segments."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.cluster import new_work_dir
from roadtally.operators.uploads import validate_uploads
from roadtally.plans import ingest
from roadtally.sources.inputs import load


def upload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's base file name, validation status and reject reason."""
    return validate_uploads(load(spark, data_dir, "videos")).select(
        "video_id", "base_name", "status", "reject_reason"
    )


UPLOAD_VALIDATE_SQL = """
SELECT video_id, string_split(file_name, '/')[-1] AS base_name,
       CASE WHEN reject_reason IS NULL THEN 200 WHEN reject_reason = 'unreadable' THEN 500 ELSE 400 END AS status,
       reject_reason
FROM (
    SELECT *, CASE WHEN coalesce(file_name, '') = '' THEN 'no_file'
                   WHEN NOT ends_with(file_name, '.mp4') THEN 'not_mp4'
                   WHEN duration_s IS NULL THEN 'unreadable' END AS reject_reason
    FROM videos)
"""

_ACCEPTED = """accepted AS (
    SELECT *, string_split(file_name, '/')[-1][:-5] AS stem, floor(duration_s)::BIGINT AS seconds
    FROM videos WHERE ends_with(file_name, '.mp4') AND duration_s >= 1)"""
_LAST_WRITER = "QUALIFY row_number() OVER (PARTITION BY segment_name ORDER BY uploaded_at DESC, video_id DESC) = 1"


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads, plan their two-minute segments and store the segments keyed by name."""
    segments = ingest.ingest_uploads(
        load(spark, data_dir, "videos"), new_work_dir(spark, "uploads")
    )
    return segments.select(
        "segment_name", "video_id", "camera_id", "part", "total", "start_s", "asked_s"
    )


INGEST_UPLOADS_SQL = f"""
WITH {_ACCEPTED},
parts AS (SELECT *, ceil(seconds / 120)::INT AS total, unnest(range(0, seconds, 120)) AS start_s FROM accepted)
SELECT printf('%s-%d-of-%d.mp4', stem, start_s // 120 + 1, total) AS segment_name, video_id, camera_id,
       (start_s // 120 + 1)::INT AS part, total, start_s, if(total = 1, seconds, 120)::INT AS asked_s
FROM parts {_LAST_WRITER}
"""


def ingest_long_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split recordings into chunks and then segments, stored under names that encode their start time."""
    segments = ingest.ingest_uploads(
        load(spark, data_dir, "videos"), new_work_dir(spark, "recordings"), nested=True
    )
    return segments.select(
        "segment_name", "video_id", "outer_part", "inner_part", "start_s", "length_s"
    )


INGEST_LONG_RECORDINGS_SQL = f"""
WITH {_ACCEPTED},
stretches AS (SELECT *, unnest(range(0, seconds, 500)) AS outer_s FROM accepted),
parts AS (
    SELECT *, least(500, seconds - outer_s) AS held, unnest(range(0, least(500, seconds - outer_s), 120)) AS inner_s
    FROM stretches)
SELECT printf('%s-%d-of-%d-%d-of-%d.mp4', stem, outer_s // 500 + 1, ceil(seconds / 500)::INT,
              inner_s // 120 + 1, ceil(held / 120)::INT) AS segment_name,
       video_id, (outer_s // 500 + 1)::INT AS outer_part, (inner_s // 120 + 1)::INT AS inner_part,
       outer_s + inner_s AS start_s, least(120, held - inner_s)::INT AS length_s
FROM parts {_LAST_WRITER}
"""


def cut_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploaded videos into two-minute segment files and store them keyed by name."""
    segments = ingest.cut_video_files(
        load(spark, data_dir, "media"), new_work_dir(spark, "cut")
    )
    return segments.select(
        "segment_name", "path", "part", "total", "n_frames", "content"
    )
