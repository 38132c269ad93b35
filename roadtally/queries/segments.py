"""Queries over segment deliveries."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.cluster import new_work_dir
from roadtally.operators import segments
from roadtally.operators.detections import DETECTION_KEY
from roadtally.plans.merging import split_by_time, merge_deliveries
from roadtally.queries.fragments import TIMED_SEGMENTS_CTE
from roadtally.sources.inputs import load


def segment_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each segment's recording, position and start time from its name."""
    return segments.with_position(load(spark, data_dir, "segments")).selectExpr(
        "segment_id",
        "recording",
        "outer_part",
        "outer_total",
        "inner_part",
        "inner_total",
        "start_ts",
        "if(recording IS NULL, 'untimed_name', NULL) AS reject_reason",
    )


SEGMENT_START_TIMES_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}
SELECT segment_id, recording, a AS outer_part, b AS outer_total, c AS inner_part, d AS inner_total, start_ts,
       if(a IS NULL, 'untimed_name', NULL) AS reject_reason
FROM segments LEFT JOIN timed USING (segment_id)
"""


def missing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected segments of each recording that are missing or unreadable."""
    return segments.missing_segments(load(spark, data_dir, "segments"))


MISSING_SEGMENTS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE},
stretches AS (SELECT recording, max(b) AS last_a, unnest(range(1, max(b) + 1))::INT AS a FROM timed GROUP BY recording),
expected AS (
    SELECT recording, a, unnest(range(1, coalesce(max(d), if(a = last_a, 1, 5)) + 1))::INT AS c
    FROM stretches LEFT JOIN timed USING (recording, a) GROUP BY recording, a, last_a)
SELECT recording, a AS outer_part, c AS inner_part, if(count(segment_id) > 0, 'unread', 'absent') AS reason
FROM expected LEFT JOIN timed USING (recording, a, c) GROUP BY recording, a, c HAVING count(n_frames) = 0
"""


def recut_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap each detection to its part and frame number in a flat two-minute segmentation of its recording."""
    detections = load(spark, data_dir, "detections").select(DETECTION_KEY).distinct()
    return segments.remap_to_flat_segments(
        detections, load(spark, data_dir, "segments")
    )


RECUT_DETECTIONS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}
SELECT DISTINCT segment_id, frame_no, det_idx, recording,
       25::BIGINT * (500 * (a - 1) + 120 * (c - 1)) + frame_no - 1 AS frame_offset,
       (frame_offset // 3000 + 1)::INT AS new_part, (frame_offset % 3000 + 1)::INT AS new_frame_no
FROM detections JOIN timed USING (segment_id) WHERE frame_no >= 1
"""


def segment_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert deliveries into the segment catalog, keeping the latest per segment name."""
    output = new_work_dir(spark, "catalog")
    for deliveries in split_by_time(load(spark, data_dir, "segments"), "arrived_at"):
        catalog = merge_deliveries(deliveries, output)
    return catalog


SEGMENT_CATALOG_UPSERT_SQL = """
SELECT segment_name, segment_id, camera_id, base_date, n_frames, arrived_at,
       min(arrived_at) OVER (PARTITION BY segment_name) AS first_arrived_at,
       count(*) OVER (PARTITION BY segment_name) AS n_deliveries
FROM segments QUALIFY row_number() OVER (PARTITION BY segment_name ORDER BY arrived_at DESC, segment_id DESC) = 1
"""
