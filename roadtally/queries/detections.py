"""Queries over detector output, before tracking."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import detector
from roadtally.operators import detections
from roadtally.queries.fragments import CONFIDENT_DETECTIONS_CTE, VEHICLE_TYPE
from roadtally.sources.inputs import load


def box_nms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the confidence threshold and non-maximum suppression to the detector's raw boxes."""
    return detections.suppress_overlaps(load(spark, data_dir, "candidates"))


_COMMON_AREA = """greatest(0, least(k.x + k.w, r.box.x + r.box.w) - greatest(k.x, r.box.x))
    * greatest(0, least(k.y + k.h, r.box.y + r.box.h) - greatest(k.y, r.box.y))"""

BOX_NMS_SQL = f"""
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT *, {{'x': x::HUGEINT, 'y': y::HUGEINT, 'w': w::HUGEINT, 'h': h::HUGEINT, 'det_idx': det_idx}} AS box,
           row_number() OVER (PARTITION BY segment_id, frame_no, class_id ORDER BY score DESC, det_idx) AS turn
    FROM (SELECT DISTINCT * FROM candidates WHERE score >= 0.5)),
visited AS (
    SELECT segment_id, frame_no, class_id, turn, [box] AS kept FROM ranked WHERE turn = 1
    UNION ALL
    SELECT segment_id, frame_no, class_id, r.turn,
           if(len(list_filter(kept, lambda k: 5 * {_COMMON_AREA}
                                              > 2 * (k.w * k.h + r.box.w * r.box.h - {_COMMON_AREA}))) > 0,
              kept, list_append(kept, r.box))
    FROM visited v JOIN ranked r USING (segment_id, frame_no, class_id) WHERE r.turn = v.turn + 1)
SELECT r.* EXCLUDE (box, turn)
FROM ranked r JOIN visited USING (segment_id, frame_no, class_id, turn) WHERE kept[-1].det_idx = r.det_idx
"""


def detection_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert confident detections to centre points labelled with their vehicle type."""
    return detections.detection_points(load(spark, data_dir, "detections"))


DETECTION_POINTS_SQL = f"""
WITH {CONFIDENT_DETECTIONS_CTE} SELECT segment_id, frame_no, det_idx, cx, cy, {VEHICLE_TYPE} AS vehicle_type FROM confident
"""


def class_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detections by camera and class name, showing which classes map to the type ``unknown``."""
    return detections.class_totals(
        load(spark, data_dir, "detections"), load(spark, data_dir, "classes")
    )


CLASS_LOOKUP_SQL = f"""
WITH {CONFIDENT_DETECTIONS_CTE}
SELECT camera_id, class_id, regexp_replace(class_name, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS class_name,
       {VEHICLE_TYPE} AS vehicle_type, count(*) AS n_detections, avg(score) AS mean_score
FROM confident LEFT JOIN classes USING (class_id) GROUP BY ALL
"""


def detection_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of detection positions per camera, to help place the measurement zone."""
    return detector.detection_heatmap(load(spark, data_dir, "detections"))


DETECTION_HEATMAP_SQL = f"""
WITH {CONFIDENT_DETECTIONS_CTE}
SELECT camera_id, floor(cx / 40)::INT AS cell_x, floor(cy / 40)::INT AS cell_y, count(*) AS n_detections,
       count(DISTINCT segment_id) AS n_segments, avg(h) AS mean_height,
       count(*) / sum(count(*)) OVER (PARTITION BY camera_id) AS share
FROM confident GROUP BY camera_id, cell_x, cell_y
"""


def approx_static_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pixels where a camera repeatedly detects a static object, such as a sign."""
    return detector.find_static_hotspots(load(spark, data_dir, "detections"))


APPROX_STATIC_SPOTS_SQL = f"""
WITH {CONFIDENT_DETECTIONS_CTE}
SELECT camera_id, cx, cy, count(*) AS approx_count, sum(count(*)) OVER (PARTITION BY camera_id)::BIGINT AS camera_total
FROM confident GROUP BY camera_id, cx, cy QUALIFY approx_count >= 10 AND approx_count >= 0.005 * camera_total
"""


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of frames with detections and of distinct positions per camera, to detect a frozen feed."""
    return detector.estimate_distinct_positions(load(spark, data_dir, "detections"))


def detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable segments, failed frames, duplicate rows and low-confidence detections per camera and day."""
    return detector.detector_health(
        load(spark, data_dir, "detections"), load(spark, data_dir, "segments")
    )


DETECTOR_HEALTH_SQL = """
WITH days AS (
    SELECT camera_id, base_date, count(*) AS n_segments, count(*) - count(n_frames) AS n_unread,
           coalesce(sum(n_frames), 0)::BIGINT AS total_frames,
           coalesce(sum(len(failed_frames)), 0)::BIGINT AS n_failed_frames
    FROM segments GROUP BY ALL),
boxes AS (
    SELECT s.camera_id, base_date, segment_id, frame_no, det_idx, score, count(*) AS copies
    FROM detections JOIN segments s USING (segment_id) GROUP BY ALL)
SELECT days.*, count(score) AS n_detections, coalesce(sum(copies - 1), 0)::BIGINT AS n_repeated,
       count(*) FILTER (score < 0.5) AS n_weak, avg(score) AS mean_score
FROM days LEFT JOIN boxes USING (camera_id, base_date) GROUP BY ALL
"""


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each segment's processed frames that have a vehicle in the measurement zone."""
    return detector.zone_occupancy(
        load(spark, data_dir, "detections"), load(spark, data_dir, "segments")
    )


ZONE_OCCUPANCY_SQL = f"""
WITH {CONFIDENT_DETECTIONS_CTE},
occupied AS (
    SELECT segment_id, frame_no, count(*) AS objects FROM confident JOIN segments USING (segment_id)
    WHERE cy BETWEEN 420 AND 550 AND frame_no BETWEEN 1 AND n_frames
      AND list_contains(failed_frames, frame_no) IS NOT TRUE
    GROUP BY ALL)
SELECT segment_id, camera_id, (n_frames - coalesce(len(failed_frames), 0))::INT AS n_visited,
       count(objects)::INT AS n_occupied, coalesce(max(objects), 0)::INT AS peak_objects,
       count(objects) / nullif(n_visited, 0) AS occupancy
FROM segments LEFT JOIN occupied USING (segment_id) WHERE n_frames IS NOT NULL GROUP BY 1, 2, 3
"""
