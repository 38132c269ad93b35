"""Queries that link detections into tracks and convert tracks to vehicle records."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics.tracker import setting_sweep, vote_vehicle_types
from roadtally.cluster import materialize, new_work_dir
from roadtally.operators import tracking
from roadtally.operators.detections import suppress_overlaps
from roadtally.operators.measuring import MEASURE_COLUMNS, TRACK_KEY
from roadtally.operators.recordings import build_recording_records, track_recordings
from roadtally.plans import processing
from roadtally.queries.detections import BOX_NMS_SQL
from roadtally.queries.fragments import (
    MEAN_SPEED,
    RECORDING_VISITS_CTE,
    SEGMENT_VISITS_CTE,
    SLOPED_ZONE_PATH,
    TIMED_SEGMENTS_CTE,
    records_cte,
    speed_log,
    tracked,
)
from roadtally.sources.inputs import load

_TRACKED = f"WITH RECURSIVE {SEGMENT_VISITS_CTE}, {tracked()}"
_RECORDS = f"{_TRACKED}, {TIMED_SEGMENTS_CTE}, {records_cte('tracked')}"


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "detections"), load(spark, data_dir, "segments")


def nearest_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each detection to its nearest neighbour in the next processed frame."""
    return tracking.nearest_links(*_load_inputs(spark, data_dir))


NEAREST_LINK_SQL = f"{_TRACKED} SELECT segment_id, frame_no, det_idx, next_frame_no, next_det_idx, distance FROM links"


def track_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's id, start frame and start position."""
    return tracking.find_track_starts(*_load_inputs(spark, data_dir))


TRACK_BIRTHS_SQL = f"{_TRACKED} SELECT segment_id, track_id, frame_no, det_idx, cx, cy, vehicle_type FROM births"


def track_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames and positions where tracks end, including tracks still open at the end of a segment."""
    return tracking.find_track_ends(*_load_inputs(spark, data_dir))


TRACK_ENDS_SQL = f"""
{_TRACKED}
SELECT p.segment_id, p.frame_no, det_idx, cx, cy, v.frame_no::INT AS closed_frame
FROM (SELECT * FROM points ANTI JOIN links USING (scope, step, det_idx)) p
LEFT JOIN visits v ON v.scope = p.scope AND v.step = p.step + 1
"""


def track_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tracks with their vehicle type and path, processing each segment independently."""
    return tracking.track_paths(*_load_inputs(spark, data_dir))


TRACK_OBJECTS_SQL = f"""
{_TRACKED} SELECT segment_id, track_id, vehicle_type, closed_frame::INT AS closed_frame, path FROM tracked
"""


def track_across_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track vehicles across whole recordings so none is dropped or double-counted at a segment boundary."""
    return track_recordings(*_load_inputs(spark, data_dir)).selectExpr(
        "segment_id",
        "first.frame_no AS first_frame",
        "first.det_idx",
        "vehicle_type",
        "last_segment_id",
        "last.frame_no AS last_frame",
        "n_points",
        "closed_frame",
    )


TRACK_ACROSS_SEGMENTS_SQL = f"""
WITH RECURSIVE {TIMED_SEGMENTS_CTE}, {RECORDING_VISITS_CTE}, {tracked()}
SELECT segment_id, first_frame, det_idx, vehicle_type, last_segment_id, path[-1].frame_no AS last_frame,
       len(path) AS n_points, closed_frame
FROM tracked
"""


def recordings_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build records for whole recordings in one batch run, to backfill or validate the tracking stream's output."""
    records = build_recording_records(*_load_inputs(spark, data_dir))
    return records.select(
        "segment_id", "first_frame", "det_idx", "camera_id", *MEASURE_COLUMNS, "alert"
    )


RECORDINGS_TO_RECORDS_SQL = f"""
WITH RECURSIVE {TIMED_SEGMENTS_CTE}, {RECORDING_VISITS_CTE}, {tracked()}, {records_cte("tracked")}
SELECT segment_id, first_frame, det_idx, segment_camera AS camera_id, vehicle_type, direction, speed, timestamp,
       speed >= 130 AS alert
FROM records
"""


def track_type_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vehicle type of each track's first detection with the majority vote of all its detections."""
    return vote_vehicle_types(*_load_inputs(spark, data_dir))


TRACK_TYPE_VOTES_SQL = f"""
{_TRACKED},
tally AS (
    SELECT segment_id, track_id, vehicle_type, vote, count(*) AS n, min(turn) AS earliest
    FROM (SELECT *, unnest(votes) AS vote, unnest(range(len(votes))) AS turn FROM tracked WHERE len(path) >= 4)
    GROUP BY ALL)
SELECT segment_id, track_id, vehicle_type AS first_type, first(vote ORDER BY n DESC, earliest) AS majority_type,
       sum(if(vote = 'car', n, 0))::INT AS car_votes, sum(if(vote = 'truck', n, 0))::INT AS truck_votes,
       sum(if(vote = 'unknown', n, 0))::INT AS unknown_votes
FROM tally GROUP BY ALL
"""


def tracker_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the score threshold and link distance, reporting counts, alerts and mean speed per combination."""
    return setting_sweep(*_load_inputs(spark, data_dir))


TRACKER_SETTING_SWEEP_SQL = f"WITH {TIMED_SEGMENTS_CTE}, {SEGMENT_VISITS_CTE}" + " UNION ALL ".join(
    f"""(WITH RECURSIVE {tracked(min_score=min_score, link_px=link_px)}, {records_cte("tracked")}
    SELECT {min_score}::DOUBLE AS min_score, {link_px} AS link_px, (SELECT count(*) FROM births) AS n_tracks,
           count(*) AS n_records, count(*) FILTER (speed >= 130) AS n_alerts, {MEAN_SPEED} AS average_speed
    FROM records)"""
    for min_score in (0.5, 0.6, 0.7)
    for link_px in (30, 50, 70)
)


def candidates_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw detector boxes to vehicle records via non-maximum suppression, tracking and measurement."""
    boxes = materialize(
        suppress_overlaps(load(spark, data_dir, "candidates").drop("camera_id"))
    )
    records = processing.measure_detections(boxes, load(spark, data_dir, "segments"))
    return records.selectExpr(
        *TRACK_KEY, "camera_id", *MEASURE_COLUMNS, "int(n_points) AS n_points"
    )


CANDIDATES_TO_RECORDS_SQL = f"""
WITH RECURSIVE survivors AS ({BOX_NMS_SQL}), {SEGMENT_VISITS_CTE}, {tracked("survivors")}, {TIMED_SEGMENTS_CTE}, {records_cte("tracked")}
SELECT segment_id, track_id, segment_camera AS camera_id, vehicle_type, direction, speed, timestamp,
       len(path)::INT AS n_points
FROM records
"""


def detections_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link detections into tracks, measure each vehicle, raise alerts and write records with sequential ids."""
    return processing.detections_to_records(
        *_load_inputs(spark, data_dir), new_work_dir(spark, "records")
    )


DETECTIONS_TO_RECORDS_SQL = f"""
{_RECORDS}
SELECT row_number() OVER (ORDER BY arrived_at, segment_id, closed_frame, track_id) AS id, segment_id, track_id,
       segment_camera AS camera_id, vehicle_type, direction, speed, timestamp, speed >= 130 AS alert
FROM records
"""


def detections_to_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: track detections, write records and build the average-speed log."""
    return processing.detections_to_speed_report(
        *_load_inputs(spark, data_dir), new_work_dir(spark, "report")
    )


DETECTIONS_TO_SPEED_REPORT_SQL = f"{_RECORDS} {speed_log('records')}"


def traffic_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with the detector's class names, and report volume and speed per class."""
    classes = load(spark, data_dir, "classes")
    output_dir = new_work_dir(spark, "classes")
    return processing.traffic_by_class(
        *_load_inputs(spark, data_dir), classes, output_dir
    )


TRAFFIC_BY_CLASS_SQL = rf"""
{_RECORDS}
SELECT segment_camera AS camera_id, direction, class_id,
       regexp_replace(class_name, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS class_name,
       count(*) AS vehicle_count, {MEAN_SPEED} AS average_speed, count(*) FILTER (speed >= 130) AS alert_count
FROM records
JOIN (SELECT DISTINCT segment_id, frame_no AS first_frame, det_idx, class_id FROM detections)
    USING (segment_id, first_frame, det_idx)
LEFT JOIN classes USING (class_id) GROUP BY ALL
"""


def rezone_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate stored records from the flat measurement zone to the sloped one, reporting each row's change type."""
    return processing.rezone_records(
        *_load_inputs(spark, data_dir), new_work_dir(spark, "rezoned")
    )


REZONE_STORED_RECORDS_SQL = f"""
{_TRACKED}, {TIMED_SEGMENTS_CTE},
flat AS (WITH {records_cte("tracked")} FROM records),
sloped AS (WITH {records_cte("tracked", SLOPED_ZONE_PATH)} FROM records)
SELECT segment_id, track_id,
       row_number() OVER (ORDER BY flat.speed IS NULL, arrived_at, segment_id, closed_frame, track_id) AS id,
       segment_camera AS camera_id, vehicle_type, direction, timestamp, flat.speed AS old_speed, sloped.speed,
       coalesce(sloped.speed >= 130, false) AS alert,
       CASE WHEN flat.speed IS NULL THEN 'added' WHEN sloped.speed IS NULL THEN 'removed'
            WHEN flat.speed != sloped.speed THEN 'updated' ELSE 'kept' END AS change
FROM flat FULL JOIN sloped
    USING (segment_id, track_id, segment_camera, vehicle_type, direction, timestamp, arrived_at, closed_frame)
"""
