"""Measurement and analysis queries on stored tracks."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import calibration, incidents, stitching, tracker
from roadtally.operators import measuring, overlays
from roadtally.queries.fragments import (
    DIRECTION,
    SCALE,
    SLOPED_ZONE_PATH,
    TIMED_SEGMENTS_CTE,
    ZONE_PATH,
    distance,
    records_cte,
    speed,
)
from roadtally.sources.inputs import load

_STORED = f"stored AS (SELECT DISTINCT *, {DIRECTION} AS direction, {ZONE_PATH} AS zone FROM tracks)"


def vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert closed tracks to vehicle records with direction, speed and first-seen timestamp."""
    return measuring.vehicle_records(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "segments")
    )


VEHICLE_RECORDS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, {records_cte("tracks")}
SELECT segment_id, track_id, camera_id, vehicle_type, direction, speed, timestamp FROM records
"""


def zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurable track's points inside the measurement zone, as evidence for its speed."""
    return measuring.zone_paths(load(spark, data_dir, "tracks"))


ZONE_PATHS_SQL = f"""
WITH {_STORED}
SELECT segment_id, track_id, len(path)::INT AS n_points, len(zone)::INT AS n_zone_points, zone AS zone_path
FROM stored WHERE len(path) >= 4 AND len(zone) >= 2
"""


def sloped_zone_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds measured in the sloped (road-aligned) zone with those in the flat zone."""
    return measuring.compare_zones(load(spark, data_dir, "tracks"))


SLOPED_ZONE_SPEEDS_SQL = f"""
WITH {_STORED}
SELECT segment_id, track_id, direction, len(zone)::INT AS flat_points, len(sloped)::INT AS sloped_points,
       if(len(zone) >= 2, {speed("zone")}, NULL) AS flat_speed,
       if(len(sloped) >= 2, {speed("sloped")}, NULL) AS sloped_speed
FROM (
    SELECT *, {SLOPED_ZONE_PATH} AS sloped
    FROM stored WHERE closed_frame IS NOT NULL AND len(path) >= 4)
"""


def track_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's direction and heading angle."""
    return measuring.compute_track_headings(load(spark, data_dir, "tracks"))


TRACK_HEADING_SQL = f"""
WITH {_STORED}
SELECT segment_id, track_id, direction,
       atan2(path[1].cy::BIGINT - path[-1].cy, path[1].cx::BIGINT - path[-1].cx) AS heading
FROM stored
"""


def track_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overlay marker and label for each track and frame, for visual inspection of the tracker."""
    return overlays.track_overlays(load(spark, data_dir, "tracks"))


TRACK_OVERLAYS_SQL = """
SELECT segment_id, p.frame_no, track_id, p.cx::BIGINT - 25 AS x, p.cy::BIGINT - 25 AS y, 50 AS side,
       printf('ID: %d %s %s', track_id, vehicle_type, if(first_cy < p.cy, 'inbound', 'outbound')) AS label
FROM (SELECT * EXCLUDE (path), path[1].cy AS first_cy, unnest(path) AS p FROM (SELECT DISTINCT * FROM tracks))
"""


def calibrated_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speeds and violations using per-camera zones, scales and speed limits."""
    return measuring.calibrated_speeds(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "cameras")
    )


CALIBRATED_SPEEDS_SQL = f"""
SELECT segment_id, track_id, camera_id, vehicle_type, direction, {speed("zone", "ratio")} AS speed, speed_limit,
       coalesce(speed > speed_limit, false) AS exceeded
FROM (
    SELECT DISTINCT *, {DIRECTION} AS direction,
           list_filter(path, lambda p: p.cy BETWEEN coalesce(zone_top, 420) AND coalesce(zone_bottom, 550)) AS zone,
           if(direction = 'inbound', coalesce(scale_inbound, 0.09), coalesce(scale_outbound, 0.18)) AS ratio,
           CASE vehicle_type WHEN 'car' THEN coalesce(car_limit, 90)
                             WHEN 'truck' THEN coalesce(truck_limit, 80) END AS speed_limit
    FROM tracks LEFT JOIN cameras USING (camera_id))
WHERE closed_frame IS NOT NULL AND len(path) >= 4 AND len(zone) >= 2
"""


def tracking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per camera, the tracks that become records and the tracks dropped by each filter."""
    return tracker.tracking_funnel(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "segments")
    )


TRACKING_FUNNEL_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, {_STORED}
SELECT camera_id, count(*) AS n_tracks, count(*) FILTER (outcome = 1) AS n_untimed,
       count(*) FILTER (outcome = 2) AS n_open, count(*) FILTER (outcome = 3) AS n_short,
       count(*) FILTER (outcome = 4) AS n_outside_zone, count(*) FILTER (outcome = 5) AS n_recorded
FROM (
    SELECT stored.camera_id, CASE WHEN start_ts IS NULL THEN 1 WHEN closed_frame IS NULL THEN 2
                                  WHEN len(path) < 4 THEN 3 WHEN len(zone) < 2 THEN 4 ELSE 5 END AS outcome
    FROM stored LEFT JOIN timed USING (segment_id))
GROUP BY ALL
"""


def stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that remain stationary for at least five seconds."""
    return incidents.stopped_vehicles(load(spark, data_dir, "tracks"))


STOPPED_VEHICLES_SQL = """
WITH points AS (SELECT * EXCLUDE (path), unnest(path, recursive := true) FROM (SELECT DISTINCT * FROM tracks)),
stretches AS (
    SELECT *, count(*) OVER w = 125 AND max(cx) OVER w::BIGINT - min(cx) OVER w <= 10
              AND max(cy) OVER w::BIGINT - min(cy) OVER w <= 10 AS starts_still
    FROM points
    WINDOW w AS (PARTITION BY segment_id, track_id ORDER BY frame_no ROWS BETWEEN CURRENT ROW AND 124 FOLLOWING)),
still AS (
    SELECT * FROM stretches
    QUALIFY bool_or(starts_still) OVER (PARTITION BY segment_id, track_id ORDER BY frame_no ROWS 124 PRECEDING))
SELECT segment_id, track_id, camera_id, vehicle_type, min(frame_no) AS stop_frame, arg_min(cx, frame_no) AS cx,
       arg_min(cy, frame_no) AS cy, count(*)::INT AS still_points
FROM still GROUP BY ALL
"""


def wrong_way_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles moving against the dominant traffic direction in their vertical strip of the frame."""
    return incidents.wrong_way_tracks(load(spark, data_dir, "tracks"))


WRONG_WAY_TRACKS_SQL = f"""
WITH {_STORED}
SELECT segment_id, track_id, camera_id, direction, floor(path[len(path) // 2 + 1].cx / 80)::INT AS "strip",
       count(*) OVER (PARTITION BY camera_id, "strip") AS strip_tracks,
       count(*) OVER (PARTITION BY camera_id, "strip", direction) AS same_way_tracks
FROM stored WHERE len(path) >= 4 AND abs(path[1].cy::BIGINT - path[-1].cy) >= 50
QUALIFY 10 * same_way_tracks <= strip_tracks
"""


def merged_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks that share points into connected components, to identify vehicles counted more than once."""
    return tracker.group_overlapping_tracks(load(spark, data_dir, "tracks"))


MERGED_TRACK_GROUPS_SQL = """
WITH RECURSIVE points AS (SELECT DISTINCT segment_id, track_id, unnest(path) AS point FROM tracks),
touching AS MATERIALIZED (
    SELECT DISTINCT segment_id, a.track_id AS member, b.track_id AS other
    FROM points a JOIN points b USING (segment_id, point)),
reach AS (
    SELECT segment_id, track_id, track_id AS member FROM tracks
    UNION
    SELECT segment_id, track_id, other FROM reach JOIN touching USING (segment_id, member)),
sharing AS (
    SELECT segment_id, track_id, count(*) FILTER (present > 1)::INT AS shared_points
    FROM (SELECT *, count(*) OVER (PARTITION BY segment_id, point) AS present FROM points) GROUP BY ALL)
SELECT segment_id, track_id, min(member) AS group_id, count(*) AS group_size, shared_points
FROM reach JOIN sharing USING (segment_id, track_id) GROUP BY ALL
"""


def stitch_broken_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch track fragments caused by missed detections so that each vehicle is counted once."""
    return stitching.stitch_broken_tracks(load(spark, data_dir, "tracks"))


STITCH_BROKEN_TRACKS_SQL = """
WITH RECURSIVE ends AS (SELECT DISTINCT segment_id, track_id, path[1] AS head, path[-1] AS tail FROM tracks),
joined AS MATERIALIZED (
    SELECT segment_id, a.track_id, b.track_id AS follower, b.head.frame_no::BIGINT - a.tail.frame_no AS gap,
           (a.tail.cx::DOUBLE - b.head.cx) ** 2 + (a.tail.cy::DOUBLE - b.head.cy) ** 2 AS d2
    FROM ends a JOIN ends b USING (segment_id) WHERE gap BETWEEN 2 AND 5 AND d2 < 2500
    QUALIFY row_number() OVER (PARTITION BY segment_id, a.track_id ORDER BY d2, gap, b.track_id) = 1
        AND row_number() OVER (PARTITION BY segment_id, b.track_id ORDER BY d2, gap, a.track_id) = 1),
chains AS (
    SELECT e.segment_id, e.track_id, e.track_id AS vehicle_id, 1 AS piece_no
    FROM ends e ANTI JOIN joined j ON j.segment_id = e.segment_id AND j.follower = e.track_id
    UNION ALL
    SELECT segment_id, follower, vehicle_id, piece_no + 1 FROM chains JOIN joined USING (segment_id, track_id))
SELECT *, count(*) OVER (PARTITION BY segment_id, vehicle_id)::INT AS n_pieces FROM chains
"""


def stitched_vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vehicle records from stitched tracks so that missed detections do not duplicate or drop vehicles."""
    return stitching.build_stitched_records(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "segments")
    )


STITCHED_VEHICLE_RECORDS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, chains AS ({STITCH_BROKEN_TRACKS_SQL}),
points AS (SELECT * EXCLUDE (path), unnest(path) AS p FROM (SELECT DISTINCT * FROM tracks) NATURAL JOIN chains),
gaps AS (
    SELECT *, if(piece_no > lag(piece_no) OVER along, p.frame_no - lag(p.frame_no) OVER along - 1, 0) AS missed,
           p.frame_no > min(p.frame_no) FILTER (p.cy BETWEEN 420 AND 550) OVER vehicle
           AND p.frame_no <= max(p.frame_no) FILTER (p.cy BETWEEN 420 AND 550) OVER vehicle AS while_measured
    FROM points WINDOW vehicle AS (PARTITION BY segment_id, vehicle_id), along AS (vehicle ORDER BY p.frame_no)),
vehicles AS (
    SELECT segment_id, vehicle_id, n_pieces, first(camera_id ORDER BY piece_no) AS camera_id,
           first(vehicle_type ORDER BY piece_no) AS vehicle_type, last(closed_frame ORDER BY piece_no) AS closed_frame,
           list(p ORDER BY p.frame_no) AS path, (count(*) + sum(missed))::BIGINT AS in_view,
           sum(if(while_measured, missed, 0))::BIGINT AS missed_in_zone
    FROM gaps GROUP BY ALL)
SELECT segment_id, vehicle_id, v.camera_id, vehicle_type, direction,
       {speed(frames="len(zone) + missed_in_zone")} AS speed,
       start_ts + to_seconds(floor((closed_frame - in_view) / 25)::BIGINT) AS timestamp, n_pieces
FROM (SELECT *, {DIRECTION} AS direction, {ZONE_PATH} AS zone FROM vehicles) v JOIN timed USING (segment_id)
WHERE closed_frame IS NOT NULL AND in_view >= 4 AND len(zone) >= 2
"""


def fit_pixel_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the metres-per-pixel scale for each camera and direction to radar readings by least squares."""
    return calibration.fit_pixel_scale(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "radar_checks")
    )


FIT_PIXEL_SCALE_SQL = f"""
WITH {_STORED},
pairs AS (
    SELECT camera_id, direction, radar_kmh, 90 * {distance("zone")} / len(zone) AS u
    FROM stored JOIN radar_checks USING (segment_id, track_id)
    WHERE radar_kmh > 0 AND len(path) >= 4 AND len(zone) >= 2 AND u > 0),
fitted AS (
    SELECT *, sum(radar_kmh * u) OVER flow / sum(u * u) OVER flow AS s
    FROM pairs WINDOW flow AS (PARTITION BY camera_id, direction))
SELECT camera_id, direction, count(*) AS n_checks, min(s) AS metres_per_pixel,
       round(sqrt(avg((radar_kmh - s * u) ** 2)), 3) AS rmse,
       round(sqrt(avg((radar_kmh - {SCALE} * u) ** 2)), 3) AS default_rmse
FROM fitted GROUP BY ALL HAVING count(*) >= 3
"""


def lane_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate two lane centres per camera and direction from where tracks cross the measurement zone."""
    return calibration.lane_centres(load(spark, data_dir, "tracks"))


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles on a collision course, with their minimum time to collision."""
    return incidents.near_misses(load(spark, data_dir, "tracks"))


NEAR_MISSES_SQL = """
WITH points AS (SELECT DISTINCT segment_id, track_id, unnest(path, recursive := true) FROM tracks),
moving AS (
    SELECT p.*, p.cx::DOUBLE - q.cx AS dx, p.cy::DOUBLE - q.cy AS dy
    FROM points p JOIN points q USING (segment_id, track_id) WHERE q.frame_no = p.frame_no - 5),
pairs AS (
    SELECT segment_id, a.track_id AS track_a, b.track_id AS track_b, frame_no,
           b.cx::DOUBLE - a.cx AS px, b.cy::DOUBLE - a.cy AS py, b.dx - a.dx AS mx, b.dy - a.dy AS my,
           -(px * mx + py * my) AS approach, mx * mx + my * my AS mm
    FROM moving a JOIN moving b USING (segment_id, frame_no) WHERE a.track_id < b.track_id),
sharing AS (
    SELECT segment_id, a.track_id AS track_a, b.track_id AS track_b
    FROM points a JOIN points b USING (segment_id, frame_no, cx, cy))
SELECT segment_id, track_a, track_b, count(*)::INT AS n_frames, 0.2 * min(approach / mm) AS min_time_s,
       arg_min(frame_no, (approach / mm, frame_no)) AS frame_no
FROM pairs ANTI JOIN sharing USING (segment_id, track_a, track_b)
WHERE approach > 0 AND approach <= 7.5 * mm AND (px * px + py * py) * mm - approach * approach < 625 * mm
GROUP BY segment_id, track_a, track_b
"""
