"""DuckDB SQL fragments shared by the reference queries."""

IS_VIOLATION = "coalesce((vehicle_type = 'car' AND speed > 90) OR (vehicle_type = 'truck' AND speed > 80), false)"
OVER_LIMIT_COUNT = f"count(*) FILTER ({IS_VIOLATION})"
MEAN_SPEED = "sum(speed::DECIMAL(18, 1) * 10)::DOUBLE / (10 * count(speed))"
WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, timestamp)"
TIME_LABEL = f"strftime({WINDOW_START}, '%H:%M:00')"
VEHICLE_TYPE = "CASE class_id WHEN 2 THEN 'car' WHEN 7 THEN 'truck' ELSE 'unknown' END"
CENTRE = "trunc(x + w / 2)::INT AS cx, trunc(y + h / 2)::INT AS cy"
DIRECTION = "CASE WHEN path[1].cy < path[-1].cy THEN 'inbound' ELSE 'outbound' END"
ZONE_PATH = "list_filter(path, lambda p: p.cy BETWEEN 420 AND 550)"
SLOPED_ZONE_PATH = """list_filter(path, lambda p: 145 * p.cy::BIGINT >= 3 * p.cx::BIGINT + 5 * 12033
                                     AND 73 * 71 * p.cy::BIGINT <= 71 * p.cx::BIGINT + 73 * 38255)"""
SCALE = "CASE direction WHEN 'inbound' THEN 0.09 ELSE 0.18 END::DOUBLE"

CONFIDENT_DETECTIONS_CTE = (
    f"confident AS (SELECT DISTINCT *, {CENTRE} FROM detections WHERE score >= 0.5)"
)

TIMED_SEGMENTS_CTE = """timed AS (
    SELECT *, base_date + to_seconds(500 * (a - 1) + 120 * (c - 1)) AS start_ts
    FROM (
        SELECT * EXCLUDE (found), found.recording, try_cast(found.a AS INT) AS a, try_cast(found.b AS INT) AS b,
               try_cast(found.c AS INT) AS c, try_cast(found.d AS INT) AS d
        FROM (
            SELECT *, regexp_extract(segment_name, '(?s)^(.*?)([0-9]+)-of-([0-9]+)-([0-9]+)-of-([0-9]+)',
                                     ['recording', 'a', 'b', 'c', 'd']) AS found
            FROM segments))
    WHERE a BETWEEN 1 AND 99999 AND b BETWEEN 1 AND 99999 AND c BETWEEN 1 AND 99999 AND d BETWEEN 1 AND 99999)"""

VALID_MESSAGES_CTE = """valid AS (
    SELECT DISTINCT *, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS timestamp
    FROM record_queue
    WHERE strftime(timestamp, '%Y-%m-%d %H:%M:%S') = time_text AND year(timestamp) BETWEEN 1 AND 9999
      AND coalesce(length(vehicle_type), 0) <= 50 AND coalesce(length(direction), 0) <= 50)"""

SEGMENT_VISITS_CTE = """visits AS (
    SELECT segment_id AS scope, segment_id, frame_no, frame_no AS place,
           row_number() OVER (PARTITION BY segment_id ORDER BY frame_no) AS step
    FROM (SELECT segment_id, failed_frames, unnest(range(1, n_frames + 1)) AS frame_no FROM segments)
    WHERE list_contains(failed_frames, frame_no) IS NOT TRUE)"""

# A gap in a recording is modelled as one extra frame with no detections.
RECORDING_VISITS_CTE = """firsts AS (
    SELECT * FROM timed WHERE n_frames IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recording, a, c ORDER BY arrived_at, segment_id) = 1),
chained AS (
    SELECT *, sum(n_frames) OVER along - n_frames AS before,
           coalesce(lead([a, c]) OVER along != if(c < d, [a, c + 1], [a + 1, 1]), false) AS gap
    FROM firsts WINDOW along AS (PARTITION BY recording ORDER BY a, c)),
visits AS (
    SELECT recording AS scope, segment_id, if(f <= n_frames, f, NULL) AS frame_no, (before + f)::BIGINT AS place,
           row_number() OVER (PARTITION BY recording ORDER BY a, c, f) AS step
    FROM (SELECT *, unnest(range(1, n_frames + 1 + gap::INT)) AS f FROM chained)
    WHERE list_contains(failed_frames, f) IS NOT TRUE)"""


def tracked(
    boxes_table: str = "detections", min_score: float = 0.5, link_px: int = 50
) -> str:
    """Build the tracker CTEs ``points``, ``links``, ``births`` and ``tracked``. Requires the ``visits`` CTE."""
    return f"""points AS MATERIALIZED (
    SELECT DISTINCT scope, step, place, b.segment_id, b.frame_no, det_idx, {CENTRE}, {VEHICLE_TYPE} AS vehicle_type
    FROM {boxes_table} b JOIN visits USING (segment_id, frame_no) WHERE score >= {min_score}::DOUBLE),
links AS MATERIALIZED (
    SELECT p.*, q.frame_no AS next_frame_no, q.det_idx AS next_det_idx,
           sqrt((p.cx::DOUBLE - q.cx) ** 2 + (p.cy::DOUBLE - q.cy) ** 2) AS distance
    FROM points p JOIN points q ON q.scope = p.scope AND q.step = p.step + 1
    WHERE distance < {link_px}
    QUALIFY row_number() OVER (PARTITION BY p.scope, p.step, p.det_idx ORDER BY distance, q.det_idx) = 1),
births AS MATERIALIZED (
    SELECT p.*, row_number() OVER (PARTITION BY p.scope ORDER BY p.step, p.det_idx) - 1 AS track_id
    FROM points p ANTI JOIN links l ON l.scope = p.scope AND l.step + 1 = p.step AND l.next_det_idx = p.det_idx),
walk AS (
    SELECT scope, track_id, step, det_idx FROM births
    UNION ALL
    SELECT scope, track_id, step + 1, next_det_idx FROM walk JOIN links USING (scope, step, det_idx)),
walked AS (
    SELECT scope, track_id, max(step) AS last_step, arg_max(segment_id, step) AS last_segment_id,
           list({{'frame_no': frame_no, 'cx': cx, 'cy': cy}} ORDER BY step) AS path,
           list(vehicle_type ORDER BY step) AS votes
    FROM walk JOIN points USING (scope, step, det_idx) GROUP BY ALL),
tracked AS (
    SELECT b.segment_id, b.track_id, b.frame_no AS first_frame, b.det_idx, b.vehicle_type, last_segment_id, path,
           votes, v.place - b.place + b.frame_no AS closed_frame
    FROM births b JOIN walked w USING (scope, track_id)
    LEFT JOIN visits v ON v.scope = w.scope AND v.step = w.last_step + 1)"""


def distance(zone: str) -> str:
    return f"sqrt(({zone}[1].cx::DOUBLE - {zone}[-1].cx) ** 2 + ({zone}[1].cy::DOUBLE - {zone}[-1].cy) ** 2)"


def speed(zone: str = "zone", scale: str = SCALE, frames: str | None = None) -> str:
    seconds = f"({frames or f'len({zone})'}) * 0.04::DOUBLE"
    return f"round_even(({distance(zone)} * {scale}) / ({seconds}) * 3.6::DOUBLE * 10, 0) / 10"


def records_cte(tracks_table: str, zone: str = ZONE_PATH) -> str:
    """Build the ``records`` CTE of measurable tracks joined to their segments. Requires the ``timed`` CTE."""
    return f"""records AS (
    SELECT t.*, {speed()} AS speed, s.camera_id AS segment_camera, s.arrived_at, s.segment_name,
           s.start_ts + to_seconds(floor((closed_frame - len(path)) / 25)::BIGINT) AS timestamp
    FROM (SELECT DISTINCT *, {DIRECTION} AS direction, {zone} AS zone FROM {tracks_table}) t JOIN timed s USING (segment_id)
    WHERE closed_frame IS NOT NULL AND len(path) >= 4 AND len(zone) >= 2)"""


def speed_log(records_table: str) -> str:
    """Build the average-speed report query over ``records_table``."""
    return f"""
    SELECT *, printf('(%s, %d%s 5min, %s, %.2f km/h)', coalesce(direction, 'None'), interval_index,
                     CASE WHEN interval_index % 100 IN (11, 12, 13) THEN 'th'
                          ELSE coalesce(['st', 'nd', 'rd'][interval_index % 10], 'th') END,
                     time_label, average_speed) AS line
    FROM (
        SELECT direction, {TIME_LABEL} AS time_label,
               row_number() OVER (PARTITION BY direction ORDER BY time_label)::INT AS interval_index,
               count(*) AS vehicle_count, {OVER_LIMIT_COUNT} AS over_limit, {MEAN_SPEED} AS average_speed
        FROM {records_table} WHERE speed IS NOT NULL GROUP BY direction, time_label)"""


def alert_message_sql(id_column: str) -> str:
    template = "Speed Alert: Vehicle %d (%s) detected with speed %.2f km/h."
    return (
        f"printf('{template}', {id_column}, coalesce(vehicle_type, 'unknown'), speed)"
    )


def speed_percentile_sql(percentile: int) -> str:
    return f"list_sort(list(speed))[({percentile} * count(*) + 99) // 100]"
