"""Streaming queries. Each reads its input table as a stream until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.cluster import new_work_dir
from roadtally.queries.fragments import (
    MEAN_SPEED,
    OVER_LIMIT_COUNT,
    TIME_LABEL,
    TIMED_SEGMENTS_CTE,
    VALID_MESSAGES_CTE,
    WINDOW_START,
    alert_message_sql,
    records_cte,
)
from roadtally.queries.tracking import RECORDINGS_TO_RECORDS_SQL
from roadtally.sources.inputs import load, load_stream, table_path
from roadtally.streaming.intake import ingest_segments
from roadtally.streaming.platoons import platoons
from roadtally.streaming.records import stream_queue_to_records, stream_track_alerts
from roadtally.streaming.tracking import track_deliveries, track_video_arrivals
from roadtally.streaming.windows import (
    sliding_violations,
    time_of_day_report,
    window_traffic,
)


def process_video_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each video segment on arrival, carrying open tracks over to the next segment."""
    return track_video_arrivals(
        load_stream(spark, data_dir, "media"), new_work_dir(spark, "arrivals")
    ).drain()


def stream_detections_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track vehicles across incoming segments, writing each record and alert when its track closes."""
    segments = load_stream(spark, data_dir, "segments")
    detections_path = table_path(data_dir, "detections")
    return track_deliveries(
        segments, detections_path, new_work_dir(spark, "tracking")
    ).drain()


STREAM_DETECTIONS_TO_RECORDS_SQL = RECORDINGS_TO_RECORDS_SQL


def stream_segment_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming segment and flag out-of-order arrivals."""
    statuses = ingest_segments(
        load_stream(spark, data_dir, "segments"), new_work_dir(spark, "intake")
    ).drain()
    return statuses.select(
        "segment_id", "recording", "start_ts", "status", "out_of_order"
    )


STREAM_SEGMENT_INTAKE_SQL = f"""
WITH {TIMED_SEGMENTS_CTE},
accepted AS (
    SELECT segment_id, max([a, c]) OVER (PARTITION BY recording ORDER BY arrived_at, segment_id) > [a, c] AS late
    FROM (
        SELECT * FROM timed WHERE n_frames IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY recording, a, c ORDER BY arrived_at, segment_id) = 1))
SELECT segment_id, recording, start_ts,
       CASE WHEN recording IS NULL THEN 'untimed_name' WHEN s.n_frames IS NULL THEN 'unread'
            WHEN late IS NULL THEN 'resent' ELSE 'accepted' END AS status,
       coalesce(late, false) AS out_of_order
FROM segments s LEFT JOIN timed USING (segment_id) LEFT JOIN accepted USING (segment_id)
"""


def stream_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the record queue into a new fact table, writing each message exactly once."""
    records = stream_queue_to_records(
        load_stream(spark, data_dir, "record_queue"), new_work_dir(spark, "facts")
    ).drain()
    return records.select(
        "message_id",
        "id",
        "vehicle_type",
        "direction",
        "speed",
        "timestamp",
        "camera_id",
    )


STREAM_STORE_RECORDS_SQL = f"""
WITH {VALID_MESSAGES_CTE}
SELECT message_id, row_number() OVER (ORDER BY message_id) AS id, vehicle_type, direction, speed, timestamp, camera_id
FROM valid
"""


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit speed alerts as closed tracks arrive."""
    tracks = load_stream(spark, data_dir, "tracks")
    segments = load(spark, data_dir, "segments")
    return stream_track_alerts(tracks, segments, new_work_dir(spark, "alerts")).drain()


STREAM_ALERTS_SQL = f"""
WITH {TIMED_SEGMENTS_CTE}, {records_cte("tracks")}
SELECT segment_id, track_id, camera_id, vehicle_type, direction, speed, timestamp, {alert_message_sql("track_id")} AS message
FROM records WHERE speed >= 130
"""


def stream_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, speed and violations per camera and direction in five-minute tumbling windows."""
    return window_traffic(
        load_stream(spark, data_dir, "tracking_data"), new_work_dir(spark, "windows")
    ).drain()


STREAM_WINDOW_TRAFFIC_SQL = f"""
SELECT camera_id, direction, {WINDOW_START} AS window_start, count(*) AS vehicle_count,
       {MEAN_SPEED} AS average_speed, {OVER_LIMIT_COUNT} AS over_limit
FROM tracking_data GROUP BY ALL
"""


def stream_time_of_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the vehicle count and average speed per direction and time-of-day slot."""
    return time_of_day_report(
        load_stream(spark, data_dir, "tracking_data"), new_work_dir(spark, "report")
    ).drain()


STREAM_TIME_OF_DAY_REPORT_SQL = f"""
SELECT direction, {TIME_LABEL} AS time_label,
       row_number() OVER (PARTITION BY direction ORDER BY time_label)::INT AS interval_index,
       count(*) AS total_count, {MEAN_SPEED} AS average_speed
FROM tracking_data GROUP BY direction, time_label
"""


def stream_sliding_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning when a camera records five or more violations in a 15-minute sliding window."""
    return sliding_violations(
        load_stream(spark, data_dir, "tracking_data"), new_work_dir(spark, "warnings")
    ).drain()


STREAM_SLIDING_VIOLATIONS_SQL = f"""
SELECT camera_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS vehicle_count,
       {OVER_LIMIT_COUNT} AS over_limit, over_limit / vehicle_count AS violation_share
FROM (SELECT *, {WINDOW_START} - to_minutes(unnest([0, 5, 10])) AS window_start FROM tracking_data)
GROUP BY camera_id, window_start HAVING over_limit >= 5
"""


def stream_platoons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely following vehicles into platoons as their records arrive."""
    return platoons(
        load_stream(spark, data_dir, "tracking_data"), new_work_dir(spark, "platoons")
    ).drain()


STREAM_PLATOONS_SQL = f"""
WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY camera_id, direction ORDER BY timestamp, id) AS gap
    FROM tracking_data),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 3 SECOND)
              OVER (PARTITION BY camera_id, direction ORDER BY timestamp, id) AS run
    FROM gaps)
SELECT camera_id, direction, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS vehicle_count,
       {MEAN_SPEED} AS average_speed
FROM runs GROUP BY camera_id, direction, run HAVING count(*) >= 3
"""
