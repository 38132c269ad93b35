"""Queries for the standard traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import reports
from roadtally.cluster import new_work_dir
from roadtally.operators import measuring
from roadtally.plans import merging, publishing
from roadtally.queries.fragments import (
    MEAN_SPEED,
    OVER_LIMIT_COUNT,
    TIME_LABEL,
    VALID_MESSAGES_CTE,
    IS_VIOLATION,
    WINDOW_START,
    alert_message_sql,
    speed_log,
)
from roadtally.sources.inputs import load


def count_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles went in each direction."""
    return reports.count_by_direction(load(spark, data_dir, "tracking_data"))


COUNT_BY_DIRECTION_SQL = (
    "SELECT direction, count(*) AS vehicle_count FROM tracking_data GROUP BY ALL"
)


def count_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles that exceeded the speed limit for their type."""
    return reports.count_over_limit(load(spark, data_dir, "tracking_data"))


COUNT_OVER_LIMIT_SQL = f"SELECT {OVER_LIMIT_COUNT} AS total_exceeded FROM tracking_data"


def count_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per direction and five-minute slot of the day, across all dates."""
    return reports.count_by_time_of_day(load(spark, data_dir, "tracking_data"))


COUNT_BY_TIME_OF_DAY_SQL = f"""
SELECT {TIME_LABEL} AS timestamp, direction, count(*) AS total_count FROM tracking_data GROUP BY 1, 2
"""


def avg_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text log of average speed per direction and five-minute slot of the day."""
    report = reports.speed_report(
        reports.slot_totals(load(spark, data_dir, "tracking_data"))
    )
    return publishing.publish_speed_log(
        report.drop("vehicle_count", "over_limit"), new_work_dir(spark, "report")
    )


AVG_SPEED_REPORT_SQL = (
    f"SELECT * EXCLUDE (vehicle_count, over_limit) FROM ({speed_log('tracking_data')})"
)


def count_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per date, five-minute window and direction."""
    return reports.count_by_window(load(spark, data_dir, "tracking_data"))


COUNT_BY_WINDOW_SQL = f"""
SELECT timestamp::DATE AS record_date, {WINDOW_START} AS window_start,
       {WINDOW_START} + INTERVAL 5 MINUTE AS window_end, direction, count(*) AS vehicle_count
FROM tracking_data GROUP BY ALL
"""


def speed_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its speed limit and a flag for whether the limit was exceeded."""
    return reports.speed_limit_flags(load(spark, data_dir, "tracking_data"))


SPEED_LIMIT_FLAGS_SQL = f"""
SELECT id, timestamp, vehicle_type, speed, CASE vehicle_type WHEN 'car' THEN 90 WHEN 'truck' THEN 80 END AS speed_limit,
       {IS_VIOLATION}::INT AS exceeded_speed_limit
FROM tracking_data
"""


def speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert message for each stored record with a speed of 130 km/h or more."""
    alerts = measuring.build_speed_alerts(load(spark, data_dir, "tracking_data"), "id")
    return alerts.select(
        "id", "timestamp", "camera_id", "vehicle_type", "speed", "message"
    )


SPEED_ALERTS_SQL = f"""
SELECT id, timestamp, camera_id, vehicle_type, speed, {alert_message_sql("id")} AS message
FROM tracking_data WHERE speed >= 130
"""


def records_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 records by timestamp, with the date and time columns that the reports group by."""
    return reports.preview_records(load(spark, data_dir, "tracking_data"))


RECORDS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY timestamp, id)::INT AS row_no, id, vehicle_type, direction, speed, timestamp,
       timestamp::DATE AS record_date, hour(timestamp)::INT AS hour_of_day, minute(timestamp)::INT AS minute_of_hour,
       (minute(timestamp) // 5)::INT AS five_min_bucket
FROM tracking_data QUALIFY row_no <= 1000
"""


def refresh_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial slot totals for the reports, then incrementally merge in the queued messages."""
    output = new_work_dir(spark, "totals")
    merging.build_slot_totals(load(spark, data_dir, "tracking_data"), output)
    for messages in merging.split_by_time(
        load(spark, data_dir, "record_queue"), "queued_at"
    ):
        totals = merging.refresh_slot_totals(messages, output)
    columns = [
        "direction",
        "time_label",
        "vehicle_count",
        "speed_count",
        "average_speed",
        "over_limit",
    ]
    return reports.label_slots(totals).select(columns)


REFRESH_SLOT_TOTALS_SQL = f"""
WITH {VALID_MESSAGES_CTE}
SELECT direction, {TIME_LABEL} AS time_label, count(*) AS vehicle_count, count(speed) AS speed_count,
       {MEAN_SPEED} AS average_speed, {OVER_LIMIT_COUNT} AS over_limit
FROM (SELECT * FROM tracking_data UNION ALL BY NAME SELECT * FROM valid) GROUP BY ALL
"""


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish volume, truck count, speeds, violations and alerts per date, camera and direction."""
    return publishing.publish_daily_summary(
        load(spark, data_dir, "tracking_data"), new_work_dir(spark, "daily")
    )


DAILY_TRAFFIC_SUMMARY_SQL = f"""
SELECT timestamp::DATE AS record_date, camera_id, direction, count(*) AS vehicle_count,
       count(*) FILTER (vehicle_type = 'truck') AS truck_count, {MEAN_SPEED} AS average_speed,
       max(speed) AS max_speed, {OVER_LIMIT_COUNT} AS over_limit, count(*) FILTER (speed >= 130) AS alert_count
FROM tracking_data GROUP BY ALL
"""
