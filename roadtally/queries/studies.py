"""Traffic volume and speed analytics on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import speeds, volumes
from roadtally.queries.fragments import (
    MEAN_SPEED,
    OVER_LIMIT_COUNT,
    TIME_LABEL,
    IS_VIOLATION,
    WINDOW_START,
    speed_percentile_sql,
)
from roadtally.sources.inputs import load


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, violations and mean speed at the network, road, camera and direction levels."""
    return volumes.traffic_rollup(
        load(spark, data_dir, "tracking_data"), load(spark, data_dir, "cameras")
    )


TRAFFIC_ROLLUP_SQL = f"""
SELECT (3 - grouping(road) - grouping(camera_id) - grouping(direction))::INT AS level, road, camera_id, direction,
       count(*) AS vehicle_count, {OVER_LIMIT_COUNT} AS over_limit, {MEAN_SPEED} AS average_speed
FROM tracking_data LEFT JOIN cameras USING (camera_id) GROUP BY ROLLUP (road, camera_id, direction)
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per camera, direction and day."""
    return volumes.peak_hours(load(spark, data_dir, "tracking_data"))


PEAK_HOURS_SQL = f"""
WITH slots AS (
    SELECT camera_id, direction, timestamp::DATE AS record_date, {WINDOW_START} AS slot, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY camera_id, direction, record_date)::BIGINT AS day_count
    FROM tracking_data GROUP BY 1, 2, 3, 4),
hours AS (
    SELECT camera_id, direction, record_date, slot - to_minutes(back) AS peak_start, sum(n)::BIGINT AS peak_count,
           day_count, sum(n) / (12 * max(n)) AS peak_factor
    FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM slots) WHERE peak_start::DATE = record_date
      AND peak_start::TIME <= TIME '23:00:00'
    GROUP BY ALL)
SELECT * FROM hours
QUALIFY row_number() OVER (PARTITION BY camera_id, direction, record_date ORDER BY peak_count DESC, peak_start) = 1
"""


def vehicle_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's time headway and speed difference to the preceding vehicle."""
    return volumes.vehicle_headways(load(spark, data_dir, "tracking_data"))


VEHICLE_HEADWAYS_SQL = """
SELECT id, timestamp, camera_id, direction, lag(id) OVER flow AS leader_id,
       date_diff('second', lag(timestamp) OVER flow, timestamp) AS headway_s,
       round(speed - lag(speed) OVER flow, 1) AS speed_diff
FROM tracking_data WINDOW flow AS (PARTITION BY camera_id, direction ORDER BY timestamp, id)
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive five-minute windows with low average speed into congestion episodes."""
    return volumes.congestion_episodes(load(spark, data_dir, "tracking_data"))


CONGESTION_EPISODES_SQL = f"""
WITH slow AS (
    SELECT *, {WINDOW_START} AS slot FROM tracking_data WHERE speed IS NOT NULL
    WINDOW w AS (PARTITION BY camera_id, direction, slot)
    QUALIFY count(*) OVER w >= 3 AND sum(speed::DECIMAL(18, 1)) OVER w < 40 * count(*) OVER w)
SELECT camera_id, direction, min(slot) AS episode_start, max(slot) + INTERVAL 5 MINUTE AS episode_end,
       count(DISTINCT slot)::INT AS n_windows, count(*) AS vehicle_count, {MEAN_SPEED} AS average_speed
FROM (
    SELECT *, slot - to_minutes(5 * dense_rank() OVER (PARTITION BY camera_id, direction ORDER BY slot)) AS episode
    FROM slow)
GROUP BY camera_id, direction, episode
"""


def hourly_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly volume series per camera, with a rolling 24-hour sum and week-over-week change."""
    return volumes.hourly_volume_series(load(spark, data_dir, "tracking_data"))


HOURLY_VOLUME_SERIES_SQL = """
WITH seen AS (
    SELECT camera_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS n FROM tracking_data GROUP BY ALL),
grid AS (
    SELECT camera_id,
           unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM seen)) AS hour_start
    FROM (SELECT DISTINCT camera_id FROM seen)),
series AS (SELECT grid.*, coalesce(n, 0) AS vehicle_count FROM grid LEFT JOIN seen USING (camera_id, hour_start))
SELECT *, sum(vehicle_count) OVER (camera ROWS 23 PRECEDING)::BIGINT AS count_24h,
       vehicle_count - lag(vehicle_count, 168) OVER camera AS week_change
FROM series WINDOW camera AS (PARTITION BY camera_id ORDER BY hour_start)
"""


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 15th, 50th and 85th percentile speeds per camera, direction and vehicle type."""
    return speeds.spot_speeds(load(spark, data_dir, "tracking_data"))


SPEED_PERCENTILES_SQL = f"""
SELECT camera_id, direction, vehicle_type, count(*) AS n_speeds,
       {speed_percentile_sql(15)} AS p15, {speed_percentile_sql(50)} AS p50, {speed_percentile_sql(85)} AS p85
FROM tracking_data WHERE speed IS NOT NULL GROUP BY ALL
"""


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide 50th, 85th and 95th percentile speeds per direction and time-of-day slot."""
    return speeds.speeds_by_time_of_day(load(spark, data_dir, "tracking_data"))


APPROX_SPEED_QUANTILES_SQL = f"""
SELECT direction, {TIME_LABEL} AS time_label, count(*) AS n_speeds,
       {speed_percentile_sql(50)} AS p50, {speed_percentile_sql(85)} AS p85, {speed_percentile_sql(95)} AS p95
FROM tracking_data WHERE speed IS NOT NULL GROUP BY ALL
"""


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed outliers (possible tracking errors) per camera and direction, using median absolute deviation."""
    return speeds.find_speed_outliers(load(spark, data_dir, "tracking_data"))


SPEED_OUTLIERS_SQL = """
WITH centred AS (
    SELECT *, quantile_disc(speed, 0.5) OVER flow AS median_speed,
           abs(speed::DECIMAL(18, 1) - median_speed::DECIMAL(18, 1)) AS deviation
    FROM tracking_data WHERE speed IS NOT NULL
    WINDOW flow AS (PARTITION BY camera_id, direction) QUALIFY count(*) OVER flow >= 20)
SELECT id, timestamp, camera_id, direction, speed, median_speed, usual::DOUBLE AS mad
FROM (SELECT *, quantile_disc(deviation, 0.5) OVER (PARTITION BY camera_id, direction) AS usual FROM centred)
WHERE usual > 0 AND deviation > 5 * usual
"""


def top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three violations per camera and day, ranked by speed over the limit."""
    return speeds.top_speeders(load(spark, data_dir, "tracking_data"))


TOP_SPEEDERS_SQL = f"""
SELECT camera_id, timestamp::DATE AS record_date,
       row_number() OVER (PARTITION BY camera_id, record_date ORDER BY excess DESC, timestamp, id)::INT AS place,
       id, timestamp, vehicle_type, speed, excess
FROM (SELECT *, round(speed - if(vehicle_type = 'car', 90, 80), 1) AS excess FROM tracking_data WHERE {IS_VIOLATION})
QUALIFY place <= 3
"""


def violation_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of violations for manual review, stratified by camera and vehicle type."""
    return speeds.sample_violations(load(spark, data_dir, "tracking_data"))
