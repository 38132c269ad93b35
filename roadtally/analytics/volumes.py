"""Traffic volume aggregations and time series.

Window functions here run over per-slot aggregates rather than individual records, so partition
size depends on the time range and not on a camera's traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    row_number,
    struct,
)

from roadtally.cluster import materialize
from roadtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    period_start,
)
from roadtally.functions.speeds import (
    SPEED_TOTAL_COLUMNS,
    TRAFFIC_TOTAL_COLUMNS,
    average_speed,
    is_alert,
    speed_aggregates,
    sum_aggregates,
    traffic_aggregates,
)
from roadtally.operators.ordering import with_previous_row
from roadtally.settings import DEFAULTS, Settings

FLOW_KEY = ["camera_id", "direction"]
HOURS_PER_WEEK = 7 * 24


def daily_summary(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate volume, truck count, speeds, violations and alerts by date, camera and direction."""
    metric_columns = [
        "vehicle_count",
        "truck_count",
        average_speed(),
        "max_speed",
        "over_limit",
        "alert_count",
    ]
    return (
        records.groupBy(expr("date(timestamp) AS record_date"), *FLOW_KEY)
        .agg(
            *traffic_aggregates(settings),
            expr("count_if(vehicle_type = 'truck') AS truck_count"),
            F.max("speed").alias("max_speed"),
            count_if(is_alert(settings)).alias("alert_count"),
        )
        .select("record_date", *FLOW_KEY, *metric_columns)
    )


def traffic_rollup(
    records: DataFrame, cameras: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up totals for the network (``level`` 0), each road (1), each camera (2) and each direction (3)."""
    flow_totals = records.groupBy(FLOW_KEY).agg(*traffic_aggregates(settings))
    # A rollup of empty input returns no rows; this placeholder guarantees the network-level row.
    placeholder_row = records.sparkSession.sql(
        "SELECT 0L AS vehicle_count, 0L AS over_limit"
    )
    return (
        flow_totals.join(cameras.select("camera_id", "road"), "camera_id", "left")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("road", *FLOW_KEY)
        .agg(
            expr("int(3 - bit_count(grouping_id())) AS level"),
            *sum_aggregates(TRAFFIC_TOTAL_COLUMNS),
        )
        .filter("level = 0 OR vehicle_count > 0")
        .select(
            "level", "road", *FLOW_KEY, "vehicle_count", "over_limit", average_speed()
        )
    )


def hourly_counts(records: DataFrame) -> tuple[DataFrame, range]:
    """Return ``vehicle_count`` per camera and non-empty ``hour``, and the range of hours covered."""
    hour = period_index(col("timestamp"), SECONDS_PER_HOUR).alias("hour")
    counts = materialize(
        records.groupBy("camera_id", hour).agg(count("*").alias("vehicle_count"))
    )
    min_hour, max_hour = counts.agg(F.min("hour"), F.max("hour")).first()
    return counts, range(0) if min_hour is None else range(min_hour, max_hour + 1)


def fill_missing_hours(
    cameras: DataFrame, counts: DataFrame, hours: range
) -> DataFrame:
    """Return a row for every combination of ``cameras`` and ``hours``, filling missing counts with 0."""
    return (
        cameras.withColumn(
            "hour", expr(f"explode(sequence({hours.start}L, {hours.stop - 1}L))")
        )
        .join(counts, ["camera_id", "hour"], "left")
        .fillna(0, "vehicle_count")
        .withColumn("hour_start", period_start(col("hour"), SECONDS_PER_HOUR))
    )


def hourly_volume_series(records: DataFrame) -> DataFrame:
    """Build a gap-filled hourly series per camera, with a rolling 24-hour total and week-over-week change."""
    counts, hours = hourly_counts(records)
    window = Window.partitionBy("camera_id").orderBy("hour")
    return fill_missing_hours(
        counts.select("camera_id").distinct(), counts, hours
    ).select(
        "camera_id",
        "hour_start",
        "vehicle_count",
        F.sum("vehicle_count").over(window.rowsBetween(-23, 0)).alias("count_24h"),
        (
            col("vehicle_count") - lag("vehicle_count", HOURS_PER_WEEK).over(window)
        ).alias("week_change"),
    )


def peak_hours(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find each day's busiest 60-minute window per camera and direction, with the peak-hour factor.

    The earliest peak window either starts at midnight or ends with a non-empty slot, so it is enough
    to evaluate a trailing one-hour window at each slot that has records.
    """
    slots_per_hour = SECONDS_PER_HOUR // settings.slot_s
    slots_per_day = SECONDS_PER_DAY // settings.slot_s
    trailing_hour = (
        Window.partitionBy(*FLOW_KEY, "day")
        .orderBy("slot")
        .rangeBetween(1 - slots_per_hour, 0)
    )
    candidate = struct(
        F.sum("count").over(trailing_hour).alias("total"),
        (-col("slot")).alias("earliness"),
        F.max("count").over(trailing_hour).alias("busiest"),
    )
    peak_start_slot = expr(
        f"greatest(day * {slots_per_day}, 1 - {slots_per_hour} - peak.earliness)"
    )
    return (
        records.groupBy(
            *FLOW_KEY, period_index(col("timestamp"), settings.slot_s).alias("slot")
        )
        .count()
        .withColumn("day", floor(col("slot") / slots_per_day))
        .withColumn("candidate", candidate)
        .groupBy(*FLOW_KEY, "day")
        .agg(F.max("candidate").alias("peak"), F.sum("count").alias("day_count"))
        .withColumn("peak_start", period_start(peak_start_slot, settings.slot_s))
        .selectExpr(
            *FLOW_KEY,
            "date(peak_start) AS record_date",
            "peak_start",
            "peak.total AS peak_count",
            "day_count",
            f"peak.total / ({slots_per_hour} * peak.busiest) AS peak_factor",
        )
    )


def congestion_episodes(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    below_kmh: int = 40,
    min_vehicles: int = 3,
) -> DataFrame:
    """Find runs of consecutive slots with at least ``min_vehicles`` and a mean speed under ``below_kmh``."""
    # Gaps and islands: slot minus row number is constant within a run of consecutive slots.
    episode_id = col("slot") - row_number().over(
        Window.partitionBy(FLOW_KEY).orderBy("slot")
    )
    return (
        records.filter("speed IS NOT NULL")
        .groupBy(
            *FLOW_KEY, period_index(col("timestamp"), settings.slot_s).alias("slot")
        )
        .agg(*speed_aggregates())
        .filter(
            f"speed_count >= {min_vehicles} AND speed_tenths < {10 * below_kmh} * speed_count"
        )
        .withColumn("episode", episode_id)
        .groupBy(*FLOW_KEY, "episode")
        .agg(
            period_start(F.min("slot"), settings.slot_s).alias("episode_start"),
            period_start(F.max("slot") + 1, settings.slot_s).alias("episode_end"),
            count("*").cast("int").alias("n_windows"),
            *sum_aggregates(SPEED_TOTAL_COLUMNS),
        )
        .select(
            *FLOW_KEY,
            "episode_start",
            "episode_end",
            "n_windows",
            "vehicle_count",
            average_speed(),
        )
    )


def vehicle_headways(records: DataFrame) -> DataFrame:
    """Compute each vehicle's time gap and speed difference to the preceding vehicle, per camera and direction."""
    projected = records.select("id", "timestamp", *FLOW_KEY, "speed")
    return with_previous_row(
        projected, FLOW_KEY, ["timestamp", "id"], "leader"
    ).selectExpr(
        "id",
        "timestamp",
        *FLOW_KEY,
        "leader.id AS leader_id",
        "bigint(timestamp - leader.timestamp) AS headway_s",
        "(rint(speed * 10) - rint(leader.speed * 10)) / 10 AS speed_diff",
    )
