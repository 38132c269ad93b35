"""Standard reports on the fact table: volume, violations and average speed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, row_number, when, window

from roadtally.functions.clock import slot_label, slot_of_day
from roadtally.functions.speeds import (
    average_speed,
    is_alert,
    is_violation,
    speed_limit,
    traffic_aggregates,
)
from roadtally.functions.text import format_report_line
from roadtally.settings import DEFAULTS, Settings


def count_by_direction(records: DataFrame) -> DataFrame:
    """Count vehicles per raw ``direction`` value, including null."""
    return records.groupBy("direction").agg(count("*").alias("vehicle_count"))


def count_over_limit(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single row with the number of cars and trucks over their speed limit.

    The filter is pushed down to the source. The count rechecks the predicate because some databases
    treat ``'truck '`` as equal to ``'truck'``.
    """
    violation = is_violation(settings)
    return records.filter(violation).agg(count_if(violation).alias("total_exceeded"))


def slot_totals(
    records: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Compute the mergeable aggregates per direction and time-of-day slot that all standard reports derive from."""
    slot = slot_of_day(col("timestamp"), settings.slot_s).alias("slot")
    return records.groupBy("direction", slot).agg(
        *traffic_aggregates(settings), *extra_aggs
    )


def label_slots(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``time_label`` and ``average_speed`` to slot totals."""
    return totals.select(
        "*",
        slot_label(col("slot"), settings.slot_s).alias("time_label"),
        average_speed(),
    )


def number_slots(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label slot totals and add ``interval_index``, a 1-based row number within each direction."""
    interval_index = row_number().over(Window.partitionBy("direction").orderBy("slot"))
    return label_slots(totals, settings).withColumn("interval_index", interval_index)


def count_by_time_of_day(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count vehicles per time-of-day slot and direction across all dates, sorted by slot and direction."""
    return (
        label_slots(slot_totals(records, settings), settings)
        .selectExpr(
            "time_label AS timestamp", "direction", "vehicle_count AS total_count"
        )
        .orderBy("timestamp", "direction")
    )


def speed_report(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the slots with at least one measured speed, each with its formatted average-speed log ``line``."""
    return number_slots(totals.filter("speed_count > 0"), settings).select(
        "direction",
        "time_label",
        "interval_index",
        "vehicle_count",
        "over_limit",
        "average_speed",
        format_report_line(settings.slot_minutes).alias("line"),
    )


def slot_overview(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each slot's vehicle, violation and alert counts with its average-speed log line."""
    totals = slot_totals(
        records, settings, count_if(is_alert(settings)).alias("alert_count")
    )
    count_cols = ["interval_index", "vehicle_count", "over_limit", "alert_count"]
    line = format_report_line(settings.slot_minutes).alias("line")
    return number_slots(totals, settings).select(
        "direction", "time_label", *count_cols, "average_speed", line
    )


def count_by_window(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count vehicles per direction in tumbling windows of ``settings.slot_minutes`` minutes."""
    return (
        records.groupBy(
            window("timestamp", f"{settings.slot_minutes} minutes"), "direction"
        )
        .agg(count("*").alias("vehicle_count"))
        .selectExpr(
            "date(window.start) AS record_date",
            "window.start AS window_start",
            "window.end AS window_end",
            "direction",
            "vehicle_count",
        )
    )


def speed_limit_flags(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each record's speed limit and a flag that is 1 if the limit was exceeded, otherwise 0."""
    return records.select(
        "id",
        "timestamp",
        "vehicle_type",
        "speed",
        speed_limit(settings.car_limit, settings.truck_limit).alias("speed_limit"),
        when(is_violation(settings), 1).otherwise(0).alias("exceeded_speed_limit"),
    )


def preview_records(records: DataFrame, n_rows: int = 1000) -> DataFrame:
    """Return the earliest ``n_rows`` records with the date and time columns that reports group by."""
    return (
        records.orderBy("timestamp", "id")
        .limit(n_rows)
        .selectExpr(
            "row_number() OVER (ORDER BY timestamp, id) AS row_no",
            "id",
            "vehicle_type",
            "direction",
            "speed",
            "timestamp",
            "date(timestamp) AS record_date",
            "hour(timestamp) AS hour_of_day",
            "minute(timestamp) AS minute_of_hour",
            "int(minute(timestamp) div 5) AS five_min_bucket",
        )
    )
