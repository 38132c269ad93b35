"""Jobs that publish reports and tables derived from the fact table."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from roadtally.analytics import reports
from roadtally.analytics.quality import deduplicate_records
from roadtally.analytics.volumes import daily_summary
from roadtally.cluster import materialize
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.schemas import SCHEMAS
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import SnapshotTable, KeyedTable, ReportTable

_DAILY_SUMMARY_SCHEMA = (
    "record_date date, camera_id bigint, direction string, vehicle_count bigint, truck_count bigint,"
    " average_speed double, max_speed double, over_limit bigint, alert_count bigint"
)


def publish_speed_log(report: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/speed_log`` with the lines of a speed report and return the sorted report."""
    sorted_report = materialize(report.orderBy("direction", "time_label"))
    ReportTable(
        report.sparkSession, f"{output}/speed_log", "line string", "text"
    ).publish(sorted_report)
    return sorted_report


def publish_reports(
    records: DataFrame, output: str, settings: Settings = DEFAULTS
) -> None:
    """Write the four standard reports under ``output``, overwriting the previous versions."""
    reports_by_name = {
        "count_by_direction": reports.count_by_direction(records),
        "count_over_limit": reports.count_over_limit(records, settings),
        "count_by_time_of_day": reports.count_by_time_of_day(records, settings),
    }
    for name, report in reports_by_name.items():
        ReportTable(
            records.sparkSession, f"{output}/{name}", report.schema.toDDL()
        ).publish(report)
    publish_speed_log(
        reports.speed_report(reports.slot_totals(records, settings), settings), output
    )


def publish_daily_summary(
    records: DataFrame,
    output: str,
    dates: Sequence[dt.date] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the rows for ``dates`` in ``output/daily_summary``, defaulting to all dates that have records.

    Other dates are unchanged. If ``records`` is partitioned by ``record_date``, their partitions are pruned.
    """
    spark = records.sparkSession
    table = KeyedTable(
        spark,
        f"{output}/daily_summary",
        _DAILY_SUMMARY_SCHEMA,
        ["record_date", "camera_id", "direction"],
    )
    if dates:
        date_col = (
            col("record_date")
            if "record_date" in records.columns
            else col("timestamp").cast("date")
        )
        summary = daily_summary(records.filter(date_col.isin(*dates)), settings)
        dates_to_replace = spark.range(1).select(
            explode(lit(list(dates))).alias("record_date")
        )
    else:
        summary = daily_summary(records, settings)
        dates_to_replace = summary.select("record_date")
    table.replace(KeyScope(dates_to_replace), summary)
    return table.read()


def publish_clean_records(records: DataFrame, output: str) -> DataFrame:
    """Write a deduplicated snapshot of the fact table to ``output/clean_records``."""
    schema = f"{SCHEMAS['tracking_data']}, n_copies bigint"
    table = SnapshotTable(records.sparkSession, f"{output}/clean_records", schema)
    table.publish(deduplicate_records(records))
    return table.read()
