"""Stateful window aggregations, published after every micro-batch.

There is no watermark: late records always count, so windows are never evicted from the state store. State
is kept off-heap in RocksDB unless the session configures another provider.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    timestamp_seconds,
    unix_seconds,
    window,
)

from roadtally.analytics.reports import number_slots, slot_totals
from roadtally.functions.clock import to_epoch_seconds, from_epoch_seconds
from roadtally.functions.speeds import average_speed, is_violation, traffic_aggregates
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.tables import SnapshotTable, KeyedTable
from roadtally.streaming.stream import Stream

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def window_traffic(
    records: DataFrame, output: str, settings: Settings = DEFAULTS
) -> Stream:
    """Upsert volume, mean speed and violations per camera, direction and time slot into ``output/windows``."""
    totals = (
        _with_event_time(records)
        .groupBy(
            "camera_id",
            "direction",
            window("event_time", f"{settings.slot_minutes} minutes"),
        )
        .agg(*traffic_aggregates(settings))
        .select("*", _window_bound("start"), average_speed())
    )
    table = KeyedTable(
        records.sparkSession,
        f"{output}/windows",
        "camera_id bigint, direction string, window_start timestamp_ntz, vehicle_count bigint,"
        " average_speed double, over_limit bigint",
        ["camera_id", "direction", "window_start"],
    )
    return _build_publishing_job(totals, "update", table, table.upsert, output)


def sliding_violations(
    records: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    minutes: int = 15,
    min_violations: int = 5,
) -> Stream:
    """Upsert sliding windows in which a camera saw at least ``min_violations`` into ``output/warnings``.

    Windows are ``minutes`` long and slide by one time slot. Counts only increase, so rows never need deleting.
    """
    warnings = (
        _with_event_time(records)
        .groupBy(
            "camera_id",
            window(
                "event_time", f"{minutes} minutes", f"{settings.slot_minutes} minutes"
            ),
        )
        .agg(
            count("*").alias("vehicle_count"),
            count_if(is_violation(settings)).alias("over_limit"),
        )
        .filter(col("over_limit") >= min_violations)
        .select("*", _window_bound("start"), _window_bound("end"))
        .withColumn("violation_share", expr("over_limit / vehicle_count"))
    )
    table = KeyedTable(
        records.sparkSession,
        f"{output}/warnings",
        "camera_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, vehicle_count bigint,"
        " over_limit bigint, violation_share double",
        ["camera_id", "window_start"],
    )
    return _build_publishing_job(warnings, "update", table, table.upsert, output)


def time_of_day_report(
    records: DataFrame, output: str, settings: Settings = DEFAULTS
) -> Stream:
    """Aggregate count and mean speed per direction and time-of-day slot. Each batch overwrites ``output/report``."""
    table = SnapshotTable(
        records.sparkSession,
        f"{output}/report",
        "direction string, time_label string, interval_index int, total_count bigint, average_speed double",
    )

    def publish_report(totals: DataFrame, batch_id: int) -> None:
        table.publish(
            number_slots(totals, settings).withColumnRenamed(
                "vehicle_count", "total_count"
            ),
            batch_id,
        )

    return _build_publishing_job(
        slot_totals(records, settings), "complete", table, publish_report, output
    )


def _with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``, the wall-clock time interpreted as UTC, so that time zones cannot shift the windows."""
    return records.withColumn(
        "event_time", timestamp_seconds(to_epoch_seconds(col("timestamp")))
    )


def _window_bound(bound: str) -> Column:
    return from_epoch_seconds(unix_seconds(f"window.{bound}")).alias(f"window_{bound}")


def _build_publishing_job(
    totals: DataFrame,
    output_mode: str,
    table: KeyedTable | SnapshotTable,
    write_fn: Callable,
    output: str,
) -> Stream:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # Already published before a crash. The batch must still be evaluated to commit the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, batch_id)

    state_store_conf = (
        {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
        if output_mode == "update"
        else {}
    )
    return Stream(
        totals.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        output,
        table.read,
        state_store_conf,
    )
