"""Jobs that turn detections into stored vehicle records.

Tables under ``output``: ``records``, ``alerts`` and ``rejects``. A segment's records are committed
atomically and later runs skip segments that are already stored, so a failed run is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, zeroifnull

from roadtally.analytics.reports import slot_totals, speed_report
from roadtally.cluster import broadcast_if_small, materialize
from roadtally.functions.paths import (
    SLOPED_BOTTOM,
    SLOPED_TOP,
    Edge,
    points_in_sloped_zone,
)
from roadtally.functions.speeds import average_speed, is_alert, speed_aggregates
from roadtally.operators.detections import trim_class_names
from roadtally.operators.measuring import (
    MEASURES_SCHEMA,
    RECORD_COLUMNS,
    TRACK_KEY,
    build_speed_alerts,
    to_records,
    with_track_summary,
)
from roadtally.operators.ordering import with_row_numbers
from roadtally.operators.segments import (
    ARRIVAL_ORDER,
    filter_timed_segments,
    unusable_reason,
    with_position,
)
from roadtally.operators.tracking import track_outlines
from roadtally.plans.publishing import publish_speed_log
from roadtally.plans.records import append_with_sequential_ids
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import AppendTable, KeyedTable

_RECORD_SCHEMA = f"id bigint, segment_id bigint, track_id bigint, camera_id bigint, {MEASURES_SCHEMA}, alert boolean"
_CLOSING_ORDER = [*ARRIVAL_ORDER, "closed_frame", "track_id"]


def measure_detections(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each timed segment independently and measure its tracks. Records keep their segment's columns."""
    timed_segments = filter_timed_segments(segments, settings)
    return to_records(
        track_outlines(detections, timed_segments, settings), timed_segments, settings
    )


def detections_to_records(
    detections: DataFrame,
    segments: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Store the records of all segments, assigning ids in the order in which their tracks closed.

    If the ``classes`` lookup is given, each record also gets the ``class_id`` and ``class_name`` of its first detection.
    """
    spark = segments.sparkSession
    rejects = AppendTable(
        spark,
        f"{output}/rejects",
        "segment_id bigint, segment_name string, reject_reason string",
    )
    rejects.append_unseen(_get_rejected_segments(segments, settings), ["segment_id"])

    schema = (
        _RECORD_SCHEMA
        if classes is None
        else f"{_RECORD_SCHEMA}, class_id bigint, class_name string"
    )
    records = AppendTable(spark, f"{output}/records", schema)
    if records.batches():
        segments = materialize(records.unseen(segments, ["segment_id"]))
        detections = KeyScope(segments.select("segment_id")).pick(detections)
    measured = measure_detections(detections, segments, settings)
    if classes is not None:
        measured = measured.join(
            broadcast_if_small(trim_class_names(classes)), "class_id", "left"
        )
    new_records = measured.withColumn("alert", is_alert(settings)).select(
        "arrived_at", "closed_frame", *records.columns[1:]
    )
    append_with_sequential_ids(records, materialize(new_records), _CLOSING_ORDER)

    _append_alerts(records, output, settings)
    return records.read()


def detections_to_speed_report(
    detections: DataFrame,
    segments: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the records, then publish the average-speed log over all stored records."""
    records = detections_to_records(detections, segments, output, settings)
    return publish_speed_log(
        speed_report(slot_totals(records, settings), settings), output
    )


def traffic_by_class(
    detections: DataFrame,
    segments: DataFrame,
    classes: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the records with their class names, then aggregate all stored records by camera, direction and class."""
    return (
        detections_to_records(detections, segments, output, settings, classes)
        .groupBy("camera_id", "direction", "class_id", "class_name")
        .agg(*speed_aggregates(), count_if("alert").alias("alert_count"))
        .select(
            "camera_id",
            "direction",
            "class_id",
            "class_name",
            "vehicle_count",
            average_speed(),
            "alert_count",
        )
    )


def rezone_records(
    detections: DataFrame,
    segments: DataFrame,
    output: str,
    top: Edge = SLOPED_TOP,
    bottom: Edge = SLOPED_BOTTOM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Remeasure all tracks in the zone between two sloped edges and update ``records`` and ``alerts`` to match.

    The tables are initialized from the flat-zone records, which are kept under ``output/flat``. Returns each
    track that produces a record in either zone, with its ``old_speed`` and ``change`` type. Existing records
    keep their ids, and added records continue from the maximum id.
    """
    spark = segments.sparkSession
    timed_segments = filter_timed_segments(segments, settings)
    old_records = detections_to_records(
        detections, segments, f"{output}/flat", settings
    )
    tracks = track_outlines(
        detections, timed_segments, settings, path_fields=("cx", "cy")
    )
    tracks = tracks.select(*TRACK_KEY, "vehicle_type", "closed_frame", "path")
    new_records = to_records(
        with_track_summary(
            tracks, zone=points_in_sloped_zone(col("path"), top, bottom)
        ),
        timed_segments,
        settings,
    )
    new_records = materialize(
        new_records.select(*RECORD_COLUMNS, "arrived_at", "closed_frame")
    )

    max_id = old_records.agg(zeroifnull(F.max("id"))).first()[0]
    added = with_row_numbers(
        new_records.join(old_records, TRACK_KEY, "left_anti"),
        _CLOSING_ORDER,
        "id",
        after=max_id,
    )
    existing = old_records.withColumnRenamed("speed", "old_speed").join(
        new_records.select(*TRACK_KEY, "speed"), TRACK_KEY, "left"
    )
    change_expr = """CASE WHEN old_speed IS NULL THEN 'added' WHEN speed IS NULL THEN 'removed'
                     WHEN speed != old_speed THEN 'updated' ELSE 'kept' END"""
    changes = materialize(
        existing.unionByName(added, allowMissingColumns=True)
        .select(
            *TRACK_KEY,
            "id",
            "camera_id",
            "vehicle_type",
            "direction",
            "timestamp",
            "old_speed",
            "speed",
        )
        .withColumns(
            {
                "alert": coalesce(is_alert(settings), lit(False)),
                "change": expr(change_expr),
            }
        )
    )

    records = KeyedTable(spark, f"{output}/records", _RECORD_SCHEMA, TRACK_KEY)
    if not records.batches():
        records.upsert(old_records)
    current_records = changes.filter("change != 'removed'")
    segment_scope = KeyScope(segments.select("segment_id"))
    alerts = KeyedTable(
        spark, f"{output}/alerts", f"{_RECORD_SCHEMA}, message string", TRACK_KEY
    )
    alerts.replace(
        segment_scope, build_speed_alerts(current_records, "track_id", settings)
    )
    records.replace(segment_scope, current_records)
    return changes


def _get_rejected_segments(segments: DataFrame, settings: Settings) -> DataFrame:
    validated = with_position(segments, settings).withColumn(
        "reject_reason", unusable_reason()
    )
    return validated.filter("reject_reason IS NOT NULL")


def _append_alerts(records: AppendTable, output: str, settings: Settings) -> None:
    """Append alerts for new records. Alert batch N covers records up to batch N, so alerts catch up after a failure."""
    alerts = AppendTable(
        records.spark, f"{output}/alerts", f"{records.schema}, message string"
    )
    alerts.append(
        build_speed_alerts(
            records.read(since=alerts.newest() + 1), "track_id", settings
        ),
        records.newest(),
    )
