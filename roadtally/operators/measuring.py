"""Derive vehicle records from tracks: direction, speed, first-seen timestamp and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    lit,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from roadtally.cluster import broadcast_if_small
from roadtally.functions import paths
from roadtally.functions.evaluation import evaluate_once
from roadtally.functions.speeds import is_alert, speed_limit
from roadtally.functions.text import format_alert_message
from roadtally.operators.segments import filter_timed_segments
from roadtally.settings import DEFAULTS, Settings

TRACK_KEY = ["segment_id", "track_id"]
MEASURE_COLUMNS = ["vehicle_type", "direction", "speed", "timestamp"]
RECORD_COLUMNS = [*TRACK_KEY, "camera_id", *MEASURE_COLUMNS]
MEASURES_SCHEMA = (
    "vehicle_type string, direction string, speed double, timestamp timestamp_ntz"
)

_CAMERA_SETTINGS = (
    "zone_top",
    "zone_bottom",
    "scale_inbound",
    "scale_outbound",
    "car_limit",
    "truck_limit",
)


def with_endpoints(tracks: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` point of each ``path``, and its ``n_points``."""
    return tracks.selectExpr(
        "*",
        "try_element_at(path, 1) AS first",
        "try_element_at(path, -1) AS last",
        "size(path) AS n_points",
    )


def with_track_summary(
    tracks: DataFrame, settings: Settings = DEFAULTS, zone: Column | None = None
) -> DataFrame:
    """Add ``zone_path``, plus the endpoints and point counts of both ``path`` and ``zone_path``."""
    if zone is None:
        zone = paths.points_in_flat_zone(
            col("path"), settings.zone_top, settings.zone_bottom
        )
    return with_endpoints(
        tracks.withColumn("zone_path", evaluate_once(zone))
    ).selectExpr(
        "*",
        "try_element_at(zone_path, 1) AS zone_first",
        "try_element_at(zone_path, -1) AS zone_last",
        "size(zone_path) AS zone_points",
    )


def with_nullable_speed(
    summaries: DataFrame, settings: Settings = DEFAULTS, scale: Column | None = None
) -> DataFrame:
    """Add ``direction`` and ``speed``. The speed is null unless the track is closed and measurable."""
    if scale is None:
        scale = paths.metres_per_pixel(settings.scale_inbound, settings.scale_outbound)
    speed = paths.speed_kmh(
        paths.zone_distance(), col("zone_points"), scale, settings.fps
    )
    with_direction = summaries.withColumn("direction", paths.direction())
    return with_direction.withColumn(
        "speed", when(_is_closed_and_measurable(settings), speed)
    )


def with_speed(
    summaries: DataFrame, settings: Settings = DEFAULTS, scale: Column | None = None
) -> DataFrame:
    """Filter to closed, measurable tracks and add ``direction`` and ``speed``."""
    return with_nullable_speed(
        summaries.filter(_is_closed_and_measurable(settings)), settings, scale
    )


def _is_closed_and_measurable(settings: Settings) -> Column:
    return col("closed_frame").isNotNull() & paths.is_measurable(settings)


def to_records(
    summaries: DataFrame, segment_starts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert track summaries to records with a direction, speed and timestamp.

    ``segment_starts`` has the ``segment_id`` and ``start_ts`` of the segments to include; its other columns
    are passed through to the records.
    """
    return with_timestamp(with_speed(summaries, settings), segment_starts, settings)


def with_timestamp(
    measured: DataFrame, segment_starts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join measured tracks to their segment's ``start_ts`` and add the first-seen ``timestamp``."""
    timestamp = paths.track_start_time(col("start_ts"), settings.fps)
    return measured.join(segment_starts, "segment_id").withColumn(
        "timestamp", timestamp
    )


def measure_paths(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure batch or streaming ``tracks``, dropping paths and unmeasurable tracks. Does not deduplicate."""
    measured = with_speed(with_track_summary(tracks, settings), settings)
    return measured.select(
        *TRACK_KEY,
        "camera_id",
        "vehicle_type",
        "direction",
        "speed",
        "closed_frame",
        "n_points",
    )


def vehicle_records(
    tracks: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one record per measurable track of a timed segment. Tracks are measured first to avoid shuffling paths."""
    segment_starts = filter_timed_segments(segments, settings).select(
        "segment_id", "start_ts"
    )
    return with_timestamp(
        measure_paths(tracks, settings).distinct(), segment_starts, settings
    ).select(RECORD_COLUMNS)


def record_id(*track_key: str) -> Column:
    """Hash the track key into a deterministic ``id``. Together with the time, it forms the database table's key."""
    return shiftrightunsigned(xxhash64(*track_key), 1)


def build_speed_alerts(
    records: DataFrame, vehicle_id_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the records at or above the alert speed, with a ``message`` identifying the vehicle by ``vehicle_id_col``."""
    return records.filter(is_alert(settings)).withColumn(
        "message", format_alert_message(vehicle_id_col)
    )


def zone_paths(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the zone points used to compute each measurable track's speed."""
    return (
        with_track_summary(tracks, settings)
        .filter(paths.is_measurable(settings))
        .selectExpr(*TRACK_KEY, "n_points", "zone_points AS n_zone_points", "zone_path")
        .distinct()
    )


def compute_track_headings(tracks: DataFrame) -> DataFrame:
    """Return each track's direction and heading (the angle from its last point back to its first)."""
    heading_columns = [
        paths.direction().alias("direction"),
        paths.heading().alias("heading"),
    ]
    return with_endpoints(tracks).select(*TRACK_KEY, *heading_columns).distinct()


def compare_zones(
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    top: paths.Edge = paths.SLOPED_TOP,
    bottom: paths.Edge = paths.SLOPED_BOTTOM,
) -> DataFrame:
    """Compare each closed track's point count and speed in the flat zone with those in a zone with sloped edges."""
    path = col("path")
    scale = paths.metres_per_pixel(settings.scale_inbound, settings.scale_outbound)

    def compute_speed(zone_col: str) -> Column:
        distance_px = paths.pixel_distance(
            element_at(zone_col, 1), element_at(zone_col, -1)
        )
        n_points = size(zone_col)
        return when(
            n_points >= settings.min_zone_points,
            paths.speed_kmh(distance_px, n_points, scale, settings.fps),
        )

    closed_tracks = tracks.filter(
        f"closed_frame IS NOT NULL AND size(path) >= {settings.min_points}"
    )
    return (
        with_track_summary(closed_tracks, settings)
        .withColumns(
            {
                "direction": paths.direction(),
                "sloped_path": paths.points_in_sloped_zone(path, top, bottom),
            }
        )
        .select(
            *TRACK_KEY,
            "direction",
            size("zone_path").alias("flat_points"),
            size("sloped_path").alias("sloped_points"),
            compute_speed("zone_path").alias("flat_speed"),
            compute_speed("sloped_path").alias("sloped_speed"),
        )
        .distinct()
    )


def calibrated_speeds(
    tracks: DataFrame, cameras: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute speeds and violations using per-camera zones, scales and limits, falling back to ``settings``."""
    camera_settings = broadcast_if_small(cameras.select("camera_id", *_CAMERA_SETTINGS))
    enriched = tracks.join(camera_settings, "camera_id", "left").withColumns(
        {
            name: coalesce(name, lit(getattr(settings, name)))
            for name in _CAMERA_SETTINGS
        }
    )
    summaries = with_track_summary(
        enriched,
        zone=paths.points_in_flat_zone(
            col("path"), col("zone_top"), col("zone_bottom")
        ),
    )
    return (
        with_speed(
            summaries,
            settings,
            paths.metres_per_pixel(col("scale_inbound"), col("scale_outbound")),
        )
        .withColumn("speed_limit", speed_limit(col("car_limit"), col("truck_limit")))
        .select(
            *TRACK_KEY, "camera_id", "vehicle_type", "direction", "speed", "speed_limit"
        )
        .distinct()
        .withColumn("exceeded", expr("coalesce(speed > speed_limit, false)"))
    )
