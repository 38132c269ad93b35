"""Tracker quality metrics: dropped, duplicate and misclassified tracks."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from roadtally.cluster import broadcast_if_small, materialize
from roadtally.functions.boxes import VEHICLE_TYPES
from roadtally.functions.speeds import average_speed, is_alert, speed_aggregates
from roadtally.operators.graphs import find_connected_components
from roadtally.operators.measuring import (
    TRACK_KEY,
    with_nullable_speed,
    with_track_summary,
)
from roadtally.operators.segments import filter_timed_segments
from roadtally.operators.tracking import LinkConfig, track_outlines
from roadtally.settings import DEFAULTS, Settings


def tracking_funnel(
    tracks: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tracks per camera by outcome: recorded, or the first filter rule that dropped them."""
    outcome_expr = f"""CASE WHEN closed_frame IS NULL THEN 'open'
                       WHEN n_points < {settings.min_points} THEN 'short'
                       WHEN zone_points < {settings.min_zone_points} THEN 'outside_zone'
                       ELSE 'recorded' END AS outcome"""
    outcomes = ("untimed", "open", "short", "outside_zone", "recorded")
    outcome_counts = (
        expr(f"sum(if(outcome = '{name}', count, 0)) AS n_{name}") for name in outcomes
    )
    return (
        with_track_summary(tracks, settings)
        .selectExpr(*TRACK_KEY, "camera_id", outcome_expr)
        .distinct()
        .groupBy("segment_id", "camera_id", "outcome")
        .count()
        .join(
            filter_timed_segments(segments, settings).select("segment_id", "start_ts"),
            "segment_id",
            "left",
        )
        .withColumn("outcome", expr("if(start_ts IS NULL, 'untimed', outcome)"))
        .groupBy("camera_id")
        .agg(F.sum("count").alias("n_tracks"), *outcome_counts)
    )


def setting_sweep(
    detections: DataFrame,
    segments: DataFrame,
    settings: Settings = DEFAULTS,
    min_scores: Sequence[float] = (0.5, 0.6, 0.7),
    link_distances: Sequence[int] = (30, 50, 70),
) -> DataFrame:
    """Compute track, record and alert counts and mean speed over a grid of score thresholds and link distances.

    The detections are read and shuffled only once for the whole grid.
    """
    configs = [LinkConfig(*params) for params in product(min_scores, link_distances)]
    timed_segments = filter_timed_segments(segments, settings).selectExpr(
        "segment_id", "true AS is_timed"
    )
    totals = (
        with_nullable_speed(
            track_outlines(detections, segments, settings, rules=configs), settings
        )
        .join(timed_segments, "segment_id", "left")
        .withColumn("speed", when(col("is_timed"), col("speed")))
        .groupBy(*LinkConfig._fields)
        .agg(*speed_aggregates(), count_if(is_alert(settings)).alias("n_alerts"))
    )
    values_sql = ", ".join(
        f"({config.min_score}D, {config.link_px})" for config in configs
    )
    param_grid = detections.sparkSession.sql(f"VALUES {values_sql}").toDF(
        *LinkConfig._fields
    )
    return param_grid.join(totals, list(LinkConfig._fields), "left").select(
        *LinkConfig._fields,
        zeroifnull("vehicle_count").alias("n_tracks"),
        zeroifnull("speed_count").alias("n_records"),
        zeroifnull("n_alerts").alias("n_alerts"),
        average_speed(),
    )


def vote_vehicle_types(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each track's vehicle type by first detection and by majority vote; ties go to the type seen first."""
    class_ids = col("path.class_id")
    other_class_ids = array_remove(
        array_remove(class_ids, settings.car_class), settings.truck_class
    )

    def build_rank_key(label: str, votes: Column, first_class_id: Column) -> Column:
        tiebreaker = -array_position(class_ids, first_class_id)
        return struct(
            votes.alias("votes"),
            tiebreaker.alias("earliness"),
            lit(label).alias("type"),
        ).alias(label)

    def build_class_rank_key(label: str, class_id: int) -> Column:
        return build_rank_key(
            label,
            size(class_ids) - size(array_remove(class_ids, class_id)),
            lit(class_id),
        )

    return (
        track_outlines(detections, segments, settings, path_fields=["class_id"])
        .filter(col("n_points") >= settings.min_points)
        .select(
            *TRACK_KEY,
            "vehicle_type",
            build_class_rank_key("car", settings.car_class),
            build_class_rank_key("truck", settings.truck_class),
            build_rank_key("unknown", size(other_class_ids), get(other_class_ids, 0)),
        )
        .selectExpr(
            *TRACK_KEY,
            "vehicle_type AS first_type",
            "greatest(car, truck, unknown).type AS majority_type",
            *(f"{label}.votes AS {label}_votes" for label in VEHICLE_TYPES),
        )
    )


def group_overlapping_tracks(tracks: DataFrame) -> DataFrame:
    """Group duplicate tracks of the same vehicle: those that share a point, directly or transitively.

    Each track at a shared point gets an edge only to the lowest track ID there, which avoids all-pairs edges.
    """
    key = ["segment_id", "frame_no", "cx", "cy"]
    points = tracks.select(*TRACK_KEY, inline("path"))
    shared = (
        points.groupBy(key)
        .agg(F.min("track_id").alias("low"), F.max("track_id").alias("top"))
        .filter("low < top")
    )
    overlaps = materialize(
        points.join(broadcast_if_small(shared), key)
        .distinct()
        .groupBy(*TRACK_KEY, "low")
        .count()
    )
    edges = overlaps.filter("track_id > low").selectExpr(
        "segment_id", "track_id AS high", "low"
    )
    components = find_connected_components(edges, ["segment_id"])

    group_members = (
        overlaps.groupBy(TRACK_KEY)
        .agg(F.sum("count").alias("n_shared"))
        .join(components.withColumnRenamed("node", "track_id"), TRACK_KEY, "left")
        .withColumn("root", coalesce("root", "track_id"))
        .join(components.groupBy("segment_id", "root").count(), ["segment_id", "root"])
    )
    return (
        tracks.select(TRACK_KEY)
        .distinct()
        .join(group_members, TRACK_KEY, "left")
        .selectExpr(
            *TRACK_KEY,
            "coalesce(root, track_id) AS group_id",
            "zeroifnull(count) + 1 AS group_size",
            "int(zeroifnull(n_shared)) AS shared_points",
        )
    )
