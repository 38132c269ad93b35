"""Per-camera detection statistics and detector health metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
)

from roadtally.functions.boxes import centre_columns
from roadtally.operators.detections import DETECTION_KEY, confident
from roadtally.settings import DEFAULTS, Settings

# A theta sketch with 2**14 entries has a standard error of 0.8% and is exact below that cardinality.
_SKETCH_BITS = 14


def detection_heatmap(
    detections: DataFrame, settings: Settings = DEFAULTS, cell_px: int = 40
) -> DataFrame:
    """Count detections per camera and square grid cell, with each cell's ``share`` of the camera total."""
    cx, cy = centre_columns()
    cell_cols = [
        floor(coord / cell_px).cast("int").alias(name)
        for coord, name in ((cx, "cell_x"), (cy, "cell_y"))
    ]
    return (
        confident(detections, "camera_id", *cell_cols, "h", settings=settings)
        .groupBy("camera_id", "cell_x", "cell_y")
        .agg(
            count("*").alias("n_detections"),
            count_distinct("segment_id").alias("n_segments"),
            avg("h").alias("mean_height"),
        )
        .withColumn(
            "share",
            col("n_detections")
            / F.sum("n_detections").over(Window.partitionBy("camera_id")),
        )
    )


def find_static_hotspots(
    detections: DataFrame,
    settings: Settings = DEFAULTS,
    min_count: int = 10,
    share_denominator: int = 200,
) -> DataFrame:
    """Find static clutter: pixels where at least ``1 / share_denominator`` of a camera's detections are centred.

    Cardinality is bounded by the image resolution, so exact counts are feasible at any data volume.
    """
    points = confident(detections, "camera_id", *centre_columns(), settings=settings)
    pixel_counts = points.groupBy("camera_id", "cx", "cy").agg(
        count("*").alias("approx_count")
    )
    camera_totals = pixel_counts.groupBy("camera_id").agg(
        F.sum("approx_count").alias("camera_total")
    )
    candidates = pixel_counts.filter(col("approx_count") >= min_count).join(
        camera_totals, "camera_id"
    )
    return candidates.filter(
        col("approx_count") * share_denominator >= col("camera_total")
    )


def estimate_distinct_positions(
    detections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of frames with a detection and of distinct box centres per camera.

    Few positions across many frames suggest a frozen or obstructed camera. Only sketches are shuffled.
    """
    estimate_template = (
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64({{}}), {_SKETCH_BITS}))"
    )
    return (
        detections.filter(col("score") >= settings.min_score)
        .select("camera_id", "segment_id", "frame_no", *centre_columns())
        .groupBy("camera_id")
        .agg(
            expr(estimate_template.format("segment_id, frame_no")).alias(
                "approx_frames"
            ),
            expr(estimate_template.format("cx, cy")).alias("approx_positions"),
        )
    )


def detector_health(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unread segments, failed frames, duplicate rows and low-confidence detections per camera and date."""
    segment_stats = (
        detections.groupBy(*DETECTION_KEY, "score")
        .count()
        .groupBy("segment_id")
        .agg(
            count("*").alias("boxes"),
            F.sum("count").alias("box_rows"),
            count_if(col("score") < settings.min_score).alias("weak"),
            F.sum("score").alias("scores"),
        )
    )
    aggs = (
        "count(*) AS n_segments",
        "count_if(n_frames IS NULL) AS n_unread",
        "zeroifnull(sum(n_frames)) AS total_frames",
        "zeroifnull(sum(array_size(failed_frames))) AS n_failed_frames",
        "zeroifnull(sum(boxes)) AS n_detections",
        "zeroifnull(sum(box_rows - boxes)) AS n_repeated",
        "zeroifnull(sum(weak)) AS n_weak",
        "sum(scores) / sum(boxes) AS mean_score",
    )
    return (
        segments.join(segment_stats, "segment_id", "left")
        .groupBy("camera_id", "base_date")
        .agg(*map(expr, aggs))
    )


def zone_occupancy(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each readable segment's fraction of processed frames with a detection in the measurement zone."""
    _, cy = centre_columns()
    in_zone = (col("score") >= settings.min_score) & cy.between(
        settings.zone_top, settings.zone_bottom
    )
    readable_segments = segments.filter("n_frames IS NOT NULL")
    failed_frames = readable_segments.select(
        "segment_id", explode("failed_frames").alias("frame_no")
    )
    occupancy_stats = (
        detections.filter(in_zone)
        .groupBy("segment_id", "frame_no")
        .agg(count_distinct("det_idx").alias("objects"))
        .join(failed_frames, ["segment_id", "frame_no"], "left_anti")
        .join(readable_segments.select("segment_id", "n_frames"), "segment_id")
        .filter("frame_no BETWEEN 1 AND n_frames")
        .groupBy("segment_id")
        .agg(count("*").alias("frames"), F.max("objects").alias("objects"))
    )
    return readable_segments.join(occupancy_stats, "segment_id", "left").selectExpr(
        "segment_id",
        "camera_id",
        "n_frames - zeroifnull(array_size(failed_frames)) AS n_visited",
        "int(zeroifnull(frames)) AS n_occupied",
        "int(zeroifnull(objects)) AS peak_objects",
        "try_divide(n_occupied, n_visited) AS occupancy",
    )
