"""Video overlay annotations for visually checking tracking results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadtally.functions.paths import direction
from roadtally.functions.text import format_overlay_label
from roadtally.operators.measuring import TRACK_KEY


def track_overlays(tracks: DataFrame, marker_px: int = 50) -> DataFrame:
    """Return a square marker and a label for each track on every frame in which it was detected.

    Direction uses only the points up to that frame, so a track is labelled outbound until it has moved down.
    """
    return (
        tracks.select(*TRACK_KEY, "vehicle_type", "path")
        .distinct()
        .selectExpr(
            *TRACK_KEY, "vehicle_type", "get(path, 0) AS first", "explode(path) AS last"
        )
        .withColumn("direction", direction())
        .select(
            "segment_id",
            "last.frame_no",
            "track_id",
            (col("last.cx").cast("long") - marker_px // 2).alias("x"),
            (col("last.cy").cast("long") - marker_px // 2).alias("y"),
            lit(marker_px).alias("side"),
            format_overlay_label().alias("label"),
        )
    )
