"""Filter, deduplicate and label the detector's bounding boxes."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from roadtally.cluster import estimate_task_count
from roadtally.functions.boxes import centre_columns, vehicle_type
from roadtally.operators.overlaps import non_max_suppression
from roadtally.settings import DEFAULTS, Settings

DETECTION_KEY = ["segment_id", "frame_no", "det_idx"]
_ASCII_WHITE_SPACE = " \t\n\r\f\v"


def confident(
    detections: DataFrame, *columns: str | Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the key and ``columns`` of every distinct detection that meets the score threshold.

    Duplicates are rare, so a deduplication task holds nearly all its input rows. The rows are therefore counted
    first and repartitioned into bounded-size partitions.
    """
    boxes = detections.filter(col("score") >= settings.min_score).select(
        *DETECTION_KEY, *columns
    )
    return boxes.repartition(
        estimate_task_count(detections.sparkSession, detections.count()), *DETECTION_KEY
    ).distinct()


def detection_points(detections: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert confident detections to centre points with a vehicle type."""
    points = confident(detections, *centre_columns(), "class_id", settings=settings)
    return points.withColumn(
        "vehicle_type", vehicle_type(col("class_id"), settings)
    ).drop("class_id")


def suppress_overlaps(
    candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply non-maximum suppression per frame and class.

    Confident boxes are processed by descending score, then ``det_idx``, and dropped if they overlap a box
    that was already kept. Each group is one class in one frame, so it is bounded by the detector's output size.
    """
    group_keys = ["segment_id", "frame_no", "class_id"]
    value_columns = [
        name for name in candidates.columns if name not in (*group_keys, "det_idx")
    ]
    ranked_box = struct((-col("score")).alias("rank"), "det_idx", *value_columns)

    def apply_nms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                len(group_keys),
                "boxes",
                non_max_suppression(batch["boxes"], settings.max_overlap),
            )

    grouped = (
        candidates.filter(col("score") >= settings.min_score)
        .groupBy(group_keys)
        .agg(sort_array(collect_set(ranked_box)).alias("boxes"))
    )
    return (
        grouped.mapInArrow(apply_nms, grouped.schema)
        .select(*group_keys, inline("boxes"))
        .select(candidates.columns)
    )


def trim_class_names(classes: DataFrame) -> DataFrame:
    """Trim leading and trailing ASCII whitespace from ``class_name``."""
    return classes.withColumn(
        "class_name", btrim("class_name", lit(_ASCII_WHITE_SPACE))
    )


def class_totals(
    detections: DataFrame, classes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count confident detections per camera and class, with their mean score, class name and vehicle type."""
    return (
        confident(detections, "camera_id", "class_id", "score", settings=settings)
        .groupBy("camera_id", "class_id")
        .agg(count("*").alias("n_detections"), avg("score").alias("mean_score"))
        .join(trim_class_names(classes), "class_id", "left")
        .select(
            "camera_id",
            "class_id",
            "class_name",
            vehicle_type(col("class_id"), settings).alias("vehicle_type"),
            "n_detections",
            "mean_score",
        )
    )
