"""Frame numbering, preprocessing and object detection on a DataFrame of decoded frames."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from roadtally.cluster import (
    limit_batch_size,
    materialize,
    prepare_join_side,
    ensure_parallelism,
)
from roadtally.operators.detections import suppress_overlaps
from roadtally.operators.ordering import running_sum, with_running_aggregates
from roadtally.settings import DEFAULTS, Settings
from roadtally.vision import STUB_VISION, Vision
from roadtally.vision.guarded import BOXES_TYPE, detect_boxes, null_boxes
from roadtally.vision.pictures import gaussian_blur, to_greyscale, batch_images

_FRAME_KEY = ["segment_id", "decode_idx"]
_IS_USABLE_SQL = (
    "channels = 3 AND height > 0 AND width > 0 AND length(data) <=> 3D * height * width"
)
_FRAME_METADATA_EXPRS = [
    *_FRAME_KEY,
    "length(data) AS n_bytes",
    f"{_IS_USABLE_SQL} AS usable",
]


class DetectionResult(NamedTuple):
    """Detector output in the tracker's input format."""

    detections: DataFrame
    segments: DataFrame
    """``segment_id``, ``n_frames`` and ``failed_frames``."""


def number_frames(frames: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign ``frame_no`` within each segment and flag valid colour images as ``usable``.

    Numbering stops at the first failed read (null data) and skips empty frames.
    """
    return _assign_frame_numbers(
        frames.selectExpr(*_FRAME_METADATA_EXPRS), settings
    ).select(*_FRAME_KEY, "frame_no", "usable")


def preprocess_frames(frames: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert usable frames to greyscale and blur them, replicating the result across all three channels.

    Frame numbers are joined from a small run-length encoded index, so only frames with duplicates are shuffled.
    """

    def preprocess_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns("data")
            for images in batch_images(_iter_images(batch)):
                blurred = np.stack(
                    [gaussian_blur(to_greyscale(images), settings.blur_size)] * 3,
                    axis=-1,
                )
                data = pa.array([image.tobytes() for image in blurred], pa.binary())
                yield remaining.slice(0, len(images)).append_column("data", data)
                remaining = remaining.slice(len(images))

    frame_metadata = (
        frames.selectExpr(*_FRAME_METADATA_EXPRS)
        .groupBy(*_FRAME_KEY, "n_bytes")
        .agg(expr("count(*) > 1 AS repeated"))
    )
    chunk = expr(f"decode_idx div {settings.block_frames} AS chunk")
    index, metrics = prepare_join_side(
        _assign_frame_numbers(materialize(frame_metadata), settings)
        .groupBy("segment_id", chunk, expr("bigint(frame_no) - decode_idx AS shift"))
        .agg(
            F.max("decode_idx").alias("until"),
            expr("collect_list(if(repeated, decode_idx, NULL)) AS repeated"),
        )
        .groupBy("segment_id", "chunk")
        .agg(
            expr("collect_list(struct(until, shift)) AS runs"),
            expr("flatten(collect_list(repeated)) AS repeated"),
        ),
        any_repeated=expr("any(size(repeated) > 0)"),
    )
    frame_no = expr(
        "int(decode_idx + array_min(filter(runs, run -> run.until >= decode_idx)).shift)"
    )
    indexed = (
        frames.filter(_IS_USABLE_SQL)
        .select("*", chunk)
        .join(index, ["segment_id", "chunk"])
    )
    indexed = indexed.withColumn("frame_no", frame_no).filter("frame_no IS NOT NULL")
    columns = ["segment_id", "frame_no", "height", "width", "data"]
    is_duplicate = "array_contains(repeated, decode_idx)"
    numbered = indexed.filter(f"NOT {is_duplicate}").select(columns)
    if metrics["any_repeated"]:
        numbered = numbered.union(
            indexed.filter(is_duplicate).select(columns).dropDuplicates(columns[:2])
        )
    limit_batch_size(frames.sparkSession)
    return numbered.mapInArrow(preprocess_batches, numbered.schema)


def detect_in_frames(
    frames: DataFrame, vision: Vision = STUB_VISION, settings: Settings = DEFAULTS
) -> DetectionResult:
    """Run the detector once over all frames. Unusable frames are listed as failed.

    Detection runs in the task that reads the pixels, so only the boxes are shuffled for frame numbering.
    """

    def detect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = vision.load_detector()
        for batch in batches:
            usable, unusable = batch.filter(batch["usable"]), batch.filter(
                pc.invert(batch["usable"])
            )
            boxes = [
                detect_boxes(detector, images, settings)
                for images in batch_images(_iter_images(usable))
            ]
            rows = pa.concat_batches(
                [part.select([*_FRAME_KEY, "n_bytes"]) for part in (usable, unusable)]
            )
            yield rows.append_column(
                "boxes", pa.concat_arrays([*boxes, null_boxes(len(unusable))])
            )

    limit_batch_size(frames.sparkSession)
    detector_input = ensure_parallelism(frames).selectExpr(
        *_FRAME_METADATA_EXPRS, "height", "width", "data"
    )
    frame_boxes = detector_input.mapInArrow(
        detect_batches,
        f"segment_id bigint, decode_idx int, n_bytes int, boxes {BOXES_TYPE}",
    )
    return build_detection_result(
        materialize(_assign_frame_numbers(frame_boxes, settings)), vision, settings
    )


def build_detection_result(
    frame_boxes: DataFrame, vision: Vision, settings: Settings, *extra_aggs: Column
) -> DetectionResult:
    """Split rows of ``segment_id``, ``frame_no`` and ``boxes`` (null if failed) into the tracker's inputs."""
    boxes = frame_boxes.select("segment_id", "frame_no", inline("boxes"))
    segments = frame_boxes.groupBy("segment_id").agg(
        expr("int(count(frame_no)) AS n_frames"),
        expr(
            "sort_array(collect_list(if(boxes IS NULL, frame_no, NULL))) AS failed_frames"
        ),
        *extra_aggs,
    )
    return DetectionResult(
        (
            materialize(suppress_overlaps(boxes, settings))
            if vision.remove_overlaps
            else boxes
        ),
        segments,
    )


def _assign_frame_numbers(df: DataFrame, settings: Settings) -> DataFrame:
    running_counts = {
        "frames_before": running_sum(expr("int(n_bytes > 0)")),
        "failures_before": running_sum(expr("int(n_bytes IS NULL)")),
    }
    chunked = df.distinct().withColumn(
        "chunk", expr(f"decode_idx div {settings.block_frames}")
    )
    return (
        with_running_aggregates(
            chunked, ["segment_id"], "chunk", ["decode_idx"], running_counts
        )
        .filter("n_bytes > 0 AND failures_before = 0")
        .selectExpr(*df.columns, "int(frames_before + 1) AS frame_no")
    )


def _iter_images(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for height, width, data in zip(
        batch["height"].to_pylist(), batch["width"].to_pylist(), batch["data"]
    ):
        yield np.frombuffer(data.as_buffer(), np.uint8).reshape(height, width, 3)
