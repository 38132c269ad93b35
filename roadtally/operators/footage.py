"""Operators on a DataFrame of video files: ``path``, ``modified_at``, ``size_bytes`` and ``content``.

Each file is one unit of work, and its frames are decoded and processed in small batches.
``content`` is either the file's bytes or a string location that tasks read the file from.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.cluster import (
    BATCH_BYTES,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    prepare_join_side,
    ensure_parallelism,
)
from roadtally.functions.clock import SECONDS_PER_HOUR
from roadtally.functions.names import base_name, is_timed, video_extension
from roadtally.operators.frames import DetectionResult, build_detection_result
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.folders import load_content
from roadtally.sources.scopes import apply_bloom_filter
from roadtally.vision import STUB_VISION, Vision
from roadtally.vision.codecs import Codec, Decoder
from roadtally.vision.guarded import (
    BOXES_TYPE,
    FrameReader,
    detect_boxes,
    try_get_duration,
)
from roadtally.vision.pictures import batch_images

_FrameStackFn = Callable[[np.ndarray], list]
_TASK_BYTES = 256 << 20
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 16,
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
}


@contextmanager
def few_files_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes, unless the session already sets them.

    Spark's defaults of 4,096 rows and 64 MB suit narrow rows. With a video in each row, tasks spend their time
    growing and copying buffers. Small batches would slow other scans, so the overrides are unset on exit.
    """
    override_keys = [
        key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None
    ]
    try:
        for key in override_keys:
            spark.conf.set(key, _SMALL_BATCH_CONF[key])
        yield
    finally:
        for key in override_keys:
            spark.conf.unset(key)


def filter_top_level(files: DataFrame) -> DataFrame:
    return files.where(~col("path").contains("/"))


def filter_video_files(files: DataFrame) -> DataFrame:
    """Return the top-level files with a video extension (case-insensitive), adding an ``extension`` column."""
    return (
        filter_top_level(files)
        .withColumn("extension", video_extension(col("path")))
        .where("extension IS NOT NULL")
    )


def filter_by_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Filter files by ``path`` without shuffling bytes. Binary content uses a Bloom filter, so false positives may pass."""
    return (
        files.join(paths, "path", "left_semi")
        if _content_is_path(files)
        else apply_bloom_filter(files, paths, "path")
    )


def with_content(work_items: DataFrame, files: DataFrame) -> DataFrame:
    """Join each row of ``work_items`` to its file's ``content`` on ``path``."""
    if _content_is_path(files):
        return _distribute_files(
            work_items.join(files.select("path", "size_bytes", "content"), "path"),
            *work_items.columns,
            "content",
        )
    return files.select("path", "content").join(broadcast_if_small(work_items), "path")


def decode_files(files: DataFrame, decode: Decoder = STUB_VISION.decode) -> DataFrame:
    """Decode files into one row per frame, plus one status row per file with a null ``frame_no``.

    The status row has the file's ``modified_at`` and any ``problem``: ``unreadable``, ``cut_off``, or
    ``skipped`` if its content is null.
    """

    def to_image_columns(images: np.ndarray) -> list:
        count, height, width, _ = images.shape
        return [
            [height] * count,
            [width] * count,
            [image.tobytes() for image in images],
        ]

    return _map_frames(
        files, decode, lambda: to_image_columns, "height int, width int, data binary"
    )


def detect_in_files(
    files: DataFrame, vision: Vision = STUB_VISION, settings: Settings = DEFAULTS
) -> DetectionResult:
    """Decode, blur and run detection in a single pass, so that frames are never shuffled.

    Each file becomes one segment delivery, keyed by its path and dated by its modification time.
    ``n_frames`` is null if the file cannot be opened or the detector fails on all its frames; ``problem``
    gives the reason. Files without a time in their name are not decoded.
    """

    def load_detect_fn() -> _FrameStackFn:
        detector = vision.load_detector()
        return lambda images: [detect_boxes(detector, images, settings)]

    masked_files = files.withColumn(
        "content", when(is_timed(base_name(col("path"))), col("content"))
    )
    frame_boxes = _map_frames(
        masked_files, vision.decode, load_detect_fn, f"boxes {BOXES_TYPE}"
    ).withColumnRenamed("path", "segment_id")
    status_aggs = [
        F.max("problem").alias("problem"),
        F.max("modified_at").alias("arrived_at"),
    ]
    with few_files_at_a_time(files.sparkSession):
        frame_boxes = materialize(frame_boxes)
    result = build_detection_result(frame_boxes, vision, settings, *status_aggs)
    all_failed = "n_frames > 0 AND size(failed_frames) = n_frames"
    deliveries = result.segments.withColumns(
        {
            "segment_name": base_name(col("segment_id")),
            "base_date": col("arrived_at").cast("date"),
            "camera_id": lit(settings.camera_id).cast("bigint"),
            "n_frames": expr(
                f"if(problem IN ('unreadable', 'skipped') OR {all_failed}, NULL, n_frames)"
            ),
            "problem": expr(f"if({all_failed}, 'detector_failed', problem)"),
        }
    )
    return DetectionResult(result.detections, materialize(deliveries))


def probe_files(files: DataFrame, codec: Codec, *extra_columns: str) -> DataFrame:
    """Return ``path``, ``modified_at``, ``extra_columns`` and ``duration_s`` (null if the file cannot be opened)."""
    distributed = _distribute_files(files, "path", "modified_at", "content")
    columns = ["path", "modified_at", *extra_columns]

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            durations = [
                try_get_duration(codec, load_content(content.as_py()))
                for content in batch["content"]
            ]
            yield batch.select(columns).append_column(
                "duration_s", pa.array(durations, pa.float64())
            )

    schema = StructType(
        [*distributed.select(columns).schema, *StructType.fromDDL("duration_s double")]
    )
    return distributed.mapInArrow(probe_batches, schema)


def cut_files(
    files: DataFrame,
    plan: DataFrame,
    planner: Callable[[DataFrame], DataFrame],
    codec: Codec,
) -> DataFrame:
    """Add ``n_frames`` and ``content`` to each ``wanted`` plan row by cutting ``asked_s`` seconds from ``start_s``.

    Joining ``plan`` to binary content could shuffle the bytes. Such files are instead probed again in the task
    that reads them, and ``planner``, which built the plan from probed files, recomputes their plan rows there.
    """
    requested = plan.where("wanted").drop("wanted")
    if _content_is_path(files):
        # Multiple tasks can open the same file, so split long files by hour for parallelism.
        hourly = requested.groupBy(
            "path", expr(f"start_s div {SECONDS_PER_HOUR} AS hour")
        )
        cuts = sort_array(
            collect_list(struct("start_s", struct(*requested.columns).alias("row")))
        )
        work_items = with_content(hourly.agg(cuts["row"].alias("cuts")), files).select(
            "content", posexplode("cuts")
        )
        return _apply_cuts(
            work_items.selectExpr("col.*", "if(pos = 0, content, NULL) AS content"),
            codec,
        )

    replanned = planner(
        probe_files(apply_bloom_filter(files, requested, "path"), codec, "content")
    )
    segments = _apply_cuts(
        replanned.selectExpr(
            *requested.columns, "if(start_s = 0, content, NULL) AS content"
        ),
        codec,
    )
    unrequested = plan.where("NOT wanted").select("path", "start_s")
    excluded, metrics = prepare_join_side(
        apply_bloom_filter(unrequested, requested, "path")
    )
    return (
        segments.join(excluded, ["path", "start_s"], "left_anti")
        if metrics["n_rows"]
        else segments
    )


def _apply_cuts(cuts: DataFrame, codec: Codec) -> DataFrame:
    """Cut files into segments. Each file's rows must be contiguous and in time order, with ``content`` on the first only."""

    def cut_file(
        content: pa.Scalar, rows: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        spans = [(row["start_s"][0].as_py(), row["asked_s"][0].as_py()) for row in rows]
        for row, (n_frames, segment) in zip(
            rows, codec.cut(load_content(content.as_py()), spans), strict=True
        ):
            row_with_count = row.append_column(
                "n_frames", pa.array([n_frames], pa.int32())
            )
            yield row_with_count.append_column(
                "content", pa.array([segment], pa.binary())
            )

    def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file = None
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                if content.is_valid:
                    yield from cut_file(*current_file) if current_file else ()
                    current_file = content, []
                current_file[1].append(batch.slice(index, 1).drop_columns("content"))
        yield from cut_file(*current_file) if current_file else ()

    schema = StructType(
        [
            *cuts.drop("content").schema,
            *StructType.fromDDL("n_frames int, content binary"),
        ]
    )
    return cuts.mapInArrow(cut_batches, schema)


def _map_frames(
    files: DataFrame,
    decode: Decoder,
    load_transform: Callable[[], _FrameStackFn],
    columns_ddl: str,
) -> DataFrame:
    """Decode every file and map each batch of frames to the columns in ``columns_ddl``; see ``decode_files``."""
    schema = StructType.fromDDL(
        f"path string, frame_no int, {columns_ddl}, modified_at timestamp_ntz, problem string"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_frame_batches(
        path: str, reader: FrameReader, transform: _FrameStackFn
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for images in batch_images(reader):
            count, nulls = len(images), [None] * len(images)
            frame_numbers = range(offset + 1, offset + count + 1)
            yield pa.record_batch(
                [[path] * count, frame_numbers, *transform(images), nulls, nulls],
                schema=arrow_schema,
            )
            offset += count

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = load_transform()
        for batch in batches:
            status_rows = batch.drop_columns("content").to_pylist()
            for status, content in zip(status_rows, batch["content"]):
                status["problem"] = "skipped"
                if content.is_valid:
                    reader = FrameReader(decode, load_content(content.as_py()))
                    yield from iter_frame_batches(status["path"], reader, transform)
                    status["problem"] = reader.problem
            yield pa.RecordBatch.from_pylist(status_rows, arrow_schema)

    return _distribute_files(files, "path", "modified_at", "content").mapInArrow(
        decode_batches, schema
    )


def _content_is_path(files: DataFrame) -> bool:
    return dict(files.dtypes)["content"] == "string"


def _distribute_files(files: DataFrame, *columns: str) -> DataFrame:
    """Distribute files across tasks: by total file size for locations, and by storage layout for binary content."""
    if not _content_is_path(files):
        return ensure_parallelism(files.select(*columns))
    listing, metrics = materialize_with_metrics(
        files, n_files=F.count("*"), n_bytes=zeroifnull(F.sum("size_bytes"))
    )
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["n_bytes"] / _TASK_BYTES),
    )
    return listing.select(*columns).repartition(
        max(1, min(n_tasks, metrics["n_files"]))
    )
