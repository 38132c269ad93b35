"""Group detections into blocks of consecutive frames, the tracker's unit of work.

A typical segment is one block. A segment with too many frames or detections is split into several, so
task size does not depend on the size of the largest segment. A single frame is never split: its box
count is bounded by the detector's output size.

Boxes are counted and repartitioned into bounded-size partitions before they are aggregated. Aggregating
them on the map side would make each task sort its entire input.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    least,
    struct,
    when,
    zeroifnull,
)

from roadtally.cluster import (
    TASK_ROWS,
    broadcast_if_small,
    materialize,
    prepare_join_side,
    estimate_task_count,
)
from roadtally.functions.boxes import centre_columns
from roadtally.operators.ordering import running_min, with_running_aggregates
from roadtally.settings import Settings

_BLOCKS_PER_WINDOW = 512
# Minimum boxes to justify another task, so that a small micro-batch does not launch a task on every core.
_LEAST_TASK_BOXES = 50_000


class Blocks(NamedTuple):
    """One row per block: ``segment_id``, its distinct ``points``, ``end_frame`` and ``failed_frames``."""

    whole: DataFrame
    """The segments that fit into one block."""
    cut: DataFrame | None
    """The blocks of the segments that were split, if any. They also have their index ``block``, their
    ``first_visited`` frame, and ``resume_frame``: the first visited frame after the block."""


def build_blocks(
    detections: DataFrame,
    segments: DataFrame,
    min_score: float,
    settings: Settings,
    extra_fields: Sequence[str] = (),
) -> Blocks:
    """Shuffle the confident detections into blocks, after a lightweight pass that counts them per segment.

    Each point has ``frame_no``, ``det_idx``, ``cx``, ``cy`` and the detection's ``extra_fields``.
    """
    confident_boxes = detections.filter(
        (col("score") >= min_score) & (col("frame_no") >= 1)
    )
    readable_segments = segments.filter("n_frames > 0").select(
        "segment_id", "n_frames", "failed_frames"
    )
    oversized, metrics = _find_oversized_segments(
        confident_boxes, readable_segments, settings
    )
    n_tasks = min(
        estimate_task_count(detections.sparkSession, metrics["n_boxes"]),
        1 + metrics["n_boxes"] // _LEAST_TASK_BOXES,
    )

    def aggregate_points(
        boxes: DataFrame,
        extents: DataFrame,
        keys: list[str],
        repartition_first: bool = True,
    ) -> DataFrame:
        points = boxes.select(
            *keys, "frame_no", "det_idx", *centre_columns(), *extra_fields
        )
        if repartition_first:
            points = points.repartition(n_tasks, *keys)
        point = struct(*points.columns[len(keys) :])
        return (
            points.groupBy(keys)
            .agg(collect_set(point).alias("points"))
            .join(extents, keys)
        )

    unsplit_boxes = (
        confident_boxes.join(oversized, "segment_id", "left_anti")
        if metrics["n_rows"]
        else confident_boxes
    )
    unsplit_blocks = aggregate_points(
        unsplit_boxes,
        readable_segments.withColumnRenamed("n_frames", "end_frame"),
        ["segment_id"],
    )
    if not metrics["n_readable"]:
        return Blocks(unsplit_blocks, None)

    segments_to_split = oversized.filter("is_readable").select("segment_id")
    block_lengths = broadcast_if_small(
        _block_lengths(confident_boxes.join(segments_to_split, "segment_id"), settings)
    )
    # Duplicates do not reduce the block length. If they could overload a task, deduplicate before the shuffle.
    has_few_duplicates = block_lengths.filter(col("block_rows") > TASK_ROWS).isEmpty()
    block_lengths = block_lengths.drop("block_rows")
    indexed_boxes = confident_boxes.join(block_lengths, "segment_id").withColumn(
        "block", _block_index()
    )
    extents = _block_extents(readable_segments.join(block_lengths, "segment_id"))
    return Blocks(
        unsplit_blocks,
        aggregate_points(
            indexed_boxes,
            extents,
            ["segment_id", "block"],
            repartition_first=has_few_duplicates,
        ),
    )


def first_visited(start: str, end: str) -> Column:
    """Return the first frame from ``start`` to ``end`` that is not in the row's ``failed_frames``, or null."""
    failed_frames = "coalesce(failed_frames, array())"
    frame = expr(
        f"array_min(array_except(array_prepend(transform({failed_frames}, f -> f + 1L), {start}), {failed_frames}))"
    )
    return when(frame <= col(end), frame).cast("int")


def _block_index() -> Column:
    return expr("(frame_no - 1) div block_length")


def _find_oversized_segments(
    boxes: DataFrame, readable_segments: DataFrame, settings: Settings
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``segment_id`` and ``is_readable`` for the segments that do not fit into one block.

    Also return counts of those segments (``n_rows``), the readable ones (``n_readable``) and all boxes (``n_boxes``).
    """
    has_too_many_boxes = col("n_boxes") > settings.block_points
    observation = Observation()
    oversized, metrics = prepare_join_side(
        boxes.groupBy("segment_id")
        .agg(count("*").alias("n_boxes"), F.max("frame_no").alias("last_frame"))
        .observe(observation, zeroifnull(F.sum("n_boxes")).alias("n_boxes"))
        .filter(has_too_many_boxes | (col("last_frame") > settings.block_frames))
        .select("segment_id", "n_boxes")
    )
    if metrics["n_rows"]:
        candidates = readable_segments.join(oversized, "segment_id", "left_semi")
        # An out-of-range box beyond a segment's last frame does not make the segment oversized.
        oversized, metrics = prepare_join_side(
            oversized.join(candidates, "segment_id", "left")
            .filter(has_too_many_boxes | (col("n_frames") > settings.block_frames))
            .selectExpr("segment_id", "n_frames IS NOT NULL AS is_readable"),
            n_readable=count_if("is_readable"),
        )
    return oversized, {"n_readable": 0, **metrics, **observation.get}


def _block_lengths(detections: DataFrame, settings: Settings) -> DataFrame:
    """Compute the frames per block for each segment, assuming every frame has the segment's maximum box count.

    ``block_rows`` is an upper bound on the rows in such a block, including duplicates.
    """
    # Both values are upper bounds on the number of distinct boxes, and duplicates do not inflate the second.
    n_boxes_bound = expr("least(count(*), 1L + max(det_idx) - min(det_idx)) AS n_boxes")
    block_length = expr(
        f"greatest(1, least({settings.block_frames}, {settings.block_points} div max(n_boxes)))"
    )
    max_block_rows = least(block_length * F.max("n_rows"), F.sum("n_rows"))
    frame_counts = detections.groupBy("segment_id", "frame_no").agg(
        n_boxes_bound, count("*").alias("n_rows")
    )
    return frame_counts.groupBy("segment_id").agg(
        block_length.alias("block_length"), max_block_rows.alias("block_rows")
    )


def _block_extents(segments: DataFrame) -> DataFrame:
    """Split segments into blocks of ``block_length`` frames, with the columns of ``Blocks.cut`` except ``points``."""
    failed_by_block = (
        segments.select(
            "segment_id", "block_length", explode("failed_frames").alias("frame_no")
        )
        .groupBy("segment_id", _block_index().alias("block"))
        .agg(collect_set("frame_no").alias("failed_frames"))
    )
    blocks = (
        segments.drop("failed_frames")
        .withColumn(
            "block", expr("explode(sequence(0, (n_frames - 1) div block_length))")
        )
        .join(failed_by_block, ["segment_id", "block"], "left")
        .withColumn(
            "end_frame", expr("int(least(n_frames, (block + 1) * block_length))")
        )
        .withColumn(
            "first_visited", first_visited("block * block_length + 1", "end_frame")
        )
        .withColumn("chunk", expr(f"block div {_BLOCKS_PER_WINDOW}"))
    )
    aggregates = {"resume_frame": running_min(col("first_visited"))}
    with_resume_frame = with_running_aggregates(
        materialize(blocks),
        ["segment_id"],
        "chunk",
        ["block"],
        aggregates,
        backwards=True,
    )
    return with_resume_frame.drop("n_frames", "block_length", "chunk")
