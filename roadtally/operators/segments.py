"""Parse segment positions, deduplicate deliveries and detect missing segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from roadtally.cluster import materialize
from roadtally.functions.clock import add_seconds
from roadtally.functions.evaluation import evaluate_once
from roadtally.functions.names import first_position, is_valid_position
from roadtally.operators.keyed import earliest_per_key, latest_per_key
from roadtally.operators.ordering import running_min, with_running_aggregates
from roadtally.settings import DEFAULTS, Settings

POSITION_KEY = ["recording", "outer_part", "inner_part"]
ARRIVAL_ORDER = ["arrived_at", "segment_id"]


def with_position(segments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse names of the form ``RECORDING a-of-b-c-of-d ...`` into columns, all null for an untimed name.

    Adds ``recording``, ``outer_part``, ``outer_total``, ``inner_part``, ``inner_total`` and
    ``start_ts``, which is offset from midnight on ``base_date``.
    """
    name = col("segment_name")
    position_text = col("position_text")
    token_indices = {
        "outer_part": 1,
        "outer_total": 3,
        "inner_part": 4,
        "inner_total": 6,
    }
    # split_part would be shorter, but it compiles a regular expression for every row.
    token_sql = "substring_index(substring_index(position_text, '-', {}), '-', -1)"
    part_columns = {
        field: expr(token_sql.format(index)).cast("int")
        for field, index in token_indices.items()
    }
    return (
        segments.withColumn("position_text", evaluate_once(first_position(name)))
        .withColumn(
            "position_text",
            evaluate_once(when(is_valid_position(position_text), position_text)),
        )
        .withColumns(
            {
                "recording": expr("substring_index(segment_name, position_text, 1)"),
                **part_columns,
            }
        )
        .withColumn(
            "start_ts",
            add_seconds(
                col("base_date").cast("timestamp_ntz"), start_offset_s(settings)
            ),
        )
        .drop("position_text")
    )


def filter_timed_segments(
    segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segments that have a timed name, including the columns added by ``with_position``."""
    return with_position(segments, settings).filter("outer_part IS NOT NULL")


def start_offset_s(settings: Settings = DEFAULTS) -> Column:
    """Return the segment's offset from the start of the recording, in seconds."""
    return expr(
        f"(outer_part - 1L) * {settings.stretch_s} + (inner_part - 1L) * {settings.segment_s}"
    )


def unusable_reason() -> Column:
    """Return the reason a delivery parsed by ``with_position`` cannot produce records, or null if it is usable."""
    return expr(
        "CASE WHEN recording IS NULL THEN 'untimed_name' WHEN n_frames IS NULL THEN 'unread' END"
    )


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by recording and position, keeping the earliest usable delivery."""
    return earliest_per_key(
        deliveries.filter(unusable_reason().isNull()), POSITION_KEY, ARRIVAL_ORDER
    )


def with_status(deliveries: DataFrame, accepted: DataFrame) -> DataFrame:
    """Classify new deliveries against the previously ``accepted`` ones.

    ``status`` is ``untimed_name``, ``unread``, ``resent`` (duplicate position) or ``accepted``.
    """
    newly_accepted = (
        get_first_deliveries(
            deliveries.select(*POSITION_KEY, *ARRIVAL_ORDER, "n_frames")
        )
        .join(accepted, POSITION_KEY, "left_anti")
        .selectExpr("segment_id", "'accepted' AS status")
    )
    joined = deliveries.join(newly_accepted, "segment_id", "left")
    return joined.withColumn(
        "status", coalesce(unusable_reason(), "status", lit("resent"))
    )


def with_out_of_order_flag(
    newly_accepted: DataFrame, previously_accepted: DataFrame
) -> DataFrame:
    """Flag ``newly_accepted`` deliveries that arrived after a later segment of the same recording.

    ``previously_accepted`` holds the deliveries already accepted for those recordings.
    """
    arrivals = newly_accepted.withColumn("is_new", lit(True)).unionByName(
        previously_accepted.select(
            *POSITION_KEY, *ARRIVAL_ORDER, lit(False).alias("is_new")
        ),
        allowMissingColumns=True,
    )
    arrival_key = struct("is_new", *ARRIVAL_ORDER)
    aggregates = {"first_ahead": running_min(arrival_key)}
    return (
        with_running_aggregates(
            arrivals,
            ["recording"],
            "outer_part",
            ["inner_part"],
            aggregates,
            backwards=True,
        )
        .filter("is_new")
        .select(
            *newly_accepted.columns,
            (col("first_ahead") < arrival_key).eqNullSafe(True).alias("out_of_order"),
        )
    )


def build_catalog_entries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per segment name, with the delivery count and earliest arrival time."""
    return latest_per_key(
        deliveries.select(
            "segment_name",
            "segment_id",
            "camera_id",
            "base_date",
            "n_frames",
            "arrived_at",
        ),
        ["segment_name"],
        ARRIVAL_ORDER,
        F.min("arrived_at").alias("first_arrived_at"),
        count("*").alias("n_deliveries"),
    )


def missing_segments(segments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return positions implied by a recording's segment names that have no readable delivery.

    A stretch (outer part) with no deliveries is assumed to be full, or to hold one segment if it is the last.
    """
    delivered = materialize(
        filter_timed_segments(segments, settings)
        .groupBy(POSITION_KEY)
        .agg(
            F.max("outer_total").alias("outer_total"),
            F.max("inner_total").alias("inner_total"),
            count("n_frames").alias("n_readable"),
        )
    )
    declared_counts = delivered.groupBy("recording", "outer_part").agg(
        F.max("inner_total").alias("n_segments")
    )
    segments_per_stretch = -(-settings.stretch_s // settings.segment_s)
    n_segments = (
        f"coalesce(n_segments, if(outer_part = n_stretches, 1, {segments_per_stretch}))"
    )
    return (
        delivered.groupBy("recording")
        .agg(F.max("outer_total").alias("n_stretches"))
        .withColumn("outer_part", expr("explode(sequence(1, n_stretches))"))
        .join(declared_counts, ["recording", "outer_part"], "left")
        .withColumn("inner_part", expr(f"explode(sequence(1, {n_segments}))"))
        .join(delivered, POSITION_KEY, "left")
        .filter("coalesce(n_readable, 0) = 0")
        .selectExpr(
            *POSITION_KEY, "if(n_readable IS NULL, 'absent', 'unread') AS reason"
        )
    )


def remap_to_flat_segments(
    df: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map rows with a ``segment_id`` and ``frame_no`` to a flat segmentation of their recording.

    Nested segmentation leaves a short segment at the end of every stretch. This adds ``recording``, the
    ``frame_offset`` within it, and ``new_part`` and ``new_frame_no`` based on equal-length segments.
    """
    frames_per_segment = settings.segment_s * settings.fps
    segment_offsets = filter_timed_segments(segments, settings).select(
        "segment_id",
        "recording",
        (start_offset_s(settings) * settings.fps).alias("frame_offset"),
    )
    return (
        df.filter("frame_no >= 1")
        .join(segment_offsets, "segment_id")
        .withColumn("frame_offset", expr("frame_offset + frame_no - 1"))
        .selectExpr(
            "*",
            f"int(frame_offset div {frames_per_segment} + 1) AS new_part",
            f"int(frame_offset % {frames_per_segment} + 1) AS new_frame_no",
        )
    )
