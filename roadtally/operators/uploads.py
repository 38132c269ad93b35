"""Validate uploads and plan how they are split into segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, floor, lit, when

from roadtally.functions.names import (
    UPLOAD_SUFFIX,
    base_name,
    format_part_name,
    upload_stem,
)
from roadtally.settings import DEFAULTS, Settings


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``base_name``, an HTTP ``status`` and ``reject_reason`` (null if the upload is accepted)."""
    name = col("file_name")
    reason = (
        when(name.isNull() | (name == ""), "no_file")
        .when(~name.endswith(UPLOAD_SUFFIX), "not_mp4")
        .when(col("duration_s").isNull(), "unreadable")
    )
    status = when(reason.isNull(), 200).when(reason == "unreadable", 500).otherwise(400)
    return uploads.withColumns(
        {"base_name": base_name(name), "status": status, "reject_reason": reason}
    )


def plan_segments(uploads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per segment ``STEM-PART-of-TOTAL.mp4`` of every accepted upload.

    ``asked_s`` is the duration to request when cutting. The last of several segments requests the full length
    and gets the remainder, including fractional seconds; a single segment requests its duration rounded down.
    """
    return (
        _split_spans(_to_whole_second_spans(uploads), settings.segment_s)
        .withColumn(
            "asked_s", expr(f"int(if(total = 1, length_s, {settings.segment_s}))")
        )
        .withColumn("segment_name", _file_name())
    )


def plan_nested_segments(
    uploads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split uploads into stretches (outer parts), then into segments with timed names ``STEM-a-of-b-c-of-d.mp4``."""
    stretches = _split_spans(
        _to_whole_second_spans(uploads), settings.stretch_s
    ).withColumnRenamed("part", "outer_part")
    return (
        _split_spans(stretches, settings.segment_s)
        .withColumnRenamed("part", "inner_part")
        .withColumns(
            {"length_s": col("length_s").cast("int"), "segment_name": _file_name()}
        )
        .withColumn("asked_s", col("length_s"))
    )


def _to_whole_second_spans(uploads: DataFrame) -> DataFrame:
    accepted = validate_uploads(uploads).filter(
        "reject_reason IS NULL AND duration_s >= 1"
    )
    span_columns = {
        "stem": upload_stem(col("file_name")),
        "start_s": lit(0),
        "length_s": floor("duration_s"),
    }
    return accepted.withColumns(span_columns)


def _split_spans(spans: DataFrame, part_s: int) -> DataFrame:
    """Split each (``stem``, ``start_s``, ``length_s``) span into numbered parts of at most ``part_s`` seconds."""
    offset_sql = f"(part - 1L) * {part_s}"
    return (
        spans.withColumn("total", expr(f"int(ceil(length_s / {part_s}))"))
        .withColumn("part", expr("explode(sequence(1, total))"))
        .withColumns(
            {
                "stem": format_part_name(col("stem"), col("part"), col("total")),
                "start_s": expr(f"start_s + {offset_sql}"),
                "length_s": expr(f"least({part_s}, length_s - {offset_sql})"),
            }
        )
    )


def _file_name() -> Column:
    return concat("stem", lit(UPLOAD_SUFFIX))
