"""Ingest uploads into a segment table keyed by segment name, where the latest upload wins.

Tables under ``output``: ``segments``, ``rejects`` and, after the first export, ``exported``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtally.cluster import materialize, ensure_parallelism
from roadtally.functions.names import UPLOAD_SUFFIX
from roadtally.operators.footage import cut_files, few_files_at_a_time, probe_files
from roadtally.operators.keyed import latest_per_key
from roadtally.operators.uploads import (
    plan_nested_segments,
    plan_segments,
    validate_uploads,
)
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.folders import write_folder
from roadtally.sources.tables import AppendTable, KeyedTable
from roadtally.vision.codecs import Codec, RawCodec

_UPLOAD_SCHEMA = "video_id bigint, camera_id bigint, uploaded_at timestamp_ntz"
_FILE_SCHEMA = "path string, modified_at timestamp_ntz"
_VALIDATION_SCHEMA = "status int, reject_reason string"
_FLAT_SEGMENT_SCHEMA = "part int, total int, start_s bigint, asked_s int"
_NESTED_SEGMENT_SCHEMA = (
    "outer_part int, inner_part int, start_s bigint, length_s int, asked_s int"
)


def ingest_uploads(
    videos: DataFrame, output: str, settings: Settings = DEFAULTS, nested: bool = False
) -> DataFrame:
    """Validate an upload manifest, upsert its planned segments and return the segment table.

    With ``nested``, recordings are first split into outer parts, so segment names encode a start time.
    """
    spark = videos.sparkSession
    rejects = AppendTable(
        spark,
        f"{output}/rejects",
        f"{_UPLOAD_SCHEMA}, file_name string, {_VALIDATION_SCHEMA}",
    )
    rejects.append_unseen(
        validate_uploads(videos).filter("reject_reason IS NOT NULL"), ["video_id"]
    )

    plan_fn, plan_schema = (
        (plan_nested_segments, _NESTED_SEGMENT_SCHEMA)
        if nested
        else (plan_segments, _FLAT_SEGMENT_SCHEMA)
    )
    table = KeyedTable(
        spark,
        f"{output}/segments",
        f"segment_name string, {_UPLOAD_SCHEMA}, {plan_schema}",
        ["segment_name"],
    )
    planned = plan_fn(ensure_parallelism(videos), settings).select(table.columns)
    table.upsert(_get_segments_to_upsert(planned, table, ["uploaded_at", "video_id"]))
    return table.read()


def cut_video_files(
    files: DataFrame,
    output: str,
    codec: Codec | None = None,
    settings: Settings = DEFAULTS,
    nested: bool = False,
) -> DataFrame:
    """Split uploaded files into segments, upsert their content and return the segment table.

    Name conflicts are resolved during planning, so a file whose segments would all be overwritten is not split.
    """
    spark = files.sparkSession
    codec = codec or RawCodec(settings.fps)
    is_upload = col("path").endswith(UPLOAD_SUFFIX)
    unsupported_files = files.filter(~is_upload).selectExpr(
        "path", "modified_at", "double(NULL) AS duration_s"
    )
    with few_files_at_a_time(spark):
        probed = materialize(
            probe_files(files.filter(is_upload), codec).union(unsupported_files)
        )
    uploads = probed.withColumn("file_name", col("path"))

    rejects = AppendTable(
        spark, f"{output}/rejects", f"{_FILE_SCHEMA}, {_VALIDATION_SCHEMA}"
    )
    rejects.append_unseen(
        validate_uploads(uploads).filter("reject_reason IS NOT NULL"),
        ["path", "modified_at"],
    )

    plan_fn, plan_schema = (
        (plan_nested_segments, _NESTED_SEGMENT_SCHEMA)
        if nested
        else (plan_segments, _FLAT_SEGMENT_SCHEMA)
    )
    schema = f"segment_name string, {_FILE_SCHEMA}, {plan_schema}, n_frames int, content binary"
    table = KeyedTable(spark, f"{output}/segments", schema, ["segment_name"])

    def plan_files(df: DataFrame) -> DataFrame:
        return plan_fn(df.withColumn("file_name", col("path")), settings)

    planned = plan_files(probed).select(
        [name for name in table.columns if name not in ("n_frames", "content")]
    )
    to_upsert = _get_segments_to_upsert(
        planned, table, ["modified_at", "path"]
    ).selectExpr("segment_name", "path", "true AS wanted")
    flagged_plan = materialize(
        planned.join(to_upsert, ["segment_name", "path"], "left").fillna(
            {"wanted": False}
        )
    )
    with few_files_at_a_time(spark):
        table.upsert(
            cut_files(files.filter(is_upload), flagged_plan, plan_files, codec)
        )
    return table.read()


def export_segments(spark: SparkSession, output: str, folder: str) -> None:
    """Write segments upserted since the last export as files in ``folder``, such as a watched input directory."""
    table = KeyedTable(
        spark,
        f"{output}/segments",
        "segment_name string, content binary",
        ["segment_name"],
    )
    exported = AppendTable(spark, f"{output}/exported", "segment_name string")
    last_exported_batch = exported.newest()
    for batch in table.batches():
        if batch > last_exported_batch:
            write_folder(
                table.changes(batch).withColumnRenamed("segment_name", "path"), folder
            )
            exported.append(table.changes(batch), batch)


def _get_segments_to_upsert(
    planned: DataFrame, table: KeyedTable, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest planned segment per name, unless the table already has the same or a newer version."""
    version_expr = f"struct({', '.join(order_by)})"
    stored_versions = table.read().selectExpr(
        "segment_name", f"{version_expr} AS stored"
    )
    return (
        latest_per_key(planned, ["segment_name"], order_by)
        .join(stored_versions, "segment_name", "left")
        .filter(f"stored IS NULL OR {version_expr} > stored")
        .drop("stored")
    )
