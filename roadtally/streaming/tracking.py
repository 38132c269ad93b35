"""Incremental vehicle tracking across segments that may arrive out of order.

Each new segment is tracked independently and then merged with adjacent spans of footage. Tracks inside
a span are final, while those that touch a span boundary are stored as fixed-size summaries. After every
micro-batch the records therefore match a batch run over all data received so far, at a cost independent
of the recording's length. If a late segment fills a gap, the few records on either side are corrected.

Tables under ``output``: ``records``, ``alerts``, ``rejects``, and four state tables. If a ``database``
is given, its fact table is kept in sync with ``records``.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from roadtally.cluster import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from roadtally.operators import recordings
from roadtally.operators.footage import detect_in_files, filter_top_level
from roadtally.operators.measuring import (
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    record_id,
    build_speed_alerts,
)
from roadtally.operators.segments import POSITION_KEY
from roadtally.operators.tracking import TRACK_SUMMARY_SCHEMA
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.database import Database, apply_changes
from roadtally.sources.folders import read_folder
from roadtally.sources.inputs import read_input
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import AppendTable, KeyedTable
from roadtally.streaming.intake import classify_deliveries
from roadtally.streaming.stream import Stream
from roadtally.vision import STUB_VISION, Vision

_FIRST_BOX_KEY = ["segment_id", "first_frame", "det_idx"]


class RecordingTracker:
    """Manages the state and output tables of one tracking stream and applies micro-batches to them."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        id_type: str,
        settings: Settings = DEFAULTS,
        database: Database | None = None,
    ):
        self.settings = settings
        self.database = database
        segment_schema = f"segment_id {id_type}, recording string"
        span_schema = (
            f"span_id {id_type}, recording string, outer_part int, inner_part int, last_position array<int>,"
            " expected array<int>, n_frames bigint, opening bigint"
        )
        fragment_schema = (
            f"{segment_schema}, start_ts timestamp_ntz, camera_id bigint, track_id bigint, vehicle_type string,"
            f" closed_frame bigint, {TRACK_SUMMARY_SCHEMA}, at_start boolean, span_id {id_type}, lead bigint, version bigint"
        )
        self.rejects = AppendTable(
            spark,
            f"{output}/rejects",
            f"{segment_schema}, segment_name string, status string",
        )
        # Individual segments and their boundary track fragments.
        self.accepted = AppendTable(
            spark, f"{output}/accepted", span_schema, POSITION_KEY
        )
        self.segment_edges = AppendTable(
            spark, f"{output}/segment_edges", fragment_schema
        )
        # Merged spans. A span's ``version`` is the ID of the batch that holds its fragments.
        merged_span_schema = f"{span_schema}, is_last boolean, version bigint"
        self.spans = KeyedTable(
            spark, f"{output}/spans", merged_span_schema, ["recording", "span_id"]
        )
        self.edge_tracks = AppendTable(spark, f"{output}/edge_tracks", fragment_schema)
        record_schema = (
            f"{segment_schema}, first_frame int, det_idx int, track_id bigint, camera_id bigint,"
            f" id bigint, {MEASURES_SCHEMA}, alert boolean"
        )
        self.records = KeyedTable(
            spark, f"{output}/records", record_schema, [*_FIRST_BOX_KEY, "timestamp"]
        )
        self.alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            f"{record_schema}, message string",
            self.records.keys,
        )

    def take(self, detections: DataFrame, deliveries: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retrying after a failure completes any missing table writes.

        ``detections`` may contain the full history; only detections of the accepted segments are tracked.
        """
        classified = classify_deliveries(
            deliveries, self.accepted, batch_id, self.settings
        )
        accepted = classified.filter("status = 'accepted'")
        rejected = classified.filter("status != 'accepted'")
        if "problem" in classified.columns:
            rejected = rejected.withColumn(
                "status", expr("if(problem = 'detector_failed', problem, status)")
            )
        self.rejects.append(rejected, batch_id)
        new_spans = recordings.segments_to_spans(accepted)
        self.accepted.append(new_spans, batch_id)

        version = lit(batch_id).cast("bigint")
        batch_detections = KeyScope(accepted.select("segment_id")).narrow(detections)
        fragments = materialize(
            recordings.segment_pieces(batch_detections, accepted, self.settings)
            .join(accepted.select("segment_id", "start_ts", "camera_id"), "segment_id")
            .withColumn("version", version)
            .select(*self.edge_tracks.columns, "at_edge")
        )
        interior, edges = (
            fragments.filter(condition).drop("at_edge")
            for condition in ("NOT at_edge", "at_edge")
        )
        self.segment_edges.append(edges, batch_id)
        spans, stored_edges = self._touched_spans(new_spans, batch_id)
        joined = materialize(
            recordings.join_fragments_across_spans(
                edges.union(stored_edges), spans, self.settings
            )
        )

        self.edge_tracks.append(
            recordings.get_merged_span_fragments(joined, spans).withColumn(
                "version", version
            ),
            batch_id,
        )
        merged_spans = (
            spans.filter("span_id = merged.span_id")
            .select("merged.*")
            .withColumn("version", version)
        )
        self.spans.replace(
            KeyScope(spans.select(self.spans.keys)), merged_spans, batch_id
        )
        replace_scope = KeyScope(
            stored_edges.selectExpr(
                "segment_id", "first.frame_no AS first_frame", "first.det_idx"
            )
        )
        self._store(
            recordings.measure_recording_tracks(interior.union(joined), self.settings),
            replace_scope,
            batch_id,
        )

    def _touched_spans(
        self, new_spans: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the spans that merge with ``new_spans`` or may now precede a gap, and their stored fragments."""
        existing_spans, stored_edges = self._earlier_spans(new_spans, batch_id)
        all_spans = materialize(
            new_spans.unionByName(existing_spans, allowMissingColumns=True)
        )
        spans = recordings.with_merged_spans(
            recordings.build_timeline(all_spans),
            "any(version IS NULL OR is_last) AS touched",
            "any(run.run IS NULL) AS is_last",
        )
        affected_spans, metrics = materialize_with_metrics(
            spans.filter("merged.touched"), oldest=F.min("version")
        )
        if metrics["oldest"] is None:
            return affected_spans, stored_edges
        version_scope = KeyScope(affected_spans.select("span_id", "version").dropna())
        return affected_spans, materialize(
            stored_edges.union(
                version_scope.pick(self.edge_tracks.read(metrics["oldest"], batch_id))
            )
        )

    def _earlier_spans(
        self, new_spans: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored spans of the same recordings, and the fragments of any spans that had to be split.

        If segment names imply different lengths for the same part of a recording, a new segment can fall
        between two that appeared to be adjacent. The enclosing span is then split back into its segments.
        """
        if batch_id == 0:
            return self.spans.empty(), self.segment_edges.empty()
        existing_spans = self.spans.read(
            KeyScope(new_spans.select("recording")), before=batch_id
        )
        position_exprs = ["recording AS within", "last_position AS at"]
        within_span = expr(
            "recording = within AND at BETWEEN array(outer_part, inner_part) AND last_position"
        )
        split_spans, n_split = materialize_with_count(
            existing_spans.join(
                new_spans.selectExpr(*position_exprs), within_span, "left_semi"
            )
        )
        if not n_split:
            return existing_spans, self.segment_edges.empty()
        segment_spans = self.accepted.read(before=batch_id).selectExpr(
            "struct(*) AS span", *position_exprs
        )
        split_segments = segment_spans.join(
            split_spans, within_span, "left_semi"
        ).select("span.*")
        spans = existing_spans.join(split_spans, "span_id", "left_anti").unionByName(
            split_segments, allowMissingColumns=True
        )
        return spans, KeyScope(split_segments.select("span_id")).pick(
            self.segment_edges.read(before=batch_id)
        )

    def _store(
        self, records: DataFrame, replace_scope: KeyScope, batch_id: int
    ) -> None:
        records_with_id = records.withColumn(
            "id", record_id("camera_id", *_FIRST_BOX_KEY)
        )
        output_df = records_with_id.select(self.records.columns)
        self.alerts.replace(
            replace_scope,
            build_speed_alerts(output_df, "track_id", self.settings),
            batch_id,
        )
        self.records.replace(replace_scope, output_df, batch_id)
        if self.database and batch_id in self.records.batches():
            apply_changes(self.records.changes(batch_id), self.database)


def track_deliveries(
    segments: DataFrame,
    detections_path: str,
    output: str,
    settings: Settings = DEFAULTS,
    database: Database | None = None,
) -> Stream:
    """Track vehicles in a stream of segments. A segment's detections must be in the table before it arrives."""
    tracker = RecordingTracker(
        segments.sparkSession, output, "bigint", settings, database
    )

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        tracker.take(
            read_input(deliveries.sparkSession, "detections", detections_path),
            deliveries,
            batch_id,
        )

    columns = [
        "segment_id",
        "first_frame",
        "det_idx",
        "camera_id",
        *MEASURE_COLUMNS,
        "alert",
    ]
    return Stream(
        segments.writeStream.foreachBatch(process_batch),
        output,
        lambda: tracker.records.read().select(columns),
    )


def track_video_arrivals(
    files: DataFrame,
    output: str,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
    database: Database | None = None,
) -> Stream:
    """Run decoding, detection and tracking on each top-level file in a ``media`` stream, regardless of extension."""
    tracker = RecordingTracker(files.sparkSession, output, "string", settings, database)

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        tracker.take(*detect_in_files(new_files, vision, settings), batch_id)

    return Stream(
        filter_top_level(files).writeStream.foreachBatch(process_batch),
        output,
        lambda: _records_by_path(tracker),
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    vision: Vision = STUB_VISION,
    settings: Settings = DEFAULTS,
    database: Database | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Like ``track_video_arrivals``, but poll a filesystem folder for top-level files, oldest first.

    Each file name is attempted only once, so upload to a subfolder and move the file when it is complete.
    Spark's file source would skip some names, so a rate stream is used only to trigger each folder listing.
    A batch's files are logged to ``output/arrivals`` before processing and to ``output/finished`` afterwards,
    so a restart replays exactly the same batch.
    """
    tracker = RecordingTracker(spark, output, "string", settings, database)
    listing_schema = (
        "path string, modified_at timestamp_ntz, size_bytes bigint, content string"
    )
    arrivals = AppendTable(spark, f"{output}/arrivals", listing_schema, ["path"])
    finished = AppendTable(spark, f"{output}/finished", "path string")

    def process_pending_files(_trigger_df: DataFrame, _trigger_id: int) -> None:
        files = read_folder(spark, folder)
        for batch_id in itertools.count(finished.newest() + 1):
            new_files = arrivals.unseen(files, ["path"])
            if files_per_batch:
                new_files = new_files.orderBy("modified_at", "path").limit(
                    files_per_batch
                )
            arrivals.append(new_files, batch_id)
            if batch_id > arrivals.newest():
                return
            tracker.take(
                *detect_in_files(arrivals.read(batch_id), vision, settings), batch_id
            )
            finished.append(arrivals.read(batch_id), batch_id)

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return Stream(
        trigger_stream.writeStream.foreachBatch(process_pending_files),
        output,
        lambda: _records_by_path(tracker),
    )


def _records_by_path(tracker: RecordingTracker) -> DataFrame:
    return tracker.records.read().selectExpr(
        "segment_id AS path", "first_frame", "det_idx", *MEASURE_COLUMNS
    )
