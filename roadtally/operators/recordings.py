"""Track vehicles across the segments of a recording.

Segments are tracked independently and in parallel. Only the few tracks that touch a segment's first
or last visited frame are then joined to adjacent segments, so a longer recording only adds
a few more joins over those fragments.

Joins operate on *spans*: a single segment, or several consecutive segments that were already merged. A span
retains only its boundary fragments, so the cost of appending a segment is independent of the span's length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, struct, when

from roadtally.cluster import materialize
from roadtally.functions.paths import track_start_time
from roadtally.functions.speeds import is_alert
from roadtally.operators.blocks import first_visited
from roadtally.operators.measuring import with_speed
from roadtally.operators.ordering import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from roadtally.operators.seams import join_fragments
from roadtally.operators.segments import (
    POSITION_KEY,
    get_first_deliveries,
    filter_timed_segments,
)
from roadtally.operators.tracking import track_outlines
from roadtally.settings import DEFAULTS, Settings


def track_recordings(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return track summaries joined across segment boundaries; see ``join_fragments_across_spans``."""
    accepted = materialize(
        get_first_deliveries(filter_timed_segments(segments, settings))
    )
    fragments = materialize(segment_pieces(detections, accepted, settings))
    joined = join_fragments_across_spans(
        fragments.filter("at_edge"),
        build_timeline(segments_to_spans(accepted)),
        settings,
    )
    return fragments.filter("NOT at_edge").unionByName(joined)


def build_recording_records(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build vehicle records from the output of ``track_recordings``; see ``measure_recording_tracks``."""
    start_times = filter_timed_segments(segments, settings).select(
        "segment_id", "start_ts", "camera_id"
    )
    return measure_recording_tracks(
        track_recordings(detections, segments, settings).join(
            start_times, "segment_id"
        ),
        settings,
    )


def measure_recording_tracks(
    tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the speed, timestamp and ``alert`` flag to tracks that carry their first segment's ``start_ts``.

    Each record is keyed by the ``segment_id``, ``first_frame`` and ``det_idx`` of its first detection.
    """
    measured = with_speed(tracks, settings).selectExpr(
        "*", "first.frame_no AS first_frame", "first.det_idx"
    )
    timestamp = track_start_time(col("start_ts"), settings.fps)
    return measured.withColumns({"timestamp": timestamp, "alert": is_alert(settings)})


def segment_pieces(
    detections: DataFrame, accepted: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each accepted segment independently. ``at_edge`` flags fragments an adjacent segment could affect."""
    first_frames = accepted.select(
        "segment_id", "recording", first_visited("1L", "n_frames").alias("opening")
    )
    return (
        track_outlines(detections, accepted, settings)
        .join(first_frames, "segment_id")
        .selectExpr(
            "* EXCEPT (class_id, min_score, link_px, opening, closed_frame)",
            "bigint(closed_frame) AS closed_frame",
            "segment_id AS last_segment_id",
            "segment_id AS span_id",
            "0L AS lead",
            "first.frame_no = opening AS at_start",
            "first.frame_no = opening OR closed_frame IS NULL AS at_edge",
        )
    )


def segments_to_spans(accepted: DataFrame) -> DataFrame:
    """Convert each segment to a span with its ``expected`` next position and first visited frame (``opening``)."""
    return accepted.withColumn("opening", first_visited("1L", "n_frames")).selectExpr(
        "segment_id AS span_id",
        *POSITION_KEY,
        "array(outer_part, inner_part) AS last_position",
        "if(inner_part < inner_total, array(outer_part, inner_part + 1), array(outer_part + 1, 1)) AS expected",
        "bigint(n_frames) AS n_frames",
        "bigint(opening) AS opening",
    )


def build_timeline(spans: DataFrame) -> DataFrame:
    """Map frames to a recording-wide index and find where each span's open tracks resume or close.

    Frame f of a span has index ``origin + f``. ``stop`` is the next point at which an open track is resolved:
    a visited frame (``is_frame``) or a gap. Spans without a visited frame are skipped. Contiguous spans
    share the same ``run``.
    """

    def with_lookahead(df: DataFrame, **aggregates) -> DataFrame:
        return with_running_aggregates(
            df, ["recording"], "outer_part", ["inner_part"], aggregates, backwards=True
        )

    position = array("outer_part", "inner_part")
    indexed = with_lookahead(
        spans,
        frames_after=running_sum(col("n_frames")),
        next_position=running_min(position),
    ).selectExpr(
        *spans.columns,
        "-frames_after - n_frames AS origin",
        "if(opening IS NULL, NULL, struct(origin + opening AS place, true AS is_frame)) AS visit",
        "if(next_position != expected, struct(1 - frames_after AS place, false AS is_frame), NULL) AS gap",
    )
    before_gap = when(col("gap").isNotNull(), position)
    stops = with_lookahead(
        indexed,
        next_stop=running_min(coalesce("visit", "gap")),
        next_gap=running_min(before_gap),
    )
    stop = coalesce("gap", "next_stop").alias("stop")
    run = coalesce(before_gap, "next_gap").alias("run")
    return stops.select(*spans.columns, "origin", stop, run)


def join_fragments_across_spans(
    fragments: DataFrame, spans: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join boundary fragments across complete runs of spans from ``build_timeline``.

    ``lead`` is the frame offset of a fragment's segment within its span. Open tracks continue if the next
    span is the expected one, close if it is not, and stay open after the last span.
    ``closed_frame`` is counted from frame 1 of the track's first segment.
    """
    indexed = (
        fragments.join(spans.select("span_id", "origin", "stop"), "span_id")
        .withColumn("origin", expr("origin + lead"))
        .withColumns(
            {
                "node": expr(
                    "struct(origin + first.frame_no AS frame_no, first.det_idx)"
                ),
                "resumes": expr(
                    "if(closed_frame IS NULL AND stop.is_frame, stop.place, NULL)"
                ),
                "closed_frame": expr("coalesce(origin + closed_frame, stop.place)"),
            }
        )
    )
    tracks = join_fragments(indexed, ["recording"], settings.link_px)
    return tracks.withColumn("closed_frame", expr("closed_frame - origin")).select(
        fragments.columns
    )


def with_merged_spans(spans: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Add each run's ``merged`` span, with its ``origin`` and ``extra_aggregates``, to ``build_timeline`` output."""
    position = "array(outer_part, inner_part)"
    agg_exprs = [
        *(
            f"min_by({name}, {position}) AS {name}"
            for name in ("span_id", *POSITION_KEY)
        ),
        "max(last_position) AS last_position",
        "max(expected) AS expected",
        "sum(n_frames) AS n_frames",
        "min(origin + opening) - min(origin) AS opening",
        "min(origin) AS origin",
        *extra_aggregates,
    ]
    keyed = spans.withColumn("run", struct("recording", "run"))
    return keyed.join(
        keyed.groupBy("run").agg(expr(f"struct({', '.join(agg_exprs)}) AS merged")),
        "run",
    )


def get_merged_span_fragments(tracks: DataFrame, spans: DataFrame) -> DataFrame:
    """Return joined tracks on a boundary of their ``merged`` span as its fragments. All other tracks are final."""
    rebased = tracks.join(
        spans.select("span_id", "origin", "merged"), "span_id"
    ).withColumns(
        {
            "span_id": col("merged.span_id"),
            "lead": expr("lead + origin - merged.origin"),
        }
    )
    boundary_columns = {
        "at_start": expr("lead + first.frame_no = merged.opening"),
        "closed_frame": expr(
            "if(lead + closed_frame > merged.n_frames, NULL, closed_frame)"
        ),
    }
    return (
        rebased.withColumns(boundary_columns)
        .filter("at_start OR closed_frame IS NULL")
        .select(tracks.columns)
    )
