"""Track detections from frame to frame within each segment.

A segment's visited frames are 1 to ``n_frames``, excluding its ``failed_frames``. In each visited frame,
an open track links to the nearest point that meets the score threshold and is under the link distance,
or closes if there is none. Every unmatched point starts a new track.

Detections are shuffled once, into blocks (``blocks``). Each block is linked within its task
(``linking``), and fragments from multi-block segments are joined afterwards (``seams``).
Detections are read twice, so materialize them if they are expensive to compute. ``segment_id`` may
have any type; the video jobs use file paths.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from roadtally.cluster import materialize
from roadtally.functions.boxes import vehicle_type
from roadtally.operators import linking
from roadtally.operators.blocks import build_blocks
from roadtally.operators.ordering import running_sum, with_running_aggregates
from roadtally.operators.seams import (
    ENDPOINT_KEY,
    join_fragments,
    link_across_boundaries,
)
from roadtally.settings import DEFAULTS, Settings

_NODE_FIELDS = ("frame_no", "det_idx")
_ZONE_POINT_FIELDS = ("cx", "cy")
_ENDPOINT_FIELDS = (*_NODE_FIELDS, *_ZONE_POINT_FIELDS)
# The columns that each track or link inherits from its block.
_INHERITED_COLUMNS = ("segment_id", "block", "first_visited", "resume_frame")

_BlockRows = tuple[np.ndarray, dict]
"""Task output: the index of each row's source block in the Arrow batch, and the computed columns."""


class LinkConfig(NamedTuple):
    """Score and distance thresholds that determine which points are linked."""

    min_score: float
    link_px: int


def _struct_ddl(fields: Sequence[str]) -> str:
    field_ddls = (
        f"{name}:{'bigint' if name == 'class_id' else 'int'}" for name in fields
    )
    return f"struct<{','.join(field_ddls)}>"


TRACK_SUMMARY_SCHEMA = (
    f"first {_struct_ddl(_ENDPOINT_FIELDS)}, last {_struct_ddl(_ENDPOINT_FIELDS)}, n_points bigint,"
    f" zone_first {_struct_ddl(_ZONE_POINT_FIELDS)}, zone_last {_struct_ddl(_ZONE_POINT_FIELDS)}, zone_points bigint"
)


def track_outlines(
    detections: DataFrame,
    segments: DataFrame,
    settings: Settings = DEFAULTS,
    path_fields: Sequence[str] = (),
    rules: Sequence[LinkConfig] = (),
) -> DataFrame:
    """Return each track's summary, ``segment_id``, ``track_id``, ``class_id``, ``vehicle_type`` and ``closed_frame``.

    ``path_fields`` adds a ``path`` column with those fields for every point. With multiple ``rules``, the
    same blocks are tracked once per rule, and the ``min_score`` and ``link_px`` columns identify the rule.
    """
    rules = sorted(rules) or [LinkConfig(settings.min_score, settings.link_px)]
    lowest_score = rules[0].min_score
    radius = max(rule.link_px for rule in rules)
    schema = f"min_score double, link_px int, track_id bigint, class_id bigint, closed_frame int, {TRACK_SUMMARY_SCHEMA}"
    if path_fields:
        schema += f", path array<{_struct_ddl(path_fields)}>"

    def build_tracks(points: linking.Points) -> Iterator[_BlockRows]:
        for min_score, rule_group in groupby(rules, lambda rule: rule.min_score):
            if min_score > lowest_score:
                points = linking.take(
                    points, np.flatnonzero(points["score"] >= min_score)
                )
            nearest = linking.find_successors(points, radius)
            d2 = linking.squared_distances(points, nearest)
            for rule in rule_group:
                successor = np.where(
                    d2 < rule.link_px**2, nearest, linking.NO_SUCCESSOR
                )
                yield from _summarize_tracks(
                    points, successor, rule, settings, path_fields
                )

    fields = (
        ["class_id", "score"] if rules[-1].min_score > lowest_score else ["class_id"]
    )
    blocks = build_blocks(detections, segments, lowest_score, settings, fields)
    tracks = _map_blocks(blocks.whole, build_tracks, schema)
    if blocks.cut is not None:
        fragments = materialize(_map_blocks(blocks.cut, build_tracks, schema))
        tracks = tracks.union(_join_blocks(fragments, radius).select(tracks.columns))
    return tracks.withColumn("vehicle_type", vehicle_type(col("class_id"), settings))


def track_paths(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tracks with their full paths, in the storage schema."""
    tracks = track_outlines(
        detections, segments, settings, path_fields=("frame_no", "cx", "cy")
    )
    return tracks.select(
        "segment_id", "track_id", "vehicle_type", "closed_frame", "path"
    )


def find_track_starts(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first point of every track."""
    tracks = track_outlines(detections, segments, settings)
    return tracks.select("segment_id", "track_id", "first.*", "vehicle_type")


def find_track_ends(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every point without a successor, deduplicated across tracks that end at the same point."""
    tracks = track_outlines(detections, segments, settings)
    return tracks.select("segment_id", "last.*", "closed_frame").distinct()


def nearest_links(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every point that has a successor, with that successor and the distance to it."""

    def link_points(points: linking.Points) -> Iterator[_BlockRows]:
        successor = linking.find_successors(points, settings.link_px)
        all_indices = np.arange(len(successor))
        columns = dict(
            node=linking.to_struct_array(points, _NODE_FIELDS, all_indices),
            next=linking.to_struct_array(
                points, _NODE_FIELDS, successor, successor == linking.NO_SUCCESSOR
            ),
            d2=linking.squared_distances(points, successor),
            cx=points["cx"],
            cy=points["cy"],
            at_end=points["at_end"],
        )
        yield points["row"], columns

    def flatten_links(links: DataFrame) -> DataFrame:
        successor_columns = [
            "next.frame_no AS next_frame_no",
            "next.det_idx AS next_det_idx",
        ]
        return links.filter("next IS NOT NULL").selectExpr(
            "segment_id", "node.*", *successor_columns, "sqrt(d2) AS distance"
        )

    node_ddl = _struct_ddl(_NODE_FIELDS)
    schema = (
        f"node {node_ddl}, next {node_ddl}, d2 double, cx int, cy int, at_end boolean"
    )
    blocks = build_blocks(detections, segments, settings.min_score, settings)
    links = flatten_links(_map_blocks(blocks.whole, link_points, schema))
    if blocks.cut is None:
        return links
    points = materialize(_map_blocks(blocks.cut, link_points, schema))
    ends = points.filter("at_end").withColumnRenamed("resume_frame", "resumes")
    boundary_links = link_across_boundaries(
        ends,
        points.filter("node.frame_no = first_visited"),
        ["segment_id"],
        settings.link_px,
    )
    linked_ends = ends.drop("next", "d2").join(
        boundary_links, ["segment_id", *ENDPOINT_KEY]
    )
    return links.union(flatten_links(points)).union(flatten_links(linked_ends))


def _map_blocks(
    blocks: DataFrame,
    func: Callable[[linking.Points], Iterable[_BlockRows]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the blocks' points in visited frames, prepending the inherited columns to its output."""
    inherited = {
        name: dtype for name, dtype in blocks.dtypes if name in _INHERITED_COLUMNS
    }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for work_slice in linking.iter_work_slices(
                batch["points"].value_lengths().to_numpy()
            ):
                chunk = batch[work_slice]
                for block_indices, columns in func(
                    linking.flatten_visited_points(chunk)
                ):
                    yield pa.record_batch(
                        {name: chunk[name].take(block_indices) for name in inherited}
                        | columns
                    )

    return blocks.mapInArrow(
        process_batches,
        ", ".join([*(f"{name} {dtype}" for name, dtype in inherited.items()), schema]),
    )


def _join_blocks(fragments: DataFrame, radius: int) -> DataFrame:
    """Join fragments across block boundaries and reassign track IDs within each segment."""
    keys = ["segment_id", *LinkConfig._fields]
    annotated = fragments.withColumns(
        {
            "node": expr("struct(first.frame_no, first.det_idx)"),
            "at_start": expr("block > 0 AND first.frame_no = first_visited"),
            "resumes": expr("if(closed_frame IS NULL, resume_frame, NULL)"),
            "closed_frame": coalesce("closed_frame", "resume_frame"),
        }
    )
    at_boundary = expr("at_start OR resumes IS NOT NULL")
    tracks = annotated.filter(~at_boundary).unionByName(
        join_fragments(annotated.filter(at_boundary), keys, radius)
    )
    return with_running_aggregates(
        materialize(tracks), keys, "block", ["node"], {"track_id": running_sum(lit(1))}
    )


def _summarize_tracks(
    points: linking.Points,
    successor: np.ndarray,
    rule: LinkConfig,
    settings: Settings,
    path_fields: Sequence[str],
) -> Iterator[_BlockRows]:
    """Yield summaries of the tracks formed by following the ``successor`` links."""
    index = np.arange(len(successor))
    in_zone = (points["cy"] >= settings.zone_top) & (
        points["cy"] <= settings.zone_bottom
    )
    last, zone_points, zone_first, zone_last = linking.reduce_chains(
        successor,
        (np.maximum, index),
        (np.add, in_zone.astype(np.int64)),
        (np.minimum, np.where(in_zone, index, len(index))),
        (np.maximum, np.where(in_zone, index, linking.NO_SUCCESSOR)),
    )
    track_starts = linking.find_chain_starts(successor)
    block_indices = points["row"][track_starts]
    track_ids = np.arange(len(track_starts)) - np.searchsorted(
        block_indices, block_indices
    )
    lengths = points["step"][last[track_starts]] - points["step"][track_starts] + 1

    # Emit paths in slices: merged tracks duplicate their shared points, so the output can far exceed the input.
    for work_slice in (
        linking.iter_work_slices(lengths) if path_fields else [slice(None)]
    ):
        start = track_starts[work_slice]
        end = last[track_starts[work_slice]]
        outside_zone = zone_points[start] == 0
        columns = dict(
            min_score=np.full(len(start), rule.min_score, np.float64),
            link_px=np.full(len(start), rule.link_px, np.int32),
            track_id=track_ids[work_slice],
            class_id=points["class_id"][start].astype(np.int64),
            closed_frame=pa.array(
                points["next_frame"][end].astype(np.int32), mask=points["at_end"][end]
            ),
            first=linking.to_struct_array(points, _ENDPOINT_FIELDS, start),
            last=linking.to_struct_array(points, _ENDPOINT_FIELDS, end),
            n_points=lengths[work_slice],
            zone_first=linking.to_struct_array(
                points, _ZONE_POINT_FIELDS, zone_first[start], outside_zone
            ),
            zone_last=linking.to_struct_array(
                points, _ZONE_POINT_FIELDS, zone_last[start], outside_zone
            ),
            zone_points=zone_points[start],
        )
        if path_fields:
            offsets = np.concatenate(([0], np.cumsum(lengths[work_slice])))
            path_points = linking.to_struct_array(
                points,
                path_fields,
                linking.collect_chain_members(successor, start, offsets),
            )
            columns["path"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), path_points
            )
        yield block_indices[work_slice], columns
