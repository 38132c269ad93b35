"""Extract per-vehicle clips from video files, annotated with the tracker's marker."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.types import StructType

from roadtally.operators.footage import with_content
from roadtally.sources.folders import load_content
from roadtally.vision.codecs import Decoder, RawCodec
from roadtally.vision.detectors import VIEW_HEIGHT, VIEW_WIDTH
from roadtally.vision.guarded import FrameReader

MARKER_HALF_SIZE = 25
MARKER_THICKNESS = 2
GREEN = (0, 255, 0)


def cut_clips(files: DataFrame, tracks: DataFrame, decoder: Decoder) -> DataFrame:
    """Replace each track's ``points`` with ``content``, a raw video of its frames from the file at ``path``.

    Each file is decoded once for all its tracks, and a clip is buffered only while its vehicle is in view.
    """

    def extract_clips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, file_tracks in zip(batch["content"], batch["tracks"]):
                track_batch = pa.RecordBatch.from_struct_array(file_tracks.values)
                for index, clip in _iter_clips(
                    FrameReader(decoder, load_content(content.as_py())),
                    track_batch["points"].to_pylist(),
                ):
                    row = track_batch.slice(index, 1).drop_columns("points")
                    yield row.append_column("content", pa.array([clip], pa.binary()))

    tracks_by_file = tracks.groupBy("path").agg(
        collect_list(struct(*tracks.columns)).alias("tracks")
    )
    schema = StructType(
        [*tracks.drop("points").schema, *StructType.fromDDL("content binary")]
    )
    return with_content(tracks_by_file, files).mapInArrow(extract_clips, schema)


def _iter_clips(
    frames: Iterable[np.ndarray], tracks: list[list[dict]]
) -> Iterator[tuple[int, bytes]]:
    """Yield each track's index and clip. Frames where a track has no point (detector failures) are left unmarked."""
    pending_by_start, active = defaultdict(dict), {}
    for index, track in enumerate(tracks):
        pending_by_start[track[0]["frame_no"]][index] = (
            {point["frame_no"]: point for point in track},
            [],
        )
    for frame_no, frame in enumerate(frames, 1):
        active |= pending_by_start.pop(frame_no, {})
        for index, (points, clip_frames) in list(active.items()):
            point = points.pop(frame_no, None)
            clip_frames.append(
                _draw_marker(frame, point["cx"], point["cy"]) if point else frame
            )
            if not points:
                yield index, RawCodec().encode(active.pop(index)[1])
        if not (pending_by_start or active):
            return


def _draw_marker(frame: np.ndarray, cx: int, cy: int) -> np.ndarray:
    """Return a copy of the frame with a square outline around ``(cx, cy)``, given in full-view coordinates."""

    def compute_axis_masks(
        centre: int, frame_size: int, view_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        low, high = (
            (centre + offset) * frame_size // view_size
            for offset in (-MARKER_HALF_SIZE, MARKER_HALF_SIZE)
        )
        edge_distance = np.minimum(
            np.arange(frame_size) - low, high - np.arange(frame_size)
        )
        return edge_distance >= 0, edge_distance >= MARKER_THICKNESS

    outer_rows, inner_rows = compute_axis_masks(cy, frame.shape[0], VIEW_HEIGHT)
    outer_columns, inner_columns = compute_axis_masks(cx, frame.shape[1], VIEW_WIDTH)
    annotated = frame.copy()
    annotated[
        np.outer(outer_rows, outer_columns) & ~np.outer(inner_rows, inner_columns)
    ] = GREEN
    return annotated
