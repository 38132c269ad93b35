"""Dangerous behaviour that shows in the paths of tracks."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    size,
    struct,
)

from roadtally.cluster import broadcast_if_small, materialize
from roadtally.functions.evaluation import evaluate_once
from roadtally.functions.paths import direction
from roadtally.operators.measuring import TRACK_KEY, with_endpoints
from roadtally.settings import DEFAULTS
from roadtally.vision.detectors import VIEW_HEIGHT, VIEW_WIDTH

_CELL_PX = 256


def stopped_vehicles(
    tracks: DataFrame, min_points: int = 125, max_span_px: int = 10
) -> DataFrame:
    """Tracks with ``min_points`` successive points that span at most ``max_span_px`` in x and in y."""

    # Array expressions are interpreted element by element, which is several times slower for this.
    @arrow_udf("array<int>")
    def still_stretches(xs: pa.Array, ys: pa.Array) -> pa.Array:
        """For each path, the indices at which a still stretch starts."""
        starts = []
        for axes in zip(xs, ys):
            points = np.array([axis.values.to_numpy() for axis in axes], np.int64)
            spans = np.ptp(sliding_window_view(points, min_points, axis=1), axis=2)
            starts.append(np.flatnonzero(spans.max(axis=0) <= max_span_px))
        return pa.array(starts, pa.list_(pa.int32()))

    # Each stretch adds the points up to the next one's start, or all its own if that lies further on.
    added = f"transform(starts, (start, i) -> least({min_points}, get(starts, i + 1) - start))"
    return (
        tracks.filter(size("path") >= min_points)
        .withColumn("starts", evaluate_once(still_stretches("path.cx", "path.cy")))
        .filter("size(starts) > 0")
        .selectExpr("*", "path[starts[0]] AS stop")
        .selectExpr(
            *TRACK_KEY,
            "camera_id",
            "vehicle_type",
            "stop.frame_no AS stop_frame",
            "stop.cx",
            "stop.cy",
            f"aggregate({added}, 0, (total, points) -> total + points) AS still_points",
        )
        .distinct()
    )


def wrong_way_tracks(
    tracks: DataFrame,
    min_points: int = 4,
    min_travel_px: int = 50,
    strip_px: int = 80,
    one_in: int = 10,
) -> DataFrame:
    """Tracks whose direction at most one in ``one_in`` shares in their vertical strip of the picture."""
    flow = ["camera_id", "direction", "strip"]
    moving = materialize(
        with_endpoints(tracks)
        .filter(
            f"n_points >= {min_points} AND abs(bigint(first.cy) - last.cy) >= {min_travel_px}"
        )
        .withColumn("direction", direction())
        .withColumn(
            "strip", expr(f"int(floor(path[int(n_points div 2)].cx / {strip_px}))")
        )
        .select(*TRACK_KEY, *flow)
        .distinct()
    )
    rare = (
        moving.groupBy(flow)
        .agg(count("*").alias("same_way_tracks"))
        .withColumn(
            "strip_tracks",
            F.sum("same_way_tracks").over(Window.partitionBy("camera_id", "strip")),
        )
        .filter(f"{one_in} * same_way_tracks <= strip_tracks")
    )
    return moving.join(broadcast_if_small(rare), flow).select(
        *TRACK_KEY, *flow, "strip_tracks", "same_way_tracks"
    )


def near_misses(
    tracks: DataFrame,
    step_frames: int = 5,
    horizon_s: float = 1.5,
    clearance_px: int = 25,
    fps: int = DEFAULTS.fps,
) -> DataFrame:
    """Pairs of tracks that would pass within ``clearance_px`` in ``horizon_s`` if both kept their motion.

    Motion is taken over the last ``step_frames``. Gives the number of such frames and the one with the least
    time left. Tracks that share a point are one vehicle followed twice, and make no pair.

    Each point sweeps a box over the horizon, and only points whose boxes touch the same grid cell are compared.
    """
    step_s = step_frames / fps
    horizon = horizon_s * fps / step_frames
    paths = tracks.filter(size("path") > 1).select(*TRACK_KEY, "path")
    recent = f"slice(path, greatest(1, i - {step_frames - 1}), {step_frames})"
    before = f"get(filter({recent}, r -> r.frame_no + {step_frames}L = p.frame_no), 0)"
    points = (
        paths.selectExpr(
            *TRACK_KEY,
            f"inline(transform(path, (p, i) -> struct(p AS p, {before} AS q)))",
        )
        .filter("q IS NOT NULL")
        .selectExpr(
            *TRACK_KEY,
            "p.frame_no",
            *(f"double(p.c{axis}) AS {axis}" for axis in "xy"),
            "q",
        )
        .selectExpr("* EXCEPT (q)", "x - q.cx AS dx", "y - q.cy AS dy")
    )
    for axis, view in (("x", VIEW_WIDTH), ("y", VIEW_HEIGHT)):
        ends = f"{axis}, {axis} + {horizon}D * d{axis}"
        low, high = (
            f"int(greatest(0, least({view}, {edge})) / {_CELL_PX})"
            for edge in (
                f"least({ends}) - {clearance_px / 2}",
                f"greatest({ends}) + {clearance_px / 2}",
            )
        )
        points = points.selectExpr(
            "*",
            f"{low} AS first_{axis}",
            f"explode(sequence({low}, {high})) AS cell_{axis}",
        )

    cell = ["segment_id", "frame_no", "cell_x", "cell_y"]
    points = points.repartition(*cell).distinct()
    px, py, mx, my = (
        col(f"b.{name}") - col(f"a.{name}") for name in ("x", "y", "dx", "dy")
    )
    approach = -(px * mx + py * my)
    speed_squared = mx * mx + my * my
    cross = px * my - py * mx
    conflicts = materialize(
        points.alias("a")
        .join(points.alias("b"), cell)
        .filter("a.track_id < b.track_id")
        .filter(
            "cell_x = greatest(a.first_x, b.first_x) AND cell_y = greatest(a.first_y, b.first_y)"
        )
        .filter((approach > 0) & (approach <= horizon * speed_squared))
        .filter(cross * cross < clearance_px**2 * speed_squared)
        .groupBy(
            "segment_id",
            col("a.track_id").alias("track_a"),
            col("b.track_id").alias("track_b"),
        )
        .agg(
            count("*").cast("int").alias("n_frames"),
            F.min(struct((approach / speed_squared).alias("steps"), "frame_no")).alias(
                "closest"
            ),
        )
    )
    pair = ["segment_id", "track_a", "track_b"]
    members = broadcast_if_small(
        conflicts.select(*pair, explode(array("track_a", "track_b")).alias("track_id"))
    )
    sharing = (
        paths.join(members, TRACK_KEY)
        .select(*pair, "track_id", explode("path").alias("point"))
        .groupBy(*pair, "point")
        .agg(expr("min(track_id) < max(track_id) AS is_shared"))
        .filter("is_shared")
    )
    apart = conflicts.join(sharing, pair, "left_anti")
    return apart.selectExpr(
        *pair,
        "n_frames",
        f"{step_s}D * closest.steps AS min_time_s",
        "closest.frame_no",
    )
