"""Stitch track fragments caused by missed detections so that each vehicle is counted once."""

from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, zeroifnull

from roadtally.cluster import materialize
from roadtally.operators.graphs import aggregate_chains, take_later
from roadtally.operators.measuring import (
    MEASURE_COLUMNS,
    TRACK_KEY,
    to_records,
    with_endpoints,
    with_track_summary,
)
from roadtally.operators.proximity import radius_join
from roadtally.operators.segments import filter_timed_segments
from roadtally.settings import DEFAULTS, Settings

# With one missed frame, a fragment's last point and the next fragment's first point are two frames apart.
MIN_GAP_FRAMES = 2


def stitch_broken_tracks(
    tracks: DataFrame, settings: Settings = DEFAULTS, max_gap: int = 5
) -> DataFrame:
    """Assign each track the ``vehicle_id`` of its fragment chain, its ``piece_no`` and the chain's ``n_pieces``.

    A fragment can continue another if it starts 2 to ``max_gap`` frames after that one ends, within the link
    distance. Only mutual nearest neighbours are linked; ties are broken by shorter gap, then lower ID.
    """
    endpoints = materialize(
        with_endpoints(tracks).select(*TRACK_KEY, "first", "last").distinct()
    )
    return _chain_fragments(endpoints, settings, max_gap).select(
        *TRACK_KEY, "vehicle_id", "piece_no", "n_pieces"
    )


def build_stitched_records(
    tracks: DataFrame,
    segments: DataFrame,
    settings: Settings = DEFAULTS,
    max_gap: int = 5,
) -> DataFrame:
    """Build one record per fragment chain, since measuring fragments separately can double count or miss a vehicle.

    A chain is measured as a single track with its fragments' paths concatenated, except that frames missed
    between fragments count as time in view. The vehicle type and camera come from the first fragment.
    """
    summary_cols = [
        "first",
        "last",
        "n_points",
        "zone_first",
        "zone_last",
        "zone_points",
    ]
    fragments = with_track_summary(tracks, settings).select(
        *TRACK_KEY, "camera_id", "vehicle_type", "closed_frame", *summary_cols
    )
    missed_in_zone = "if(zone_points > 0, missed_before, NULL)"
    # Point structs are ordered by frame number first, so min and max give the earliest and latest point.
    chain_aggs = [
        "int(count(*)) AS n_pieces",
        "min_by(camera_id, piece_no) AS camera_id",
        "min_by(vehicle_type, piece_no) AS vehicle_type",
        "max_by(closed_frame, piece_no) AS closed_frame",
        *(f"min({point}) AS {point}" for point in ("first", "zone_first")),
        *(f"max({point}) AS {point}" for point in ("last", "zone_last")),
        "sum(n_points) + max(missed_before) AS n_points",
        f"sum(zone_points) + max({missed_in_zone}) - min({missed_in_zone}) AS zone_points",
    ]
    chained = _chain_fragments(materialize(fragments.distinct()), settings, max_gap)
    vehicles = chained.groupBy("segment_id", "vehicle_id").agg(*map(expr, chain_aggs))
    records = to_records(
        vehicles,
        filter_timed_segments(segments, settings).select("segment_id", "start_ts"),
        settings,
    )
    return records.select(
        "segment_id", "vehicle_id", "camera_id", *MEASURE_COLUMNS, "n_pieces"
    )


def _chain_fragments(
    fragments: DataFrame, settings: Settings, max_gap: int
) -> DataFrame:
    """Add ``vehicle_id``, ``piece_no``, ``n_pieces`` and ``missed_before`` (cumulative missed frames in the chain)."""
    links = _select_mutual_best_links(
        _find_candidate_links(fragments, settings.link_px, max_gap)
    )
    reverse_edges = links.selectExpr(
        "segment_id",
        "later AS node",
        "earlier AS next",
        "earlier AS vehicle_id",
        "1 AS n_before",
        "gap - 1 AS missed",
    )
    successors = aggregate_chains(
        reverse_edges,
        ["segment_id"],
        {"vehicle_id": take_later, "n_before": add, "missed": add},
    )
    successor_counts = successors.groupBy("segment_id", "vehicle_id").agg(
        F.max("n_before").alias("n_followers")
    )
    return (
        fragments.join(
            successors.withColumnRenamed("node", "track_id"), TRACK_KEY, "left"
        )
        .withColumns(
            {
                "vehicle_id": coalesce("vehicle_id", "track_id"),
                "missed_before": zeroifnull("missed"),
            }
        )
        .join(successor_counts, ["segment_id", "vehicle_id"], "left")
        .selectExpr(
            "*",
            "zeroifnull(n_before) + 1 AS piece_no",
            "zeroifnull(n_followers) + 1 AS n_pieces",
        )
    )


def _find_candidate_links(fragments: DataFrame, radius: int, max_gap: int) -> DataFrame:
    """Find ``earlier`` and ``later`` fragments close in time and space, with ``gap`` and squared distance ``d2``."""

    def distinct_endpoints(endpoint_col: str, *output_cols: str) -> DataFrame:
        # When fragments share an endpoint, only the lowest track ID can win the tie-break.
        points = fragments.select(*TRACK_KEY, f"{endpoint_col}.*")
        return (
            points.groupBy("segment_id", "frame_no", "cx", "cy")
            .agg(F.min("track_id"))
            .toDF("segment_id", *output_cols)
        )

    period_bounds_sql = ", ".join(
        f"floor((bigint(end_frame) + {gap}) / {max_gap})"
        for gap in (MIN_GAP_FRAMES, max_gap)
    )
    ends = distinct_endpoints("last", "end_frame", "cx", "cy", "earlier")
    starts = distinct_endpoints("first", "start_frame", "to_cx", "to_cy", "later")
    pairs = radius_join(
        ends.withColumn("period", expr(f"explode(sequence({period_bounds_sql}))")),
        starts.withColumn("period", expr(f"floor(start_frame / {max_gap})")),
        ["segment_id", "period"],
        radius,
    )
    return pairs.withColumn("gap", expr("start_frame - end_frame")).filter(
        col("gap").between(MIN_GAP_FRAMES, max_gap)
    )


def _select_mutual_best_links(candidate_links: DataFrame) -> DataFrame:
    """Keep the links that are the best match for both the earlier and the later fragment."""
    return (
        candidate_links.selectExpr(
            "*", "posexplode(array(earlier, later)) AS (side, voter)"
        )
        .groupBy("segment_id", "side", "voter")
        .agg(F.min(struct("d2", "gap", "earlier", "later")).alias("choice"))
        .select("segment_id", "choice.*")
        .groupBy("segment_id", "earlier", "later", "gap")
        .count()
        .filter("count = 2")
    )
