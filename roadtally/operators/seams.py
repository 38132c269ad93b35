"""Join track fragments across block and segment boundaries."""

from collections.abc import Sequence
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, explode, expr, struct

from roadtally.cluster import materialize
from roadtally.operators.graphs import aggregate_chains, pointer_jump, take_later
from roadtally.operators.proximity import radius_join

ENDPOINT_KEY = ["resumes", "cx", "cy"]

# How to combine each column when a later fragment is appended. Unlisted columns keep the earlier value.
_FRAGMENT_COMBINERS = {
    "last": take_later,
    "last_segment_id": take_later,
    "closed_frame": take_later,
    "n_points": add,
    "zone_points": add,
    "zone_first": coalesce,
    "zone_last": lambda earlier, later: coalesce(later, earlier),
    "parts": concat,
}


def link_across_boundaries(
    ends: DataFrame, starts: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Link each end point to the nearest start point in its ``resumes`` frame.

    Both inputs need ``cx`` and ``cy``; ``starts`` also needs ``node`` (a struct of ``frame_no`` and
    ``det_idx``). Returns one row per distinct matched ``ENDPOINT_KEY``, with the start node as ``next`` and
    the squared distance as ``d2``. Merged tracks share an end point, so ends are deduplicated before the join.
    """
    distinct_ends = ends.select(*keys, *ENDPOINT_KEY).distinct()
    candidates = starts.selectExpr(
        *keys, "node.frame_no AS resumes", "node AS next", "cx AS to_cx", "cy AS to_cy"
    )
    return (
        radius_join(distinct_ends, candidates, [*keys, "resumes"], radius)
        .groupBy(*keys, *ENDPOINT_KEY)
        .agg(F.min(struct("d2", "next")).alias("nearest"))
        .select(*keys, *ENDPOINT_KEY, "nearest.*")
    )


def join_fragments(fragments: DataFrame, keys: Sequence[str], radius: int) -> DataFrame:
    """Join boundary fragments into complete tracks, returning one row per fragment that starts a track.

    Frame numbers must be comparable within each ``keys`` group. In addition to its track summary, each
    fragment needs ``node`` (frame and ``det_idx`` of its first point), ``at_start`` (whether that point
    immediately follows a boundary) and ``resumes`` (the frame where it may continue, or null). If
    ``link_px`` is one of the keys, it further restricts ``radius`` per row.
    """
    fragments = materialize(fragments)
    ends = fragments.select("*", "last.cx", "last.cy")
    links = link_across_boundaries(
        ends,
        fragments.filter("at_start").select("*", "first.cx", "first.cy"),
        keys,
        radius,
    )
    if "link_px" in keys:
        links = links.filter("d2 < link_px * link_px")
    links = materialize(links.drop("d2"))

    nodes = ends.join(links, [*keys, *ENDPOINT_KEY], "left")
    has_paths = "path" in fragments.columns
    if has_paths:
        nodes = nodes.drop("path").withColumn("parts", array("node"))
    combiners = {
        name: combiner
        for name, combiner in _FRAGMENT_COMBINERS.items()
        if name in nodes.columns
    }
    # Only fragments that start at a boundary can continue another, so limit the iterative joins to those.
    continuations = aggregate_chains(
        nodes.filter("at_start").select(*keys, "node", "next", *combiners),
        keys,
        combiners,
    )
    heads = nodes.join(
        links.selectExpr(*keys, "next AS node"), [*keys, "node"], "left_anti"
    )
    tracks = pointer_jump(heads, continuations, keys, combiners)
    return (
        _with_full_paths(materialize(tracks), fragments, keys) if has_paths else tracks
    ).select(fragments.columns)


def _with_full_paths(
    tracks: DataFrame, fragments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Concatenate fragment paths once their order is known, to avoid shuffling them in every iterative join."""
    paths = (
        tracks.select(*keys, "node", explode("parts").alias("part"))
        .join(fragments.selectExpr(*keys, "node AS part", "path"), [*keys, "part"])
        .groupBy(*keys, "node")
        .agg(expr("flatten(sort_array(collect_list(struct(part, path))).path) AS path"))
    )
    return tracks.drop("parts").join(paths, [*keys, "node"])
