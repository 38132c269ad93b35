"""Camera calibration: estimate pixel scale and lane positions from observed tracks."""

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt

from roadtally.analytics.volumes import FLOW_KEY
from roadtally.functions import paths
from roadtally.operators.measuring import TRACK_KEY, with_track_summary
from roadtally.settings import DEFAULTS, Settings


def fit_pixel_scale(
    tracks: DataFrame,
    radar_checks: DataFrame,
    settings: Settings = DEFAULTS,
    min_checks: int = 3,
) -> DataFrame:
    """Fit metres per pixel for each camera and direction by least squares against radar speeds.

    The fitted scale and both RMSE values are derived from three sums, so a single pass is enough.
    """
    unit_speed = (
        paths.KMH_PER_MS * settings.fps * paths.zone_distance() / col("zone_points")
    )

    def rmse(scale: Column) -> Column:
        sum_squared_errors = (
            col("rr") - 2 * scale * col("ru") + scale * scale * col("uu")
        )
        return F.round(
            sqrt(greatest(sum_squared_errors, lit(0.0)) / col("n_checks")), 3
        )

    fitted_scale = col("ru") / col("uu")
    return (
        _measurable_tracks(tracks, settings, unit_speed.alias("u"))
        .filter("u > 0")
        .join(radar_checks.filter("radar_kmh > 0"), TRACK_KEY)
        .groupBy(FLOW_KEY)
        .agg(
            F.count("*").alias("n_checks"),
            expr("sum(radar_kmh * radar_kmh) AS rr"),
            expr("sum(radar_kmh * u) AS ru"),
            expr("sum(u * u) AS uu"),
        )
        .filter(col("n_checks") >= min_checks)
        .select(
            *FLOW_KEY,
            "n_checks",
            fitted_scale.alias("metres_per_pixel"),
            rmse(fitted_scale).alias("rmse"),
            rmse(
                paths.metres_per_pixel(settings.scale_inbound, settings.scale_outbound)
            ).alias("default_rmse"),
        )
    )


def lane_centres(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate two lane centres per camera and direction using k-means on track x positions at the zone midline.

    Tracks are pre-aggregated per pixel column, so the size of each group is bounded by the image width.
    """
    twice_mid_y = settings.zone_top + settings.zone_bottom
    offsets_sql = f"transform(zone_path, p -> struct(abs(2L * p.cy - {twice_mid_y}) AS off, p.frame_no, p.cx AS cx))"
    return (
        _measurable_tracks(tracks, settings, expr(f"array_min({offsets_sql}).cx AS cx"))
        .groupBy(*FLOW_KEY, "cx")
        .count()
        .groupBy(FLOW_KEY)
        .applyInArrow(
            _fit_two_means,
            "camera_id bigint, direction string, lane int, centre_x double, n_tracks bigint",
        )
    )


def _measurable_tracks(
    tracks: DataFrame, settings: Settings, value_col: Column
) -> DataFrame:
    summaries = with_track_summary(tracks, settings).filter(
        paths.is_measurable(settings)
    )
    return summaries.select(
        *TRACK_KEY, "camera_id", paths.direction().alias("direction"), value_col
    ).distinct()


def _fit_two_means(histogram: pa.Table) -> pa.Table:
    """Run Lloyd's algorithm with k=2, initialized at the lower and upper quartiles.

    Centroids are exact fractions so that ties always go to the first cluster.
    """
    histogram = histogram.sort_by("cx")
    x = histogram["cx"].to_numpy().astype(np.int64)
    count = histogram["count"].to_numpy()
    cum_count = np.cumsum(count)
    centroids = [
        Fraction(int(x[np.searchsorted(4 * cum_count, quartile * cum_count[-1])]))
        for quartile in (1, 3)
    ]
    while True:
        sign = (centroids[1] > centroids[0]) - (centroids[1] < centroids[0])
        in_first = sign * x <= floor(sign * sum(centroids) / 2)
        sizes = [int(count[mask].sum()) for mask in (in_first, ~in_first)]
        sums = [int(x[mask] @ count[mask]) for mask in (in_first, ~in_first)]
        updated = [
            Fraction(total, size) if size else centroid
            for total, size, centroid in zip(sums, sizes, centroids)
        ]
        if updated == centroids:
            break
        centroids = updated

    lanes = sorted(
        (float(centroid), size) for centroid, size in zip(centroids, sizes) if size
    )
    return (
        histogram.select(FLOW_KEY)
        .take([0] * len(lanes))
        .append_column("lane", pa.array(range(1, len(lanes) + 1), pa.int32()))
        .append_column("centre_x", pa.array([centroid for centroid, _ in lanes]))
        .append_column("n_tracks", pa.array([size for _, size in lanes]))
    )
